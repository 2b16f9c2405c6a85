import random
from datetime import datetime, timedelta

from shopwake.llm.url_lists import ACTIONS, check_captures, build_validity_intervals
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import create_df, with_clashing_columns

ENTRIES_SCHEMA = "list_name string, pattern string, action string, dated_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp"


def day(offset: int | None) -> datetime | None:
    return None if offset is None else datetime(2025, 1, 1) + timedelta(days=offset)


def intervals_of(spark, entries: list[tuple]):
    rows = [(*entry[:3], day(entry[3]), day(entry[4])) for entry in entries]
    return build_validity_intervals(
        with_clashing_columns(create_df(spark, ENTRIES_SCHEMA, rows))
    )


def classify_captures(
    spark, entries: list[tuple], captures: list[tuple]
) -> list[tuple]:
    captures_df = create_df(
        spark,
        CAPTURES_SCHEMA,
        [
            (page_id, url, day(fetch_day))
            for page_id, (url, fetch_day) in enumerate(captures)
        ],
    )
    classified_df = check_captures(
        with_clashing_columns(captures_df), intervals_of(spark, entries)
    )
    return [
        row[1:]
        for row in to_sorted_tuples(classified_df, "page_id", "blocked", "pattern")
    ]


def test_builds_validity_intervals_from_entries(spark):
    entries = [("l", "*.A.example.", "block", 1, None)] * 2 + [
        ("l", "http://a.example/", "remove", 3, None),
        ("l", "a.example", "allow", 5, None),
        ("l", "a.example", "block", 5, 7),
        ("l", "a.example", "block", 8, 8),
        (None, "a.example/x//y/", "allow", 2, None),
        *[
            ("l", None, "block", 1, None),
            ("l", "/path", "block", 1, None),
            ("l", "b.example", "block", None, None),
        ],
        *[("l", "b.example", None, 1, None), ("l", "b.example", "maybe", 1, None)],
    ]
    assert to_sorted_tuples(intervals_of(spark, entries)) == [
        ("", "a.example/x/y", "allow", day(2), None),
        ("l", "a.example", "block", day(1), day(3)),
        ("l", "a.example", "block", day(5), day(7)),
    ]


def test_handles_interval_boundaries_url_variants_and_edge_case_rows(spark):
    entries = [
        ("l", "a.example", "block", 2, 4),
        ("l", "a.example/ok", "allow", 0, 9),
        ("l", "3.4", "block", 0, None),
    ]
    blocked = (True, "a.example")
    allowed = (False, "a.example/ok")
    unlisted = (False, None)
    cases = [
        (("http://a.example", 1), unlisted),
        (("http://a.example", 2), blocked),
        (("http://a.example", 4), unlisted),
        *[(("HTTPS://user:pw@WWW.A.Example.:8443/x?ok#ok", 3), blocked)] * 2,
        (("a.example/%6Fk/" + "deep/" * 3000, 3), allowed),
        (("http://a.example/ok/../no", 3), blocked),
        (("http://a.example/okay%", 3), blocked),
        *[
            ((url, 3), unlisted)
            for url in (
                "nota.example",
                "//a.example@b.example",
                "http://1.2.3.4",
                "",
                None,
            )
        ],
        (("http://a.example", None), unlisted),
    ]
    assert classify_captures(spark, entries, [capture for capture, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_skewed_host_matches_reference_implementation(spark, as_if_large):
    rng = random.Random(0)
    patterns = [
        "hot.example",
        "hot.example/a",
        "hot.example/a/b",
        "www.hot.example",
        "cold.example",
    ]
    entries = [
        (
            rng.choice("xy"),
            rng.choice(patterns),
            rng.choice(ACTIONS),
            start_day,
            rng.choice([None, start_day + 4]),
        )
        for start_day in rng.choices(range(40), k=90)
    ]
    urls = [
        "www.hot.example/a/b",
        "hot.example/a/b/c",
        "hot.example/a",
        "hot.example/z",
        "cold.example/a",
    ]
    captures = [(f"{rng.choice(urls)}/{i}", rng.randrange(45)) for i in range(300)]

    def compute_expected(url: str, fetch_day: int) -> tuple:
        sorted_entries = sorted(
            entries,
            key=lambda entry: (entry[3], ACTIONS.index(entry[2]), entry[4] or 99),
        )
        latest_entries = {
            entry[:2]: entry
            for entry in sorted_entries
            if entry[3] <= fetch_day and f"{entry[1]}/" in url
        }
        active_entries = [
            entry
            for entry in latest_entries.values()
            if entry[2] != "remove" and fetch_day < (entry[4] or 99)
        ]
        candidates = [
            (len(pattern.split("/")[0]), len(pattern), action == "block", pattern)
            for _, pattern, action, *_ in active_entries
        ]
        return max(candidates)[2:] if candidates else (False, None)

    assert classify_captures(spark, entries, captures) == [
        compute_expected(*capture) for capture in captures
    ]


def test_handles_empty_tables(spark):
    assert classify_captures(spark, [], [("http://a.example", 1)]) == [(False, None)]
    assert classify_captures(spark, [("l", "a.example", "block", 0, None)], []) == []
