import re

import pytest

from shopwake.llm.decontamination import measure_contamination
from shopwake.llm.definitions import load_sql_definition
from shopwake.llm.phrase_index import PhraseIndex
from shopwake.llm.queries import benchmark_contamination
from tests.comparison import assert_same_rows, run_duckdb_query, to_sorted_tuples
from tests.llm.corpus import (
    create_df,
    generate_text,
    with_clashing_columns,
    write_tables,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
ITEMS_SCHEMA = "item_id bigint, text string"


def shortest_matches(text: str, phrase: str, slop: int) -> list[tuple[int, int]]:
    words = re.findall("[a-z]+", text)
    terms = phrase.split()
    matches = []
    for start in (position for position, word in enumerate(words) if word == terms[0]):
        end, remaining_terms = start, list(terms)
        while remaining_terms and end < min(len(words), start + len(terms) + slop):
            remaining_terms = remaining_terms[words[end] == remaining_terms[0] :]
            end = end + 1
        if not remaining_terms:
            matches.append((start, end))
    return matches


@pytest.mark.parametrize("slop", [0, 2])
def test_index_search_matches_brute_force_scan(spark, tmp_path, slop):
    texts = [(i, generate_text(i, i % 30, vocabulary=5)) for i in range(60)]
    phrases = [(i, generate_text(1000 + i, 1 + i % 5, vocabulary=6)) for i in range(25)]
    PhraseIndex.build(
        create_df(spark, DOCUMENTS_SCHEMA, texts),
        str(tmp_path / "index"),
        segment_bytes=300,
    )
    index = PhraseIndex.open(spark, str(tmp_path / "index"))

    actual = index.search(
        create_df(
            spark, "phrase_id bigint, text string", [*phrases, (98, "?"), (99, None)]
        ),
        slop,
    )
    expected = [
        (phrase_id, doc_id, *match)
        for phrase_id, phrase in phrases
        for doc_id, text in texts
        for match in shortest_matches(text, phrase, slop)
    ]
    assert index.postings.select("segment").distinct().count() > 5
    assert to_sorted_tuples(actual) == sorted(expected)


def test_report_matches_reference_sql_on_sample_data(spark, data_root):
    report = benchmark_contamination(spark, str(data_root / "sf0.001")).toArrow()
    assert any(report["contaminated"].to_pylist())
    assert_same_rows(
        report,
        run_duckdb_query(
            load_sql_definition("benchmark_contamination"), data_root / "sf0.001"
        ),
    )


def test_report_matches_reference_sql_on_edge_cases(spark, tmp_path):
    item = generate_text(1, 20)
    items = [
        (2, item),
        (10, item),
        (10, item),
        (3, "Éa, ÉB!"),
        (4, None),
        (5, "..."),
        (None, "no id"),
        (6, "x " * 15),
    ]
    texts = [
        None,
        "",
        "?!",
        item.upper(),
        item,
        "Éa Éb",
        "éa éb",
        "no-id",
        "x " * 40,
        f"{generate_text(2, 30_000)} {item}",
    ]
    documents = [*enumerate(texts), (4, item), (4, "other"), (None, item)]
    data_dir = write_tables(tmp_path, benchmark=items, documents=documents)
    assert_same_rows(
        benchmark_contamination(spark, data_dir),
        run_duckdb_query(load_sql_definition("benchmark_contamination"), data_dir),
    )


def test_flags_five_percent_overlap_and_does_not_match_across_documents(spark):
    ngram = [f"w{i}" for i in range(13)]
    texts = [
        ngram + ["pad"] * 247,
        ngram + ["pad"] * 248,
        ngram[:6],
        ngram[6:],
        ngram[:6] + ["gap"] + ngram[6:],
    ]
    documents = create_df(
        spark, DOCUMENTS_SCHEMA, list(enumerate(map(" ".join, texts))), 1
    ).sortWithinPartitions("doc_id")
    index = PhraseIndex.build(with_clashing_columns(documents))
    benchmark = with_clashing_columns(
        create_df(spark, ITEMS_SCHEMA, [(7, " ".join(ngram))])
    )

    assert to_sorted_tuples(measure_contamination(index, benchmark)) == [
        (0, 260, 13, [7], True),
        (1, 261, 13, [7], False),
        (2, 6, 0, [], False),
        (3, 7, 0, [], False),
        (4, 14, 0, [], False),
    ]
    assert to_sorted_tuples(measure_contamination(index, benchmark, slop=1))[4] == (
        4,
        14,
        14,
        [7],
        True,
    )


def test_handles_empty_tables(spark):
    empty_index, null_text_index = (
        PhraseIndex.build(create_df(spark, DOCUMENTS_SCHEMA, rows))
        for rows in ([], [(1, None)])
    )
    assert (
        to_sorted_tuples(
            measure_contamination(
                empty_index, create_df(spark, ITEMS_SCHEMA, [(1, "a b")])
            )
        )
        == []
    )
    assert to_sorted_tuples(
        measure_contamination(null_text_index, create_df(spark, ITEMS_SCHEMA, []))
    ) == [(1, 0, 0, [], False)]
