"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import length

from shopwake.llm.chat import ChatTemplate, format_conversations
from shopwake.llm.queries import chat_round_trip
from shopwake.llm.tables import SCHEMAS, read_table
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import create_df, generate_text, with_clashing_columns

TURNS_SCHEMA = SCHEMAS["conversations"]
FRAGMENTS = (
    "< /s> s> </s> <s> <|text|> <|more|> |more|> [ INST] [/INST] \\ \n $1 😀".split(" ")
)


def expected_digests(rows: list[tuple]) -> list[tuple]:
    normalized_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    normalized_rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0],
            row[1] is None,
            row[1] or 0,
            row[2],
            row[3],
        )
    )
    expected = []
    for conv_id, turns in groupby(normalized_rows, key=lambda row: row[0]):
        turns = [turn[2:] for turn in turns]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.append((conv_id, len(turns), full_digest, len(loss_text), loss_digest))
    return expected


def test_merges_adjacent_turns_and_limits_loss_mask_to_assistant_text(spark):
    rows = [
        (3, "assistant", "b"),
        (1, "user", "😀 </s> a<b \\"),
        (2, "assistant", "[INST]"),
        (10, "user", None),
    ]
    turns = with_clashing_columns(
        create_df(spark, TURNS_SCHEMA, [(1, *row) for row in rows])
    )
    formatted = "<s>user<|text|>😀 <\\/s> a<b \\</s><s>assistant<|text|>[\\INST]<|more|>b</s><s>user<|text|></s>"
    spans = [
        {"start": formatted.index("[\\INST]"), "length": 7},
        {"start": formatted.index("b</s>"), "length": 1},
    ]
    assert to_sorted_tuples(format_conversations(turns)) == [
        (1, 0, True, formatted, spans)
    ]


def test_round_trips_adversarial_and_edge_case_turns(spark):
    rng = random.Random(0)

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    roles = ["user", "assistant", "assistant", None, "<|text|>assistant", "a\nb"]
    column_values = ([None, *range(60)], [None, *range(-2, 6)], roles)
    rows = [
        (*map(rng.choice, column_values), generate_adversarial_text() or None)
        for _ in range(900)
    ]
    rows += [
        *rows[:20],
        (99, 0, "assistant", generate_text(0, 200_000) + "<" + "\\" * 50_000),
    ]
    assert to_sorted_tuples(
        chat_round_trip(create_df(spark, TURNS_SCHEMA, rows)).drop("formatted_chars")
    ) == expected_digests(rows)


def test_splits_long_conversations_into_bounded_parts_even_with_tied_turns(
    spark, as_if_large
):
    rows = [
        (1, turn, ("user", "assistant")[turn % 3 > 0], f"t{turn}")
        for turn in range(2500)
    ]
    rows += [(2, 0, "user", "far"), (2, 10**12, "assistant", "apart")]
    rows += [(None, None, "assistant", f"t{i % 3}") for i in range(1025)]
    turns = create_df(spark, TURNS_SCHEMA, rows)
    parts = to_sorted_tuples(format_conversations(turns), "conv_id", "part", "is_whole")
    assert parts == [
        (None, 0, False),
        (None, 1, False),
        (1, 0, False),
        (1, 1, False),
        (1, 2, False),
        (2, 0, True),
    ]
    assert to_sorted_tuples(
        chat_round_trip(turns).drop("formatted_chars")
    ) == expected_digests(rows)


def test_round_trips_sample_data_without_python_udfs(spark, data_root):
    turns = read_table(spark, str(data_root / "sf0.01"), "conversations")
    report = chat_round_trip(turns)
    assert to_sorted_tuples(report.drop("formatted_chars")) == expected_digests(
        to_sorted_tuples(turns)
    )
    lengths = format_conversations(turns).select("conv_id", length("formatted"))
    assert to_sorted_tuples(report, "conv_id", "formatted_chars") == to_sorted_tuples(
        lengths
    )
    assert not re.search(
        "Python|Arrow|Pandas", report._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_empty_input(spark):
    assert to_sorted_tuples(chat_round_trip(create_df(spark, TURNS_SCHEMA, []))) == []


@pytest.mark.parametrize(
    "fields",
    [{"end": "<s>"}, {"end": "<s>>"}, {"joint": "a<b"}, {"body": "\n"}, {"end": "\\e"}],
)
def test_rejects_ambiguous_templates(fields):
    with pytest.raises(ValueError):
        ChatTemplate(**fields)
