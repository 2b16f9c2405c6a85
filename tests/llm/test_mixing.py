from collections import Counter, defaultdict

import numpy as np
import pytest

from shopwake.llm.mix_plan import allocate_capped_targets, permute, split_quotas
from shopwake.llm.mixing import MixConfig, mix_sources, compute_mix_usage
from shopwake.llm.queries import source_mix
from tests.comparison import records, to_sorted_tuples
from tests.llm.corpus import (
    create_df,
    generate_text,
    with_clashing_columns,
    write_tables,
)

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
RECIPE = MixConfig({"hot": 1, "small": 2, None: 1}, block_words=16, shard_words=1500)
ROWS = [
    (
        doc_id,
        {0: "small", 1: None, 2: None, 3: "unwanted"}.get(doc_id % 12, "hot"),
        f" {generate_text(doc_id, doc_id % 70)}\n",
    )
    for doc_id in range(400)
]


def test_redistributes_excess_until_no_source_exceeds_cap():
    targets = allocate_capped_targets(
        np.array([1000, 110, 10, 0]), np.array([1.0, 1, 1, 1]), 1120, 3
    )
    assert targets.tolist() == [760, 330, 30, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_blocks_are_permuted(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key)).tolist()
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or first != second


@pytest.mark.parametrize("unit", [1000, 10**10])
def test_split_quotas_preserves_totals_with_hypergeometric_variance(unit):
    quotas = np.array([50 * unit, 30 * unit + 1, 0, 20 * unit])
    num_shards = 501
    shard_quotas = split_quotas(quotas, num_shards, seed=1)
    assert (
        (shard_quotas.sum(axis=0) == quotas).all()
        and np.ptp(shard_quotas.sum(axis=1)) <= 1
        and shard_quotas.min() == 0
    )
    assert shard_quotas[:, 0].var() == pytest.approx(
        100 * unit / num_shards * 0.25, rel=0.25
    )


def test_report_assigns_source_weights_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    sizes = {"B": 600, "a": 300, "é": 20, None: 280}
    rows = [
        (doc_id, generate_text(doc_id, sizes[source] // 2), "en", source)
        for doc_id, source in enumerate([*sizes] * 2)
    ]
    rows += [(8, None, None, "a"), (None, " \t\r\n", "en", "B")]
    report = records(source_mix(spark, write_tables(tmp_path, documents=rows)))
    targets = {"B": 285, "a": 570, "é": 60, None: 285}
    assert len(report) == len(rows) and all(
        0 <= row["taken"] <= 3 * row["size"] for row in report
    )
    assert all(
        (row["source_size"], row["target"])
        == (sizes[row["source"]], targets[row["source"]])
        for row in report
    )
    assert {
        source: sum(row["taken"] for row in report if row["source"] == source)
        for source in sizes
    } == targets


def test_shards_contain_disjoint_chunks_of_original_texts(spark):
    documents_df = with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, ROWS))
    chunks = records(mix_sources(documents_df, RECIPE))
    usage = records(compute_mix_usage(documents_df, RECIPE))
    word_usage = Counter()
    reconstructed_texts = defaultdict(str)
    words_per_shard = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["first_word"]):
        word_indices = range(
            chunk["first_word"], chunk["first_word"] + chunk["n_words"]
        )
        assert (
            chunk["text"].split()
            == ROWS[chunk["doc_id"]][2].split()[word_indices.start : word_indices.stop]
        )
        word_usage.update((chunk["doc_id"], word_index) for word_index in word_indices)
        reconstructed_texts[chunk["doc_id"], chunk["epoch"]] += chunk["text"]
        words_per_shard[chunk["shard"]] += chunk["n_words"]

    repeats_by_source = defaultdict(set)
    for row in usage:
        counts = [
            word_usage[row["doc_id"], word_index] for word_index in range(row["size"])
        ]
        repeats_by_source[row["source"]].update(counts)
        assert sum(counts) == row["taken"]
    assert repeats_by_source == {
        "hot": {0, 1},
        "small": {3},
        None: {2, 3},
        "unwanted": {0},
    }
    assert all(
        reconstructed_texts[doc_id, 2] == text
        for doc_id, source, text in ROWS
        if source == "small" and text.strip()
    )
    assert len(words_per_shard) > 5 and max(words_per_shard.values()) < 1.1 * min(
        words_per_shard.values()
    )
    first_shard_positions = [
        (chunk["position"], chunk["block_offset"])
        for chunk in chunks
        if chunk["shard"] == 0
    ]
    assert first_shard_positions == sorted(first_shard_positions)


def test_usage_is_deterministic_across_partitionings_with_many_duplicate_rows(spark):
    rows = [*ROWS, *[ROWS[5]] * 300, ROWS[6], (None, "hot", generate_text(1, 30_000))]
    first, second = (
        to_sorted_tuples(
            compute_mix_usage(
                create_df(spark, DOCUMENTS_SCHEMA, input_rows, num_partitions), RECIPE
            ),
            "source",
            "target",
            "doc_id",
            "taken",
        )
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 5))
    )
    assert first == second and len(first) == len(rows)
    hot_rows = [row for row in first if row[0] == "hot"]
    assert sum(row[3] for row in hot_rows) == round(hot_rows[0][1])


def test_handles_empty_input_and_null_text(spark):
    assert (
        to_sorted_tuples(
            compute_mix_usage(create_df(spark, DOCUMENTS_SCHEMA, []), RECIPE)
        )
        == []
    )
    assert (
        to_sorted_tuples(
            mix_sources(create_df(spark, DOCUMENTS_SCHEMA, [(1, None, None)]), RECIPE)
        )
        == []
    )
