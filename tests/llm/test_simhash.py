import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from shopwake.llm.groups import UnionFind
from shopwake.llm.queries import simhash_near_duplicates
from shopwake.llm.simhash import build_covering_masks, find_near_duplicate_groups
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    create_df,
    connected_component_ids,
    generate_text,
    with_clashing_columns,
    make_word,
    write_tables,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def compute_reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [compute_reference_simhash(row[1]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return sorted(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            connected_component_ids(ids, edges),
        )
    )


def generate_near_duplicates(count: int) -> list[str]:
    """Generate texts by changing one word of the first or previous text, producing both dense clusters and chains."""
    rng = random.Random(0)
    texts = [generate_text(0, 400).split()]
    while len(texts) < count:
        texts.append(list(rng.choice([texts[0], texts[-1]])))
        texts[-1][rng.randrange(400)] = make_word(rng.randrange(5000))
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    "kept",
    [
        0,
        build_covering_masks(4)[0],
        build_covering_masks(4, build_covering_masks(4)[7])[3],
    ],
)
def test_every_set_of_four_free_bits_is_excluded_by_some_mask(kept):
    masks = build_covering_masks(4, kept)
    free_bits = [1 << bit for bit in range(64) if not kept >> bit & 1]
    uncovered = np.array([sum(bits) for bits in combinations(free_bits, 4)], np.uint64)
    for mask in np.array(masks).view(np.uint64):
        uncovered = uncovered[uncovered & mask != 0]
    assert len(uncovered) == 0
    assert all(mask & kept == kept and mask != kept for mask in masks)


def test_union_find_matches_label_propagation():
    src_ids, dst_ids = np.random.default_rng(0).integers(300, size=(2, 250))
    union_find = UnionFind(300)
    union_find.link(src_ids[:100], dst_ids[:100])
    union_find.link(src_ids[100:], dst_ids[100:])
    assert union_find.roots.tolist() == connected_component_ids(
        list(range(300)), list(zip(src_ids, dst_ids))
    )


def test_sample_data_groups_match_brute_force(spark, data_root):
    sample = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    expected = brute_force_clusters([(row["doc_id"], row["text"]) for row in sample])
    assert (
        to_sorted_tuples(simhash_near_duplicates(spark, str(data_root / "sf0.001")))
        == expected
    )


def test_edge_case_texts_match_brute_force(spark, tmp_path):
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE ",
        "a b c",
        "a\vb\fc\rd  e",
        "A B C D E",
        "É a",
        "é a",
        "a\xa0b",
    ]
    rows = [*enumerate(texts), (3, "one"), (20, generate_text(1, 20_000))]
    assert to_sorted_tuples(
        simhash_near_duplicates(spark, write_tables(tmp_path, documents=rows))
    ) == brute_force_clusters(rows)


def test_splitting_oversized_buckets_preserves_components(spark):
    rows = list(
        enumerate(
            generate_near_duplicates(250)
            + [generate_text(seed, 50) for seed in range(1, 30)]
        )
    )
    expected = [
        (doc_id, component_id) for doc_id, _, component_id in brute_force_clusters(rows)
    ]
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, rows)), max_bucket=16
    )
    assert to_sorted_tuples(groups_df, "doc_id", "component_id") == expected


def test_handles_null_ids_and_empty_input(spark):
    groups_df = find_near_duplicate_groups(
        create_df(
            spark, DOCUMENTS_SCHEMA, [(None, "a"), (5, "a"), (None, "something else")]
        )
    )
    assert to_sorted_tuples(groups_df, "doc_id", "component_id") == [
        (None, None),
        (None, 5),
        (5, 5),
    ]
    assert (
        to_sorted_tuples(
            find_near_duplicate_groups(create_df(spark, DOCUMENTS_SCHEMA, []))
        )
        == []
    )
