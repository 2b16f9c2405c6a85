import math

import numpy as np
import pytest

from shopwake.llm.embedding_dedup import find_near_duplicate_vectors
from shopwake.llm.pivots import Pivots, unit
from shopwake.llm.queries import embedding_near_duplicates
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    create_df,
    connected_component_ids,
    with_clashing_columns,
    write_tables,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_similar_vectors(
    vectors: np.ndarray, cosines: np.ndarray | float, seed: int
) -> np.ndarray:
    noise = np.random.default_rng(seed).normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    cosines = np.broadcast_to(cosines, len(vectors))[:, None]
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_clusters(vectors: np.ndarray) -> list[tuple]:
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    ids = list(range(len(vectors)))
    edges = np.argwhere(np.triu(adjacency, 1)).tolist()
    return list(
        zip(
            ids,
            (adjacency.sum(axis=1) - 1).tolist(),
            connected_component_ids(ids, edges),
        )
    )


def run(spark, vectors: np.ndarray, **options) -> list[tuple]:
    return to_sorted_tuples(
        find_near_duplicate_vectors(
            create_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist()))),
            **options
        )
    )


@pytest.mark.parametrize("dimensions", [8, 64, 256])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimensions):
    base_vectors = unit(np.random.default_rng(0).normal(size=(600, dimensions)))
    vectors = np.concatenate(
        [
            base_vectors,
            generate_similar_vectors(base_vectors[:400], 0.9001, 1),
            generate_similar_vectors(base_vectors[400:], 0.8999, 2),
        ]
    )
    actual, expected = (
        np.array(rows)[:, 1]
        for rows in (run(spark, vectors), brute_force_clusters(vectors))
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.95 * expected.sum()


def test_dense_cluster_with_duplicates_matches_brute_force_with_small_blocks(spark):
    rng = np.random.default_rng(3)
    base_vectors = unit(rng.normal(size=(200, 32)))
    cluster = generate_similar_vectors(
        np.tile(base_vectors[0], (150, 1)), rng.uniform(0.93, 1, 150), 4
    )
    duplicates = [cluster[:20], 3 * cluster[:5], np.tile(base_vectors[1], (40, 1))]
    vectors = rng.permutation(np.concatenate([base_vectors, cluster, *duplicates]))
    assert run(spark, vectors, min_shared=1, block_size=16) == brute_force_clusters(
        vectors
    )


def test_splitting_posting_lists_preserves_results_even_with_partial_recall(spark):
    base_vectors = unit(np.random.default_rng(7).normal(size=(150, 64)))
    vectors = np.concatenate(
        [base_vectors, generate_similar_vectors(base_vectors, 0.91, 8)]
    )
    unsplit_result = run(spark, vectors, prefix_length=4)
    assert 0 < sum(row[1] for row in unsplit_result) < len(vectors)
    assert (
        run(spark, vectors, prefix_length=4, long_list=0, block_size=2)
        == unsplit_result
    )


def test_dense_cluster_falls_within_core_of_single_pivot():
    base_vectors = unit(np.random.default_rng(5).normal(size=(200, 64)))
    cluster = generate_similar_vectors(np.tile(base_vectors[0], (100, 1)), 0.985, 6)
    nearest, in_core = Pivots.choose(
        np.concatenate([base_vectors, cluster]), 0.9
    ).describe(cluster, 4)
    assert in_core.all() and set(nearest[:, 0]) == {0}


def test_handles_invalid_vectors_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-300, 0.0]),
        (22, [1e-300, 0.0]),
    ]
    rows += [
        (30, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.1, 0.0]),
        (31, [0.0, 0.0, 1.0]),
        (40, [0.0, 1.0]),
        (None, None),
    ]
    assert to_sorted_tuples(
        find_near_duplicate_vectors(
            with_clashing_columns(create_df(spark, VECTORS_SCHEMA, rows))
        )
    ) == [
        *[(None, 0, None), (None, 1, 30)],
        *[(vec_id, 0, vec_id) for vec_id in range(12)],
        *[
            (20, 3, 20),
            (21, 3, 20),
            (22, 3, 20),
            (22, 3, 20),
            (30, 1, 30),
            (31, 0, 31),
            (40, 0, 40),
        ],
    ]


def test_handles_empty_input_and_no_valid_vectors(spark):
    assert (
        to_sorted_tuples(
            find_near_duplicate_vectors(create_df(spark, VECTORS_SCHEMA, []))
        )
        == []
    )
    assert to_sorted_tuples(
        find_near_duplicate_vectors(create_df(spark, VECTORS_SCHEMA, [(1, None)]))
    ) == [(1, 0, 1)]


def test_report_keeps_min_id_per_component_regardless_of_labels(spark, tmp_path):
    rows = [
        (9 - step, [math.cos(0.4 * step), math.sin(0.4 * step)], step)
        for step in (0, 1, 2, 4)
    ]
    report_df = embedding_near_duplicates(
        spark, write_tables(tmp_path, embeddings=rows)
    )
    assert to_sorted_tuples(report_df) == [
        (5, 0, 5, True),
        (7, 1, 7, True),
        (8, 2, 7, False),
        (9, 1, 7, False),
    ]
