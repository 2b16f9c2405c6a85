"""Tests comparing operators with brute-force implementations, with and without hot-key splitting."""

import math
from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import count, lit, spark_partition_id, xxhash64

from shopwake.operators import joins
from shopwake.operators.asof import asof_join
from shopwake.operators.graph import connected_components, page_rank
from shopwake.operators.quantiles import exact_quantiles
from shopwake.operators.timeline import (
    Timeline,
    next_row_value,
    max_before,
    min_after,
    previous,
    sum_after,
    sum_before,
)
from tests.comparison import to_sorted_tuples

KEYS = [1, 1, 1, None, None, 2, 3, 4, 5]


@pytest.fixture(params=["whole", "sliced"])
def sliced(request) -> bool:
    if request.param == "sliced":
        request.getfixturevalue("as_if_large")
    return request.param == "sliced"


@pytest.mark.parametrize("filled_share", [0.7, 0.02])
def test_timeline_window_aggregates(spark, sliced, filled_share):
    rng = Random(0)
    data = [
        (
            rng.choice(KEYS),
            position,
            rng.randint(-9, 9) if rng.random() < filled_share else None,
        )
        for position in range(600)
    ]
    df = spark.createDataFrame(
        rng.sample(data, len(data)) + data[:50],
        "key int, position bigint, value bigint",
    )
    timeline = Timeline.fit(df, ["key"], ["position"])
    assert bool(timeline.cuts) == sliced

    aggregates = {
        agg_func.__name__: agg_func("value")
        for agg_func in (previous, sum_before, sum_after, max_before, min_after)
    }
    scanned = to_sorted_tuples(
        timeline.scan(
            timeline.drop_copies(df), **aggregates, following=next_row_value("position")
        )
    )
    assert Counter(row[:3] for row in scanned) == Counter(data)
    for key, position, _, *actual in scanned:
        key_rows = [
            (row_position, value)
            for row_key, row_position, value in data
            if row_key == key
        ]
        before = [
            value
            for row_position, value in key_rows
            if row_position < position and value is not None
        ]
        after = [
            value
            for row_position, value in key_rows
            if row_position > position and value is not None
        ]
        assert actual == [
            before[-1] if before else None,
            sum(before) if before else None,
            sum(after) if after else None,
            max(before, default=None),
            min(after, default=None),
            min(
                (
                    row_position
                    for row_position, _ in key_rows
                    if row_position > position
                ),
                default=None,
            ),
        ]


def test_timeline_distributes_hot_key_across_partitions(spark):
    df = spark.range(2_000_000).select(
        lit(1).alias("key"), "id", xxhash64("id").alias("value")
    )
    scanned = Timeline.fit(df, ["key"], ["id"]).scan(df, last=previous("value"))
    partition_counts = scanned.groupBy(spark_partition_id()).agg(
        count("last").alias("rows")
    )
    sizes = [size for (size,) in to_sorted_tuples(partition_counts, "rows")]
    assert sum(sizes) == 2_000_000 - 1
    assert max(sizes) < 1_000_000


def test_asof_join(spark, sliced):
    rng, timestamps = Random(1), [None, *range(40)]
    events = [(rng.choice(KEYS), rng.choice(timestamps), seq) for seq in range(400)]
    versions = [
        (rng.choice(KEYS), rng.choice(timestamps), seq, rng.choice([None, seq, seq]))
        for seq in range(60)
    ]
    schema = "key int, at bigint, seq bigint"
    input_dfs = spark.createDataFrame(events, schema), spark.createDataFrame(
        versions * 2, f"{schema}, state bigint"
    )

    joined = to_sorted_tuples(asof_join(*input_dfs, "key", "at", "state"))
    assert Counter(row[:3] for row in joined) == Counter(events)
    for key, event_time, _, state in joined:
        candidates = [
            row
            for row in versions
            if None not in (key, event_time, row[1])
            and row[0] == key
            and row[1] <= event_time
        ]
        assert state == (max(candidates)[3] if candidates else None)


def test_exact_quantiles(spark, sliced):
    rng = Random(2)
    groups = {
        "one": [5],
        "tied": [1, 1, 1, 2],
        "large": [rng.randint(-300, 300) for _ in range(1000)],
    }
    data = [(key, value) for key, values in groups.items() for value in [None, *values]]
    probabilities = {
        "half": Fraction(1, 2),
        "most": Fraction(9, 10),
        "all": Fraction(1),
    }
    actual = exact_quantiles(
        spark.createDataFrame(data, "key string, value bigint"),
        ["key"],
        "value",
        probabilities,
    )
    assert to_sorted_tuples(actual) == sorted(
        (
            key,
            *(
                sorted(values)[math.ceil(probability * len(values)) - 1]
                for probability in probabilities.values()
            ),
        )
        for key, values in groups.items()
    )


@pytest.mark.parametrize(
    ("pushed_limit", "broadcast_limit"), [(0, 0), (0, 100), (100, 100)]
)
def test_filter_by_keys(spark, monkeypatch, as_if_large, pushed_limit, broadcast_limit):
    monkeypatch.setattr(joins, "_MAX_PUSHED_KEYS", pushed_limit)
    monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", broadcast_limit)
    df = spark.createDataFrame(
        [(1, 1), (1, 2), (5, None), (None, 1), (9, 1)], "a bigint, b bigint"
    )
    keys_df = spark.createDataFrame(
        [(1, 2), (1, 2), (5, None), (None, 1), (7, 7)], "a bigint, b bigint"
    )
    assert to_sorted_tuples(joins.filter_by_keys(df, keys_df)) == [
        (None, 1),
        (1, 2),
        (5, None),
    ]
    assert to_sorted_tuples(joins.filter_by_keys(df, keys_df.select("a"))) == [
        (None, 1),
        (1, 1),
        (1, 2),
        (5, None),
    ]
    assert to_sorted_tuples(joins.filter_by_keys(df, keys_df.limit(0))) == []


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = Random(3).sample(range(120), 120)
    star_edges = [(999, leaf) for leaf in range(200, 400)]
    cycle_edges = [(500, 501), (501, 502), (502, 500), (501, 500)]
    edges_df = spark.createDataFrame(
        [*zip(path_nodes, path_nodes[1:]), *star_edges, *cycle_edges, (600, 600)],
        "a bigint, b bigint",
    )
    nodes_by_root = {0: range(1, 120), 200: [*range(201, 400), 999], 500: [501, 502]}
    assert to_sorted_tuples(connected_components(edges_df)) == sorted(
        (node, root) for root in nodes_by_root for node in nodes_by_root[root]
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_page_rank(spark, monkeypatch, as_if_large, broadcast_limit):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", broadcast_limit)
    num_nodes = 5
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (2, 3, 1)]
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected_scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        expected_scores = 0.15 / num_nodes + 0.85 * expected_scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    edges_df = spark.createDataFrame(
        edges, "source bigint, target bigint, weight bigint"
    )
    actual = to_sorted_tuples(
        page_rank(
            spark.range(num_nodes).toDF("node"), edges_df, iterations=7, damping=0.85
        )
    )
    assert [score for _, score in actual] == pytest.approx(expected_scores, rel=1e-12)
