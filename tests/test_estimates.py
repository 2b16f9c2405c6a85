"""Tests comparing sketch-based approximations with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from shopwake.plans.estimates import approx_distinct_buyers, approx_hot_keys
from shopwake.schema import ORDERS, TABLES
from shopwake.sources.folder import Folder
from shopwake.streaming.monitoring import stream_capture_lag_quantiles
from tests.comparison import records, to_sorted_tuples
from tests.messy import generate_messy_data
from tests.shop import to_epoch_millis


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, data_root, messy_dir) -> str:
    return str(data_root / "sf0.1") if request.param == "sample" else messy_dir


def assert_quantiles(estimates, values, probabilities):
    """Assert that each quantile estimate has a rank error of at most 0.5%."""
    values = sorted(values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert bisect_right(values, estimate) >= (probability - 0.005) * len(values)
        assert bisect_left(values, estimate) <= (probability + 0.005) * len(values)


def assert_lags(spark, lag_stats, data_dir):
    lags = defaultdict(list)
    for table in TABLES:
        for arrived_at, source_ts_ms, op in to_sorted_tuples(
            Folder(spark, data_dir).log(table), "arrived_at", "source_ts_ms", "op"
        ):
            if source_ts_ms is not None and op != "r":
                lags[table.name, arrived_at.date()].append(
                    to_epoch_millis(arrived_at) - source_ts_ms
                )
    lag_stats = to_sorted_tuples(lag_stats)
    assert [row[:2] for row in lag_stats] == sorted(lags)
    for table, day, count, slow_count, *estimates in lag_stats:
        assert (count, slow_count) == (
            len(lags[table, day]),
            sum(lag > 5000 for lag in lags[table, day]),
        )
        assert_quantiles(estimates, lags[table, day], (0.5, 0.95, 0.99))


def test_distinct_buyers(spark, data_dir):
    buyers = defaultdict(set)
    changes = to_sorted_tuples(
        Folder(spark, data_dir).log(ORDERS),
        "op",
        "status",
        "created_at",
        "customer_id",
        "channel",
    )
    for op, status, created_at, customer_id, channel in changes:
        if (
            None not in (op, status, created_at, customer_id)
            and op != "d"
            and status != "CANCELLED"
        ):
            channel_label = "UNKNOWN" if channel is None else channel
            buyers["day", created_at.date(), channel_label].add(customer_id)
            buyers[
                "week",
                created_at.date() - timedelta(created_at.weekday()),
                channel_label,
            ].add(customer_id)

    estimates = to_sorted_tuples(approx_distinct_buyers(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(buyers)
    assert all(
        row[3] == pytest.approx(len(buyers[row[:3]]), rel=0.05, abs=2)
        for row in estimates
    )


@pytest.mark.parametrize("column", ["customer_id", "product_id"])
def test_hot_keys(spark, data_dir, column):
    exact_counts = Counter(
        key
        for (key,) in to_sorted_tuples(Folder(spark, data_dir).log(ORDERS), column)
        if key is not None
    )
    estimates = {
        key: count
        for name, key, count in to_sorted_tuples(approx_hot_keys(spark, data_dir))
        if name == column
    }
    tolerance = 0.005 * exact_counts.total()
    assert estimates and {
        key for key, count in exact_counts.items() if count >= 2 * tolerance
    } <= set(estimates)
    assert all(
        exact_counts[key] >= tolerance and abs(count - exact_counts[key]) <= tolerance
        for key, count in estimates.items()
    )


def test_capture_lag_of_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert_lags(spark, stream_capture_lag_quantiles(spark, data_dir), data_dir)


def test_capture_lag_across_restarts(spark, shop, tmp_path):
    for start in range(2):
        shop.deliver(
            {name: rows[start::2] for name, rows in generate_messy_data().items()}
        )
        lag_stats = stream_capture_lag_quantiles(
            spark, shop.path, str(tmp_path / "lag"), str(tmp_path / "checkpoint")
        )
    assert_lags(spark, lag_stats, shop.path)
