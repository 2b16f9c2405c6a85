"""Tests for detecting and recovering from upstream failures."""

import pytest

from shopwake.plans.enrichment import enriched_order_changes
from shopwake.plans.recovery import (
    capture_pauses,
    rebase_logs_on_dump,
    repair_orders_from_dump,
)
from shopwake.plans.replicas import reconcile_log_with_dump
from shopwake.schema import CUSTOMERS, ORDERS
from tests.comparison import records, to_sorted_tuples
from tests.shop import at, customer, to_epoch_millis, order


def test_idle_period_is_not_reported_as_capture_pause(spark, shop):
    delayed_changes = [
        {**order(seq, seq), "__source_ts_ms": to_epoch_millis(at(seconds=seq - 300))}
        for seq in (1000, 1002)
    ]
    shop.log(ORDERS, order(1, 1), order(600, 2), *delayed_changes)
    assert to_sorted_tuples(capture_pauses(spark, shop.path)) == [
        (at(seconds=600), at(seconds=1000), 2, 300_000, at(seconds=1002))
    ]


def test_repairs_reconcile_log_with_dump(spark, shop):
    shop.dump(
        ORDERS,
        at(minutes=1),
        order(1, 1),
        order(2, 2, status="SHIPPED"),
        order(3, 3),
        order(5, 5),
    )
    shop.log(ORDERS, order(1, 1), order(2, 2), order(4, 4), order(100, 5, "u"))
    repairs = records(repair_orders_from_dump(spark, shop.path))
    assert sorted((row["id"], row["op"]) for row in repairs) == [
        (2, "r"),
        (3, "r"),
        (4, "d"),
    ]

    for seq, row in enumerate(repairs, 200):
        shop.log(
            ORDERS,
            {
                **order(seq, row["id"], row["op"]),
                **row,
                "__source_ts_ms": row["source_ts_ms"],
            },
        )
    assert to_sorted_tuples(reconcile_log_with_dump(spark, shop.path), "id") == [(5,)]


def test_downstream_jobs_can_read_rebased_logs(spark, shop, tmp_path):
    shop.dump(CUSTOMERS, at(minutes=1), customer(1, 1, tier="GOLD"))
    shop.dump(ORDERS, at(minutes=1), order(2, 7, status="SHIPPED"), order(3, 90))
    shop.log(ORDERS, order(2, 7), order(100, 7, "u", status="DELIVERED"))
    output_dir = str(tmp_path / "rebased")
    rebase_logs_on_dump(spark, shop.path, output_dir)

    enriched = to_sorted_tuples(
        enriched_order_changes(spark, output_dir),
        "seq",
        "order_id",
        "status",
        "customer_tier",
    )
    assert [row[1:] for row in enriched] == [
        (7, "SHIPPED", "GOLD"),
        (90, "PLACED", "GOLD"),
        (7, "DELIVERED", "GOLD"),
    ]
    with pytest.raises(FileExistsError):
        rebase_logs_on_dump(spark, shop.path, output_dir)
