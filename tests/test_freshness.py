"""Tests for the freshness report, which measures latency from source change to output."""

from collections import Counter

from shopwake.schema import CUSTOMERS, ORDERS, PRODUCTS, TABLES
from shopwake.sources.folder import Folder
from shopwake.streaming.freshness import (
    RECEIPT_SCHEMA,
    build_freshness_report,
    stream_output_freshness,
)
from tests.comparison import records, to_sorted_tuples
from tests.shop import at, customer, order, product

STATUS_COUNT_COLUMNS = ("shown_count", "waiting_count", "late_count", "ignored_count")


def report_for(spark, shop, receipts: list[tuple]):
    utc_receipts = [
        (*row[:4], *(f"{timestamp}Z" for timestamp in row[4:])) for row in receipts
    ]
    receipts_df = (
        spark.createDataFrame(utc_receipts)
        .selectExpr(f"cast(struct(*) AS struct<{RECEIPT_SCHEMA}>) AS r")
        .select("r.*")
    )
    return build_freshness_report(
        {table: Folder(spark, shop.path).changes(table) for table in TABLES},
        receipts_df,
        10,
    )


def test_reports_status_counts_and_delays(spark, shop):
    window_closing_order = order(20, 2, created_at=at(minutes=6), customer_id=2)
    shop.topic(
        ORDERS,
        order(2, 1),
        order(3, 1, "d"),
        window_closing_order,
        order(21, 3),
        order(40, 4, created_at=at(minutes=6)),
    )
    shop.topic(CUSTOMERS, customer(5, 1)).topic(PRODUCTS, product(1, 1))
    outputs = ("customer-360", "enriched-orders", "revenue-5m")
    # Each job ran one batch up to seq 30, visible after 25 seconds. Source commits precede arrival by one second.
    receipts = [
        (output, table.name, 0, 30, at(), at(seconds=25))
        for output in outputs
        for table in TABLES
    ]
    report = report_for(spark, shop, receipts)
    assert to_sorted_tuples(
        report,
        "output_name",
        "source_table",
        *STATUS_COUNT_COLUMNS,
        "fresh_count",
        "max_delay_ms",
        "avg_hold_ms",
    ) == [
        ("customer-360", "customers", 1, 0, 0, 0, 0, 21_000, 0.0),
        ("customer-360", "orders", 2, 2, 0, 1, 1, 24_000, 1_500.0),
        ("enriched-orders", "orders", 3, 1, 0, 1, 2, 24_000, 0.0),
        ("revenue-5m", "orders", 1, 2, 1, 1, 0, 24_000, 18_000.0),
        ("revenue-5m", "products", 1, 0, 0, 0, 0, 25_000, 19_000.0),
    ]


def test_change_delayed_by_outage_is_not_fresh(spark, shop):
    shop.topic(ORDERS, order(1, 1), order(3600, 2))
    report = report_for(
        spark,
        shop,
        [("enriched-orders", "orders", 1, 3600, at(hours=1), at(hours=1, seconds=2))],
    )
    columns = (
        "hour_start",
        "fresh_count",
        "p95_delay_ms",
        "max_downtime_ms",
        "fresh_without_downtime_count",
    )
    assert to_sorted_tuples(
        report.filter("output_name = 'enriched-orders'"), *columns
    ) == [
        (at(), 0, 3_602_000, 3_599_000, 1),
        (at(hours=1), 1, 3_000, 0, 1),
    ]


def test_report_counts_reconcile_with_source_changes(spark, messy_dir):
    rows = records(stream_output_freshness(spark, messy_dir))
    totals = Counter()
    for row in rows:
        totals[row["output_name"], row["source_table"]] += row["change_count"]
        assert (
            sum(row[column] for column in STATUS_COUNT_COLUMNS) == row["change_count"]
        )
        assert row["shown_count"] == 0 or row["avg_job_ms"] > 0
        assert row["output_name"] != "enriched-orders" or row["waiting_count"] == 0
    source_counts = {
        table.name: Folder(spark, messy_dir).changes(table).count() for table in TABLES
    }
    assert len(totals) == 5 and all(
        count == source_counts[table] for (_, table), count in totals.items()
    )
