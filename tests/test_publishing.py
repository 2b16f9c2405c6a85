"""Tests for publishing to topics from CDC envelopes, or from a snapshot and subsequent changes."""

import json
from collections import defaultdict
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from shopwake.files import Location
from shopwake.schema import CUSTOMERS, ORDERS, PRODUCTS
from shopwake.sources.folder import DataFolderStream
from shopwake.sources.routed import RoutedTopics
from shopwake.sources.stored import StoredTopics
from shopwake.streaming.capture import change_capture_job
from shopwake.streaming.deployment import (
    union_documents,
    create_document_jobs,
    run_concurrently,
    snapshot_then_live_job,
)
from shopwake.streaming.publishing import (
    BrokerCapture,
    SnapshotTopics,
    StoredCapture,
    broker_publishing_job,
)
from tests.comparison import assert_same_rows, records, to_sorted_tuples
from tests.crashes import Crash, crashing
from tests.messy import generate_messy_data
from tests.shop import at, customer, to_envelope_json, to_epoch_millis, order, product

# Crash before a segment is committed, and between committing it and checkpointing progress.
CRASH_POINTS = [(Location, "rename_child", "before"), (StoredTopics, "append", "after")]


def envelopes(*changes: dict) -> dict[str, list[dict]]:
    return {
        "capture_envelopes": [
            {**change, "payload": to_envelope_json(change, ORDERS)}
            for change in changes
        ]
    }


def assert_in_key_order(published: DataFrame) -> None:
    rows = records(published)
    positions_by_key = defaultdict(list)
    assert (
        len({(row["topic"], row["partition_id"], row["msg_offset"]) for row in rows})
        == len(rows)
        > 0
    )
    for row in sorted(rows, key=lambda row: (row["seq"], row["tombstone"])):
        assert row["partition_id"] >= 0 and row["msg_offset"] >= 0
        if row["msg_key"] is not None:
            positions_by_key[row["topic"], row["msg_key"]].append(
                (row["partition_id"], row["msg_offset"])
            )
    for positions in positions_by_key.values():
        assert positions == sorted(positions) and positions[0][0] == positions[-1][0]


def test_records_are_stored_exactly_once_in_per_key_order_despite_reordering_and_crashes(
    spark, shop, tmp_path
):
    cdc_envelopes = generate_messy_data()["capture_envelopes"]
    output_dir = str(tmp_path / "topics")
    Random(0).shuffle(cdc_envelopes)
    for batch, crash_point in zip(
        (cdc_envelopes[::2], cdc_envelopes[1::2]), CRASH_POINTS
    ):
        shop.deliver({"capture_envelopes": batch})
        with crashing(*crash_point), pytest.raises(
            StreamingQueryException, match="Crash"
        ):
            broker_publishing_job(spark, shop.path, output_dir)
        published = broker_publishing_job(spark, shop.path, output_dir)

    common_columns = ["seq", "tombstone", "topic", "payload"]
    assert_same_rows(
        published.select(common_columns),
        change_capture_job(spark, shop.path).select(common_columns),
    )
    assert_in_key_order(published)


def test_tombstones_use_deleted_row_key_and_negative_seqs_get_valid_offsets(
    spark, shop, tmp_path
):
    broker_publishing_job(
        spark,
        shop.deliver(envelopes(order(-9, 7), order(-8, None))).path,
        str(tmp_path / "topics"),
    )
    published = broker_publishing_job(
        spark, shop.deliver(envelopes(order(-2, 7, "d"))).path, str(tmp_path / "topics")
    )
    assert to_sorted_tuples(
        published, "msg_offset", "msg_key", "tombstone", "arrived_at"
    ) == [
        (0, '{"id":7}', False, at(seconds=-9)),
        (2, None, False, at(seconds=-8)),
        (14, '{"id":7}', False, at(seconds=-2)),
        (15, '{"id":7}', True, at(seconds=-2)),
    ]


def test_document_jobs_produce_same_output_from_stored_and_routed_topics(
    spark, messy_dir, tmp_path
):
    publisher = StoredCapture(spark)
    stored_topic_jobs = create_document_jobs(spark)
    routed_topic_jobs = create_document_jobs(spark)
    publisher.drain(DataFolderStream(spark, messy_dir))
    run_concurrently(stored_topic_jobs, publisher.topics, interval=None)
    change_capture_job(spark, messy_dir, str(tmp_path))
    run_concurrently(
        routed_topic_jobs, RoutedTopics(spark, str(tmp_path)), interval=None
    )
    assert not any(job.result().isEmpty() for job in stored_topic_jobs)
    assert_same_rows(
        union_documents(stored_topic_jobs), union_documents(routed_topic_jobs)
    )


def test_broker_capture_fails_on_out_of_order_change_for_same_key(spark, shop):
    sent_seqs = []
    job = BrokerCapture(
        spark,
        send=lambda messages: sent_seqs.extend(row.seq for row in messages.collect()),
    )
    job.drain(DataFolderStream(spark, shop.deliver(envelopes(order(5, 1))).path))
    job.drain(DataFolderStream(spark, shop.deliver(envelopes(order(3, 2))).path))
    with pytest.raises(
        StreamingQueryException,
        match="Change 4 of row 1 in cdc.ecommerce.orders came after change 5",
    ):
        job.drain(DataFolderStream(spark, shop.deliver(envelopes(order(4, 1))).path))
    assert sent_seqs == [5, 3]


def test_publishes_snapshot_in_dependency_order_then_later_changes_exactly_once(
    spark, shop
):
    def with_commit_time(change: dict, commit_time) -> dict:
        return {
            **change,
            "__source_ts_ms": commit_time and to_epoch_millis(commit_time),
        }

    shop.dump(CUSTOMERS, at(), customer(0, 9))
    snapshot_orders = [
        order(0, 1, created_at=at(hours=1)),
        order(0, 3),
        order(0, 2),
        order(0, 4, created_at=None),
    ]
    shop.dump(ORDERS, at(microseconds=1), *snapshot_orders)
    shop.log(
        CUSTOMERS,
        with_commit_time(customer(1, 10), at()),
        with_commit_time(customer(2, 11), at(milliseconds=-1)),
    )
    shop.log(
        PRODUCTS,
        with_commit_time(product(3, 12), at(days=-9)),
        with_commit_time(product(4, 13), None),
    )
    shop.log(
        ORDERS,
        with_commit_time(order(5, 14), at()),
        *[with_commit_time(order(6, 15), at(milliseconds=1))] * 2,
    )
    job = SnapshotTopics(spark)
    job.drain(DataFolderStream(spark, shop.path))
    shop.dump(ORDERS, at(days=1), order(0, 16)).log(
        ORDERS, with_commit_time(order(6, 15), at(milliseconds=1)), order(7, 17)
    )

    published = to_sorted_tuples(
        job.drain(DataFolderStream(spark, shop.path)), "seq", "payload"
    )
    assert [json.loads(payload)["id"] for _, payload in published] == [
        9,
        4,
        2,
        3,
        1,
        10,
        12,
        15,
        17,
    ]


def test_snapshot_rows_are_not_late_and_bootstrap_state_for_live_changes(spark, shop):
    shop.dump(CUSTOMERS, at(), customer(0, 1, tier="GOLD")).dump(
        PRODUCTS, at(), product(0, 1)
    )
    shop.dump(ORDERS, at(), order(0, 1, created_at=at(hours=1)), order(0, 2))
    shop.log(ORDERS, order(5, 3), order(6, 4)).log(
        CUSTOMERS, customer(6, 1, "u", tier="SILVER")
    )
    documents = snapshot_then_live_job(spark, shop.path)
    assert to_sorted_tuples(
        documents, "output_name", "doc_id", "customer_tier", "event_time", "order_count"
    ) == [
        ("customer-360", "1", None, None, 4),
        ("enriched-orders", "1", "GOLD", at(), None),
        ("enriched-orders", "2", "GOLD", at(), None),
        ("enriched-orders", "3", "GOLD", at(seconds=5), None),
        ("enriched-orders", "4", "SILVER", at(seconds=6), None),
        ("revenue-5m", f"{to_epoch_millis(at())}_HOME", None, None, 1),
    ]
