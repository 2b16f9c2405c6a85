"""Tests for topic retention and storage cleanup of the document jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shopwake.definitions import load_sql_definition
from shopwake.files import ManagedDirectory
from shopwake.plans.retention import RetainedTopics, topic_retention_job
from shopwake.schema import CUSTOMERS, ORDERS, PRODUCTS
from shopwake.sinks.commits import CommitFolder, Retention, find_obsolete_paths
from shopwake.sinks.tables import KeyedTable
from shopwake.sources.folder import Folder, DataFolderStream
from shopwake.streaming.cleanup import output_cleanup_job
from shopwake.streaming.customer_360 import Customer360
from shopwake.streaming.deployment import create_document_jobs
from shopwake.streaming.job import MicroBatchJob
from shopwake.streaming.revenue import Revenue5m
from shopwake.workspace import materialize
from tests.comparison import (
    assert_matches_reference_sql,
    records,
    run_duckdb_query,
    to_sorted_tuples,
)
from tests.crashes import Crash, crashing
from tests.messy import generate_messy_data
from tests.shop import ShopDataFolder, at, customer, order, product


def message(
    seq: int,
    hours: float,
    key: str | None,
    payload: str | None = "{}",
    partition: int = 0,
) -> dict:
    position = {"partition_id": partition, "msg_offset": seq * 10}
    return {
        "seq": seq,
        "arrived_at": at(hours=hours),
        **position,
        "msg_key": key,
        "payload": payload,
    }


def read_column_from_disk(
    directory: Path | str, column: str, pattern: str = "part-*"
) -> list:
    """Return a column's sorted values from all matching Parquet files under a directory, bypassing shopwake."""
    return sorted(
        value
        for file in Path(directory).rglob(pattern)
        for value in pq.read_table(file)[column].to_pylist()
    )


@pytest.fixture
def ageing(shop) -> str:
    """Write an order topic with messages of varying age and return its data directory.

    Only the keys ``lost`` and ``alone`` end with a non-tombstone and have no message at or after ``at()``.
    """
    messages = [
        message(1, -3, "lost"),
        message(2, -3, "deleted"),
        message(3, -2, "deleted", None),
        message(4, -2, None),
        message(5, 0, "overtaken"),
        message(6, -1, "overtaken"),
        message(7, 1, "new", "broken"),
        message(8, -1, "alone", partition=1),
    ]
    return shop.deliver({"order_topic": messages}).path


EXPECTED_AFTER_ONE_DAY = [
    ("orders", 0, 5, 2, 50, 71, 1),
    ("orders", 1, 1, 0, 81, 81, 1),
]


def test_retention_deletes_expired_messages_and_is_idempotent(spark, ageing, tmp_path):
    topics_dir = tmp_path / "topics"
    source_messages = records(Folder(spark, ageing).messages(ORDERS))
    assert (
        to_sorted_tuples(
            topic_retention_job(spark, ageing, str(topics_dir), now=at(days=1))
        )
        == EXPECTED_AFTER_ONE_DAY
    )
    assert read_column_from_disk(topics_dir, "seq", "*_topic.parquet/part-*") == [5, 7]
    retained_df = Folder(
        spark, RetainedTopics(spark, str(topics_dir)).data_dir
    ).messages(ORDERS)
    assert records(retained_df) == [source_messages[4], source_messages[6]]

    paths_before = set(topics_dir.rglob("*"))
    assert (
        to_sorted_tuples(
            topic_retention_job(spark, ageing, str(topics_dir), now=at(days=1))
        )
        == EXPECTED_AFTER_ONE_DAY
    )
    assert set(topics_dir.rglob("*")) == paths_before
    assert records(Folder(spark, ageing).messages(ORDERS)) == source_messages


def test_retention_recovers_from_crash_and_lists_prior_run_files_without_deleting_them(
    spark, ageing, tmp_path
):
    topics_dir = str(tmp_path / "topics")
    topic_retention_job(spark, ageing, topics_dir, now=at(hours=22))
    with crashing(Folder, "append_messages", "after"), pytest.raises(Crash):
        topic_retention_job(spark, ageing, topics_dir, now=at(days=1))
    assert (
        to_sorted_tuples(topic_retention_job(spark, ageing, topics_dir, now=at(days=1)))
        == EXPECTED_AFTER_ONE_DAY
    )
    assert [Path(path).exists() for path in find_obsolete_paths(spark, topics_dir)] == [
        True,
        True,
    ]


def test_cleanup_keeps_one_version_per_document_and_preserves_results(
    spark, messy_dir, tmp_path
):
    topics = {
        name: rows
        for name, rows in generate_messy_data().items()
        if name.endswith("_topic")
    }
    cutoff_seq = min(
        row["seq"]
        for rows in topics.values()
        for row in rows
        if row["arrived_at"] >= at(hours=2)
    )
    early_messages = {
        name: [row for row in rows if row["seq"] < cutoff_seq]
        for name, rows in topics.items()
    }
    stage_dirs = {
        "stopped": ShopDataFolder(tmp_path / "early").deliver(early_messages).path,
        "resumed": messy_dir,
    }
    locations = str(tmp_path / "output"), str(tmp_path / "checkpoint")

    report = output_cleanup_job(spark, messy_dir, *locations)
    assert to_sorted_tuples(report.drop("freed_bytes")) == sorted(
        (stage, row["output_name"], row["document_count"], row["document_count"])
        for stage, data_dir in stage_dirs.items()
        for row in records(
            run_duckdb_query(load_sql_definition("run_all_jobs"), data_dir)
        )
    )
    assert report.filter("stage = 'resumed' AND freed_bytes > 0").count() == 3
    assert [
        path for location in locations for path in find_obsolete_paths(spark, location)
    ] == []
    for job in create_document_jobs(spark, *locations):
        assert_matches_reference_sql(
            job.result(), f"{job.name.replace('-', '_')}_job", messy_dir
        )
        assert (
            len(read_column_from_disk(job.output, job.keys[0])) == job.result().count()
        )
    customer_ids = to_sorted_tuples(
        spark.read.parquet(f"{locations[1]}/customer-360/state/spend/*"), "customer_id"
    )
    assert len(customer_ids) == len(set(customer_ids))


def test_cleanup_purges_deleted_documents_after_grace_period_and_keeps_unrelated_files(
    spark, shop, tmp_path
):
    job = Revenue5m(spark, str(tmp_path / "output"))
    source = DataFolderStream(spark, shop.path)
    shop.topic(ORDERS, order(1, 1), order(2, 2, created_at=at(hours=1)))
    job.drain(source)
    shop.topic(PRODUCTS, product(3, 1))
    job.drain(source)
    Path(job.output, "notes.txt").write_text("not the job's")

    assert job.clean(grace_seconds=3600) == 0
    assert read_column_from_disk(job.output, "category") == [
        "HOME",
        "HOME",
        "UNKNOWN",
        "UNKNOWN",
    ]
    assert job.clean() > 0
    assert read_column_from_disk(job.output, "category") == ["HOME"]
    assert Path(job.output, "notes.txt").exists()


def test_cleanup_is_crash_safe_and_can_run_before_batch_retry(spark, shop, tmp_path):
    job = Customer360(spark, str(tmp_path / "output"))
    source = DataFolderStream(spark, shop.path)
    shop.topic(CUSTOMERS, customer(1, 1)).topic(ORDERS, order(2, 1))
    job.drain(source)
    shop.topic(ORDERS, order(3, 2))
    with crashing(MicroBatchJob, "run_batch", "after"), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        job.drain(source)
    job.clean()
    assert to_sorted_tuples(job.drain(source), "order_count") == [(2,)]

    for crash_point in (
        (CommitFolder, "commit", "after"),
        (ManagedDirectory, "remove", "before"),
        (ManagedDirectory, "remove", "after"),
    ):
        with crashing(*crash_point), pytest.raises(Crash):
            job.clean()
        assert to_sorted_tuples(job.result(), "order_count") == [(2,)]
    job.clean()
    assert read_column_from_disk(job.output, "order_count") == [2]
    shop.topic(ORDERS, order(4, 3))
    assert to_sorted_tuples(job.drain(source), "order_count") == [(3,)]


def test_tombstone_survives_compaction_and_blocks_stale_upsert(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, seq bigint", ["id"], ["seq"])
    tombstone_df = spark.createDataFrame([(1, 5)], "id bigint, seq bigint")
    table.upsert(tombstone_df.withColumn("seq", tombstone_df.seq - 2))
    table.upsert(tombstone_df, deleted=tombstone_df.id == 1)
    table.consolidate()
    table.upsert(tombstone_df.withColumn("seq", tombstone_df.seq - 1))
    assert table.read().isEmpty()


def test_intermediate_tables_are_deleted_after_batch_completes(spark):
    with Retention(spark, grace_seconds=0).in_charge():
        file = Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.exists()
