"""Tests for output tables and the shared folder for intermediate results."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shopwake.files import Location, ManagedDirectory
from shopwake.plans.replicas import daily_net_changes, erase_deleted_customers
from shopwake.plans.revenue import revenue_5m_backfill
from shopwake.schema import ORDERS
from shopwake.sinks.commits import CommitFolder
from shopwake.sinks.tables import (
    AppendLog,
    EarliestRecordLog,
    KeyedTable,
    load_table,
    save_table,
)
from shopwake.workspace import materialize, materialize_only_result, get_shared_folder
from tests.comparison import records, to_sorted_tuples
from tests.shop import ShopDataFolder, at, order

SCHEMA = "id bigint, version bigint, text string"


def test_stale_upserts_do_not_override_newer_versions_or_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], newest_by=["version"])
    batches = [
        [(1, 5, "a"), (2, 1, "b"), (3, 1, "c")],
        [(2, 3, None), (3, 1, "again")],
        [(1, 4, "old"), (2, 2, "old")],
    ]
    for batch in batches:
        table.upsert(spark.createDataFrame(batch, SCHEMA), deleted=col("text").isNull())
    assert to_sorted_tuples(table.read()) == [(1, 5, "a"), (3, 1, "again")]


def test_compaction_limits_commit_count_and_keeps_open_reads_valid(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.max_commits = 3
    table.upsert(spark.range(4).withColumn("version", lit(-1)))
    snapshot_df = table.read()
    for version in range(8):
        table.upsert(
            spark.range(1).select(
                lit(version % 3).alias("id"), lit(version).alias("version")
            )
        )
        assert len(table.folder.live()) <= 3
    assert to_sorted_tuples(table.read(), "id", "version") == [
        (0, 6),
        (1, 7),
        (2, 5),
        (3, -1),
    ]
    assert to_sorted_tuples(snapshot_df, "version") == [(-1,)] * 4
    assert len(table.folder.obsolete()) + len(table.folder.live()) == len(
        list(tmp_path.iterdir())
    )


def test_small_upserts_do_not_rewrite_a_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.max_commits = 3
    table.upsert(spark.range(100_000))
    (base_commit,) = table.folder.live()
    for key in range(5):
        table.upsert(spark.range(key, key + 1), deleted=lit(True))
    assert table.folder.live()[0] == base_commit
    assert table.read().count() == 100_000 - 5


def test_incomplete_write_is_not_visible_to_readers(spark, tmp_path):
    path = str(tmp_path / "odd [name], {here}")
    save_table(spark.range(2), path)
    with pytest.raises(RuntimeError, match="_SUCCESS"):
        CommitFolder(spark, path).commit(
            lambda folder: Path(folder).mkdir(), "full", since=0
        )
    assert to_sorted_tuples(load_table(spark, path)) == [(0,), (1,)]
    save_table(spark.range(1), path)
    assert to_sorted_tuples(load_table(spark, path)) == [(0,)]


def test_append_log_deduplicates_across_batches(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), SCHEMA, identity=["id", "text"], probe=["id"])
    log.append_new(spark.createDataFrame([(1, 1, "a"), (None, 1, None)], SCHEMA))
    log.append_new(
        spark.createDataFrame([(1, 2, "a"), (1, 2, "b"), (None, 2, None)], SCHEMA)
    )
    assert to_sorted_tuples(log.read()) == [(None, 1, None), (1, 1, "a"), (1, 2, "b")]


def test_rerun_overwrites_only_the_target_date_partition(spark, shop, tmp_path):
    output = str(tmp_path / "feed")
    daily_net_changes(
        spark,
        shop.log(ORDERS, order(1, 1), order(2, 2, arrived_at=at(days=1))).path,
        output,
    )
    shop.log(ORDERS, order(3, 1, "d"), order(4, 3, arrived_at=at(days=1)))
    assert to_sorted_tuples(
        daily_net_changes(spark, shop.path, output, date(2025, 5, 5)), "order_id"
    ) == [(2,)]
    assert to_sorted_tuples(
        daily_net_changes(spark, shop.path, output, date(2025, 5, 6)), "order_id"
    ) == [(2,), (3,)]
    stored_rows = sorted(
        (row["change_date"], row["order_id"]) for row in records(pq.read_table(output))
    )
    assert stored_rows == [("2025-05-06", 2), ("2025-05-06", 3)]


def test_rerun_preserves_unmanaged_and_superseded_files(spark, shop, tmp_path):
    output = tmp_path / "feed"
    daily_net_changes(spark, shop.log(ORDERS, order(1, 1)).path, str(output))
    (output / "_notes.txt").write_text("kept")
    names_before = {path.name for path in output.rglob("*")}
    daily_net_changes(spark, shop.path, str(output))
    assert names_before < {path.name for path in output.rglob("*")}
    assert {path.name for path in output.iterdir()} == {
        "_notes.txt",
        "_superseded",
        "change_date=2025-05-05",
    }


def test_erasure_rejects_existing_output(spark, shop, tmp_path):
    erase_deleted_customers(spark, shop.path, str(tmp_path / "cleaned"))
    with pytest.raises(FileExistsError, match="new folder"):
        erase_deleted_customers(spark, shop.path, str(tmp_path / "cleaned"))


def test_earliest_record_log_keeps_lowest_seq_per_key(spark, tmp_path):
    log = EarliestRecordLog(
        spark, str(tmp_path), "id bigint, seq bigint", identity=["id"]
    )
    for batch in ([(1, 5), (2, 6)], [(1, 3), (2, 7)], [(1, 3)], [(1, 2), (None, 8)]):
        log.append_new(spark.createDataFrame(batch, "id bigint, seq bigint"))
    assert to_sorted_tuples(log.read(), "id", "seq") == [(None, 8), (1, 2), (2, 6)]


def test_intermediate_tables_are_deleted_after_result_is_materialized(spark):
    source_df = materialize(spark.range(3))
    intermediate_dfs = []

    def double_ids() -> DataFrame:
        intermediate_dfs.append(materialize(source_df))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    assert to_sorted_tuples(materialize_only_result(double_ids)) == [(0,), (2,), (4,)]
    assert (
        source_df.count() == 3
        and not Location(spark, intermediate_dfs[0].inputFiles()[0]).exists()
    )


def test_managed_directory_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path), Mock())


def test_backfill_overwrites_only_recomputed_windows(spark, tmp_path):
    output = str(tmp_path / "revenue")
    full_input = ShopDataFolder(tmp_path / "whole").log(
        ORDERS, order(1, 1), order(2, 2, created_at=at(hours=1))
    )
    corrected_input = ShopDataFolder(tmp_path / "corrected").log(
        ORDERS, order(1, 1, amount="3")
    )
    revenue_5m_backfill(spark, full_input.path, output)
    windows_df = revenue_5m_backfill(spark, corrected_input.path, output)
    assert to_sorted_tuples(windows_df, "window_start", "total_revenue") == [
        (at(), 3.0),
        (at(hours=1), 10.0),
    ]


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    get_shared_folder(
        SimpleNamespace(
            sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
        )
    )
    spark_context.setCheckpointDir.assert_called_once_with("hdfs:///shared")
