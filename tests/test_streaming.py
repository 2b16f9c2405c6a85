"""Streaming job output must be unaffected by batch boundaries, lagging inputs, crashes and replays."""

import inspect
import shutil
from dataclasses import replace
from functools import partial
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from shopwake.catalog import discover_entry_points
from shopwake.definitions import has_definition
from shopwake.schema import CUSTOMERS, ORDERS, PRODUCTS
from shopwake.sinks.commits import GRACE_SETTING, CommitFolder
from shopwake.sinks.tables import IncrementalTable
from shopwake.sources.folder import Folder, DataFolderStream
from shopwake.streaming.customer_360 import Customer360
from shopwake.streaming.deployment import (
    JobsFailedError,
    create_document_jobs,
    run_concurrently,
)
from shopwake.streaming.job import MicroBatchJob
from shopwake.streaming.mirrors import EvolvingOrdersMirror, OrdersMirror
from shopwake.streaming.revenue import Revenue5m
from tests.comparison import assert_matches_reference_sql, records, to_sorted_tuples
from tests.crashes import Crash
from tests.messy import generate_messy_data
from tests.shop import (
    ShopDataFolder,
    at,
    customer,
    to_flat_json,
    message,
    order,
    product,
)

JOBS = discover_entry_points()
RESUMABLE_JOBS = {
    name
    for name, job in JOBS.items()
    if "checkpoint" in inspect.signature(job).parameters
}
SEPARATELY_TESTED_JOBS = {
    "audit_documents",
    "run_all_jobs",
    "snapshot_then_live_job",
    "stream_land_topics",
    "stream_revenue_5m_watermarked",
}
BATCH_INDEPENDENT_JOBS = sorted(
    filter(has_definition, RESUMABLE_JOBS - SEPARATELY_TESTED_JOBS)
)


class Deployment:
    """Test harness that runs a job with its own data, output and checkpoint folders."""

    def __init__(self, spark: SparkSession, base_dir: Path, name: str):
        self.spark = spark
        self.name = name
        self.folder = base_dir / name
        self.shop = ShopDataFolder(self.folder / "data")

    def run(self, checkpoint: str = "checkpoint") -> DataFrame:
        return JOBS[self.name](
            self.spark,
            self.shop.path,
            f"{self.folder}/output",
            f"{self.folder}/{checkpoint}",
        )

    def run_and_check(self, checkpoint: str = "checkpoint") -> None:
        assert_matches_reference_sql(self.run(checkpoint), self.name, self.shop.path)

    def run_and_crash(self, crash_folders: set[Path]) -> None:
        crash_folders.add(self.folder)
        with pytest.raises(StreamingQueryException, match="Crash"):
            self.run()
        crash_folders.remove(self.folder)


@pytest.fixture
def deploy(spark, tmp_path):
    return partial(Deployment, spark, tmp_path)


@pytest.fixture
def after_batch(monkeypatch) -> set[Path]:
    """Return a set of folders whose jobs crash after applying a batch but before checkpointing it."""
    return inject_crash_after(
        monkeypatch, MicroBatchJob, "run_batch", location="output"
    )


@pytest.fixture
def after_first_write(monkeypatch) -> set[Path]:
    return inject_crash_after(monkeypatch, CommitFolder, "commit", location="path")


@pytest.fixture
def eager_compaction(monkeypatch) -> None:
    monkeypatch.setattr(IncrementalTable, "max_commits", 2)


def inject_crash_after(
    monkeypatch, target_class: type, method_name: str, location: str
) -> set[Path]:
    original = getattr(target_class, method_name)
    crash_folders = set()

    def patched(self, *args, **kwargs):
        result = original(self, *args, **kwargs)
        if any(
            folder in crash_folders for folder in Path(getattr(self, location)).parents
        ):
            raise Crash
        return result

    monkeypatch.setattr(target_class, method_name, patched)
    return crash_folders


def split_into_three_batches(
    data: dict[str, list[dict]],
) -> list[dict[str, list[dict]]]:
    """Split the data so customers and products lag behind orders in the second batch and catch up in the third."""

    def get_batch_rows(name: str, rows: list[dict], index: int) -> list[dict]:
        bounds = (
            (0, 1, 1, 3) if name.startswith(("customer", "product")) else (0, 1, 2, 3)
        )
        return rows[len(rows) * bounds[index] // 3 : len(rows) * bounds[index + 1] // 3]

    return [
        {name: get_batch_rows(name, rows, index) for name, rows in data.items()}
        for index in range(3)
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "name", ["enriched_orders_job", "revenue_5m_job", "customer_360_job"]
)
def test_recovers_from_partially_written_batch(deploy, after_first_write, name):
    job = deploy(name)
    first, second, third = split_into_three_batches(generate_messy_data(seed=2))
    job.shop.deliver(first)
    job.run()

    job.shop.deliver(second)
    job.run_and_crash(after_first_write)

    job.shop.deliver(third)
    job.run_and_check()


def test_out_of_order_change_closes_window_earlier_and_retracts_later_orders(deploy):
    job = deploy("revenue_5m_job")
    columns = ("window_start", "order_count")
    job.shop.topic(
        ORDERS, order(1, 1), order(3, 3), order(4, 4, created_at=at(minutes=7))
    )
    assert to_sorted_tuples(job.run(), *columns) == [(at(), 2)]
    job.shop.topic(ORDERS, order(2, 2, created_at=at(minutes=6)))
    assert to_sorted_tuples(job.run(), *columns) == [(at(), 1)]


@pytest.mark.usefixtures("eager_compaction")
def test_running_job_removes_only_its_own_superseded_commits(
    spark, shop, tmp_path, configure
):
    def list_commits() -> set[Path]:
        return set(tmp_path.glob("job/**/*-since-*"))

    configure({GRACE_SETTING: "0"})
    locations = (f"{tmp_path}/job/output", f"{tmp_path}/job/checkpoint")
    source = DataFolderStream(spark, shop.topic(CUSTOMERS, customer(0, 1)).path)
    Customer360(spark, *locations).drain(source)
    prior_commits = list_commits()
    for seq in range(1, 7):
        shop.topic(ORDERS, order(seq, seq))
    profiles_df = Customer360(spark, *locations).drain(
        replace(source, max_files_per_trigger=1)
    )
    assert to_sorted_tuples(profiles_df, "order_count") == [(6,)]
    assert prior_commits < list_commits() and len(
        list_commits() - prior_commits
    ) == 2 * len(prior_commits)


def test_running_job_picks_up_new_files(spark, shop):
    job = OrdersMirror(spark)
    query = job.start(DataFolderStream(spark, shop.path), interval="200 milliseconds")
    try:
        for change, expected in [(order(1, 7), [(7,)]), (order(2, 7, "d"), [])]:
            shop.log(ORDERS, change)
            query.processAllAvailable()
            query.processAllAvailable()
            assert to_sorted_tuples(job.result(), "id") == expected
    finally:
        query.stop()


def test_each_job_runs_in_its_own_scheduler_pool(spark, shop):
    job, pools = OrdersMirror(spark), []
    job.watchers.append(
        lambda _: pools.append(
            spark.sparkContext.getLocalProperty("spark.scheduler.pool")
        )
    )
    job.drain(DataFolderStream(spark, shop.path))
    assert pools == ["orders-mirror"]
    assert spark.sparkContext.getLocalProperty("spark.scheduler.pool") is None


def test_job_failure_is_reported_without_stopping_other_jobs(spark, shop, monkeypatch):
    shop.topic(CUSTOMERS, customer(1, 1)).topic(ORDERS, order(2, 7))
    monkeypatch.setattr(Revenue5m, "apply", Mock(side_effect=Crash))
    jobs = create_document_jobs(spark)
    with pytest.raises(JobsFailedError) as exc_info:
        run_concurrently(jobs, DataFolderStream(spark, shop.path), interval=None)
    assert list(exc_info.value.failures) == ["revenue-5m"]
    assert [job.result().count() for job in jobs] == [1, 0, 1]


def test_startup_failure_does_not_stop_other_jobs(spark, shop, tmp_path):
    shop.topic(CUSTOMERS, customer(1, 1)).topic(ORDERS, order(2, 7))
    incomplete_dir = shutil.copytree(
        shop.path, tmp_path / "incomplete", ignore=shutil.ignore_patterns("product_*")
    )
    jobs = create_document_jobs(spark)
    with pytest.raises(JobsFailedError, match="revenue-5m failed: .*product_topic"):
        run_concurrently(
            jobs, DataFolderStream(spark, str(incomplete_dir)), interval=None
        )
    assert [job.result().count() for job in jobs] == [1, 0, 1]


def test_rejects_mismatched_output_and_checkpoint(spark, deploy, tmp_path):
    with pytest.raises(ValueError, match="needs its output"):
        OrdersMirror(spark, checkpoint=str(tmp_path))
    job = deploy("topic_dead_letters")
    job.run()
    with pytest.raises(FileNotFoundError, match="choose a new output"):
        job.run("fresh-checkpoint")


def test_file_sink_stores_checkpoint_with_output(spark, shop, tmp_path):
    # Two synthetic messages that cannot be decoded.
    for seq in (1, 2):
        shop.deliver({"order_topic": [message(order(seq, 7), "oops")]})
        dead_letters_df = JOBS["topic_dead_letters"](
            spark, shop.path, str(tmp_path / "letters")
        )
    assert to_sorted_tuples(dead_letters_df, "seq") == [(1,), (2,)]


def test_landed_logs_match_decoded_topics_in_order(spark, deploy, after_batch):
    job = deploy("stream_land_topics")
    first, second, third = split_into_three_batches(generate_messy_data(seed=4))
    job.shop.deliver(first)
    job.run_and_crash(after_batch)
    job.shop.deliver(second).deliver(third)
    job.run()

    for table, log in Folder(spark, f"{job.folder}/output").logs().items():
        landed, decoded = to_sorted_tuples(log.distinct()), to_sorted_tuples(
            Folder(spark, job.shop.path).changes(table)
        )
        assert landed == decoded
        assert len({row[0] for row in landed}) == len(landed)


def test_landed_logs_preserve_sequence_order_for_lagging_topic(spark, deploy):
    job = deploy("stream_land_topics")
    job.shop.topic(ORDERS, order(1, 7), order(5, 8))
    job.run()
    job.shop.topic(CUSTOMERS, customer(1, 1, tier="GOLD"))
    job.run()
    enriched_df = JOBS["enriched_order_changes"](spark, f"{job.folder}/output")
    assert to_sorted_tuples(enriched_df, "seq", "customer_tier") == [
        (1, "GOLD"),
        (5, "GOLD"),
    ]


def test_watermarked_window_is_emitted_exactly_once(deploy, after_batch):
    job = deploy("stream_revenue_5m_watermarked")
    columns = ("window_start", "category", "order_count")
    job.shop.topic(PRODUCTS, product(1, 1)).topic(
        ORDERS, order(2, 1), order(3, 2, created_at=at(seconds=305))
    )
    assert to_sorted_tuples(job.run(), *columns) == [(at(), "HOME", 1)]

    job.shop.topic(PRODUCTS, product(4, 1, "u", category="TRAVEL"))
    job.shop.topic(ORDERS, order(5, 3), order(6, 4, created_at=at(seconds=605)))
    job.run_and_crash(after_batch)
    assert to_sorted_tuples(job.run(), *columns) == [
        (at(), "HOME", 1),
        (at(minutes=5), "TRAVEL", 1),
    ]


def test_late_order_merges_two_sessions(deploy):
    job = deploy("stream_customer_sessions")
    job.shop.log(ORDERS, order(1, 1), order(2, 2, created_at=at(minutes=60)))
    assert to_sorted_tuples(job.run(), "order_count") == [(1,), (1,)]

    job.shop.log(ORDERS, order(3, 3, created_at=at(minutes=30)), order(4, 1))
    assert to_sorted_tuples(
        job.run(), "first_order_at", "last_order_at", "order_count"
    ) == [(at(), at(minutes=60), 3)]


def test_unchanged_order_is_flagged_as_stuck_when_stream_time_advances(deploy):
    job = deploy("stream_stuck_orders")
    job.shop.log(ORDERS, order(0, 1), order(1, 2, arrived_at=at(hours=72)))
    assert to_sorted_tuples(job.run()) == []

    job.shop.log(ORDERS, order(2, None, arrived_at=at(hours=72, seconds=1)))
    assert to_sorted_tuples(job.run(), "order_id", "waiting_hours") == [(1, 72)]

    job.shop.log(ORDERS, order(3, 1, "u", status="CONFIRMED", arrived_at=at(hours=73)))
    assert to_sorted_tuples(job.run()) == []


def test_audit_finds_tampered_documents(spark, deploy):
    audit = deploy("audit_documents")
    audit.shop.topic(CUSTOMERS, customer(1, 1)).topic(
        ORDERS, order(2, 1), order(3, 2), order(4, 3)
    )
    audit.run()

    tampered_df = spark.createDataFrame(
        [(1, 99), (2, 99), (9, 99)], "order_id bigint, seq bigint"
    )
    create_document_jobs(spark, f"{audit.folder}/output")[0].table.upsert(
        tampered_df, deleted=tampered_df["order_id"] == 1
    )
    assert to_sorted_tuples(audit.run()) == [
        ("customer-360", 1, 0, 0, 0),
        ("enriched-orders", 1, 1, 1, 1),
        ("revenue-5m", 0, 0, 0, 0),
    ]


def test_mirror_evolves_schema_with_over_a_thousand_new_fields(spark, shop):
    job = EvolvingOrdersMirror(spark)
    source = DataFolderStream(spark, shop.path)
    shop.topic(ORDERS, order(1, 1))
    assert "zone" not in job.drain(source).columns

    change = order(2, 2)
    fields = {f"a{i}": str(i) for i in range(1100)} | {"zone": "3"}
    shop.deliver(
        {
            "order_topic": [
                message(change, to_flat_json(change, ORDERS, Status="x", **fields))
            ]
        }
    )
    old_row, new_row = sorted(records(job.drain(source)), key=lambda row: row["id"])
    assert {name: new_row[name] for name in fields} == fields and not any(
        old_row[name] for name in fields
    )
    assert [value for name, value in new_row.items() if "status" in name] == [
        "PLACED",
        "x",
    ]


def test_new_fields_allow_arbitrary_names_and_preserve_numeric_precision(deploy):
    job = deploy("stream_mirror_new_columns")
    change = order(1, 1)
    fields = {
        "a.b `c`'": 1,
        "added": 2,
        "coupon_code": "SPRING",
        "deleted": True,
        "seq": 0,
        "": 4,
        "n" * 500: 5,
    }
    payload = to_flat_json(change, ORDERS, **fields).replace(
        "{", '{"gift_note": 12345678.90, ', 1
    )
    job.shop.deliver({"order_topic": [message(change, payload)]})
    assert to_sorted_tuples(job.run(), "id", "coupon_code", "gift_note") == [
        (1, "SPRING", "12345678.90")
    ]


def test_mirror_fails_instead_of_dropping_fields_over_column_limit(deploy, monkeypatch):
    monkeypatch.setattr("shopwake.streaming.mirrors.TOO_WIDE", 20)
    job = deploy("stream_mirror_new_columns")
    change = order(1, 1)
    job.shop.deliver(
        {
            "order_topic": [
                message(
                    change, to_flat_json(change, ORDERS, **dict.fromkeys("abcdefgh", 1))
                )
            ]
        }
    )
    with pytest.raises(StreamingQueryException, match="no table can hold them all"):
        job.run()
