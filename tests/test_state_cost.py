"""Tests that a small batch reads only the state it affects, regardless of state size, even with default settings."""

from contextlib import suppress
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from shopwake.catalog import discover_stream_jobs
from shopwake.schema import CUSTOMERS, ORDERS, PRODUCTS
from shopwake.sources.folder import DataFolderStream
from shopwake.sources.snapshot import ReplayedLogs
from shopwake.streaming.deployment import DOCUMENT_JOBS
from tests.comparison import to_sorted_tuples
from tests.shop import ShopDataFolder, at, customer, order, product

JOBS = [
    *(job.name for job in DOCUMENT_JOBS),
    "enriched-orders-refreshed",
    "customer-360-net",
    "customer-history",
]
JOBS += ["revenue-5m-booked", "revenue-5m-net", "customer-sessions"]
SMALL, LARGE = 3_000, 30_000


def count_rows_read(spark: SparkSession, job_group: str) -> int:
    """Return the number of rows a Spark job group has read from files and caches."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    rows_read = 0
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store first. They read no rows, so they can be ignored.
        with suppress(Py4JJavaError):
            rows_read += status_store.lastStageAttempt(stage_id).inputRecords()
    return rows_read


def measure_small_batch_cost(
    spark: SparkSession, data_dir: Path, job_name: str, state_size: int
) -> int:
    """Return the number of rows read by a small batch whose keys span each table's key range.

    The job's state is first seeded with ``state_size`` customers, products and orders.
    """
    shop = ShopDataFolder(data_dir)
    job = discover_stream_jobs()[job_name](spark)
    source = DataFolderStream(spark, shop.path)
    source = ReplayedLogs(source) if type(job) in DOCUMENT_JOBS else source

    def ingest_batch(keys: range, first_seq: int, hours: int, **overrides: str) -> int:
        shop.log(
            CUSTOMERS, *(customer(first_seq + key, key, **overrides) for key in keys)
        )
        shop.log(
            PRODUCTS, *(product(first_seq + key, key, **overrides) for key in keys)
        )
        foreign_keys = [
            {
                "customer_id": key * 7919 % state_size,
                "product_id": key * 6007 % state_size,
            }
            for key in keys
        ]
        orders = [
            order(first_seq + key, key, **fk_values, created_at=at(hours=hours))
            for key, fk_values in zip(keys, foreign_keys)
        ]
        shop.log(
            ORDERS,
            *orders,
            order(first_seq + state_size, -1, created_at=at(hours=hours + 1)),
        )
        query = job.start(source, interval=None)
        query.awaitTermination()
        return count_rows_read(spark, str(query.runId))

    ingest_batch(range(state_size), first_seq=0, hours=0)
    return ingest_batch(
        range(0, state_size, state_size // 5 - 1),
        first_seq=2 * state_size,
        hours=2,
        tier="GOLD",
        category="TRAVEL",
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", JOBS)
def test_batch_reads_do_not_scale_with_state_size(spark, tmp_path, name):
    default_session = spark.newSession()
    small_state_reads, large_state_reads = (
        measure_small_batch_cost(
            default_session, tmp_path / f"{name}-{size}", name, size
        )
        for size in (SMALL, LARGE)
    )
    assert (
        0 < large_state_reads < 1.5 * small_state_reads
        and large_state_reads < LARGE / 5
    )


def test_customer_history_for_hot_key_resumes_from_latest_version(spark, shop):
    changes = [customer(seq, 1, "u", city=f"City {seq}") for seq in range(LARGE + 1)]
    job = discover_stream_jobs()["customer-history"](spark)
    source = DataFolderStream(spark, shop.log(CUSTOMERS, *changes[:-1]).path)
    job.drain(source)
    shop.log(CUSTOMERS, changes[-1], changes[7])
    query = job.start(source, interval=None)
    query.awaitTermination()
    assert count_rows_read(spark, str(query.runId)) < LARGE / 50
    assert to_sorted_tuples(
        job.result().filter("is_current"), "version_no", "city"
    ) == [(LARGE + 1, f"City {LARGE}")]
