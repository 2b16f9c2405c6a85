"""End-to-end latency from a database commit to a visible document.

While the document jobs run, a :class:`FreshnessMonitor` records a receipt for each batch: its message range and the
time its writes finished. The report joins these receipts to the changes. A change's latency is the total time from its
commit to the end of that write, and has four components:

* *capture*: from the commit to the arrival of the message;
* *hold*: until the arrival of a message that the job depends on, such as the one that closes the window;
* *downtime*: until the job was running;
* *job*: from then until the write has finished.

Changes delayed by an outage or replayed from recorded topics therefore do not count as fresh. The report also includes
the latency excluding downtime, which shows what a live run would have achieved.
"""

import threading
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    percentile_approx,
    struct,
    unix_millis,
    when,
    zeroifnull,
)

from shopwake.functions.times import HOUR, timestamp_literal, period_start
from shopwake.operators.asof import asof_join
from shopwake.operators.changelog import (
    filter_not_null,
    is_delete,
    filter_source_table,
    union_all,
    union_tables,
)
from shopwake.operators.joins import join_dimension
from shopwake.operators.lateness import compute_closing_seqs, compute_watermark_advances
from shopwake.plans.estimates import QUANTILE_ACCURACY
from shopwake.plans.revenue import LATENESS_SECONDS, WINDOW_SECONDS
from shopwake.plans.rules import is_counted
from shopwake.schema import CUSTOMERS, ORDERS, PRODUCTS, Table
from shopwake.sinks.commits import Retention
from shopwake.sinks.tables import AppendLog
from shopwake.sources.folder import Folder, DataFolderStream
from shopwake.sources.snapshot import ReplayedLogs
from shopwake.sources.topics import TopicSource
from shopwake.streaming.customer_360 import Customer360
from shopwake.streaming.deployment import create_document_jobs, run_concurrently
from shopwake.streaming.enriched_orders import EnrichedOrders
from shopwake.streaming.job import MicroBatchJob
from shopwake.streaming.landing import LandedLogs
from shopwake.streaming.revenue import Revenue5m
from shopwake.workspace import materialize, new_folder_path

TARGET_SECONDS = 10

RECEIPT_SCHEMA = (
    "output_name string, source_table string, seq bigint, last_seq bigint, running_since timestamp, "
    "visible_at timestamp"
)
_DECODED_COLUMNS = {
    ORDERS: ("id", "customer_id", "product_id", "status", "created_at"),
    CUSTOMERS: ("id",),
    PRODUCTS: ("id",),
}
_CHANGE_OUTCOMES = ("shown", "waiting", "late", "ignored")


class FreshnessMonitor:
    """Records batch receipts of running jobs in a small table under their ``output``, and reports on freshness."""

    def __init__(self, spark: SparkSession, output: str):
        key_columns = ["output_name", "source_table", "seq"]
        self.receipts = AppendLog(
            spark, f"{output}/receipts", RECEIPT_SCHEMA, key_columns, probe=["seq"]
        )
        self._retention = Retention(spark)
        self._writing = threading.Lock()

    def watch(self, jobs: Sequence[MicroBatchJob]) -> None:
        """Register a callback on each job to record its receipts. Call this just before starting the jobs."""
        for job in jobs:
            job.watchers.append(partial(self._note, job.name, datetime.now(UTC)))

    def report(
        self, source: TopicSource, target_seconds: float = TARGET_SECONDS
    ) -> DataFrame:
        """Return freshness metrics for all messages in ``source``, which is read as a batch."""
        changes = {
            table: source.changes(table.only(columns))
            for table, columns in _DECODED_COLUMNS.items()
        }
        return build_freshness_report(changes, self.receipts.read(), target_seconds)

    def _note(
        self, output_name: str, running_since: datetime, batch: DataFrame
    ) -> None:
        receipts = batch.groupBy("source_table").agg(
            lit(output_name).alias("output_name"),
            F.min("seq").alias("seq"),
            F.max("seq").alias("last_seq"),
            timestamp_literal(running_since).alias("running_since"),
            timestamp_literal(datetime.now(UTC)).alias("visible_at"),
        )
        with self._writing, self._retention.in_charge():
            self.receipts.append_new(receipts)


def build_freshness_report(
    changes: Mapping[Table, DataFrame], receipts: DataFrame, target_seconds: float
) -> DataFrame:
    """Aggregate change outcomes and the latency of visible changes by output, source table and arrival hour.

    A change is ``shown``, still ``waiting``, dropped as ``late``, or ``ignored`` by the output's rules. It is
    ``fresh`` if it was shown within ``target_seconds``. Without a commit time, latency is measured from arrival.
    """
    output_changes = _map_changes_to_outputs(changes).withColumns(
        {
            "feed": concat_ws("/", "output_name", "release.source_table"),
            "release_seq": col("release.seq"),
        }
    )
    batches = receipts.select(
        concat_ws("/", "output_name", "source_table").alias("feed"),
        col("seq").alias("release_seq"),
        "seq",
        struct("last_seq", "running_since", "visible_at").alias("receipt"),
    )
    outcome = (
        when(~col("relevant").eqNullSafe(True), "ignored")
        .when(col("late"), "late")
        .when(col("release_seq") <= col("receipt.last_seq"), "shown")
        .otherwise("waiting")
    )
    arrival_ms = unix_millis("message.arrived_at")
    release_ms = unix_millis("release.arrived_at")
    processing_start_ms = greatest(release_ms, unix_millis("receipt.running_since"))
    delay_components = {
        "capture_ms": zeroifnull(arrival_ms - col("source_ts_ms")),
        "hold_ms": release_ms - arrival_ms,
        "downtime_ms": processing_start_ms - release_ms,
        "job_ms": unix_millis("receipt.visible_at") - processing_start_ms,
    }
    delay_columns = {**delay_components, "delay_ms": sum(delay_components.values())}
    delay_without_downtime = col("delay_ms") - col("downtime_ms")
    quantiles = percentile_approx("delay_ms", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        asof_join(
            materialize(output_changes), batches, "feed", "release_seq", "receipt"
        )
        .withColumn("fate", outcome)
        .withColumns(
            {
                name: when(col("fate") == "shown", delay)
                for name, delay in delay_columns.items()
            }
        )
        .groupBy(
            "output_name",
            "message.source_table",
            period_start("message.arrived_at", HOUR).alias("hour_start"),
        )
        .agg(
            count("*").alias("change_count"),
            *(
                count_if(col("fate") == name).alias(f"{name}_count")
                for name in _CHANGE_OUTCOMES
            ),
            count_if(col("delay_ms") <= target_seconds * 1000).alias("fresh_count"),
            quantiles[0].alias("p50_delay_ms"),
            quantiles[1].alias("p95_delay_ms"),
            F.max("delay_ms").alias("max_delay_ms"),
            *(avg(name).alias(f"avg_{name}") for name in delay_components),
            F.max("downtime_ms").alias("max_downtime_ms"),
            count_if(delay_without_downtime <= target_seconds * 1000).alias(
                "fresh_without_downtime_count"
            ),
            percentile_approx(delay_without_downtime, 0.95, QUANTILE_ACCURACY).alias(
                "p95_delay_without_downtime_ms"
            ),
        )
    )


def _map_changes_to_outputs(changes: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per change and output it can affect. ``release`` is the message that lets it become visible."""
    all_changes = union_tables(changes).select(
        *("source_table", "seq", "source_ts_ms", "op", *_DECODED_COLUMNS[ORDERS]),
        struct("seq", "arrived_at", "source_table").alias("message"),
    )
    all_changes = materialize(all_changes.distinct())
    orders = filter_source_table(all_changes, ORDERS)
    customers = filter_source_table(all_changes, CUSTOMERS).withColumn(
        "customer_id", col("id")
    )
    products = filter_source_table(all_changes, PRODUCTS).withColumn(
        "product_id", col("id")
    )

    closing_messages = compute_closing_seqs(
        materialize(
            compute_watermark_advances(orders, WINDOW_SECONDS, [LATENESS_SECONDS])
        )
    ).join(
        orders.select(col("seq").alias("closing_seq"), col("message").alias("needs")),
        "closing_seq",
    )
    windowed = orders.withColumn(
        "window_start", period_start("created_at", WINDOW_SECONDS)
    )
    windowed = windowed.join(materialize(closing_messages), "window_start", "left")
    is_sale = is_counted() & col("created_at").isNotNull()
    sales = windowed.filter(is_sale & (col("seq") < col("closing_seq"))).withColumn(
        "message", col("needs")
    )

    def join_first_dependency(
        df: DataFrame, dependencies: DataFrame, key: str
    ) -> DataFrame:
        return join_dimension(
            df,
            filter_not_null(dependencies, key)
            .groupBy(key)
            .agg(F.min("message").alias("needs")),
            [key],
        )

    def map_to_output(
        job: type[MicroBatchJob],
        df: DataFrame,
        relevant: Column,
        late: Column | bool = False,
    ) -> DataFrame:
        return df.select(
            lit(job.name).alias("output_name"),
            "seq",
            "source_ts_ms",
            "message",
            when(col("needs").isNotNull(), greatest("message", "needs")).alias(
                "release"
            ),
            relevant.alias("relevant"),
            lit(late).alias("late"),
        )

    has_id = col("id").isNotNull()
    has_customer = col("customer_id").isNotNull()
    return union_all(
        [
            map_to_output(
                EnrichedOrders, orders.withColumn("needs", col("message")), ~is_delete()
            ),
            map_to_output(
                Revenue5m, windowed, is_sale, late=col("seq") > col("closing_seq")
            ),
            map_to_output(
                Revenue5m, join_first_dependency(products, sales, "product_id"), has_id
            ),
            map_to_output(
                Customer360,
                join_first_dependency(orders, customers, "customer_id"),
                is_counted() & has_customer,
            ),
            map_to_output(
                Customer360,
                join_first_dependency(
                    customers, orders.filter(is_counted()), "customer_id"
                ),
                has_id,
            ),
        ]
    )


def stream_output_freshness(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Run and monitor the three document jobs, and report whether each change became visible within seconds.

    The topics are also landed under ``output``, so that later runs decode only new messages.
    """
    output = output or new_folder_path(spark, "documents")
    jobs = create_document_jobs(spark, output, checkpoint)
    monitor = FreshnessMonitor(spark, output)
    landing_job = LandedLogs(spark, f"{output}/{LandedLogs.name}")
    monitor.watch(jobs)
    run_concurrently(
        [*jobs, landing_job], DataFolderStream(spark, data_dir), interval=None
    )
    return monitor.report(ReplayedLogs(Folder(spark, landing_job.output)))
