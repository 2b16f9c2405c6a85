"""Order status transitions and stuck order detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, sha2, stack, unhex, when, zeroifnull

from shopwake.functions.text import coalesce_unknown
from shopwake.functions.times import HOUR, add_seconds, elapsed, period_start
from shopwake.functions.wire import from_millis, parse_integer
from shopwake.operators.changelog import filter_not_null, is_delete
from shopwake.operators.messages import parse_envelopes
from shopwake.operators.timeline import Timeline, previous
from shopwake.schema import OPEN_STATUSES, ORDERS
from shopwake.sinks.tables import KeyedTable
from shopwake.sources.folder import Folder, DataFolderStream
from shopwake.streaming.job import UpsertJob, deduplicate_stream

_HISTORY_SCHEMA = "id bigint, seq bigint, arrived_at timestamp, customer_id bigint, open_status string"


class StatusFlows(UpsertJob[Folder]):
    """Counts the orders and units entering and leaving each status per commit hour.

    An envelope's after image counts as entering a status and its before image as leaving one, so no per-order state is
    needed. The state holds only a digest of each payload, which is used to deduplicate redelivered envelopes.
    """

    name = "status-flows"
    schema = "hour_start timestamp, status string, entered_count bigint, left_count bigint, net_units bigint"
    keys = ("hour_start", "status")

    def stream(self, source: Folder) -> DataFrame:
        def extract_image_columns(image_name: str) -> list[Column]:
            image = col(image_name)
            return [
                when(image.isNotNull(), coalesce_unknown(image["status"])).alias(
                    f"{image_name}_status"
                ),
                zeroifnull(parse_integer(image["quantity"])).alias(
                    f"{image_name}_units"
                ),
            ]

        envelopes = parse_envelopes(
            source.envelopes(), [ORDERS.name], ["status", "quantity"]
        )
        transitions = filter_not_null(envelopes, "source_ts_ms").select(
            unhex(sha2("payload", 256)).alias("digest"),
            period_start(from_millis(col("source_ts_ms")), HOUR).alias("hour_start"),
            *extract_image_columns("before"),
            *extract_image_columns("after"),
        )
        return deduplicate_stream(transitions)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        inflow = (col("after_status"), lit(1), lit(0), col("after_units"))
        outflow = (col("before_status"), lit(0), lit(1), -col("before_units"))
        flows = stack(lit(2), *inflow, *outflow).alias(
            "status", "entered_count", "left_count", "net_units"
        )
        deltas = filter_not_null(batch.select("hour_start", flows), *self.keys)
        self.publish(self.add_up(deltas, batch_id, self.schema, self.keys), batch_id)


class StuckOrders(UpsertJob[Folder]):
    """Tracks open orders whose status has not changed for more than ``patience_hours``.

    The table stores every open order with the time it entered its current status, and ``clock`` stores the latest
    arrival time. Stuck orders are derived from the two at read time, so an order becomes stuck as the clock advances,
    without timers or rewriting the waiting times.
    """

    name = "stuck-orders"
    schema = (
        "order_id bigint, customer_id bigint, status string, waiting_since timestamp"
    )
    keys = ("order_id",)
    patience_hours = 72

    @property
    def clock(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.output}/clock",
            "log string, now timestamp",
            ["log"],
            newest_by=["now"],
        )

    def stream(self, source: Folder) -> DataFrame:
        open_status = when(
            ~is_delete() & col("status").isin(*OPEN_STATUSES), col("status")
        ).otherwise("")
        return source.log(ORDERS).select(
            "id", "seq", "arrived_at", "customer_id", open_status.alias("open_status")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        history = (
            self.state("history", _HISTORY_SCHEMA, "id")
            .add(filter_not_null(batch, "id"), batch_id)
            .after()
        )
        timeline = Timeline.fit(history, ["id"], ["seq"])
        status_changed = ~col("open_status").eqNullSafe(col("previous_status"))
        latest_statuses = (
            timeline.scan(
                timeline.drop_copies(history), previous_status=previous("open_status")
            )
            .groupBy(col("id").alias("order_id"))
            .agg(
                max_by("customer_id", "seq").alias("customer_id"),
                max_by("open_status", "seq").alias("status"),
                max_by("arrived_at", when(status_changed, col("seq"))).alias(
                    "waiting_since"
                ),
            )
        )
        self.publish(latest_statuses, batch_id, deleted=col("status") == "")
        self.clock.upsert(
            batch.agg(lit(ORDERS.name).alias("log"), F.max("arrived_at").alias("now"))
        )

    def result(self, where: Column | None = None) -> DataFrame:
        latest_arrival = self.clock.read().select(F.max("now")).scalar()
        stuck_orders = (
            super()
            .result(where)
            .filter(
                col("waiting_since")
                < add_seconds(latest_arrival, -self.patience_hours * HOUR)
            )
        )
        return stuck_orders.withColumn(
            "waiting_hours", elapsed("waiting_since", latest_arrival, HOUR)
        )


def stream_status_deltas(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Maintain hourly order and unit flows per status, computed directly from before and after images."""
    return StatusFlows(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )


def stream_stuck_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Track open orders whose status has not changed for more than three days."""
    return StuckOrders(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )
