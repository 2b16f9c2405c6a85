"""Short-term customer activity: shopping sessions and orders placed within an hour of sign-up.

These jobs accept arbitrarily late data. That rules out Spark's streaming session windows and stream-stream joins,
which need a watermark to bound their state and process all of a customer's rows in one task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lag, lit

from shopwake.functions.money import TOTAL_TYPE, total
from shopwake.functions.times import HOUR, MINUTE, add_seconds, elapsed, period_start
from shopwake.operators.changelog import (
    filter_not_null,
    filter_source_table,
    union_all,
    union_tables,
)
from shopwake.operators.joins import join_dimension
from shopwake.schema import CREATE, CUSTOMERS, ORDERS, Table
from shopwake.sinks.tables import AppendLog
from shopwake.sources.folder import Folder, DataFolderStream
from shopwake.streaming.job import MicroBatchJob, UpsertJob, deduplicate_stream

SESSION_GAP_SECONDS = 30 * MINUTE
SIGNUP_WINDOW_SECONDS = HOUR

_SIGNUPS_SCHEMA = "period timestamp, customer_id bigint, signed_up_at timestamp"
_PLACED_ORDERS_SCHEMA = (
    "period timestamp, customer_id bigint, order_id bigint, ordered_at timestamp"
)
_MATCHES_SCHEMA = "customer_id bigint, signed_up_at timestamp, order_id bigint, ordered_at timestamp, seconds_to_order bigint"


class CustomerSessions(UpsertJob[Folder]):
    """Sessionizes each customer's new orders. An inactivity gap of more than 30 minutes ends a session.

    Orders in the same 30-minute tumbling window (slot) always share a session, so state holds one aggregate per
    customer and slot. Sessions are built from these: at most 48 rows per customer per day, regardless of order volume.
    """

    name = "customer-sessions"
    schema = (
        "customer_id bigint, first_order_at timestamp, last_order_at timestamp, order_count bigint, "
        f"total_amount {TOTAL_TYPE}"
    )
    keys = ("customer_id", "first_order_at")
    replay_replaces = True

    def stream(self, source: Folder) -> DataFrame:
        orders = filter_not_null(_read_create_events(source, ORDERS), "customer_id")
        return deduplicate_stream(
            orders.select("id", "customer_id", "created_at", "total_amount")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        orders = batch.withColumns(
            {
                "slot": period_start("created_at", SESSION_GAP_SECONDS),
                "first_order_at": col("created_at"),
                "last_order_at": col("created_at"),
                "order_count": lit(1),
            }
        )
        slots = self.state(
            "slots",
            f"{self.schema}, slot timestamp",
            "customer_id",
            lambda df: _merge_order_spans(df, "slot"),
        )
        old_sessions, new_sessions = map(
            _sessionize,
            slots.add(_merge_order_spans(orders, "slot"), batch_id).before_and_after(),
        )
        upserts = new_sessions.join(
            old_sessions, [*self.keys, "order_count"], "left_anti"
        )
        deleted_keys = old_sessions.join(
            new_sessions, list(self.keys), "left_anti"
        ).select(*self.keys)
        self.publish(
            union_all([upserts, deleted_keys]),
            batch_id,
            deleted=col("order_count").isNull(),
        )


class SignupOrders(MicroBatchJob[Folder]):
    """Joins new customers to the orders they place within an hour of sign-up, regardless of arrival order.

    Both sides are binned by hour, and each sign-up is exploded into the two bins its first hour overlaps. Joining on
    customer and hour limits candidates to orders near the sign-up and lets lookups skip the files of other hours.
    """

    name = "signup-orders"

    @property
    def log(self) -> AppendLog:
        return AppendLog(
            self.spark,
            self.output,
            _MATCHES_SCHEMA,
            ["ordered_at", "order_id", "customer_id", "signed_up_at"],
        )

    def stream(self, source: Folder) -> DataFrame:
        period = period_start("created_at", SIGNUP_WINDOW_SECONDS)
        signups = _read_create_events(source, CUSTOMERS).select(
            explode(array(period, add_seconds(period, SIGNUP_WINDOW_SECONDS))).alias(
                "period"
            ),
            col("id").alias("customer_id"),
            col("created_at").alias("signed_up_at"),
        )
        orders = filter_not_null(
            _read_create_events(source, ORDERS), "customer_id"
        ).select(
            period.alias("period"),
            "customer_id",
            col("id").alias("order_id"),
            col("created_at").alias("ordered_at"),
        )
        return union_tables({CUSTOMERS: signups, ORDERS: orders})

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        signups = self.state("signups", _SIGNUPS_SCHEMA, "period").add(
            filter_source_table(batch, CUSTOMERS).distinct(), batch_id
        )
        orders = self.state("orders", _PLACED_ORDERS_SCHEMA, "period").add(
            filter_source_table(batch, ORDERS).distinct(), batch_id
        )

        join_keys = ["period", "customer_id"]
        candidate_signups = signups.added.unionByName(
            signups.stored_with(orders.added.select(join_keys))
        )
        candidate_orders = orders.added.unionByName(
            orders.stored_with(signups.added.select(join_keys))
        )
        matches = (
            join_dimension(
                candidate_orders, candidate_signups.distinct(), join_keys, "inner"
            )
            .filter(
                col("ordered_at").between(
                    col("signed_up_at"),
                    add_seconds("signed_up_at", SIGNUP_WINDOW_SECONDS),
                )
            )
            .drop("period")
            .distinct()
        )
        self.log.append_new(
            matches.withColumn(
                "seconds_to_order", elapsed("signed_up_at", "ordered_at")
            )
        )

    def result(self) -> DataFrame:
        return self.log.read()


def _read_create_events(source: Folder, table: Table) -> DataFrame:
    return filter_not_null(source.log(table), "id", "created_at").filter(
        col("op") == CREATE
    )


def _merge_order_spans(spans: DataFrame, group_column: str) -> DataFrame:
    """Merge partial order aggregates by customer and ``group_column``."""
    return spans.groupBy("customer_id", group_column).agg(
        F.min("first_order_at").alias("first_order_at"),
        F.max("last_order_at").alias("last_order_at"),
        F.sum("order_count").alias("order_count"),
        total("total_amount").alias("total_amount"),
    )


def _sessionize(slots: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    exceeds_gap = col("first_order_at") > add_seconds(
        lag("last_order_at").over(customer_window), SESSION_GAP_SECONDS
    )
    with_gap_flag = slots.withColumn("after_pause", exceeds_gap)
    with_session_id = with_gap_flag.withColumn(
        "session", count_if("after_pause").over(customer_window)
    )
    return _merge_order_spans(with_session_id, "session").drop("session")


def stream_customer_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Maintain each customer's shopping sessions for analyzing baskets and order bursts."""
    return CustomerSessions(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )


def stream_signup_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Join new customers to the orders they place within an hour of sign-up."""
    return SignupOrders(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )
