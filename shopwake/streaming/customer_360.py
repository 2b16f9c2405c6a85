"""Incrementally maintained customer profiles, both as reported and net of later changes."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, shiftright, zeroifnull

from shopwake.operators.changelog import (
    filter_not_null,
    newest_per_key,
    filter_source_table,
    union_all,
)
from shopwake.plans.profiles import (
    PROFILE_COLUMNS,
    PROFILE_INPUTS,
    PURCHASE_COLUMNS,
    SPEND_FIELDS,
    get_latest_profiles,
    merge_profile_versions,
    merge_spend,
    build_profile_columns,
    count_profile_versions,
    compute_reported_spend,
    aggregate_spend,
)
from shopwake.plans.rules import is_live
from shopwake.schema import CUSTOMERS, ORDERS
from shopwake.sources.folder import Folder, DataFolderStream
from shopwake.sources.topics import TopicSource
from shopwake.streaming.job import (
    Source,
    UpsertJob,
    union_log_streams,
    union_topic_streams,
)
from shopwake.streaming.state import StateChange

_SPEND_SCHEMA = f"customer_id bigint, {SPEND_FIELDS}"
_PROFILES_SCHEMA = f"customer_id bigint, {CUSTOMERS.only(PROFILE_COLUMNS).ddl}, versions bigint, profile_seq bigint"
_BLOCKS_SCHEMA = f"customer_id bigint, block bigint, batch_id bigint, {SPEND_FIELDS}"

# Orders whose ids differ only in this many low bits share a block.
_BLOCK_BITS = 20


class _ProfileJob(UpsertJob[Source]):
    """Base class for jobs that upsert customer profiles with a ``computed_at`` timestamp."""

    schema = (
        "customer_id bigint, email string, full_name string, city string, tier string, total_spend double, "
        "order_count bigint, avg_order_value double, last_order_time timestamp, preferred_channel string, "
        "computed_at timestamp"
    )
    keys = ("customer_id",)

    def result(self, where: Column | None = None) -> DataFrame:
        return super().result(where).drop("computed_at")


class Customer360(_ProfileJob[TopicSource]):
    """Maintains as-reported profiles: each qualifying order change adds to the customer's totals, with no retractions.

    State holds one spend aggregate per customer and a version count per distinct profile. Orders are not stored.
    """

    name = "customer-360"

    def stream(self, source: TopicSource) -> DataFrame:
        return union_topic_streams(source, PROFILE_INPUTS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = self.cached(batch)
        spend = self.state(
            "spend",
            _SPEND_SCHEMA,
            "customer_id",
            lambda df: merge_spend(df, "customer_id"),
        )
        spend = spend.add(
            compute_reported_spend(filter_source_table(batch, ORDERS)), batch_id
        )
        profiles = self.state(
            "profiles", _PROFILES_SCHEMA, "customer_id", merge_profile_versions
        )
        profiles = profiles.add(
            count_profile_versions(filter_source_table(batch, CUSTOMERS)), batch_id
        )

        updated_profiles = get_latest_profiles(
            spend.after(profiles.added), profiles.after(spend.added)
        )
        self.publish(
            updated_profiles.withColumn("computed_at", current_timestamp()), batch_id
        )


class NetCustomer360(_ProfileJob[Folder]):
    """Maintains profiles of current customers from their live orders, counting each order once.

    The last order time and channel cannot be retracted by subtraction, so they are recomputed. To avoid rescanning
    all orders of a high-volume customer, partial aggregates are stored per block of order ids: a change recomputes
    only its block, and the customer's blocks are then merged into the profile.
    """

    name = "customer-360-net"
    replay_replaces = True

    def stream(self, source: Folder) -> DataFrame:
        return union_log_streams(
            source, {ORDERS: ("status", *PURCHASE_COLUMNS), CUSTOMERS: PROFILE_COLUMNS}
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        orders = self.track_rows(batch, batch_id, ORDERS, ("status", *PURCHASE_COLUMNS))
        customers = self.track_rows(batch, batch_id, CUSTOMERS, PROFILE_COLUMNS)
        get_latest_blocks = partial(
            newest_per_key, keys=["customer_id", "block"], order=["batch_id"]
        )
        blocks = self.state("blocks", _BLOCKS_SCHEMA, "customer_id", get_latest_blocks)
        recomputed_blocks = self._recomputed_blocks(orders, batch_id)
        blocks = blocks.add(
            recomputed_blocks.withColumn("batch_id", lit(batch_id)), batch_id
        )

        spend = merge_spend(
            blocks.after(customers.added.withColumnRenamed("id", "customer_id")),
            "customer_id",
        )
        affected_customers = customers.after(
            blocks.added.withColumnRenamed("customer_id", "id")
        )
        should_delete = col("deleted") | (zeroifnull("order_count") == 0)
        profiles = (
            affected_customers.withColumnRenamed("id", "customer_id")
            .join(spend, "customer_id", "left")
            .select(
                should_delete.alias("gone"),
                *build_profile_columns(lit(1)),
                current_timestamp().alias("computed_at"),
            )
        )
        self.publish(profiles, batch_id, deleted=col("gone"))

    def _recomputed_blocks(self, orders: StateChange, batch_id: int) -> DataFrame:
        """Re-aggregate each block with added, removed or updated orders. Blocks with no orders left get null values."""
        block_keys = ["customer_id", "block"]

        def get_live_orders_with_block(df: DataFrame) -> DataFrame:
            return (
                filter_not_null(df, "customer_id")
                .filter(is_live())
                .withColumn("block", shiftright("id", _BLOCK_BITS))
            )

        old_orders, new_orders = map(
            get_live_orders_with_block, orders.before_and_after()
        )
        block_index = self.index(
            get_live_orders_with_block(orders.added), batch_id, *block_keys
        )
        if orders.is_first:
            return aggregate_spend(new_orders, *block_keys)
        affected_blocks = (
            union_all([old_orders, new_orders]).select(block_keys).distinct()
        )
        block_orders = get_live_orders_with_block(
            orders.after(block_index.stored_with(affected_blocks))
        )
        return affected_blocks.join(
            aggregate_spend(block_orders, *block_keys), block_keys, "left"
        )


def customer_360_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Maintain one profile per customer: spend, order count, average order value, last order time and latest channel."""
    return Customer360(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )


def stream_customer_360_net(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Maintain profiles with current attributes, counting each order once and retracting cancellations and deletes."""
    return NetCustomer360(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )
