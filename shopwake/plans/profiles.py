"""Customer profiles: spend, order count, average order value, last order time and most recent channel.

Reported profiles logically join each counted order change to every customer change with that profile. As with revenue,
the join fan-out is avoided: both sides are pre-aggregated per customer, and spend is multiplied by the version count.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, max_by, when

from shopwake.functions.money import TOTAL_TYPE, safe_divide
from shopwake.operators.changelog import (
    select_distinct_changes,
    filter_not_null,
    newest_per_key,
)
from shopwake.operators.joins import join_dimension
from shopwake.plans.rules import is_counted
from shopwake.schema import CUSTOMERS, ORDERS
from shopwake.sources.folder import Folder

PROFILE_COLUMNS = ("email", "first_name", "last_name", "city", "tier")

# The order columns that a profile needs besides id and seq, and the schema of the mergeable spend summary.
PURCHASE_COLUMNS = ("customer_id", "total_amount", "created_at", "channel")
SPEND_FIELDS = (
    f"amount {TOTAL_TYPE}, priced_count bigint, order_count bigint, last_order_time timestamp, "
    "channel string, channel_seq bigint"
)

# The fields to decode from the order and customer topics when building profiles.
PROFILE_INPUTS = (
    ORDERS.only(["id", "status", *PURCHASE_COLUMNS]),
    CUSTOMERS.only(["id", *PROFILE_COLUMNS]),
)


def aggregate_spend(orders: DataFrame, *keys: str) -> DataFrame:
    """Aggregate orders into spend summaries, grouped by ``keys``."""
    summaries = orders.select(
        *keys,
        col("total_amount").alias("amount"),
        col("total_amount").isNotNull().cast("bigint").alias("priced_count"),
        col("id").isNotNull().cast("bigint").alias("order_count"),
        col("created_at").alias("last_order_time"),
        "channel",
        when(col("channel").isNotNull(), col("seq")).alias("channel_seq"),
    )
    return merge_spend(summaries, *keys)


def merge_spend(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        *(
            F.sum(column).alias(column)
            for column in ("amount", "priced_count", "order_count")
        ),
        F.max("last_order_time").alias("last_order_time"),
        max_by("channel", "channel_seq").alias("channel"),
        F.max("channel_seq").alias("channel_seq"),
    )


def compute_reported_spend(order_changes: DataFrame) -> DataFrame:
    """Aggregate each customer's counted order changes into a spend summary."""
    return aggregate_spend(
        filter_not_null(order_changes, "customer_id").filter(is_counted()),
        "customer_id",
    )


def count_profile_versions(customer_changes: DataFrame) -> DataFrame:
    """Return each customer's distinct profiles, with the change count (``versions``) and latest seq of each."""
    return merge_profile_versions(
        filter_not_null(customer_changes, "id").select(
            col("id").alias("customer_id"),
            *PROFILE_COLUMNS,
            lit(1).alias("versions"),
            col("seq").alias("profile_seq"),
        )
    )


def merge_profile_versions(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("customer_id", *PROFILE_COLUMNS).agg(
        F.sum("versions").alias("versions"), F.max("profile_seq").alias("profile_seq")
    )


def build_profile_columns(fanout: Column) -> list[Column | str]:
    """Build the output columns for a spend summary joined with a profile."""
    return [
        "customer_id",
        "email",
        concat("first_name", lit(" "), "last_name").alias("full_name"),
        "city",
        "tier",
        (col("amount") * fanout).cast("double").alias("total_spend"),
        (col("order_count") * fanout).alias("order_count"),
        safe_divide("amount", "priced_count").alias("avg_order_value"),
        "last_order_time",
        col("channel").alias("preferred_channel"),
    ]


def get_latest_profiles(spend: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one output row per customer, using the profile from their latest change."""
    latest = newest_per_key(profiles, ["customer_id"], ["profile_seq"])
    return spend.join(latest, "customer_id").select(
        build_profile_columns(col("versions"))
    )


def build_customer_profiles(
    order_changes: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Build customer profiles; the batch equivalent of :class:`~shopwake.streaming.customer_360.Customer360`."""
    return get_latest_profiles(
        compute_reported_spend(order_changes), count_profile_versions(customer_changes)
    )


def build_all_profile_versions(
    order_log: DataFrame, customer_log: DataFrame
) -> DataFrame:
    """Compute the reported metrics for every profile that a customer has had, not just the latest."""
    spend = compute_reported_spend(
        select_distinct_changes(order_log, "op", "status", "id", *PURCHASE_COLUMNS)
    )
    profiles = count_profile_versions(
        select_distinct_changes(customer_log, "id", *PROFILE_COLUMNS)
    )
    return join_dimension(profiles, spend, ["customer_id"], "inner").select(
        "profile_seq", *build_profile_columns(col("versions"))
    )


def customer_360_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every profile version that maps to each customer's document, over the full history."""
    folder = Folder(spark, data_dir)
    return build_all_profile_versions(folder.log(ORDERS), folder.log(CUSTOMERS))
