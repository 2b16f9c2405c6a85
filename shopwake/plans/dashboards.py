"""Dashboard queries and search index exports over enriched order, revenue window and customer profile documents.

The transformations take the documents as a DataFrame, usually the ``result()`` of a running job. The entry points
read the tables under ``documents``, the output folder of the three jobs. If it is omitted, they recompute the
documents from the full topics using the batch equivalent of each job.
"""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_last,
    json_object_keys,
    lit,
    row_number,
    size,
    struct,
    zeroifnull,
)

from shopwake.functions.json_text import to_json_line
from shopwake.functions.money import TOTAL_TYPE
from shopwake.functions.text import coalesce_unknown
from shopwake.functions.times import HOUR, timestamp_literal, period_start
from shopwake.operators.changelog import union_all
from shopwake.plans.enrichment import ENRICHMENT_INPUTS, enriched_orders
from shopwake.plans.profiles import PROFILE_INPUTS, build_customer_profiles
from shopwake.plans.revenue import REVENUE_INPUTS, compute_closed_revenue_windows
from shopwake.sinks.bulk_files import read_bulk_files, write_bulk_files
from shopwake.sources.folder import Folder
from shopwake.sources.topics import TopicSource
from shopwake.streaming.customer_360 import Customer360
from shopwake.streaming.enriched_orders import EnrichedOrders
from shopwake.streaming.job import UpsertJob
from shopwake.streaming.revenue import Revenue5m
from shopwake.workspace import new_folder_path


def filter_orders_by_tier(orders: DataFrame, tier: str) -> DataFrame:
    """Return enriched orders whose stored tier equals ``tier``, regardless of the customer's current tier."""
    return orders.filter(col("customer_tier") == tier)


def aggregate_orders(orders: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Compute each group's enriched order count, number of orders matched to a customer, and total amount."""
    return orders.groupBy(*group_columns).agg(
        F.count("*").alias("document_count"),
        F.count("customer_email").alias("enriched_count"),
        F.sum(_to_decimal("total_amount")).cast("double").alias("total_amount"),
    )


def count_orders_by_hour_and_tier(orders: DataFrame) -> DataFrame:
    """Count enriched orders by arrival hour and tier, including how many have no matching customer."""
    hour = period_start("event_time", HOUR)
    tier = coalesce_unknown("customer_tier")
    return aggregate_orders(
        orders, hour.alias("hour_start"), tier.alias("customer_tier")
    ).select(
        "hour_start",
        "customer_tier",
        "document_count",
        (col("document_count") - col("enriched_count")).alias("unenriched_count"),
        "total_amount",
    )


def sum_revenue_by_category(revenue_windows: DataFrame) -> DataFrame:
    """Aggregate revenue windows by category."""
    return revenue_windows.groupBy("category").agg(
        F.count("*").alias("window_count"),
        F.sum("order_count").alias("order_count"),
        F.sum(_to_decimal("total_revenue")).cast("double").alias("total_revenue"),
    )


def is_in_period(time_column: str, start: datetime, end: datetime) -> Column:
    """Check whether ``time_column`` is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (col(time_column) >= timestamp_literal(start)) & (
        col(time_column) < timestamp_literal(end)
    )


def with_running_revenue(revenue_windows: DataFrame) -> DataFrame:
    """Add cumulative revenue per category. A category has one row per five minutes, regardless of order volume."""
    cumulative_window = (
        Window.partitionBy("category")
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_revenue = zeroifnull(
        F.sum(_to_decimal("total_revenue")).over(cumulative_window)
    )
    return revenue_windows.withColumn("running_revenue", running_revenue.cast("double"))


def get_top_spenders(profiles: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` profiles by spend, with nulls last and ties broken by lowest customer id."""
    sort_order = [desc_nulls_last("total_spend"), asc("customer_id")]
    top_profiles = profiles.orderBy(sort_order).limit(count)
    return top_profiles.select(
        row_number().over(Window.orderBy(sort_order)).alias("spend_rank"), "*"
    )


def count_documents(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the documents in each named output."""
    return union_all(
        documents.agg(
            lit(name).alias("output_name"), F.count("*").alias("document_count")
        )
        for name, documents in outputs.items()
    )


def to_search_documents(df: DataFrame, index_name: str, key_column: str) -> DataFrame:
    """Convert rows to JSON documents, omitting null fields. Documents are keyed, so reloading them is idempotent."""
    return df.select(
        lit(index_name).alias("index_name"),
        col(key_column).cast("string").alias("doc_id"),
        to_json_line(struct(*df.columns), keep_nulls=False).alias("document"),
    )


def recomputed_orders(topics: TopicSource) -> DataFrame:
    return enriched_orders(*map(topics.changes, ENRICHMENT_INPUTS))


def recomputed_windows(topics: TopicSource) -> DataFrame:
    return compute_closed_revenue_windows(*map(topics.changes, REVENUE_INPUTS))


def recomputed_profiles(topics: TopicSource) -> DataFrame:
    return build_customer_profiles(*map(topics.changes, PROFILE_INPUTS))


BATCH_EQUIVALENTS = {
    EnrichedOrders: recomputed_orders,
    Revenue5m: recomputed_windows,
    Customer360: recomputed_profiles,
}


def _to_decimal(amount_column: str) -> Column:
    """Cast a document's amount from double back to decimal so that sums do not depend on row order."""
    return col(amount_column).cast(TOTAL_TYPE)


def _load_documents(
    spark: SparkSession,
    data_dir: str,
    documents: str | None,
    job_class: type[UpsertJob],
    predicate: Column | None = None,
) -> DataFrame:
    if documents is None:
        recomputed = BATCH_EQUIVALENTS[job_class](Folder(spark, data_dir))
        return recomputed if predicate is None else recomputed.filter(predicate)
    job = job_class(spark, f"{documents}/{job_class.name}")
    if not job.table.folder.live():
        raise FileNotFoundError(f"No job has written to {job.output}.")
    return job.result(predicate)


def gold_tier_orders(
    spark: SparkSession, data_dir: str, documents: str | None = None
) -> DataFrame:
    """Dashboard filter: the enriched orders of GOLD customers."""
    return filter_orders_by_tier(
        _load_documents(spark, data_dir, documents, EnrichedOrders), "GOLD"
    )


def enriched_orders_histogram(
    spark: SparkSession, data_dir: str, documents: str | None = None
) -> DataFrame:
    """Dashboard histogram: order documents per hour and customer tier."""
    return count_orders_by_hour_and_tier(
        _load_documents(spark, data_dir, documents, EnrichedOrders)
    )


def revenue_by_category(
    spark: SparkSession, data_dir: str, documents: str | None = None
) -> DataFrame:
    """Dashboard bar chart: the revenue of each category over all closed windows."""
    return sum_revenue_by_category(
        _load_documents(spark, data_dir, documents, Revenue5m)
    )


def revenue_time_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 5, 5, 9, tzinfo=UTC),
    end: datetime = datetime(2025, 5, 5, 17, tzinfo=UTC),
    documents: str | None = None,
) -> DataFrame:
    """Dashboard time filter: the revenue windows in a time range, with each category's running total."""
    in_period = is_in_period("window_start", start, end)
    return with_running_revenue(
        _load_documents(spark, data_dir, documents, Revenue5m, in_period)
    )


def top_customers_by_spend(
    spark: SparkSession, data_dir: str, count: int = 10, documents: str | None = None
) -> DataFrame:
    """Dashboard list: the customers with the highest reported spend."""
    return get_top_spenders(
        _load_documents(spark, data_dir, documents, Customer360), count
    )


def export_search_bulk_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    documents: str | None = None,
) -> DataFrame:
    """Write the enriched orders as bulk request files of at most 2 MB each, and return the exported documents."""
    output = output or new_folder_path(spark, "bulk")
    orders = _load_documents(spark, data_dir, documents, EnrichedOrders)
    write_bulk_files(
        to_search_documents(orders, EnrichedOrders.name, "order_id"), output
    )
    return read_bulk_files(spark, output).select(
        "doc_id",
        "index_name",
        size(json_object_keys("document")).alias("field_count"),
        "document",
        "bulk_file",
    )
