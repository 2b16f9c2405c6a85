"""Approximate metrics from fixed-size sketches, which are built per task and then merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    stack,
)

from shopwake.functions.text import coalesce_unknown
from shopwake.functions.times import DAY, period_start, utc_date, week_start
from shopwake.operators.changelog import filter_not_null
from shopwake.plans.rules import is_counted, get_live_orders, with_category
from shopwake.schema import ORDERS, PRODUCTS
from shopwake.sinks.tables import save_table
from shopwake.sources.folder import Folder

# 2^14 HyperLogLog registers: 16 KB at most, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# With this many counters, the frequent-items sketch's error is below 0.1% of the total row count.
HOT_KEY_COUNTERS = 4096
# Reporting threshold: includes every key with at least 1% of the rows, and none with under 0.5%.
HOT_KEY_SHARE = 0.0075


def build_daily_buyer_sketches(order_log: DataFrame) -> DataFrame:
    """Build an HLL sketch of buyers per day and channel. Sketches ignore duplicates, so no deduplication is needed."""
    return (
        filter_not_null(order_log, "customer_id", "created_at")
        .filter(is_counted())
        .groupBy(
            period_start("created_at", DAY).alias("day"),
            coalesce_unknown("channel").alias("channel"),
        )
        .agg(hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate daily and weekly distinct buyers per channel by merging the daily sketches."""
    periods = stack(
        lit(2), lit("day"), utc_date("day"), lit("week"), utc_date(week_start("day"))
    )
    return (
        sketches.select(periods.alias("grain", "period_start"), "channel", "sketch")
        .groupBy("grain", "period_start", "channel")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"))
    )


def estimate_order_value_quantiles(
    order_log: DataFrame, product_log: DataFrame
) -> DataFrame:
    """Return the exact count and mean and the approximate p50, p90 and p99 of live order amounts per category."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "total_amount", list(percentiles.values()), QUANTILE_ACCURACY
    )
    orders = with_category(
        get_live_orders(order_log, "product_id", complete_in=("total_amount",)),
        product_log,
    )
    return orders.groupBy("category").agg(
        count("*").alias("order_count"),
        (F.sum("total_amount").cast("double") / count("*")).alias("avg_order_value"),
        *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
    )


def find_hot_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Find the values that account for a large share of each integer column's non-null rows, in a single pass."""
    top_k = call_function(
        "approx_top_k",
        col("key_id"),
        lit(int(2 / HOT_KEY_SHARE)),
        lit(HOT_KEY_COUNTERS),
    )
    return (
        filter_not_null(
            df.unpivot([], list(columns), "column_name", "key_id"), "key_id"
        )
        .groupBy("column_name")
        .agg(count("*").alias("row_count"), top_k.alias("frequent"))
        .select(
            "column_name",
            "row_count",
            inline("frequent").alias("key_id", "estimated_rows"),
        )
        .filter(col("estimated_rows") >= col("row_count") * HOT_KEY_SHARE)
        .drop("row_count")
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save daily buyer sketches per channel, then estimate daily and weekly distinct buyers from the saved table."""
    return estimate_buyers_per_period(
        save_table(
            build_daily_buyer_sketches(Folder(spark, data_dir).log(ORDERS)), output
        )
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per category, alongside the average."""
    folder = Folder(spark, data_dir)
    return estimate_order_value_quantiles(folder.log(ORDERS), folder.log(PRODUCTS))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products that dominate the order stream and skew its joins."""
    return find_hot_keys(
        Folder(spark, data_dir).log(ORDERS), "customer_id", "product_id"
    )
