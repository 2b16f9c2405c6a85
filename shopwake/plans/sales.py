"""Net sales over time and by product."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    explode,
    grouping,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    stack,
    when,
    zeroifnull,
)

from shopwake.functions.money import TOTAL_TYPE, safe_divide, total
from shopwake.functions.text import ALL
from shopwake.functions.times import DAY, HOUR, add_seconds, period_start, week_start
from shopwake.operators.graph import page_rank
from shopwake.operators.timeline import Timeline, previous
from shopwake.plans.rules import get_live_orders, with_category
from shopwake.schema import ORDERS, PRODUCTS
from shopwake.sinks.tables import save_table
from shopwake.sources.folder import Folder
from shopwake.workspace import materialize

BASELINE_DAYS = 7
SPIKE_FACTOR = 3


def rollup_by_period(order_log: DataFrame, product_log: DataFrame) -> DataFrame:
    """Roll up order count, distinct customers and net revenue by hour, day and week, per category and overall."""
    orders = get_live_orders(
        order_log,
        "product_id",
        "customer_id",
        "total_amount",
        complete_in=("created_at",),
    )
    periods = stack(
        lit(3),
        *(lit("hour"), col("hour_start")),
        *(lit("day"), period_start("hour_start", DAY)),
        *(lit("week"), week_start("hour_start")),
    )
    period_keys = ["grain", "period_start"]
    return (
        with_category(orders, product_log)
        .groupBy(
            period_start("created_at", HOUR).alias("hour_start"),
            "category",
            "customer_id",
        )
        .agg(
            F.count("*").alias("order_count"),
            total("total_amount").alias("total_amount"),
        )
        .select(
            "category",
            "customer_id",
            "order_count",
            "total_amount",
            periods.alias(*period_keys),
        )
        .groupingSets(
            [[*period_keys, "category"], period_keys], *period_keys, "category"
        )
        .agg(
            (grouping("category") == 1).alias("all_categories"),
            F.sum("order_count").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            total("total_amount").alias("total_revenue"),
        )
        .fillna({"category": ALL})
        .select(
            *period_keys,
            "all_categories",
            "category",
            "order_count",
            "customer_count",
            "total_revenue",
        )
    )


def get_best_sellers(
    order_log: DataFrame, product_log: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` products by net revenue in each category, with their share of category revenue.

    Spark applies the rank limit within each task before the shuffle, so a large category is never fully sorted.
    """
    product_totals = (
        get_live_orders(
            order_log, "quantity", "total_amount", complete_in=("product_id",)
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("order_count"),
            zeroifnull(F.sum("quantity")).alias("units"),
            total("total_amount").alias("revenue"),
        )
    )
    products = materialize(with_category(product_totals, product_log))
    rank_window = Window.partitionBy("category").orderBy(desc("revenue"), "product_id")
    return (
        products.withColumn("revenue_rank", row_number().over(rank_window))
        .filter(col("revenue_rank") <= top_n)
        .join(
            products.groupBy("category").agg(F.sum("revenue").alias("of_category")),
            "category",
        )
        .withColumn("category_share", safe_divide("revenue", "of_category"))
        .select("category", "revenue_rank", *product_totals.columns, "category_share")
    )


def find_anomalous_hours(order_log: DataFrame) -> DataFrame:
    """Find hours whose net revenue is over three times, or under a third of, that hour's median in the previous week.

    Each hour with orders is exploded to the same hour on the following days. This also generates the hours with no
    orders, which may be drops, without needing a calendar table.
    """
    hourly = materialize(
        get_live_orders(order_log, "total_amount", complete_in=("created_at",))
        .groupBy(period_start("created_at", HOUR).alias("hour"))
        .agg(total("total_amount").alias("amount"))
    )
    is_same_day = col("days_later") == 0
    zero_padding = array_repeat(
        lit(0).cast(TOTAL_TYPE), BASELINE_DAYS - size("earlier")
    )
    revenue = col("revenue")
    baseline = col("baseline")
    direction = when(revenue > baseline * SPIKE_FACTOR, "spike").when(
        revenue * SPIKE_FACTOR < baseline, "drop"
    )
    return (
        hourly.withColumn("days_later", explode(sequence(lit(0), lit(BASELINE_DAYS))))
        .groupBy(add_seconds("hour", col("days_later") * DAY).alias("hour_start"))
        .agg(
            total(when(is_same_day, col("amount"))).alias("revenue"),
            collect_list(when(~is_same_day, col("amount"))).alias("earlier"),
        )
        .withColumn(
            "baseline", sort_array(concat("earlier", zero_padding))[BASELINE_DAYS // 2]
        )
        .filter(
            (col("hour_start") <= hourly.select(F.max("hour")).scalar())
            & (baseline > 0)
            & direction.isNotNull()
        )
        .select("hour_start", "revenue", "baseline", direction.alias("direction"))
    )


def rank_by_successive_purchases(
    order_log: DataFrame, iterations: int = 15, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank, where a customer's consecutive purchases of two different products form an edge."""
    orders = get_live_orders(
        order_log, complete_in=("customer_id", "product_id", "created_at")
    )
    transitions = materialize(
        Timeline.fit(order_log, ["customer_id"], ["created_at", "id"])
        .scan(orders, source=previous("product_id"))
        .groupBy("source", col("product_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    nodes = transitions.select(col("target").alias("node")).distinct()
    scores = page_rank(
        nodes, transitions.filter(col("source") != col("target")), iterations, damping
    )
    return scores.withColumnRenamed("node", "product_id")


def revenue_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Precompute net revenue by hour, day and week, per category and overall, for drill-down dashboards."""
    folder = Folder(spark, data_dir)
    return save_table(
        rollup_by_period(folder.log(ORDERS), folder.log(PRODUCTS)), output
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Drill down from category revenue to each category's best-selling products."""
    folder = Folder(spark, data_dir)
    return get_best_sellers(folder.log(ORDERS), folder.log(PRODUCTS), count)


def revenue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose revenue is far above or below that of the same hour in the previous seven days."""
    return find_anomalous_hours(Folder(spark, data_dir).log(ORDERS))


def product_purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over customers' consecutive purchases."""
    return rank_by_successive_purchases(Folder(spark, data_dir).log(ORDERS))
