"""Order fulfilment and inventory metrics."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    struct,
    when,
)

from shopwake.functions.money import TOTAL_TYPE
from shopwake.functions.text import coalesce_unknown
from shopwake.functions.times import ceil_millis, floor_div, utc_date, week_start
from shopwake.operators.asof import asof_join
from shopwake.operators.changelog import filter_not_null, is_delete
from shopwake.operators.daily import compute_daily_totals
from shopwake.operators.quantiles import exact_quantiles
from shopwake.operators.timeline import Timeline, next_row_value, previous
from shopwake.schema import CREATE, OPEN_STATUSES, ORDERS, PRODUCTS
from shopwake.sources.folder import Folder
from shopwake.workspace import materialize

FUNNEL_STEPS = ("confirmed", "shipped", "delivered", "cancelled")
DELIVERY_QUANTILES = {
    "median_delivery_seconds": Fraction(1, 2),
    "p90_delivery_seconds": Fraction(9, 10),
}


def compute_fulfilment_funnel(order_log: DataFrame) -> DataFrame:
    """Compute the fulfilment funnel per creation week and channel.

    Each row has the number of current orders, how many ever reached each status, and exact delivery time quantiles.
    """
    group_keys = ["week_start", "channel"]
    order_milestones = (
        filter_not_null(order_log, "id")
        .groupBy("id")
        .agg(
            max_by(when(~is_delete(), struct("created_at", "channel")), "seq").alias(
                "last"
            ),
            F.min(when(col("status") == "DELIVERED", col("source_ts_ms"))).alias(
                "delivered_ms"
            ),
            *(
                bool_or(col("status") == step.upper()).alias(step)
                for step in FUNNEL_STEPS
            ),
        )
    )
    orders = materialize(
        filter_not_null(order_milestones, "last.created_at").select(
            utc_date(week_start("last.created_at")).alias("week_start"),
            coalesce_unknown("last.channel").alias("channel"),
            floor_div(col("delivered_ms") - ceil_millis("last.created_at"), 1000).alias(
                "delivery_seconds"
            ),
            *FUNNEL_STEPS,
        )
    )
    counts = orders.groupBy(group_keys).agg(
        count("*").alias("order_count"),
        *(count_if(step).alias(step) for step in FUNNEL_STEPS),
    )
    return counts.join(
        exact_quantiles(orders, group_keys, "delivery_seconds", DELIVERY_QUANTILES),
        group_keys,
        "left",
    )


def compute_daily_backlog(order_log: DataFrame) -> DataFrame:
    """Compute the end-of-day order count and amount per open status, for each day on which changes arrived."""
    totals = compute_daily_totals(
        order_log,
        ["total_amount"],
        "status",
        lambda order: {"amount": order["total_amount"]},
    )
    return totals.filter(col("status").isin(*OPEN_STATUSES)).select(
        col("day").alias("backlog_date"),
        "status",
        col("row_count").alias("order_count"),
        col("amount").cast(TOTAL_TYPE).alias("open_amount"),
    )


def compute_daily_stock(product_log: DataFrame) -> DataFrame:
    """Compute end-of-day product count, units and stock value per category, for each day on which changes arrived."""

    def build_measures(product: Column) -> dict[str, Column]:
        return {
            "out_of_stock_count": (product["stock"] <= 0).cast("int"),
            "units": product["stock"].cast("bigint"),
            "stock_value": product["stock"] * product["price"],
        }

    categorized_log = product_log.withColumn("category", coalesce_unknown("category"))
    return compute_daily_totals(
        categorized_log, ["stock", "price"], "category", build_measures
    ).select(
        col("day").alias("stock_date"),
        "category",
        col("row_count").alias("product_count"),
        "out_of_stock_count",
        "units",
        col("stock_value").cast("decimal(31,2)"),
    )


def find_stock_outs(product_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Find each product's out-of-stock periods and count the orders created during them.

    A period starts when stock reaches 0 or less, and ends when the product is restocked or deleted.
    """
    is_out_of_stock = ~is_delete() & (col("stock") <= 0)
    stock_states = (
        filter_not_null(product_log, "id")
        .filter(is_delete() | col("stock").isNotNull())
        .select(
            col("id").alias("product_id"),
            "seq",
            "arrived_at",
            is_out_of_stock.alias("out"),
        )
    )
    timeline = Timeline.fit(stock_states, ["product_id"], ["seq"])
    transitions = (
        timeline.scan(timeline.drop_copies(stock_states), was_out=previous("out"))
        .filter(col("out") != col("was_out").eqNullSafe(True))
        .select(
            "product_id",
            "seq",
            "arrived_at",
            when(col("out"), col("seq")).alias("start_seq"),
        )
    )
    transitions = materialize(
        timeline.scan(transitions, ended_at=next_row_value("arrived_at"))
    )

    created_orders = (
        filter_not_null(order_log, "id", "product_id")
        .filter(col("op") == CREATE)
        .select("product_id", "seq", "id")
    )
    order_counts = (
        filter_not_null(
            asof_join(
                created_orders.distinct(),
                transitions,
                "product_id",
                "seq",
                "start_seq",
                shaped_like=created_orders,
            ),
            "start_seq",
        )
        .groupBy("product_id", "start_seq")
        .agg(count_distinct("id").alias("orders_taken"))
    )
    return (
        filter_not_null(transitions, "start_seq")
        .select(
            "product_id", "start_seq", col("arrived_at").alias("started_at"), "ended_at"
        )
        .join(order_counts, ["product_id", "start_seq"], "left")
        .fillna({"orders_taken": 0})
    )


def order_fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many orders reached each status and how long delivery took, per week and channel."""
    return compute_fulfilment_funnel(Folder(spark, data_dir).log(ORDERS))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the end-of-day order count and amount for each open status."""
    return compute_daily_backlog(Folder(spark, data_dir).log(ORDERS))


def daily_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the end-of-day stock value per category."""
    return compute_daily_stock(Folder(spark, data_dir).log(PRODUCTS))


def stock_out_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which products were out of stock, and count the orders placed during each."""
    folder = Folder(spark, data_dir)
    return find_stock_outs(folder.log(PRODUCTS), folder.log(ORDERS))
