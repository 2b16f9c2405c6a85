"""Revenue per category in five-minute windows, and reports on how it is counted.

Reported revenue joins each counted order change to *every* version of its product. This fan-out is never materialized:
sales are aggregated per window and product, then multiplied by the product's version count in each category.

Sales are represented by three additive measures: ``order_count``, ``priced_count`` (non-null amounts) and ``amount``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from shopwake.functions.money import TOTAL_TYPE, safe_divide, total
from shopwake.functions.text import coalesce_unknown
from shopwake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    period_start,
    utc_date,
)
from shopwake.operators.changelog import (
    select_distinct_changes,
    filter_not_null,
    is_delete,
    union_all,
)
from shopwake.operators.joins import join_dimension
from shopwake.operators.lateness import compute_closing_seqs, compute_watermark_advances
from shopwake.plans.rules import is_counted, is_live
from shopwake.schema import ORDERS, PRODUCTS
from shopwake.sinks.tables import KeyedTable
from shopwake.sources.folder import Folder
from shopwake.workspace import materialize, new_folder_path

WINDOW_SECONDS = 5 * MINUTE
LATENESS_SECONDS = 5
CANDIDATE_DELAYS = (LATENESS_SECONDS, MINUTE, 5 * MINUTE, HOUR, DAY)

MEASURES = ("order_count", "priced_count", "amount")
MEASURE_FIELDS = f"order_count bigint, priced_count bigint, amount {TOTAL_TYPE}"

REVENUE_SCHEMA = (
    "window_start timestamp, window_end timestamp, category string, order_count bigint, total_revenue double, "
    "avg_order_value double"
)
REVENUE_KEYS = ("window_start", "category")

# Order change columns required to compute revenue, in addition to seq and op.
SALE_COLUMNS = ("status", "created_at", "product_id", "total_amount")

# Fields decoded from the order and product topics to compute revenue.
REVENUE_INPUTS = (ORDERS.only(SALE_COLUMNS), PRODUCTS.only(["id", "category"]))


def assign_windows(orders: DataFrame) -> DataFrame:
    """Add the ``window_start`` of each order's tumbling window, dropping orders with a null ``created_at``."""
    return filter_not_null(orders, "created_at").withColumn(
        "window_start", period_start("created_at", WINDOW_SECONDS)
    )


def aggregate_sales(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the three sales measures, grouped by ``keys``."""
    return orders.groupBy(*keys).agg(
        count("*").alias("order_count"),
        count("total_amount").alias("priced_count"),
        total("total_amount").alias("amount"),
    )


def count_product_versions(product_changes: DataFrame) -> DataFrame:
    """Count ``versions`` per product and category. Every change counts as a version, including deletes."""
    return (
        filter_not_null(product_changes, "id")
        .groupBy(
            col("id").alias("product_id"),
            coalesce_unknown("category").alias("category"),
        )
        .agg(count("*").alias("versions"))
    )


def join_sales_to_versions(product_sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Multiply sales per window and product by the version count in each category. Unmatched products count once."""
    multiplier = coalesce("versions", lit(1))
    return join_dimension(product_sales, versions, ["product_id"]).select(
        "window_start",
        coalesce_unknown("category").alias("category"),
        *((col(name) * multiplier).alias(name) for name in MEASURES),
    )


def format_revenue_rows(totals: DataFrame) -> DataFrame:
    """Convert the measures per window and category to the output schema."""
    return totals.select(
        "window_start",
        add_seconds("window_start", WINDOW_SECONDS).alias("window_end"),
        "category",
        "order_count",
        when(col("priced_count") > 0, col("amount").cast("double")).alias(
            "total_revenue"
        ),
        safe_divide("amount", "priced_count").alias("avg_order_value"),
    )


def with_closing_seq(orders: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the counted changes with their window's ``closing_seq``, given the watermarks for a single delay."""
    closing_seqs = compute_closing_seqs(watermarks).select(
        "window_start", "closing_seq"
    )
    return assign_windows(orders.filter(is_counted())).join(
        closing_seqs, "window_start"
    )


def compute_closed_revenue_windows(
    order_changes: DataFrame, product_changes: DataFrame
) -> DataFrame:
    """Compute revenue for closed windows, excluding late changes.

    This is the batch equivalent of :class:`~shopwake.streaming.revenue.Revenue5m`.
    """
    orders = materialize(order_changes.select("seq", "op", *SALE_COLUMNS))
    watermarks = materialize(
        compute_watermark_advances(orders, WINDOW_SECONDS, [LATENESS_SECONDS])
    )
    on_time = with_closing_seq(orders, watermarks).filter(
        col("seq") < col("closing_seq")
    )
    return _compute_reported_revenue(on_time, product_changes)


def compute_all_revenue_windows(
    order_log: DataFrame, product_log: DataFrame
) -> DataFrame:
    """Compute revenue with the streaming job's counting rules, but include all windows and late changes."""
    counted_changes = select_distinct_changes(
        order_log.filter(is_counted()), "created_at", "product_id", "total_amount"
    )
    return _compute_reported_revenue(
        assign_windows(counted_changes),
        select_distinct_changes(product_log, "id", "category"),
    )


def build_overcount_bridge(order_log: DataFrame, product_log: DataFrame) -> DataFrame:
    """Compute four metrics per order date that reconcile reported revenue with net revenue.

    ``paired_revenue`` is reported revenue; ``change_revenue`` removes the product version fan-out;
    ``booked_revenue`` counts each order once, by its first counted change; ``net_revenue`` uses its latest change.
    """
    orders = order_log.withColumns(
        {"order_date": utc_date("created_at"), "deleted": is_delete()}
    )
    is_counted_sale = is_counted() & col("order_date").isNotNull()

    versions = (
        select_distinct_changes(product_log, col("id").alias("product_id"))
        .groupBy("product_id")
        .count()
    )
    changes = select_distinct_changes(
        orders.filter(is_counted_sale), "order_date", "product_id", "total_amount"
    )
    by_change = join_dimension(changes, versions, ["product_id"]).select(
        "order_date",
        (col("total_amount") * coalesce("count", lit(1))).alias("paired_revenue"),
        col("total_amount").alias("change_revenue"),
    )

    sale = struct("order_date", "total_amount")
    order_sales = (
        filter_not_null(orders, "id")
        .groupBy("id")
        .agg(
            min_by(sale, when(is_counted_sale, col("seq"))).alias("booked_revenue"),
            max_by(when(is_live(), sale), "seq").alias("net_revenue"),
        )
    )
    by_order = order_sales.unpivot(
        [], ["booked_revenue", "net_revenue"], "figure", "sale"
    ).select(
        "sale.order_date",
        *(
            when(col("figure") == name, col("sale.total_amount")).alias(name)
            for name in order_sales.columns[1:]
        ),
    )

    contributions = filter_not_null(union_all([by_change, by_order]), "order_date")
    return contributions.groupBy("order_date").agg(
        *(total(name).alias(name) for name in contributions.columns[1:])
    )


def compute_watermark_losses(
    order_log: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Compute the count and total amount of counted changes that would be late, per watermark delay and ``op``."""
    closing_seqs = (
        compute_closing_seqs(
            materialize(compute_watermark_advances(order_log, WINDOW_SECONDS, delays))
        )
        .groupBy("window_start")
        .agg(
            *(
                F.min(when(col("delay_seconds") == d, col("closing_seq"))).alias(
                    f"closed_{d}"
                )
                for d in delays
            )
        )
    )

    def aggregate_late_changes(delay: int) -> Column:
        is_late = col("seq") > col(f"closed_{delay}")
        return struct(
            lit(delay).alias("delay_seconds"),
            count_if(is_late).alias("late_count"),
            total(when(is_late, col("total_amount"))).alias("late_amount"),
        )

    counted_changes = assign_windows(
        select_distinct_changes(
            order_log.filter(is_counted()), "op", "created_at", "total_amount"
        )
    )
    return (
        join_dimension(counted_changes, closing_seqs, ["window_start"], "inner")
        .groupBy("op")
        .agg(
            count("*").alias("change_count"),
            array(*map(aggregate_late_changes, delays)).alias("losses"),
        )
        .select("op", "change_count", inline("losses"))
        .select("delay_seconds", "op", "change_count", "late_count", "late_amount")
    )


def _compute_reported_revenue(
    counted_changes: DataFrame, product_changes: DataFrame
) -> DataFrame:
    sales = join_sales_to_versions(
        aggregate_sales(counted_changes, "window_start", "product_id"),
        count_product_versions(product_changes),
    )
    return format_revenue_rows(
        sales.groupBy("window_start", "category").agg(
            *(F.sum(name).alias(name) for name in MEASURES)
        )
    )


def revenue_5m_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute five-minute category revenue over the whole history and upsert it into a revenue table."""
    folder = Folder(spark, data_dir)
    table = KeyedTable(
        spark, output or new_folder_path(spark, "revenue"), REVENUE_SCHEMA, REVENUE_KEYS
    )
    table.upsert(compute_all_revenue_windows(folder.log(ORDERS), folder.log(PRODUCTS)))
    return table.read()


def revenue_overcount_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily difference between reported and net revenue."""
    folder = Folder(spark, data_dir)
    return build_overcount_bridge(folder.log(ORDERS), folder.log(PRODUCTS))


def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five-minute windows would drop under five watermark delays, to help tune the allowed lateness."""
    return compute_watermark_losses(Folder(spark, data_dir).log(ORDERS))
