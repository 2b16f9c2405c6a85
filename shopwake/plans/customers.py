"""Customer segmentation and purchase behaviour based on live orders, and identity resolution."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    get,
    grouping_id,
    lit,
    max_by,
    struct,
    trim,
    unix_micros,
    when,
    zeroifnull,
)

from shopwake.functions.money import TOTAL_TYPE, safe_divide, total
from shopwake.functions.text import ALL, UNKNOWN, ascii_lower
from shopwake.functions.times import elapsed, utc_date, week_start
from shopwake.operators.changelog import get_current_rows, filter_not_null
from shopwake.operators.graph import connected_components
from shopwake.operators.joins import join_dimension
from shopwake.operators.quantiles import exact_quantiles
from shopwake.operators.timeline import Timeline, previous, sum_before
from shopwake.plans.rules import get_live_orders
from shopwake.schema import CUSTOMERS, ORDERS
from shopwake.sources.folder import Folder
from shopwake.workspace import materialize

SCORE_LEVELS = 5

_DATED_PURCHASE_COLUMNS = ("customer_id", "created_at")


def purchases(order_log: DataFrame) -> DataFrame:
    """Return live orders with a non-null ``customer_id`` and ``created_at``."""
    return get_live_orders(
        order_log, "total_amount", complete_in=_DATED_PURCHASE_COLUMNS
    )


def compute_buyer_totals(order_log: DataFrame) -> DataFrame:
    """Compute each buyer's last order time, order count and total spend."""
    return (
        purchases(order_log)
        .groupBy("customer_id")
        .agg(
            F.max("created_at").alias("last_order_time"),
            count("*").alias("order_count"),
            total("total_amount").alias("total_spend"),
        )
    )


def build_segment_cube(order_log: DataFrame, customer_log: DataFrame) -> DataFrame:
    """Aggregate current customers, buyers, orders and spend by tier and city, with all subtotals."""
    customer_spend = (
        get_live_orders(order_log, "total_amount", complete_in=("customer_id",))
        .groupBy(col("customer_id").alias("id"))
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("spend"))
    )
    segment_levels = array(*map(lit, ("tier_city", "tier", "city", "total")))
    return (
        get_current_rows(customer_log, "tier", "city")
        .fillna(UNKNOWN, ["tier", "city"])
        .join(customer_spend, "id", "left")
        .cube("tier", "city")
        .agg(
            get(segment_levels, grouping_id().cast("int")).alias("segment_level"),
            count("*").alias("customer_count"),
            count("orders").alias("buyer_count"),
            zeroifnull(F.sum("orders")).alias("order_count"),
            total("spend").alias("total_spend"),
        )
        .fillna(ALL, ["tier", "city"])
        .select(
            "segment_level",
            "tier",
            "city",
            "customer_count",
            "buyer_count",
            "order_count",
            "total_spend",
        )
    )


def compute_rfm_scores(order_log: DataFrame) -> DataFrame:
    """Compute buyer totals and three RFM scores, each 1 + floor(5 x the fraction of buyers with a smaller value).

    Each exact quintile threshold exceeded adds one point, so scoring needs only twelve thresholds and no ranking.
    """
    buyers = materialize(compute_buyer_totals(order_log))
    metrics = {
        "recency_score": unix_micros("last_order_time"),
        "frequency_score": col("order_count"),
        "spend_score": (col("total_spend") * 100).cast("bigint"),
    }
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    probabilities = {
        f"step_{quintile}": Fraction(quintile, SCORE_LEVELS)
        for quintile in range(1, SCORE_LEVELS)
    }
    thresholds = {
        name: values
        for name, *values in exact_quantiles(
            metric_values, ["score"], "value", probabilities
        ).collect()
    }

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] > threshold).cast("int")
                for threshold in thresholds.get(name, ())
            ),
            lit(1),
        )

    return buyers.withColumns({name: compute_score(name) for name in metrics})


def compute_channel_preferences(order_log: DataFrame) -> DataFrame:
    """Find each customer's most recent and most used channels, breaking frequency ties by recency."""
    return (
        get_live_orders(order_log, complete_in=("customer_id", "channel"))
        .groupBy("customer_id", "channel")
        .agg(count("*").alias("orders"), F.max("seq").alias("seq"))
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("order_count"),
            max_by("channel", "seq").alias("latest_channel"),
            max_by("channel", struct("orders", "seq")).alias("usual_channel"),
            (F.max("orders") / F.sum("orders")).alias("usual_share"),
        )
    )


def compute_running_totals(order_log: DataFrame) -> DataFrame:
    """For each live order, compute the customer's running count, spend and average, and time since the prior order."""
    has_amount = col("total_amount").isNotNull().cast("int")
    orders = Timeline.fit(order_log, ["customer_id"], ["created_at", "id"]).scan(
        purchases(order_log).drop("seq"),
        earlier_orders=sum_before(lit(1)),
        earlier_priced=sum_before(has_amount),
        earlier_spend=sum_before("total_amount"),
        previous_time=previous("created_at"),
    )
    running_totals = orders.withColumns(
        {
            "priced": zeroifnull("earlier_priced") + has_amount,
            "spend": (zeroifnull("earlier_spend") + zeroifnull("total_amount")).cast(
                TOTAL_TYPE
            ),
        }
    )
    return running_totals.select(
        col("id").alias("order_id"),
        "customer_id",
        "created_at",
        (zeroifnull("earlier_orders") + 1).alias("order_no"),
        when(col("priced") > 0, col("spend")).alias("running_spend"),
        safe_divide("spend", "priced").alias("running_avg"),
        elapsed("previous_time", "created_at").alias("seconds_since_previous"),
    )


def compute_cohort_retention(order_log: DataFrame) -> DataFrame:
    """Compute active customers, retention rate and revenue by first-purchase week and weeks elapsed since.

    Each partition of both windows holds at most one row per week.
    """
    return (
        purchases(order_log)
        .groupBy("customer_id", utc_date(week_start("created_at")).alias("week"))
        .agg(F.sum("total_amount").alias("spend"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_customers"), total("spend").alias("revenue"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
        .select(
            "cohort_week",
            "weeks_since",
            "cohort_size",
            "active_customers",
            "retention",
            "revenue",
        )
    )


def resolve_identities(customer_log: DataFrame) -> DataFrame:
    """Label each account with the minimum id and size of its connected component in the shared-email graph.

    Accounts sharing an email are linked to the one with the lowest id rather than pairwise, so even a placeholder
    address used by a third of all accounts produces only one edge per account.
    """
    accounts = materialize(
        filter_not_null(customer_log, "id")
        .select("id", ascii_lower(trim("email")).alias("email"))
        .distinct()
    )
    accounts_with_email = accounts.filter(col("email") != "")
    shared_emails = (
        accounts_with_email.groupBy("email")
        .agg(F.min("id").alias("b"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = join_dimension(
        accounts_with_email, shared_emails, ["email"], "inner"
    ).select(col("id").alias("a"), "b")
    components = connected_components(edges).select(
        col("node").alias("customer_id"), col("root").alias("identity_id")
    )
    component_sizes = components.groupBy("identity_id").agg(
        (count("*") + 1).alias("identity_size")
    )

    identities = (
        accounts.select(col("id").alias("customer_id"))
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("identity_id", coalesce("identity_id", "customer_id"))
    )
    identities_with_size = join_dimension(
        identities, component_sizes, ["identity_id"]
    ).fillna({"identity_size": 1})
    return identities_with_size.select("customer_id", "identity_id", "identity_size")


def customer_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the customers and their spend by tier and city."""
    folder = Folder(spark, data_dir)
    return build_segment_cube(folder.log(ORDERS), folder.log(CUSTOMERS))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend, for segmentation."""
    return compute_rfm_scores(Folder(spark, data_dir).log(ORDERS))


def customer_channel_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's most used channel alongside the most recent one, which profiles list as preferred."""
    return compute_channel_preferences(Folder(spark, data_dir).log(ORDERS))


def customer_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's cumulative spend, order count and average after every order."""
    return compute_running_totals(Folder(spark, data_dir).log(ORDERS))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and revenue for weekly cohorts of first-time buyers."""
    return compute_cohort_retention(Folder(spark, data_dir).log(ORDERS))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that ever shared an email address, directly or transitively, into one identity."""
    return resolve_identities(Folder(spark, data_dir).log(CUSTOMERS))
