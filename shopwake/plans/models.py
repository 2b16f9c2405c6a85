"""Models trained on the order history: customer segments, cancellations, repeat purchases and hourly demand.

Models are fitted with MLlib, but rows are scored with column expressions built from the fitted parameters.
``model.transform`` would serialize the model's training summary to every task, along with the Spark session, which is
not always serializable.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    max_by,
    min_by,
    stddev_pop,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from shopwake.functions.times import (
    HOUR,
    WEEK,
    add_seconds,
    elapsed,
    floor_div,
    timestamp_literal,
)
from shopwake.operators.asof import asof_join
from shopwake.operators.changelog import filter_not_null, is_delete, union_all
from shopwake.plans.customers import compute_buyer_totals, purchases
from shopwake.plans.rules import CANCELLED, get_live_orders
from shopwake.schema import CHANNELS, CREATE, CUSTOMERS, ORDERS, TIERS
from shopwake.sources.folder import Folder
from shopwake.workspace import materialize

NUM_SEGMENTS = 4
# k-means can converge to a poor local optimum, so keep the best of several initializations.
KMEANS_STARTS = 3
REPEAT_HORIZON = timedelta(days=14)

_HOURS_PER_WEEK = WEEK // HOUR


def segment_buyers_by_spend(
    order_log: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each buyer's totals and k-means ``segment``.

    The features are log order count, log spend and last order time, all standardized.
    """
    buyers = materialize(
        compute_buyer_totals(order_log).select(
            "customer_id", "order_count", "total_spend", "last_order_time"
        )
    )
    features = [
        log1p("order_count"),
        _clipped_log1p("total_spend"),
        unix_micros("last_order_time").cast("double"),
    ]
    stats = buyers.agg(
        *(
            struct(avg(feature), stddev_pop(feature), F.min(feature) < F.max(feature))
            for feature in features
        )
    )
    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(features, stats.first())
        if has_variance
    ]
    if not scaled:
        return buyers.withColumn("segment", lit(0))

    train_df = buyers.select(
        array_to_vector(_to_feature_array(scaled)).alias("features")
    )
    models = (
        KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01).fit(train_df)
        for seed in range(KMEANS_STARTS)
    )
    centroids = min(
        models, key=lambda model: model.summary.trainingCost
    ).clusterCenters()
    return buyers.withColumn(
        "segment",
        _nearest_centroid_index(
            scaled, sorted(centroid.tolist() for centroid in centroids)
        ),
    )


def label_order_cancellations(
    order_log: DataFrame, customer_log: DataFrame
) -> DataFrame:
    """Return each current order and its customer's ``tier`` as of creation, labeled by whether it ended ``cancelled``."""
    order_fields = struct(
        "seq", "customer_id", "created_at", "quantity", "total_amount", "channel"
    )
    orders = (
        filter_not_null(order_log, "id")
        .groupBy(col("id").alias("order_id"))
        .agg(
            min_by(order_fields, when(col("op") == CREATE, col("seq"))).alias("placed"),
            max_by(
                when(~is_delete(), col("status").eqNullSafe(CANCELLED)), "seq"
            ).alias("cancelled"),
        )
        .select("order_id", "cancelled", "placed.*")
    )
    tier = when(~is_delete(), col("tier"))
    tier_history = customer_log.select(
        col("id").alias("customer_id"), "seq", tier.alias("tier")
    )
    labeled_orders = filter_not_null(orders, "cancelled", "created_at")
    return asof_join(
        labeled_orders,
        tier_history,
        "customer_id",
        "seq",
        "tier",
        shaped_like=order_log,
    )


def predict_cancellation_risk(
    order_log: DataFrame, customer_log: DataFrame, train_until: datetime
) -> DataFrame:
    """Train on orders placed before ``train_until`` and predict the cancellation probability of the rest.

    The features use only what was known at placement: channel, tier, quantity and amount.
    """
    features = [
        *(col("channel").eqNullSafe(channel) for channel in CHANNELS),
        *(col("tier").eqNullSafe(tier) for tier in TIERS),
        _clipped_log1p("quantity"),
        _clipped_log1p("total_amount"),
        col("total_amount").isNull(),
    ]
    orders = materialize(label_order_cancellations(order_log, customer_log)).withColumn(
        "features", _to_feature_array(features)
    )
    is_train = col("created_at") < timestamp_literal(train_until)
    scored = _fit_and_predict_probability(
        orders.filter(is_train),
        orders.filter(~is_train),
        "cancelled",
        "cancel_probability",
    )
    return scored.select("order_id", "cancelled", "cancel_probability")


def build_buyer_features(orders: DataFrame, cut: datetime) -> DataFrame:
    """Build ``features`` and the ``ordered_again`` label for each customer who ordered before ``cut``.

    The features use fixed lookback windows, so that they are comparable across cutoffs.
    """
    created_at = col("created_at")

    def count_orders_between(start: int, end: int) -> Column:
        start_ts = timestamp_literal(cut + start * REPEAT_HORIZON)
        end_ts = timestamp_literal(cut + end * REPEAT_HORIZON)
        return count_if((created_at >= start_ts) & (created_at < end_ts))

    lookback_counts = [
        count_orders_between(-1, 0),
        count_orders_between(-2, -1),
        count_orders_between(-2, 0),
    ]
    return (
        orders.groupBy("customer_id")
        .agg(
            count_if(created_at < timestamp_literal(cut)).alias("prior_orders"),
            (count_orders_between(0, 1) > 0).alias("ordered_again"),
            _to_feature_array(
                [
                    *map(log1p, lookback_counts),
                    log1p(count_if(created_at < timestamp_literal(cut))),
                ]
            ).alias("features"),
        )
        .filter(col("prior_orders") > 0)
    )


def predict_repeat_purchase(order_log: DataFrame, cut: datetime) -> DataFrame:
    """Predict each existing buyer's probability of ordering in the two weeks starting at ``cut``.

    The model is trained with a cutoff two weeks earlier, so no order at or after ``cut`` leaks into training.
    """
    orders = materialize(purchases(order_log).select("customer_id", "created_at"))
    train_df = materialize(build_buyer_features(orders, cut - REPEAT_HORIZON))
    scored = _fit_and_predict_probability(
        train_df,
        build_buyer_features(orders, cut),
        "ordered_again",
        "repeat_probability",
    )
    return scored.select(
        "customer_id", "prior_orders", "ordered_again", "repeat_probability"
    )


def forecast_demand(
    order_log: DataFrame, start: datetime, training_weeks: int
) -> DataFrame:
    """Return actual and forecast live orders per hour and channel for the week after the training period.

    Training covers ``training_weeks`` weeks from ``start``. The weekly total is extrapolated from the linear trend of
    the training weeks' totals. It is then allocated by the training shares of channel, day of week and hour of day,
    which is the maximum-likelihood fit of a Poisson model with these three factors. All window functions run over the
    fixed-size grid of hours and channels.
    """
    total_hours = (training_weeks + 1) * _HOURS_PER_WEEK
    orders = (
        get_live_orders(order_log, complete_in=("created_at", "channel"))
        .select(
            elapsed(timestamp_literal(start), "created_at", HOUR).alias("hour"),
            "channel",
            "id",
        )
        .filter(
            col("hour").between(0, total_hours - 1) & col("channel").isin(*CHANNELS)
        )
    )
    grid = order_log.sparkSession.range(total_hours).select(
        col("id").alias("hour"), explode(lit(list(CHANNELS))).alias("channel")
    )
    hourly_counts = (
        union_all([orders, grid])
        .groupBy("hour", "channel")
        .agg(count("id").alias("actual_orders"))
    )

    week = floor_div(col("hour"), _HOURS_PER_WEEK)
    train_count = when(week < training_weeks, col("actual_orders"))
    global_window = Window.partitionBy()
    train_total = F.sum(train_count).over(global_window)
    mean_week = (training_weeks - 1) / 2
    sum_of_squares = sum((index - mean_week) ** 2 for index in range(training_weeks))
    slope = zeroifnull(
        try_divide(
            F.sum(train_count * (week - mean_week)).over(global_window),
            lit(sum_of_squares),
        )
    )
    forecast = greatest(
        train_total / training_weeks + slope * (training_weeks - mean_week), lit(0.0)
    )
    for factor in (col("channel"), floor_div(col("hour"), 24) % 7, col("hour") % 24):
        forecast *= zeroifnull(
            try_divide(F.sum(train_count).over(Window.partitionBy(factor)), train_total)
        )

    hour_start = add_seconds(timestamp_literal(start), col("hour") * HOUR)
    return (
        hourly_counts.withColumn("forecast_orders", forecast)
        .filter(week == training_weeks)
        .select(
            hour_start.alias("hour_start"),
            "channel",
            "actual_orders",
            "forecast_orders",
        )
    )


def _clipped_log1p(column: str) -> Column:
    """Return ln(1 + value), treating null and negative values as 0."""
    return log1p(greatest(col(column).cast("double"), lit(0.0)))


def _to_feature_array(features: Sequence[Column]) -> Column:
    return array(*(feature.cast("double") for feature in features))


def _nearest_centroid_index(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the index of the centroid closest to the feature vector."""
    squared_distances = (
        sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
        for centroid in centroids
    )
    indexed_distances = (
        struct(distance, lit(index).alias("index"))
        for index, distance in enumerate(squared_distances)
    )
    return array_min(array(*indexed_distances))["index"]


def _fit_and_predict_probability(
    train_df: DataFrame, scoring_df: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Fit a logistic regression of the boolean ``label_col`` on ``features`` and add its probability to ``scoring_df``.

    If the training data lacks either class, no model is fitted and every row gets the Laplace-smoothed base rate.
    """
    num_rows, num_positives = train_df.agg(count("*"), count_if(label_col)).first()
    if num_positives in (0, num_rows):
        return scoring_df.withColumn(
            output_col, lit((num_positives + 1) / (num_rows + 2))
        )
    labeled_df = train_df.withColumns(
        {
            "features": array_to_vector("features"),
            "label": col(label_col).cast("double"),
        }
    )
    model = LogisticRegression(regParam=1 / num_rows, maxIter=30, tol=1e-4).fit(
        labeled_df
    )
    terms = (
        col("features")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return scoring_df.withColumn(
        output_col, 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    )


def customer_spend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by order count, spend and last order time."""
    return segment_buyers_by_spend(Folder(spark, data_dir).log(ORDERS))


def order_cancellation_model(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = datetime(2025, 4, 7, tzinfo=UTC),
) -> DataFrame:
    """Predict at placement which orders will be cancelled, since reported revenue is not reversed on cancellation."""
    folder = Folder(spark, data_dir)
    return predict_cancellation_risk(
        folder.log(ORDERS), folder.log(CUSTOMERS), train_until
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = datetime(2025, 4, 14, tzinfo=UTC),
) -> DataFrame:
    """Predict which customers will order again within two weeks, as a churn signal for their profile."""
    return predict_repeat_purchase(Folder(spark, data_dir).log(ORDERS), cut)


def hourly_order_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 3, tzinfo=UTC),
    training_weeks: int = 7,
) -> DataFrame:
    """Forecast a week's orders per hour and channel, as the baseline for a live dashboard."""
    return forecast_demand(Folder(spark, data_dir).log(ORDERS), start, training_weeks)
