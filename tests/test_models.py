"""Tests for the ML models: accuracy on held-out orders and absence of data leakage."""

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from shopwake.definitions import load_sql_definition
from shopwake.plans.models import (
    customer_spend_clusters,
    hourly_order_forecast,
    order_cancellation_model,
    repeat_purchase_model,
)
from shopwake.plans.recommendations import product_recommendations
from shopwake.schema import ORDERS
from tests.comparison import (
    assert_same_rows,
    records,
    run_duckdb_query,
    to_sorted_tuples,
)
from tests.messy import generate_messy_data
from tests.shop import to_epoch_millis, order

CUTOFF = datetime(2025, 4, 14)
MESSY_CUTOFF = datetime(2025, 4, 1)


@pytest.fixture
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def purchases(data_dir: str) -> list[dict]:
    return sorted(
        records(run_duckdb_query(load_sql_definition("purchases"), data_dir)),
        key=lambda row: (row["created_at"], row["id"]),
    )


def load_purchase_histories(data_dir: str, cutoff: datetime) -> dict[int, list[int]]:
    """Return the product IDs each customer bought before the cutoff, in purchase order."""
    histories = defaultdict(list)
    for row in purchases(data_dir):
        if row["created_at"] < cutoff and row["product_id"] is not None:
            histories[row["customer_id"]].append(row["product_id"])
    return histories


def assert_prediction_quality(
    predictions, label_column: str, probability_column: str, max_bias: float
) -> None:
    labels, probabilities = map(
        np.array, zip(*to_sorted_tuples(predictions, label_column, probability_column))
    )
    negative_scores = np.sort(probabilities[~labels])
    concordant_counts = (
        sum(
            np.searchsorted(negative_scores, probabilities[labels], side)
            for side in ("left", "right")
        )
        / 2
    )
    area_under_roc = concordant_counts.mean() / len(negative_scores)
    assert area_under_roc >= 0.68
    assert abs(probabilities.mean() - labels.mean()) <= max_bias


@pytest.mark.side_by_side
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_root, scale):
    rows = to_sorted_tuples(customer_spend_clusters(spark, str(data_root / scale)))
    features = np.array(
        [
            (np.log1p(row[1]), np.log1p(float(max(row[2], 0))), to_epoch_millis(row[3]))
            for row in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in rows])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), segments].sum()
        <= 0.4 * (features**2).sum()
    )


@pytest.mark.parametrize(
    "amounts", [["10"], ["10", "10", "10"], ["10", "10", "-5", None]]
)
def test_customers_with_identical_features_share_a_segment(spark, shop, amounts):
    shop.log(
        ORDERS,
        *(
            order(key, key, amount=amount, customer_id=key)
            for key, amount in enumerate(amounts)
        )
    )
    rows = to_sorted_tuples(
        customer_spend_clusters(spark, shop.path), "total_spend", "segment"
    )
    spend_groups = {amount == "10" for amount in amounts}
    assert len(rows) == len(amounts)
    assert (
        len({(spend > 0, segment) for spend, segment in rows})
        == len({segment for _, segment in rows})
        == len(spend_groups)
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cancellations_are_predicted(spark, data_root, scale):
    assert_prediction_quality(
        order_cancellation_model(spark, str(data_root / scale)),
        "cancelled",
        "cancel_probability",
        0.05,
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_repeat_purchases_are_predicted(spark, data_root, scale):
    assert_prediction_quality(
        repeat_purchase_model(spark, str(data_root / scale)),
        "ordered_again",
        "repeat_probability",
        0.15,
    )


@pytest.mark.parametrize(
    ("model", "arguments", "outcome"),
    [
        (repeat_purchase_model, [MESSY_CUTOFF], "ordered_again"),
        (product_recommendations, [MESSY_CUTOFF], "none"),
        (
            hourly_order_forecast,
            [MESSY_CUTOFF - timedelta(weeks=2), 2],
            "actual_orders",
        ),
    ],
)
def test_held_out_orders_do_not_leak_into_predictions(
    spark, shop, model, arguments, outcome
):
    before = (
        model(spark, shop.deliver(generate_messy_data()).path, *arguments)
        .drop(outcome)
        .toArrow()
    )
    shop.log(
        ORDERS,
        *(
            order(5000 + key, 5000 + key, customer_id=key, created_at=MESSY_CUTOFF)
            for key in range(30)
        )
    )
    assert before.num_rows and not any(column.null_count for column in before.columns)
    assert_same_rows(model(spark, shop.path, *arguments).drop(outcome), before)


def test_held_out_labels_do_not_leak_into_cancellation_scores(spark, shop):
    before = order_cancellation_model(
        spark, shop.deliver(generate_messy_data()).path, MESSY_CUTOFF
    ).toArrow()
    scored_order_ids = before["order_id"].to_pylist()
    shop.log(
        ORDERS,
        *(order(5000 + key, key, "u", status="CANCELLED") for key in scored_order_ids)
    )
    after = order_cancellation_model(spark, shop.path, MESSY_CUTOFF).toArrow()
    assert scored_order_ids and all(
        row["cancelled"] and 0 <= row["cancel_probability"] <= 1
        for row in records(after)
    )
    assert_same_rows(after.drop_columns("cancelled"), before.drop_columns("cancelled"))


@pytest.mark.parametrize(
    ("model", "arguments"),
    [(customer_spend_clusters, []), (order_cancellation_model, [MESSY_CUTOFF])],
)
def test_models_work_in_session_with_observed_metrics(
    spark, messy_dir, model, arguments
):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    assert model(session, messy_dir, *arguments).collect()
