"""Product recommendations learned from customers' consecutive purchases.

The model has two parts. *Association rules* give the confidence that buyers of one product also buy another.
*Popularity* is each product's share of all buyers. A customer's score for a product is the highest confidence of any
rule from a product they purchased to that product, plus its weighted popularity.

The top products are computed exactly, using every rule, without a cross join of customers and products. Each product's
rules form a candidate list sorted by descending score, and one more list ranks products by popularity alone. For a
customer who has purchased ``n`` products, the first ``n + count`` entries of any list contain at least ``count`` new
ones, so lower-ranked entries can safely be pruned.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    every,
    explode,
    floor,
    greatest,
    isnotnull,
    length,
    lit,
    row_number,
    sequence,
    stack,
    struct,
    zeroifnull,
)

from shopwake.functions.times import timestamp_literal
from shopwake.operators.changelog import union_all
from shopwake.operators.joins import join_dimension
from shopwake.operators.timeline import Timeline, previous, sum_before
from shopwake.plans.rules import get_live_orders
from shopwake.schema import ORDERS
from shopwake.sources.folder import Folder
from shopwake.workspace import materialize

# Pseudocount added to each product's observed transitions, which lowers rule confidence for rare products.
CONFIDENCE_SMOOTHING = 20
POPULARITY_WEIGHT = 0.3

_CUSTOMER_PRODUCT_KEYS = ("customer_id", "product_id")
_FIRST_BAND_BITS = 4
# Candidate lists use integer sort keys, so scores are quantized to steps that a double represents exactly.
_SCORE_SCALE = 2**50


def learn_association_rules(orders: DataFrame) -> DataFrame:
    """Learn ``product_id, suggested, confidence`` rules from orders annotated with the customer's ``previous_product``."""
    transitions = orders.filter(col("previous_product") != col("product_id"))
    symmetric_pairs = stack(
        lit(2), "previous_product", "product_id", "product_id", "previous_product"
    )
    pair_counts = (
        transitions.select(symmetric_pairs.alias("product_id", "suggested"))
        .groupBy("product_id", "suggested")
        .count()
    )
    totals = pair_counts.groupBy("product_id").agg(F.sum("count").alias("all_steps"))
    confidence = (col("count") / (col("all_steps") + CONFIDENCE_SMOOTHING)).alias(
        "confidence"
    )
    return join_dimension(pair_counts, totals, ["product_id"], "inner").select(
        "product_id", "suggested", confidence
    )


def rank_candidate_lists(purchases: DataFrame, rules: DataFrame) -> DataFrame:
    """Rank the candidates in each list, returning ``list, suggested, score, rank``.

    Rank 0 has the highest score. ``list`` holds the rule's antecedent product, or null for the popularity list.
    """
    buyer_counts = materialize(
        purchases.groupBy(col("product_id").alias("suggested")).count()
    )
    popularity = col("count") / buyer_counts.select(F.sum("count")).scalar()
    score = zeroifnull("confidence") + POPULARITY_WEIGHT * popularity
    candidates = union_all(
        [buyer_counts, rules.join(buyer_counts, "suggested")]
    ).select(
        struct("product_id").alias("list"),
        "suggested",
        floor(score * -_SCORE_SCALE).alias("descending"),
    )
    candidates = materialize(candidates)
    ranked = Timeline.fit(candidates, ["list"], ["descending", "suggested"]).scan(
        candidates, rank=sum_before(lit(1))
    )
    score = (col("descending") / -_SCORE_SCALE).alias("score")
    return ranked.select("list", "suggested", score, zeroifnull("rank").alias("rank"))


def recommend(order_log: DataFrame, until: datetime, count: int) -> DataFrame:
    """Return the top ``count`` products not yet purchased by each customer with live orders before ``until``."""
    live_orders = get_live_orders(
        order_log, complete_in=("customer_id", "product_id", "created_at")
    )
    sequenced_orders = materialize(
        Timeline.fit(order_log, ["customer_id"], ["created_at", "id"])
        .scan(
            live_orders.filter(col("created_at") < timestamp_literal(until)),
            previous_product=previous("product_id"),
        )
        .select("customer_id", "previous_product", "product_id")
    )
    purchases = materialize(sequenced_orders.select(*_CUSTOMER_PRODUCT_KEYS).distinct())
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        _score_candidates(
            purchases,
            rank_candidate_lists(purchases, learn_association_rules(sequenced_orders)),
            count,
        )
        .select(
            "customer_id",
            row_number().over(rank_window).alias("suggestion_rank"),
            "product_id",
            "score",
        )
        .filter(col("suggestion_rank") <= count)
    )


def _score_candidates(
    purchases: DataFrame, candidate_lists: DataFrame, count: int
) -> DataFrame:
    """Score every product that a customer has not purchased and that could rank in their top ``count``.

    Lists are joined on rank bands that double in size, so a customer matches at most twice the entries they need.
    """
    customer_depths = purchases.groupBy("customer_id").agg(
        (F.count("*") + count).alias("depth")
    )
    customer_bands = union_all(
        [
            customer_depths,
            join_dimension(purchases, customer_depths, ["customer_id"], "inner"),
        ]
    ).select(
        *("customer_id", "depth", struct("product_id").alias("list")),
        explode(sequence(_rank_band(lit(0)), _rank_band(col("depth") - 1))).alias(
            "band"
        ),
    )
    joined = join_dimension(
        customer_bands,
        candidate_lists.withColumn("band", _rank_band(col("rank"))),
        ["list", "band"],
        "inner",
    )
    candidates = joined.filter(col("rank") < col("depth")).withColumnRenamed(
        "suggested", "product_id"
    )
    grouped = union_all(
        [candidates.select(*_CUSTOMER_PRODUCT_KEYS, "score"), purchases]
    ).groupBy(*_CUSTOMER_PRODUCT_KEYS)
    return grouped.agg(
        F.max("score").alias("score"), every(isnotnull("score")).alias("is_new")
    ).filter("is_new")


def _rank_band(rank: Column) -> Column:
    return greatest(length(F.bin(rank)), lit(_FIRST_BAND_BITS))


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    until: datetime = datetime(2025, 4, 14, tzinfo=UTC),
    count: int = 10,
) -> DataFrame:
    """Recommend products that each customer has not purchased, based on the orders before ``until``."""
    return recommend(Folder(spark, data_dir).log(ORDERS), until, count)
