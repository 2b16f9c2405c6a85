"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from shopwake.operators.changelog import filter_not_null
from shopwake.operators.timeline import Timeline, sum_after, sum_before
from shopwake.workspace import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute exact nearest-rank quantiles, returning one row per group and one column per quantile.

    Quantile q is the value at rank ceil(q x n) among a group's n values in ascending order. Values must be integers;
    nulls are ignored. Spark's ``percentile`` would hold each group in a single task's memory, so this builds a
    histogram and computes cumulative counts with a ``Timeline``, which splits large groups.
    """
    histogram = materialize(
        filter_not_null(df, value_col)
        .groupBy(*keys, value_col)
        .agg(count("*").alias("__count"))
    )
    ranked = Timeline.fit(histogram, keys, [value_col]).scan(
        histogram, __below=sum_before("__count"), __above=sum_after("__count")
    )
    cumulative_count = zeroifnull("__below") + col("__count")
    total_count = cumulative_count + zeroifnull("__above")
    return ranked.groupBy(*keys).agg(
        *(
            F.min(
                when(
                    cumulative_count * q.denominator >= total_count * q.numerator,
                    col(value_col),
                )
            ).alias(name)
            for name, q in quantiles.items()
        )
    )
