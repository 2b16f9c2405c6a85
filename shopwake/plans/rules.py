"""The two order counting rules shared by batch reports and streaming jobs.

*Reported* metrics count changes: every change to an order counts again and nothing is retracted, so published values
never change. *Net* metrics count live orders: each order once, in its current state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shopwake.functions.text import coalesce_unknown
from shopwake.operators.changelog import get_current_rows, filter_not_null
from shopwake.operators.joins import join_dimension
from shopwake.schema import DELETE

CANCELLED = "CANCELLED"


def is_counted() -> Column:
    """Return whether an order change counts toward reported metrics. A null ``op`` or ``status`` excludes it."""
    return (col("op") != DELETE) & (col("status") != CANCELLED)


def is_live() -> Column:
    """Return whether an order counts toward net metrics, given its latest change with a ``deleted`` flag."""
    return ~col("deleted") & (col("status") != CANCELLED)


def get_live_orders(
    order_log: DataFrame, *columns: str, complete_in: tuple[str, ...] = ()
) -> DataFrame:
    """Return the orders that are not deleted or cancelled and have no nulls in ``status`` or ``complete_in``.

    The result contains ``id``, the ``seq`` of the latest change, ``columns`` and ``complete_in``.
    """
    orders = get_current_rows(order_log, "status", *columns, *complete_in)
    return (
        filter_not_null(orders, "status", *complete_in)
        .filter(col("status") != CANCELLED)
        .drop("status")
    )


def with_category(df: DataFrame, product_log: DataFrame) -> DataFrame:
    """Add the current ``category`` for each row's ``product_id``, or UNKNOWN if the product or category is missing."""
    categories = get_current_rows(product_log, "category").select(
        col("id").alias("product_id"), "category"
    )
    return join_dimension(df, categories, ["product_id"]).withColumn(
        "category", coalesce_unknown("category")
    )
