"""Monetary expressions. Amounts are summed as exact decimals, so totals do not depend on partitioning or batching."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

TOTAL_TYPE = "decimal(22,2)"


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(col(numerator).cast("double"), col(denominator).cast("double"))
