"""DataFrame helpers for passing wide rows to Python, materializing narrow results, and joining them back."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shopwake.operators.joins import fits_broadcast
from shopwake.session import PLAN_SETTINGS, apply_default_settings
from shopwake.workspace import materialize

# Each Arrow batch has several copies across the JVM and Python, all outside the executor heap.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# Without this, adaptive query execution does not optimize the final stage of a cached plan.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
_MIN_FILE_ROWS, _MAX_FILE_ROWS = 1000, 1_000_000


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Limit the Arrow batch size for the session of ``df``, unless the user has already configured it."""
    apply_default_settings(df.sparkSession, _BATCH_SETTINGS)


def store(narrow: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame, coalescing it to the fewest files that still keep the cores busy."""
    return _materialize_and_count(narrow)[0]


def broadcast_if_small(narrow: DataFrame) -> DataFrame:
    """Materialize a DataFrame of a few fixed-width columns and add a broadcast hint if its row count is small enough.

    Broadcasting avoids shuffling the text on the other side of the join. Above the threshold a shuffle join is used,
    and because the rows are read directly from a table, Spark can split skewed partitions.
    """
    materialized, row_count = _materialize_and_count(narrow)
    return broadcast(materialized) if fits_broadcast(row_count) else materialized


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def _materialize_and_count(narrow: DataFrame) -> tuple[DataFrame, int]:
    spark = narrow.sparkSession
    apply_default_settings(spark, PLAN_SETTINGS | _CACHE_SETTINGS)
    narrow.persist()
    try:
        row_count = narrow.count()
        parallelism = min(
            spark.sparkContext.defaultParallelism, row_count // _MIN_FILE_ROWS
        )
        return (
            materialize(
                narrow.coalesce(max(parallelism, row_count // _MAX_FILE_ROWS + 1))
            ),
            row_count,
        )
    finally:
        narrow.unpersist()
