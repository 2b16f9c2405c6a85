"""Derive table state from a change log.

A change log has ``seq`` (arrival order), ``arrived_at``, ``op``, ``source_ts_ms`` (commit time) and the full source
row, keyed by ``id``. Rows with the same ``seq`` are duplicates. A change is a delete only if ``op`` is exactly ``d``.

Deduplication by key uses ``row_number() = 1``. Spark plans this as a window group limit on both sides of the
shuffle, so each task reduces a hot key to a single row before shuffling.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit

from shopwake.schema import DELETE, Table


def is_delete() -> Column:
    """Return a predicate that is true for deletes and false otherwise, including when ``op`` is null."""
    return col("op").eqNullSafe(DELETE)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tables(dfs_by_table: Mapping[Table, DataFrame]) -> DataFrame:
    """Union one DataFrame per source table, tagging rows with a leading ``source_table`` column."""
    return union_all(
        df.select(lit(table.name).alias("source_table"), "*")
        for table, df in dfs_by_table.items()
    )


def filter_source_table(unioned: DataFrame, table: Table) -> DataFrame:
    """Return the rows of ``table`` from the output of :func:`union_tables`."""
    return unioned.filter(col("source_table") == table.name).drop("source_table")


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return rows.filter(reduce(and_, (col(name).isNotNull() for name in columns)))


def select_distinct_changes(changelog: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``seq`` and the given columns, dropping duplicate changes."""
    return changelog.select("seq", *columns).distinct()


def deduplicate_by_seq(changelog: DataFrame) -> DataFrame:
    """Keep one full row per ``seq``. Unlike ``distinct``, this avoids hashing wide rows."""
    return oldest_per_key(changelog, ["seq"])


def newest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the latest row for each key according to ``order``."""
    return _deduplicate_by_key(rows, keys, order, desc)


def oldest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the earliest row for each key according to ``order``."""
    return _deduplicate_by_key(rows, keys, order, asc)


def get_latest_changes(
    changelog: DataFrame, *columns: str, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the latest change per non-null id: ``id``, the ``order`` columns, ``columns`` and a ``deleted`` flag."""
    cols = dict.fromkeys(["id", *order, *columns])
    return newest_per_key(
        filter_not_null(changelog, "id").select(*cols, is_delete().alias("deleted")),
        ["id"],
        order,
    )


def get_latest_commits(changelog: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`get_latest_changes`, but in source commit order. Changes without a commit time are ignored."""
    return get_latest_changes(
        filter_not_null(changelog, "source_ts_ms"),
        *columns,
        order=("source_ts_ms", "seq")
    )


def drop_deleted(changes: DataFrame) -> DataFrame:
    """Filter out rows flagged as ``deleted`` and drop the flag."""
    return changes.filter(~col("deleted")).drop("deleted")


def get_current_rows(changelog: DataFrame, *columns: str) -> DataFrame:
    """Return the current table snapshot, with ``id``, ``seq`` and the given columns."""
    return drop_deleted(get_latest_changes(changelog, *columns))


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    direction: Callable[[str], Column],
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(direction, order))
    )
    return (
        rows.withColumn("__place", row_number)
        .filter(col("__place") == 1)
        .drop("__place")
    )
