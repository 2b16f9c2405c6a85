"""Equi-joins optimized for skewed keys and large stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, isnull, unix_micros
from pyspark.sql.types import TimestampType

from shopwake.session import IN_FILTER_THRESHOLD_SETTING

# With a few fixed-width columns, this many rows take up tens of megabytes.
_MAX_BROADCAST_ROWS = 1_000_000
_MAX_PUSHED_KEYS = 10_000


def fits_broadcast(row_count: int) -> bool:
    """Return whether ``row_count`` rows are small enough to broadcast, assuming a few fixed-width columns."""
    return row_count <= _MAX_BROADCAST_ROWS


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a left, semi or anti join on identically named join keys, using null-safe equality."""
    aliases = {key: f"__right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed facts to a dimension that was just aggregated by the join keys.

    Spark broadcasts the dimension if it is small, and otherwise splits the join's skewed partitions. Splitting requires
    both sides to come directly from a shuffle, so the dimension is rebalanced. By default, Spark also skips splitting
    if the next step groups by all of the ``keys`` and therefore relies on the join's output partitioning.
    """
    return facts.join(dimension.hint("rebalance"), list(keys), how)


def filter_by_keys(stored: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Filter a large table to rows matching a row of ``lookup_keys`` on all its columns, using null-safe equality.

    Key columns must be integers or timestamps, and the table should be sorted by the first. Up to 10,000 keys are
    pushed down as IN predicates, so only the Parquet pages containing them are read. Above that, their range is pushed
    down instead, and the keys are counted and broadcast if small enough, to avoid shuffling ``stored``.
    """
    key_cols, lookup_keys = lookup_keys.columns, lookup_keys.distinct()
    timestamp_cols = {
        field.name
        for field in lookup_keys.schema
        if isinstance(field.dataType, TimestampType)
    }
    int_keys = lookup_keys.withColumns(
        {name: unix_micros(name) for name in timestamp_cols}
    )
    collected_keys = int_keys.take(_MAX_PUSHED_KEYS + 1)
    if not collected_keys:
        return stored.limit(0)

    def to_sql_literal(name: str, value: int | None) -> str:
        return (
            "NULL"
            if value is None
            else (
                f"timestamp_micros({value}L)" if name in timestamp_cols else f"{value}L"
            )
        )

    if (count := len(collected_keys)) <= _MAX_PUSHED_KEYS:
        chunk_size = max(
            int(stored.sparkSession.conf.get(IN_FILTER_THRESHOLD_SETTING)), 1
        )
        for name, values in zip(key_cols, map(set, zip(*collected_keys))):
            keys = [to_sql_literal(name, value) for value in sorted(values - {None})]
            predicates = [
                f"{name} IN ({', '.join(keys[i : i + chunk_size])})"
                for i in range(0, len(keys), chunk_size)
            ]
            stored = stored.filter(
                " OR ".join(predicates + [f"{name} IS NULL"] * (None in values))
            )
        if len(key_cols) == 1:
            return stored
    else:
        name = key_cols[0]
        count, null_count, *bounds = int_keys.agg(
            F.count("*"), count_if(isnull(name)), F.min(name), F.max(name)
        ).first()
        in_range = f"{name} BETWEEN {to_sql_literal(name, bounds[0])} AND {to_sql_literal(name, bounds[1])}"
        stored = stored.filter(
            f"{in_range} OR {name} IS NULL" if null_count else in_range
        )
    return join_null_safe(
        stored,
        broadcast(lookup_keys) if fits_broadcast(count) else lookup_keys,
        key_cols,
        "left_semi",
    )
