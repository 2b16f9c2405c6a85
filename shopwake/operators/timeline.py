"""Skew-aware ordered window aggregations that spread each hot key across multiple tasks.

``Window.partitionBy(key).orderBy(time)`` sorts all rows of a key in a single task, which becomes a straggler when
one customer or product holds a third of the data. A :class:`Timeline` samples the data once and range-partitions each
hot key into slices of consecutive rows, each smaller than an average shuffle partition. Window functions then run
within each slice, and values from other slices are merged in from one pre-aggregated summary row per slice.

Slice boundaries only affect load balancing: results are exact for any boundaries. Without a hot key there are no
boundaries, and the plan is a plain window.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from shopwake.operators.joins import join_null_safe
from shopwake.session import get_shuffle_partitions

# Keys with fewer rows than this setting are not worth splitting.
MIN_SLICE_ROWS_SETTING = "spark.shopwake.minSliceRows"
_MIN_SLICE_ROWS = 50_000

# Slices are hash-partitioned, so several small slices per partition balance better than one large slice.
_SLICES_PER_PARTITION = 4

# Caps the sample at about 4,096 x 24 rows of a few integers each, regardless of input size.
_MAX_SLICES = 4096
_SAMPLES_PER_SLICE = 24

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

_last_non_null = partial(last, ignorenulls=True)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the non-null values preceding or following each row; null if there are none."""

    value: Column | str
    # Window function applied to the rows of a slice, and again to the slice summaries.
    running: Callable[[Column | str], Column]
    # Computes a slice's summary (its partial aggregate) from its values and their sort positions.
    summarize: Callable[[Column | str, Column], Column]
    # Merges the result within the slice with the result over the other slices.
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False
    next_row_only: bool = False


def previous(value: Column | str) -> WindowAggregate:
    """Build an aggregate that returns the last non-null value among the preceding rows."""
    return WindowAggregate(
        value,
        _last_non_null,
        lambda values, pos: max_by(values, when(isnotnull(values), pos)),
        coalesce,
    )


def next_row_value(value: Column | str) -> WindowAggregate:
    """Build an aggregate that returns the next row's value. It must be non-null; wrap nullable values in a struct."""
    return WindowAggregate(
        value, _last_non_null, min_by, coalesce, looks_ahead=True, next_row_only=True
    )


def sum_before(value: Column | str) -> WindowAggregate:
    return WindowAggregate(
        value, F.sum, lambda values, _: F.sum(values), _add_null_safe
    )


def sum_after(value: Column | str) -> WindowAggregate:
    return WindowAggregate(
        value, F.sum, lambda values, _: F.sum(values), _add_null_safe, looks_ahead=True
    )


def max_before(value: Column | str) -> WindowAggregate:
    return WindowAggregate(value, F.max, lambda values, _: F.max(values), greatest)


def min_after(value: Column | str) -> WindowAggregate:
    return WindowAggregate(
        value, F.min, lambda values, _: F.min(values), least, looks_ahead=True
    )


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` and sorted by the integer or timestamp columns in ``order``.

    The sort is ascending with nulls first. Without keys, all rows form one sequence. ``cuts`` holds the sorted
    boundaries at which a new slice starts, each a key hash followed by the order column values.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[tuple[int, ...], ...] = ()

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        min_rows: int = _MIN_SLICE_ROWS,
    ) -> Self:
        """Count and sample ``rows`` to choose slice boundaries. Keys with fewer than ``min_rows`` rows are not split.

        ``rows`` need not be the DataFrame that is scanned later. Any DataFrame with a similar distribution works, so
        a raw log can be sampled instead of an expensive table derived from it.
        """
        unsliced = cls(tuple(keys), tuple(order))
        spark = rows.sparkSession
        num_slices = min(
            _SLICES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SLICES
        )
        row_count = rows.count()
        rows_per_slice = max(
            row_count // num_slices,
            int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(min_rows))),
        )
        if row_count <= rows_per_slice:
            return unsliced

        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sample = rows.select(*keys, *order).sample(stride / rows_per_slice, seed=0)
        sampled_positions = sample.select(
            unsliced._key_hash(), *unsliced._ordinals(rows)
        ).collect()
        positions_by_key = groupby(
            sorted(map(tuple, sampled_positions)), key=lambda position: position[0]
        )
        boundaries = {
            boundary
            for _, positions in positions_by_key
            for boundary in list(positions)[stride::stride]
        }
        return cls(unsliced.keys, unsliced.order, tuple(sorted(boundaries)))

    def scan(self, rows: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column per named window aggregate."""
        if not self.cuts:
            return rows.withColumns(
                {
                    name: _aggregate_within_slice(agg, self.keys, self.order)
                    for name, agg in aggregates.items()
                }
            )

        slice_keys = (*self.keys, "__slice")
        sliced = rows.withColumn(
            "__slice",
            when(self._is_hot(), self._slice_at(self._ordinals(rows))).otherwise(-1),
        )
        within_slice = sliced.withColumns(
            {
                name: _aggregate_within_slice(agg, slice_keys, self.order)
                for name, agg in aggregates.items()
            }
        )
        # Safe to broadcast: there are at most two slices per boundary, and the sample size caps the boundary count.
        cross_slice = broadcast(
            self._carried(sliced.filter(self._is_hot()), aggregates)
        )
        return join_null_safe(within_slice, cross_slice, slice_keys, "left").select(
            *rows.columns,
            *(
                agg.combine(col(name), col(f"__carried_{name}")).alias(name)
                for name, agg in aggregates.items()
            ),
        )

    def drop_copies(self, rows: DataFrame) -> DataFrame:
        """Deduplicate on the key and order columns, assuming rows that match on them are identical.

        Without hot keys, this shares its shuffle and sort with a subsequent :meth:`scan`.
        """
        if self.cuts:
            return rows.distinct()
        position = struct(*self.order)
        is_duplicate = (
            lag(position)
            .over(Window.partitionBy(*self.keys).orderBy(*self.order))
            .eqNullSafe(position)
        )
        return (
            rows.withColumn("__repeated", is_duplicate)
            .filter(~col("__repeated"))
            .drop("__repeated")
        )

    def _carried(
        self, hot_rows: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        """For each slice of a hot key, compute each aggregate over the key's preceding or following slices."""
        position = struct(*self._ordinals(hot_rows))
        summaries = (
            hot_rows.filter(
                reduce(or_, (isnotnull(agg.value) for agg in aggregates.values()))
            )
            .groupBy(*self.keys, col("__slice").alias("__own"))
            .agg(
                *(
                    agg.summarize(agg.value, position).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        # An all-null slice has no summary but still needs a row, so generate an empty one from a neighbouring summary.
        slice_window = Window.partitionBy(*self.keys).orderBy("__own")
        first_slice = when(
            lag("__own").over(slice_window).isNull(), self._slice_at([])
        ).otherwise(col("__own"))
        last_slice = coalesce(
            lead("__own").over(slice_window) - 1,
            self._slice_at([lit(_HIGHEST)] * len(self.order)),
        )
        slice_ranges = summaries.withColumn(
            "__slices", sequence(first_slice, last_slice)
        )
        all_slices = slice_ranges.withColumn("__slice", explode("__slices"))
        has_summary = col("__slice") == col("__own")
        return all_slices.select(
            *self.keys,
            "__slice",
            *(
                _running_aggregate(
                    agg, when(has_summary, col(name)), self.keys, ["__slice"]
                ).alias(f"__carried_{name}")
                for name, agg in aggregates.items()
            ),
        )

    def _ordinals(self, rows: DataFrame) -> list[Column]:
        """Convert the order columns to non-null integers."""
        is_timestamp = {
            field.name: isinstance(field.dataType, TimestampType)
            for field in rows.schema
        }
        return [
            coalesce(unix_micros(name) if is_timestamp[name] else name, lit(_LOWEST))
            for name in self.order
        ]

    def _key_hash(self) -> Column:
        return xxhash64(struct(*self.keys))

    def _is_hot(self) -> Column:
        return self._key_hash().isin({boundary[0] for boundary in self.cuts})

    def _slice_at(self, ordinals: Sequence[Column]) -> Column:
        """Binary-search for the slice index: the number of boundaries at or before (key hash, ``ordinals``)."""
        position = array(self._key_hash(), *ordinals)
        boundaries = expr(
            _array_sql(
                _array_sql(f"{number}L" for number in boundary)
                for boundary in self.cuts
            )
        )
        steps = array(
            *(lit(1 << bit) for bit in reversed(range(len(self.cuts).bit_length())))
        )
        return aggregate(
            steps,
            lit(0),
            lambda index, step: when(
                get(boundaries, index + step - 1) <= position, index + step
            ).otherwise(index),
        )


def _aggregate_within_slice(
    agg: WindowAggregate, keys: Sequence[str], order: Sequence[str]
) -> Column:
    """Evaluate an aggregate within one slice. Next-row lookups use ``lead`` to avoid a second, descending sort."""
    if agg.next_row_only:
        return lead(agg.value).over(Window.partitionBy(*keys).orderBy(*order))
    return _running_aggregate(agg, agg.value, keys, order)


def _running_aggregate(
    agg: WindowAggregate, value: Column | str, keys: Sequence[str], order: Sequence[str]
) -> Column:
    direction = desc if agg.looks_ahead else asc
    window = (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return agg.running(value).over(window)


def _add_null_safe(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"
