"""As-of (point-in-time) join of events to versioned state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from shopwake.operators.changelog import filter_not_null, union_all
from shopwake.operators.timeline import Timeline, previous


def asof_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    state_col: str,
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``state_col`` to each event from the latest version of its ``key`` at or before the event's ``time_col``.

    Both DataFrames must contain ``key``, ``time_col`` and ``seq``; ``time_col`` may be ``seq`` itself. Ties between
    versions are broken by ``seq``. A version with a null state, such as a delete, clears the state. Events with no
    matching version, a null key or a null ``time_col`` get a null state.

    Events and versions are unioned and sorted per key, which avoids an events x versions cross product.
    Hot keys are detected by sampling ``shaped_like``, if given: a cheap proxy for events that are expensive to compute.
    """
    order = list(dict.fromkeys([time_col, "__is_event", "seq"]))
    versions = filter_not_null(versions, key, time_col).withColumn("__is_event", lit(0))
    versions = versions.select(key, *order, struct(state_col).alias("__version"))
    proxy_events = (events if shaped_like is None else shaped_like).withColumn(
        "__is_event", lit(1)
    )
    timeline = Timeline.fit(
        union_all([versions, proxy_events.select(key, *order)]), [key], order
    )

    merged = union_all(
        [
            events.withColumn("__is_event", lit(1)),
            versions.distinct() if timeline.cuts else versions,
        ]
    )
    return (
        timeline.scan(merged, __in_force=previous("__version"))
        .filter(col("__is_event") == 1)
        .select(*events.columns, f"__in_force.{state_col}")
    )
