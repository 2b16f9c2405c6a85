"""Deterministic, per-change watermarks for closing event-time windows.

A window is closed by the first change, in ``seq`` order, whose ``created_at`` is at least the allowed delay past the
window's end. Spark's built-in watermark only advances between micro-batches, so the rows it drops depend on batch
boundaries and a replay gives different results. Here each window records the ``seq`` that closed it, and any change
arriving after that is late. Only one row per window is sorted; the changes themselves are only aggregated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from shopwake.functions.times import add_seconds, period_start
from shopwake.operators.changelog import filter_not_null
from shopwake.operators.timeline import Timeline, min_after

WATERMARK_KEYS = ("delay_seconds", "window_start")
WATERMARK_SCHEMA = "delay_seconds int, window_start timestamp, entered_seq bigint"


def compute_watermark_advances(
    changes: DataFrame, window_seconds: int, delays: Sequence[int]
) -> DataFrame:
    """Compute ``entered_seq``, the seq at which the watermark enters the window, for each delay and window.

    This is the first change whose ``created_at`` minus the delay falls in the window, and it closes all earlier
    windows. Every window containing a change gets a row, with a null ``entered_seq`` if no change qualifies.
    """
    cols_by_delay = {delay: f"entered_{delay}" for delay in delays}
    min_seqs = (
        filter_not_null(changes, "created_at")
        .groupBy(
            period_start("created_at", window_seconds).alias("own"),
            *(
                period_start(add_seconds("created_at", -d), window_seconds).alias(name)
                for d, name in cols_by_delay.items()
            ),
        )
        .agg(F.min("seq").alias("seq"))
    )
    advances = [
        struct(
            lit(delay).alias("delay_seconds"),
            col(window).alias("window_start"),
            seq.alias("entered_seq"),
        )
        for delay, name in cols_by_delay.items()
        for window, seq in ((name, col("seq")), ("own", lit(None).cast("bigint")))
    ]
    return merge_marks(min_seqs.select(inline(array(*advances))))


def merge_marks(marks: DataFrame) -> DataFrame:
    """Merge watermark advances from multiple parts of a change log, keeping the earliest per delay and window."""
    return marks.groupBy(*WATERMARK_KEYS).agg(F.min("entered_seq").alias("entered_seq"))


def compute_closing_seqs(marks: DataFrame) -> DataFrame:
    """Compute ``closing_seq`` for each delay and window. It is null while the window is open."""
    timeline = Timeline.fit(marks, ["delay_seconds"], ["window_start"])
    return timeline.scan(marks, closing_seq=min_after("entered_seq")).drop(
        "entered_seq"
    )


def is_window_closed(marks: DataFrame) -> Column:
    """Return a predicate on ``window_start`` that matches closed windows and supports file skipping.

    ``marks`` must contain the watermark advances for a single delay.
    """
    first_open = (
        filter_not_null(marks, "entered_seq")
        .agg(unix_micros(F.max("window_start")))
        .first()[0]
    )
    return (
        lit(False)
        if first_open is None
        else col("window_start") < timestamp_micros(lit(first_open))
    )
