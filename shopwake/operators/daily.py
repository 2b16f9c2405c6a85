"""Compute end-of-day states and totals from a change log without building a full snapshot for each day.

Each window partition has at most one row per day, so its size is bounded by the date range even for hot keys.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from shopwake.functions.times import utc_date
from shopwake.operators.changelog import filter_not_null, is_delete, newest_per_key

_SIGNS = {"old": -1, "new": 1}


def compute_daily_states(changelog: DataFrame, *columns: str) -> DataFrame:
    """Return ``old`` and ``new`` state structs for each id and UTC ``day`` on which it has changes.

    The end-of-day state is the highest-seq change that has arrived by then, or null if the row does not exist.
    """
    state = when(~is_delete(), struct(*columns)).alias("state")
    daily_latest = newest_per_key(
        filter_not_null(changelog, "id").select(
            "id", utc_date("arrived_at").alias("day"), "seq", state
        ),
        ["id", "day"],
    )
    window = Window.partitionBy("id").orderBy("day")

    def get_state_as_of(offset: int) -> Column:
        return max_by("state", "seq").over(
            window.rowsBetween(Window.unboundedPreceding, offset)
        )

    return daily_latest.select(
        "id", "day", get_state_as_of(-1).alias("old"), get_state_as_of(0).alias("new")
    )


def compute_daily_totals(
    changelog: DataFrame,
    columns: list[str],
    group_col: str,
    measures: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Sum the rows that exist at the end of each arrival ``day`` in ``changelog``, grouped by ``group_col``.

    ``measures`` maps a state struct to the named expressions to sum; ``row_count`` is always included. Each change
    adds its new state and retracts its old one, and a running sum of these daily deltas gives the totals.
    """
    states = array(
        *(
            struct(col(name).alias("state"), lit(sign).alias("sign"))
            for name, sign in _SIGNS.items()
        )
    )
    exprs = {"row_count": lit(1), **measures(col("state"))}
    deltas = (
        filter_not_null(
            compute_daily_states(changelog, group_col, *columns).select(
                "day", inline(states)
            ),
            "state",
        )
        .groupBy("day", col("state")[group_col].alias(group_col))
        .agg(
            *(
                F.sum(when(col("sign") > 0, expr).otherwise(-expr)).alias(name)
                for name, expr in exprs.items()
            )
        )
    )

    days = changelog.select(utc_date("arrived_at").alias("day"))
    window = Window.partitionBy(group_col).orderBy("day")
    running_totals = deltas.withColumns(
        {
            "next_move": lead("day").over(window),
            **{name: zeroifnull(F.sum(name).over(window)) for name in exprs},
        }
    )
    last_day = coalesce(date_sub("next_move", 1), days.select(F.max("day")).scalar())
    return (
        running_totals.filter(col("row_count") > 0)
        .withColumn("days_held", datediff(last_day, "day"))
        .withColumn("days_later", explode(sequence(lit(0), "days_held")))
        .select(date_add("day", "days_later").alias("day"), group_col, *exprs)
        .join(days.distinct(), "day", "left_semi")
    )
