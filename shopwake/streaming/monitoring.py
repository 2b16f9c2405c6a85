"""CDC throughput and lag monitoring. These metrics measure load, so every delivered row counts, including duplicates.

Both jobs are streaming aggregations in Spark's state store. They set no watermark, so no row is dropped as late, and
their state grows only with the time range covered.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    percentile_approx,
    unix_millis,
    window,
)

from shopwake.functions.times import utc_date
from shopwake.operators.changelog import filter_not_null, union_tables
from shopwake.plans.estimates import QUANTILE_ACCURACY
from shopwake.schema import CREATE, DELETE, OPS, SNAPSHOT, UPDATE
from shopwake.sources.folder import Folder, DataFolderStream
from shopwake.streaming.job import UpsertJob

# A change is slow if it takes longer than this from commit to arrival.
SLOW_LAG_MS = 5000

_OP_COUNTS = {
    "creates": CREATE,
    "updates": UPDATE,
    "deletes": DELETE,
    "snapshot_reads": SNAPSHOT,
}
_LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


class ChangeThroughput(UpsertJob[Folder]):
    """Computes change counts by operation and the maximum lag, per table and five-minute arrival window."""

    name = "change-throughput"
    schema = (
        "source_table string, window_start timestamp, creates bigint, updates bigint, deletes bigint, "
        "snapshot_reads bigint, other_ops bigint, max_lag_ms bigint"
    )
    keys = ("source_table", "window_start")

    def stream(self, source: Folder) -> DataFrame:
        return (
            _read_changes_with_lag(source)
            .groupBy(
                "source_table",
                window("arrived_at", "5 minutes")["start"].alias("window_start"),
            )
            .agg(
                *(
                    count_if(col("op") == op).alias(name)
                    for name, op in _OP_COUNTS.items()
                ),
                count_if(col("op").isNull() | ~col("op").isin(*OPS)).alias("other_ops"),
                F.max("lag_ms").alias("max_lag_ms"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.publish(batch, batch_id)


class CaptureLag(UpsertJob[Folder]):
    """Computes approximate percentiles of commit-to-arrival lag per table and day, excluding snapshot reads."""

    name = "capture-lag"
    schema = (
        "source_table string, arrival_date date, change_count bigint, slow_count bigint, "
        "p50_ms bigint, p95_ms bigint, p99_ms bigint"
    )
    keys = ("source_table", "arrival_date")

    def stream(self, source: Folder) -> DataFrame:
        quantiles = percentile_approx(
            "lag_ms", list(_LAG_QUANTILES.values()), QUANTILE_ACCURACY
        )
        return (
            filter_not_null(_read_changes_with_lag(source), "lag_ms")
            .filter(~col("op").eqNullSafe(SNAPSHOT))
            .groupBy("source_table", utc_date("arrived_at").alias("arrival_date"))
            .agg(
                count("*").alias("change_count"),
                count_if(col("lag_ms") > SLOW_LAG_MS).alias("slow_count"),
                *(
                    quantiles[index].alias(name)
                    for index, name in enumerate(_LAG_QUANTILES)
                ),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.publish(batch, batch_id)


def _read_changes_with_lag(source: Folder) -> DataFrame:
    lag_ms = unix_millis("arrived_at") - col("source_ts_ms")
    return union_tables(source.logs()).select(
        "source_table", "arrived_at", "op", lag_ms.alias("lag_ms")
    )


def stream_change_throughput(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Monitor CDC throughput and maximum lag in five-minute windows."""
    return ChangeThroughput(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )


def stream_capture_lag_quantiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Compute daily lag percentiles per table to monitor whether changes arrive within seconds of their commit."""
    return CaptureLag(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )
