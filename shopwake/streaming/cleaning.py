"""Deduplication and validation of an at-least-once order stream. Each output log doubles as its deduplication state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from shopwake.operators.changelog import deduplicate_by_seq
from shopwake.plans.quality import get_violated_order_rules
from shopwake.schema import ORDERS
from shopwake.sinks.tables import AppendLog, EarliestRecordLog
from shopwake.sources.folder import Folder, DataFolderStream
from shopwake.streaming.job import MicroBatchJob

_CHANGE_COLUMNS = ("op", "source_ts_ms", *ORDERS.columns)
_LOG_SCHEMA = (
    f"seq bigint, arrived_at timestamp, op string, source_ts_ms bigint, {ORDERS.ddl}"
)


class DeduplicateChanges(MicroBatchJob[Folder]):
    """Deduplicates changes on all columns except ``seq`` and ``arrived_at``, keeping the first, with no time limit."""

    name = "orders-once"

    @property
    def log(self) -> EarliestRecordLog:
        return EarliestRecordLog(
            self.spark,
            self.output,
            _LOG_SCHEMA,
            identity=_CHANGE_COLUMNS,
            probe=["source_ts_ms", "id"],
        )

    def stream(self, source: Folder) -> DataFrame:
        return source.log(ORDERS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        first_occurrence_aggs = (
            F.min("seq").alias("seq"),
            min_by("arrived_at", "seq").alias("arrived_at"),
        )
        self.log.append_new(batch.groupBy(*_CHANGE_COLUMNS).agg(*first_occurrence_aggs))

    def result(self) -> DataFrame:
        return self.log.read().drop("arrived_at")


class OrderQualityGate(MicroBatchJob[Folder]):
    """Writes valid order changes to a clean table and quarantines invalid ones with the rules they violate."""

    name = "order-quality-gate"

    @property
    def clean(self) -> AppendLog:
        return AppendLog(
            self.spark, f"{self.output}/clean", _LOG_SCHEMA, identity=["seq"]
        )

    @property
    def quarantine(self) -> AppendLog:
        return AppendLog(
            self.spark,
            f"{self.output}/quarantine",
            f"{_LOG_SCHEMA}, failed_rules string",
            identity=["seq"],
        )

    def stream(self, source: Folder) -> DataFrame:
        return source.log(ORDERS).withColumn("failed_rules", get_violated_order_rules())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = col("failed_rules") == ""
        self.clean.append_new(deduplicate_by_seq(batch.filter(is_valid)))
        self.quarantine.append_new(deduplicate_by_seq(batch.filter(~is_valid)))

    def result(self) -> DataFrame:
        """Return the validation result for every change in the clean and quarantine tables."""
        accepted = self.clean.read().withColumns(
            {"verdict": lit("accepted"), "failed_rules": lit("")}
        )
        quarantined = self.quarantine.read().withColumn("verdict", lit("quarantined"))
        return accepted.unionByName(quarantined).select(
            "seq", col("id").alias("order_id"), "verdict", "failed_rules"
        )


def stream_drop_resent_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Deduplicate the at-least-once order stream into a log with one record per change."""
    return DeduplicateChanges(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )


def stream_order_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Validate incoming order changes and route each to the clean or quarantine table."""
    return OrderQualityGate(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )
