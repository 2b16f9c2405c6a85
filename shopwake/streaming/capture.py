"""Ingestion jobs that route CDC envelopes to topics and write undecodable messages to a dead-letter table."""

from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shopwake.operators.messages import get_rejected_messages
from shopwake.plans.capture import SHOP_TABLES, route_envelopes
from shopwake.schema import ROUTED_SCHEMA
from shopwake.sources.folder import Folder, DataFolderStream
from shopwake.sources.topics import TopicSource
from shopwake.streaming.job import Source, StreamJob


class _FileSinkJob(StreamJob[Source]):
    """Appends a stream to Parquet with Spark's file sink, whose metadata log provides exactly-once semantics."""

    schema: ClassVar[str]
    partition_by: ClassVar[tuple[str, ...]] = ()
    # A new checkpoint restarts batch ids, so the sink would silently skip the first batches as already committed.
    can_replay = False

    def writer(self, source: Source) -> DataStreamWriter:
        writer = (
            self.stream(source)
            .writeStream.format("parquet")
            .option("path", self.output)
        )
        return writer.partitionBy(*self.partition_by)

    def result(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.output)
            .select(StructType.fromDDL(self.schema).names)
        )


class ChangeCapture(_FileSinkJob[Folder]):
    """Filters, flattens and keys CDC envelopes, and writes them partitioned by topic."""

    name = "change-capture"
    schema = ROUTED_SCHEMA
    partition_by = ("topic",)

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
        tables: Sequence[str] = SHOP_TABLES,
    ):
        super().__init__(spark, output, checkpoint)
        self.tables = tables

    def stream(self, source: Folder) -> DataFrame:
        return route_envelopes(source.envelopes(), self.tables)

    def result(self) -> DataFrame:
        return super().result().drop("msg_key", "arrived_at")


class DeadLetterJob(_FileSinkJob[TopicSource]):
    """Appends undecodable messages to a dead-letter table with their partition, offset and rejection reason."""

    name = "dead-letters"
    schema = "source_table string, seq bigint, partition_id bigint, msg_offset bigint, reason string, payload string"

    def stream(self, source: TopicSource) -> DataFrame:
        return get_rejected_messages(source.all_messages())


def change_capture_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    tables: Sequence[str] = SHOP_TABLES,
) -> DataFrame:
    """Route the envelopes of the allowed tables to one topic per table, as flat messages and tombstones."""
    return ChangeCapture(spark, output, checkpoint, tables).drain(
        DataFolderStream(spark, data_dir)
    )


def topic_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Quarantine the messages that cannot be decoded, for repair and replay."""
    return DeadLetterJob(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )
