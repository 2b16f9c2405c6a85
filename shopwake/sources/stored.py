"""Parquet-backed topics for deployments without a broker."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from shopwake.files import Location, ManagedDirectory, escape_glob
from shopwake.functions.wire import AmountEncoding
from shopwake.schema import MESSAGE_SCHEMA, Table
from shopwake.sources.folder import build_file_stream_reader
from shopwake.sources.topics import TopicSource

# Files are not partitioned by partition_id, so neither this count nor a hot key limits a topic's parallelism.
NUM_PARTITIONS = 64

_SEGMENT_PREFIX = "segment="
_RECORD_SCHEMA = f"{MESSAGE_SCHEMA}, segment string, topic string"


@dataclass(frozen=True)
class StoredTopics(TopicSource):
    """Topics stored as ``segment=NAME/topic=NAME`` under ``path``. A single writer appends; any job can stream them.

    Each segment is written to a staging directory and committed by an atomic rename, so it is never partially visible.
    """

    spark: SparkSession
    path: str
    amounts: AmountEncoding = AmountEncoding.NUMBER
    max_files_per_trigger: int | None = None

    def messages(self, table: Table) -> DataFrame:
        reader = build_file_stream_reader(
            self.spark, MESSAGE_SCHEMA, self.max_files_per_trigger
        )
        return reader.parquet(
            f"{escape_glob(self.path)}/{_SEGMENT_PREFIX}*/topic={table.topic}"
        )

    def records(self) -> DataFrame:
        """Return the currently stored messages with their ``segment`` and ``topic``."""
        if not self.segments():
            return self.spark.createDataFrame([], _RECORD_SCHEMA).limit(0)
        return self.spark.read.schema(_RECORD_SCHEMA).parquet(escape_glob(self.path))

    def segments(self) -> set[str]:
        names = Location(self.spark, self.path).children()
        return {
            name.removeprefix(_SEGMENT_PREFIX)
            for name in names
            if name.startswith(_SEGMENT_PREFIX)
        }

    def has(self, segment: str) -> bool:
        return Location(self.spark, self.path).has(f"{_SEGMENT_PREFIX}{segment}")

    def append(self, segment: str, messages: DataFrame) -> None:
        """Write ``messages`` as a segment partitioned by their ``topic`` column. No-op if the segment already exists."""
        if self.has(segment):
            return
        staging_dir = f"_staged-{uuid.uuid4().hex}"
        rows = messages.select(
            "seq",
            "arrived_at",
            "partition_id",
            "msg_offset",
            "msg_key",
            "payload",
            "topic",
        )
        ManagedDirectory(
            self.spark,
            f"{self.path}/{staging_dir}",
            rows.write.partitionBy("topic").parquet,
        )
        Location(self.spark, self.path).rename_child(
            staging_dir, f"{_SEGMENT_PREFIX}{segment}"
        )


def with_partition_id(messages: DataFrame) -> DataFrame:
    """Add ``partition_id`` by hashing the message key. Messages with a null key are distributed evenly."""
    partition_key = coalesce("msg_key", col("seq").cast("string"))
    return messages.withColumn(
        "partition_id", pmod(xxhash64(partition_key), lit(NUM_PARTITIONS))
    )
