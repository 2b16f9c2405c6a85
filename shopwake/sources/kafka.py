"""Kafka source for the shop's topics. Requires the ``spark-sql-kafka-0-10`` package on Spark's classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, shiftleft, unix_millis, when

from shopwake.functions.wire import AmountEncoding
from shopwake.schema import Table
from shopwake.sources.topics import TopicSource

# ``seq`` scales epoch milliseconds by 2^21, which fits in a bigint until the year 2109.
_FRACTION_BITS = 21
_MESSAGES_PER_CORE = 1_000_000

MAX_PARTITIONS = 64


@dataclass(frozen=True)
class KafkaTopics(TopicSource):
    """Streams each topic from its earliest offset, or with ``streaming=False`` batch-reads it up to the latest offset.

    ``options`` holds additional options for Spark's Kafka source, such as ``kafka.security.protocol``. By default, a
    micro-batch reads up to one million messages per core from each topic. For ``max_partitions``, see
    :func:`from_kafka_records`.
    """

    spark: SparkSession
    servers: str
    amounts: AmountEncoding = AmountEncoding.NUMBER
    max_messages_per_trigger: int | None = None
    streaming: bool = True
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_partitions: int = MAX_PARTITIONS

    def messages(self, table: Table) -> DataFrame:
        reader = self.spark.readStream if self.streaming else self.spark.read
        return from_kafka_records(
            reader.format("kafka").options(**self.reader_options(table)).load(),
            self.max_partitions,
        )

    def reader_options(self, table: Table) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": table.topic,
            "startingOffsets": "earliest",
        }
        if self.streaming:
            cores = self.spark.sparkContext.defaultParallelism
            options["maxOffsetsPerTrigger"] = str(
                self.max_messages_per_trigger or cores * _MESSAGES_PER_CORE
            )
        return {**options, **self.options}


def from_kafka_records(
    records: DataFrame, max_partitions: int = MAX_PARTITIONS
) -> DataFrame:
    """Convert Kafka records to ``MESSAGE_SCHEMA``.

    Kafka has no ordering across partitions, so ``seq`` is the record timestamp plus a small tiebreaker derived from
    the offset and partition. On a topic with ``message.timestamp.type=LogAppendTime`` it is unique and increases within
    a partition, and therefore for each source row. Across partitions and topics it follows timestamp order to within
    ``max_partitions / 2`` seconds per billion offsets of difference. ``max_partitions`` must be a power of two, and a
    topic with more partitions raises an error.
    """
    if max_partitions.bit_count() != 1:
        raise ValueError("max_partitions must be a power of two.")
    partition_limit_error = raise_error(
        lit(
            f"The topic has more than {max_partitions} partitions; raise max_partitions."
        )
    )
    partition = when(col("partition") < max_partitions, col("partition")).otherwise(
        partition_limit_error
    )
    tiebreaker = col("offset") * max_partitions + partition
    return records.select(
        (shiftleft(unix_millis("timestamp"), _FRACTION_BITS) + tiebreaker).alias("seq"),
        col("timestamp").alias("arrived_at"),
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )
