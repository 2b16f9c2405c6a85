"""Kafka sink. Requires the ``spark-sql-kafka-0-10`` package on Spark's classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Spark's Kafka sink schema. A null payload stays null, producing a tombstone."""
    return messages.select(
        "topic", col("msg_key").alias("key"), col("payload").alias("value")
    )


def partition_and_sort_by_key(routed_messages: DataFrame) -> DataFrame:
    """Repartition routed messages by topic and key, and sort by ``seq`` with each tombstone after its delete.

    A single task then sends all messages for a key, preserving the per-key ordering that consumers rely on. Kafka
    keeps each key in one partition for the same reason.
    """
    partition_key = coalesce("msg_key", col("seq").cast("string"))
    return routed_messages.repartition("topic", partition_key).sortWithinPartitions(
        "seq", "tombstone"
    )


def publish_messages(
    messages: DataFrame, servers: str, options: Mapping[str, str] | None = None
) -> None:
    """Publish each message to its ``topic`` at least once, preserving order within each DataFrame partition."""
    writer_options = {
        "kafka.bootstrap.servers": servers,
        "kafka.enable.idempotence": "true",
        **(options or {}),
    }
    to_kafka_records(messages).write.format("kafka").options(**writer_options).save()
