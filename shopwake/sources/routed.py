"""Source for downstream jobs that reads the topic directories of :class:`~shopwake.streaming.capture.ChangeCapture`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shopwake.functions.wire import AmountEncoding
from shopwake.schema import ROUTED_SCHEMA, Table
from shopwake.sources.folder import build_file_stream_reader
from shopwake.sources.topics import TopicSource


@dataclass(frozen=True)
class RoutedTopics(TopicSource):
    """Streams the files committed by the capture job. Routing preserves the original CDC encoding of amounts."""

    spark: SparkSession
    path: str
    amounts: AmountEncoding = AmountEncoding.BASE64

    def messages(self, table: Table) -> DataFrame:
        routed_messages = (
            build_file_stream_reader(self.spark, ROUTED_SCHEMA)
            .parquet(self.path)
            .filter(col("topic") == table.topic)
        )
        # A tombstone has the same seq as its delete event and must sort after it.
        offset = col("seq") * 2 + col("tombstone").cast("bigint")
        return routed_messages.select(
            offset.alias("seq"),
            "arrived_at",
            lit(0).cast("bigint").alias("partition_id"),
            offset.alias("msg_offset"),
            "msg_key",
            "payload",
        )
