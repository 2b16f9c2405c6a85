"""Publish to topics from CDC envelopes, or from an initial snapshot followed by incremental changes."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from shopwake.functions.times import ceil_millis
from shopwake.functions.wire import AmountEncoding
from shopwake.operators.changelog import filter_not_null, oldest_per_key, union_all
from shopwake.plans.capture import (
    changelog_to_messages,
    build_ordered_snapshot,
    route_envelopes,
)
from shopwake.schema import TABLES
from shopwake.sinks.kafka import partition_and_sort_by_key, publish_messages
from shopwake.sinks.tables import KeyedTable
from shopwake.sources.folder import Folder, DataFolderStream
from shopwake.sources.stored import StoredTopics, with_partition_id
from shopwake.streaming.job import MicroBatchJob

_SNAPSHOT_SEGMENT = "snapshot"
_ROW_KEYS = ["row_id", "topic"]


class OutOfOrderError(RuntimeError):
    """Raised when a change arrives after a later change to the same row has been published."""


class BrokerCapture(MicroBatchJob[Folder]):
    """Route CDC envelopes to broker topics and publish the messages through ``send``.

    Delivery is at least once, in ``seq`` order per key. Broker topics are append-only, so a batch that would violate
    this order fails before sending anything. The ``output`` table only records the number of messages sent per batch
    and topic.
    """

    name = "broker-capture"
    can_replay = False

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
        send: Callable[[DataFrame], None] | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        self.send = send
        self.sent = KeyedTable(
            spark,
            self.output,
            "batch_id bigint, topic string, count bigint",
            ["batch_id", "topic"],
        )

    def stream(self, source: Folder) -> DataFrame:
        if self.send is None:
            raise ValueError(f"Job {self.name} needs a broker to send to.")
        return route_envelopes(source.envelopes())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.cached(batch_df)
        self._check_order(batch_df, batch_id)
        self.send(partition_and_sort_by_key(batch_df))
        self.sent.upsert(
            batch_df.groupBy("topic").count().withColumn("batch_id", lit(batch_id))
        )

    def result(self) -> DataFrame:
        return self.sent.read()

    def _check_order(self, batch_df: DataFrame, batch_id: int) -> None:
        seq_ranges = self.state(
            "spans",
            "row_id bigint, topic string, low bigint, high bigint",
            "row_id",
            _merge_ranges,
        )
        keyed_df = filter_not_null(batch_df, "row_id").withColumns(
            {"low": col("seq"), "high": col("seq")}
        )
        seq_ranges = seq_ranges.add(_merge_ranges(keyed_df), batch_id)
        last_sent_df = seq_ranges.before_and_after()[0].select(
            *_ROW_KEYS, col("high").alias("sent")
        )
        if (
            late := seq_ranges.added.join(last_sent_df, _ROW_KEYS)
            .filter("low < sent")
            .first()
        ):
            raise OutOfOrderError(
                f"Change {late.low} of row {late.row_id} in {late.topic} came after change {late.sent}."
            )


class StoredCapture(MicroBatchJob[Folder]):
    """Write CDC envelopes to stored topics exactly once, assigning each record a partition and an offset.

    Offsets are derived from ``seq`` rather than a counter. This leaves gaps, as in a compacted topic, but avoids a
    shuffle and preserves per-key ordering regardless of batch boundaries.
    """

    name = "stored-capture"
    can_replay = False

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        self.topics = StoredTopics(spark, self.output, AmountEncoding.BASE64)
        self._origin: int | None = None

    def stream(self, source: Folder) -> DataFrame:
        return source.envelopes()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        base_seq = self._seq_at_offset_zero(batch_df)
        offset = (col("seq") - base_seq) * 2 + col("tombstone").cast("bigint")
        offset_error = raise_error(
            lit(
                f"The topics start at seq {base_seq} and cannot take an earlier envelope."
            )
        )
        records = route_envelopes(batch_df).withColumn(
            "msg_offset", when(offset >= 0, offset).otherwise(offset_error)
        )
        self.topics.append(f"batch-{batch_id}", with_partition_id(records))

    def result(self) -> DataFrame:
        tombstone = col("payload").isNull().alias("tombstone")
        position_cols = ("partition_id", "msg_offset")
        return self.topics.records().select(
            "seq",
            tombstone,
            "topic",
            "arrived_at",
            *position_cols,
            "msg_key",
            "payload",
        )

    def _seq_at_offset_zero(self, envelopes: DataFrame) -> int:
        """Return the base ``seq``: zero, or the first batch's minimum ``seq`` if that is negative.

        Later batches recover it from any stored record.
        """
        if self._origin is None:
            record = self.topics.records().select("seq", "msg_offset").first()
            if record is None:
                return min(envelopes.agg(F.min("seq")).first()[0] or 0, 0)
            self._origin = record.seq - record.msg_offset // 2
        return self._origin


class SnapshotTopics(MicroBatchJob[Folder]):
    """Bootstrap stored topics from a snapshot of the exports, then append subsequent changelog records.

    The snapshot is published once, on the first run. It also determines the commit time from which each changelog is
    read, so replacing an export later has no effect. Changelog records are deduplicated before publishing.
    """

    name = "snapshot-topics"
    can_replay = False

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        self.topics = StoredTopics(spark, self.output)

    def stream(self, source: Folder) -> DataFrame:
        if not self.topics.has(_SNAPSHOT_SEGMENT):
            self._publish(
                _SNAPSHOT_SEGMENT,
                build_ordered_snapshot(Folder(self.spark, source.path).dump),
            )
        snapshot = self.topics.records().filter(col("segment") == _SNAPSHOT_SEGMENT)
        snapshot_ms = dict(
            snapshot.groupBy("topic").agg(ceil_millis(F.max("arrived_at"))).collect()
        )
        return union_all(
            changelog_to_messages(
                source.log(table), table, snapshot_ms.get(table.topic)
            )
            for table in TABLES
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dedup_keys = ["seq", "topic"]
        messages = self.cached(oldest_per_key(batch_df, dedup_keys))
        seen = self.state("seen", "seq bigint, topic string", "seq").add(
            messages, batch_id
        )
        published_df = seen.stored_with(seen.added.select("seq"))
        self._publish(
            f"batch-{batch_id}", messages.join(published_df, dedup_keys, "left_anti")
        )

    def result(self) -> DataFrame:
        return self.topics.records().drop("segment")

    def has_written(self) -> bool:
        """Return whether any micro-batch has been written.

        The snapshot is not part of a batch and is excluded, so a job that stopped right after it can still restart.
        """
        return bool(self.topics.segments() - {_SNAPSHOT_SEGMENT})

    def _publish(self, segment: str, messages: DataFrame) -> None:
        self.topics.append(
            segment, with_partition_id(messages).withColumn("msg_offset", col("seq"))
        )


def _merge_ranges(spans: DataFrame) -> DataFrame:
    return spans.groupBy(_ROW_KEYS).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )


def broker_publishing_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    broker: str | None = None,
) -> DataFrame:
    """Publish captured changes as keyed records, one topic per table, with each row's changes and tombstones in order.

    Without ``broker``, write to stored topics at ``output`` and return the stored records. If ``broker`` is a Kafka
    cluster address, send the records there and return message counts by batch and topic.
    """
    if broker:
        job = BrokerCapture(
            spark, output, checkpoint, partial(publish_messages, servers=broker)
        )
    else:
        job = StoredCapture(spark, output, checkpoint)
    return job.drain(DataFolderStream(spark, data_dir))
