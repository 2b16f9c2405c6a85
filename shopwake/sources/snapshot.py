"""Sources that bootstrap jobs from a snapshot of the source tables, then read the changes committed since."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    zeroifnull,
)

from shopwake.functions.wire import AmountEncoding, message_key
from shopwake.operators.messages import decode, build_flat_payload
from shopwake.schema import TABLES_IN_DEPENDENCY_ORDER, Table
from shopwake.sources.folder import Folder, build_file_stream_reader
from shopwake.sources.topics import TopicSource

_SNAPSHOT_SCHEMA = (
    "row_id bigint, msg_key string, source_ts_ms bigint, payload string, topic string"
)

# Each table gets its own negative seq range, ordered by row id, so an order sorts after the rows it references.
_TABLE_NAMES_IN_DEPENDENCY_ORDER = [table.name for table in TABLES_IN_DEPENDENCY_ORDER]
_SEQS_PER_TABLE = 2**61


@dataclass(frozen=True)
class SnapshotThenLiveTopics(TopicSource):
    """Reads the snapshot that ``initial_snapshot_job`` wrote to ``path``, followed by the messages from ``live``.

    Changes committed before the snapshot are filtered out because it already reflects them. Arrival time is the
    fallback when a change has no commit time. The source is streaming if ``live`` is streaming.
    """

    spark: SparkSession
    path: str
    live: TopicSource

    @property
    def amounts(self) -> AmountEncoding:
        return self.live.amounts

    def messages(self, table: Table) -> DataFrame:
        live_messages = self.live.messages(table).filter(
            unix_millis("arrived_at") >= self._taken_ms
        )
        return self._snapshot(table, live_messages.isStreaming).unionByName(
            live_messages
        )

    def changes(self, table: Table) -> DataFrame:
        committed_ms = coalesce("source_ts_ms", unix_millis("arrived_at"))
        live_changes = self.live.changes(table).filter(committed_ms >= self._taken_ms)
        return decode(
            self._snapshot(table, live_changes.isStreaming),
            table,
            AmountEncoding.NUMBER,
        ).unionByName(live_changes)

    @cached_property
    def _taken_ms(self) -> int:
        messages = self.spark.read.schema(_SNAPSHOT_SCHEMA).parquet(self.path)
        return messages.agg(zeroifnull(F.max("source_ts_ms"))).first()[0]

    def _snapshot(self, table: Table, as_stream: bool) -> DataFrame:
        reader = (
            build_file_stream_reader(self.spark, _SNAPSHOT_SCHEMA)
            if as_stream
            else self.spark.read.schema(_SNAPSHOT_SCHEMA)
        )
        first_seq = (
            _TABLE_NAMES_IN_DEPENDENCY_ORDER.index(table.name)
            - len(_TABLE_NAMES_IN_DEPENDENCY_ORDER)
        ) * _SEQS_PER_TABLE
        rows = reader.parquet(self.path).filter(col("topic") == table.topic)
        seq = pmod("row_id", lit(_SEQS_PER_TABLE)) + first_seq
        return _assign_single_partition(
            rows.withColumns(
                {"seq": seq, "arrived_at": timestamp_millis("source_ts_ms")}
            )
        )


@dataclass(frozen=True)
class ReplayedLogs(TopicSource):
    """Replays a data folder's change logs as topics, for use when the broker no longer retains the messages."""

    folder: Folder
    amounts = AmountEncoding.NUMBER

    def messages(self, table: Table) -> DataFrame:
        payload = build_flat_payload(table, col("op"), col("source_ts_ms"))
        return _assign_single_partition(
            self.folder.log(table).withColumns(
                {"msg_key": message_key("id"), "payload": payload}
            )
        )

    def changes(self, table: Table) -> DataFrame:
        return self.folder.log(table)


def _assign_single_partition(messages: DataFrame) -> DataFrame:
    position_columns = (
        lit(0).cast("bigint").alias("partition_id"),
        col("seq").alias("msg_offset"),
    )
    return messages.select("seq", "arrived_at", *position_columns, "msg_key", "payload")
