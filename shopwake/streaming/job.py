"""Base classes and helpers for streaming jobs: paths, triggers, state tables and the output table."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_
from typing import ClassVar, Generic, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, zeroifnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopwake.files import Location
from shopwake.operators.changelog import (
    filter_not_null,
    get_latest_changes,
    newest_per_key,
    filter_source_table,
    union_tables,
)
from shopwake.schema import Table
from shopwake.session import (
    PLAN_SETTINGS,
    STATE_STORE_SETTINGS,
    scheduler_pool,
    apply_default_settings,
)
from shopwake.sinks.commits import Retention
from shopwake.sinks.tables import IncrementalTable, KeyedTable
from shopwake.sources.folder import Folder
from shopwake.sources.topics import TopicSource
from shopwake.streaming.state import StateChange, StateTable, Transform
from shopwake.workspace import new_folder_path

DEFAULT_TRIGGER_INTERVAL = "30 seconds"

# A job's input type: any topic source, or a data folder, which also provides change logs and envelopes.
Source = TypeVar("Source", bound=TopicSource)

_log = logging.getLogger(__name__)


class StreamJob(ABC, Generic[Source]):
    """A job that writes under ``output`` and stores its progress and state under ``checkpoint``.

    When restarted with the same two paths, it resumes where it stopped. Both default to new folders.
    """

    name: ClassVar[str]
    # Whether a new checkpoint may write to existing output. If not, the checkpoint is inside the output by default.
    can_replay: ClassVar[bool] = True

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
    ):
        if checkpoint and not output:
            raise ValueError(
                "A checkpoint needs its output: a new one would lack all that has been read before."
            )
        self.spark = spark
        self.output = output or new_folder_path(spark, self.name)
        self.checkpoint = checkpoint or (
            new_folder_path(spark, f"{self.name}-checkpoint")
            if self.can_replay
            else f"{self.output}/_checkpoint"
        )
        self.progress = f"{self.checkpoint}/progress"

    @abstractmethod
    def stream(self, source: Source) -> DataFrame:
        """Return the input stream, decoded and reduced to the data the sink needs."""

    @abstractmethod
    def writer(self, source: Source) -> DataStreamWriter:
        """Return the stream writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current output. The job need not be running, or have run in this session."""

    def has_written(self) -> bool:
        """Return whether the output contains anything from earlier batches."""
        return bool(Location(self.spark, self.output).children())

    def start(
        self, source: Source, interval: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Process new input and checkpoint every ``interval``; with ``None``, process the available input and stop."""
        is_new_checkpoint = not Location(self.spark, self.progress).exists()
        if is_new_checkpoint and not self.can_replay and self.has_written():
            raise FileNotFoundError(
                f"{self.output} was not written with {self.checkpoint}; choose a new output."
            )
        apply_default_settings(self.spark, PLAN_SETTINGS | STATE_STORE_SETTINGS)
        writer = self.writer(source).option("checkpointLocation", self.progress)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with scheduler_pool(self.spark, self.name):
            return writer.start()

    def drain(self, source: Source) -> DataFrame:
        """Process all available input and return the result."""
        self.start(source, interval=None).awaitTermination()
        return self.result()


class MicroBatchJob(StreamJob[Source]):
    """A job that applies each micro-batch to tables, then passes the batch to the ``watchers`` callbacks."""

    # Output mode for streaming aggregations: "update" emits changed groups, "append" emits finalized ones.
    output_mode: ClassVar[str] = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        self.watchers: list[Callable[[DataFrame], None]] = []
        self._cached: list[DataFrame] = []
        self._retention = Retention(spark)
        self._merging_states: dict[str, StateTable] = {}

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update state and output. Must be idempotent when the latest batch is retried."""

    def writer(self, source: Source) -> DataStreamWriter:
        return (
            self.stream(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.run_batch)
        )

    def run_batch(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        try:
            with self._retention.in_charge():
                self.apply(batch, batch_id)
            _log.info(
                "Job %s applied batch %d in %.1f s",
                self.name,
                batch_id,
                time.monotonic() - start_time,
            )
            for callback in self.watchers:
                callback(batch)
        finally:
            while self._cached:
                self._cached.pop().unpersist()

    def clean(self, grace_seconds: float = 0) -> int:
        """Compact the stopped job's tables to remove superseded rows, and return the number of bytes freed.

        Each table is rewritten before anything is deleted, so an interruption loses no data. Only files written by
        this instance are deleted, and only if they have been superseded or finished for the grace period.
        """
        freed_before = self._retention.freed_bytes
        with self._retention.in_charge():
            for table in self.tables_to_clean():
                table.consolidate()
        self._retention.remove_older_than(grace_seconds)
        return self._retention.freed_bytes - freed_before

    def tables_to_clean(self) -> list[IncrementalTable]:
        """Return the mergeable state tables, or none while a batch awaits a retry, as its rows must stay separate."""
        offsets, commits = (
            Location(self.spark, f"{self.progress}/{log}").children()
            for log in ("offsets", "commits")
        )
        return (
            list(self._merging_states.values())
            if _get_last_batch_id(offsets) == _get_last_batch_id(commits)
            else []
        )

    def cached(self, df: DataFrame) -> DataFrame:
        """Persist a reused DataFrame until the end of the batch."""
        self._cached.append(df.persist())
        return df

    def state(
        self, name: str, schema: str, key: str, merge: Transform | None = None
    ) -> StateTable:
        """Return a state table stored in the checkpoint. Without ``merge``, the table is append-only."""
        path = f"{self.checkpoint}/state/{name}"
        table = StateTable(
            self.spark, path, schema, key, merge or (lambda df: df), self.cached
        )
        if merge:
            self._merging_states[name] = table
        return table

    def track_rows(
        self, batch: DataFrame, batch_id: int, table: Table, columns: Sequence[str]
    ) -> StateChange:
        """Store the latest change for each row of ``table`` from a batch of :func:`union_log_streams`.

        Deletes are kept as tombstones, flagged ``deleted``, so that an older change read later cannot undo them.
        """
        schema = f"id bigint, seq bigint, deleted boolean, {table.only(columns).ddl}"
        state_table = self.state(
            table.name, schema, "id", partial(newest_per_key, keys=["id"])
        )
        return state_table.add(
            get_latest_changes(filter_source_table(batch, table), *columns), batch_id
        )

    def index(self, df: DataFrame, batch_id: int, *columns: str) -> StateChange:
        """Update a secondary index that maps current and past values of the given integer columns to ``id``."""
        schema = ", ".join(f"{name} bigint" for name in (*columns, "id"))
        index_table = self.state(
            f"ids-by-{columns[0]}",
            schema,
            columns[0],
            lambda entries: entries.distinct(),
        )
        return index_table.add(filter_not_null(df, *columns), batch_id)

    def add_up(
        self, deltas: DataFrame, batch_id: int, schema: str, keys: Sequence[str]
    ) -> DataFrame:
        """Add a batch's deltas, which may be negative, to the running totals, and return the totals that changed."""
        measures = [name for name in deltas.columns if name not in keys]

        def sum_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*keys).agg(
                *(zeroifnull(F.sum(name)).alias(name) for name in measures)
            )

        nonzero_deltas = sum_by_key(deltas).filter(
            reduce(or_, (col(name) != 0 for name in measures))
        )
        return (
            self.state("totals", schema, keys[0], sum_by_key)
            .add(nonzero_deltas, batch_id)
            .after()
        )


class UpsertJob(MicroBatchJob[Source]):
    """A job that upserts into a single keyed table.

    The optional ``forward`` callback also receives each batch's upserts and deletes, to write them to another store.
    """

    schema: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]
    newest_by: ClassVar[tuple[str, ...]] = ()
    # Internal columns, used only by the job itself.
    hidden: ClassVar[tuple[str, ...]] = ()
    # A job whose keys can disappear cannot identify stale keys from an earlier run, so a replay overwrites its table.
    replay_replaces: ClassVar[bool] = False

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
        forward: Callable[[DataFrame], None] | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        self.table = KeyedTable(
            spark, self.output, self.schema, self.keys, self.newest_by
        )
        self.forward = forward

    def publish(
        self, df: DataFrame, batch_id: int, deleted: Column | None = None
    ) -> None:
        written = self.table.upsert(
            df, deleted, replace=self.replay_replaces and batch_id == 0
        )
        if self.forward:
            self.forward(written.drop(*self.hidden))

    def result(self, where: Column | None = None) -> DataFrame:
        """Read the output table. ``where`` is an optional predicate on the keys, pushed down to the file scan."""
        return self.table.read(where).drop(*self.hidden)

    def tables_to_clean(self) -> list[IncrementalTable]:
        return [self.table, *super().tables_to_clean()]


def union_topic_streams(source: TopicSource, tables: Sequence[Table]) -> DataFrame:
    """Union decoded topics into one stream with ``source_table``, ``seq``, ``op`` and the columns of each table."""
    return union_tables(
        {
            table: source.changes(table).select("seq", "op", *table.columns)
            for table in tables
        }
    )


def union_log_streams(
    source: Folder, columns: Mapping[Table, Sequence[str]]
) -> DataFrame:
    """Union change logs into one stream with ``source_table``, ``seq``, ``op``, ``id`` and the given columns."""
    logs = {
        table: source.log(table).select("seq", "op", "id", *names)
        for table, names in columns.items()
    }
    return union_tables(logs)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. No row is dropped as late.

    ``dropDuplicates`` would shuffle every duplicate of a row to the one task that holds its state. An aggregation
    combines duplicates before the shuffle. A row is new if the first batch that contained it is also the latest.
    """
    return (
        stream.withColumn("__batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("__batch_time") == F.max("__batch_time")).alias("__is_new"))
        .filter("__is_new")
        .drop("__is_new")
    )


def _get_last_batch_id(log_entries: Sequence[str]) -> int:
    return max(map(int, filter(str.isdigit, log_entries)), default=-1)
