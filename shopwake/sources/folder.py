"""Data folder source, with one Parquet file or directory per dataset.

======================================  ==========================================================================
``<entity>_topic.parquet``              raw broker messages with JSON payloads
``<entity>_changes.parquet``            typed change log, landed at least once, with ``__op`` and ``__source_ts_ms``
``<entity>_dump.parquet``               export of a source table, with ``dumped_at``
``capture_envelopes.parquet``           CDC envelopes read from the database log, for all tables
======================================  ==========================================================================

The entities are ``order``, ``customer`` and ``product``. Every dataset is read with an explicit schema.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from shopwake.files import Location, escape_glob
from shopwake.functions.wire import AmountEncoding
from shopwake.operators.changelog import union_tables
from shopwake.schema import ENVELOPE_SCHEMA, MESSAGE_SCHEMA, TABLES, Table
from shopwake.session import PLAN_SETTINGS, apply_default_settings
from shopwake.sources.topics import TopicSource

# Repartitioning JSON before parsing is worth the shuffle only between these on-disk sizes. The maximum is per core.
_REPARTITION_MIN_BYTES = 512 * 1024
_REPARTITION_MAX_BYTES = 32 * 1024 * 1024

# Maximum bytes per dataset in a micro-batch, so that a backlog produces output and checkpoints incrementally.
BATCH_BYTES_SETTING = "spark.shopwake.batchBytes"
_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


@dataclass(frozen=True)
class Folder(TopicSource):
    """Reads a data folder's datasets in batch mode and appends to them."""

    spark: SparkSession
    path: str
    amounts: AmountEncoding = AmountEncoding.NUMBER
    # Whether to repartition a few small payload files across all cores. Unnecessary if payloads are not parsed.
    spread: bool = field(default=True, kw_only=True)

    def messages(self, table: Table) -> DataFrame:
        return self._load_payloads(f"{table.entity}_topic.parquet", MESSAGE_SCHEMA)

    def append_messages(self, table: Table, messages: DataFrame) -> None:
        messages.write.mode("append").parquet(
            f"{self.path}/{table.entity}_topic.parquet"
        )

    def envelopes(self) -> DataFrame:
        return self._load_payloads("capture_envelopes.parquet", ENVELOPE_SCHEMA)

    def log(self, table: Table) -> DataFrame:
        """Read a table's landed change log, with the same columns as a decoded topic."""
        schema = f"seq bigint, arrived_at timestamp, __op string, __source_ts_ms bigint, {table.ddl}"
        log_df = self._load(f"{table.entity}_changes.parquet", schema)
        return log_df.withColumnsRenamed(
            {"__op": "op", "__source_ts_ms": "source_ts_ms"}
        )

    def append_log(self, table: Table, changes: DataFrame) -> None:
        """Append decoded changes to a table's change log."""
        metadata_columns = (
            col("op").alias("__op"),
            col("source_ts_ms").alias("__source_ts_ms"),
        )
        log_df = changes.select("seq", "arrived_at", *table.columns, *metadata_columns)
        log_df.write.mode("append").parquet(
            f"{self.path}/{table.entity}_changes.parquet"
        )

    def logs(self) -> dict[Table, DataFrame]:
        return {table: self.log(table) for table in TABLES}

    def log_index(self) -> DataFrame:
        """Union all change logs, keeping only the source table, change metadata and row id."""
        return union_tables(self.logs()).select(
            "source_table", "seq", "arrived_at", "op", "source_ts_ms", "id"
        )

    def dump(self, table: Table) -> DataFrame:
        return self._load(
            f"{table.entity}_dump.parquet", f"{table.ddl}, dumped_at timestamp"
        )

    def _load(self, name: str, schema: str) -> DataFrame:
        apply_default_settings(self.spark, PLAN_SETTINGS)
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.path}/{name}")
        )

    def _load_payloads(self, name: str, schema: str) -> DataFrame:
        """Load a payload dataset, repartitioning it across all cores if it consists of a few small files.

        Compressed JSON is far more expensive to parse than its size suggests.
        """
        df = self._load(name, schema)
        cores = self.spark.sparkContext.defaultParallelism
        size = Location(self.spark, f"{self.path}/{name}").size_of_first(cores)
        if (
            self.spread
            and size.files < cores
            and _REPARTITION_MIN_BYTES < size.bytes < cores * _REPARTITION_MAX_BYTES
        ):
            return df.repartition(cores, "seq")
        return df


@dataclass(frozen=True)
class DataFolderStream(Folder):
    """Reads a data folder's datasets as streams, starting from the oldest file."""

    max_files_per_trigger: int | None = None

    def _load(self, name: str, schema: str) -> DataFrame:
        reader = build_file_stream_reader(
            self.spark, schema, self.max_files_per_trigger
        )
        if not Location(self.spark, self.path).has(name):
            raise FileNotFoundError(f"{self.path}/{name}")
        # A plain path must be a directory, whereas a glob pattern can also match a single file.
        return reader.parquet(f"{escape_glob(self.path)}/{{{name}}}")


def build_file_stream_reader(
    spark: SparkSession, schema: str, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    """Build a stream reader that covers all files, limiting each batch by file count if given, otherwise by size."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger)
    default_max_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return reader.option(
        "maxBytesPerTrigger",
        spark.conf.get(BATCH_BYTES_SETTING, str(default_max_bytes)),
    )
