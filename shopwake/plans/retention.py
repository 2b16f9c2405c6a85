"""Time-based message retention for a stored copy of the topics."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    greatest,
    max_by,
    zeroifnull,
)

from shopwake.files import escape_glob
from shopwake.functions.times import timestamp_literal
from shopwake.operators.changelog import union_all
from shopwake.schema import TABLES, Table
from shopwake.sinks.commits import CommitFolder, Retention
from shopwake.sources.folder import Folder
from shopwake.workspace import new_folder_path

_PARTITION_KEYS = ["source_table", "partition_id"]
_LOSSES_SCHEMA = "source_table string, partition_id bigint, expired_count bigint, next_offset bigint, lost_keys bigint"


def compute_expiry_losses(messages: DataFrame, is_expired: Column) -> DataFrame:
    """Compute the expired message count, next offset and lost key count per topic partition.

    A key is lost if all its messages expire and the latest is not a tombstone. Map-side aggregation reduces each key
    to one narrow row per task, which keeps payloads and the many messages of a hot key out of the shuffle.
    """
    key_stats = messages.groupBy(*_PARTITION_KEYS, "msg_key").agg(
        count_if(is_expired).alias("expired"),
        every(is_expired).alias("is_gone"),
        F.max("msg_offset").alias("last_offset"),
        max_by(col("payload").isNotNull(), "seq").alias("had_row"),
    )
    return key_stats.groupBy(_PARTITION_KEYS).agg(
        F.sum("expired").alias("expired_count"),
        (F.max("last_offset") + 1).alias("next_offset"),
        count_if(col("msg_key").isNotNull() & col("is_gone") & col("had_row")).alias(
            "lost_keys"
        ),
    )


def build_retention_report(retained: DataFrame, losses: DataFrame) -> DataFrame:
    """Report each partition's offset range from its ``retained`` messages and the ``losses`` of all expiry runs."""
    next_offset = greatest(F.max("next_offset"), F.max("msg_offset") + 1)
    return (
        union_all([retained.select(*_PARTITION_KEYS, "msg_offset"), losses])
        .groupBy(_PARTITION_KEYS)
        .agg(
            zeroifnull(F.sum("expired_count")).alias("expired_count"),
            count("msg_offset").alias("kept_count"),
            coalesce(F.min("msg_offset"), next_offset).alias("earliest_offset"),
            next_offset.alias("next_offset"),
            zeroifnull(F.sum("lost_keys")).alias("lost_keys"),
        )
    )


class RetainedTopics:
    """A copy of the three topics at ``path``, from which old messages can be expired.

    Each version is a commit containing a data folder and the cumulative losses. It becomes visible only once both are
    written, so an interrupted expiry leaves the previous version intact and nothing is double-counted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = CommitFolder(spark, path)

    @property
    def data_dir(self) -> str:
        """The data folder of currently retained messages, which jobs can replay."""
        return self.versions.live()[-1].path

    def copy_once(self, data_dir: str) -> None:
        """Copy the topics from a data folder, unless a copy already exists."""
        if not self.versions.live():
            empty_losses = self.spark.createDataFrame([], _LOSSES_SCHEMA).limit(0)
            self._commit("copy", self._folder(data_dir).messages, empty_losses)

    def expire(self, cutoff: datetime) -> None:
        """Drop the messages that arrived before ``cutoff``. If there are none, nothing is rewritten."""
        folder = self._folder(self.data_dir)
        is_expired = col("arrived_at") < timestamp_literal(cutoff)
        if not folder.all_messages().filter(is_expired).isEmpty():
            losses = self._losses().unionByName(
                compute_expiry_losses(folder.all_messages(), is_expired)
            )
            self._commit(
                "kept", lambda table: folder.messages(table).filter(~is_expired), losses
            )

    def report(self) -> DataFrame:
        return build_retention_report(
            self._folder(self.data_dir).all_messages(), self._losses()
        )

    def _losses(self) -> DataFrame:
        return self.spark.read.schema(_LOSSES_SCHEMA).parquet(
            f"{escape_glob(self.data_dir)}/part-*"
        )

    def _commit(
        self, label: str, get_messages: Callable[[Table], DataFrame], losses: DataFrame
    ) -> None:
        def write(path: str) -> None:
            for table in TABLES:
                self._folder(path).append_messages(table, get_messages(table))
            # This write must come last, because its success marker completes the commit.
            losses.write.mode("append").parquet(path)

        self.versions.commit(write, label, since=0)

    def _folder(self, path: str) -> Folder:
        return Folder(self.spark, path, spread=False)


def topic_retention_job(
    spark: SparkSession,
    data_dir: str,
    topics: str | None = None,
    retention_hours: int = 24,
    now: datetime = datetime(2025, 5, 6, 12, tzinfo=UTC),
) -> DataFrame:
    """Expire old topic messages, and report each partition's earliest offset and how many keys a replay would miss.

    The first run copies the folder's topics to ``topics``. Later runs reuse that copy and report cumulative totals.
    A run deletes files containing expired messages only if it wrote them itself. Those from earlier runs are no
    longer read, and ``shopwake obsolete`` lists them.
    """
    retained_topics = RetainedTopics(spark, topics or new_folder_path(spark, "topics"))
    with Retention(spark, grace_seconds=0).in_charge():
        retained_topics.copy_once(data_dir)
        retained_topics.expire(now - timedelta(hours=retention_hours))
    return retained_topics.report()
