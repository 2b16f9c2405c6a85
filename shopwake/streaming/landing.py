"""Ingestion of raw topics into the typed change logs that the reports, checks and net jobs read."""

from pyspark.sql import DataFrame, SparkSession

from shopwake.operators.changelog import filter_source_table, union_tables
from shopwake.schema import TABLES
from shopwake.sources.folder import Folder, DataFolderStream
from shopwake.sources.topics import TopicSource
from shopwake.streaming.job import MicroBatchJob


class LandedLogs(MicroBatchJob[TopicSource]):
    """Decodes the three topics once, and appends them to the change logs of the data folder ``output``.

    Every change keeps the ``seq`` of its message, so neither batch boundaries nor a lagging topic affect ordering.
    A retried batch only adds duplicates, which change logs allow.
    """

    name = "landed-logs"
    can_replay = False

    def stream(self, source: TopicSource) -> DataFrame:
        return union_tables({table: source.changes(table) for table in TABLES})

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = self.cached(batch)
        for table in TABLES:
            Folder(self.spark, self.output).append_log(
                table, filter_source_table(batch, table)
            )

    def result(self) -> DataFrame:
        """Return an index of landed changes and the rows they affect. Use :class:`Folder` to read the full rows."""
        return Folder(self.spark, self.output).log_index().distinct()


def stream_land_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Land the raw topics as typed change logs for downstream jobs."""
    return LandedLogs(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )
