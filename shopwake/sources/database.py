"""JDBC source for exporting the source tables. Requires the database's JDBC driver on Spark's classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopwake.functions.times import timestamp_literal
from shopwake.schema import Table

_FETCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """Reads a table in ``ranges`` partitions split by id range, using one connection per partition.

    ``options`` holds additional options for Spark's JDBC source, such as ``user`` and ``password``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    ranges: int = 32
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def dump(self, table: Table) -> DataFrame:
        """Read the table, cast it to its declared schema and add ``dumped_at``.

        No locks are taken. ``dumped_at`` is captured before the first read and truncated to the second, so a row that
        changes during the export is corrected by applying the changes committed from that time on.
        """
        started_at = datetime.now(UTC).replace(microsecond=0)
        min_id, max_id = self.load(
            query=f"SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {table.name}"
        ).first()
        df = self.load(
            dbtable=table.name,
            partitionColumn="id",
            lowerBound=min_id or 0,
            upperBound=max_id or 0,
            numPartitions=self.ranges,
            fetchsize=_FETCH_SIZE,
        )
        typed_columns = (
            col(column.name).cast(column.type).alias(column.name)
            for column in table.fields
        )
        return df.select(
            *typed_columns, timestamp_literal(started_at).alias("dumped_at")
        )

    def load(self, **options: str | int) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**{"url": self.url, **options, **self.options})
            .load()
        )
