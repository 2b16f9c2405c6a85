"""Commit-based Parquet tables supporting full replacement, upsert by key, and append."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shopwake.files import Location, escape_glob
from shopwake.operators.changelog import filter_not_null, newest_per_key, union_all
from shopwake.operators.joins import join_null_safe, filter_by_keys
from shopwake.sinks.commits import Commit, CommitFolder
from shopwake.workspace import new_folder_path

DELETED_COLUMN = "__deleted"
_COMMIT_COLUMN = "__commit"
_REPLACES_COLUMN = "__replaces"
_MERGED = "merged"
# Commits below this size have so few files that it does not matter if each spans the full key range.
_BULK_BYTES = 256 * 1024 * 1024

# With small pages and no dictionaries to load first, a key lookup reads about one page per commit.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "64",
    "parquet.enable.dictionary": "false",
}


def save_table(
    df: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the table at ``path`` (a new table by default) with ``df`` and return the written rows."""
    spark = df.sparkSession
    folder = CommitFolder(spark, path or new_folder_path(spark, "table"))
    commit = folder.commit(df.write.partitionBy(*partition_by).parquet, "full", since=0)
    return (
        spark.read.schema(df.schema)
        .parquet(escape_glob(commit.path))
        .select(df.columns)
    )


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by :func:`save_table`."""
    live_commits = CommitFolder(spark, path).live()
    if not live_commits:
        raise FileNotFoundError(f"No table has been written to {path}.")
    return spark.read.parquet(escape_glob(live_commits[-1].path))


class IncrementalTable:
    """A table that adds one commit per micro-batch. Subclasses define how rows are merged across commits.

    ``key`` is the lookup column. Every file is sorted by it, and compacted files are also range-partitioned by it,
    so that lookups can use Parquet statistics to skip files and pages.
    """

    max_commits = 16
    write_options = _SMALL_PAGE_OPTIONS

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self.spark = spark
        self.folder = CommitFolder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.key = key

    def merge(self, df: DataFrame) -> DataFrame:
        return df

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits without merging them. Columns missing from a commit are null."""
        if not commits:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins and unions with it.
            return self._conform(self.spark.range(1).select()).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(escape_glob(commit.path) for commit in commits)
        )

    def write(self, df: DataFrame, label: str, since: int | None = None) -> Commit:
        sorted_df = self._conform(df).sortWithinPartitions(*self._sort_columns())
        return self.folder.commit(
            sorted_df.write.options(**self.write_options).parquet, label, since
        )

    def adopt_stored_schema(self) -> None:
        """Use the latest commit's schema, for tables that gain columns through schema evolution."""
        if live_commits := self.folder.live():
            self.schema = self.spark.read.parquet(
                escape_glob(live_commits[-1].path)
            ).schema

    def compact(self) -> list[Commit]:
        """Merge the newest commits into one once ``max_commits`` is reached, and return the live commits.

        An older commit is included only when the newer ones together are at least as large, so most of the table is
        rewritten only after an equal amount of new data has been written. A large commit that has never been
        compacted, such as a backlog, is exempt from this rule for its first compaction.
        """
        live_commits = self.folder.live()
        if len(live_commits) < self.max_commits:
            return live_commits
        sizes = {
            commit: Location(self.spark, commit.path).size().bytes
            for commit in live_commits
        }

        def is_large_unmerged(commit: Commit) -> bool:
            return commit.label != _MERGED and sizes[commit] > _BULK_BYTES

        to_keep = live_commits[:-2]
        to_merge = live_commits[-2:]
        while to_keep and (
            is_large_unmerged(to_keep[-1])
            or sizes[to_keep[-1]] <= sum(sizes[commit] for commit in to_merge)
        ):
            to_merge.insert(0, to_keep.pop())
        return [*to_keep, self._replace(to_merge, self.merge(self.scan(to_merge)))]

    def consolidate(self) -> None:
        """Merge all commits into one, so that no live file contains a superseded row. This rewrites the whole table."""
        if len(live_commits := self.folder.live()) > 1:
            self._replace(live_commits, self.merge(self.scan(live_commits)))

    def stored_rows(self) -> DataFrame:
        """Return the rows in all of the table's files, whether current or not."""
        return self.scan(self.folder.all())

    def _replace(self, latest_commits: Sequence[Commit], df: DataFrame) -> Commit:
        return self.write(
            df.repartitionByRange(*self._sort_columns()),
            _MERGED,
            latest_commits[0].since,
        )

    def _sort_columns(self) -> list[str]:
        """Return the key and the first other column, which lets a hot key's rows be split across tasks."""
        return list(dict.fromkeys([self.key, *self.schema.names]))[:2]

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table schema, filling missing columns with null."""
        quoted_names = {name: f"`{name}`" for name in df.columns}
        cast_exprs = (
            f"CAST({quoted_names.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        )
        return df.selectExpr(*cast_exprs)


class KeyedTable(IncrementalTable):
    """A merge-on-read table with one row per key, maintained by idempotent upserts that write only changed rows.

    The row with the greatest ``newest_by`` wins, with ties broken by the latest write. Deletes are kept as tombstones,
    so a late-arriving stale row cannot restore a deleted key. Keys must not be null.
    """

    # Dashboards scan these tables rather than do point lookups.
    write_options = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
    ):
        super().__init__(
            spark,
            path,
            f"{schema}, {DELETED_COLUMN} boolean, {_COMMIT_COLUMN} bigint",
            keys[0],
        )
        self.keys = list(keys)
        self.newest_by = list(newest_by)

    def upsert(
        self, df: DataFrame, deleted: Column | None = None, replace: bool = False
    ) -> DataFrame:
        """Upsert rows with unique keys, deleting the keys where ``deleted`` is true, and return the written rows.

        With ``replace``, ``df`` replaces the whole table, and keys missing from it are written and returned as deletes.
        """
        live_commits = self.folder.live() if replace else self.compact()
        version = live_commits[-1].number + 1 if live_commits else 0
        changes = df.withColumns(
            {
                DELETED_COLUMN: lit(False) if deleted is None else deleted,
                _COMMIT_COLUMN: lit(version),
            }
        )
        if replace and live_commits:
            tombstones = self.scan(live_commits).select(
                *self.keys,
                lit(True).alias(DELETED_COLUMN),
                lit(version - 1).alias(_COMMIT_COLUMN),
            )
            changes = self.merge(union_all([changes, tombstones]))
        commit = (
            self.write(changes, "full", since=0)
            if replace
            else self.write(changes, "upsert")
        )
        return self.scan([commit]).drop(_COMMIT_COLUMN)

    def read(self, where: Column | None = None) -> DataFrame:
        """Return the current rows. Rows in the oldest commit whose keys have no later changes bypass the merge.

        ``where`` is applied before merging. It may filter on the keys or set a lower bound on ``newest_by``.
        """
        live_commits = self.folder.live()
        df = self.scan(live_commits[:1])
        changes = self.scan(live_commits[1:])
        if where is not None:
            df = df.filter(where)
            changes = changes.filter(where)
        if len(live_commits) > 1:
            changed_keys = changes.select(self.keys)
            candidates = (
                changes.unionByName(df.join(changed_keys, self.keys, "left_semi"))
                if self.newest_by
                else changes
            )
            df = self.merge(candidates).unionByName(
                df.join(changed_keys, self.keys, "left_anti")
            )
        return df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN, _COMMIT_COLUMN)

    def merge(self, df: DataFrame) -> DataFrame:
        return newest_per_key(df, self.keys, [*self.newest_by, _COMMIT_COLUMN])

    def consolidate(self) -> None:
        """Merge all commits into one, purging tombstones if ``newest_by`` is not set.

        In that case the last write always wins, so there are no stale rows for tombstones to guard against.
        """
        live_commits = self.folder.live()
        is_purgeable = lit(False) if self.newest_by else col(DELETED_COLUMN)
        if (
            len(live_commits) > 1
            or not self.scan(live_commits).filter(is_purgeable).isEmpty()
        ):
            self._replace(
                live_commits, self.merge(self.scan(live_commits)).filter(~is_purgeable)
            )


class AppendLog(IncrementalTable):
    """A log that deduplicates against its own contents, making appends idempotent across retries, restarts and replays.

    ``identity`` is the deduplication key. ``probe`` lists fixed-width columns of that key that are used to look up
    existing rows; see :func:`~shopwake.operators.joins.filter_by_keys`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        identity: Sequence[str],
        probe: Sequence[str] = (),
    ):
        self.identity = list(identity)
        self.probe = list(probe or identity)
        super().__init__(spark, path, schema, self.probe[0])

    def append_new(self, df: DataFrame) -> None:
        """Append the rows that are not yet in the log. ``df`` must already be deduplicated."""
        if live_commits := self.compact():
            existing_df = filter_by_keys(
                self.scan(live_commits).select(self.identity), df.select(self.probe)
            )
            df = join_null_safe(df, existing_df, self.identity, "left_anti")
        self.write(df, "append")

    def read(self) -> DataFrame:
        return self.scan(self.folder.live())


class EarliestRecordLog(AppendLog):
    """A log that deduplicates by keeping the record with the lowest ``seq``, regardless of processing order.

    A duplicate with a lower ``seq`` than the stored record is also appended, along with the ``seq`` that it replaces.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        identity: Sequence[str],
        probe: Sequence[str] = (),
    ):
        super().__init__(
            spark, path, f"{schema}, {_REPLACES_COLUMN} bigint", identity, probe
        )

    def append_new(self, df: DataFrame) -> None:
        if live_commits := self.compact():
            existing_df = filter_by_keys(self.scan(live_commits), df.select(self.probe))
            existing_df = existing_df.groupBy(self.identity).agg(
                F.min("seq").alias(_REPLACES_COLUMN)
            )
            is_new_or_earlier = col(_REPLACES_COLUMN).isNull() | (
                col("seq") < col(_REPLACES_COLUMN)
            )
            df = join_null_safe(df, existing_df, self.identity, "left").filter(
                is_new_or_earlier
            )
        self.write(df, "append")

    def read(self) -> DataFrame:
        df = super().read()
        replaced_seqs = filter_not_null(df, _REPLACES_COLUMN).select(
            col(_REPLACES_COLUMN).alias("seq")
        )
        return df.drop(_REPLACES_COLUMN).join(replaced_seqs, "seq", "left_anti")
