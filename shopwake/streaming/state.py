"""Job state persisted across micro-batches as Parquet tables in the checkpoint directory.

Spark's state store works well for a single aggregation, and jobs that need only that use it. It does not support
joining two updating inputs, retracting earlier results or looking up rows by a secondary key. Such jobs use these tables.

Each batch appends only its own pre-aggregated rows and reads only the keys it needs. It always sees the state as of
the previous batch, so retries after a failure are idempotent and never double-count.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shopwake.operators.changelog import union_all
from shopwake.operators.joins import filter_by_keys
from shopwake.sinks.tables import IncrementalTable

Transform = Callable[[DataFrame], DataFrame]


class StateTable(IncrementalTable):
    """State table whose rows are combined by an associative and commutative ``merge`` function.

    ``cached`` caches lookup results for the rest of the batch, so the table is scanned once per lookup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        merge: Transform,
        cached: Transform,
    ):
        super().__init__(spark, path, schema, key)
        self.cached = cached
        self._merge = merge

    def merge(self, df: DataFrame) -> DataFrame:
        return self._merge(df)

    def before(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Return the merged prior state of the keys in ``keys_df``, for a batch whose new rows depend on it."""
        prior_commits = [
            commit
            for commit in self.folder.live()
            if commit.label != _batch_label(batch_id)
        ]
        return (
            self.merge(
                filter_by_keys(self.scan(prior_commits), keys_df.select(self.key))
            )
            if prior_commits
            else self.scan(prior_commits)
        )

    def add(self, df: DataFrame, batch_id: int) -> "StateChange":
        """Append a batch's pre-merged rows, replacing any written by a previous attempt at the same batch.

        A retry must not skip the write: a streaming aggregation only commits its own state when its output is consumed.
        """
        label = _batch_label(batch_id)
        live_commits = self.folder.live()
        if live_commits and live_commits[-1].label == label:
            prior_commits = live_commits[:-1]
            batch_commit = self.write(df, label, since=live_commits[-1].since)
        else:
            prior_commits = self.compact()
            batch_commit = self.write(df, label)
        return StateChange(
            self,
            stored=self.scan(prior_commits),
            added=self.scan([batch_commit]),
            is_first=not prior_commits,
        )


@dataclass(frozen=True)
class StateChange:
    """The rows a batch ``added`` to a state table, and the unmerged rows ``stored`` by earlier batches."""

    table: StateTable
    stored: DataFrame
    added: DataFrame
    is_first: bool

    @property
    def everything(self) -> DataFrame:
        """The unmerged union of the stored and added rows."""
        return self.stored.unionByName(self.added)

    @property
    def merged(self) -> DataFrame:
        """The full merged state, including this batch."""
        return self.added if self.is_first else self.table.merge(self.everything)

    def before_and_after(self, *key_dfs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the merged state before and after this batch, for the keys in the batch and in ``key_dfs``."""
        if self.is_first:
            return self.stored, self.added
        prior_df = self.stored_with(
            union_all(df.select(self.table.key) for df in (self.added, *key_dfs))
        )
        return self.table.merge(prior_df), self.table.merge(
            prior_df.unionByName(self.added)
        )

    def after(self, *key_dfs: DataFrame) -> DataFrame:
        return self.before_and_after(*key_dfs)[1]

    def altered(self, value_expr: Column) -> DataFrame:
        """Return the keys for which this batch changed ``value_expr``. The merged state must have one row per key."""
        before_df, after_df = self.before_and_after()
        key = self.table.key
        joined_df = after_df.select(key, value_expr.alias("new")).join(
            before_df.select(key, value_expr.alias("old")), key, "left"
        )
        return joined_df.filter(~col("new").eqNullSafe(col("old"))).select(key)

    def stored_with(self, keys_df: DataFrame) -> DataFrame:
        """Return the unmerged stored rows that match ``keys_df`` on the key and any other columns it contains."""
        return (
            self.stored
            if self.is_first
            else self.table.cached(filter_by_keys(self.stored, keys_df))
        )

    def stored_since(self, changes: DataFrame, seq_col: str = "seq") -> DataFrame:
        """Return the unmerged stored rows whose ``seq`` is at least the minimum ``seq_col`` in ``changes``.

        If the inputs are read in order, the result is empty and file statistics let Spark skip the whole table.
        """
        return (
            self.stored
            if self.is_first
            else self.stored.filter(
                col("seq") >= changes.agg(F.min(seq_col)).first()[0]
            )
        )


def _batch_label(batch_id: int) -> str:
    return f"batch-{batch_id}"
