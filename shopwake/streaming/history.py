"""Incrementally maintained SCD Type 2 customer dimension."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from shopwake.operators.changelog import filter_not_null, newest_per_key, union_all
from shopwake.operators.joins import join_dimension
from shopwake.plans.replicas import TRACKED_CUSTOMER_COLUMNS, build_scd2_history
from shopwake.schema import CUSTOMERS, DELETE
from shopwake.sources.folder import Folder, DataFolderStream
from shopwake.streaming.job import UpsertJob

_ATTRIBUTE_FIELDS = CUSTOMERS.only(TRACKED_CUSTOMER_COLUMNS).ddl
_VERSION_FIELDS = (
    f"version_no int, {_ATTRIBUTE_FIELDS}, valid_from timestamp, valid_to timestamp"
)
_CHANGES_SCHEMA = (
    f"id bigint, seq bigint, arrived_at timestamp, op string, {_ATTRIBUTE_FIELDS}"
)
_HEADS_SCHEMA = f"id bigint, batch_id bigint, last_seq bigint, {_VERSION_FIELDS}"


class CustomerHistory(UpsertJob[Folder]):
    """Maintains one row per customer version, with its validity interval.

    Each batch resumes from a customer's *head*: their latest version and the last seq read. Only an out-of-order
    change triggers a rebuild of that customer's versions from their full change history. A new change can split a
    version but never merges two, so no version number ever has to be deleted.
    """

    name = "customer-history"
    schema = f"customer_id bigint, {_VERSION_FIELDS}, is_current boolean"
    keys = ("customer_id", "version_no")

    def stream(self, source: Folder) -> DataFrame:
        return filter_not_null(source.log(CUSTOMERS), "id").select(
            "id", "seq", "arrived_at", "op", *TRACKED_CUSTOMER_COLUMNS
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changes = self.state("changes", _CHANGES_SCHEMA, "id").add(batch, batch_id)
        new_changes = changes.added.join(
            changes.stored_with(changes.added.select("id", "seq")),
            ["id", "seq"],
            "left_anti",
        )
        heads = self.state(
            "heads",
            _HEADS_SCHEMA,
            "id",
            partial(newest_per_key, keys=["id"], order=["batch_id"]),
        )
        affected_customers = new_changes.groupBy("id").agg(
            F.min("seq").alias("from_seq"), F.max("seq").alias("to_seq")
        )
        affected_customers = self.cached(
            affected_customers.join(heads.before(batch_id, changes.added), "id", "left")
        )

        resumed_heads = filter_not_null(affected_customers, "version_no").filter(
            "from_seq > last_seq"
        )
        changes_to_replay = changes.stored_with(
            affected_customers.filter("from_seq < last_seq").select("id")
        )
        versions = build_scd2_history(
            union_all(
                [new_changes, changes_to_replay, _heads_to_changes(resumed_heads)]
            ),
            TRACKED_CUSTOMER_COLUMNS,
        )
        versions = join_dimension(
            versions,
            resumed_heads.select("id", (col("version_no") - 1).alias("earlier")),
            ["id"],
        )
        versions = self.cached(
            versions.withColumn("version_no", col("version_no") + zeroifnull("earlier"))
        )

        last_seqs = affected_customers.select(
            "id", greatest("last_seq", "to_seq").alias("last_seq")
        )
        new_heads = last_seqs.join(
            newest_per_key(versions, ["id"], ["version_no"]), "id", "left"
        )
        heads.add(new_heads.withColumn("batch_id", lit(batch_id)), batch_id)
        self.publish(versions.withColumnRenamed("id", "customer_id"), batch_id)


def _heads_to_changes(heads: DataFrame) -> DataFrame:
    """Return synthetic changes that reproduce each head's version: one to open it, and a delete if it is closed."""
    opening_changes = heads.selectExpr(
        "id",
        "last_seq - 1 AS seq",
        "valid_from AS arrived_at",
        *TRACKED_CUSTOMER_COLUMNS,
    )
    closing_changes = filter_not_null(heads, "valid_to").selectExpr(
        "id", "last_seq AS seq", "valid_to AS arrived_at"
    )
    return union_all([opening_changes, closing_changes.withColumn("op", lit(DELETE))])


def stream_customer_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Incrementally maintain the SCD Type 2 customer dimension, with one row per version."""
    return CustomerHistory(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )
