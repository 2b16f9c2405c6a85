"""Tables rebuilt from change logs: current and point-in-time state, history, merges, reconciliation and PII erasure."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when, zeroifnull

from shopwake.files import Location
from shopwake.functions.text import concat_matching_names
from shopwake.functions.times import ceil_millis, timestamp_literal, utc_date
from shopwake.operators.changelog import (
    get_current_rows,
    drop_deleted,
    filter_not_null,
    is_delete,
    get_latest_commits,
    union_tables,
    deduplicate_by_seq,
)
from shopwake.operators.daily import compute_daily_states
from shopwake.operators.joins import join_dimension, filter_by_keys
from shopwake.operators.timeline import (
    Timeline,
    next_row_value,
    max_before,
    previous,
    sum_before,
)
from shopwake.schema import CUSTOMERS, ORDERS, TABLES, Table
from shopwake.sinks.partitions import save_partitions
from shopwake.sinks.tables import KeyedTable, save_table
from shopwake.sources.folder import Folder
from shopwake.workspace import new_folder_path

TRACKED_CUSTOMER_COLUMNS = (
    "email",
    "first_name",
    "last_name",
    "city",
    "country",
    "tier",
)
TRACKED_ORDER_COLUMNS = (
    "customer_id",
    "product_id",
    "quantity",
    "total_amount",
    "status",
    "channel",
)
PII_COLUMNS = ("email", "first_name", "last_name", "city")


def build_current_table(log: DataFrame, table: Table) -> DataFrame:
    """Rebuild the current state of the source table from its log, with the ``last_seq`` of each row."""
    return get_current_rows(log, *table.columns).select(
        *table.columns, col("seq").alias("last_seq")
    )


def build_table_as_of(log: DataFrame, table: Table, as_of: Column) -> DataFrame:
    """Rebuild the source table from the changes committed before ``as_of``, regardless of arrival time."""
    committed = log.filter(col("source_ts_ms") < ceil_millis(as_of))
    return drop_deleted(get_latest_commits(committed, *table.columns)).select(
        *table.columns, "source_ts_ms"
    )


def dumped_at(dump: DataFrame) -> Column:
    """Return the dump's timestamp as a scalar subquery."""
    return dump.select(F.max("dumped_at")).scalar()


def get_changes_since_dump(log: DataFrame, dump: DataFrame, table: Table) -> DataFrame:
    """Return the latest change per id committed since the dump, with its ``deleted`` flag and ``merge_action``."""
    changes = get_latest_commits(
        log.filter(col("source_ts_ms") >= ceil_millis(dumped_at(dump))), *table.columns
    )
    dump_ids = dump.select("id", lit("updated").alias("merge_action"))
    return changes.join(dump_ids, "id", "left").fillna({"merge_action": "inserted"})


def find_mismatched_rows(log: DataFrame, dump: DataFrame, table: Table) -> DataFrame:
    """Return each ``id`` whose ``dumped`` and ``logged`` rows differ as of the dump time; either may be null."""
    row = struct(*(name for name in table.columns if name != "id"))
    logged = build_table_as_of(log, table, dumped_at(dump)).select(
        "id", row.alias("logged")
    )
    joined = logged.join(dump.select("id", row.alias("dumped")), "id", "full")
    return joined.filter(~col("logged").eqNullSafe(col("dumped")))


def diff_log_against_dump(log: DataFrame, dump: DataFrame, table: Table) -> DataFrame:
    """Report the ids and columns that differ between a dump and the log."""
    logged, dumped = col("logged"), col("dumped")
    finding = (
        when(logged.isNull(), "missing_in_log")
        .when(dumped.isNull(), "missing_in_dump")
        .otherwise("different")
    )
    value_columns = sorted(name for name in table.columns if name != "id")
    differing_columns = concat_matching_names(
        {name: ~logged[name].eqNullSafe(dumped[name]) for name in value_columns}
    )
    return find_mismatched_rows(log, dump, table).select(
        "id",
        finding.alias("finding"),
        when(finding == "different", differing_columns).alias("differing_columns"),
    )


def build_scd2_history(log: DataFrame, tracked_columns: tuple[str, ...]) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per run of changes that have the same tracked column values.

    A version is valid from the arrival of its first change until the arrival of the next version or of a delete.
    """
    changes = filter_not_null(log, "id").select(
        "id",
        "seq",
        "arrived_at",
        when(~is_delete(), struct(*tracked_columns)).alias("state"),
    )
    timeline = Timeline.fit(changes, ["id"], ["seq"])
    transitions = timeline.scan(
        timeline.drop_copies(changes), last=previous(struct("state"))
    ).filter(~col("state").eqNullSafe(col("last.state")))
    versions = timeline.scan(
        transitions.drop("last"),
        earlier=sum_before(col("state").isNotNull().cast("int")),
        valid_to=next_row_value("arrived_at"),
    )
    return filter_not_null(versions, "state").select(
        "id",
        (zeroifnull("earlier") + 1).cast("int").alias("version_no"),
        "state.*",
        col("arrived_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def compute_net_order_changes(
    order_log: DataFrame, day: date | None = None
) -> DataFrame:
    """Return the net insert, update or delete, if any, per order and arrival date, for ``day`` or for all dates."""
    if day is not None:
        arrival_date = utc_date("arrived_at")
        order_log = filter_by_keys(
            order_log.filter(arrival_date <= day),
            order_log.filter(arrival_date == day).select("id"),
        )
    old, new = col("old"), col("new")
    changed = compute_daily_states(order_log, *TRACKED_ORDER_COLUMNS).filter(
        ~old.eqNullSafe(new)
    )
    return (changed if day is None else changed.filter(col("day") == day)).select(
        col("day").alias("change_date"),
        col("id").alias("order_id"),
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .otherwise("update")
        .alias("net_op"),
        old["status"].alias("old_status"),
        new["status"].alias("new_status"),
        old["total_amount"].alias("old_amount"),
        new["total_amount"].alias("new_amount"),
    )


def find_out_of_order_changes(logs: DataFrame) -> DataFrame:
    """Find the changes in the unioned logs that arrived after a later commit to the same row.

    If ``is_last`` is true, any output that resolves rows by latest arrival contains a stale row.
    """
    changes = filter_not_null(logs, "id").select(
        "source_table", "id", "seq", "source_ts_ms"
    )
    timeline = Timeline.fit(changes, ["source_table", "id"], ["seq"])
    changes = timeline.drop_copies(changes)
    behind_ms = col("newest_commit") - col("source_ts_ms")
    return (
        timeline.scan(
            changes,
            newest_commit=max_before("source_ts_ms"),
            next_seq=next_row_value("seq"),
        )
        .filter(behind_ms > 0)
        .select(
            "source_table",
            "seq",
            "id",
            behind_ms.alias("behind_ms"),
            col("next_seq").isNull().alias("is_last"),
        )
    )


def erase_deleted_customer_pii(customer_log: DataFrame) -> DataFrame:
    """Deduplicate the log and null out PII in all changes of customers whose latest change is a delete."""
    erasure_flags = (
        filter_not_null(customer_log, "id")
        .groupBy("id")
        .agg(max_by(is_delete(), "seq").alias("erased"))
    )
    flagged = join_dimension(
        deduplicate_by_seq(customer_log), erasure_flags.filter("erased"), ["id"]
    ).fillna({"erased": False})
    return flagged.withColumns(
        {name: when(~col("erased"), col(name)) for name in PII_COLUMNS}
    )


def customers_current(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Collapse the customer change log into a table of the current customers."""
    return save_table(
        build_current_table(Folder(spark, data_dir).log(CUSTOMERS), CUSTOMERS), output
    )


def orders_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 3, 24, tzinfo=UTC),
) -> DataFrame:
    """Rebuild the order table as of a past point in time, for audits and restores."""
    return build_table_as_of(
        Folder(spark, data_dir).log(ORDERS), ORDERS, timestamp_literal(moment)
    )


def merge_changes_into_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the order dump into a table and merge in the changes committed since the dump."""
    folder = Folder(spark, data_dir)
    dump = folder.dump(ORDERS)
    target = KeyedTable(
        spark,
        output or new_folder_path(spark, "orders"),
        f"{ORDERS.ddl}, merge_action string",
        ["id"],
    )
    target.upsert(dump.withColumn("merge_action", lit("kept")), replace=True)
    target.upsert(
        get_changes_since_dump(folder.log(ORDERS), dump, ORDERS), deleted=col("deleted")
    )
    return target.read()


def reconcile_log_with_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for missed changes by comparing the tables rebuilt from the logs with dumps of the source tables."""
    folder = Folder(spark, data_dir)
    return union_tables(
        {
            table: diff_log_against_dump(folder.log(table), folder.dump(table), table)
            for table in TABLES
        }
    )


def customer_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 customer dimension with one row per version and its validity period."""
    versions = build_scd2_history(
        Folder(spark, data_dir).log(CUSTOMERS), TRACKED_CUSTOMER_COLUMNS
    )
    return save_table(versions.withColumnRenamed("id", "customer_id"), output)


def daily_net_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Write a net change feed partitioned by date. With ``day``, compute and overwrite only that partition."""
    # Without the hint, every task would write a small file to every date partition.
    changes = compute_net_order_changes(Folder(spark, data_dir).log(ORDERS), day).hint(
        "rebalance", "change_date"
    )
    return save_partitions(
        changes,
        output or new_folder_path(spark, "feed"),
        "change_date",
        day and day.isoformat(),
    )


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the changes that arrived after a newer change to the same row."""
    return find_out_of_order_changes(union_tables(Folder(spark, data_dir).logs()))


def erase_deleted_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Propagate customer deletes to the stored log by writing a copy with those customers' PII erased.

    The output folder must be new or empty. An earlier copy there would still contain PII of customers deleted since.
    """
    if output and Location(spark, output).children():
        raise FileExistsError(
            f"{output} is not empty. Write the cleaned log to a new folder, then remove the old one."
        )
    redacted = save_table(
        erase_deleted_customer_pii(Folder(spark, data_dir).log(CUSTOMERS)), output
    )
    return redacted.select("seq", "id", "op", *TRACKED_CUSTOMER_COLUMNS, "erased")
