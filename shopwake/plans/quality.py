"""Data quality checks of the change logs against the source constraints declared in :mod:`shopwake.schema`."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    max_by,
    struct,
    when,
)

from shopwake.functions.money import TOTAL_TYPE
from shopwake.functions.text import ascii_lower, concat_matching_names
from shopwake.operators.changelog import (
    get_current_rows,
    select_distinct_changes,
    filter_not_null,
    is_delete,
    union_all,
    union_tables,
    deduplicate_by_seq,
)
from shopwake.operators.joins import join_dimension
from shopwake.operators.timeline import Timeline, previous
from shopwake.schema import CUSTOMERS, OPS, ORDERS, PRODUCTS, TABLES, Field, Table
from shopwake.sinks.tables import save_table
from shopwake.sources.folder import Folder
from shopwake.workspace import new_folder_path

# The order life cycle: the statuses that may follow each status.
ALLOWED_STATUS_TRANSITIONS = {
    "PLACED": ("CONFIRMED", "CANCELLED"),
    "CONFIRMED": ("SHIPPED", "CANCELLED"),
    "SHIPPED": ("DELIVERED", "CANCELLED"),
}


def outside_domain(field: Field) -> Column:
    """Return whether a value is outside the field's enum or exceeds its max length in code points; null if null."""
    return (
        ~col(field.name).isin(*field.allowed)
        if field.allowed
        else length(field.name) > field.max_length
    )


def expected_total() -> Column:
    """Return ``total_amount`` as the source database computes it."""
    return (col("quantity") * col("unit_price")).cast(TOTAL_TYPE)


def has_wrong_total() -> Column:
    return expected_total().isNotNull() & ~expected_total().eqNullSafe(
        col("total_amount")
    )


def get_violated_order_rules() -> Column:
    """Return the comma-separated names of the row-level rules that an order change violates; empty if it is valid."""
    return concat_matching_names(
        {
            "bad_op": col("op").isNull() | ~col("op").isin(*OPS),
            "null_field": _any_of(
                col(field.name).isNull() for field in ORDERS.fields if field.required
            ),
            **{
                f"bad_{field.name}": outside_domain(field)
                for field in ORDERS.fields
                if field.allowed
            },
            "too_long": _any_of(
                outside_domain(field) for field in ORDERS.fields if field.max_length
            ),
            "bad_total": has_wrong_total(),
        }
    )


def count_nulls(log: DataFrame, table: Table) -> DataFrame:
    """Return the number of changes checked, the null count and the seq of the first null for each required column."""
    required_columns = [field.name for field in table.fields if field.required]
    null_stats = (
        struct(
            lit(column).alias("column_name"),
            count("*").alias("rows_checked"),
            count_if(col(column)).alias("null_rows"),
            F.min(when(col(column), col("seq"))).alias("first_seq"),
        )
        for column in required_columns
    )
    null_flags = select_distinct_changes(
        log, *(col(column).isNull().alias(column) for column in required_columns)
    )
    return null_flags.agg(array(*null_stats).alias("findings")).select(
        inline("findings")
    )


def find_duplicate_values(log: DataFrame, table: Table) -> DataFrame:
    """Find duplicate values in the unique columns of current rows, ignoring ASCII case as the source database does."""
    unique_columns = [field.name for field in table.fields if field.unique]
    return (
        filter_not_null(
            get_current_rows(log, *unique_columns).unpivot(
                "id", unique_columns, "column_name", "value"
            ),
            "value",
        )
        .groupBy(ascii_lower("value").alias("shared_value"), "column_name")
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .filter(col("row_count") > 1)
    )


def find_domain_violations(log: DataFrame, table: Table) -> DataFrame:
    """Return each value that violates an enum or length constraint, with its change count and first seq."""
    constrained_fields = [
        field for field in table.fields if field.allowed or field.max_length
    ]
    checks = (
        struct(
            lit(field.name).alias("column_name"),
            when(outside_domain(field), col(field.name)).alias("bad_value"),
            lit("enum" if field.allowed else "length").alias("rule_name"),
        )
        for field in constrained_fields
    )
    check_results = log.filter(_any_of(map(outside_domain, constrained_fields))).select(
        "seq", inline(array(*checks))
    )
    return (
        filter_not_null(check_results, "bad_value")
        .groupBy("column_name", "bad_value", "rule_name")
        .agg(count_distinct("seq").alias("row_count"), F.min("seq").alias("first_seq"))
    )


def find_orphan_rows(log: DataFrame, parent_logs: Mapping[str, DataFrame]) -> DataFrame:
    """Find current rows whose parent was never seen or is deleted. ``parent_logs`` is keyed by foreign key column."""
    parents = union_all(
        filter_not_null(parent_log, "id")
        .groupBy(col("id").alias("missing_id"))
        .agg(
            lit(column).alias("column_name"),
            max_by(is_delete(), "seq").alias("deleted"),
        )
        for column, parent_log in parent_logs.items()
    )
    foreign_keys = get_current_rows(log, *parent_logs).unpivot(
        "id", list(parent_logs), "column_name", "missing_id"
    )
    reason = when(col("deleted").isNull(), "never_seen").when(col("deleted"), "deleted")
    joined = join_dimension(
        filter_not_null(foreign_keys, "missing_id"),
        parents,
        ["column_name", "missing_id"],
    )
    return filter_not_null(
        joined.select("id", "column_name", "missing_id", reason.alias("reason")),
        "reason",
    )


def find_wrong_totals(order_log: DataFrame) -> DataFrame:
    """Find order changes whose total is null or differs from quantity times unit price."""
    return select_distinct_changes(
        order_log.filter(has_wrong_total()),
        col("id").alias("order_id"),
        "quantity",
        "unit_price",
        "total_amount",
        expected_total().alias("expected_amount"),
        (col("total_amount") - expected_total()).cast(TOTAL_TYPE).alias("difference"),
    )


def fill_defaults(log: DataFrame, table: Table) -> DataFrame:
    """Deduplicate the log and replace nulls with column defaults, listing the affected columns in ``filled_columns``."""
    defaults = _get_column_defaults(table)
    filled_columns = array_compact(
        array(*(when(col(column).isNull(), column) for column in defaults))
    )
    return (
        deduplicate_by_seq(log)
        .withColumn("filled_columns", filled_columns)
        .fillna(defaults)
    )


def profile_filled_defaults(repaired_log: DataFrame, table: Table) -> DataFrame:
    """Count the total and default-filled rows per value, for each column of a repaired log that has a default."""
    column_structs = (
        struct(
            lit(column).alias("column_name"),
            col(column).cast("string").alias("column_value"),
            array_contains("filled_columns", column).alias("filled"),
        )
        for column in _get_column_defaults(table)
    )
    return (
        repaired_log.select(inline(array(*column_structs)))
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("row_count"), count_if("filled").alias("filled_count"))
    )


def count_status_transitions(order_log: DataFrame) -> DataFrame:
    """Count status transitions in commit order, and flag whether the order life cycle allows each one."""
    columns = ("id", "source_ts_ms", "seq", "status")
    changes = filter_not_null(order_log, *columns).filter(~is_delete()).select(*columns)
    timeline = Timeline.fit(changes, ["id"], ["source_ts_ms", "seq"])
    from_status = col("from_status")
    to_status = col("to_status")
    return (
        timeline.scan(timeline.drop_copies(changes), from_status=previous("status"))
        .withColumnRenamed("status", "to_status")
        .filter(from_status != to_status)
        .groupBy(from_status, to_status)
        .agg(count("*").alias("move_count"), count_distinct("id").alias("order_count"))
        .withColumn(
            "allowed",
            _any_of(
                (from_status == status) & to_status.isin(*next_statuses)
                for status, next_statuses in ALLOWED_STATUS_TRANSITIONS.items()
            ),
        )
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def _get_column_defaults(table: Table) -> dict[str, str | int]:
    return {
        field.name: field.default for field in table.fields if field.default is not None
    }


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the required columns of the three change logs for nulls."""
    folder = Folder(spark, data_dir)
    return union_tables(
        {table: count_nulls(folder.log(table), table) for table in TABLES}
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate email, sku and order_ref values among current rows."""
    folder = Folder(spark, data_dir)
    return union_tables(
        {table: find_duplicate_values(folder.log(table), table) for table in TABLES}
    )


def check_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate the source's enum or column length constraints."""
    folder = Folder(spark, data_dir)
    return union_tables(
        {table: find_domain_violations(folder.log(table), table) for table in TABLES}
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current orders whose customer or product is unknown or deleted."""
    folder = Folder(spark, data_dir)
    parent_logs = {
        "customer_id": folder.log(CUSTOMERS),
        "product_id": folder.log(PRODUCTS),
    }
    return find_orphan_rows(folder.log(ORDERS), parent_logs).withColumnRenamed(
        "id", "order_id"
    )


def check_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order changes whose total does not match quantity times unit price."""
    return find_wrong_totals(Folder(spark, data_dir).log(ORDERS))


def check_status_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions, and flag those that the life cycle does not allow."""
    return count_status_transitions(Folder(spark, data_dir).log(ORDERS))


def apply_column_defaults(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the three logs with nulls replaced by the source's column defaults, and profile the filled values."""
    folder, output = Folder(spark, data_dir), output or new_folder_path(
        spark, "repaired"
    )
    repaired_logs = {
        table: save_table(fill_defaults(log, table), f"{output}/{table.name}")
        for table, log in folder.logs().items()
    }
    return union_tables(
        {
            table: profile_filled_defaults(log, table)
            for table, log in repaired_logs.items()
        }
    )
