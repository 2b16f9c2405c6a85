"""Live replicas of the order table. The jobs are stateless: the table keeps the row with the highest ``seq`` per id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    equal_null,
    explode,
    lit,
    lower,
    map_filter,
    map_keys,
    regexp_replace,
    sha2,
    substring,
    transform_keys,
    when,
)

from shopwake.operators.changelog import filter_not_null, get_latest_changes
from shopwake.operators.messages import (
    METADATA_PREFIX,
    parse_all_image_fields,
    parse_messages,
    parse_typed_columns,
)
from shopwake.schema import ORDERS
from shopwake.sources.folder import Folder, DataFolderStream
from shopwake.sources.topics import TopicSource
from shopwake.streaming.job import UpsertJob

# Column count limit, far above what any source database allows in a table.
TOO_WIDE = 20_000

_MAX_NAME_LENGTH = 128
_REPORTED_COLUMNS = ("coupon_code", "gift_note")


class OrdersMirror(UpsertJob[Folder]):
    """Applies the inserts, updates and deletes of the order log to a table, tolerating out-of-order changes."""

    name = "orders-mirror"
    schema = f"{ORDERS.ddl}, last_seq bigint"
    keys = ("id",)
    newest_by = ("last_seq",)

    def stream(self, source: Folder) -> DataFrame:
        return source.log(ORDERS).drop("arrived_at", "source_ts_ms")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changes = get_latest_changes(batch, *ORDERS.columns).withColumnRenamed(
            "seq", "last_seq"
        )
        self.publish(changes, batch_id, deleted=col("deleted"))


class EvolvingOrdersMirror(UpsertJob[TopicSource]):
    """Mirrors the raw order topic with schema evolution, adding a string column for every new source field.

    Rows written before a column existed are not rewritten; they read as null in that column. If a faulty producer
    emits more field names than Spark can plan columns for, the batch fails before anything is written.
    """

    name = "orders-mirror-evolving"
    schema = f"{ORDERS.ddl}, __seq bigint"
    keys = ("id",)
    newest_by = hidden = ("__seq",)

    def stream(self, source: TopicSource) -> DataFrame:
        def is_extra_field(name: Column, _: Column) -> Column:
            return ~name.isin(ORDERS.columns) & ~name.startswith(METADATA_PREFIX)

        extra_fields = transform_keys(
            map_filter(parse_all_image_fields(), is_extra_field),
            lambda name, _: to_column_name(name),
        )
        return filter_not_null(
            parse_messages(source.messages(ORDERS), ORDERS), "image"
        ).select(
            "seq",
            "op",
            *parse_typed_columns(col("image"), ORDERS, source.amounts),
            extra_fields.alias("__added"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = self.cached(batch)
        extra_column_exprs = (
            f"__added['{column}'] AS `{column}`" for column in self._widen(batch)
        )
        changes = get_latest_changes(batch, *ORDERS.columns, "__added")
        changes = changes.selectExpr(
            *ORDERS.columns, "seq AS __seq", "deleted AS __gone", *extra_column_exprs
        )
        self.publish(changes, batch_id, deleted=col("__gone"))

    def result(self, where: Column | None = None) -> DataFrame:
        self.table.adopt_stored_schema()
        return super().result(where)

    def _widen(self, batch: DataFrame) -> list[str]:
        """Add the batch's new fields to the table schema, and return the column names of all its extra fields."""
        self.table.adopt_stored_schema()
        column_rows = (
            batch.select(explode(map_keys("__added"))).distinct().take(TOO_WIDE)
        )
        extra_columns = sorted(column for (column,) in column_rows)
        new_columns = sorted(set(extra_columns) - set(self.table.schema.names))
        if len(self.table.schema) + len(new_columns) >= TOO_WIDE:
            raise RuntimeError(
                f"The order topic has {TOO_WIDE} different fields or more; no table can hold them all."
            )
        for column in new_columns:
            self.table.schema.add(column, "string")
        return extra_columns


def to_column_name(field_name: Column | str) -> Column:
    """Sanitize a field name. Spark names are case-insensitive, so all but plain lowercase ones get a hash suffix."""
    sanitized = substring(
        regexp_replace(lower(field_name), "[^a-z0-9]+", "_"), 1, _MAX_NAME_LENGTH
    )
    suffixed = concat(
        lit("field_"), sanitized, lit("__"), substring(sha2(field_name, 256), 1, 12)
    )
    return when(
        equal_null(sanitized, field_name) & sanitized.rlike("^[a-z](.*[a-z0-9])?$"),
        sanitized,
    ).otherwise(suffixed)


def stream_orders_mirror(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Maintain a live replica of the source order table."""
    return OrdersMirror(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )


def stream_mirror_new_columns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Maintain an order table whose schema evolves without a rebuild, and report its coupon codes and gift notes."""
    orders = EvolvingOrdersMirror(spark, output, checkpoint).drain(
        DataFolderStream(spark, data_dir)
    )
    extra_columns = (
        name if name in orders.columns else lit(None).cast("string").alias(name)
        for name in _REPORTED_COLUMNS
    )
    return orders.select("id", "status", "total_amount", *extra_columns)
