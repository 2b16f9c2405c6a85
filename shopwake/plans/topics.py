"""Decoding, auditing and compacting the raw topics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    map_contains_key,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from shopwake.functions.json_text import infer_field_types
from shopwake.functions.wire import AmountEncoding, parse_value
from shopwake.operators.changelog import filter_not_null, newest_per_key, union_tables
from shopwake.operators.messages import (
    METADATA_PREFIX,
    parse_all_image_fields,
    extract_image_json,
    parse_messages,
)
from shopwake.operators.timeline import Timeline, previous
from shopwake.schema import CUSTOMERS, ORDERS, PRODUCTS, TABLES, Field, Table
from shopwake.sinks.tables import save_table
from shopwake.sources.folder import Folder

_OUTCOME_COLUMNS = ("absent_count", "null_count", "unreadable_count", "readable_count")
_PARTITION_KEYS = ["source_table", "partition_id"]


def count_field_parse_outcomes(
    messages: DataFrame,
    table: Table,
    amount_encoding: AmountEncoding = AmountEncoding.NUMBER,
) -> DataFrame:
    """Count the row images in which each numeric or time field is absent, null, unparseable or parseable."""
    image = col("image")
    fields = [field for field in table.fields if field.type != "string"]

    def classify_field(field: Field) -> Column:
        """Return the field's parse outcome as an index into ``_OUTCOME_COLUMNS``."""
        return (
            when(
                parse_value(image[field.name], field.type, amount_encoding).isNotNull(),
                3,
            )
            .when(image[field.name].isNotNull(), 2)
            .when(map_contains_key(parse_all_image_fields(), field.name), 1)
            .otherwise(0)
        )

    def count_outcomes(field: Field) -> Column:
        counts = (
            count_if(col(field.name) == index).alias(name)
            for index, name in enumerate(_OUTCOME_COLUMNS)
        )
        return struct(lit(field.name).alias("field_name"), *counts)

    parsed = filter_not_null(
        parse_messages(messages, table.only([field.name for field in fields])), "image"
    )
    outcomes = parsed.select(
        *(classify_field(field).alias(field.name) for field in fields)
    )
    return outcomes.agg(array(*map(count_outcomes, fields)).alias("fields")).select(
        inline("fields")
    )


def discover_fields(messages: DataFrame, table: Table) -> DataFrame:
    """List each field and JSON type in the row images, when it was seen, and whether the schema declares the field."""
    fields = explode(infer_field_types(extract_image_json(col("image_key")))).alias(
        "field_name", "json_type"
    )
    return (
        filter_not_null(parse_messages(messages), "image")
        .select("arrived_at", fields)
        .filter(~col("field_name").startswith(METADATA_PREFIX))
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("message_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn("declared", col("field_name").isin(table.columns))
    )


def compact(messages: DataFrame) -> DataFrame:
    """Return the latest message per topic and key. A tombstone removes its key; messages without a key are dropped."""
    keyed = filter_not_null(messages, "msg_key").select(
        "source_table", "msg_key", "seq", "payload"
    )
    return filter_not_null(
        newest_per_key(keyed, ["source_table", "msg_key"]), "payload"
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report the offset range, offset gaps, tombstone count and duplicate count per topic partition.

    One partition may hold a large share of the data, so gaps are detected with a ``Timeline`` scan. Duplicates are
    identified by a SHA-256 digest, which keeps the payloads out of the shuffle.
    """
    offsets = messages.select(*_PARTITION_KEYS, "msg_offset", "seq")
    gap_size = greatest(col("msg_offset") - col("previous_offset") - 1, lit(0))
    offset_stats = (
        Timeline.fit(offsets, _PARTITION_KEYS, ["msg_offset", "seq"])
        .scan(offsets, previous_offset=previous("msg_offset"))
        .groupBy(_PARTITION_KEYS)
        .agg(
            count("*").alias("message_count"),
            F.min("msg_offset").alias("first_offset"),
            (F.max("msg_offset") + 1).alias("next_offset"),
            F.sum(gap_size).alias("missing_offsets"),
            count_if(gap_size > 0).alias("gap_count"),
            F.max(gap_size).alias("longest_gap"),
        )
    )

    key_length = coalesce(octet_length("msg_key"), lit(-1))
    digest = unhex(sha2(concat_ws(":", key_length, "msg_key", "payload"), 256))
    payload_stats = (
        filter_not_null(messages, "payload")
        .groupBy(_PARTITION_KEYS)
        .agg(count("*").alias("payloads"), count_distinct(digest).alias("different"))
    )
    return offset_stats.join(payload_stats, _PARTITION_KEYS, "left").select(
        *offset_stats.columns,
        (col("message_count") - zeroifnull("payloads")).alias("tombstone_count"),
        zeroifnull(col("payloads") - col("different")).alias("resent_count"),
    )


def decode_order_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the raw order messages, flat or wrapped in an envelope, into a typed change table."""
    return save_table(Folder(spark, data_dir).changes(ORDERS), output)


def decode_customer_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the raw customer messages into the typed change table used for enrichment and profiles."""
    return save_table(Folder(spark, data_dir).changes(CUSTOMERS), output)


def decode_product_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the raw product messages into the typed version log used to compute revenue."""
    return save_table(Folder(spark, data_dir).changes(PRODUCTS), output)


def topic_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many numeric and time values permissive decoding turns into null, per topic and field."""
    folder = Folder(spark, data_dir)
    return union_tables(
        {
            table: count_field_parse_outcomes(folder.messages(table), table)
            for table in TABLES
        }
    )


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the fields and value types in each topic, and when columns added at the source first appeared."""
    folder = Folder(spark, data_dir)
    return union_tables(
        {table: discover_fields(folder.messages(table), table) for table in TABLES}
    )


def topic_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the topics to the latest message per key, partitioned by topic, so new consumers bootstrap quickly."""
    return save_table(
        compact(Folder(spark, data_dir).all_messages()),
        output,
        partition_by=["source_table"],
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each topic partition for missing and duplicate messages, and report the offset to resume from."""
    return audit_offsets(Folder(spark, data_dir).all_messages())
