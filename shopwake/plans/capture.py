"""Change data capture (CDC): build topic messages from envelopes and table exports, and audit the envelopes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    map_entries,
    map_keys,
    replace,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    unix_millis,
    when,
    zeroifnull,
)

from shopwake.functions.json_text import infer_field_types, to_json_line
from shopwake.functions.wire import message_key, read_base64_amount, parse_integer
from shopwake.operators.changelog import filter_not_null, is_delete, union_all
from shopwake.operators.messages import (
    build_flat_metadata,
    build_flat_payload,
    image_key,
    extract_image_json,
    parse_envelopes,
)
from shopwake.operators.timeline import Timeline, previous, sum_before
from shopwake.schema import (
    CREATE,
    DATABASE,
    OPS,
    ORDERS,
    TABLES_IN_DEPENDENCY_ORDER,
    SNAPSHOT,
    TABLES,
    TOPIC_PREFIX,
    UPDATE,
    Table,
)
from shopwake.sinks.partitions import save_partitions
from shopwake.sources.folder import Folder
from shopwake.workspace import materialize, new_folder_path

SHOP_TABLES = tuple(table.name for table in TABLES)

# Starting seq for snapshot messages, far below the seq of any change event.
_FIRST_SNAPSHOT_SEQ = -(2**62)


def route_envelopes(
    records: DataFrame, tables: Sequence[str] = SHOP_TABLES, database: str = DATABASE
) -> DataFrame:
    """Flatten the envelopes of the allowed tables into keyed messages, routed to one topic per table.

    The payload is the row's original JSON, regardless of its schema, followed by the change metadata. A delete carries
    the before image and is followed by a tombstone so that compaction can remove the key. Other records are dropped.
    """
    envelopes = parse_envelopes(records, tables, ["id"], database)
    changes = envelopes.filter(col("op").isin(*OPS) & _changed_row_image().isNotNull())
    metadata = struct(
        *build_flat_metadata(col("op"), col("source_table"), col("source_ts_ms"))
    )
    # Compact JSON contains no newlines, so a newline is a safe delimiter for merging the two objects.
    image_and_metadata = concat_ws(
        "\n",
        extract_image_json(image_key(~is_delete())),
        to_json_line(metadata, keep_nulls=True),
    )
    value_columns = {
        "op": col("op"),
        "source_ts_ms": col("source_ts_ms"),
        "deleted": metadata["__deleted"],
        "payload": replace(
            replace(image_and_metadata, lit("{}\n")), lit("}\n{"), lit(",")
        ),
    }
    row_id = parse_integer(_changed_row_image()["id"])
    tombstone_flags = when(is_delete(), array(lit(False), lit(True))).otherwise(
        array(lit(False))
    )
    return changes.withColumn("tombstone", explode(tombstone_flags)).select(
        "seq",
        "tombstone",
        concat(lit(f"{TOPIC_PREFIX}.{database}."), "source_table").alias("topic"),
        row_id.alias("row_id"),
        *(
            when(~col("tombstone"), value).alias(name)
            for name, value in value_columns.items()
        ),
        message_key(row_id).alias("msg_key"),
        "arrived_at",
    )


def build_snapshot_messages(
    dump: DataFrame, table: Table, *extra_columns: Column | str
) -> DataFrame:
    """Build one flat message per row of a table export, with op ``r`` and ``dumped_at`` as the commit time."""
    op = lit(SNAPSHOT)
    snapshot_ts_ms = unix_millis("dumped_at")
    return dump.select(
        lit(table.topic).alias("topic"),
        col("id").alias("row_id"),
        message_key("id").alias("msg_key"),
        op.alias("op"),
        snapshot_ts_ms.alias("source_ts_ms"),
        build_flat_payload(table, op, snapshot_ts_ms).alias("payload"),
        *extra_columns,
    )


def snapshot_all_tables(read_dump: Callable[[Table], DataFrame]) -> DataFrame:
    """Build snapshot messages for all source tables, loading each export with ``read_dump``."""
    return union_all(
        build_snapshot_messages(read_dump(table), table) for table in TABLES
    )


def build_ordered_snapshot(read_dump: Callable[[Table], DataFrame]) -> DataFrame:
    """Build snapshot messages with ``seq`` and ``arrived_at``: parent tables first, each by ``created_at`` and id.

    This ordering prevents one exported row from closing the event-time window of a row that follows it.
    """
    arrived_at = col("dumped_at").alias("arrived_at")
    messages = union_all(
        build_snapshot_messages(
            read_dump(table),
            table,
            lit(table_index).alias("place"),
            "created_at",
            arrived_at,
        )
        for table_index, table in enumerate(TABLES_IN_DEPENDENCY_ORDER)
    )
    ranked = Timeline.fit(messages, [], ["place", "created_at", "row_id"]).scan(
        messages, seq=sum_before(lit(1))
    )
    return ranked.withColumn("seq", zeroifnull("seq") + _FIRST_SNAPSHOT_SEQ)


def changelog_to_messages(
    changelog: DataFrame, table: Table, since_ms: int | None = None
) -> DataFrame:
    """Build one flat message per changelog row that has a commit time, at or after ``since_ms`` if given."""
    commit_ts_ms = col("source_ts_ms")
    return changelog.filter(
        commit_ts_ms.isNotNull() if since_ms is None else commit_ts_ms >= since_ms
    ).select(
        lit(table.topic).alias("topic"),
        "seq",
        "arrived_at",
        message_key("id").alias("msg_key"),
        build_flat_payload(table, col("op"), commit_ts_ms).alias("payload"),
    )


def decode_order_amounts(records: DataFrame) -> DataFrame:
    """Decode the base64-encoded amounts in each order envelope to exact decimals."""
    image = coalesce("after", "before")
    amounts = ORDERS.only(["unit_price", "total_amount"])

    def decode_amount(name: str, sql_type: str) -> Column:
        # As strings, the JSON values 1234 and true look like base64. Only these ambiguous values need a type check.
        json_type = infer_field_types(
            extract_image_json(image_key(col("after").isNotNull()))
        )[name]
        is_string = when(
            image[name].rlike(r"^(\d+|true)$"), json_type == "string"
        ).otherwise(True)
        return when(is_string, read_base64_amount(image[name], sql_type)).alias(name)

    return (
        parse_envelopes(records, [ORDERS.name], ["id", "quantity", *amounts.columns])
        .filter(image.isNotNull())
        .select(
            "seq",
            "op",
            parse_integer(image["id"]).alias("order_id"),
            parse_integer(image["quantity"], "int").alias("quantity"),
            *(decode_amount(field.name, field.type) for field in amounts.fields),
        )
    )


def extract_column_changes(records: DataFrame) -> DataFrame:
    """Return one row per changed field of each update, including undeclared fields. Missing fields count as null."""
    before, after = col("before"), col("after")
    changed_columns = F.filter(
        array_union(map_keys(before), map_keys(after)),
        lambda name: ~before[name].eqNullSafe(after[name]),
    )
    differences = inline(
        transform(changed_columns, lambda name: struct(name, before[name], after[name]))
    )
    differences = differences.alias("column_name", "old_value", "new_value")
    return (
        filter_not_null(parse_envelopes(records, SHOP_TABLES), "before", "after")
        .filter(col("op") == UPDATE)
        .select(
            "seq",
            "source_table",
            parse_integer(after["id"]).alias("row_id"),
            differences,
        )
        .select(
            "seq", "column_name", "source_table", "row_id", "old_value", "new_value"
        )
    )


def find_chain_breaks(records: DataFrame) -> DataFrame:
    """Find envelopes inconsistent with the row's previous one, indicating a lost, duplicate or out-of-order change.

    Images are compared by hash, so only a few bytes per envelope are shuffled.
    """
    changes = parse_envelopes(records, SHOP_TABLES).select(
        "seq",
        "source_table",
        parse_integer(_changed_row_image()["id"]).alias("row_id"),
        "op",
        _hash_image("before").alias("before"),
        _hash_image("after").alias("after"),
    )
    changes = materialize(
        filter_not_null(changes, "row_id").filter(col("op").isin(*OPS))
    )
    with_previous = Timeline.fit(changes, ["source_table", "row_id"], ["seq"]).scan(
        changes, last=previous(struct("seq", "after", (~is_delete()).alias("exists")))
    )
    prior_row_exists = col("last.exists").eqNullSafe(True)
    reason = (
        when(col("op") == SNAPSHOT, None)
        .when(col("op") == CREATE, when(prior_row_exists, "created_twice"))
        .when(~prior_row_exists, "no_prior_row")
        .when(~col("before").eqNullSafe(col("last.after")), "image_mismatch")
    )
    breaks = with_previous.select(
        "seq",
        "source_table",
        "row_id",
        "op",
        reason.alias("reason"),
        col("last.seq").alias("previous_seq"),
    )
    return filter_not_null(breaks, "reason")


def _changed_row_image() -> Column:
    """Return the image that identifies the changed row: ``before`` for deletes, otherwise ``after``."""
    return when(is_delete(), col("before")).otherwise(col("after"))


def _hash_image(image_column: str) -> Column:
    """Compute the SHA-256 of a row image, ignoring field order and null fields."""
    non_null_entries = F.filter(
        map_entries(image_column), lambda entry: entry["value"].isNotNull()
    )
    return unhex(sha2(to_json(sort_array(non_null_entries)), 256))


def initial_snapshot_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every row of the table exports, partitioned by topic, so consumers can bootstrap from the full state."""
    return save_partitions(
        snapshot_all_tables(Folder(spark, data_dir).dump),
        output or new_folder_path(spark, "snapshot"),
        "topic",
    )


def decode_binary_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode exact order amounts from the binary decimal encoding used in CDC envelopes."""
    return decode_order_amounts(Folder(spark, data_dir).envelopes())


def envelope_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level audit trail from the before and after images of updates."""
    return extract_column_changes(Folder(spark, data_dir).envelopes())


def envelope_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lost, duplicate or out-of-order changes: each before image must equal the row's previous after image."""
    return find_chain_breaks(Folder(spark, data_dir).envelopes())
