"""Parse raw JSON CDC payloads into row images and typed changes.

A *flat* payload is the row itself plus ``__op``, ``__table``, ``__source_ts_ms`` and ``__deleted``. A *wrapped*
payload, or envelope, is ``{"before": .., "after": .., "op": .., "source": {..}}``. A null payload is a tombstone.
All transformations are row-wise, support both batch and streaming, and never fail on a malformed payload.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    instr,
    lit,
    octet_length,
    struct,
    transform,
    when,
)

from shopwake.functions.json_text import (
    FIELDS_SCHEMA,
    parse_raw_fields,
    has_key,
    parse_object,
    to_json_line,
)
from shopwake.functions.wire import AmountEncoding, parse_integer, parse_value
from shopwake.operators.changelog import filter_not_null
from shopwake.schema import DATABASE, DELETE, ORDERS, Table

METADATA_PREFIX = "__"

_METADATA_SCHEMA = (
    "__op:string,op:string,__source_ts_ms:string,source:struct<ts_ms:string>"
)
_ENVELOPE_SCHEMA_TEMPLATE = "struct<before:{image},after:{image},op:string,source:struct<db:string,table:string,ts_ms:string>>"
_FRACTION_PATTERN = r"\d[.eE][\d.eE+-]++\s*+[,\]}]"


def parse_messages(
    messages: DataFrame, table: Table = ORDERS.only(["id"])
) -> DataFrame:
    """Parse the ``payload`` of every message, flat or wrapped, and add these columns:

    * ``is_object``: whether the payload is a single well-formed JSON object;
    * ``image``: a struct of the columns of ``table`` as strings, or null if there is no row. Other fields are skipped.
      A payload with an ``after`` key is an envelope, and its row image is ``after``, falling back to ``before``;
    * ``image_key``: the envelope key containing the row image, or null for a flat payload;
    * ``op`` and ``source_ts_ms``: the operation and its commit time.
    """
    row_schema = _to_string_schema(table.columns)
    schema = f"struct<{row_schema},{_METADATA_SCHEMA},before:struct<{row_schema}>,after:struct<{row_schema}>>"
    parsed = _expand_struct(
        messages, struct(parse_object(col("payload"), schema).alias("top"))
    )

    root = col("top")
    wrapped = struct(
        coalesce(root["after"], root["before"]).alias("image"),
        image_key(root["after"].isNotNull()).alias("image_key"),
    )
    flat = struct(
        when(
            root.isNotNull(),
            struct(*(root[name].alias(name) for name in table.columns)),
        ).alias("image"),
        lit(None).cast("string").alias("image_key"),
    )
    is_wrapped = root["after"].isNotNull() | has_key(col("payload"), "after")
    images = _expand_struct(
        parsed, when(is_wrapped, wrapped).otherwise(flat)
    ).withColumnRenamed("image", "quick")
    exact_images = images.withColumn(
        "exact", _restore_exact_numbers(col("quick"), table)
    )
    return _expand_struct(exact_images, struct(col("exact").alias("image"))).select(
        *messages.columns,
        root.isNotNull().alias("is_object"),
        "image",
        "image_key",
        coalesce(root["__op"], root["op"]).alias("op"),
        parse_integer(coalesce(root["__source_ts_ms"], root["source"]["ts_ms"])).alias(
            "source_ts_ms"
        ),
    )


def extract_image_json(key: Column) -> Column:
    """Return the row image JSON under ``key`` in ``payload``, or the whole payload if ``key`` is null."""
    return when(key.isNull(), col("payload")).otherwise(
        parse_raw_fields(col("payload"))[key]
    )


def parse_all_image_fields() -> Column:
    """Return all row image fields of a parsed message, declared or not, as a string map. Reparses the payload."""
    return parse_raw_fields(extract_image_json(col("image_key")))


def decode(
    messages: DataFrame,
    table: Table,
    encoding: AmountEncoding = AmountEncoding.NUMBER,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Decode a topic's messages into a typed change log, passing through ``extra_cols``.

    Tombstones and rejected messages are dropped. An invalid field becomes null without affecting other fields.
    """
    typed_cols = parse_typed_columns(col("image"), table, encoding)
    parsed = filter_not_null(parse_messages(messages, table), "image")
    return parsed.select(
        "seq", "arrived_at", "op", "source_ts_ms", *typed_cols, *extra_cols
    )


def reject_reason() -> Column:
    """For opened messages: why one cannot be decoded; null if it can, or if it is a tombstone."""
    reason = when(col("is_object"), "no_row_image").otherwise("not_an_object")
    return when(col("payload").isNotNull() & col("image").isNull(), reason)


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return undecodable messages, excluding tombstones, with their rejection ``reason``."""
    return filter_not_null(
        parse_messages(messages).select(
            *messages.columns, reject_reason().alias("reason")
        ),
        "reason",
    )


def parse_envelopes(
    records: DataFrame,
    tables: Sequence[str],
    columns: Sequence[str] = (),
    database: str = DATABASE,
) -> DataFrame:
    """Filter to envelopes from ``tables``, adding ``source_table``, ``op``, ``source_ts_ms`` and both row images.

    ``before`` and ``after`` are null unless they are JSON objects. They contain all fields as strings, or only
    ``columns`` if specified, which is much cheaper.
    """
    schema = _ENVELOPE_SCHEMA_TEMPLATE.format(
        image=f"struct<{_to_string_schema(columns)}>" if columns else FIELDS_SCHEMA
    )
    envelopes = (
        _expand_struct(records, parse_object(col("payload"), schema))
        .filter((col("source.db") == database) & col("source.table").isin(*tables))
        .withColumns(
            {
                "source_table": col("source.table"),
                "source_ts_ms": parse_integer(col("source.ts_ms")),
            }
        )
        .drop("source")
    )
    if columns:
        return envelopes

    def parse_exact(key: str) -> Column:
        needs_reparse = col(key).isNotNull() & col("payload").rlike(_FRACTION_PATTERN)
        return (
            when(needs_reparse, parse_raw_fields(extract_image_json(lit(key))))
            .otherwise(col(key))
            .alias(f"exact_{key}")
        )

    exact_images = _expand_struct(
        envelopes, struct(parse_exact("before"), parse_exact("after"))
    ).drop("before", "after")
    return exact_images.withColumnsRenamed(
        {"exact_before": "before", "exact_after": "after"}
    )


def parse_typed_columns(
    image: Column, table: Table, encoding: AmountEncoding = AmountEncoding.NUMBER
) -> list[Column]:
    """Parse a row image into the typed columns declared by ``table``."""
    return [
        parse_value(image[field.name], field.type, encoding).alias(field.name)
        for field in table.fields
    ]


def image_key(use_after: Column) -> Column:
    """Return the envelope key ``after`` where ``use_after`` is true, and ``before`` otherwise."""
    return when(use_after, "after").otherwise("before")


def build_flat_metadata(
    op: Column, table_name: Column, source_ts_ms: Column
) -> list[Column]:
    """Build the CDC metadata columns of a flat payload."""
    deleted = (op == DELETE).cast("string")
    metadata = {
        "__op": op,
        "__table": table_name,
        "__source_ts_ms": source_ts_ms,
        "__deleted": deleted,
    }
    return [value.alias(name) for name, value in metadata.items()]


def build_flat_payload(table: Table, op: Column, source_ts_ms: Column) -> Column:
    """Serialize the typed columns of ``table`` as a flat payload that round-trips through ``decode``."""
    return to_json_line(
        struct(*table.columns, *build_flat_metadata(op, lit(table.name), source_ts_ms)),
        keep_nulls=True,
    )


def _restore_exact_numbers(image: Column, table: Table) -> Column:
    """Reparse the rare rows that the fast parser may have altered by converting fractional numbers to doubles."""
    reparse_conditions = [
        _may_be_reformatted_double(image[field.name])
        for field in table.fields
        if field.type == "string"
    ]
    reparse_conditions += [
        _needs_rounding(image[field.name])
        for field in table.fields
        if field.type.startswith("decimal")
    ]
    if not reparse_conditions:
        return image
    reparsed = transform(
        array(parse_all_image_fields()),
        lambda fields: struct(*(fields[name].alias(name) for name in table.columns)),
    )
    return when(reduce(or_, reparse_conditions), reparsed[0]).otherwise(image)


def _may_be_reformatted_double(text: Column) -> Column:
    """Check whether a parsed string may be, or contain, a double reformatted by the parser."""
    return text.contains("Infinity") | (
        text.contains(".") & text.rlike(r"^(-?\d+\.\d|[\[{])")
    )


def _needs_rounding(amount: Column) -> Column:
    return instr(amount, ".").between(1, octet_length(amount) - 3)


def _to_string_schema(columns: Sequence[str]) -> str:
    return ",".join(f"{name}:string" for name in columns)


def _expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a parsed struct as top-level columns, using a generator to block predicate pushdown.

    With a plain projection, each pushed-down filter would parse the payload again.
    """
    return df.select("*", inline(array(struct_col)))
