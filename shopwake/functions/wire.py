"""Parse message fields into typed values. Malformed or out-of-range values become null."""

from decimal import Decimal
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    lpad,
    overlay,
    timestamp_millis,
    try_to_binary,
    when,
)

_INTEGER_PATTERN = r"^-?\d+\z"
_DECIMAL_PATTERN = r"^-?\d+(\.\d+)?([eE][+-]?\d{1,3})?\z"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
_ISO_TIMESTAMP_PATTERN = (
    rf"^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?{_TIMEZONE_PATTERN}\z"
)
_ISO_MINUTE_PATTERN = rf"^\d{{4}}-\d\d-\d\dT\d\d:\d\d{_TIMEZONE_PATTERN}\z"
_SQL_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\z"
# Padded base64 of one to eight bytes.
_BASE64_CHAR = "[A-Za-z0-9+/]"
_BASE64_LONG_PATTERN = rf"^(({_BASE64_CHAR}{{4}}){{1,2}}|({_BASE64_CHAR}{{4}}){{0,2}}({_BASE64_CHAR}{{2}}==|{_BASE64_CHAR}{{3}}=))\z"

# Valid timestamp range (years 1 to 9999), in epoch milliseconds.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


class AmountEncoding(StrEnum):
    """A topic's decimal encoding. It must be declared because values such as ``1234`` are valid in both encodings."""

    NUMBER = "number"
    BASE64 = "base64"


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse a string of digits with an optional leading minus sign."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def read_amount(text: Column, sql_type: str) -> Column:
    """Parse a decimal number, rounding half away from zero to the scale of ``sql_type``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(sql_type))


def read_base64_amount(text: Column, sql_type: str) -> Column:
    """Decode a base64 big-endian two's-complement integer as a decimal with scale 2: ``BNI=`` is 12.34."""
    hex_digits = F.hex(try_to_binary(text, lit("base64")))
    sign_extended = lpad(hex_digits, 16, when(hex_digits >= "8", "F").otherwise("0"))
    unscaled = conv(sign_extended, 16, -10).cast("decimal(19,0)")
    return when(
        text.rlike(_BASE64_LONG_PATTERN),
        (unscaled * lit(Decimal("0.01"))).try_cast(sql_type),
    )


def from_millis(millis: Column) -> Column:
    return when(millis.between(*_MILLIS_RANGE), timestamp_millis(millis))


def parse_timestamp(text: Column) -> Column:
    """Parse ISO-8601 with a time zone, ``yyyy-MM-dd HH:mm:ss`` in UTC (fraction optional), or epoch milliseconds."""
    return (
        when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
        .when(
            text.rlike(_SQL_TIMESTAMP_PATTERN),
            concat(text, lit("Z")).try_cast("timestamp"),
        )
        .when(
            text.rlike(_ISO_MINUTE_PATTERN),
            overlay(text, lit(":00"), 17, 0).try_cast("timestamp"),
        )
        .otherwise(from_millis(parse_integer(text)))
    )


def parse_value(
    text: Column, sql_type: str, amount_encoding: AmountEncoding = AmountEncoding.NUMBER
) -> Column:
    """Parse a field's text as its declared SQL type."""
    if sql_type == "string":
        return text
    if sql_type == "timestamp":
        return parse_timestamp(text)
    if sql_type in ("int", "bigint"):
        return parse_integer(text, sql_type)
    if sql_type.startswith("decimal"):
        return (
            read_base64_amount
            if amount_encoding == AmountEncoding.BASE64
            else read_amount
        )(text, sql_type)
    raise ValueError(f"Messages cannot carry the type {sql_type}.")


def message_key(row_id: Column | str) -> Column:
    """Build the message key for a row's change events, such as ``{"id":7}``."""
    return concat(lit('{"id":'), row_id, lit("}"))
