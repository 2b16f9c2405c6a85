"""Strict JSON parsing that never raises, and JSON serialization of rows."""

from collections.abc import Callable
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    size,
    substring,
    to_json,
    transform,
    transform_values,
    when,
)

# An object's fields as a map: strings are unquoted, JSON null becomes null, and other values remain JSON text.
FIELDS_SCHEMA = "map<string,string>"

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_WRAPPER_TRAILING_FIELDS = "closed boolean, damaged string"

# Each match starts where the last one ended and skips whole strings, so nothing inside a string is ever matched.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_FRACTION_PATTERN = (
    rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
)
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{_STRING_PATTERN}\s*+:)*+){_STRING_PATTERN}'
)
# Random sentinel, chosen to avoid accidental collisions with payload content.
_NUMBER_MARKER = "q7Zx91KdW4mT0bVr"
_MARKED_NUMBER_PATTERN = rf'"?{_NUMBER_MARKER}([\d.eE+-]+){_NUMBER_MARKER}"?'


def parse_strict(text: Column, schema: str) -> Column:
    """Parse ``text``, returning null unless it is exactly one well-formed JSON value that matches ``schema``.

    Spark's parser stops after the first value and ignores trailing content. When the input is wrapped in an array,
    trailing content either corrupts the wrapper or appears as a second element, unless it closes the array itself.
    Input containing ``]`` is therefore also wrapped in an object, where an unmatched bracket is a syntax error.
    """
    array_wrapped = concat(lit('{"items":['), text, lit('],"closed":true}'))
    object_wrapped = concat(lit('{"item":'), text, lit(',"closed":true}'))

    def is_valid(wrapper: Column) -> Column:
        return wrapper["closed"] & wrapper["damaged"].isNull()

    def unwrap(wrapper: Column) -> Column:
        is_balanced = ~text.contains("]") | _evaluate_once(
            from_json(object_wrapped, _WRAPPER_TRAILING_FIELDS, _STRICT_PARSE_OPTIONS),
            is_valid,
        )
        return when(
            is_valid(wrapper) & (size(wrapper["items"]) == 1) & is_balanced,
            get(wrapper["items"], 0),
        )

    return _evaluate_once(
        from_json(
            array_wrapped,
            f"items array<{schema}>, {_WRAPPER_TRAILING_FIELDS}",
            _STRICT_PARSE_OPTIONS,
        ),
        unwrap,
    )


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct, with nulls for mismatched fields. Return null if ``text`` is not an object.

    Objects that match the schema are parsed once. Only the rare failures are reparsed, to distinguish malformed JSON
    from a field type mismatch.
    """
    is_object = parse_strict(text, FIELDS_SCHEMA).isNotNull()
    return coalesce(
        parse_strict(text, schema), when(is_object, from_json(text, schema))
    )


def has_key(text: Column, key: str) -> Column:
    """Check whether a JSON object has the top-level ``key`` (letters a-z only), even if its value is null.

    Parsing is skipped unless the text contains the key or a Unicode-escaped letter.
    """
    has_escaped_letter = text.contains("\\") & text.rlike(r"\\u00[67]")
    return (text.contains(key) | has_escaped_letter) & array_contains(
        json_object_keys(text), key
    )


def parse_raw_fields(text: Column) -> Column:
    """Parse a well-formed object as ``FIELDS_SCHEMA``, preserving numeric literals exactly.

    Duplicate keys keep their last value. Spark's parser converts numbers with a fraction or exponent to doubles, so
    they are temporarily encoded as tagged strings.
    """
    tagged_json = regexp_replace(
        text, _NEXT_FRACTION_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    return transform_values(
        _deduplicate_map_keys(
            from_json(tagged_json, FIELDS_SCHEMA, _STRICT_PARSE_OPTIONS)
        ),
        lambda _, value: when(
            value.contains(_NUMBER_MARKER),
            regexp_replace(value, _MARKED_NUMBER_PATTERN, "$1"),
        ).otherwise(value),
    )


def infer_field_types(text: Column) -> Column:
    """Map each field of a well-formed object to its JSON type: string, number, boolean, object, array or null."""

    def infer_type(_: Column, value: Column) -> Column:
        types_by_first_char = {
            "": "string",
            "t": "boolean",
            "f": "boolean",
            "{": "object",
            "[": "array",
        }
        type_map = create_map(
            *map(lit, chain.from_iterable(types_by_first_char.items()))
        )
        return when(value.isNull(), "null").otherwise(
            coalesce(type_map[substring(value, 1, 1)], lit("number"))
        )

    with_empty_strings = regexp_replace(text, _NEXT_STRING_VALUE_PATTERN, '$1""')
    return transform_values(
        _deduplicate_map_keys(
            from_json(with_empty_strings, FIELDS_SCHEMA, _STRICT_PARSE_OPTIONS)
        ),
        infer_type,
    )


def to_json_line(row: Column, keep_nulls: bool) -> Column:
    """Serialize a struct to one line of JSON, with ISO-8601 UTC timestamps at microsecond precision."""
    return to_json(
        row, {**_WRITE_OPTIONS, "ignoreNullFields": str(not keep_nulls).lower()}
    )


def _deduplicate_map_keys(fields: Column) -> Column:
    """Keep the last entry for each key, since Spark's parser leaves duplicate keys in the map."""

    def deduplicate(parsed: Column) -> Column:
        keys = map_keys(parsed)
        last_entries = F.filter(
            map_entries(parsed),
            lambda entry, index: ~array_contains(
                F.slice(keys, index + 2, size(keys)), entry["key"]
            ),
        )
        return when(
            size(array_distinct(keys)) < size(keys), map_from_entries(last_entries)
        ).otherwise(parsed)

    return _evaluate_once(fields, deduplicate)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda argument so it is evaluated once, however often ``func`` references it."""
    return transform(array(value), func)[0]
