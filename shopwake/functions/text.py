"""Text expressions."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, translate, when

UNKNOWN = "UNKNOWN"
ALL = "ALL"


def coalesce_unknown(text: Column | str) -> Column:
    """Replace null with ``UNKNOWN``, the label under which reports group missing values."""
    return coalesce(text, lit(UNKNOWN))


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged, regardless of locale."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
