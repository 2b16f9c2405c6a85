"""Helpers for comparing a job's output with its reference SQL or with another run."""

import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shopwake.definitions import load_sql_definition


def run_duckdb_query(query: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB, with each dataset in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_glob).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps normalized to naive UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples of the given columns (all columns by default)."""
    return sorted(
        (tuple(row.values()) for row in records(df.select(*columns or ["*"]))),
        key=_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same rows in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_counts, expected_counts = (
        Counter(tuple(row.values()) for row in records(table))
        for table in (actual, expected)
    )
    extra, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(missing), f"surplus {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"


def assert_matches_reference_sql(
    actual: DataFrame | pa.Table, query_name: str, data_dir: str | Path
) -> None:
    """Assert that ``actual`` matches the result of running the named reference query on ``data_dir``."""
    assert_same_rows(
        actual, run_duckdb_query(load_sql_definition(query_name), data_dir)
    )


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> list:
    """Sort nulls first and use floats only as tiebreakers, so rounding errors do not determine the order."""
    return [
        (
            (False, 0)
            if value is None
            else (True, 0 if isinstance(value, float) else value)
        )
        for value in row
    ] + [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
