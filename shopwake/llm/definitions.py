"""Reference DuckDB SQL definitions of selected corpus reports, used by the tests to verify their output."""

from importlib.resources import files


def load_sql_definition(name: str) -> str:
    """Load the query in ``sql/<name>.sql``. The query expects one view per input table."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
