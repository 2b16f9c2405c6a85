"""Reference SQL, in the DuckDB dialect, that defines each job's expected output.

The queries are stored next to the jobs, in ``plans/sql`` and ``streaming/sql``. They favor readability over
scalability, and the tests compare each job against its query. They expect one view per dataset, such as
``order_changes``; ``{{name}}`` includes the query with that name.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_PACKAGES = ("shopwake.plans", "shopwake.streaming")
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_definition(name: str) -> bool:
    return _find_sql_file(name) is not None


def load_sql_definition(name: str) -> str:
    """Load the named query and recursively expand its includes."""
    sql_file = _find_sql_file(name)
    if sql_file is None:
        raise KeyError(f"There is no SQL statement named {name}.")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})",
        sql_file.read_text(encoding="utf-8"),
    )


def _find_sql_file(name: str) -> Traversable | None:
    candidates = (files(package) / "sql" / f"{name}.sql" for package in _PACKAGES)
    return next((sql_file for sql_file in candidates if sql_file.is_file()), None)
