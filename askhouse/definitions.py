"""Reference SQL definitions, in the DuckDB dialect, for queries with exact results.

The statements are stored in each package's ``sql`` folder. They run against the exports,
registered as ``raw_<table>``, and may use the CTEs in ``current_records.sql``. The jobs never
run them; the tests use them to validate job output.
"""

from collections.abc import Callable
from importlib.resources import files


def with_current_records(statement: str) -> str:
    """Prepend the shared CTEs from ``current_records.sql`` to the statement."""
    ctes = (files(__package__) / "current_records.sql").read_text()
    return f"{ctes}SELECT * FROM (\n{statement})"


def get_sql_definition(query: Callable) -> str | None:
    """Return self-contained SQL for the query function, or None if it has no exact result."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return with_current_records(sql_file.read_text()) if sql_file.is_file() else None
