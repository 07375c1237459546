"""Load the reference SQL (DuckDB dialect) that the tests validate query results against."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def load_query_sql(query: Callable) -> str | None:
    """Read the ``.sql`` file named after ``query`` in its package, or return None if there isn't one."""
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
