"""DuckDB reference queries used to verify the Spark jobs' results independently."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_sql_spec(job: Callable) -> str | None:
    """Return the job's reference SQL over the extract tables, or ``None`` if it has none."""
    sql_file = files(__package__) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
