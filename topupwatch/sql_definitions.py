"""Reference implementations of the queries in DuckDB SQL, used to verify results in tests.

Each package stores them in its ``sql`` folder, one file per query. They read the input tables by
name and may use the log views defined in ``operators/sql/log_views.sql``.
"""

from __future__ import annotations

from importlib.resources import files

_QUERY_PACKAGES = ("plans", "jobs", "streaming")


def with_log_views(query: str) -> str:
    """Prepend the log view definitions to ``query`` to form a self-contained statement."""
    views_file = files("topupwatch") / "operators" / "sql" / "log_views.sql"
    return f"{views_file.read_text('utf-8')}SELECT * FROM (\n{query})"


def sql_definitions() -> dict[str, str]:
    """Return the available reference queries as self-contained statements, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): with_log_views(file.read_text("utf-8"))
        for package in _QUERY_PACKAGES
        for file in sorted((files("topupwatch") / package / "sql").iterdir(), key=str)
    }
