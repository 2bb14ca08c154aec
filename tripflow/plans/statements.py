"""Reference queries in plain DuckDB SQL, without indexes, streams or stored tables.

Each statement is an independent implementation of a query, which the tests use as its expected
result. The input tables must be registered as views with the same names.
"""

from importlib.resources import files

_SQL_DIR = files("tripflow.plans") / "sql"
_SHARED_CTES_NAME = "shared_terms"


def load_query_sql(name: str) -> str:
    """Load the complete SQL for a query, including the shared CTEs."""
    return with_shared_ctes(_read_sql_file(name))


def with_shared_ctes(select_sql: str) -> str:
    """Wrap a ``SELECT`` so that it can reference the shared CTEs, such as ``arrivals``."""
    return f"{_read_sql_file(_SHARED_CTES_NAME)}SELECT * FROM (\n{select_sql})"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL reference implementation."""
    names = {entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir()}
    return sorted(names - {_SHARED_CTES_NAME})


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
