"""Look up queries by name, along with the reference SQL that exists for most of them."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from jobflow.queries import (
    feeds,
    jobs,
    maintenance,
    packages,
    predictions,
    reports,
    requests,
    scheduling,
    service_log,
    streams,
    watchdogs,
)

TOPICS = (
    jobs,
    requests,
    scheduling,
    watchdogs,
    feeds,
    streams,
    packages,
    service_log,
    maintenance,
    reports,
    predictions,
)

_SQL_DIR = files("jobflow.queries") / "sql"
_USES_PREFIX = "-- uses:"


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB SQL that computes the query's result from the input tables, or None if there is none.

    The SQL favors readability over scalability; the tests validate the queries against it. A
    ``-- uses: a, b`` line includes the named statements from ``sql/shared`` as CTEs.
    """
    sql_file = _SQL_DIR / f"{name}.sql"
    if not sql_file.is_file():
        return None
    statement = sql_file.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})"
        for table, sql in _resolve_sql_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_sql_dependencies(statement: str) -> dict[str, str]:
    dependencies = {}
    for line in statement.splitlines():
        if line.startswith(_USES_PREFIX):
            for table in line.removeprefix(_USES_PREFIX).replace(",", " ").split():
                sql = (_SQL_DIR / "shared" / f"{table}.sql").read_text(encoding="utf-8")
                dependencies |= _resolve_sql_dependencies(sql) | {table: sql}
    return dependencies
