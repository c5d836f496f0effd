"""Discover named queries and load their reference SQL.

A named query is a public function taking ``(spark, data)`` in a package's ``queries`` module. Its
reference SQL, in the DuckDB dialect, is stored alongside it in ``sql/<name>.sql``. The SQL is
written independently of the Spark code so that tests can compare their results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

_QUERY_PACKAGES = ("sources", "reports", "analytics", "plans", "streaming")
_USES_DIRECTIVE = "-- uses:"


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries, keyed by name."""
    modules = [
        import_module(f"ledgerflow.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and trained models have none."""
    return _read_sql_file(name) is not None


def get_query_sql(name: str) -> str:
    """Return the named query's reference SQL as a single statement over the dataset's tables."""
    sql = _read_sql_file(name)
    if sql is None:
        raise KeyError(f"There is no SQL for {name}.")
    return inline_sql_dependencies(sql)


def inline_sql_dependencies(statement: str) -> str:
    """Prepend the SQL files listed in the statement's ``-- uses:`` directives as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in sql.splitlines():
            for name in (
                line.removeprefix(_USES_DIRECTIVE).split()
                if line.startswith(_USES_DIRECTIVE)
                else ()
            ):
                collect_dependencies(_read_sql_file(name))
                dependencies.setdefault(name, _read_sql_file(name))

    collect_dependencies(statement)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if dependencies else statement


def _read_sql_file(name: str) -> str | None:
    root = resources.files("ledgerflow")
    files = (root / package / "sql" / f"{name}.sql" for package in _QUERY_PACKAGES)
    return next(
        (file.read_text(encoding="utf-8") for file in files if file.is_file()), None
    )
