"""Named views, temp view registration, and ad hoc SQL over tables and views."""

from collections.abc import Callable, Mapping, Sequence
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.reports.securities import portfolio
from ledgerflow.reports.wealth import net_worth
from ledgerflow.sources.dataset import Tables

# Temp views are shared by a session's threads, so hold this lock until a statement resolves them.
_TEMP_VIEW_LOCK = Lock()
# Per session: the registered tables, and the names of the temp views currently created.
_REGISTERED_TABLES: dict[SparkSession, Tables] = {}
_TEMP_VIEW_NAMES: dict[SparkSession, set[str]] = {}


class View(NamedTuple):
    """A report over one table that can be queried by name."""

    table: str
    report: Callable[[DataFrame], DataFrame]

    def over(self, tables: Tables) -> DataFrame:
        """Build the view's DataFrame from the current state of its base table."""
        return self.report(tables[self.table])


VIEWS = {
    "net_worth": View("portfolio_snapshots", net_worth),
    "securities_portfolio": View("securities_orders", portfolio),
}


def register(spark: SparkSession, tables: Tables) -> None:
    """Register tables and their dependent views as temp views, replacing any prior registration."""
    with _TEMP_VIEW_LOCK:
        _REGISTERED_TABLES[spark] = tables
        _register_tables(spark, tables)


def unregister_views(spark: SparkSession) -> None:
    """Drop the registered temp views from a session."""
    with _TEMP_VIEW_LOCK:
        _REGISTERED_TABLES.pop(spark, None)
        _register_tables(spark, {})


def refresh(name: str, is_affected: Callable[[Tables], bool]) -> None:
    """Recreate the temp views for table ``name`` and its dependents in every affected session."""
    with _TEMP_VIEW_LOCK:
        for spark, tables in _REGISTERED_TABLES.items():
            if is_affected(tables):
                _create_temp_views(spark, _with_views({name: tables[name]}))


def run_sql(
    spark: SparkSession,
    tables: Tables,
    statement: str,
    parameters: Mapping[str, object] | Sequence[object] = (),
) -> DataFrame:
    """Run a Spark SQL statement, binding ``parameters`` to its ``:name`` or ``?`` markers.

    The statement can reference ``tables`` and their views, but not those from an earlier call or
    registration. The session's registered temp views are restored afterwards.
    """
    sql_args = dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
    with _TEMP_VIEW_LOCK:
        try:
            _register_tables(spark, tables)
            return spark.sql(statement, sql_args)
        finally:
            _register_tables(spark, _REGISTERED_TABLES.get(spark, {}))


def _with_views(tables: Tables) -> dict[str, DataFrame]:
    dfs = dict(tables)
    views = {name: view.over(dfs) for name, view in VIEWS.items() if view.table in dfs}
    return dfs | views


def _register_tables(spark: SparkSession, tables: Tables) -> None:
    dfs = _with_views(tables)
    for name in _TEMP_VIEW_NAMES.pop(spark, set()) - dfs.keys():
        spark.catalog.dropTempView(name)
    _create_temp_views(spark, dfs)


def _create_temp_views(spark: SparkSession, dfs: Tables) -> None:
    for name, df in dfs.items():
        df.createOrReplaceTempView(name)
        _TEMP_VIEW_NAMES.setdefault(spark, set()).add(name)
