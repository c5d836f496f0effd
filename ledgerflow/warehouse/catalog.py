"""Catalog of the warehouse's tables, views and storage locations."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.filesystem import FileSystem
from ledgerflow.operators.columns import union_all
from ledgerflow.reports.views import VIEWS, refresh, register
from ledgerflow.session import run_in_parallel, work_folder
from ledgerflow.sources.dataset import LazyTables, Tables
from ledgerflow.warehouse.table import Table, TableSpec

CORE_TABLES = {
    "bank_transactions": TableSpec(
        schemas.BANK_TRANSACTIONS,
        sort_by="booking_date",
        bucket_by_id=True,
        id_date="booking_date",
    ),
    "securities_orders": TableSpec(
        schemas.SECURITIES_ORDERS,
        sort_by="execution_date",
        bucket_by_id=True,
        id_date="created_date",
    ),
    "crypto_trades": TableSpec(
        schemas.CRYPTO_TRADES, sort_by="trade_date", bucket_by_id=True
    ),
    "crypto_wallets": TableSpec(schemas.CRYPTO_WALLETS),
    "portfolio_snapshots": TableSpec(schemas.HOLDINGS, partition_by="snapshot_date"),
}
# Tables created on the first run of the job that populates them.
JOB_TABLES = {
    "rejected_rows": TableSpec(schemas.REJECTED_ROWS),
    "rejected_feed_records": TableSpec(schemas.REJECTED_FEED_RECORDS),
    "recovered_rows": TableSpec(schemas.RECOVERED_ROWS),
    "sync_runs": TableSpec(schemas.SYNC_RUNS),
    "sync_sources": TableSpec(schemas.SYNC_SOURCES),
    "sync_failures": TableSpec(schemas.SYNC_FAILURES),
    "current_orders": TableSpec(schemas.CURRENT_ORDERS),
    "holdings_history": TableSpec(schemas.HOLDINGS, partition_by="snapshot_date"),
    "monthly_totals": TableSpec(schemas.MONTHLY_TOTALS, partition_by="month"),
}
TABLES = CORE_TABLES | JOB_TABLES


class Warehouse(LazyTables):
    """A mapping from the names of existing tables and views under ``location`` to DataFrames.

    Views are rebuilt from their base table on each access, so they reflect the latest load.
    """

    possible_names = (*TABLES, *VIEWS)

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        if name in VIEWS:
            return VIEWS[name].over(self)
        return self.table(name).read()

    def table(self, name: str) -> Table:
        """Return a writable handle to the named table, which need not exist yet."""
        location = f"{self.location}/{name}"
        return Table(
            self.spark, location, TABLES[name], partial(refresh, name, self._is_same)
        )

    def register(self) -> None:
        """Register the tables and views with Spark SQL, replacing any previous registrations.

        They are then refreshed after every write that this application makes to the warehouse.
        """
        register(self.spark, self)

    def set_up(self) -> None:
        """Create any missing core tables, which also makes their views available. Idempotent."""
        for name in CORE_TABLES:
            self.table(name).create()

    def take_over(self, tables: Tables, names: Iterable[str]) -> None:
        """Copy the named ``tables`` unchanged into the warehouse. The targets must be empty."""
        targets = {name: self.table(name) for name in names}
        if nonempty := [name for name, table in targets.items() if table.writes()]:
            raise ValueError(
                f"Only empty tables can take rows over, unlike {', '.join(nonempty)}."
            )
        jobs = [
            partial(table.copy_from, tables[name]) for name, table in targets.items()
        ]
        run_in_parallel(self.spark, jobs)

    def inventory(self) -> DataFrame:
        """Return one row per existing table or view, with its column names and row count."""
        if not (objects := dict(self)):
            raise ValueError(
                f"There is no warehouse at {self.location}; set one up first."
            )
        return union_all(
            df.select(
                F.lit(name).alias("object_name"),
                F.lit("view" if name in VIEWS else "table").alias("object_kind"),
                F.lit(",".join(sorted(df.columns))).alias("column_names"),
                F.count("*").alias("row_count"),
            )
            for name, df in objects.items()
        )

    def _is_same(self, other: Tables) -> bool:
        return (
            isinstance(other, Warehouse)
            and other.spark.sparkContext is self.spark.sparkContext
            and other._absolute() == self._absolute()
        )

    def _absolute(self) -> str:
        return FileSystem(self.spark, self.location).absolute(self.location)

    def _exists(self, name: str) -> bool:
        return self.table(VIEWS[name].table if name in VIEWS else name).exists()


def create_warehouse(
    spark: SparkSession, tables: Tables, names: Iterable[str] = ()
) -> Warehouse:
    """Create a warehouse in the shared work directory and copy in any named tables that exist."""
    warehouse = Warehouse(spark, work_folder(spark, "warehouse"))
    warehouse.take_over(tables, [name for name in names if name in tables])
    return warehouse
