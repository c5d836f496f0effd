"""Write holdings snapshots and history. A rerun overwrites only its own date partitions."""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.analytics.holdings import (
    compute_current_holdings,
    compute_month_end_holdings,
)
from ledgerflow.sources.dataset import Tables, get_table_or_empty
from ledgerflow.warehouse import Warehouse


def take_snapshot(warehouse: Warehouse, stored: Tables, day: date) -> DataFrame:
    """Write current holdings to the ``day`` partition and return all of ``portfolio_snapshots``."""
    table_names = ("bank_transactions", "securities_orders", "crypto_wallets")
    holdings = compute_current_holdings(
        *(get_table_or_empty(warehouse.spark, stored, name) for name in table_names)
    )
    table = warehouse.table("portfolio_snapshots")
    table.replace_partitions(holdings.withColumn("snapshot_date", F.lit(day)), [day])
    return table.read()


def backfill(
    warehouse: Warehouse, stored: Tables, start_date: date, end_date: date
) -> DataFrame:
    """Rebuild the month-end partitions for a date range and return all of ``holdings_history``."""
    table_names = ("bank_transactions", "securities_orders", "crypto_trades")
    source_dfs = (
        get_table_or_empty(warehouse.spark, stored, name) for name in table_names
    )
    table = warehouse.table("holdings_history")
    table.replace_partitions(
        compute_month_end_holdings(*source_dfs, start_date, end_date),
        _get_month_ends(start_date, end_date),
    )
    return table.read()


def _get_month_ends(start_date: date, end_date: date) -> list[date]:
    return [
        date(year, month, monthrange(year, month)[1])
        for year in range(start_date.year, end_date.year + 1)
        for month in range(1, 13)
        if (start_date.year, start_date.month)
        <= (year, month)
        <= (end_date.year, end_date.month)
    ]
