"""Warehouse-wide summaries and control totals for the end of a sync."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import timestamp_ntz_literal
from ledgerflow.functions.money import sum_or_zero
from ledgerflow.operators.columns import union_all
from ledgerflow.reports.cash import bank_balances
from ledgerflow.reports.securities import broker_summary
from ledgerflow.schemas import QUANTITY_TOTAL
from ledgerflow.sources.dataset import Tables, get_table_or_empty

_MONEY_COLUMNS = {
    "bank_transactions": "amount",
    "securities_orders": "value",
    "crypto_trades": "total_eur",
    "crypto_wallets": "balance_eur",
}
_CONTROL_TOTAL_COLUMNS = _MONEY_COLUMNS | {
    "portfolio_snapshots": "value_eur",
    "net_worth": "total_value_eur",
    "securities_portfolio": "total_quantity",
}
_QUARANTINE_TABLES = ("rejected_rows", "rejected_feed_records")


def warehouse_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return one row per bank or brokerage account, plus one each for crypto wallets and trades.

    Missing tables are treated as empty.
    """
    banks = bank_balances(get_table_or_empty(spark, tables, "bank_transactions"))
    brokers = broker_summary(get_table_or_empty(spark, tables, "securities_orders"))
    crypto = union_all(
        get_table_or_empty(spark, tables, f"crypto_{name}").select(
            F.lit(name).alias("name"), F.count("*").alias("row_count")
        )
        for name in ("wallets", "trades")
    )
    sections = {
        "bank": banks.withColumnsRenamed(
            {"bank_name": "name", "transaction_count": "row_count"}
        ),
        "broker": brokers.withColumnsRenamed(
            {"broker_name": "name", "order_count": "row_count"}
        ),
        "crypto": crypto,
    }
    summary = union_all(
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    return summary.select(
        "section", "name", "row_count", "earliest", "latest", "balance"
    )


def compute_control_totals(tables: Tables, run_time: datetime) -> DataFrame:
    """Compute per-table control totals to verify a sync, for example after a restart.

    A table has no duplicates if ``row_count`` equals ``id_count``. ``synced_count`` counts the
    rows written by the run, and ``total`` sums the table's main amount column.
    """
    return union_all(
        tables[name].select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("id_count"),
            F.count_if(F.col("synced_at") == timestamp_ntz_literal(run_time)).alias(
                "synced_count"
            ),
            sum_or_zero(column).alias("total"),
        )
        for name, column in _MONEY_COLUMNS.items()
    )


def summarize_by_sync_day(tables: Tables) -> DataFrame:
    """Return row counts and totals per loaded table and sync date, plus quarantine row counts."""

    def select_with_sync_date(name: str, label: str, amount: Column) -> DataFrame:
        sync_date = F.col("synced_at").cast("date").alias("synced_on")
        return tables[name].select(
            F.lit(label).alias("table_name"), sync_date, amount.alias("money")
        )

    dfs = [
        select_with_sync_date(name, name, F.col(column))
        for name, column in _MONEY_COLUMNS.items()
    ]
    dfs += [
        select_with_sync_date(name, "quarantine", F.lit(None))
        for name in _QUARANTINE_TABLES
        if name in tables
    ]
    total_amount = F.when(F.col("table_name") != "quarantine", sum_or_zero("money"))
    by_sync_date = union_all(dfs).groupBy("table_name", "synced_on")
    return by_sync_date.agg(
        F.count("*").alias("row_count"), total_amount.alias("total")
    )


def summarize_registered_tables(spark: SparkSession) -> DataFrame:
    """Return the row count and control total of each core table and view in the session catalog."""
    statements = (
        f"SELECT '{name}' object_name, count(*) row_count, "
        f"CAST(zeroifnull(sum({column})) AS {QUANTITY_TOTAL.simpleString()}) total FROM {name}"
        for name, column in _CONTROL_TOTAL_COLUMNS.items()
    )
    return spark.sql(" UNION ALL ".join(statements))
