"""Named queries that replay raw input through the streaming jobs into a new warehouse."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.clock import Now, present
from ledgerflow.plans.channels import (
    BANK_CSV,
    BANK_FEED,
    BROKER_CSV,
    TRADES,
    WALLETS,
    Channel,
)
from ledgerflow.session import work_folder
from ledgerflow.sources.dataset import DataSource, open_tables
from ledgerflow.streaming.loads import RecordStream
from ledgerflow.streaming.replay import replay
from ledgerflow.streaming.totals import refresh_monthly_totals
from ledgerflow.warehouse.catalog import Warehouse, create_warehouse


def stream_append_bank(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Stream the bank exports and return the resulting ledger."""
    return _run_stream(spark, data, BANK_CSV, present(now))["bank_transactions"]


def stream_bank_feed(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Stream the feed responses, each with its own 90-day lookback, and return the ledger."""
    return _run_stream(spark, data, BANK_FEED, present(now))["bank_transactions"]


def stream_append_orders(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Stream the broker exports and return the resulting orders table."""
    return _run_stream(spark, data, BROKER_CSV, present(now))["securities_orders"]


def stream_append_trades(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Stream the exchange's paginated trades and return the resulting trades table."""
    return _run_stream(spark, data, TRADES, present(now))["crypto_trades"]


def stream_wallet_state(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Stream the balances polled from the exchange and return the resulting wallets table."""
    return _run_stream(spark, data, WALLETS, present(now))["crypto_wallets"]


def stream_monthly_cashflow(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Stream the bank exports and return monthly totals per account, refreshed after each batch."""
    warehouse = _run_stream(spark, data, BANK_CSV, present(now), refresh_monthly_totals)
    return warehouse["monthly_totals"]


def _run_stream(
    spark: SparkSession,
    data: DataSource,
    channel: Channel,
    now: datetime,
    after_batch: Callable[[Warehouse], None] | None = None,
) -> Warehouse:
    tables = open_tables(spark, data)
    stream = RecordStream(
        create_warehouse(spark, tables, [channel.target]),
        channel,
        landing=work_folder(spark, "landing"),
        checkpoint=work_folder(spark, "progress"),
        registry=tables["source_registry"] if "source_registry" in tables else None,
        clock=lambda: now,
        after_batch=after_batch,
    )
    replay(stream, tables[channel.raw_table])
    return stream.warehouse
