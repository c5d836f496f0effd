"""Named read-only queries over the raw input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.clock import Now, present
from ledgerflow.functions.dates import since
from ledgerflow.operators.columns import union_all
from ledgerflow.schemas import source_columns
from ledgerflow.sources import audit, feed
from ledgerflow.sources.checked import (
    read_checked_bank_records,
    read_checked_feed_entries,
    read_checked_orders,
)
from ledgerflow.sources.dataset import AsOfTables, DataSource, Tables, open_tables
from ledgerflow.sources.exchange import check_trades, check_wallets
from ledgerflow.sources.exports import cell_columns, scan_exports
from ledgerflow.sources.layouts import BANK_EXPORTS, BROKER_EXPORTS
from ledgerflow.sources.manual import manual_trades
from ledgerflow.sources.outcome import accepted
from ledgerflow.sources.paging import classify_polls
from ledgerflow.sources.registry import classify_files, compute_freshness

_TRANSACTION_COLUMNS = source_columns(schemas.BANK_TRANSACTIONS)
_ORDER_COLUMNS = source_columns(schemas.SECURITIES_ORDERS)
_FEED_POSITION_COLUMNS = ("response_id", "account_pos", "entry_pos")
_PREVIEW_DAYS = 30


def csv_directory_scan(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report which export files a load reads or skips, and which sources have no files."""
    tables = open_tables(spark, data)
    return classify_files(
        tables["source_registry"],
        bank_csv=tables["bank_export_records"],
        broker_csv=tables["broker_export_records"],
    )


def source_freshness(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Report each enabled source's last delivery and whether it is stale (over a week old)."""
    now = present(now)
    tables = AsOfTables(open_tables(spark, data), now)
    arrival_columns = {
        BANK_EXPORTS.kind: ("bank_export_records", "received_at"),
        BROKER_EXPORTS.kind: ("broker_export_records", "received_at"),
        feed.FEED_KIND: ("bank_feed_responses", "fetched_at"),
    }
    deliveries = union_all(
        tables[table_name].select(
            F.lit(kind).alias("kind"),
            "source_id",
            F.col(time_column).alias("arrived_at"),
        )
        for kind, (table_name, time_column) in arrival_columns.items()
    )
    return compute_freshness(tables["source_registry"], deliveries, now.date())


def export_header_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the export files whose header is missing columns that their layout expects."""
    tables = open_tables(spark, data)
    formats = {
        "bank_export_records": BANK_EXPORTS,
        "broker_export_records": BROKER_EXPORTS,
    }
    return union_all(
        audit.find_incomplete_headers(
            tables[table_name], tables["source_registry"], export_format
        )
        for table_name, export_format in formats.items()
    )


def bank_csv_scan(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the raw cells of every bank record, mapped to fields by the file header."""
    scanned = _scan_bank_cells(open_tables(spark, data))
    return scanned.select(
        "record_id", "source_id", *cell_columns(BANK_EXPORTS), "is_short"
    )


def broker_csv_scan(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the raw cells of every broker record, mapped to fields by the file header."""
    scanned = _scan_broker_cells(open_tables(spark, data))
    return scanned.select(
        "record_id", "source_id", *cell_columns(BROKER_EXPORTS), "is_short"
    )


def parse_export_dates(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report how each date string in the exports is parsed."""
    tables = open_tables(spark, data)
    return audit.audit_date_parsing(
        _scan_bank_cells(tables), _scan_broker_cells(tables)
    )


def parse_export_numbers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report how each amount, quantity and price string in the exports is parsed."""
    tables = open_tables(spark, data)
    return audit.audit_number_parsing(
        _scan_bank_cells(tables), _scan_broker_cells(tables)
    )


def normalize_bank(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the typed transactions from all bank exports, including duplicates."""
    valid_df = accepted(read_checked_bank_records(open_tables(spark, data)))
    return valid_df.select(
        "record_id", "source_id", *_TRANSACTION_COLUMNS, "account_iban"
    )


def normalize_orders(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the typed orders from all broker exports, including duplicates."""
    valid_df = accepted(read_checked_orders(open_tables(spark, data)))
    return valid_df.select("record_id", "source_id", *_ORDER_COLUMNS)


def bank_lookback(
    spark: SparkSession, data: DataSource, now: Now = None, days: int | None = 90
) -> DataFrame:
    """Return recent and future-dated export transactions, or all of them if ``days`` is None."""
    recent_df = normalize_bank(spark, data).filter(
        since("booking_date", present(now).date(), days)
    )
    return recent_df.select("record_id", *_TRANSACTION_COLUMNS)


def orders_lookback(
    spark: SparkSession, data: DataSource, now: Now = None, days: int | None = 90
) -> DataFrame:
    """Return recently executed export orders, or all (even undated ones) if ``days`` is None."""
    recent_df = normalize_orders(spark, data).filter(
        since("execution_date", present(now).date(), days)
    )
    return recent_df.select("record_id", *_ORDER_COLUMNS)


def manual_trades_csv(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the typed rows from the manual trade files."""
    return manual_trades(open_tables(spark, data)["manual_trade_records"])


def normalize_bank_feed(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the typed transactions from all bank feeds, including duplicates."""
    valid_df = accepted(read_checked_feed_entries(open_tables(spark, data)))
    return valid_df.select(
        *_FEED_POSITION_COLUMNS, "fetched_at", *_TRANSACTION_COLUMNS, "account_iban"
    )


def bank_feed_window(
    spark: SparkSession, data: DataSource, now: Now = None, days: int = _PREVIEW_DAYS
) -> DataFrame:
    """Return the feed transactions booked today or in the preceding ``days``."""
    is_recent = feed.in_window(F.lit(present(now).date()), days)
    return normalize_bank_feed(spark, data).filter(is_recent).drop("fetched_at")


def bank_feed_accounts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the accounts reported by each bank."""
    tables = open_tables(spark, data)
    return feed.accounts(tables["bank_feed_responses"], tables["source_registry"])


def bank_feed_balances(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the latest balance reported by each bank for each account."""
    tables = open_tables(spark, data)
    return feed.balances(tables["bank_feed_responses"], tables["source_registry"])


def bank_balance_maps(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each enabled bank's latest balances as a single IBAN-to-balance map."""
    registry = open_tables(spark, data)["source_registry"]
    return feed.build_balance_maps(bank_feed_balances(spark, data), registry)


def normalize_crypto_trades(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the typed trades from all exchange pages, including duplicates."""
    valid_df = accepted(check_trades(open_tables(spark, data)["crypto_trade_pages"]))
    return valid_df.select(
        "page_id", "pos", "fetched_at", *source_columns(schemas.CRYPTO_TRADES)
    )


def normalize_wallets(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the typed wallet snapshots from all exchange pages, including duplicates."""
    valid_df = accepted(check_wallets(open_tables(spark, data)["crypto_wallet_pages"]))
    return valid_df.select(
        "page_id", "pos", "fetched_at", *source_columns(schemas.CRYPTO_WALLETS)
    )


def trade_page_chains(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report which exchange polls are incomplete and the cursor to resume each from."""
    return classify_polls(open_tables(spark, data)["crypto_trade_pages"])


def source_row_counts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the accepted and rejected rows for each export file and each feed."""
    tables = open_tables(spark, data)
    exports = [read_checked_bank_records(tables), read_checked_orders(tables)]
    return audit.count_rows_by_outcome(
        tables["source_registry"], exports, read_checked_feed_entries(tables)
    )


def id_collision_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the content ids that may be shared by more than one payment or order."""
    tables = open_tables(spark, data)
    return audit.find_id_collisions(
        accepted(read_checked_bank_records(tables)),
        accepted(read_checked_orders(tables)),
    )


def preview_transactions(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Preview the five latest transactions in the exports and the five latest in the feeds."""
    tables = open_tables(spark, data)
    is_recent = feed.in_window(F.lit(present(now).date()), _PREVIEW_DAYS)
    recent_df = accepted(read_checked_feed_entries(tables)).filter(is_recent)
    return audit.preview_transactions(
        accepted(read_checked_bank_records(tables)), recent_df
    )


def preview_orders(spark: SparkSession, data: DataSource) -> DataFrame:
    """Preview the five most recently executed orders in the exports."""
    return audit.preview_orders(normalize_orders(spark, data))


def _scan_bank_cells(tables: Tables) -> DataFrame:
    return scan_exports(
        tables["bank_export_records"], tables["source_registry"], BANK_EXPORTS
    )


def _scan_broker_cells(tables: Tables) -> DataFrame:
    return scan_exports(
        tables["broker_export_records"], tables["source_registry"], BROKER_EXPORTS
    )
