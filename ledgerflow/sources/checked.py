"""Look up raw tables by name and validate the records of the registered sources."""

from pyspark.sql import DataFrame

from ledgerflow.operators.columns import union_all
from ledgerflow.sources.bank import check_bank_records
from ledgerflow.sources.broker import check_order_records
from ledgerflow.sources.dataset import Tables
from ledgerflow.sources.feed import check_feed_entries, find_failed_responses
from ledgerflow.sources.layouts import BANK_EXPORTS, BROKER_EXPORTS, ExportFormat
from ledgerflow.sources.outcome import rejected


def read_checked_bank_records(
    raw_tables: Tables, exports: ExportFormat = BANK_EXPORTS
) -> DataFrame:
    """Read and validate the bank export records."""
    return check_bank_records(
        raw_tables["bank_export_records"], raw_tables["source_registry"], exports
    )


def read_checked_orders(
    raw_tables: Tables, exports: ExportFormat = BROKER_EXPORTS
) -> DataFrame:
    """Read and validate the broker export records."""
    return check_order_records(
        raw_tables["broker_export_records"], raw_tables["source_registry"], exports
    )


def read_checked_feed_entries(
    raw_tables: Tables, with_failures: bool = False
) -> DataFrame:
    """Read and validate the bank feed entries, adding a row for each file that failed to decode.

    ``with_failures`` also adds a row for every other response that has no accounts.
    """
    responses = raw_tables["bank_feed_responses"]
    registry = raw_tables["source_registry"]
    entries_df = check_feed_entries(responses, registry)
    if not with_failures and "fault" not in responses.columns:
        return entries_df
    failed_df = find_failed_responses(responses, registry)
    return union_all([entries_df, failed_df if with_failures else rejected(failed_df)])
