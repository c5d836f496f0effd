"""Definitions of the warehouse's five ingestion channels."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.checked import (
    read_checked_bank_records,
    read_checked_feed_entries,
    read_checked_orders,
)
from ledgerflow.sources.dataset import Tables
from ledgerflow.sources.exchange import PAGE_ORDER, check_trades, check_wallets
from ledgerflow.sources.feed import FEED_LOOKBACK_DAYS, FEED_KIND, FEED_ORDER, in_window
from ledgerflow.sources.layouts import BANK_EXPORTS, BROKER_EXPORTS


@dataclass(frozen=True)
class FeedWindow:
    """Lookback window covering feed entries booked on ``last_day`` or in the preceding ``days``.

    If ``last_day`` is None, the window ends on the date each response was fetched.
    """

    last_day: date | None = None
    days: int = FEED_LOOKBACK_DAYS


@dataclass(frozen=True)
class Channel:
    """A type of raw input, with its validation function and its target and quarantine tables.

    ``order`` lists the columns that define the arrival order of validated rows. The first of them
    is also a column of the raw table.
    """

    kind: str
    raw_table: str
    check: Callable[[Tables, FeedWindow], DataFrame]
    order: tuple[str, ...]
    target: str
    quarantine: str


def _check_recent_feed_entries(raw: Tables, window: FeedWindow) -> DataFrame:
    last_day = F.coalesce(F.lit(window.last_day), F.col("fetched_at").cast("date"))
    checked_df = read_checked_feed_entries(raw, with_failures=True)
    return checked_df.filter(F.isnotnull("reason") | in_window(last_day, window.days))


BANK_CSV = Channel(
    kind=BANK_EXPORTS.kind,
    raw_table="bank_export_records",
    check=lambda raw, _: read_checked_bank_records(raw),
    order=("record_id",),
    target="bank_transactions",
    quarantine="rejected_rows",
)
BANK_FEED = Channel(
    kind=FEED_KIND,
    raw_table="bank_feed_responses",
    check=_check_recent_feed_entries,
    order=FEED_ORDER,
    target="bank_transactions",
    quarantine="rejected_feed_records",
)
BROKER_CSV = Channel(
    kind=BROKER_EXPORTS.kind,
    raw_table="broker_export_records",
    check=lambda raw, _: read_checked_orders(raw),
    order=("record_id",),
    target="securities_orders",
    quarantine="rejected_rows",
)
TRADES = Channel(
    kind="trade",
    raw_table="crypto_trade_pages",
    check=lambda raw, _: check_trades(raw["crypto_trade_pages"]),
    order=PAGE_ORDER,
    target="crypto_trades",
    quarantine="rejected_feed_records",
)
WALLETS = Channel(
    kind="wallet",
    raw_table="crypto_wallet_pages",
    check=lambda raw, _: check_wallets(raw["crypto_wallet_pages"]),
    order=PAGE_ORDER,
    target="crypto_wallets",
    quarantine="rejected_feed_records",
)
CHANNELS = {
    channel.kind: channel
    for channel in (TRADES, WALLETS, BANK_CSV, BANK_FEED, BROKER_CSV)
}
