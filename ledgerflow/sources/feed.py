"""Parse saved bank feed responses into accounts, balances and typed transactions."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_iso_date
from ledgerflow.functions.ids import feed_payment_id
from ledgerflow.functions.numbers import RAW_DECIMAL_TYPE, parse_number
from ledgerflow.functions.text import null_if_empty, or_default
from ledgerflow.operators.columns import with_columns_no_pushdown
from ledgerflow.schemas import FEED_ACCOUNT, MONEY
from ledgerflow.sources.outcome import (
    NO_ACCOUNTS,
    LINEAGE_SCHEMA,
    first_rejection_reason,
    with_lineage_columns,
)
from ledgerflow.sources.registry import get_enabled_sources, join_enabled_sources

FEED_KIND = "bank_feed"
# Days of history a bank feed returns, and the placeholder stored for a missing payee.
FEED_LOOKBACK_DAYS = 90
UNKNOWN_FEED_PAYEE = "Unknown"
# Columns that sort feed entries in arrival order.
FEED_ORDER = ("fetched_at", "response_id", "account_pos", "entry_pos")


def check_feed_entries(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Parse and validate the feed entries of all enabled banks and assign each a content id.

    A valid entry requires an account IBAN, a date and an amount. Each entry keeps its own
    currency. Only rejected entries are serialized back to JSON, in ``raw_content``.
    """
    entries = _explode_accounts(responses, registry).select(
        "*", F.posexplode("transactions").alias("entry_pos", "entry")
    )
    parsed = with_columns_no_pushdown(entries.drop("transactions"), **_parsed_columns())
    raw_content = F.when(F.isnotnull("reason"), F.to_json("entry"))
    checked = parsed.withColumns(_transaction_columns()).withColumn(
        "raw_content", raw_content
    )
    return checked.drop("entry", "written_amount", *FEED_ACCOUNT.names)


def find_failed_responses(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the responses from enabled banks that lack an account list, each with a reason."""
    failed = with_lineage_columns(responses).filter(F.isnull("accounts"))
    return join_enabled_sources(failed, registry, FEED_KIND).select(
        "kind",
        *LINEAGE_SCHEMA.names,
        F.col("response_id").alias("document_id"),
        or_default("fault", NO_ACCOUNTS).alias("reason"),
        F.col("file_path").alias("raw_content"),
    )


def in_window(end_date: Column, days: int = FEED_LOOKBACK_DAYS) -> Column:
    """Return whether an entry was booked on ``end_date`` or up to ``days`` before it."""
    return F.col("booking_date").between(F.date_sub(end_date, days), end_date)


def accounts(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the accounts reported by enabled banks, one row per account and account type."""
    return (
        _explode_accounts(responses, registry)
        .dropna(subset=["iban"])
        .withColumnsRenamed({"type": "account_type", "source_name": "bank_name"})
        .select("source_id", "iban", "account_type", "bank_name")
        .distinct()
    )


def balances(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the latest valid balance for each account, even if a later request failed."""
    parsed = with_columns_no_pushdown(
        _explode_accounts(responses, registry), balance=parse_number("balance", MONEY)
    )
    snapshot = F.struct(
        F.col("source_name").alias("bank_name"), "balance", "fetched_at"
    )
    arrival_order = F.struct("fetched_at", "response_id", "account_pos")
    return (
        parsed.dropna(subset=["iban", "balance"])
        .groupBy("source_id", "iban")
        .agg(F.max_by(snapshot, arrival_order).alias("latest"))
        .select("source_id", "iban", "latest.*")
    )


def build_balance_maps(account_balances: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`balances` into one IBAN-to-balance map per enabled bank.

    A bank without balances gets an empty map. If several sources share a name, the one with the
    highest id is used. Each map is a single value that must fit in memory, so use the long-format
    table for banks with many millions of accounts.
    """
    by_name = get_enabled_sources(registry, FEED_KIND).groupBy(
        F.col("source_name").alias("bank_name")
    )
    banks = by_name.agg(F.max("source_id").alias("source_id"))
    entries = F.sort_array(F.collect_list(F.struct("iban", "balance")))
    maps = account_balances.groupBy("source_id").agg(
        F.map_from_entries(entries).alias("found")
    )
    balance_map = F.coalesce(
        "found", F.create_map().cast(maps.schema["found"].dataType)
    )
    return banks.join(maps, "source_id", "left").select(
        "bank_name",
        balance_map.alias("balances"),
        F.size(balance_map).cast("long").alias("account_count"),
    )


@cache
def _parsed_columns() -> dict[str, Column]:
    return {
        "booking_date": parse_iso_date(
            F.coalesce(null_if_empty("entry.date"), "entry.booking_date")
        ),
        "written_amount": parse_number("entry.amount.amount", RAW_DECIMAL_TYPE),
        "amount": parse_number("entry.amount.amount", MONEY),
    }


@cache
def _transaction_columns() -> dict[str, Column]:
    iban = F.col("iban")
    booking_date = F.col("booking_date")
    description = or_default("entry.purpose", "")
    return {
        "id": feed_payment_id(iban, booking_date, F.col("written_amount"), description),
        "currency": F.col("entry.amount.currency"),
        "counterpart": or_default("entry.applicant_name", UNKNOWN_FEED_PAYEE),
        "description": description,
        "bank_name": F.col("source_name"),
        "account_iban": iban,
        "reason": first_rejection_reason(
            missing_id=F.isnull(iban),
            bad_date=F.isnull(booking_date),
            bad_number=F.isnull("amount"),
        ),
        "document_id": F.col("response_id"),
        "pos": F.col("account_pos"),
    }


def _explode_accounts(responses: DataFrame, registry: DataFrame) -> DataFrame:
    metadata_columns = [
        "kind",
        *LINEAGE_SCHEMA.names,
        "source_name",
        "response_id",
        "fetched_at",
    ]
    return (
        join_enabled_sources(with_lineage_columns(responses), registry, FEED_KIND)
        .select(
            *metadata_columns, F.posexplode("accounts").alias("account_pos", "account")
        )
        .select(*metadata_columns, "account_pos", "account.*")
    )
