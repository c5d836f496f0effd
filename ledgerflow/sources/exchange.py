"""Parse saved JSON pages from the crypto exchange into typed trades and wallet balances."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_iso_date
from ledgerflow.functions.documents import parse_json_number, with_parsed_json
from ledgerflow.functions.text import null_if_empty, or_default
from ledgerflow.operators.columns import with_columns_no_pushdown
from ledgerflow.schemas import MONEY, PRICE, QUANTITY
from ledgerflow.sources.outcome import (
    LINEAGE_SCHEMA,
    any_null,
    first_rejection_reason,
    with_lineage_columns,
)

# Sort key that orders page elements by arrival.
PAGE_ORDER = ("fetched_at", "page_id", "pos")
# Used for pages that have no source_id.
DEFAULT_SOURCE_ID = "exchange"

# The exchange's JSON schemas. Numbers are kept as variants until they are known to be present.
PAGE_SCHEMA = "struct<data: array<variant>, meta: struct<next_cursor: string>>"
TRADE_ATTRIBUTES_SCHEMA = """struct<
    time: struct<date_iso8601: string>, type: string, type_string: string,
    cryptocoin_symbol: string, asset_symbol: string,
    amount_cryptocoin: variant, price: variant, amount_fiat: variant, fee: struct<amount: variant>
>"""
WALLET_ATTRIBUTES_SCHEMA = """struct<
    name: string, type: string, cryptocoin_symbol: string, fiat_symbol: string,
    balance: variant, balance_eur: variant, is_default: boolean
>"""


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse the JSON ``body`` into a ``page`` column. ``page.data`` is null for invalid pages."""
    return with_parsed_json(pages, "page", "body", PAGE_SCHEMA)


def check_trades(pages: DataFrame) -> DataFrame:
    """Return one typed row per trade and one rejected row per invalid page.

    The trade date is taken as reported by the exchange, without time zone conversion.
    """
    trades_df = with_columns_no_pushdown(
        _explode_page_elements(pages, "trade", TRADE_ATTRIBUTES_SCHEMA),
        **_trade_columns(),
    )
    has_null_number = any_null("shares", "price_eur", "total_eur", "fee_eur")
    bad_number = has_null_number | _is_non_object("attributes.fee")
    return _with_rejection_reason(
        trades_df, bad_date=F.isnull("trade_date"), bad_number=bad_number
    )


def check_wallets(pages: DataFrame) -> DataFrame:
    """Return one typed row per wallet balance record and one rejected row per invalid page.

    A null balance is rejected rather than defaulted to 0, which would overwrite the stored balance.
    """
    wallets_df = with_columns_no_pushdown(
        _explode_page_elements(pages, "wallet", WALLET_ATTRIBUTES_SCHEMA),
        **_wallet_columns(),
    )
    bad_number = any_null("balance", "balance_eur") | _is_non_object("attributes")
    return _with_rejection_reason(wallets_df, bad_number=bad_number)


@cache
def _trade_columns() -> dict[str, Column]:
    return {
        "trade_date": parse_iso_date(
            F.substring("attributes.time.date_iso8601", 1, len("YYYY-MM-DD"))
        ),
        "type": F.col("attributes.type"),
        "asset_symbol": _asset_symbol(fallback="attributes.asset_symbol"),
        "asset_type": F.col("attributes.type_string"),
        "shares": parse_json_number("attributes.amount_cryptocoin", QUANTITY),
        "price_eur": parse_json_number("attributes.price", PRICE),
        "total_eur": parse_json_number("attributes.amount_fiat", MONEY),
        "fee_eur": parse_json_number("attributes.fee.amount", PRICE),
    }


@cache
def _wallet_columns() -> dict[str, Column]:
    return {
        "wallet_name": F.col("attributes.name"),
        "asset_symbol": _asset_symbol(fallback="attributes.fiat_symbol"),
        "asset_type": F.col("attributes.type"),
        "balance": parse_json_number("attributes.balance", QUANTITY),
        "balance_eur": parse_json_number("attributes.balance_eur", MONEY),
        "is_default": or_default("attributes.is_default", False),
    }


def _explode_page_elements(
    pages: DataFrame, kind: str, attributes_schema: str
) -> DataFrame:
    is_invalid = F.isnull("page.data")
    parsed_df = parse_pages(with_lineage_columns(pages)).filter(
        is_invalid | (F.size("page.data") > 0)
    )
    return parsed_df.select(
        "fetched_at",
        "page_id",
        or_default("source_id", DEFAULT_SOURCE_ID).alias("source_id"),
        *LINEAGE_SCHEMA.names[1:],
        F.when(is_invalid, F.col("body")).alias("unusable_body"),
        F.posexplode_outer("page.data").alias("pos", "element"),
    ).select(
        F.lit(kind).alias("kind"),
        *PAGE_ORDER,
        *LINEAGE_SCHEMA.names,
        F.lit(None).cast("int").alias("entry_pos"),
        F.col("page_id").alias("document_id"),
        F.col("unusable_body").alias("raw_content"),
        F.try_variant_get("element", "$.id", "string").alias("id"),
        F.try_variant_get("element", "$.attributes", attributes_schema).alias(
            "attributes"
        ),
        "element",
    )


def _asset_symbol(fallback: str) -> Column:
    return F.coalesce(null_if_empty("attributes.cryptocoin_symbol"), fallback)


def _is_non_object(path: str) -> Column:
    """Check whether the element has a non-object value, such as a JSON null, at ``path``."""
    return F.isnull(path) & F.isnotnull(
        F.try_variant_get("element", f"$.{path}", "variant")
    )


def _with_rejection_reason(
    elements_df: DataFrame, **rejection_rules: Column
) -> DataFrame:
    """Add ``reason``. Only rejected elements are serialized back to JSON, as ``raw_content``."""
    reason = first_rejection_reason(
        bad_page=F.isnull("pos"), missing_id=F.isnull("id"), **rejection_rules
    )
    checked_df = elements_df.withColumn("reason", F.coalesce("fault", reason))
    raw_content = F.when(
        F.isnotnull("reason"), F.coalesce("raw_content", F.to_json("element"))
    )
    return checked_df.withColumn("raw_content", raw_content).drop(
        "element", "attributes"
    )
