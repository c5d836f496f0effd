"""Parse bank CSV exports into typed transactions."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_export_date
from ledgerflow.functions.ids import export_payment_id
from ledgerflow.functions.numbers import parse_export_number
from ledgerflow.functions.text import or_default, strip
from ledgerflow.operators.columns import with_columns_no_pushdown
from ledgerflow.schemas import MONEY
from ledgerflow.sources.exports import record_rejection_rules, scan_exports
from ledgerflow.sources.layouts import BANK_EXPORTS, ExportFormat
from ledgerflow.sources.outcome import first_rejection_reason

# Literals in stored transactions: placeholders for a missing payee name and a missing IBAN column,
# and the prefix for the location of a card payment.
UNKNOWN_PAYEE = "Unbekannt"
MISSING_IBAN = "N/A"
CARD_MARKER = "| Karte: "


def check_bank_records(
    records: DataFrame, registry: DataFrame, exports: ExportFormat = BANK_EXPORTS
) -> DataFrame:
    """Parse and validate the records of all enabled banks and assign content-based ids.

    A valid date and amount are required; all other fields have defaults. The location of a card
    payment is appended to its description.
    """
    parsed_df = with_columns_no_pushdown(
        scan_exports(records, registry, exports), **_parsed_columns()
    )
    return (
        parsed_df.withColumns(_text_columns())
        .withColumns(_transaction_columns())
        .drop("written_amount", "payee")
    )


@cache
def _parsed_columns() -> dict[str, Column]:
    return {
        "booking_date": parse_export_date("date_cell"),
        "written_amount": parse_export_number("amount_cell"),
    }


@cache
def _text_columns() -> dict[str, Column]:
    description = or_default(strip("description_cell"), "")
    card_location = strip("card_cell")
    description_with_card = F.ltrim(
        F.concat(description, F.lit(f" {CARD_MARKER}"), card_location)
    )
    return {
        # For the id, a blank payee stays blank, while a missing column uses the placeholder.
        "payee": or_default(strip("counterpart_cell"), UNKNOWN_PAYEE),
        "description": F.when(card_location != "", description_with_card).otherwise(
            description
        ),
    }


@cache
def _transaction_columns() -> dict[str, Column]:
    booking_date = F.col("booking_date")
    parsed_amount = F.col("written_amount")
    payee = F.col("payee")
    amount = parsed_amount.try_cast(MONEY)
    id_columns = (booking_date, parsed_amount, payee, F.col("description"))
    return {
        "id": export_payment_id(F.col("source_id"), *id_columns),
        "amount": amount,
        "currency": F.lit("EUR"),
        "counterpart": F.when(payee != "", payee).otherwise(UNKNOWN_PAYEE),
        "bank_name": F.col("source_name"),
        "account_iban": F.when(F.isnull("iban_at"), MISSING_IBAN).otherwise(
            F.col("iban_cell")
        ),
        "reason": first_rejection_reason(
            **record_rejection_rules(),
            bad_date=F.isnull(booking_date),
            bad_amount=F.isnull(parsed_amount),
            overflow=F.isnull(amount),
        ),
    }
