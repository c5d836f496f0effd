"""Content-hash IDs used to deduplicate payments and orders across loads.

These IDs are persisted, so any change to how they are computed would load every affected row
again as a duplicate.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import or_default

# Length of the description prefix that is hashed. The stored description is not truncated.
_ID_DESCRIPTION_LENGTH = 50


def format_number_for_id(number: Column) -> Column:
    """Format a decimal without trailing zeros but with at least one decimal place: 2500.0, -7.25."""
    return F.regexp_replace(number.try_cast("string"), r"(\.\d+?)0*\z", "$1")


def export_payment_id(
    source_id: Column,
    payment_date: Column,
    amount: Column,
    payee: Column,
    description: Column,
) -> Column:
    """Compute the ID of a payment in a bank's CSV export."""
    prefix = F.substring(description, 1, _ID_DESCRIPTION_LENGTH)
    return _hash_parts(
        source_id,
        payment_date.cast("string"),
        format_number_for_id(amount),
        payee,
        prefix,
    )


def feed_payment_id(
    iban: Column, payment_date: Column, amount: Column, description: Column
) -> Column:
    """Compute the ID of a payment in a bank feed. It differs from the same payment's export ID."""
    prefix = F.substring(description, 1, _ID_DESCRIPTION_LENGTH)
    return _hash_parts(
        iban, payment_date.cast("string"), format_number_for_id(amount), prefix
    )


def order_id(
    source_id: Column,
    isin: Column,
    created: Column,
    quantity: Column,
    direction: Column,
) -> Column:
    """Compute the ID of an order. It stays the same when the order is executed or cancelled."""
    created_str = or_default(created.cast("string"), "None")
    return _hash_parts(
        source_id, isin, created_str, format_number_for_id(quantity), direction
    )


def _hash_parts(*parts: Column) -> Column:
    return F.md5(F.concat_ws("_", *parts))
