"""Decimal parsing with no floating-point conversion. Ties are rounded away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerflow.functions.text import matching, strip

# Intermediate type of a parsed number, before it is cast to its target column type.
RAW_DECIMAL_TYPE = DecimalType(28, 10)

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
# Effectively zero values such as 0e99 and 1e-999999999, which a cast rejects or spends minutes on.
_EXTREME_ZERO_PATTERN = r"\A[+-]?(?:[0.]++[eE].*|[\d.]++[eE]-0*+\d{5,})"


def parse_number(text: Column | str, decimal_type: DecimalType) -> Column:
    """Parse a number that uses a dot as its decimal separator, such as ``-7.25`` or ``2e3``.

    Surrounding spaces are ignored. Invalid input and values overflowing ``decimal_type`` yield null.
    """
    return _try_parse_decimal(F.trim(text), decimal_type)


def parse_export_number(cell: Column | str) -> Column:
    """Parse a number in German bank format, such as ``-1.234,56 €``, returning null if invalid.

    If a comma is present, it is the decimal separator and dots are thousands separators. Otherwise
    a dot is the decimal separator, so ``1.000`` parses as 1.
    """
    cleaned = strip(F.replace(F.replace(cell, F.lit("€")), F.lit("EUR")))
    thousands_sep = F.when(F.contains(cell, F.lit(",")), ".").otherwise("")
    return _try_parse_decimal(
        F.replace(F.replace(cleaned, thousands_sep), F.lit(","), F.lit(".")),
        RAW_DECIMAL_TYPE,
    )


def _try_parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    return F.regexp_replace(
        matching(text, _NUMBER_PATTERN), _EXTREME_ZERO_PATTERN, "0"
    ).try_cast(decimal_type)
