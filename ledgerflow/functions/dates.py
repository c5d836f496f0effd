"""Date parsing and calendar arithmetic, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import matching, strip

_DAY_FIRST_PATTERN = r"\A(\d\d?)([./])(\d\d?)\2(\d{4})\z"
_YEAR_FIRST_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null for anything else."""
    return matching(text, _ISO_DATE_PATTERN).try_cast("date")


def parse_export_date(cell: Column | str, short_years: bool = False) -> Column:
    """Parse ``31.1.2025``, ``31/1/2025`` or ``2025-1-31``, returning null for anything else.

    With ``short_years``, also accept ``31.1.25``, mapping two-digit years to 1969 through 2068.
    """
    text = strip(cell)
    if short_years:
        text = F.regexp_replace(
            text, r"\A(?<head>\d\d?\.\d\d?\.)(?=(69|[7-9]\d)\z)", "${head}19"
        )
        text = F.regexp_replace(
            text, r"\A(?<head>\d\d?\.\d\d?\.)(?=\d\d\z)", "${head}20"
        )
    return matching(
        F.regexp_replace(text, _DAY_FIRST_PATTERN, "$4-$3-$1"), _YEAR_FIRST_PATTERN
    ).try_cast("date")


def truncate_to_month(date_col: Column | str) -> Column:
    """Return the first day of the month as a column named ``month``."""
    return F.trunc(date_col, "month").alias("month")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a wall-clock time to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def since(date_col: str, today: date, lookback_days: int | None) -> Column:
    """Build the predicate ``date_col >= today - lookback_days``. 0 or None matches every row."""
    return (
        F.col(date_col) >= F.date_sub(F.lit(today), lookback_days)
        if lookback_days
        else F.lit(True)
    )
