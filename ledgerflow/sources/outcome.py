"""Helpers for separating accepted records from rejected ones."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import LONG, TEXT, make_struct

# Reasons for rows that represent an entire failed delivery: an unreadable path, a malformed
# document, and a bank response without accounts, which has nothing to quarantine.
UNREADABLE_FILE = "unreadable_file"
BAD_PAGE = "bad_page"
NO_ACCOUNTS = "no_accounts"
# Lineage columns for rows read from files. ``fault`` holds the reason if the file is unusable.
LINEAGE_SCHEMA = make_struct(
    source_id=TEXT, file_path=TEXT, file_offset=LONG, fault=TEXT
)


def with_lineage_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``LINEAGE_SCHEMA`` columns as nulls, since raw Parquet tables lack them."""
    missing_fields = [field for field in LINEAGE_SCHEMA if field.name not in df.columns]
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in missing_fields
    }
    return df.withColumns(null_columns) if null_columns else df


def first_rejection_reason(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in conditions.items())
    )


def any_null(*columns: Column | str) -> Column:
    """Return whether any of the columns is null, for example after a failed cast."""
    return reduce(or_, map(F.isnull, columns))


def accepted(checked: DataFrame) -> DataFrame:
    """Return the records that passed validation and can be loaded."""
    return checked.filter(F.isnull("reason"))


def rejected(checked: DataFrame) -> DataFrame:
    """Return the records that failed validation and should be quarantined."""
    return checked.filter(is_rejected())


def is_rejected() -> Column:
    """Return whether a checked row should be quarantined."""
    return F.col("reason") != NO_ACCOUNTS


def is_delivery_failure() -> Column:
    """Return whether a checked row represents an entire failed delivery."""
    return F.col("reason").isin(UNREADABLE_FILE, BAD_PAGE, NO_ACCOUNTS)
