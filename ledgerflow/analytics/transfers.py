"""Detect transfers between accounts, which appear in the ledger as both an expense and income."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.reports.cash import monthly_cashflow

# Columns that must be equal on both legs of a transfer.
_TRANSFER_JOIN_KEY = ("amount", "currency", "description")


def internal_transfers(transactions: DataFrame, max_lag_days: int = 3) -> DataFrame:
    """Match debits to credits on another account by absolute amount, currency and description.

    The credit must be booked at most ``max_lag_days`` after the debit. Each leg's candidates are
    ranked by nearest date, then lowest id, and only mutual best matches are kept.
    """
    legs = _select_candidate_legs(transactions)
    debits = legs.filter("is_debit").select(
        *_TRANSFER_JOIN_KEY,
        F.col("id").alias("debit_id"),
        F.col("bank_name").alias("from_bank"),
        "booking_date",
        F.explode(F.sequence(F.lit(0), F.lit(max_lag_days))).alias("lag_days"),
    )
    credits = legs.filter(~F.col("is_debit")).select(
        *_TRANSFER_JOIN_KEY,
        F.col("id").alias("credit_id"),
        F.col("bank_name").alias("to_bank"),
        F.col("booking_date").alias("credited_on"),
    )
    candidates = (
        debits.withColumn("credited_on", F.date_add("booking_date", "lag_days"))
        .join(credits, [*_TRANSFER_JOIN_KEY, "credited_on"])
        .filter(F.col("from_bank") != F.col("to_bank"))
    )
    is_mutual_match = _is_best_match("debit_id", "credit_id") & _is_best_match(
        "credit_id", "debit_id"
    )
    matched_pairs = candidates.withColumn("mutual", is_mutual_match).filter("mutual")
    return matched_pairs.select(
        "debit_id",
        "credit_id",
        "from_bank",
        "to_bank",
        "booking_date",
        "lag_days",
        "amount",
    )


def compute_external_cashflow(transactions: DataFrame) -> DataFrame:
    """Compute monthly expenses, income and net cash flow, excluding :func:`internal_transfers`."""
    leg_ids = internal_transfers(transactions).select(
        F.explode(F.array("debit_id", "credit_id"))
    )
    return monthly_cashflow(
        transactions.join(leg_ids.toDF("id"), "id", "left_anti"), months=None
    )


def _select_candidate_legs(transactions: DataFrame) -> DataFrame:
    """Keep only legs that can be a best match: at most two per join key, direction and date.

    A leg's best match is the lowest id on another account. That is either the lowest id in the
    group or, if that one is on the leg's own account, the lowest id on a different account. This
    limits the join fan-out to two rows per group, however many identical transactions a day has.
    """
    group_cols = [*_TRANSFER_JOIN_KEY, "is_debit", "booking_date"]
    amount = F.col("amount")
    min_id_per_account = (
        transactions.filter((amount != 0) & (F.col("description") != ""))
        .dropna(subset=["currency", "bank_name", "booking_date"])
        .withColumns({"is_debit": amount < 0, "amount": F.abs(amount)})
        .groupBy(*group_cols, "bank_name")
        .agg(F.min("id").alias("id"))
    )
    row_num = F.row_number().over(Window.partitionBy(*group_cols).orderBy("id"))
    return min_id_per_account.withColumn("place", row_num).filter(F.col("place") <= 2)


def _is_best_match(leg_id_col: str, candidate_id_col: str) -> Column:
    return (
        F.row_number().over(
            Window.partitionBy(leg_id_col).orderBy("lag_days", candidate_id_col)
        )
        == 1
    )
