"""Balance, cash flow and top transaction reports. A negative amount is an expense."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import truncate_to_month
from ledgerflow.functions.money import sum_expenses_and_income, total


def expenses(transactions: DataFrame) -> DataFrame:
    """Return the transactions with a negative amount."""
    return transactions.filter(F.col("amount") < 0)


def bank_balances(transactions: DataFrame) -> DataFrame:
    """Return the transaction count, balance and date range of each account.

    The ledger has no opening balances, so the balance is the net change since the first booking.
    """
    return (
        transactions.groupBy("bank_name")
        .agg(
            F.count("*").alias("transaction_count"),
            total("amount").alias("balance"),
            F.min("booking_date").alias("earliest"),
            F.max("booking_date").alias("latest"),
        )
        .orderBy(F.asc_nulls_last("bank_name"))
    )


def monthly_cashflow(transactions: DataFrame, months: int | None = 12) -> DataFrame:
    """Return expenses, income and net for the latest ``months`` months with data (all if None)."""
    cashflow = (
        transactions.groupBy(truncate_to_month("booking_date"))
        .agg(*sum_expenses_and_income(), total("amount").alias("net"))
        .orderBy(F.desc("month"))
    )
    return cashflow if months is None else cashflow.limit(months)


def monthly_totals(transactions: DataFrame) -> DataFrame:
    """Return the transaction count, expenses and income per account and month."""
    by_month = transactions.groupBy("bank_name", truncate_to_month("booking_date"))
    return by_month.agg(
        F.count("*").alias("transaction_count"), *sum_expenses_and_income()
    )


def monthly_cashflow_by_bank(transactions: DataFrame) -> DataFrame:
    """Return expenses and income per account and month, latest month first."""
    cashflow = monthly_totals(transactions).drop("transaction_count")
    return cashflow.orderBy(F.desc("month"), F.asc_nulls_last("bank_name"))


def recent_transactions(transactions: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest transactions, including future-dated bookings."""
    latest = transactions.orderBy(F.desc("booking_date"), "id").limit(count)
    return latest.select(
        "id", "booking_date", "bank_name", "amount", "counterpart", "description"
    )


def top_expenses(transactions: DataFrame, count: int = 10) -> DataFrame:
    """Return the largest expenses of all time."""
    largest = _get_largest_expenses(transactions, count)
    return largest.select("id", "booking_date", "counterpart", "amount", "description")


def top_expenses_this_month(
    transactions: DataFrame, today: date, count: int = 10
) -> DataFrame:
    """Return the largest expenses booked on or after the first day of the current month."""
    recent = transactions.filter(F.col("booking_date") >= today.replace(day=1))
    largest = _get_largest_expenses(recent, count)
    return largest.select("id", "booking_date", "counterpart", "amount", "bank_name")


def large_credits(
    transactions: DataFrame, above: int = 100, count: int = 5
) -> DataFrame:
    """Return the largest credits whose amount is strictly greater than ``above``."""
    credits = transactions.filter(F.col("amount") > above)
    largest = credits.orderBy(F.desc("amount"), "id").limit(count)
    return largest.select("id", "booking_date", "counterpart", "amount")


def _get_largest_expenses(transactions: DataFrame, count: int) -> DataFrame:
    return expenses(transactions).orderBy("amount", "id").limit(count)
