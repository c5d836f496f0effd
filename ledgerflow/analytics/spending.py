"""Spending analytics: running balances, budgets, top payees, recurring payments and outliers."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import truncate_to_month
from ledgerflow.functions.money import sum_expenses_and_income, total
from ledgerflow.operators.joins import lookup_join
from ledgerflow.reports.cash import expenses
from ledgerflow.reports.categories import (
    DEFAULT_RULES,
    DEFAULT_CATEGORY,
    CategoryRules,
    categorize,
)
from ledgerflow.schemas import MONEY

# Monthly spending limit per category, applied to each account.
Budgets = Mapping[str, Decimal | int]
DEFAULT_BUDGETS: Budgets = {"Groceries": 100, "Shopping": 100, DEFAULT_CATEGORY: 1500}

# Minimum and maximum number of days between payments for each cadence.
CADENCES = {"monthly": (26, 35), "quarterly": (85, 97)}


def compute_running_balances(transactions: DataFrame) -> DataFrame:
    """Compute net change, running balance and rolling 30-day expenses per account and booking date."""
    daily_totals = (
        transactions.dropna(subset=["bank_name", "booking_date", "amount"])
        .groupBy("bank_name", "booking_date")
        .agg(total("amount").alias("day_net"), *sum_expenses_and_income())
    )
    account_window = Window.partitionBy("bank_name").orderBy(
        F.unix_date("booking_date")
    )
    return daily_totals.select(
        "bank_name",
        "booking_date",
        "day_net",
        F.sum("day_net").over(account_window).alias("balance"),
        F.sum("expenses")
        .over(account_window.rangeBetween(-29, 0))
        .alias("expenses_30d"),
    )


def compute_budget_usage(
    transactions: DataFrame,
    budgets: Budgets = DEFAULT_BUDGETS,
    rules: CategoryRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute monthly spending vs. budget per account and category, with the date it was exceeded.

    Refunds are ignored and budgets do not roll over. A category without a budget is never exceeded.
    """
    budget_map = F.map_from_arrays(
        F.lit(list(budgets)).cast("array<string>"),
        F.lit([str(limit) for limit in budgets.values()]),
    )
    group_cols = ["bank_name", "month", "category"]
    daily_spending = (
        categorize(
            expenses(transactions).dropna(subset=["bank_name", "booking_date"]), rules
        )
        .groupBy(
            "bank_name", truncate_to_month("booking_date"), "category", "booking_date"
        )
        .agg(F.sum(F.abs("amount")).alias("spent"))
        .withColumn("budget", budget_map[F.col("category")].cast(MONEY))
    )
    running_total = F.sum("spent").over(
        Window.partitionBy(*group_cols).orderBy("booking_date")
    )
    return (
        daily_spending.withColumn(
            "over_on", F.when(running_total > F.col("budget"), F.col("booking_date"))
        )
        .groupBy(*group_cols, "budget")
        .agg(
            total("spent").alias("spent"),
            (F.col("budget") - total("spent")).alias("remaining"),
            F.min("over_on").alias("exceeded_on"),
        )
    )


def get_top_payees(transactions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each account's ``top_n`` payees by spending, with their share of the account total."""
    payments = expenses(transactions).dropna(subset=["bank_name", "counterpart"])
    total_spent = total(F.abs("amount"))
    payee_totals = payments.groupBy("bank_name", "counterpart").agg(
        F.count("*").alias("payment_count"), total_spent.alias("spent")
    )
    # A ranking-only window lets each task keep just its local top N rows before the shuffle.
    # Account totals are therefore joined afterwards rather than computed in a second window.
    rank_window = Window.partitionBy("bank_name").orderBy(
        F.desc("spent"), "counterpart"
    )
    top_payees = payee_totals.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    account_totals = payments.groupBy("bank_name").agg(
        total_spent.cast("double").alias("whole")
    )
    share = (F.col("spent") / F.col("whole")).alias("share")
    return top_payees.join(account_totals, "bank_name").select(
        "bank_name", "place", "counterpart", "payment_count", "spent", share
    )


def detect_recurring_payments(
    transactions: DataFrame, min_payments: int = 4, min_regular_percent: int = 80
) -> DataFrame:
    """Detect payment series (salaries, rent, subscriptions) that mostly follow one of the ``CADENCES``.

    A series is an account's income from, or expenses to, one counterpart. Same-day transactions
    in a series are summed into one payment. The typical amount is the lower median.
    """
    series_key = ["bank_name", "counterpart", "side"]
    amount = F.col("amount")
    payments = (
        transactions.withColumn(
            "side", F.when(amount < 0, "expense").when(amount > 0, "income")
        )
        .dropna(subset=[*series_key, "booking_date"])
        .groupBy(*series_key, "booking_date")
        .agg(total(amount).alias("amount"))
    )
    previous_date = F.lag("booking_date").over(
        Window.partitionBy(*series_key).orderBy("booking_date")
    )
    gap, gap_count = F.col("gap"), F.count("gap")
    cadence_exprs = [
        F.when(
            F.count_if(gap.between(*gap_range)) * 100
            >= gap_count * min_regular_percent,
            cadence,
        )
        for cadence, gap_range in CADENCES.items()
    ]
    median = F.get(
        F.sort_array(F.collect_list(amount)), F.floor(gap_count / 2).cast("int")
    )
    return (
        payments.withColumn("gap", F.datediff("booking_date", previous_date))
        .groupBy(*series_key)
        .agg(
            F.coalesce(*cadence_exprs).alias("cadence"),
            F.count("*").alias("payment_count"),
            F.min("booking_date").alias("first_date"),
            F.max("booking_date").alias("last_date"),
            median.alias("typical_amount"),
            F.max_by(amount, "booking_date").alias("last_amount"),
        )
        .filter(F.isnotnull("cadence") & (F.col("payment_count") >= min_payments))
    )


def unusual_expenses(
    transactions: DataFrame,
    lookback_days: int = 90,
    factor: int = 10,
    min_history: int = 10,
) -> DataFrame:
    """Return expenses above ``factor`` times the account's mean over the prior ``lookback_days``.

    An expense is only flagged if the account has at least ``min_history`` expenses in that window.
    """
    daily_key = ["bank_name", "booking_date"]
    valid_expenses = expenses(transactions).dropna(subset=daily_key)
    daily_stats = valid_expenses.groupBy(*daily_key).agg(
        F.count("*").alias("count"),
        F.sum("amount").alias("sum"),
        F.min("amount").alias("amount"),
    )
    account_window = Window.partitionBy("bank_name").orderBy(
        F.unix_date("booking_date")
    )
    lookback_window = account_window.rangeBetween(-lookback_days, -1)
    rolling_stats = daily_stats.withColumns(
        {
            "history_count": F.sum("count").over(lookback_window),
            "history_sum": F.sum("sum").over(lookback_window),
        }
    )
    history_count = F.col("history_count")
    history_sum = F.col("history_sum")
    is_outlier = (history_count >= min_history) & (
        F.col("amount") * history_count < history_sum * factor
    )
    # Only the few days whose largest expense is an outlier are joined back to the transactions.
    outlier_days = rolling_stats.filter(is_outlier).select(
        *daily_key, history_count, history_sum
    )
    history_mean = (history_sum.cast("double") / history_count).alias("history_mean")
    outliers = lookup_join(valid_expenses, outlier_days, daily_key).filter(is_outlier)
    return outliers.select(
        "id", *daily_key, "counterpart", "amount", history_count, history_mean
    )
