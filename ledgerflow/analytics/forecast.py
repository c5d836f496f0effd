"""Forecast next month's spending per account as a budgeting baseline."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import sum_or_zero
from ledgerflow.reports.cash import expenses

# Candidate lookback windows in months, and the number of past months used to validate them.
LOOKBACK_MONTHS = (3, 6, 12)
VALIDATION_MONTHS = 6


def forecast_spending(transactions: DataFrame, month: date) -> DataFrame:
    """Compute a ``forecast`` of each account's spending in ``month`` from earlier bookings only.

    The forecast is the median of the account's recent months with spending, which is robust to
    one-off large purchases. Each window in ``LOOKBACK_MONTHS`` is evaluated on the preceding
    ``VALIDATION_MONTHS``, and the one with the lowest absolute error over all accounts is used.
    """
    month_lags = range(VALIDATION_MONTHS + max(LOOKBACK_MONTHS) + 1)
    spending_history = (
        expenses(transactions)
        .filter(_is_booked_within(month, -month_lags[-1], -1))
        .select("bank_name", _months_before(month), "amount")
        .groupBy("bank_name")
        .pivot("age", list(month_lags))
        .agg(F.sum(F.abs("amount")).cast("double"))
        .select("bank_name", F.array(*map(str, month_lags)).alias("spent_by_age"))
    )
    # Each validation row predicts ``target`` months before ``month``. Target 0 is the forecast.
    target = F.col("target")
    candidates = [
        _array_median(F.slice("spent_by_age", target + 2, lookback))
        for lookback in LOOKBACK_MONTHS
    ]
    predictions = (
        spending_history.withColumn(
            "target", F.explode(F.sequence(F.lit(0), F.lit(VALIDATION_MONTHS)))
        )
        .withColumn("guesses", F.array(*candidates))
        .withColumn("outcome", F.get("spent_by_age", target))
    )
    # Sum errors as decimals so that the selected window does not depend on row order.
    error = F.abs(F.col("guess") - F.col("outcome")).cast("decimal(28,3)")
    best_lookback_index = (
        predictions.select(
            "outcome", F.posexplode_outer("guesses").alias("choice", "guess")
        )
        .groupBy("choice")
        .agg(F.sum(error).alias("error"))
        .agg(F.min_by("choice", F.struct("error", "choice")))
    )
    forecast = F.get("guesses", best_lookback_index.scalar()).alias("forecast")
    return predictions.filter(target == 0).select("bank_name", forecast)


def backtest(
    transactions: DataFrame, month: date, min_active_months: int = 6
) -> DataFrame:
    """Compare the forecast for a past ``month`` with the ``actual`` and ``previous`` spending.

    An account is included if it has spending in each of the preceding ``min_active_months`` and
    a booking in the following month, which shows that ``month`` itself was fully loaded.
    """
    age, spent = F.col("age"), F.col("spent")
    accounts = (
        transactions.filter(_is_booked_within(month, -min_active_months, 1))
        .groupBy("bank_name", _months_before(month))
        .agg(F.sum(F.abs(F.least("amount", F.lit(0)))).alias("spent"))
        .groupBy("bank_name")
        .agg(
            F.count_if((age > 0) & (spent > 0)).alias("spending_months"),
            F.bool_or(age < 0).alias("goes_on"),
            sum_or_zero(F.when(age == 1, spent)).alias("previous"),
            sum_or_zero(F.when(age == 0, spent)).alias("actual"),
        )
    )
    eligible_accounts = accounts.filter(
        F.col("goes_on") & (F.col("spending_months") == min_active_months)
    )
    comparison = eligible_accounts.join(
        forecast_spending(transactions, month), "bank_name"
    )
    return comparison.select("bank_name", "previous", "actual", "forecast")


def _array_median(values: Column) -> Column:
    """Return the median of an array's non-null values, or 0 if there are none."""
    sorted_values = F.sort_array(F.array_compact(values))
    midpoint = (F.size(sorted_values) - 1) / 2
    lower, upper = (
        F.get(sorted_values, round_fn(midpoint).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return F.coalesce((lower + upper) / 2, F.lit(0.0))


def _is_booked_within(month: date, min_offset: int, max_offset: int) -> Column:
    """Check that a booking has an account and is within the inclusive offsets from ``month``."""
    month_start = F.lit(month.replace(day=1))
    booking_date = F.col("booking_date")
    in_range = (booking_date >= F.add_months(month_start, min_offset)) & (
        booking_date < F.add_months(month_start, max_offset + 1)
    )
    return F.isnotnull("bank_name") & in_range


def _months_before(month: date) -> Column:
    """Return the number of calendar months from the booking date to ``month``."""
    months = F.months_between(
        F.lit(month.replace(day=1)), F.trunc("booking_date", "month")
    )
    return months.cast("int").alias("age")
