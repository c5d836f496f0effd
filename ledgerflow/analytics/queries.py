"""Named queries that run the analyses."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.analytics import (
    average_cost,
    entities,
    forecast,
    growth,
    lots,
    merchants,
    performance,
    reconciliation,
    refunds,
    sketches,
    spending,
    transfers,
    wallet_history,
)
from ledgerflow.clock import Now, present
from ledgerflow.plans.channels import BANK_CSV, BANK_FEED
from ledgerflow.plans.loads import simulate_load
from ledgerflow.reports.categories import DEFAULT_RULES, CategoryRules
from ledgerflow.session import materialize
from ledgerflow.sources.checked import (
    read_checked_bank_records,
    read_checked_feed_entries,
)
from ledgerflow.sources.dataset import DataSource, open_tables, get_table_or_empty
from ledgerflow.sources.outcome import accepted
from ledgerflow.sources.queries import (
    bank_feed_balances,
    normalize_bank,
    normalize_wallets,
)


def daily_running_balance(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each account's daily running balance and rolling 30-day expenses."""
    return spending.compute_running_balances(
        open_tables(spark, data)["bank_transactions"]
    )


def budget_tracking(
    spark: SparkSession,
    data: DataSource,
    budgets: spending.Budgets = spending.DEFAULT_BUDGETS,
    rules: CategoryRules = DEFAULT_RULES,
) -> DataFrame:
    """Return monthly spending vs. budget per account and category, with the date it was exceeded."""
    return spending.compute_budget_usage(
        open_tables(spark, data)["bank_transactions"], budgets, rules
    )


def top_payees_per_bank(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each account's top five payees by total spending."""
    return spending.get_top_payees(open_tables(spark, data)["bank_transactions"])


def recurring_payments(spark: SparkSession, data: DataSource) -> DataFrame:
    """Detect recurring payments, such as salaries, rent and subscriptions, by their cadence."""
    return spending.detect_recurring_payments(
        open_tables(spark, data)["bank_transactions"]
    )


def unusual_expenses(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return expenses above ten times the account's mean expense over the preceding 90 days."""
    return spending.unusual_expenses(open_tables(spark, data)["bank_transactions"])


def internal_transfers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Match the debit and credit legs of transfers between accounts."""
    return transfers.internal_transfers(open_tables(spark, data)["bank_transactions"])


def cashflow_without_transfers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return monthly expenses, income and net cash flow, excluding internal transfers."""
    return transfers.compute_external_cashflow(
        open_tables(spark, data)["bank_transactions"]
    )


def forecast_monthly_expenses(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Backtest each account's expense forecast against actuals for the last full month."""
    last_month_end = present(now).date().replace(day=1) - timedelta(days=1)
    return forecast.backtest(
        open_tables(spark, data)["bank_transactions"], last_month_end
    )


def approx_distinct_payees(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate distinct counterparts and active accounts per month, per year and overall."""
    return sketches.estimate_distinct_counts(
        open_tables(spark, data)["bank_transactions"]
    )


def approx_expense_quantiles(
    spark: SparkSession, data: DataSource, rules: CategoryRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of expenses per category and month."""
    return sketches.estimate_expense_quantiles(
        open_tables(spark, data)["bank_transactions"], rules
    )


def frequent_payees(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return payees that receive at least 0.5% of all payments, with approximate counts."""
    return sketches.frequent_payees(open_tables(spark, data)["bank_transactions"])


def merchant_name_grouping(spark: SparkSession, data: DataSource) -> DataFrame:
    """Map each card payee name variant in the ledger and statements to its canonical merchant."""
    return merchants.resolve_merchant_names(_load_payments(spark, data))


def spending_by_merchant(
    spark: SparkSession, data: DataSource, rules: CategoryRules = DEFAULT_RULES
) -> DataFrame:
    """Rank merchants by spending within each category, combining their name variants."""
    return merchants.compute_merchant_spending(
        *_load_payments_and_merchant_names(spark, data), rules
    )


def refund_matching(spark: SparkSession, data: DataSource) -> DataFrame:
    """Match each refund to its original expense and report the unrefunded amount."""
    return refunds.match_refunds(*_load_payments_and_merchant_names(spark, data))


def net_spending(
    spark: SparkSession, data: DataSource, rules: CategoryRules = DEFAULT_RULES
) -> DataFrame:
    """Return spending net of refunds per account and the original expense's month and category."""
    return refunds.net_spending(*_load_payments_and_merchant_names(spark, data), rules)


def payee_resolution(spark: SparkSession, data: DataSource) -> DataFrame:
    """Group the payee names in the exports by shared bank account, with totals."""
    return entities.resolve_payees(normalize_bank(spark, data))


def security_lineage(spark: SparkSession, data: DataSource) -> DataFrame:
    """Consolidate positions that were split by security name or ISIN changes."""
    return entities.resolve_security_lineages(
        open_tables(spark, data)["securities_orders"]
    )


def positions_at_last_price(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Value each depot's positions at the security's last traded price across all depots."""
    orders = open_tables(spark, data)["securities_orders"]
    return performance.compute_market_positions(orders, present(now).date())


def money_weighted_return(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Compute each depot's annualized money-weighted return from its trades and current value."""
    orders = open_tables(spark, data)["securities_orders"]
    return performance.compute_money_weighted_returns(orders, present(now).date())


def depot_performance(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Return each depot's value, time-weighted growth and maximum drawdown by month."""
    orders = open_tables(spark, data)["securities_orders"]
    return growth.compute_depot_growth(orders, present(now).date())


def fifo_realized_gains(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Compute the realized gain of each securities sale using FIFO lot matching."""
    return lots.compute_realized_gains(
        open_tables(spark, data)["securities_orders"], present(now).date()
    )


def fifo_open_lots(spark: SparkSession, data: DataSource, now: Now = None) -> DataFrame:
    """Return the lots still open after FIFO matching, with their unrealized gains."""
    return lots.compute_open_lots(
        open_tables(spark, data)["securities_orders"], present(now).date()
    )


def moving_average_cost(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the daily position and moving average cost of each exchange asset."""
    return average_cost.moving_average_costs(open_tables(spark, data)["crypto_trades"])


def wallet_balance_history(spark: SparkSession, data: DataSource) -> DataFrame:
    """Collapse each wallet's readings into periods of constant balance."""
    return wallet_history.compute_balance_periods(normalize_wallets(spark, data))


def double_booked_payments(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find payments present in both the CSV export and the feed, with the double-counted amount."""
    tables = open_tables(spark, data)
    csv_df = accepted(read_checked_bank_records(tables))
    feed_df = accepted(read_checked_feed_entries(tables))
    return reconciliation.find_double_bookings(csv_df, feed_df)


def balance_reconciliation(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Reconcile each bank's reported balance with the ledger after a simulated load of the input."""
    tables = open_tables(spark, data)
    existing_df = tables["bank_transactions"].select(
        "id", "bank_name", "booking_date", "amount"
    )
    ledger = simulate_load(existing_df, tables, [BANK_CSV, BANK_FEED], present(now))
    return reconciliation.reconcile_balances(bank_feed_balances(spark, data), ledger)


def wallet_trade_reconciliation(spark: SparkSession, data: DataSource) -> DataFrame:
    """Reconcile wallet balances with the net quantity of stored trades for each asset."""
    tables = open_tables(spark, data)
    return reconciliation.reconcile_wallets(
        tables["crypto_wallets"], tables["crypto_trades"]
    )


def _load_payments(spark: SparkSession, data: DataSource) -> DataFrame:
    tables = open_tables(spark, data)
    card_payments = get_table_or_empty(spark, tables, "card_payments")
    return merchants.union_payments(tables["bank_transactions"], card_payments)


def _load_payments_and_merchant_names(
    spark: SparkSession, data: DataSource
) -> tuple[DataFrame, DataFrame]:
    payments = _load_payments(spark, data)
    merchant_names = merchants.resolve_merchant_names(payments).select(
        "counterpart", "merchant"
    )
    return payments, materialize(merchant_names)
