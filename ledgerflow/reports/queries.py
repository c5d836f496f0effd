"""Named queries that run the standard reports on the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.clock import Now, present
from ledgerflow.reports import cash, categories, crypto, securities, wealth
from ledgerflow.reports.categories import DEFAULT_RULES, CategoryRules
from ledgerflow.reports.views import run_sql
from ledgerflow.sources.dataset import DataSource, open_tables, get_table_or_empty

HELD_PURCHASES_SQL = """
    SELECT broker_name, count(*) AS order_count, CAST(sum(value) AS DECIMAL(38, 2)) AS total_value
    FROM securities_orders
    WHERE direction = :direction AND status = :status AND execution_date >= :since
      AND isin IN (SELECT isin FROM securities_portfolio)
    GROUP BY broker_name
"""


def bank_balances(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the transaction count, balance and date range of each account."""
    return cash.bank_balances(open_tables(spark, data)["bank_transactions"])


def monthly_cashflow(
    spark: SparkSession, data: DataSource, months: int | None = 12
) -> DataFrame:
    """Return expenses, income and net cash flow for the latest months with transactions."""
    return cash.monthly_cashflow(open_tables(spark, data)["bank_transactions"], months)


def monthly_cashflow_by_bank(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return expenses and income per account and month."""
    return cash.monthly_cashflow_by_bank(open_tables(spark, data)["bank_transactions"])


def recent_transactions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the ten latest transactions."""
    return cash.recent_transactions(open_tables(spark, data)["bank_transactions"])


def top_expenses(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the ten largest expenses."""
    return cash.top_expenses(open_tables(spark, data)["bank_transactions"])


def top_expenses_this_month(
    spark: SparkSession, data: DataSource, now: Now = None
) -> DataFrame:
    """Return the ten largest expenses since the start of the current month."""
    transactions = open_tables(spark, data)["bank_transactions"]
    return cash.top_expenses_this_month(transactions, present(now).date())


def large_credits(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the five largest credits above 100."""
    return cash.large_credits(open_tables(spark, data)["bank_transactions"])


def categorize_transactions(
    spark: SparkSession, data: DataSource, rules: CategoryRules = DEFAULT_RULES
) -> DataFrame:
    """Return all transactions, categorized by matching ``rules`` against the counterpart."""
    categorized = categories.categorize(
        open_tables(spark, data)["bank_transactions"], rules
    )
    return categorized.select("id", "counterpart", "amount", "category")


def spending_by_category(
    spark: SparkSession, data: DataSource, rules: CategoryRules = DEFAULT_RULES
) -> DataFrame:
    """Return total expenses per category."""
    return categories.spending_by_category(
        open_tables(spark, data)["bank_transactions"], rules
    )


def dashboard_rollup(
    spark: SparkSession, data: DataSource, rules: CategoryRules = DEFAULT_RULES
) -> DataFrame:
    """Return cash flow by account, month and category, including all subtotals."""
    return categories.cashflow_cube(
        open_tables(spark, data)["bank_transactions"], rules
    )


def securities_portfolio(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the open securities positions and their mean prices."""
    return securities.portfolio(open_tables(spark, data)["securities_orders"])


def portfolio_valuation(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the open securities positions valued at their mean prices, highest value first."""
    return securities.portfolio_valuation(open_tables(spark, data)["securities_orders"])


def recent_executed_orders(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the ten most recently executed orders."""
    return securities.recent_executed_orders(
        open_tables(spark, data)["securities_orders"]
    )


def broker_summary(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the count and date range of orders with an execution date, per brokerage account."""
    return securities.broker_summary(open_tables(spark, data)["securities_orders"])


def adhoc_sql(spark: SparkSession, data: DataSource, now: Now = None) -> DataFrame:
    """Summarize this year's purchases of currently held securities using parameterized SQL."""
    tables = {"securities_orders": open_tables(spark, data)["securities_orders"]}
    parameters = {
        "since": date(present(now).year, 1, 1),
        "direction": securities.BUY,
        "status": securities.EXECUTED_STATUS,
    }
    return run_sql(spark, tables, HELD_PURCHASES_SQL, parameters)


def crypto_summary(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the counts of stored wallets and exchange trades."""
    tables = open_tables(spark, data)
    return crypto.crypto_summary(tables["crypto_wallets"], tables["crypto_trades"])


def funded_wallets(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the wallets with a positive balance, highest EUR balance first."""
    return crypto.funded_wallets(open_tables(spark, data)["crypto_wallets"])


def wallet_listing(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return all wallets with their names, highest EUR balance first."""
    return crypto.wallet_listing(open_tables(spark, data)["crypto_wallets"])


def crypto_monthly_activity(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return turnover, fees, mean price and holdings per exchange asset and month."""
    return crypto.monthly_activity(open_tables(spark, data)["crypto_trades"])


def net_worth(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the total value of all holdings per snapshot date."""
    return wealth.net_worth(open_tables(spark, data)["portfolio_snapshots"])


def asset_allocation(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return net worth by asset type and snapshot date, with the change from the prior snapshot."""
    return wealth.asset_allocation(open_tables(spark, data)["portfolio_snapshots"])


def total_wealth(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the total of cash, securities and wallets. Missing tables are treated as empty."""
    tables = open_tables(spark, data)
    table_names = ("bank_transactions", "securities_orders", "crypto_wallets")
    return wealth.total_wealth(
        *(get_table_or_empty(spark, tables, name) for name in table_names)
    )
