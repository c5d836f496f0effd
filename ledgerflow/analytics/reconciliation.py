"""Reconciliation across data sources to detect missing or double-counted records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import total
from ledgerflow.functions.text import or_default
from ledgerflow.operators.columns import union_all
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.merge import deduplicate_by_key
from ledgerflow.reports.crypto import signed_shares
from ledgerflow.schemas import MONEY_TOTAL, QUANTITY_TOTAL
from ledgerflow.sources.feed import FEED_ORDER


def find_double_bookings(csv_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Find accepted payments that arrive via both CSV export and feed and are stored under two ids.

    Descriptions differ between the sources, so payments are matched on account, date and amount only.
    """
    match_key = ["bank_name", "booking_date", "amount"]
    sources = {"csv": (csv_df, ["record_id"]), "feed": (feed_df, FEED_ORDER)}
    payments = union_all(
        deduplicate_by_key(
            df.select("id", *match_key, *order_cols), "id", order_cols
        ).withColumnRenamed("id", source)
        for source, (df, order_cols) in sources.items()
    )
    count_exprs = [F.count(source).alias(f"{source}_count") for source in sources]
    counts = payments.groupBy(*match_key).agg(*count_exprs)
    duplicate_count = F.least("csv_count", "feed_count")
    return counts.filter(duplicate_count > 0).withColumns(
        {
            "double_count": duplicate_count,
            "double_amount": (duplicate_count * F.col("amount")).cast(MONEY_TOTAL),
        }
    )


def reconcile_balances(
    account_balances: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compare each bank's last reported balance with the ledger total as of the report date.

    The difference consists of the opening balance, missing transactions and duplicates.
    """
    reported_balances = account_balances.groupBy("bank_name").agg(
        F.count("*").alias("account_count"),
        F.max("fetched_at").cast("date").alias("as_of"),
        total("balance").alias("reported_balance"),
    )
    ledger_balances = (
        lookup_join(transactions, reported_balances, ["bank_name"])
        .filter(F.col("booking_date") <= F.col("as_of"))
        .groupBy("bank_name")
        .agg(total("amount").alias("ledger_balance"))
    )
    return (
        reported_balances.join(ledger_balances, "bank_name", "left")
        .withColumn("ledger_balance", or_default("ledger_balance", 0))
        .withColumn("difference", F.col("reported_balance") - F.col("ledger_balance"))
    )


def reconcile_wallets(wallets: DataFrame, trades: DataFrame) -> DataFrame:
    """Compare each asset's wallet balance with its net traded quantity (buys minus sells)."""
    wallet_balances = wallets.select(
        "asset_symbol", F.lit(True).alias("wallet"), "balance"
    )
    trade_quantities = trades.select(
        "asset_symbol", F.lit(True).alias("trade"), signed_shares().alias("shares")
    )
    total_balance = or_default(F.sum("balance"), 0)
    net_shares = or_default(F.sum("shares"), 0)
    return (
        union_all([wallet_balances, trade_quantities])
        .filter(F.isnotnull("asset_symbol"))
        .groupBy("asset_symbol")
        .agg(
            F.count("wallet").alias("wallet_count"),
            F.count("trade").alias("trade_count"),
            total_balance.cast(QUANTITY_TOTAL).alias("wallet_balance"),
            net_shares.cast(QUANTITY_TOTAL).alias("traded_shares"),
            (total_balance - net_shares).cast(QUANTITY_TOTAL).alias("difference"),
        )
    )
