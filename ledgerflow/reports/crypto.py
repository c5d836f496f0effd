"""Wallet and trading activity reports for the crypto exchange."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import truncate_to_month
from ledgerflow.functions.money import sum_or_zero
from ledgerflow.schemas import PRICE_TOTAL, QUANTITY_TOTAL


def when_trade_type(trade_type: str, value: Column | str) -> Column:
    """Return ``value`` for trades of the given type (``buy`` or ``sell``), and null otherwise."""
    return F.when(
        F.col("type") == trade_type, F.col(value) if isinstance(value, str) else value
    )


def signed_shares() -> Column:
    """Return a trade's shares: positive for buys, negative for sells, and null for other types."""
    return F.coalesce(
        when_trade_type("buy", "shares"), when_trade_type("sell", F.negative("shares"))
    )


def filter_buys_and_sells(trades: DataFrame) -> DataFrame:
    """Return the buy and sell trades with a non-null asset symbol and trade date."""
    has_asset_and_date = F.isnotnull("asset_symbol") & F.isnotnull("trade_date")
    return trades.filter(F.col("type").isin("buy", "sell") & has_asset_and_date)


def crypto_summary(wallets: DataFrame, trades: DataFrame) -> DataFrame:
    """Return a single row with the wallet and trade counts."""
    trade_count = trades.agg(F.count("*")).scalar()
    return wallets.agg(F.count("*").alias("wallet_count")).withColumn(
        "trade_count", trade_count
    )


def wallet_listing(wallets: DataFrame) -> DataFrame:
    """Return all wallets, highest EUR balance first."""
    sorted_wallets = wallets.orderBy(F.desc("balance_eur"), "id")
    return sorted_wallets.select(
        "id", "wallet_name", "asset_symbol", "balance", "balance_eur"
    )


def funded_wallets(wallets: DataFrame) -> DataFrame:
    """Return the wallets with a positive balance, highest EUR balance first."""
    return wallet_listing(wallets.filter(F.col("balance") > 0)).drop("wallet_name")


def monthly_activity(trades: DataFrame) -> DataFrame:
    """Return turnover, fees, net and cumulative shares, and weighted price per asset and month."""
    shares = F.col("shares")
    price = F.col("price_eur")
    weight = F.when((shares > 0) & (price > 0), shares)
    mean_price = F.try_divide(
        F.sum(weight * price).cast("double"), F.sum(weight).cast("double")
    )
    monthly_stats = (
        filter_buys_and_sells(trades)
        .groupBy("asset_symbol", truncate_to_month("trade_date"))
        .agg(
            F.count("*").alias("trade_count"),
            sum_or_zero(when_trade_type("buy", "total_eur")).alias("bought_eur"),
            sum_or_zero(when_trade_type("sell", "total_eur")).alias("sold_eur"),
            sum_or_zero("fee_eur", PRICE_TOTAL).alias("fees_eur"),
            sum_or_zero(signed_shares(), QUANTITY_TOTAL).alias("net_shares"),
            mean_price.alias("mean_price"),
        )
    )
    cumulative_shares = F.sum("net_shares").over(
        Window.partitionBy("asset_symbol").orderBy("month")
    )
    base_columns = [name for name in monthly_stats.columns if name != "mean_price"]
    return monthly_stats.select(
        *base_columns, cumulative_shares.alias("cumulative_shares"), "mean_price"
    )
