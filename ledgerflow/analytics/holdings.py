"""Current and month-end snapshots of cash, security and crypto holdings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import total, value_at_price
from ledgerflow.operators.columns import union_all
from ledgerflow.reports.crypto import signed_shares
from ledgerflow.reports.securities import (
    SECURITY_KEY,
    is_executed,
    position_aggregates,
    compute_positions,
    value_open_positions,
)
from ledgerflow.schemas import MONEY_TOTAL, QUANTITY_TOTAL

CASH_PREFIX = "CASH:"


def compute_current_holdings(
    transactions: DataFrame, orders: DataFrame, wallets: DataFrame
) -> DataFrame:
    """Return one row per account, ISIN and wallet symbol with its quantity and value.

    Symbols are unique within a snapshot, so holdings of different asset types that share a
    symbol are summed under the type that sorts first.
    """
    holding_dfs = [
        _to_cash_holdings(transactions),
        _to_security_holdings(compute_positions(orders)),
        _to_snapshot_schema(
            wallets,
            "crypto",
            F.col("asset_symbol"),
            F.col("balance"),
            F.col("balance_eur"),
        ),
    ]
    by_symbol = union_all(holding_dfs).groupBy("asset_symbol")
    return by_symbol.agg(
        F.min("asset_type").alias("asset_type"), *_holding_aggregates()
    )


def compute_month_end_holdings(
    transactions: DataFrame,
    orders: DataFrame,
    trades: DataFrame,
    first: date,
    last: date,
) -> DataFrame:
    """Compute month-end holdings for each month from ``first`` to ``last``, inclusive.

    Securities are valued at their mean price to date, and crypto at its last traded price. Each
    table is aggregated by month once; running totals are then forward-filled over inactive months.
    """
    month_range = _MonthRange(first, last)
    cash = month_range.accumulate(
        transactions, "booking_date", ["bank_name"], [F.sum("amount").alias("amount")]
    )
    securities = month_range.accumulate(
        orders.filter(is_executed()),
        "execution_date",
        SECURITY_KEY,
        position_aggregates(),
    )
    quote = F.when(F.col("price_eur") > 0, F.struct("trade_date", "id", "price_eur"))
    crypto = month_range.accumulate(
        trades,
        "trade_date",
        ["asset_symbol"],
        sums=[F.sum(signed_shares()).alias("shares")],
        maxima=[F.max(quote).alias("quote")],
    )
    shares = F.col("shares")
    crypto_value = value_at_price(shares, F.col("quote.price_eur"))
    holding_dfs = [
        _to_cash_holdings(cash),
        _to_security_holdings(value_open_positions(securities))
        .groupBy("snapshot_date", "asset_type", "asset_symbol")
        .agg(*_holding_aggregates()),
        _to_snapshot_schema(
            crypto.filter(shares > 0),
            "crypto",
            F.col("asset_symbol"),
            shares,
            crypto_value,
        ),
    ]
    return union_all(holding_dfs)


class _MonthRange:
    """Inclusive range of months to compute snapshots for."""

    def __init__(self, first: date, last: date) -> None:
        if last < first:
            raise ValueError(
                f"The history cannot end on {last}, before it begins on {first}."
            )
        self.first = F.lit(first.replace(day=1))
        self.last = F.lit(last.replace(day=1))

    def accumulate(
        self,
        df: DataFrame,
        date_col: str,
        keys: Sequence[str],
        sums: Sequence[Column],
        maxima: Sequence[Column] = (),
    ) -> DataFrame:
        """Compute cumulative aggregates per key and ``snapshot_date``, from the key's first row."""
        month = F.greatest(F.trunc(date_col, "month"), self.first).alias("month")
        filtered_df = df.filter(F.col(date_col) <= F.last_day(self.last))
        monthly = filtered_df.groupBy(*keys, month).agg(*sums, *maxima)

        running_window = Window.partitionBy(*keys).orderBy("month")
        agg_fns = [F.sum] * len(sums) + [F.max] * len(maxima)
        agg_columns = monthly.drop(*keys, "month").columns
        running_aggs = {
            name: agg_fn(name).over(running_window)
            for name, agg_fn in zip(agg_columns, agg_fns, strict=True)
        }
        valid_until = F.coalesce(
            F.add_months(F.lead("month").over(running_window), -1), self.last
        )
        gap_months = F.months_between("until", "month").cast("int")
        return (
            monthly.withColumns({**running_aggs, "until": valid_until})
            .withColumn("later", F.explode(F.sequence(F.lit(0), gap_months)))
            .withColumn(
                "snapshot_date", F.last_day(F.add_months("month", F.col("later")))
            )
        )


def _to_cash_holdings(df: DataFrame) -> DataFrame:
    symbol = F.concat(F.lit(CASH_PREFIX), "bank_name")
    return _to_snapshot_schema(df, "cash", symbol, F.lit(None), F.col("amount"))


def _to_security_holdings(df: DataFrame) -> DataFrame:
    quantity = F.col("total_quantity")
    value = F.col("position_value")
    return _to_snapshot_schema(df, "security", F.col("isin"), quantity, value)


def _to_snapshot_schema(
    df: DataFrame, asset_type: str, symbol: Column, quantity: Column, value: Column
) -> DataFrame:
    """Project rows to the snapshot schema, preserving ``snapshot_date`` if present."""
    return df.filter(F.isnotnull(symbol)).select(
        *(name for name in df.columns if name == "snapshot_date"),
        F.lit(asset_type).alias("asset_type"),
        symbol.alias("asset_symbol"),
        quantity.cast(QUANTITY_TOTAL).alias("quantity"),
        value.cast(MONEY_TOTAL).alias("value_eur"),
    )


def _holding_aggregates() -> list[Column]:
    quantity = total("quantity", QUANTITY_TOTAL)
    return [quantity.alias("quantity"), total("value_eur").alias("value_eur")]
