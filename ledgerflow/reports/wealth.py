"""Wealth reports across bank accounts, brokerage accounts and wallets, current and historical."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import total, sum_or_zero
from ledgerflow.functions.text import or_default
from ledgerflow.operators.columns import union_all
from ledgerflow.reports.securities import portfolio


def total_wealth(
    transactions: DataFrame, orders: DataFrame, wallets: DataFrame
) -> DataFrame:
    """Return one row with the total value of cash, securities (at average price) and wallets."""
    position_value = F.col("total_quantity").cast("double") * F.col("avg_price")
    values_df = union_all(
        [
            transactions.select("amount"),
            portfolio(orders).select(position_value.alias("position_value")),
            wallets.select("balance_eur"),
        ]
    )
    subtotals_df = values_df.agg(
        sum_or_zero("amount").alias("bank_total"),
        or_default(F.sum("position_value"), 0.0).alias("securities_total"),
        sum_or_zero("balance_eur").alias("crypto_total"),
    )
    decimal_total = F.col("bank_total") + F.col("crypto_total")
    return subtotals_df.withColumn(
        "total", decimal_total.cast("double") + F.col("securities_total")
    )


def net_worth(snapshots: DataFrame) -> DataFrame:
    """Return the total value of all holdings per snapshot date."""
    return snapshots.groupBy("snapshot_date").agg(
        total("value_eur").alias("total_value_eur")
    )


def asset_allocation(snapshots: DataFrame) -> DataFrame:
    """Return the value, share of total and change in value per snapshot date and asset type.

    The change is relative to the previous snapshot date in the whole table. An asset type that is
    missing on that date is treated as 0.
    """
    snapshot_dates = snapshots.agg(
        F.sort_array(F.collect_set("snapshot_date"))
    ).scalar()
    type_totals_df = (
        snapshots.groupBy("snapshot_date", "asset_type")
        .agg(
            F.count("*").alias("asset_count"),
            sum_or_zero("value_eur").alias("value_eur"),
        )
        .withColumn("date_no", F.array_position(snapshot_dates, F.col("snapshot_date")))
    )
    value = F.col("value_eur")
    date_no = F.col("date_no")
    snapshot_total = F.sum(value).over(Window.partitionBy("snapshot_date"))
    previous_date_window = (
        Window.partitionBy("asset_type").orderBy(date_no).rangeBetween(-1, -1)
    )
    change = value - or_default(F.sum(value).over(previous_date_window), 0)
    return type_totals_df.withColumns(
        {
            "share": F.try_divide(value.cast("double"), snapshot_total.cast("double")),
            "change_eur": F.when(date_no > 1, change),
        }
    ).drop("date_no")
