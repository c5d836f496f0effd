"""Positions and order listings from the stored broker orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import value_at_mean_price
from ledgerflow.schemas import QUANTITY_TOTAL

# German values that broker exports use for the buy direction and the executed status.
BUY = "Kauf"
EXECUTED_STATUS = "Ausgeführt"
EXECUTED_STATUS_VARIANTS = (EXECUTED_STATUS, "ausgeführt")

SECURITY_KEY = ("isin", "security_name")


def is_executed() -> Column:
    """Return whether an order was executed and therefore counts towards holdings."""
    return F.col("status").isin(*EXECUTED_STATUS_VARIANTS)


def is_purchase() -> Column:
    """Return whether an order is a buy. Any other direction, including null or blank, is a sell."""
    return F.col("direction").eqNullSafe(BUY)


def signed_quantity() -> Column:
    """Return the executed quantity, negated for sells."""
    quantity = F.col("quantity_executed")
    return F.when(is_purchase(), quantity).otherwise(F.negative(quantity))


def position_aggregates() -> list[Column]:
    """Return the additive aggregates of executed orders that :func:`value_open_positions` needs."""
    return [
        F.sum(signed_quantity()).alias("quantity"),
        F.sum("execution_price").alias("price_sum"),
        F.count("execution_price").alias("price_count"),
    ]


def value_open_positions(aggregates: DataFrame) -> DataFrame:
    """Filter :func:`position_aggregates` rows to open positions and value them at mean price."""
    aggregate_columns = ("quantity", "price_sum", "price_count")
    quantity, price_sum, price_count = map(F.col, aggregate_columns)
    valuation_columns = {
        "total_quantity": quantity.cast(QUANTITY_TOTAL),
        "avg_price": F.try_divide(price_sum.cast("double"), price_count),
        "position_value": value_at_mean_price(quantity, price_sum, price_count),
    }
    return (
        aggregates.filter(quantity > 0)
        .withColumns(valuation_columns)
        .drop(*aggregate_columns)
    )


def compute_positions(orders: DataFrame) -> DataFrame:
    """Compute each security's open position, mean price and value across all brokerage accounts.

    The mean is unweighted and covers all executed orders, including sells, so it is not a cost
    basis. A renamed security appears as two positions.
    """
    return value_open_positions(
        orders.filter(is_executed()).groupBy(*SECURITY_KEY).agg(*position_aggregates())
    )


def portfolio(orders: DataFrame) -> DataFrame:
    """Return the quantity and mean price of each position from :func:`compute_positions`."""
    return compute_positions(orders).drop("position_value")


def portfolio_valuation(orders: DataFrame) -> DataFrame:
    """Return the positions from :func:`compute_positions`, highest value first."""
    sorted_positions = compute_positions(orders).orderBy(
        F.desc("position_value"), *SECURITY_KEY
    )
    return sorted_positions.select(
        "security_name", "isin", "total_quantity", "avg_price", "position_value"
    )


def compare_positions(orders_before: DataFrame, orders_after: DataFrame) -> DataFrame:
    """Compare open positions between two versions of the orders table, using 0 where not held."""
    position_dfs, metrics = [], {}
    for version, orders in {"before": orders_before, "after": orders_after}.items():
        position = F.struct("total_quantity", "position_value").alias(version)
        # Use a struct as the join key so that null ISINs and names compare as equal.
        position_dfs.append(
            compute_positions(orders).select(
                F.struct(*SECURITY_KEY).alias("security"), position
            )
        )
        metrics[f"quantity_{version}"] = F.nvl2(
            version, f"{version}.total_quantity", F.lit(0)
        )
        metrics[f"value_{version}"] = F.nvl2(
            version, f"{version}.position_value", F.lit(0)
        )
    comparison = (
        position_dfs[0].join(position_dfs[1], "security", "full").withColumns(metrics)
    )
    return comparison.select(
        "security.*", "quantity_before", "quantity_after", "value_before", "value_after"
    )


def recent_executed_orders(orders: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest orders whose status exactly matches ``EXECUTED_STATUS``."""
    executed = orders.filter(F.col("status") == EXECUTED_STATUS)
    latest = executed.orderBy(F.desc("execution_date"), "id").limit(count)
    return latest.select(
        "id",
        "execution_date",
        "direction",
        "security_name",
        "quantity_executed",
        "execution_price",
        "value",
    )


def broker_summary(orders: DataFrame) -> DataFrame:
    """Return the order count and date range of each brokerage account.

    Includes all orders with an execution date, regardless of status.
    """
    return (
        orders.filter(F.isnotnull("execution_date"))
        .groupBy("broker_name")
        .agg(
            F.count("*").alias("order_count"),
            F.min("execution_date").alias("earliest"),
            F.max("execution_date").alias("latest"),
        )
        .orderBy(F.asc_nulls_last("broker_name"))
    )
