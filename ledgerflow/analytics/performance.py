"""Mark-to-market positions and money-weighted returns per depot."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import total, value_at_price
from ledgerflow.functions.text import or_default
from ledgerflow.operators.joins import lookup_join
from ledgerflow.reports.securities import is_executed, signed_quantity
from ledgerflow.schemas import QUANTITY_TOTAL

HOLDING_KEY = ("broker_name", "isin")

# Search bounds for the annual rate of return, and the number of bisection steps.
MIN_RATE = -0.9
MAX_RATE = 10.0
_BISECTION_STEPS = 30
_VALUE_TOLERANCE = 0.01


def get_filled_orders(orders: DataFrame, today: date) -> DataFrame:
    """Return orders executed by ``today`` with a depot, an ISIN and positive quantity and price."""
    has_valid_fill = (F.col("quantity_executed") > 0) & (F.col("execution_price") > 0)
    executed_by_today = is_executed() & (F.col("execution_date") <= today)
    return orders.filter(executed_by_today & has_valid_fill).dropna(subset=HOLDING_KEY)


def get_latest_prices(fills: DataFrame) -> DataFrame:
    """Return the price and date of each ISIN's latest fill at any depot; highest id breaks ties."""
    last_fill = F.max(F.struct("execution_date", "id", "execution_price"))
    return fills.groupBy("isin").agg(
        last_fill["execution_price"].alias("last_price"),
        last_fill["execution_date"].alias("price_date"),
    )


def compute_market_positions(orders: DataFrame, today: date) -> DataFrame:
    """Compute each depot's open positions, valued using :func:`get_latest_prices`."""
    fills = get_filled_orders(orders, today)
    positions = fills.groupBy(*HOLDING_KEY).agg(
        total(signed_quantity(), QUANTITY_TOTAL).alias("quantity")
    )
    quantity = F.col("quantity")
    market_value = value_at_price(quantity, F.col("last_price")).alias("market_value")
    priced_positions = lookup_join(
        positions.filter(quantity > 0), get_latest_prices(fills), ["isin"]
    )
    return priced_positions.select(
        *HOLDING_KEY, quantity, "last_price", "price_date", market_value
    )


def compute_money_weighted_returns(orders: DataFrame, today: date) -> DataFrame:
    """Compute each depot's annual internal rate of return (IRR) as of ``today``.

    A depot is ``solvable`` if its net future value is above one cent at ``MIN_RATE`` and below
    minus one cent at ``MAX_RATE``; bisection then finds a root in between. Cash flows are summed
    per day first, so each depot's array is bounded by the number of calendar days.
    """
    cash_flow = F.negative(signed_quantity() * F.col("execution_price"))
    years_ago = F.datediff(F.lit(today), "execution_date") / 365
    depot_flows = (
        get_filled_orders(orders, today)
        .groupBy("broker_name", years_ago.alias("years"))
        .agg(
            F.count("*").alias("fill_count"),
            F.sum(cash_flow).cast("double").alias("amount"),
        )
        .groupBy("broker_name")
        .agg(
            F.sum("fill_count").alias("fill_count"),
            F.max("years").alias("age"),
            F.sort_array(F.collect_list(F.struct("years", "amount"))).alias("flows"),
        )
    )
    by_depot = compute_market_positions(orders, today).groupBy("broker_name")
    end_values = by_depot.agg(total("market_value").alias("end_value"))
    is_solvable = (_net_future_value(F.lit(MIN_RATE)) > _VALUE_TOLERANCE) & (
        _net_future_value(F.lit(MAX_RATE)) < -_VALUE_TOLERANCE
    )
    return (
        depot_flows.join(end_values, "broker_name", "left")
        .withColumn("end_value", or_default("end_value", 0))
        .withColumn("solvable", is_solvable)
        .withColumn("annual_rate", F.when(F.col("solvable"), _solve_irr()))
        .drop("age", "flows")
    )


def _net_future_value(rate: Column) -> Column:
    """Return ``end_value`` plus the cash ``flows`` compounded to today at ``rate``."""
    growth_factor = rate + 1
    # Factor out the largest power to preserve the sign when the powers would overflow.
    exponent_shift = F.when(rate > 0, F.col("age")).otherwise(0.0)
    scaled_value = F.aggregate(
        "flows",
        F.col("end_value") * F.pow(growth_factor, -exponent_shift),
        lambda acc, flow: acc
        + flow["amount"] * F.pow(growth_factor, flow["years"] - exponent_shift),
    )
    return scaled_value * F.pow(growth_factor, exponent_shift)


def _solve_irr() -> Column:
    def refine_rate(rate: Column, step: Column) -> Column:
        return F.when(_net_future_value(rate) > 0, rate + step).otherwise(rate - step)

    half_range = (MAX_RATE - MIN_RATE) / 2
    steps = F.lit(
        [half_range / 2**iteration for iteration in range(1, _BISECTION_STEPS)]
    )
    return F.aggregate(steps, F.lit(MIN_RATE + half_range), refine_rate)
