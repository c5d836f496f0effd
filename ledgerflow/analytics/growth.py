"""Each depot's value, time-weighted growth and drawdown, based on daily valuations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.analytics.performance import HOLDING_KEY, get_filled_orders
from ledgerflow.functions.dates import truncate_to_month
from ledgerflow.functions.money import sum_or_zero, value_at_price
from ledgerflow.operators.joins import lookup_join
from ledgerflow.reports.securities import signed_quantity

_HELD_QUANTITY_TYPE = "decimal(24,8)"


def compute_depot_growth(orders: DataFrame, today: date) -> DataFrame:
    """Compute ``end_value``, ``growth`` and ``trough`` per depot and month since its first fill.

    A depot's index starts at 1 and tracks the daily return of the previous day's positions,
    valued at the latest fill prices across all depots; trades never affect it. ``growth`` is the
    month-end index, and ``trough`` is the month's lowest ratio of the index to its running peak.

    Positions are not expanded to one row per day. A depot's value changes only through price
    moves and trades, and both are summed exactly. The running totals then use one row per depot
    and event day, so window partitions are bounded by the number of calendar days.
    """
    fills = get_filled_orders(orders, today).withColumnRenamed("execution_date", "day")
    last_fill_price = F.max(F.struct("id", "execution_price"))["execution_price"]
    prices = fills.groupBy("isin", "day").agg(last_fill_price.alias("price"))
    priced_holdings = lookup_join(
        _build_holding_periods(fills, today),
        _build_monthly_prices(prices, today),
        ["isin", "month"],
    )

    def build_event(day: Column, **amounts: Column) -> Column:
        names = ("gain", "traded", "end_value")
        values = (
            amounts.get(name, F.lit(0)).cast("decimal(38,12)").alias(name)
            for name in names
        )
        return F.struct(day.alias("day"), *values)

    quantity = F.col("quantity")
    period_start = F.col("day")
    month_end = F.last_day("month")
    price_moves = F.filter(
        "moves", lambda move: move["day"].between(period_start, F.col("until"))
    )
    events = F.transform(
        price_moves,
        lambda move: F.when(
            move["day"] == period_start,
            build_event(period_start, traded=F.col("bought") * move["price"]),
        ).otherwise(build_event(move["day"], gain=quantity * move["change"])),
    )
    closing_value = F.when(
        F.col("until") > month_end, value_at_price(quantity, F.col("closing"))
    )
    events = F.array_append(
        events, build_event(F.col("month"), end_value=closing_value)
    )
    daily_totals = (
        priced_holdings.select("broker_name", "month", F.inline(events))
        .groupBy("broker_name", "month", "day")
        .agg(*(F.sum(name).alias(name) for name in ("gain", "traded", "end_value")))
    )

    running_window = Window.partitionBy("broker_name").orderBy("day")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    gain, traded = (F.col(name).cast("decimal(36,12)") for name in ("gain", "traded"))
    opening_value = F.sum(gain + traded).over(preceding_window).cast("decimal(37,12)")
    growth_factor = F.when(
        opening_value > 0, (opening_value + gain).cast("double") / opening_value
    ).otherwise(1.0)
    daily_index = daily_totals.withColumn(
        "level", F.sum(F.log(growth_factor)).over(running_window)
    )
    daily_index = daily_index.withColumn(
        "fall", F.col("level") - F.max("level").over(running_window)
    )
    return daily_index.groupBy("broker_name", "month").agg(
        sum_or_zero("end_value").alias("end_value"),
        F.exp(F.max_by("level", "day")).alias("growth"),
        F.exp(F.min("fall")).alias("trough"),
    )


def _build_holding_periods(fills: DataFrame, today: date) -> DataFrame:
    """Return each holding's ``quantity`` between consecutive trade days, one row per month.

    A period runs from ``day`` to ``until``. Oversold holdings are clamped to zero. Zero-quantity
    periods are kept so that a depot also has rows for its inactive months.
    """
    running_window = Window.partitionBy(*HOLDING_KEY).orderBy("day")
    daily_changes = fills.groupBy(*HOLDING_KEY, "day").agg(
        F.sum(signed_quantity()).alias("change")
    )
    net_quantity = F.sum("change").over(running_window).cast(_HELD_QUANTITY_TYPE)
    quantity = F.greatest(net_quantity, F.lit(0))
    previous_quantity = F.greatest(net_quantity - F.col("change"), F.lit(0))
    net_bought = (quantity - previous_quantity).cast(_HELD_QUANTITY_TYPE)
    periods = daily_changes.withColumns({"quantity": quantity, "bought": net_bought})
    return _explode_by_month(periods, HOLDING_KEY, today).drop("change")


def _build_monthly_prices(prices: DataFrame, today: date) -> DataFrame:
    """Return price ``moves`` and ``closing`` price per security and month since its first price."""
    previous_price = F.lag("price").over(Window.partitionBy("isin").orderBy("day"))
    price_changes = prices.withColumn("change", F.col("price") - previous_price)
    price_periods = _explode_by_month(price_changes, ["isin"], today)
    price_move = F.when(
        F.col("day") >= F.col("month"), F.struct("day", "price", "change")
    )
    return price_periods.groupBy("isin", "month").agg(
        F.collect_list(price_move).alias("moves"),
        F.max_by("price", "day").alias("closing"),
    )


def _explode_by_month(df: DataFrame, keys: Sequence[str], today: date) -> DataFrame:
    """Explode each row into one per ``month`` from its ``day`` to the key's next (``until``)."""
    next_day = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    periods = df.withColumn("until", F.coalesce(next_day, F.last_day(F.lit(today)) + 1))
    month_span = F.months_between(
        truncate_to_month(F.least("until", F.lit(today))), truncate_to_month("day")
    )
    exploded = periods.withColumn(
        "later", F.explode(F.sequence(F.lit(0), month_span.cast("int")))
    )
    return exploded.withColumn(
        "month", F.add_months(truncate_to_month("day"), F.col("later"))
    ).drop("later")
