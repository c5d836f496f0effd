"""The moving average cost of the assets held at the exchange."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import or_default
from ledgerflow.reports.crypto import (
    filter_buys_and_sells,
    when_trade_type,
    signed_shares,
)
from ledgerflow.schemas import QUANTITY_TOTAL

# Leaves enough headroom for Spark to add a daily change without precision loss.
_HOLDING_STATE_TYPE = "decimal(30,8)"


def moving_average_costs(trades: DataFrame) -> DataFrame:
    """Compute each asset's holding and average cost, including fees, after each trading day.

    Within a day, purchases are applied before sales. A sale leaves the average unchanged and
    cannot take the holding below zero. Each day depends on the previous one, so an asset's daily
    totals are folded in date order; the array size is bounded by the number of calendar days.
    """
    purchase_cost = F.col("total_eur") + or_default("fee_eur", 0)
    daily_totals = (
        filter_buys_and_sells(trades)
        .filter((F.col("shares") > 0) & F.isnotnull("total_eur"))
        .groupBy("asset_symbol", "trade_date")
        .agg(
            F.sum(when_trade_type("buy", "shares")).cast("double").alias("bought"),
            F.sum(when_trade_type("buy", purchase_cost)).cast("double").alias("paid"),
            F.sum(signed_shares()).alias("change"),
        )
    )
    sorted_days = F.sort_array(
        F.collect_list(F.struct("trade_date", "bought", "paid", "change"))
    )
    empty_states = F.array().cast(
        f"array<struct<day: date, held: {_HOLDING_STATE_TYPE}, average: double>>"
    )
    daily_states = F.aggregate(sorted_days, empty_states, _append_daily_state)
    asset_states = daily_totals.groupBy("asset_symbol").agg(daily_states.alias("ends"))
    held = F.col("held")
    return asset_states.select("asset_symbol", F.inline_outer("ends")).select(
        "asset_symbol",
        F.col("day").alias("trade_date"),
        held.cast(QUANTITY_TOTAL).alias("held_shares"),
        F.when(held > 0, F.col("average")).alias("average_cost"),
    )


def _append_daily_state(ends: Column, day: Column) -> Column:
    previous_state = F.try_element_at(ends, F.lit(-1))
    held = or_default(previous_state["held"], 0)
    average = or_default(previous_state["average"], 0.0)
    updated_average = (held * average + day["paid"]) / (held + day["bought"])
    new_state = F.struct(
        day["trade_date"].alias("day"),
        F.greatest(held + day["change"], F.lit(0))
        .cast(_HOLDING_STATE_TYPE)
        .alias("held"),
        F.coalesce(updated_average, average).alias("average"),
    )
    return F.concat(ends, F.array(new_state))
