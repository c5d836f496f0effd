"""Reconstruct wallet balance history, since the wallet table only keeps the latest balance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.running import (
    HOT_KEY_ROW_THRESHOLD,
    Partitioner,
    with_preceding_aggregates,
    apply_with_skew_handling,
)
from ledgerflow.session import materialize
from ledgerflow.sources.exchange import PAGE_ORDER


def compute_balance_periods(
    readings: DataFrame, hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Collapse each wallet's accepted readings into numbered periods of constant balance (SCD Type 2).

    A period is valid until the next one starts, and the latest period is open-ended. Each period's
    EUR value is taken from its last reading.
    """
    materialized_df = materialize(
        readings.select("id", *PAGE_ORDER, "balance", "balance_eur")
    )
    return apply_with_skew_handling(
        materialized_df, ["id"], _collapse_into_periods, hot_key_threshold
    )


def _collapse_into_periods(readings: DataFrame, arrange: Partitioner) -> DataFrame:
    reading = F.struct(*PAGE_ORDER, "balance", "balance_eur")
    df = arrange(readings, PAGE_ORDER).withColumn("reading", reading)
    df = with_preceding_aggregates(
        df, ["id"], PAGE_ORDER, maxima={"previous": "reading"}
    )
    balance_changed = ~F.col("balance").eqNullSafe(F.col("previous.balance"))
    df = df.withColumn("opens", balance_changed.cast("int"))
    df = with_preceding_aggregates(
        df, ["id"], PAGE_ORDER, sums={"opened_before": "opens"}
    )

    # A reading that starts a period is also exploded into the previous one to supply its valid_to.
    current_period = F.col("opened_before") + F.col("opens")
    period_numbers = F.sequence(F.greatest("opened_before", F.lit(1)), current_period)
    is_in_period = F.col("period_no") == current_period
    period_reading = F.when(is_in_period, F.col("reading"))
    last_reading = F.max(period_reading)
    return (
        df.withColumn("period_no", F.explode(period_numbers))
        .groupBy("id", "period_no")
        .agg(
            last_reading["balance"].alias("balance"),
            last_reading["balance_eur"].alias("balance_eur"),
            F.min("fetched_at").alias("valid_from"),
            F.max(F.when(~is_in_period, F.col("fetched_at"))).alias("valid_to"),
            F.count(period_reading).alias("reading_count"),
        )
    )
