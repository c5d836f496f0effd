"""FIFO lot matching of security sales against purchases. Fees are ignored.

Matching uses running totals instead of a lot queue. Each sale consumes the next interval of the
depot's cumulative purchased quantity of that security. Its cost basis is the cumulative purchase
cost at the end of the interval minus the cumulative cost at its start.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.analytics.performance import (
    HOLDING_KEY,
    get_filled_orders,
    get_latest_prices,
)
from ledgerflow.functions.money import sum_or_zero, value_at_price
from ledgerflow.functions.text import or_default
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.running import (
    HOT_KEY_ROW_THRESHOLD,
    Partitioner,
    with_preceding_aggregates,
    apply_with_skew_handling,
)
from ledgerflow.reports.securities import is_purchase
from ledgerflow.schemas import QUANTITY
from ledgerflow.session import materialize

_TIME_ORDER = ("execution_date", "is_sale", "id")
_POSITION_ORDER = ("position", "is_sale", "id")
# Wide enough for running totals, with headroom for Spark to add them without precision loss.
_RUNNING_SHARES_TYPE = "decimal(30,8)"
_RUNNING_COST_TYPE = "decimal(37,12)"


def compute_realized_gains(
    orders: DataFrame, today: date, hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Compute each sale's realized gain against the oldest shares still held in its depot.

    Within a day, purchases are applied before sales. Shares sold in excess of the holding are
    reported as ``unmatched_quantity`` and are never matched to later purchases.
    """
    return apply_with_skew_handling(
        _prepare_trades(orders, today),
        HOLDING_KEY,
        _compute_sale_gains,
        hot_key_threshold,
    )


def compute_open_lots(
    orders: DataFrame, today: date, hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Compute each open lot's remaining quantity and unrealized gain at the latest price."""
    boundaries = materialize(
        apply_with_skew_handling(
            _prepare_trades(orders, today),
            HOLDING_KEY,
            _compute_lot_boundaries,
            hot_key_threshold,
        )
    )
    sold_totals = (
        boundaries.filter("is_sale")
        .groupBy(*HOLDING_KEY)
        .agg(F.max("position").alias("used_up"))
    )
    quantity = F.col("quantity_executed")
    cumulative_unsold = F.col("position") + quantity - or_default("used_up", 0)
    open_lots = lookup_join(
        boundaries.filter("NOT is_sale"), sold_totals, HOLDING_KEY, "left"
    ).filter(cumulative_unsold > 0)

    remaining = F.least(quantity, cumulative_unsold).cast(QUANTITY)
    cost = value_at_price(remaining, F.col("execution_price"))
    market_value = value_at_price(remaining, F.col("last_price"))
    return lookup_join(
        open_lots, get_latest_prices(get_filled_orders(orders, today)), ["isin"]
    ).select(
        "id",
        *HOLDING_KEY,
        "execution_date",
        remaining.alias("remaining_quantity"),
        cost.alias("cost"),
        market_value.alias("market_value"),
        (market_value - cost).alias("unrealized_gain"),
    )


def _prepare_trades(orders: DataFrame, today: date) -> DataFrame:
    fills = get_filled_orders(orders, today).withColumn("is_sale", ~is_purchase())
    return fills.select(
        *HOLDING_KEY, *_TIME_ORDER, "quantity_executed", "execution_price"
    )


def _compute_lot_boundaries(trades: DataFrame, arrange: Partitioner) -> DataFrame:
    """Return the start ``position`` of each purchased ``lot`` and both boundaries of each sale."""
    is_sale = F.col("is_sale")
    quantity = F.col("quantity_executed")
    price = F.col("execution_price")
    deltas = {
        "bought": F.when(~is_sale, quantity).cast(_RUNNING_SHARES_TYPE),
        "paid": F.when(~is_sale, quantity * price).cast(_RUNNING_COST_TYPE),
        "sold": F.when(is_sale, quantity).cast(_RUNNING_SHARES_TYPE),
    }
    df = arrange(trades, _TIME_ORDER).withColumns(deltas)
    df = with_preceding_aggregates(
        df, HOLDING_KEY, _TIME_ORDER, sums={f"{name}_before": name for name in deltas}
    )

    # The cumulative unmatched quantity is the running maximum of sales in excess of purchases.
    bought_before = F.col("bought_before")
    sold_before = F.col("sold_before")
    df = df.withColumn("excess", sold_before + F.col("sold") - bought_before)
    df = with_preceding_aggregates(
        df, HOLDING_KEY, _TIME_ORDER, maxima={"worst_excess": "excess"}
    )
    sale_start = sold_before - F.greatest("worst_excess", F.lit(0))
    matched = F.least(quantity, bought_before - sale_start)
    boundaries = F.when(is_sale, F.array(sale_start, sale_start + matched)).otherwise(
        F.array(bought_before)
    )
    return df.select(
        *trades.columns,
        matched.cast(QUANTITY).alias("matched_quantity"),
        (quantity - matched).cast(QUANTITY).alias("unmatched_quantity"),
        F.when(~is_sale, F.struct(bought_before, "paid_before", price)).alias("lot"),
        F.posexplode(boundaries).alias("edge", "position"),
    )


def _compute_sale_gains(trades: DataFrame, arrange: Partitioner) -> DataFrame:
    boundaries = arrange(_compute_lot_boundaries(trades, arrange), _POSITION_ORDER)
    sale_boundaries = with_preceding_aggregates(
        boundaries, HOLDING_KEY, _POSITION_ORDER, maxima={"last": "lot"}
    ).filter("is_sale")
    lot_offset = (F.col("position") - F.col("last.bought_before")).cast(QUANTITY)
    cumulative_cost = F.col("last.paid_before") + lot_offset * F.col(
        "last.execution_price"
    )
    cost = sum_or_zero(
        F.when(F.col("edge") == 0, F.negative(cumulative_cost)).otherwise(
            cumulative_cost
        )
    )

    sale_columns = [
        "id",
        *HOLDING_KEY,
        "execution_date",
        "matched_quantity",
        "unmatched_quantity",
    ]
    proceeds = value_at_price(F.col("matched_quantity"), F.col("execution_price"))
    sale_costs = sale_boundaries.groupBy(*sale_columns, "execution_price").agg(
        cost.alias("cost")
    )
    gain = proceeds - F.col("cost")
    return sale_costs.select(
        *sale_columns, "cost", proceeds.alias("proceeds"), gain.alias("gain")
    )
