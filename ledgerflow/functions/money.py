"""Exact decimal arithmetic for money, prices and quantities.

Spark silently reduces the scale when a result's precision would exceed 38 digits. The products
here use low-precision or integer operands, so each value is rounded to cents exactly once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerflow.schemas import MONEY_TOTAL

_BIG_INTEGER_TYPE = "decimal(38,0)"


def total(value: Column | str, decimal_type: DecimalType = MONEY_TOTAL) -> Column:
    """Sum the non-null values, returning null if there are none."""
    return F.sum(value).cast(decimal_type)


def sum_or_zero(value: Column | str, decimal_type: DecimalType = MONEY_TOTAL) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(decimal_type)


def sum_expenses_and_income() -> list[Column]:
    """Sum negative ``amount`` values as ``expenses`` and positive ones as ``income``."""
    zero = F.lit(0)
    return [
        total(F.least("amount", zero)).alias("expenses"),
        total(F.greatest("amount", zero)).alias("income"),
    ]


def value_at_price(quantity: Column, price: Column) -> Column:
    """Multiply an aggregated quantity by a unit price and round to cents."""
    return (quantity.cast("decimal(25,8)") * price).cast(MONEY_TOTAL)


def value_at_mean_price(
    quantity: Column, price_sum: Column, price_count: Column
) -> Column:
    """Return ``quantity * price_sum / price_count`` rounded to cents, or null without prices.

    The mean is split into a quotient and a remainder to avoid overflow, even over billions of
    orders. Truncating the intermediate result to three decimal places cannot change how it
    rounds to cents.
    """
    scaled_quantity = (quantity * 10**8).cast(_BIG_INTEGER_TYPE)
    scaled_price_sum = (price_sum * 10**4).cast(_BIG_INTEGER_TYPE)
    quotient_term = scaled_quantity * _integer_divide(scaled_price_sum, price_count)
    remainder_term = _integer_divide(
        scaled_quantity * F.try_mod(scaled_price_sum, price_count), price_count
    )
    thousandths = _integer_divide(quotient_term + remainder_term, F.lit(10**9))
    return (thousandths / 1000).cast(MONEY_TOTAL)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating towards zero. Spark's ``div`` is limited to 64 bits."""
    return F.try_divide(dividend - F.try_mod(dividend, divisor), divisor).cast(
        _BIG_INTEGER_TYPE
    )
