"""Approximate aggregations over the full ledger that shuffle fixed-size sketches instead of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import truncate_to_month
from ledgerflow.reports.cash import expenses
from ledgerflow.reports.categories import DEFAULT_RULES, CategoryRules, categorize

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# This many counters keep the error in a payee's count below 0.03% of all payments.
_PAYEE_COUNTERS = 10_000


def estimate_distinct_counts(transactions: DataFrame) -> DataFrame:
    """Estimate distinct counterparts and active accounts per month, per year and overall.

    Yearly and overall estimates are computed by merging the monthly HyperLogLog sketches.
    """
    source_col_by_alias = {
        "counterpart_count": "counterpart",
        "bank_count": "bank_name",
    }
    # Hash the values first, because the sketch ignores empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(source_col), F.xxhash64(source_col)), _HLL_PRECISION
        ).alias(name)
        for name, source_col in source_col_by_alias.items()
    ]
    monthly_sketches = (
        transactions.filter(F.isnotnull("booking_date"))
        .groupBy(truncate_to_month("booking_date"))
        .agg(F.count("*").alias("transaction_count"), *sketches)
        .withColumn("year", F.trunc("month", "year"))
    )
    rollup_df = monthly_sketches.rollup("year", "month").agg(
        F.sum("transaction_count").alias("transaction_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in source_col_by_alias
        ),
    )
    level = (
        F.when(F.isnotnull("month"), "month")
        .when(F.isnotnull("year"), "year")
        .otherwise("all")
    )
    period_start = F.coalesce("month", "year").alias("period_start")
    return rollup_df.select(
        level.alias("level"), period_start, "transaction_count", *source_col_by_alias
    )


def estimate_expense_quantiles(
    transactions: DataFrame, rules: CategoryRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of absolute expenses per category and month."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        F.abs("amount"), list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        categorize(expenses(transactions).filter(F.isnotnull("booking_date")), rules)
        .groupBy("category", truncate_to_month("booking_date"))
        .agg(
            F.count("*").alias("expense_count"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def frequent_payees(transactions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return payees with at least ``min_share`` of all expense records, with approximate counts.

    Counts are never underestimated, so there are no false negatives, but a payee just below the
    threshold may be included.
    """
    if min_share < 10 / _PAYEE_COUNTERS:
        raise ValueError(
            f"A share of {min_share} is too small to estimate; count it exactly."
        )
    num_counters = F.lit(_PAYEE_COUNTERS)
    top_k = F.call_function(
        "approx_top_k", F.col("counterpart"), num_counters, num_counters
    )
    summary = (
        expenses(transactions)
        .filter(F.isnotnull("counterpart"))
        .agg(top_k.alias("leading"), F.count("*").alias("total_count"))
    )
    exploded_top_k = F.inline("leading").alias("counterpart", "payment_count")
    payee_counts = summary.select(exploded_top_k, "total_count")
    return payee_counts.filter(
        F.col("payment_count") / F.col("total_count") >= min_share
    )
