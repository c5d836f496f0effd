"""Rule-based transaction categorization and totals by category."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import truncate_to_month
from ledgerflow.functions.money import sum_expenses_and_income, total, sum_or_zero
from ledgerflow.reports.cash import expenses

# Maps each category, in order of precedence, to keywords matched as substrings of the payee name.
CategoryRules = Mapping[str, Sequence[str]]
DEFAULT_RULES: CategoryRules = {"Groceries": ("REWE", "EDEKA"), "Shopping": ("AMAZON",)}
DEFAULT_CATEGORY = "Other"


def first_matching_rule_index(name: Column, rules: CategoryRules) -> Column:
    """Return the index of the first rule with a keyword in ``name``, or ``len(rules)`` if none."""
    matches = [
        F.when(name.contains(keyword), index)
        for index, keywords in enumerate(rules.values())
        for keyword in keywords
    ]
    return F.coalesce(*matches, F.lit(len(rules)))


def categorize(
    transactions: DataFrame, rules: CategoryRules = DEFAULT_RULES
) -> DataFrame:
    """Add a ``category`` column from the first rule matching the counterpart (case-sensitive)."""
    rule_index = first_matching_rule_index(F.col("counterpart"), rules)
    return transactions.withColumn(
        "category", F.get(F.lit([*rules, DEFAULT_CATEGORY]), rule_index)
    )


def spending_by_category(
    transactions: DataFrame, rules: CategoryRules = DEFAULT_RULES
) -> DataFrame:
    """Return total expenses per category, highest spending first."""
    by_category = categorize(expenses(transactions), rules).groupBy("category")
    return by_category.agg(total("amount").alias("total")).orderBy("total", "category")


def cashflow_cube(
    transactions: DataFrame, rules: CategoryRules = DEFAULT_RULES
) -> DataFrame:
    """Build a cash flow cube over account, month and category for dashboards.

    The ``by_*`` flags distinguish subtotals from groups whose name or month is null. The data is
    pre-aggregated to the finest grain so that the cube does not expand every transaction into
    eight grouping sets.
    """
    dimensions = {
        "by_bank": "bank_name",
        "by_month": "month",
        "by_category": "category",
    }
    pre_aggregated = (
        categorize(transactions, rules)
        .groupBy("bank_name", truncate_to_month("booking_date"), "category")
        .agg(F.count("*").alias("transaction_count"), *sum_expenses_and_income())
    )
    measures = {
        "transaction_count": F.sum("transaction_count"),
        "expenses": sum_or_zero("expenses"),
        "income": sum_or_zero("income"),
        "net": sum_or_zero(F.col("expenses") + F.col("income")),
    }
    cube = pre_aggregated.cube(*dimensions.values()).agg(
        *((F.grouping(column) == 0).alias(flag) for flag, column in dimensions.items()),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return cube.select(*dimensions, *dimensions.values(), *measures)
