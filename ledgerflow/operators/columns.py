"""Helpers for adding, casting and aligning DataFrame columns."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier so filters do not recompute them.

    Catalyst pushes a filter below the projection that defines its columns and inlines the whole
    expression once per reference. It cannot push such a filter below an outer generator, so the
    values are passed through one that yields exactly one row per input row.
    """
    column_names = ", ".join(columns)
    barrier_expr = f"inline_outer(array(struct({column_names})))"
    return rows.withColumns(columns).selectExpr(
        f"* EXCEPT ({column_names})", barrier_expr
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, in order and cast to its types."""
    return rows.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) {field.name}"
            for field in schema
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
