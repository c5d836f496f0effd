"""Running sums and maxima with skew handling for keys that are too large for one task.

A plain window sends all rows of a key to one task, which is cheapest for non-skewed keys. Hot
keys are range-partitioned into consecutive blocks instead. Each row's result combines a window
over its own block with the aggregate of the preceding blocks, which needs only one row per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import lookup_join
from ledgerflow.session import materialize

BLOCK_COLUMN = "block"
# Keys with more rows than this are treated as hot keys.
HOT_KEY_ROW_THRESHOLD = 100_000

# Partitions rows for :func:`with_preceding_aggregates` according to a given sort order.
Partitioner = Callable[[DataFrame, Sequence[str]], DataFrame]


def apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Partitioner], DataFrame],
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Apply a per-key ``transform`` to regular and hot keys separately and union the results.

    The transform must call the partitioner it receives before scanning rows in a new sort order.
    The partitioner splits hot keys into blocks and is a no-op for other keys. ``rows`` is read
    more than once, and its keys must not be null.
    """
    hot_keys_df = (
        rows.groupBy(*keys)
        .count()
        .filter(F.col("count") > hot_key_threshold)
        .select(*keys)
    )
    if hot_keys_df.isEmpty():
        return transform(rows, _identity_partitioner)
    hot_keys_df = materialize(hot_keys_df)
    regular_result_df = transform(
        lookup_join(rows, hot_keys_df, keys, "left_anti"), _identity_partitioner
    )
    skewed_df = lookup_join(rows, hot_keys_df, keys, "left_semi")
    return regular_result_df.unionByName(
        transform(
            skewed_df, lambda df, order_by: assign_range_blocks(df, keys, order_by)
        )
    )


def assign_range_blocks(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``block`` number that is non-decreasing along ``order_by`` within each key.

    Blocks are sampled range partitions of similar size, so a hot key spans as many as it needs.
    The result is materialized because resampling could produce different boundaries.
    """
    partitioned_df = rows.repartitionByRange(*keys, *order_by)
    return materialize(partitioned_df.withColumn(BLOCK_COLUMN, F.spark_partition_id()))


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows of each key, computed per block if blocks exist.

    ``sums`` and ``maxima`` map output column names to source columns. For the first row of a key,
    sums are 0 and maxima are null. A sum keeps the data type of its source column, which must be
    wide enough to hold it.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregations = {name: (F.sum, source) for name, source in sums.items()}
    aggregations |= {name: (F.max, source) for name, source in maxima.items()}
    partition_columns = (
        [*keys, BLOCK_COLUMN] if BLOCK_COLUMN in rows.columns else list(keys)
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(*partition_columns)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    partial_aggs = {
        name: [agg_func(source).over(row_window)]
        for name, (agg_func, source) in aggregations.items()
    }

    if BLOCK_COLUMN in partition_columns:
        block_window = (
            Window.partitionBy(*keys)
            .orderBy(BLOCK_COLUMN)
            .rowsBetween(*preceding_frame)
        )
        block_aggs = []
        for name, (agg_func, source) in aggregations.items():
            block_aggs.append(agg_func(agg_func(source)).over(block_window).alias(name))
            partial_aggs[name].append(F.col(f"_carried.{name}"))
        rows = rows.join(
            rows.groupBy(*partition_columns).agg(
                F.struct(*block_aggs).alias("_carried")
            ),
            partition_columns,
        )

    results = {name: F.array_max(F.array(*partial_aggs[name])) for name in maxima}
    for name, source in sums.items():
        data_type = rows.schema[source].dataType
        first, *rest = (
            F.coalesce(expr, F.lit(0)).cast(data_type) for expr in partial_aggs[name]
        )
        results[name] = sum(rest, first).cast(data_type)
    return rows.withColumns(results).drop("_carried")


def _identity_partitioner(rows: DataFrame, _order: Sequence[str]) -> DataFrame:
    return rows
