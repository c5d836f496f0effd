"""Helpers for tuning the partition count to the input size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's file splits are at least 4 MB and never divide a Parquet row group, which can reach
# 128 MB. However, parsing as little as 128 KB already justifies a separate task.
_MIN_SPLIT_BYTES = 4 * 1024**2
_MAX_ROW_GROUP_BYTES = 128 * 1024**2
_MIN_BYTES_PER_TASK = 128 * 1024
# Spark reports an unknown size as a value in the exabyte range.
_UNKNOWN_SIZE = 2**56


def size_in_bytes(df: DataFrame) -> int:
    """Return the size of the files read by a plain scan, or 0 if Spark has no estimate."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size if size < _UNKNOWN_SIZE else 0


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table ahead of expensive work if its scan would leave most cores idle.

    Rows are hash-partitioned by the first column, which should be a key. Large tables are never
    shuffled.
    """
    size = size_in_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(cores, size // _MIN_BYTES_PER_TASK)
    if target_partitions < 2 or size >= cores * _MAX_ROW_GROUP_BYTES:
        return df
    nonempty_partitions = (
        df.select(F.spark_partition_id()).distinct().count()
        if size > _MIN_SPLIT_BYTES
        else 1
    )
    return (
        df.repartition(target_partitions, df.columns[0])
        if 2 * nonempty_partitions <= target_partitions
        else df
    )
