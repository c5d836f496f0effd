"""A join for skewed input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` many-to-one to ``lookup_df``, tolerating heavy skew in the join key.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution splits
    the partitions of a hot key, but only if the join has its own shuffle on both sides and no
    downstream operator relies on its partitioning. Adding the key's hash to the join key ensures
    both, even next to an aggregation on the same key.
    """
    key_hash = F.xxhash64(*on)
    left_df = df.withColumn("_hash", key_hash)
    right_df = lookup_df.withColumn("_hash", key_hash)
    return left_df.join(right_df, [*on, "_hash"], how).drop("_hash")
