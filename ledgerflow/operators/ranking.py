"""Top-N ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rank_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ascending ``order_by``, with a 1-based ``place`` column.

    Each task keeps only its local top rows, so the full input is neither sorted nor shuffled.
    """
    keyed_df = df.select(F.struct(*order_by).alias("rank"), F.struct("*").alias("row"))
    top_df = keyed_df.orderBy("rank").limit(n)
    collected_df = top_df.agg(
        F.sort_array(F.collect_list(F.struct("rank", "row"))).alias("best")
    )
    place = (F.col("pos") + 1).alias("place")
    return collected_df.select(F.posexplode("best")).select(place, "col.row.*")
