"""Helpers for selecting and joining documents with minimal shuffling of the text column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.partitions import size_in_bytes

# Maximum number of IDs to broadcast, about 64 MB as a hash table.
MAX_BROADCAST_IDS = 2_000_000
_TARGET_PARTITION_BYTES = 128 * 1024**2


def sanitize_text(column: str = "text") -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a sanitized, non-null string."""
    return documents_df.select(F.col("doc_id").cast("long"), sanitize_text())


def filter_by_ids(
    documents_df: DataFrame, ids_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep documents whose ID is in the single-column ``ids_df``, or drop them with ``left_anti``.

    This counts ``ids_df``, so it should be cheap to compute. Up to ``MAX_BROADCAST_IDS`` IDs are
    broadcast to avoid shuffling the documents; above that, both sides are shuffled.
    """
    join_keys_df = ids_df.toDF("doc_id")
    if join_keys_df.count() <= MAX_BROADCAST_IDS:
        join_keys_df = F.broadcast(join_keys_df)
    return documents_df.join(join_keys_df, "doc_id", how).select(
        *map(quoted, documents_df.columns)
    )


def drop_duplicate_rows(documents_df: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``text``. The text is shuffled only if there are duplicate IDs."""
    if documents_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return documents_df
    return documents_df.dropDuplicates(["doc_id", "text"])


def estimate_range_partitions(df: DataFrame) -> int:
    """Return the range partition count: the session's shuffle partitions, or more for large input."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions,
        min(size_in_bytes(df) // _TARGET_PARTITION_BYTES, 1000 * shuffle_partitions),
    )


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"
