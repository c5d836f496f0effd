"""Insert and upsert batches by id while minimizing table scans, shuffles and rewrites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.merge import select_new_rows, deduplicate_by_key
from ledgerflow.operators.partitions import size_in_bytes
from ledgerflow.warehouse.buckets import bucket_count, bucketed_ids
from ledgerflow.warehouse.probe import find_candidate_ids
from ledgerflow.warehouse.table import DATED, DELTA, Table, Write

# Maximum number of 8-byte id hashes to broadcast; their hash table takes roughly 200 MB.
BROADCAST_LIMIT = 4_000_000
_ESTIMATED_ROW_BYTES = 60
_ROWS_PER_FILE = 4_000_000


def insert_new(
    table: Table,
    batch: DataFrame,
    order: Sequence[str],
    batch_size: int,
    notes: Sequence[str] = (),
) -> Write:
    """Append the first row by ``order`` for each id in ``batch`` that is not yet in the table.

    ``batch_size`` is the batch's row count. If the table has an ``id_date``, the batch's ids must
    be derived from that column. ``notes`` lists metadata columns to write with the rows.
    """
    writes = table.writes()
    batch_bytes = batch_size * _ESTIMATED_ROW_BYTES
    existing_ids = find_candidate_ids(table, writes, batch, batch_size)
    if _should_broadcast_batch(batch_size, existing_ids):
        existing_ids = _prefilter_stored_rows(existing_ids, batch)
    elif buckets := max((write.buckets for write in writes), default=0):
        if size_in_bytes(existing_ids) > BROADCAST_LIMIT * _ESTIMATED_ROW_BYTES:
            other_writes = [write for write in writes if write.buckets != buckets]
            candidates_df = select_new_rows(
                batch,
                find_candidate_ids(table, other_writes, batch, batch_size),
                "id",
                order,
            )
            return _insert_into_buckets(table, candidates_df, buckets, notes)
    new_df, buckets = select_new_rows(batch, existing_ids, "id", order), bucket_count(
        batch_bytes
    )
    if buckets or not table.spec.id_date:
        return table.append(new_df, buckets, notes=notes)
    files_per_month = batch_size // _ROWS_PER_FILE + 1
    num_tasks = max(files_per_month, table.spark.sparkContext.defaultParallelism)
    salted_df = new_df.repartition(
        num_tasks, table.spec.id_month(), F.xxhash64("id") % files_per_month
    )
    return table.append(salted_df, mode=DATED, notes=notes)


def upsert_batch(
    table: Table,
    batch: DataFrame,
    order: Sequence[str],
    batch_size: int,
    update_cols: Sequence[str],
    notes: Sequence[str] = (),
) -> Write:
    """Insert new ids, and update ``update_cols`` of existing ids from their latest batch row.

    Only the batch's ids are written, as a delta. ``notes`` columns are kept for inserts only.
    """
    existing_df = table.read()
    if _should_broadcast_batch(batch_size, existing_df):
        existing_df = _prefilter_stored_rows(existing_df, batch)
    preserved_cols = existing_df.drop("id", *update_cols).columns
    lookup_df = existing_df.select("id", F.struct(*preserved_cols).alias("known"))
    changes = deduplicate_by_key(batch, "id", order, from_last=update_cols).join(
        lookup_df, "id", "left"
    )
    on_insert = {
        name: F.when(F.isnull("known"), F.col(name))
        for name in (*preserved_cols, *notes)
    }
    preserved = {
        name: on_insert[name].otherwise(F.col("known")[name]) for name in preserved_cols
    }
    return table.append(
        changes.withColumns(on_insert | preserved), mode=DELTA, notes=notes
    )


def _should_broadcast_batch(batch_size: int, existing_df: DataFrame) -> bool:
    """Return whether the batch fits the broadcast limit and is far smaller than ``existing_df``."""
    batch_bytes = batch_size * _ESTIMATED_ROW_BYTES
    return (
        batch_size <= BROADCAST_LIMIT and size_in_bytes(existing_df) > 10 * batch_bytes
    )


def _prefilter_stored_rows(existing_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep existing rows that may match a small batch, using a broadcast semi-join on id hashes."""
    hashes = F.broadcast(batch.select(F.xxhash64("id").alias("hash")))
    return existing_df.join(hashes, F.xxhash64("id") == F.col("hash"), "left_semi")


def _insert_into_buckets(
    table: Table, candidates_df: DataFrame, buckets: int, notes: Sequence[str]
) -> Write:
    """Append candidates whose ids are not in the bucketed writes, without shuffling the table.

    ``candidates_df`` must already exclude ids from writes with a different bucket count.
    """
    bucketed_writes = [
        write.name for write in table.writes() if write.buckets == buckets
    ]
    with bucketed_ids(
        table.spark, table.location, bucketed_writes, buckets
    ) as existing_ids:
        # Catalyst would push an anti-join below the repartition and then shuffle both sides.
        flagged_ids = existing_ids.withColumn("known", F.lit(True))
        joined_df = candidates_df.repartition(buckets, "id").join(
            flagged_ids, "id", "left"
        )
        return table.append(joined_df.filter(F.isnull("known")), buckets, notes=notes)
