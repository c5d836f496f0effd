"""Split the pairwise comparisons within hash buckets into tiles of bounded size.

Members flagged ``resident`` must be compared with every other member of their bucket, while
non-residents (visitors) need not be compared with each other. A normal bucket is a single tile.
An oversized bucket is split into blocks, with one tile per pair of blocks to compare, so no task
holds the whole bucket and no comparison is missed. Pairs exist only as a matrix within a tile;
they are never materialized as rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.tasks import ColumnBatch, map_groups, map_slices
from ledgerflow.session import materialize

TILE_KEY = ("bucket", "low_block", "high_block")


def prune_singleton_buckets(entries_df: DataFrame) -> DataFrame:
    """Drop nearly all entries in single-entry buckets (the common case) and keep all others.

    This is the only shuffle of the full set of entries. They are range-partitioned by ``bucket``
    and ``id``, so an oversized bucket is spread across many tasks.
    """

    def drop_singletons(batch: pa.RecordBatch) -> ColumnBatch:
        same_bucket = np.diff(batch["bucket"].to_numpy()) == 0
        return batch.filter(
            np.append(True, same_bucket) | np.append(same_bucket, True)
        ).columns

    sorted_df = entries_df.repartitionByRange("bucket", "id").sortWithinPartitions(
        "bucket"
    )
    return materialize(
        map_slices(sorted_df, drop_singletons, entries_df.schema.toDDL())
    )


def assign_tiles(
    members_df: DataFrame, loads_df: DataFrame, block_load: int
) -> DataFrame:
    """Replicate each member to all its tiles, adding its ``block`` and the ``TILE_KEY`` columns.

    ``members_df`` has ``bucket``, ``id`` and ``resident``. ``loads_df`` has one row per bucket to
    process, with the ``resident_load`` and ``visitor_load`` of its members. ``block_load`` is the
    target load per block. ``tile_no`` numbers the tiles of a bucket consecutively from 0.
    """
    is_oversized = F.col("resident_load") + F.col("visitor_load") > 2 * block_load
    block_counts_df = loads_df.select(
        "bucket",
        F.when(is_oversized, F.ceil(F.col("resident_load") / block_load))
        .otherwise(1)
        .alias("own"),
        F.when(is_oversized, F.ceil(F.col("visitor_load") / block_load))
        .otherwise(0)
        .alias("guest"),
    )

    def hash_to_block(block_count_col: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(block_count_col))

    in_resident_block = F.col("resident") | (F.col("guest") == 0)
    block = F.when(in_resident_block, hash_to_block("own")).otherwise(
        F.col("own") + hash_to_block("guest")
    )
    n_paired_blocks = F.col("own") + F.when(
        in_resident_block, F.col("guest")
    ).otherwise(0)
    replicated_df = lookup_join(members_df, block_counts_df, ["bucket"]).select(
        *members_df.columns,
        "own",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)).alias("partner"),
    )
    block_pair = "block", "partner"
    tile_key_cols = {
        "low_block": F.least(*block_pair),
        "high_block": F.greatest(*block_pair),
    }
    # Resident block pairs form a triangular matrix, and each visitor block adds a full-width row.
    triangle_rows = F.least("high_block", "own")
    row_offset = F.shiftright(triangle_rows * (triangle_rows + 1), 1) + (
        F.col("high_block") - triangle_rows
    ) * F.col("own")
    tiles_df = replicated_df.withColumns(tile_key_cols).withColumn(
        "tile_no", row_offset + F.col("low_block")
    )
    return tiles_df.drop("partner", "own")


def map_tiles(
    tiles_df: DataFrame,
    func: Callable[[dict[str, np.ndarray]], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile.

    A bucket's tiles are assigned to tasks round-robin. Hash partitioning would put several on the
    same task and cause skew, since the tiles of an oversized bucket are by far the most expensive.
    """
    return map_groups(
        tiles_df, TILE_KEY, func, schema, turn=F.hash("bucket") + F.col("tile_no")
    )


def get_tile_pairs(
    tile: dict[str, np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a mask selecting each pair to compare once."""
    low_block = tile["low_block"][0]
    high_block = tile["high_block"][0]
    left = np.flatnonzero(tile["block"] == low_block)
    right = np.flatnonzero(tile["block"] == high_block)
    pair_mask = tile["resident"][left, None] | tile["resident"][right]
    if low_block == high_block:
        pair_mask &= left[:, None] < right
    return left, right, pair_mask
