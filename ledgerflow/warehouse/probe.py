"""Prune a table scan to the files that may contain a batch's ids.

Loads partition rows with date-based ids by month, so only the batch's months are scanned.
Imported rows, compacted rows and trades have no such guarantee about their dates. Large writes of
those rows get an exact id index, hash-partitioned into many small shards, so that a small batch
only has to read a few shards.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.warehouse.table import DATED, ID_MONTH, Table, Write

# Approximate number of bytes of a write covered by each index shard.
BYTES_PER_SHARD = 32 * 1024**2
_MAX_SHARDS = 2**16


def find_candidate_ids(
    table: Table, writes: Sequence[Write], batch: DataFrame, batch_size: int
) -> DataFrame:
    """Return a superset of the ids in ``writes`` that also occur in ``batch``."""

    @cache
    def get_batch_partitions(by_month: bool) -> set[int]:
        """Collect the batch's distinct months or shards, which stay bounded at any batch size."""
        partition_expr = table.spec.id_month() if by_month else _shard_id(_MAX_SHARDS)
        return {value for (value,) in batch.select(partition_expr).distinct().collect()}

    def list_partitions(root: str, column: str, values: set[int]) -> list[str]:
        existing = {
            partition for (partition,) in table.storage.matching(root, f"{column}=*")
        }
        return [
            f"{root}/{column}={value}"
            for value in values
            if f"{column}={value}" in existing
        ]

    paths = []
    for write in writes:
        if write.mode == DATED:
            paths += list_partitions(
                table.path(write), ID_MONTH, get_batch_partitions(True)
            )
        elif (n_shards := _get_shard_count(table, write)) > batch_size:
            shards = {shard % n_shards for shard in get_batch_partitions(False)}
            paths += list_partitions(
                _get_or_build_index(table, write, n_shards), "shard", shards
            )
        else:
            paths.append(table.path(write))
    return table.scan(paths).select("id")


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_shards))


def _get_shard_count(table: Table, write: Write) -> int:
    """Return the committed index's shard count, or a power of two based on the write's size."""
    for index_dir, _ in table.storage.matching(table.path(write), "_ids-*/_SUCCESS"):
        return int(index_dir.split("-")[1])
    target_shards = table.storage.usage(table.path(write))[1] // BYTES_PER_SHARD
    return min(1 << target_shards.bit_length(), _MAX_SHARDS)


def _get_or_build_index(table: Table, write: Write, n_shards: int) -> str:
    """Return the path to a write's id index, building the index on first use."""
    index_path = f"{table.path(write)}/_ids-{n_shards}"
    if not table.storage.exists(f"{index_path}/_SUCCESS"):
        ids = table.scan([table.path(write)]).select(
            "id", _shard_id(n_shards).alias("shard")
        )
        writer = ids.hint("rebalance", "shard").write.partitionBy("shard")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(index_path, mode="append")
    return index_path
