"""Compact and clean up the small files left by frequent loads, without changing any rows."""

import logging
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame

from ledgerflow.schemas import MAINTENANCE_REPORT
from ledgerflow.session import run_in_parallel, create_local_dataframe
from ledgerflow.warehouse.catalog import TABLES, Warehouse
from ledgerflow.warehouse.table import ADD, DELTA, REPLACE, Table, Write

log = logging.getLogger(__name__)

SMALL_WRITE_BYTES = 256 * 1024**2
# Compact the whole table once deltas exceed this fraction of its size.
_DELTA_COMPACTION_RATIO = 0.2


def maintain(warehouse: Warehouse) -> DataFrame:
    """Compact every table and remove unused directories. No other job may run concurrently.

    Returns each table's file count and size before and after. Compaction commits atomically and
    nothing is deleted until it does, so the job can safely be interrupted at any point. Only
    directories written by the current process are deleted. Those from earlier runs are listed in
    ``left_to_delete`` for the storage owner to remove.
    """
    names = [name for name in TABLES if name in warehouse]
    jobs = [partial(_maintain_table, name, warehouse.table(name)) for name in names]
    return create_local_dataframe(
        warehouse.spark, MAINTENANCE_REPORT, run_in_parallel(warehouse.spark, jobs)
    )


def compact_small_writes(table: Table, min_writes: int = 2) -> None:
    """Merge each group of at least ``min_writes`` consecutive small writes with the same mode.

    Large writes are only rewritten when deltas exceed the compaction ratio, which amortizes the
    cost of a full compaction over the loads that wrote those deltas.
    """
    writes = table.writes()
    if len(writes) < min_writes:
        return
    sizes = {write: table.storage.usage(table.path(write))[1] for write in writes}
    delta_bytes = sum(size for write, size in sizes.items() if write.mode == DELTA)
    if delta_bytes > _DELTA_COMPACTION_RATIO * sum(sizes.values()):
        table.compact()
        return

    def get_merge_mode(write: Write) -> str | None:
        mode = ADD if write.mode == REPLACE else write.mode
        return mode if sizes[write] < SMALL_WRITE_BYTES else None

    for mode, group in [
        (mode, list(group)) for mode, group in groupby(writes, get_merge_mode)
    ]:
        if mode and len(group) >= min_writes:
            table.merge(group)


def _maintain_table(name: str, table: Table) -> dict[str, object]:
    files_before, bytes_before = table.storage.usage(table.location)
    compact_small_writes(table)
    undeleted = [
        path for path in table.unused_folders() if not table.storage.remove_own(path)
    ]
    files_after, bytes_after = table.storage.usage(table.location)
    log.info("%s went from %d to %d files", name, files_before, files_after)
    return {
        "table_name": name,
        "files_before": files_before,
        "bytes_before": bytes_before,
        "files_after": files_after,
        "bytes_after": bytes_after,
        "left_to_delete": undeleted,
    }
