"""Incrementally refresh the monthly totals per account from the ledger."""

from pyspark.sql import functions as F

from ledgerflow.reports.cash import monthly_totals
from ledgerflow.warehouse import Warehouse
from ledgerflow.warehouse.maintenance import compact_small_writes

_COMPACTION_WRITE_THRESHOLD = 64


def refresh_monthly_totals(warehouse: Warehouse) -> None:
    """Aggregate new ledger rows into ``monthly_totals``. Late data can update any month.

    Each write to the totals is labeled with the last ledger write it includes. Only later ledger
    writes are read, and only the affected month partitions are overwritten. No rows are lost or
    double-counted if a job fails between updating the two tables. If the ledger has been
    rewritten past that label, the totals are fully recomputed.
    """
    ledger = warehouse.table("bank_transactions")
    totals = warehouse.table("monthly_totals")
    totals.create()
    writes = ledger.writes()
    last_labels = [write.label for write in totals.writes()[-1:]]
    offset = next(
        (i for i, write in enumerate(writes, 1) if write.label in last_labels), 0
    )
    if offset == len(writes):
        return
    new_df = monthly_totals(ledger.read(writes[offset:]))
    if not offset:
        totals.replace(new_df, writes[-1].label)
        return

    compact_small_writes(totals, _COMPACTION_WRITE_THRESHOLD)
    months = [month for (month,) in new_df.select("month").distinct().collect()]
    is_affected = F.coalesce(
        F.col("month").isin(months), F.isnull("month") & F.lit(None in months)
    )
    sums = [
        F.sum(name).alias(name) for name in ("transaction_count", "expenses", "income")
    ]
    df = (
        new_df.unionByName(totals.read().filter(is_affected))
        .groupBy("bank_name", "month")
        .agg(*sums)
    )
    totals.replace_partitions(df, label=writes[-1].label)
