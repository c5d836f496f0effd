"""Load every enabled source into the warehouse in a single idempotent run."""

from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans.channels import (
    BANK_CSV,
    BANK_FEED,
    BROKER_CSV,
    TRADES,
    WALLETS,
    Channel,
)
from ledgerflow.plans.failures import log_failure
from ledgerflow.plans.loads import (
    SOURCE_KEY,
    InsertResult,
    LoadCounts,
    LoadResult,
    loading,
)
from ledgerflow.plans.source_report import record_source_status
from ledgerflow.reports.summary import warehouse_summary
from ledgerflow.schemas import SYNC_RUNS, SYNC_SOURCES
from ledgerflow.session import run_in_parallel, create_local_dataframe
from ledgerflow.sources.dataset import Tables
from ledgerflow.sources.feed import FEED_LOOKBACK_DAYS
from ledgerflow.warehouse import Warehouse

SYNCED_TABLES = (
    "crypto_trades",
    "crypto_wallets",
    "bank_transactions",
    "securities_orders",
)


@dataclass(frozen=True)
class SyncResult:
    """Per-load counts (as a list and a DataFrame), per-source status, and a warehouse summary."""

    loads: list[LoadCounts]
    counts: DataFrame
    sources: DataFrame
    summary: DataFrame

    @property
    def errors(self) -> list[str]:
        """One error message for each failed source or load."""
        return [error for counts in self.loads for error in counts.errors]


def sync(
    spark: SparkSession,
    sources: Tables,
    location: str,
    run_time: datetime,
    *,
    exchange: bool = True,
    feed: bool = True,
    feed_days: int = FEED_LOOKBACK_DAYS,
) -> SyncResult:
    """Load the raw tables in ``sources`` into the warehouse at ``location``.

    Bank and broker exports are always loaded; the ``exchange`` and the bank ``feed`` can be
    disabled. The loads write to different tables and run in parallel, and a failed load does not
    stop the others. The run is recorded per table in ``sync_runs`` and per source in
    ``sync_sources``, with failures in ``sync_failures``. To recover from a crash, rerun the sync:
    it writes only the rows that are still missing.
    """
    warehouse = Warehouse(spark, location)
    warehouse.set_up()
    channel_groups = [[TRADES], [WALLETS]] if exchange else []
    channel_groups += [[BANK_CSV, BANK_FEED] if feed else [BANK_CSV], [BROKER_CSV]]

    def run_load(channels: list[Channel]) -> tuple[LoadResult, LoadCounts]:
        try:
            with loading(
                warehouse, sources, channels, run_time, feed_days, True
            ) as result:
                return result, result.counts()
        except Exception as error:
            target = channels[0].target
            message = log_failure(target, error)
            empty_insert = InsertResult(warehouse.table(target).scan([], SOURCE_KEY), 0)
            result = LoadResult(
                target, 0, [], empty_insert, dict.fromkeys(channels, message)
            )
            return result, LoadCounts(target, errors=(message,))

    results = run_in_parallel(
        spark, [partial(run_load, channels) for channels in channel_groups]
    )
    load_results, load_counts = map(list, zip(*results, strict=True))
    try:
        source_status = record_source_status(
            warehouse, sources["source_registry"], load_results, run_time
        )
    except Exception as error:
        source_status = create_local_dataframe(spark, SYNC_SOURCES)
        errors = (*load_counts[-1].errors, log_failure("sync_sources", error))
        load_counts[-1] = replace(load_counts[-1], errors=errors)
    counts_df = create_local_dataframe(
        spark,
        SYNC_RUNS,
        (asdict(counts) | {"run_time": run_time} for counts in load_counts),
    )
    warehouse.table("sync_runs").append(counts_df.coalesce(1))
    return SyncResult(
        load_counts, counts_df, source_status, warehouse_summary(spark, warehouse)
    )
