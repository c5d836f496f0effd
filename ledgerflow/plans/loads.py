"""Load a single table: quarantine invalid rows, then deduplicate and store the valid ones.

The target table is the only record of what has been loaded, so loads are idempotent and
late-arriving rows are accepted regardless of age.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import timestamp_ntz_literal
from ledgerflow.operators.columns import union_all
from ledgerflow.operators.merge import select_new_rows
from ledgerflow.plans.channels import Channel, FeedWindow
from ledgerflow.plans.failures import log_failure, describe_unreadable_paths
from ledgerflow.plans.quarantine import evidence, quarantine
from ledgerflow.schemas import source_columns
from ledgerflow.session import run_in_parallel, materialize, release_stages
from ledgerflow.sources.dataset import Tables
from ledgerflow.sources.feed import FEED_LOOKBACK_DAYS
from ledgerflow.sources.outcome import (
    UNREADABLE_FILE,
    accepted,
    is_delivery_failure,
    is_rejected,
    rejected,
    with_lineage_columns,
)
from ledgerflow.warehouse import Table, Warehouse
from ledgerflow.warehouse.catalog import TABLES
from ledgerflow.warehouse.inserts import insert_new, upsert_batch
from ledgerflow.warehouse.maintenance import compact_small_writes

log = logging.getLogger(__name__)

# Columns to overwrite when an id already exists, by table. All other tables are append-only.
UPSERT_COLUMNS = {"crypto_wallets": ("balance", "balance_eur", "synced_at")}
# Columns that identify a row's source. They are recorded with every inserted row.
SOURCE_KEY = ("kind", "source_id")
# A load first compacts the small writes of earlier loads once this many have accumulated.
WRITES_BEFORE_MERGE = 16


class CheckedBatch(NamedTuple):
    """The validated rows from one channel, with row counts by outcome."""

    channel: Channel
    rows: DataFrame
    accepted_count: int
    rejected_count: int
    failure_count: int
    unreadable_count: int

    def tally(self) -> DataFrame:
        """Materialize a small summary of the ``loaded`` count per source and of each failure."""
        failure = F.when(
            is_delivery_failure(), F.col("evidence").dropFields(*SOURCE_KEY)
        ).alias("failure")
        counts_df = self.rows.groupBy(*SOURCE_KEY, failure).agg(
            F.count_if(F.isnull("reason")).alias("n")
        )
        return materialize(
            counts_df.select(*SOURCE_KEY, F.col("n").alias("loaded"), "failure.*")
        )

    def errors(self) -> list[str]:
        """Return error messages for the paths that could not be read."""
        if not self.unreadable_count:
            return []
        unreadable_df = self.rows.filter(F.col("reason") == UNREADABLE_FILE).select(
            "evidence.*"
        )
        return describe_unreadable_paths(self.channel.kind, unreadable_df)


class InsertResult(NamedTuple):
    """The rows inserted into a table, with their ``SOURCE_KEY`` columns, and the row count."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a load. Each ``loaded`` row was inserted, skipped or used for an update.

    ``rows_before`` and ``rows_after`` are None if the entire load failed.
    """

    table_name: str
    rows_before: int | None = None
    loaded: int = 0
    inserted: int = 0
    skipped: int = 0
    updated: int = 0
    rows_after: int | None = None
    rejected: int = 0
    errors: tuple[str, ...] = ()


class LoadResult(NamedTuple):
    """A completed load whose batches are still staged, with the error of each failed channel."""

    target: str
    rows_before: int
    batches: Sequence[CheckedBatch]
    inserted: InsertResult
    failed: Mapping[Channel, str]
    tallies: Sequence[DataFrame] = ()

    def counts(self) -> LoadCounts:
        """Log and return the load's row counts and errors."""
        loaded_count = sum(batch.accepted_count for batch in self.batches)
        duplicate_count = loaded_count - self.inserted.count
        updated_count = duplicate_count if self.target in UPSERT_COLUMNS else 0
        read_errors = [message for batch in self.batches for message in batch.errors()]
        counts = LoadCounts(
            table_name=self.target,
            rows_before=self.rows_before,
            loaded=loaded_count,
            inserted=self.inserted.count,
            skipped=duplicate_count - updated_count,
            updated=updated_count,
            rows_after=self.rows_before + self.inserted.count,
            rejected=sum(batch.rejected_count for batch in self.batches),
            errors=(*sorted(self.failed.values()), *read_errors),
        )
        log.info("%s", counts)
        return counts


def load(
    warehouse: Warehouse,
    raw: Tables,
    channels: Sequence[Channel],
    run_time: datetime,
    feed_days: int = FEED_LOOKBACK_DAYS,
) -> LoadCounts:
    """Load the raw input of ``channels``, in the given order, into their shared target table."""
    with loading(warehouse, raw, channels, run_time, feed_days) as result:
        return result.counts()


@contextmanager
def loading(
    warehouse: Warehouse,
    raw: Tables,
    channels: Sequence[Channel],
    run_time: datetime,
    feed_days: int = FEED_LOOKBACK_DAYS,
    by_source: bool = False,
) -> Iterator[LoadResult]:
    """Run :func:`load` and keep its batches staged for reporting until the context exits.

    With ``by_source``, per-source counts are also computed for each batch, and a failing channel
    is reported while the remaining channels are still loaded.
    """
    (target,) = {channel.target for channel in channels}
    table = warehouse.table(target)
    window = FeedWindow(run_time.date(), feed_days)
    channel_errors = {}
    with ExitStack() as stack:

        def stage_channel(channel: Channel) -> CheckedBatch | None:
            try:
                return stack.enter_context(held(channel, channel.check(raw, window)))
            except Exception as error:
                if not by_source:
                    raise
                channel_errors[channel] = log_failure(channel.kind, error)
                return None

        jobs = [table.count, *(partial(stage_channel, channel) for channel in channels)]
        rows_before, *staging_results = run_in_parallel(warehouse.spark, jobs)
        batches = [batch for batch in staging_results if batch]
        jobs = [partial(store, warehouse, target, batches, run_time)]
        jobs += [batch.tally for batch in batches if by_source]
        inserted, *source_counts = run_in_parallel(warehouse.spark, jobs)
        table.note_count(rows_before + inserted.count)
        yield LoadResult(
            target, rows_before, batches, inserted, channel_errors, source_counts
        )


def simulate_load(
    existing_df: DataFrame,
    raw: Tables,
    channels: Sequence[Channel],
    run_time: datetime,
    feed_days: int = FEED_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the rows an append-only table would contain after :func:`load`, without writing.

    ``existing_df`` may be projected down to the id and the columns of interest.
    """
    window = FeedWindow(run_time.date(), feed_days)
    accepted_by_channel = {
        channel: accepted(channel.check(raw, window)) for channel in channels
    }
    incoming_df, order_by = _union_with_arrival_order(accepted_by_channel, run_time)
    projected_df = incoming_df.select(*existing_df.columns, *order_by)
    return existing_df.unionByName(
        select_new_rows(projected_df, existing_df, "id", order_by)
    )


@contextmanager
def held(channel: Channel, checked: DataFrame) -> Iterator[CheckedBatch]:
    """Stage the columns a load needs from the validated rows, so the input is parsed only once.

    Caching would not guarantee this: when loads run concurrently, Spark fails to match the cached
    plan for JSON pages and silently re-parses them on every use.
    """
    columns = [
        *source_columns(TABLES[channel.target].schema),
        *channel.order,
        *SOURCE_KEY,
        "reason",
    ]
    evidence_column = F.when(F.isnotnull("reason"), evidence(channel)).alias("evidence")
    staged_df = materialize(
        with_lineage_columns(checked).select(*columns, evidence_column)
    )
    try:
        is_unreadable = F.col("reason") == UNREADABLE_FILE
        outcome_conditions = (
            F.isnull("reason"),
            is_rejected(),
            is_delivery_failure(),
            is_unreadable,
        )
        yield CheckedBatch(
            channel,
            staged_df,
            *staged_df.agg(*map(F.count_if, outcome_conditions)).first(),
        )
    finally:
        release_stages(staged_df)


def store(
    warehouse: Warehouse, target: str, batches: Sequence[CheckedBatch], time: datetime
) -> InsertResult:
    """Write accepted rows to ``target`` and rejected rows to quarantine, creating missing tables."""
    table = warehouse.table(target)
    table.create()
    jobs = [
        partial(_merge_batches, table, UPSERT_COLUMNS.get(target, ()), batches, time)
    ]
    for batch in batches:
        rejected_df = rejected(batch.rows).select("evidence.*")
        warehouse.table(batch.channel.quarantine).create()
        if batch.rejected_count:
            jobs.append(
                partial(quarantine, warehouse, batch.channel, rejected_df, time)
            )
    return run_in_parallel(warehouse.spark, jobs)[0]


def _merge_batches(
    table: Table,
    refresh: Sequence[str],
    batches: Sequence[CheckedBatch],
    time: datetime,
) -> InsertResult:
    """Insert the first row of each new id and update the ``refresh`` columns of existing ids."""
    empty_result = InsertResult(table.scan([], SOURCE_KEY), 0)
    accepted_count = sum(batch.accepted_count for batch in batches)
    if not accepted_count:
        return empty_result
    compact_small_writes(table, WRITES_BEFORE_MERGE)
    accepted_by_channel = {batch.channel: accepted(batch.rows) for batch in batches}
    incoming_df, order_by = _union_with_arrival_order(accepted_by_channel, time)
    if refresh:
        write = upsert_batch(
            table, incoming_df, order_by, accepted_count, refresh, SOURCE_KEY
        )
    else:
        write = insert_new(table, incoming_df, order_by, accepted_count, SOURCE_KEY)
    inserted_df = table.scan([table.path(write)], SOURCE_KEY).filter(
        F.isnotnull("kind")
    )
    if inserted_count := inserted_df.count():
        return InsertResult(inserted_df, inserted_count)
    if not refresh:
        table.withdraw(write)
    return empty_result


def _union_with_arrival_order(
    accepted_by_channel: Mapping[Channel, DataFrame], run_time: datetime
) -> tuple[DataFrame, list[str]]:
    """Return the union of all channels' rows with ``synced_at`` set, and its ordering columns."""
    channel_dfs = [
        df.select(
            *source_columns(TABLES[channel.target].schema),
            *SOURCE_KEY,
            timestamp_ntz_literal(run_time).alias("synced_at"),
            F.lit(index).alias("channel_no"),
            *channel.order,
        )
        for index, (channel, df) in enumerate(accepted_by_channel.items())
    ]
    return union_all(channel_dfs), [
        "channel_no",
        *(name for channel in accepted_by_channel for name in channel.order),
    ]
