"""Record the status and failures of each source in a sync run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import timestamp_ntz_literal
from ledgerflow.operators.columns import union_all
from ledgerflow.plans.channels import TRADES, WALLETS, Channel
from ledgerflow.plans.loads import SOURCE_KEY, LoadResult
from ledgerflow.schemas import SOURCE_REGISTRY, SYNC_FAILURES
from ledgerflow.session import run_in_parallel, create_local_dataframe
from ledgerflow.sources.exchange import DEFAULT_SOURCE_ID
from ledgerflow.warehouse import Warehouse


def record_source_status(
    warehouse: Warehouse,
    registry: DataFrame,
    load_results: Sequence[LoadResult],
    run_time: datetime,
) -> DataFrame:
    """Append a run to ``sync_sources`` and ``sync_failures``, and return its ``sync_sources`` rows.

    A failure is an unreadable path, an invalid page, a feed response without accounts, or an
    error that aborted a whole channel. A source with failures is ``failed``, or ``partial`` if it
    also produced rows. A source without failures is ``ok``, or ``empty`` if it produced no rows.
    """
    spark = warehouse.spark
    run_timestamp = timestamp_ntz_literal(run_time)
    batches = [batch for result in load_results for batch in result.batches]
    channel_errors = {
        channel: error
        for result in load_results
        for channel, error in result.failed.items()
    }
    sources = _get_channel_sources(
        registry, [*(batch.channel for batch in batches), *channel_errors]
    )

    metrics_dfs = [df for result in load_results for df in result.tallies]
    for channel, error in channel_errors.items():
        failed_sources = sources.filter(F.col("kind") == channel.kind)
        metrics_dfs.append(failed_sources.withColumn("reason", F.lit(error)))
    metrics = union_all(
        [create_local_dataframe(spark, SYNC_FAILURES), *metrics_dfs]
    ).withColumn("run_time", run_timestamp)
    failures = metrics.filter(F.isnotnull("reason"))

    failure_location = F.coalesce(
        "file_path", F.concat(F.lit("document "), "document_id")
    )
    failure_message = F.when(
        F.isnotnull("reason"), F.concat_ws(" at ", "reason", failure_location)
    )
    events = [sources.withColumns({"loaded": F.lit(0), "inserted": F.lit(0)})]
    events.append(metrics.withColumn("failure", failure_message))
    for result in load_results:
        # Pre-aggregate, because the aggregation that picks a failure message sorts all input rows.
        events.append(
            result.inserted.rows.groupBy(*SOURCE_KEY).agg(
                F.count("*").alias("inserted")
            )
        )
    statuses = _compute_source_status(union_all(events)).withColumn(
        "run_time", run_timestamp
    )

    table = warehouse.table("sync_sources")
    jobs = [lambda: table.append(statuses)]
    if channel_errors or any(batch.failure_count for batch in batches):
        jobs.append(
            lambda: warehouse.table("sync_failures").append(failures.hint("rebalance"))
        )
    return table.read(run_in_parallel(spark, jobs)[:1])


def _get_channel_sources(registry: DataFrame, channels: Sequence[Channel]) -> DataFrame:
    """Return the channels' enabled sources, using a default for unregistered exchange channels."""
    kinds = [channel.kind for channel in channels]
    default_rows = [
        {"kind": channel.kind, "source_id": DEFAULT_SOURCE_ID, "enabled": True}
        for channel in (TRADES, WALLETS)
    ]
    default_sources = create_local_dataframe(
        registry.sparkSession, SOURCE_REGISTRY, default_rows
    )
    fallback_sources = default_sources.join(
        registry.select("kind").distinct(), "kind", "left_anti"
    )
    all_sources = union_all([registry, fallback_sources])
    return all_sources.filter(F.col("enabled") & F.col("kind").isin(kinds)).select(
        *SOURCE_KEY
    )


def _compute_source_status(events: DataFrame) -> DataFrame:
    counts = events.groupBy(*SOURCE_KEY).agg(
        F.zeroifnull(F.sum("loaded")).alias("loaded"),
        F.zeroifnull(F.sum("inserted")).alias("inserted"),
        F.count("failure").alias("failure_count"),
        F.min("failure").alias("example"),
    )
    has_failures = F.col("failure_count") > 0
    has_rows = F.col("loaded") > 0
    failure_status = F.when(has_rows, "partial").otherwise("failed")
    status = (
        F.when(has_failures, failure_status).when(has_rows, "ok").otherwise("empty")
    )
    error_template = "%s: %d failure(s), such as %s"
    error = F.format_string(error_template, "source_id", "failure_count", "example")
    return counts.withColumns({"status": status, "error": F.when(has_failures, error)})
