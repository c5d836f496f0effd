"""Reprocess quarantined export records from the raw data stored in the quarantine table."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import timestamp_ntz_literal
from ledgerflow.operators.columns import union_all
from ledgerflow.operators.joins import lookup_join
from ledgerflow.plans.channels import BANK_CSV, BROKER_CSV, Channel
from ledgerflow.plans.loads import held, store
from ledgerflow.schemas import REJECTED_ROWS, source_columns
from ledgerflow.session import run_in_parallel, materialize
from ledgerflow.sources.bank import check_bank_records
from ledgerflow.sources.broker import check_order_records
from ledgerflow.sources.layouts import BANK_EXPORTS, BROKER_EXPORTS
from ledgerflow.sources.outcome import accepted
from ledgerflow.warehouse import Warehouse

# Per channel: the validation function, the default format, and the alternate-separator format.
_REPLAY_CONFIGS = {
    BANK_CSV: (check_bank_records, BANK_EXPORTS, replace(BANK_EXPORTS, separator=";")),
    BROKER_CSV: (
        check_order_records,
        BROKER_EXPORTS,
        replace(BROKER_EXPORTS, separator=","),
    ),
}


def replay_quarantine(
    warehouse: Warehouse, registry: DataFrame, run_time: datetime
) -> DataFrame:
    """Revalidate all records in ``rejected_rows``, load the valid ones, and return the outcomes.

    A record passes if its source's layout in ``registry`` has since been fixed, or if its file
    uses the alternate separator (detected by a header that contains only that separator). It is
    then ``inserted``, or ``skipped`` if its id is already stored or duplicates an earlier record,
    and moves to ``recovered_rows``. All other records stay ``rejected``. Rows are written before
    they are removed from quarantine, so an interrupted replay is safe to rerun.
    """
    quarantine_table = warehouse.table("rejected_rows")
    quarantined = quarantine_table.read().withColumnRenamed("id", "reject_id")
    jobs = [
        partial(
            _retry_rejected_records, warehouse, quarantined, registry, run_time, channel
        )
        for channel in _REPLAY_CONFIGS
    ]
    retried = union_all(run_in_parallel(warehouse.spark, jobs))
    reason = F.when(F.isnull("id"), F.coalesce("new_reason", "reason"))
    outcome = F.coalesce("outcome", F.lit("rejected"))
    outcomes = quarantined.join(retried, "reject_id", "left")
    outcomes = materialize(outcomes.withColumns({"reason": reason, "outcome": outcome}))

    recovered = outcomes.filter(F.isnotnull("id")).withColumnRenamed("id", "stored_id")
    if not recovered.isEmpty():
        audit_rows = recovered.withColumns(
            {"id": F.col("reject_id"), "synced_at": timestamp_ntz_literal(run_time)}
        )
        recovered_table = warehouse.table("recovered_rows")
        recovered_table.append(
            audit_rows.join(recovered_table.read(), "id", "left_anti")
        )
        quarantine_table.replace(
            outcomes.filter(F.isnull("id")).withColumn("id", F.col("reject_id"))
        )
    return outcomes.select("kind", "record_id", "source_id", "outcome", "id", "reason")


def _retry_rejected_records(
    warehouse: Warehouse,
    waiting: DataFrame,
    registry: DataFrame,
    time: datetime,
    channel: Channel,
) -> DataFrame:
    """Revalidate one channel's quarantined records and load the valid ones.

    Returns ``(reject_id, id, outcome, new_reason)`` for each record whose source is still active.
    """
    validate, default_format, alt_format = _REPLAY_CONFIGS[channel]
    records = waiting.filter(F.col("kind") == channel.kind).drop(
        "kind", "reason", "synced_at"
    )
    header = F.coalesce("header_text", F.lit(""))
    uses_alt_separator = header.contains(alt_format.separator) & ~header.contains(
        default_format.separator
    )
    parsed_dfs = [
        validate(records.filter(~uses_alt_separator), registry, default_format)
    ]
    parsed_dfs.append(
        validate(records.filter(uses_alt_separator), registry, alt_format)
    )
    required_columns = {
        *source_columns(warehouse.table(channel.target).spec.schema),
        *REJECTED_ROWS.names,
    }
    validated = materialize(
        union_all(parsed_dfs).select(
            "reject_id", *sorted(required_columns - {"synced_at"})
        )
    )

    with held(channel, accepted(validated)) as batch:
        inserted = store(warehouse, channel.target, [batch], time).rows
    new_records = accepted(validated).join(inserted, "id", "left_semi")
    first_per_id = new_records.groupBy("id").agg(
        F.min_by("reject_id", "record_id").alias("first")
    )
    is_valid = F.isnull("reason")
    outcome = F.when(F.col("first") == F.col("reject_id"), "inserted").when(
        is_valid, "skipped"
    )
    return lookup_join(validated, first_per_id, ["id"], "left").select(
        "reject_id",
        F.when(is_valid, F.col("id")).alias("id"),
        outcome.alias("outcome"),
        F.col("reason").alias("new_reason"),
    )
