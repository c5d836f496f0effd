"""Quarantine rejected records, deduplicated across runs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import timestamp_ntz_literal
from ledgerflow.plans.channels import Channel
from ledgerflow.schemas import source_columns
from ledgerflow.warehouse import Warehouse
from ledgerflow.warehouse.catalog import TABLES


def evidence(channel: Channel) -> Column:
    """Build a row's quarantine record as a struct, with an ``id`` hashed from position and content.

    Rows read from physical files are renumbered whenever files are added or removed, so the file
    offset is used as their position.
    """
    columns = [
        name
        for name in source_columns(TABLES[channel.quarantine].schema)
        if name != "id"
    ]
    sequence_column = "record_id" if "record_id" in columns else "document_id"
    stable_columns = [
        name
        for name in columns
        if name not in (sequence_column, "reason", "header_text")
    ]
    hash_input = F.struct(
        *stable_columns, F.coalesce("file_offset", sequence_column).alias("place")
    )
    return F.struct(*columns, F.md5(F.to_json(hash_input)).alias("id"))


def quarantine(
    warehouse: Warehouse, channel: Channel, rejects: DataFrame, time: datetime
) -> None:
    """Append :func:`evidence` records to quarantine, skipping any already there or recovered."""
    table = warehouse.table(channel.quarantine)
    existing_tables = [
        candidate
        for candidate in (table, warehouse.table("recovered_rows"))
        if candidate.writes()
    ]
    for existing_table in existing_tables:
        rejects = rejects.join(existing_table.read(), "id", "left_anti")
    if not (existing_tables and rejects.isEmpty()):
        table.append(
            rejects.withColumn("synced_at", timestamp_ntz_literal(time)).hint(
                "rebalance"
            )
        )
