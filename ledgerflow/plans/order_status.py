"""Track the latest state of each order. The order table itself keeps the first-seen state."""

from datetime import datetime

from pyspark.sql import DataFrame

from ledgerflow.functions.dates import timestamp_ntz_literal
from ledgerflow.operators.merge import deduplicate_by_key, upsert
from ledgerflow.schemas import SECURITIES_ORDERS
from ledgerflow.sources.broker import ORDER_STATE_COLUMNS
from ledgerflow.warehouse import Warehouse


def merge_order_states(
    warehouse: Warehouse,
    stored_df: DataFrame,
    exported_df: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Upsert each order's latest accepted export row into ``current_orders`` and return the table.

    Orders in ``stored_df`` that are missing from the table are added first. The ``action`` column
    records what this run did to each order.
    """
    table = warehouse.table("current_orders")
    current_df = table.read().drop("action")
    existing_df = current_df.unionByName(stored_df.join(current_df, "id", "left_anti"))

    value_columns = [name for name in SECURITIES_ORDERS.names if name != "id"]
    incoming_df = exported_df.withColumn(
        "synced_at", timestamp_ntz_literal(run_time)
    ).select("id", "record_id", *value_columns)
    latest_df = deduplicate_by_key(
        incoming_df, "id", ["record_id"], from_last=value_columns
    )
    table.replace(upsert(existing_df, latest_df, "id", ORDER_STATE_COLUMNS))
    return table.read()
