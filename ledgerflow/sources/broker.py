"""Parse broker CSV exports into typed orders."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_export_date
from ledgerflow.functions.ids import order_id
from ledgerflow.functions.numbers import parse_export_number
from ledgerflow.functions.text import or_default, strip
from ledgerflow.operators.columns import with_columns_no_pushdown
from ledgerflow.schemas import SECURITIES_ORDERS
from ledgerflow.sources.exports import record_rejection_rules, scan_exports
from ledgerflow.sources.layouts import BROKER_EXPORTS, ExportFormat
from ledgerflow.sources.outcome import any_null, first_rejection_reason

# Map each order column to the raw cell column it is parsed from.
TEXT_CELLS = {
    "security_name": "name_cell",
    "isin": "isin_cell",
    "wkn": "wkn_cell",
    "direction": "direction_cell",
    "order_type": "type_cell",
    "status": "status_cell",
}
NUMBER_CELLS = {
    "quantity": "quantity_cell",
    "quantity_executed": "filled_cell",
    "value": "value_cell",
    "execution_price": "price_cell",
}
DATE_CELLS = {"execution_date": "executed_cell", "created_date": "created_cell"}

# Columns that change when an order is executed or cancelled. The order id stays the same.
ORDER_STATE_COLUMNS = (
    "status",
    "quantity_executed",
    "value",
    "execution_price",
    "execution_date",
)


def check_order_records(
    records: DataFrame, registry: DataFrame, exports: ExportFormat = BROKER_EXPORTS
) -> DataFrame:
    """Parse and validate the records of all enabled brokers and assign content-based ids.

    The security name and ISIN are required. Open orders leave many cells blank, so unparseable
    numbers default to 0 and unparseable dates to null.
    """
    df = scan_exports(records, registry, exports)
    for columns in _parsing_steps():
        df = with_columns_no_pushdown(df, **columns)
    return df.withColumns(_order_columns())


@cache
def _parsing_steps() -> list[dict[str, Column]]:
    """Return two projections, as a single one would generate code too large for the JVM to compile."""
    text_columns = {
        name: or_default(strip(cell), "") for name, cell in TEXT_CELLS.items()
    }
    date_columns = {
        name: parse_export_date(cell, short_years=True)
        for name, cell in DATE_CELLS.items()
    }
    number_columns = {
        name: or_default(parse_export_number(cell), 0)
        for name, cell in NUMBER_CELLS.items()
    }
    return [text_columns | date_columns, number_columns]


@cache
def _order_columns() -> dict[str, Column]:
    cast_columns = {
        name: F.col(name).try_cast(SECURITIES_ORDERS[name].dataType)
        for name in NUMBER_CELLS
    }
    id_columns = [
        F.col(name) for name in ("isin", "created_date", "quantity", "direction")
    ]
    return {
        "id": order_id(F.col("source_id"), *id_columns),
        "broker_name": F.col("source_name"),
        "currency": F.lit("EUR"),
        **cast_columns,
        "reason": first_rejection_reason(
            **record_rejection_rules(),
            missing_name=F.col("security_name") == "",
            missing_isin=F.col("isin") == "",
            overflow=any_null(*cast_columns.values()),
        ),
    }
