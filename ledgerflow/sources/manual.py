"""Parse manually maintained trade files into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from ledgerflow.functions.dates import parse_iso_date
from ledgerflow.functions.numbers import parse_number
from ledgerflow.functions.text import null_if_empty
from ledgerflow.schemas import DATE, MONEY, PRICE, QUANTITY, TEXT, make_struct

# Schema of a manual trade line, in column order.
MANUAL_TRADE = make_struct(
    trade_date=DATE,
    type=TEXT,
    isin=TEXT,
    name=TEXT,
    shares=QUANTITY,
    price=PRICE,
    total=MONEY,
    currency=TEXT,
)


def manual_trades(records: DataFrame) -> DataFrame:
    """Parse each line's comma-separated, unquoted cells into typed columns.

    The files are edited by hand, so no line is rejected: a blank, missing or unparseable cell
    becomes null and the rest of the line is kept. Rows with a null ``record_text`` represent
    unreadable files and are dropped.
    """
    lines = records.filter(F.isnotnull("record_text"))
    with_cells = lines.withColumn("cells", F.split("record_text", ","))
    typed_columns = [
        _cast_cell(F.trim(F.get("cells", position)), field.dataType).alias(field.name)
        for position, field in enumerate(MANUAL_TRADE)
    ]
    return with_cells.select("record_id", *typed_columns)


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DecimalType):
        return parse_number(cell, data_type)
    return parse_iso_date(cell) if data_type == DATE else null_if_empty(cell)
