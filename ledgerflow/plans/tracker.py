"""Export all trades as CSV files that a portfolio tracker can import."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.filesystem import literal_path
from ledgerflow.functions.text import null_if_empty
from ledgerflow.operators.columns import union_all
from ledgerflow.reports.securities import is_executed, is_purchase
from ledgerflow.schemas import DATE, MONEY, PRICE, QUANTITY, TEXT, make_struct

TRACKER_TRADE = make_struct(
    origin=TEXT,
    trade_id=TEXT,
    trade_date=DATE,
    type=TEXT,
    asset=TEXT,
    name=TEXT,
    shares=QUANTITY,
    price=PRICE,
    total=MONEY,
    currency=TEXT,
)
# Follow RFC 4180. Spark's defaults would escape with backslashes and trim whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable (one task reads each file), so cap the file size.
_ROWS_PER_FILE = 1_000_000


def build_tracker_trades(
    orders: DataFrame, exchange_trades: DataFrame, manual_trades: DataFrame
) -> DataFrame:
    """Union executed orders, exchange and manual trades into one schema, dropping undated rows."""
    exchange_type = F.col("type")
    source_dfs = [
        orders.filter(is_executed()).select(
            F.lit("broker"),
            "id",
            "execution_date",
            F.when(is_purchase(), "BUY").otherwise("SELL"),
            "isin",
            "security_name",
            "quantity_executed",
            "execution_price",
            "value",
            "currency",
        ),
        exchange_trades.select(
            F.lit("exchange"),
            "id",
            "trade_date",
            F.when(exchange_type.isin("buy", "sell"), F.upper("type")).otherwise(
                exchange_type
            ),
            "asset_symbol",
            "asset_symbol",
            "shares",
            "price_eur",
            "total_eur",
            F.lit("EUR"),
        ),
        manual_trades.withColumnRenamed("isin", "asset").select(
            F.lit("manual"), F.col("record_id").cast("string"), *TRACKER_TRADE.names[2:]
        ),
    ]
    all_trades = union_all(df.toDF(*TRACKER_TRADE.names) for df in source_dfs)
    # Normalize empty strings to null, since CSV does not distinguish between them.
    normalized_columns = {
        name: null_if_empty(name) for name in ("type", "asset", "name", "currency")
    }
    return all_trades.filter(F.isnotnull("trade_date")).withColumns(normalized_columns)


def write_export(trades: DataFrame, output_dir: str) -> None:
    """Write :func:`build_tracker_trades` output as CSV to ``output_dir``, which must not exist."""
    # Cast to string, or the CSV writer would use scientific notation (1E-8) for small decimals.
    formatted_decimals = {
        name: F.col(name).try_cast("string") for name in ("shares", "price", "total")
    }
    writer = trades.withColumns(formatted_decimals).write
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(output_dir)


def read_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the trades written by :func:`write_export`."""
    reader = spark.read.schema(TRACKER_TRADE).options(**_CSV_OPTIONS)
    return reader.csv(literal_path(input_dir)).fillna({"trade_id": ""})
