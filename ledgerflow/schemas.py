"""Explicit schemas for all input and output tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(12, 2)
PRICE = DecimalType(12, 4)
QUANTITY = DecimalType(18, 8)
MONEY_TOTAL = DecimalType(38, 2)
PRICE_TOTAL = DecimalType(38, 4)
QUANTITY_TOTAL = DecimalType(38, 8)


def make_struct(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def source_columns(schema: StructType) -> list[str]:
    """Return a stored table's column names, excluding the ``synced_at`` load timestamp."""
    return [name for name in schema.names if name != "synced_at"]


SOURCE_REGISTRY = make_struct(
    source_id=TEXT,
    kind=TEXT,
    source_name=TEXT,
    csv_path=TEXT,
    layout=TEXT,
    enabled=BOOLEAN,
    # Maps each field to its header name for custom layouts. Registry files may omit this column.
    headers=MapType(TEXT, TEXT),
)
EXPORT_RECORDS = make_struct(
    record_id=LONG,
    source_id=TEXT,
    file_path=TEXT,
    received_at=TIMESTAMP_NTZ,
    header_text=TEXT,
    record_text=TEXT,
)
MANUAL_TRADE_RECORDS = make_struct(record_id=LONG, file_path=TEXT, record_text=TEXT)
FEED_ENTRY = make_struct(
    date=TEXT,
    booking_date=TEXT,
    amount=make_struct(amount=TEXT, currency=TEXT),
    applicant_name=TEXT,
    purpose=TEXT,
)
FEED_ACCOUNT = make_struct(
    iban=TEXT, type=TEXT, balance=TEXT, transactions=ArrayType(FEED_ENTRY)
)
FEED_RESPONSES = make_struct(
    response_id=LONG,
    source_id=TEXT,
    fetched_at=TIMESTAMP_NTZ,
    accounts=ArrayType(FEED_ACCOUNT),
)
TRADE_PAGES = make_struct(
    page_id=LONG, poll_id=LONG, fetched_at=TIMESTAMP_NTZ, request_cursor=TEXT, body=TEXT
)
WALLET_PAGES = make_struct(page_id=LONG, fetched_at=TIMESTAMP_NTZ, body=TEXT)

BANK_TRANSACTIONS = make_struct(
    id=TEXT,
    booking_date=DATE,
    amount=MONEY,
    currency=TEXT,
    counterpart=TEXT,
    description=TEXT,
    bank_name=TEXT,
    synced_at=TIMESTAMP_NTZ,
)
SECURITIES_ORDERS = make_struct(
    id=TEXT,
    broker_name=TEXT,
    security_name=TEXT,
    isin=TEXT,
    wkn=TEXT,
    direction=TEXT,
    quantity=QUANTITY,
    quantity_executed=QUANTITY,
    order_type=TEXT,
    status=TEXT,
    value=MONEY,
    execution_price=PRICE,
    execution_date=DATE,
    created_date=DATE,
    currency=TEXT,
    synced_at=TIMESTAMP_NTZ,
)
CRYPTO_TRADES = make_struct(
    id=TEXT,
    trade_date=DATE,
    type=TEXT,
    asset_symbol=TEXT,
    asset_type=TEXT,
    shares=QUANTITY,
    price_eur=PRICE,
    total_eur=MONEY,
    fee_eur=PRICE,
    synced_at=TIMESTAMP_NTZ,
)
CRYPTO_WALLETS = make_struct(
    id=TEXT,
    wallet_name=TEXT,
    asset_symbol=TEXT,
    asset_type=TEXT,
    balance=QUANTITY,
    balance_eur=MONEY,
    is_default=BOOLEAN,
    synced_at=TIMESTAMP_NTZ,
)
PORTFOLIO_SNAPSHOTS = make_struct(
    snapshot_date=DATE,
    asset_symbol=TEXT,
    asset_type=TEXT,
    quantity=QUANTITY,
    value_eur=MONEY,
)
# Credit card statement line items. Analysed alongside the ledger, but not loaded into it.
CARD_PAYMENTS = make_struct(
    payment_id=LONG,
    booking_date=DATE,
    amount=MONEY,
    currency=TEXT,
    counterpart=TEXT,
    bank_name=TEXT,
)

# Snapshots as written by the warehouse. Totals across many accounts need higher-precision decimals.
HOLDINGS = make_struct(
    snapshot_date=DATE,
    asset_symbol=TEXT,
    asset_type=TEXT,
    quantity=QUANTITY_TOTAL,
    value_eur=MONEY_TOTAL,
)
CURRENT_ORDERS = StructType([*SECURITIES_ORDERS, StructField("action", TEXT)])
MONTHLY_TOTALS = make_struct(
    bank_name=TEXT,
    month=DATE,
    transaction_count=LONG,
    expenses=MONEY_TOTAL,
    income=MONEY_TOTAL,
)
REJECTED_ROWS = make_struct(
    kind=TEXT,
    record_id=LONG,
    source_id=TEXT,
    file_path=TEXT,
    reason=TEXT,
    record_text=TEXT,
    header_text=TEXT,
    id=TEXT,
    synced_at=TIMESTAMP_NTZ,
)
# Records recovered from quarantine by a replay, with the ids they are stored under.
RECOVERED_ROWS = StructType(
    [*REJECTED_ROWS, *make_struct(stored_id=TEXT, outcome=TEXT)]
)
REJECTED_FEED_RECORDS = make_struct(
    kind=TEXT,
    document_id=LONG,
    pos=INT,
    entry_pos=INT,
    reason=TEXT,
    raw_content=TEXT,
    source_id=TEXT,
    file_path=TEXT,
    id=TEXT,
    synced_at=TIMESTAMP_NTZ,
)
SYNC_RUNS = make_struct(
    run_time=TIMESTAMP_NTZ,
    table_name=TEXT,
    rows_before=LONG,
    loaded=LONG,
    inserted=LONG,
    skipped=LONG,
    updated=LONG,
    rows_after=LONG,
    rejected=LONG,
    errors=ArrayType(TEXT),
)
SYNC_SOURCES = make_struct(
    run_time=TIMESTAMP_NTZ,
    kind=TEXT,
    source_id=TEXT,
    status=TEXT,
    loaded=LONG,
    inserted=LONG,
    failure_count=LONG,
    error=TEXT,
)
SYNC_FAILURES = make_struct(
    run_time=TIMESTAMP_NTZ,
    kind=TEXT,
    source_id=TEXT,
    file_path=TEXT,
    document_id=LONG,
    reason=TEXT,
)
MAINTENANCE_REPORT = make_struct(
    table_name=TEXT,
    files_before=LONG,
    bytes_before=LONG,
    files_after=LONG,
    bytes_after=LONG,
    left_to_delete=ArrayType(TEXT),
)

RAW_TABLES = {
    "source_registry": SOURCE_REGISTRY,
    "bank_export_records": EXPORT_RECORDS,
    "broker_export_records": EXPORT_RECORDS,
    "manual_trade_records": MANUAL_TRADE_RECORDS,
    "bank_feed_responses": FEED_RESPONSES,
    "crypto_trade_pages": TRADE_PAGES,
    "crypto_wallet_pages": WALLET_PAGES,
}
STORED_TABLES = {
    "bank_transactions": BANK_TRANSACTIONS,
    "securities_orders": SECURITIES_ORDERS,
    "crypto_trades": CRYPTO_TRADES,
    "crypto_wallets": CRYPTO_WALLETS,
    "portfolio_snapshots": PORTFOLIO_SNAPSHOTS,
}
INPUT_TABLES = RAW_TABLES | STORED_TABLES | {"card_payments": CARD_PAYMENTS}
