"""Helpers for building test data and comparing results.

All names, account numbers and payments in the tests are synthetic.
"""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from ledgerflow import schemas
from ledgerflow.session import create_local_dataframe

NOW = datetime(2025, 6, 30, 8)
TODAY = NOW.date()
BANK_HEADER = (
    "Buchungsdatum,Betrag,Zahlungsempfänger,Verwendungszweck,Karteneinsatz,IBAN"
)
ORDER_HEADER = (
    "Name;ISIN;Status;Richtung;Erstellt Datum;Ausführung Datum;"
    "Anzahl;Anzahl ausgeführt;Ausführung Kurs;Wert"
)

_PARSERS_BY_TYPE = {
    DecimalType: Decimal,
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
}


def build_frame(spark, schema, rows=(), **defaults):
    """Build a DataFrame from ``rows``, filling in ``defaults`` and missing ``id`` values."""

    def coerce_value(name, value):
        parser = _PARSERS_BY_TYPE.get(type(schema[name].dataType))
        return parser(str(value)) if parser and value is not None else value

    typed_rows = []
    for index, row in enumerate(rows):
        default_id = {"id": f"r{index:05d}"} if "id" in schema.names else {}
        values = default_id | defaults | row
        typed_rows.append(
            {name: coerce_value(name, value) for name, value in values.items()}
        )
    return create_local_dataframe(spark, schema, typed_rows)


def table(columns, *rows):
    """Convert row tuples to dicts keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def values(rows, columns=None):
    """Collect a DataFrame as tuples, converting decimals, dates and timestamps to strings."""

    def normalize_value(value):
        if isinstance(value, Decimal):
            return format(value.normalize(), "f")
        return str(value) if isinstance(value, date) else value

    selected_df = rows.select(*columns.split()) if columns else rows
    return [tuple(map(normalize_value, row)) for row in selected_df.collect()]


def column_values(rows, name):
    """Collect a single column as a list, normalized as in :func:`values`."""
    return [value for (value,) in values(rows, name)]


def sort_rows(rows):
    """Sort rows as tuples, nulls last. Floats are ignored so rounding cannot affect the order."""

    def sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_matches_sql(result_df, query, data_dir, ordered=False):
    """Assert that a DataFrame matches DuckDB's result for ``query`` on tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        expected = connection.execute(query).fetchall()
        assert result_df.columns == [column[0] for column in connection.description]
    actual = list(map(tuple, result_df.collect()))
    if not ordered:
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        approx_row = [
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row


def raw_tables(spark, bank=(), orders=(), feed=(), trades=(), wallets=(), manual=()):
    """Build the raw tables from CSV lines, feed account lists and exchange page bodies.

    The source registry contains one bank, one broker and one feed.
    """
    registry = table(
        "source_id kind source_name csv_path",
        ("giro", "bank_csv", "Giro", "in/giro"),
        ("giro", "bank_feed", "Giro", None),
        ("depot", "broker_csv", "Depot", "in/depot"),
    )
    arrived_at = "2025-06-29 12:00:00"

    def build_rows(id_column, payload_column, items, **defaults):
        rows = (
            item if isinstance(item, dict) else {payload_column: item} for item in items
        )
        return [defaults | {id_column: index} | row for index, row in enumerate(rows)]

    def build_csv_rows(lines, source, header):
        metadata = {
            "source_id": source,
            "file_path": f"in/{source}/a.csv",
            "header_text": header,
        }
        return build_rows(
            "record_id", "record_text", lines, received_at=arrived_at, **metadata
        )

    rows = {
        "source_registry": [source | {"enabled": True} for source in registry],
        "bank_export_records": build_csv_rows(bank, "giro", BANK_HEADER),
        "broker_export_records": build_csv_rows(orders, "depot", ORDER_HEADER),
        "manual_trade_records": build_rows(
            "record_id", "record_text", manual, file_path="m.csv"
        ),
        "bank_feed_responses": build_rows(
            "response_id", "accounts", feed, source_id="giro", fetched_at=arrived_at
        ),
        "crypto_trade_pages": build_rows(
            "page_id", "body", trades, poll_id=1, fetched_at=arrived_at
        ),
        "crypto_wallet_pages": build_rows(
            "page_id", "body", wallets, fetched_at=arrived_at
        ),
    }
    return {
        name: build_frame(spark, schemas.RAW_TABLES[name], rows[name]) for name in rows
    }


def page(*elements, next_cursor=None):
    """Build the JSON body of an exchange API page."""
    return json.dumps({"data": elements, "meta": {"next_cursor": next_cursor}})


def trade(trade_id, **attributes):
    """Build a trade element for an exchange API page."""
    time = {"date_iso8601": "2025-06-01T23:30:00-05:00"}
    return {"id": trade_id, "attributes": {"time": time, "type": "buy"} | attributes}


def wallet(wallet_id, **attributes):
    """Build a wallet element for an exchange API page."""
    return {"id": wallet_id, "attributes": attributes}


def account(*entries, iban="DE01", **fields):
    """Build an account for a bank feed response."""
    return {"iban": iban, "transactions": list(entries)} | fields


def entry(day, amount, **fields):
    """Build a transaction entry for a bank feed response."""
    return {"date": day, "amount": {"amount": amount, "currency": "EUR"}} | fields
