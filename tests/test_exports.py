"""Tests for bank and broker CSV exports: file selection, column mapping and validation."""

from hashlib import md5

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.dates import since
from ledgerflow.sources import queries
from ledgerflow.sources.audit import find_id_collisions, find_incomplete_headers
from ledgerflow.sources.checked import read_checked_bank_records, read_checked_orders
from ledgerflow.sources.layouts import BANK_EXPORTS, with_layouts
from ledgerflow.sources.manual import manual_trades
from ledgerflow.sources.outcome import accepted
from ledgerflow.sources.registry import classify_files, compute_freshness
from tests.support import (
    BANK_HEADER,
    TODAY,
    column_values,
    sort_rows,
    raw_tables,
    table,
    values,
)


def digest(text):
    return md5(text.encode()).hexdigest()


def with_layout(raw, layout):
    return raw | {
        "source_registry": raw["source_registry"].withColumn("layout", F.lit(layout))
    }


@pytest.fixture
def bank(spark):
    return lambda *lines: read_checked_bank_records(
        raw_tables(spark, bank=lines)
    ).orderBy("record_id")


@pytest.fixture
def orders(spark):
    return lambda *lines: read_checked_orders(raw_tables(spark, orders=lines)).orderBy(
        "record_id"
    )


def test_transaction_ids_are_stable(bank):
    df = bank(
        '3.2.2025,"-100,00", Kiosk ,Zeitung,Terminal 7,', '3.2.2025,"1,234.56",,,,'
    )
    assert values(df, "id amount counterpart") == [
        (
            digest("giro_2025-02-03_-100.0_Kiosk_Zeitung | Karte: Terminal 7"),
            "-100",
            "Kiosk",
        ),
        (digest("giro_2025-02-03_1.23456__"), "1.23", "Unbekannt"),
    ]


def test_transaction_id_uses_only_description_prefix(bank):
    descriptions = ["🙂" * 50 + "a", "🙂" * 50 + "b", "🙂" * 49 + "b"]
    df = bank(*(f"1.1.2025,1,A,{text},," for text in descriptions))
    first, second, third = column_values(df, "id")
    assert first == second != third
    assert column_values(df, "description") == descriptions


def test_columns_are_mapped_using_each_records_header(bank):
    df = bank(
        *table(
            "header_text record_text",
            ("\N{BYTE ORDER MARK}Betrag,Notiz,Buchungsdatum", "1,x,1.1.2025"),
            ('"Buchungsdatum","Be,trag","Betrag"', "1.1.2025,9,1,surplus"),
            ("Betrag,Buchungsdatum,Betrag", "9,1.1.2025,1"),
        )
    )
    expected = (digest("giro_2025-01-01_1.0_Unbekannt_"), "N/A", None)
    assert values(df, "id account_iban reason") == [expected] * 3


def test_parses_card_location_and_iban(bank):
    df = bank(
        "1.1.2025,0,A,,Kasse 1, DE1 ", "1.1.2025,0,A,Brot, \t,", "1.1.2025,0,A,Brot,"
    )
    assert values(df, "description account_iban reason") == [
        ("| Karte: Kasse 1", " DE1 ", None),
        ("Brot", "", None),
        ("Brot", None, None),
    ]


def test_bank_records_report_first_validation_error(bank):
    # These records are intentionally malformed.
    reasons = {
        "x,\N{REPLACEMENT CHARACTER}": "bad_encoding",
        "1.1.2025,1,A,B": "short_row",
        "": "short_row",
        BANK_HEADER: "bad_date",
        " ,1,A,B,,": "bad_date",
        "1.1.2025,,A,B,,": "bad_amount",
        "1.1.2025,1e18,A,B,,": "bad_amount",
        "1.1.2025,9999999999.995,A,B,,": "overflow",
        "1.1.2025,9999999999.994,A,B,,": None,
    }
    assert dict(values(bank(*reasons), "record_text reason")) == reasons


def test_unknown_layout_falls_back_to_generic_unless_registered(spark):
    record = {
        "header_text": 'Datum,Betrag,Tag,"Um""satz"',
        "record_text": "1.1.2025,1,2.2.2025,2",
    }
    raw = with_layout(raw_tables(spark, bank=[record]), "savings")
    assert values(read_checked_bank_records(raw), "booking_date amount") == [
        ("2025-01-01", "1")
    ]
    layouts = {"bank_csv": {"savings": {"date": "Tag", "amount": 'Um"satz'}}}
    extended = raw | {"source_registry": with_layouts(raw["source_registry"], layouts)}
    assert values(read_checked_bank_records(extended), "booking_date amount") == [
        ("2025-02-02", "2")
    ]
    with pytest.raises(ValueError, match="ammount"):
        with_layouts(
            raw["source_registry"], {"bank_csv": {"typo": {"ammount": "Umsatz"}}}
        )


def test_order_id_is_unchanged_after_execution(orders):
    df = orders(
        "Acme;XX1;Offen;Kauf;2.1.25;;10;;;",
        "Acme;XX1;Ausgeführt;Kauf;2025-01-02;3.1.25;10,0;10;12,34567;123,456",
        "Acme;XX1;;;soon;",
    )
    order_id = digest("depot_XX1_2025-01-02_10.0_Kauf")
    assert values(df, "id execution_date execution_price value wkn reason") == [
        (order_id, None, "0", "0", "", None),
        (order_id, "2025-01-03", "12.3457", "123.46", "", None),
        (digest("depot_XX1_None_0.0_"), None, "0", "0", "", None),
    ]


def test_order_records_report_first_validation_error(orders):
    reasons = {
        "Acme;XX1;;;": "short_row",
        " ;;;;;": "missing_name",
        "Acme;\t;;;;": "missing_isin",
        "Acme;XX1;;;;;1;1;100000000;1": "overflow",
        "Acme;XX1;;;;;1e18;1;1;1": None,
    }
    assert dict(values(orders(*reasons), "record_text reason")) == reasons


@pytest.mark.parametrize(
    ("days", "kept"), [(90, [1, 2]), (0, [0, 1, 2, 3]), (None, [0, 1, 2, 3])]
)
def test_filters_by_lookback_window(orders, days, kept):
    df = orders(*(f"A;X;;;;{day}" for day in ["31.3.2025", "1.4.2025", "1.1.2030", ""]))
    assert (
        column_values(df.filter(since("execution_date", TODAY, days)), "record_id")
        == kept
    )


def test_classifies_file_states(frame):
    sources = table(
        "source_id csv_path enabled",
        ("folder", "in/a", True),
        ("file", "in/b.txt", True),
        ("unset", "in/a", None),
        ("nowhere", None, True),
    )
    files = [
        ("folder", "in/a/x.csv", "read"),
        ("folder", "in/a/x.CSV", "ignored"),
        ("folder", "in/a/old/x.csv", "ignored"),
        ("folder", "in/ab/x.csv", "ignored"),
        ("file", "in/b.txt", "read"),
        ("unset", "in/a/x.csv", "disabled"),
        ("nowhere", "x.csv", "ignored"),
        ("stranger", "in/a/x.csv", "unregistered"),
    ]
    records_df = frame(
        schemas.EXPORT_RECORDS, table("source_id file_path", *(f[:2] for f in files))
    )
    states_df = classify_files(
        frame(schemas.SOURCE_REGISTRY, sources, kind="bank_csv"), bank_csv=records_df
    )
    actual = values(states_df, "source_id file_path state")
    assert sort_rows(actual) == sort_rows([*files, ("nowhere", None, "missing")])


def test_sources_are_stale_after_seven_days_without_data(spark, frame):
    arrivals = table(
        "kind source_id arrived_at",
        ("bank_csv", "giro", "2025-01-01"),
        ("bank_csv", "giro", "2025-06-23"),
        ("broker_csv", "depot", "2025-06-22 23:59"),
    )
    schema = schemas.make_struct(
        kind=schemas.TEXT, source_id=schemas.TEXT, arrived_at=schemas.TIMESTAMP_NTZ
    )
    freshness_df = compute_freshness(
        raw_tables(spark)["source_registry"], frame(schema, arrivals), TODAY
    )
    expected = [(7, "current"), (None, "never"), (8, "stale")]
    assert values(freshness_df.orderBy("kind"), "silent_days state") == expected


def test_incomplete_headers_report_missing_columns(spark):
    headers = [
        BANK_HEADER,
        BANK_HEADER.replace("Betrag", "betrag"),
        BANK_HEADER.replace(",", ";"),
    ]
    raw = raw_tables(spark, bank=[{"header_text": header} for header in headers])
    incomplete_df = find_incomplete_headers(
        raw["bank_export_records"], raw["source_registry"], BANK_EXPORTS
    )
    assert sorted(values(incomplete_df, "wrong_separator missing_columns")) == [
        (False, "Betrag"),
        (True, BANK_HEADER.replace(",", ", ")),
    ]


def test_identical_records_across_files_are_not_id_collisions(bank, orders):
    overlap = "1.1.2025,1,A,,,"
    duplicate = "2.1.2025,1,A,,,"
    payments_df = bank(
        overlap,
        {"record_text": overlap, "file_path": "in/giro/b.csv"},
        duplicate,
        duplicate,
    )
    order_versions_df = orders(
        "A;X;;;;", {"record_text": "A;X;;;;1.1.25", "file_path": "in/depot/b.csv"}
    )
    collisions_df = find_id_collisions(
        accepted(payments_df), accepted(order_versions_df)
    ).drop("id")
    assert sorted(values(collisions_df)) == [
        ("bank_csv", 2, 1, 2, 1, 2),
        ("broker_csv", 2, 2, 1, 2, 0),
    ]


def test_manual_trades_set_only_invalid_fields_to_null(spark):
    lines = ["2024-03-15, buy, XX1, Acme AG , 1.5, 2e1, 31, EUR, note"]
    lines += ["15.3.2024,,XX1,A,1e12,?", ""]
    assert values(
        manual_trades(raw_tables(spark, manual=lines)["manual_trade_records"])
    ) == [
        (0, "2024-03-15", "buy", "XX1", "Acme AG", "1.5", "20", "31", "EUR"),
        (1, None, None, "XX1", "A", None, None, None, None),
        (2, None, None, None, None, None, None, None, None),
    ]


@pytest.mark.parametrize("query", [queries.normalize_bank, queries.broker_csv_scan])
def test_per_file_column_lookup_matches_per_record_lookup(
    spark, data_root, monkeypatch, capsys, query
):
    per_record_rows = query(spark, f"{data_root}/sf0.01").collect()
    monkeypatch.setattr("ledgerflow.sources.exports.LOCATE_PER_FILE_BYTES", 0)
    per_file_df = query(spark, f"{data_root}/sf0.01")
    assert sorted(per_file_df.collect()) == sorted(per_record_rows)
    per_file_df.explain()
    assert "array_position" not in capsys.readouterr().out
