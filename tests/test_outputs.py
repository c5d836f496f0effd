"""Test the output jobs that read stored tables: snapshots, tracker export and report run."""

import csv
from datetime import date

import pytest

from ledgerflow import schemas
from ledgerflow.plans import snapshots, tracker
from ledgerflow.plans.report_run import run_reports
from ledgerflow.sources.manual import manual_trades
from tests.support import TODAY, column_values, sort_rows, table, values


@pytest.fixture
def stored(frame):
    transactions = table(
        "bank_name booking_date amount",
        ("Giro", "1999-01-01", 10),
        ("Giro", "2025-03-31", -3),
        ("Giro", None, 100),
        (None, "2025-01-01", 1),
    )
    orders = table(
        "execution_date direction quantity_executed execution_price",
        ("2025-01-10", "Kauf", 2, 5),
        ("2025-02-10", "Verkauf", 2, 7),
        ("2025-03-10", "Kauf", 1, 9),
    )
    trades = table(
        "trade_date type shares price_eur",
        ("2025-01-05", "buy", 3, 0),
        ("2025-02-05", "buy", None, 9),
        ("2025-02-05", "gift", 50, 2),
        ("2025-04-01", "sell", 3, 4),
    )
    wallets = table(
        "asset_symbol balance balance_eur", ("X", 1, 1), ("EUR", None, None)
    )
    order_defaults = {"isin": "X", "status": "Ausgeführt"}
    return {
        "bank_transactions": frame(schemas.BANK_TRANSACTIONS, transactions),
        "securities_orders": frame(schemas.SECURITIES_ORDERS, orders, **order_defaults),
        "crypto_trades": frame(schemas.CRYPTO_TRADES, trades, asset_symbol="COIN"),
        "crypto_wallets": frame(schemas.CRYPTO_WALLETS, wallets),
    }


def test_snapshot_overwrites_only_its_own_date(warehouse, frame, stored):
    existing_rows = table(
        "snapshot_date asset_symbol", ("2025-05-31", "KEPT"), (TODAY, "LEFTOVER")
    )
    warehouse.table("portfolio_snapshots").replace(
        frame(schemas.HOLDINGS, existing_rows)
    )
    for _ in range(2):
        assert sorted(values(snapshots.take_snapshot(warehouse, stored, TODAY))) == [
            ("2025-05-31", "KEPT", None, None, None),
            ("2025-06-30", "CASH:Giro", "cash", None, "107"),
            ("2025-06-30", "EUR", "crypto", None, None),
            ("2025-06-30", "X", "crypto", "2", "8"),
        ]
    assert column_values(
        snapshots.take_snapshot(warehouse, {}, TODAY), "asset_symbol"
    ) == ["KEPT"]


def test_backfill_forward_fills_holdings_for_inactive_months(warehouse, stored):
    snapshots.backfill(warehouse, stored, date(2025, 1, 31), date(2025, 2, 1))
    history_df = snapshots.backfill(
        warehouse, stored, date(2025, 2, 28), date(2025, 3, 31)
    )
    assert sorted(
        values(history_df, "asset_symbol snapshot_date quantity value_eur")
    ) == [
        ("CASH:Giro", "2025-01-31", None, "10"),
        ("CASH:Giro", "2025-02-28", None, "10"),
        ("CASH:Giro", "2025-03-31", None, "7"),
        ("COIN", "2025-01-31", "3", None),
        ("COIN", "2025-02-28", "3", "6"),
        ("COIN", "2025-03-31", "3", "6"),
        ("X", "2025-01-31", "2", "10"),
        ("X", "2025-03-31", "1", "7"),
    ]


def test_tracker_export_round_trips_losslessly(spark, frame, stored, tmp_path):
    edge_cases = [
        " padded\t",
        'say "hi"',
        '"',
        '""',
        "a,b",
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf\r",
    ]
    edge_cases += [
        "#hash",
        "🙂",
        "null",
        " ",
        "\n",
        "\N{BYTE ORDER MARK}",
        "a\0b",
        "x" * 50_000,
        "",
    ]
    rows = [{"id": text, "asset_symbol": text} for text in edge_cases]
    trades_df = frame(
        schemas.CRYPTO_TRADES, rows, trade_date="0900-01-02", shares="1e-8", type="sell"
    )
    manual_df = manual_trades(frame(schemas.MANUAL_TRADE_RECORDS))
    export_df = tracker.build_tracker_trades(
        stored["securities_orders"], trades_df, manual_df
    )
    tracker.write_export(export_df, f"{tmp_path}/export")
    reloaded_df = tracker.read_export(spark, f"{tmp_path}/export")
    assert sort_rows(reloaded_df.collect()) == sort_rows(export_df.collect())

    csv_rows = []
    for path in tmp_path.glob("export/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            csv_rows += [
                row for row in csv.DictReader(file) if row["origin"] == "exchange"
            ]
    assert sorted(row["asset"] for row in csv_rows) == sorted(edge_cases)
    written_values = {
        (row["trade_date"], row["type"], row["shares"]) for row in csv_rows
    }
    assert written_values == {("0900-01-02", "SELL", "0.00000001")}


def test_report_run_tolerates_missing_tables_and_failing_reports(
    spark, stored, tmp_path
):
    tables = {
        "bank_transactions": stored["bank_transactions"],
        "crypto_wallets": stored["crypto_wallets"].drop("asset_symbol"),
    }
    run = run_reports(spark, tables, str(tmp_path))
    assert run.tables == list(tables)
    assert [delivery.report for delivery in run.deliveries if delivery.error] == [
        "funded_wallets"
    ]
    totals_by_report = {
        report: totals for report, *totals in values(run.control_totals)
    }
    assert totals_by_report["portfolio_valuation"] == [0, 0.0]
    assert totals_by_report["total_wealth"] == [1, 109.0]
    assert totals_by_report["funded_wallets"] == [None, None]
    assert column_values(spark.read.parquet(f"{tmp_path}/top_expenses"), "amount") == [
        "-3"
    ]
