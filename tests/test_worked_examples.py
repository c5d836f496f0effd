"""Tests for named queries on small inputs with hand-calculated expected results."""

from datetime import datetime

import pytest

from ledgerflow import schemas
from ledgerflow.clock import NOW_ENV_VAR, present
from ledgerflow.named_queries import get_all_queries
from tests.support import NOW, account, entry, sort_rows, raw_tables, table, values


@pytest.fixture
def run(spark):
    return lambda name, data, columns=None: values(
        get_all_queries()[name](spark, data), columns
    )


@pytest.fixture
def ledger(frame):
    rows = table(
        "bank_name booking_date amount counterpart description",
        ("Giro", "2025-01-01", 100, "Employer", "Pay"),
        ("Giro", "2025-01-01", -10, "REWE", ""),
        ("Giro", "2025-01-30", -20, "AMAZON REWE", ""),
        ("Giro", "2025-01-31", -50, "Me", "Savings"),
        ("Spar", "2025-02-01", 50, "Me", "Savings"),
        ("Giro", "2025-02-01", -20, "AMAZON", ""),
    )
    return {"bank_transactions": frame(schemas.BANK_TRANSACTIONS, rows, currency="EUR")}


def test_current_time_uses_system_clock_unless_overridden(monkeypatch):
    assert present() == NOW and present(datetime(2020, 1, 1)).year == 2020
    monkeypatch.delenv(NOW_ENV_VAR)
    assert abs((present() - datetime.now()).total_seconds()) < 60


def test_daily_syncs_load_late_arriving_bookings_and_advance_feed_window(spark, run):
    bank = table(
        "received_at record_text",
        ("2025-06-28 08:00:00", "1.6.2025,-1,A,,,"),
        ("2025-06-29 08:00:01", "1.1.1999,-2,Late,,,"),
    )
    accounts = [account(entry("2025-03-30", "-3"), entry("2025-06-29", "-4"))]
    raw = raw_tables(
        spark, bank=bank, feed=[{"fetched_at": "2025-06-27", "accounts": accounts}]
    )
    runs = run("daily_sync_runs", raw)
    assert len(runs) == 12
    assert sorted(
        (day, *counts) for day, name, *counts in runs if name == "bank_transactions"
    ) == [
        ("2025-06-28", 0, 2, 2, 0, 0, 2),
        ("2025-06-29", 2, 2, 1, 1, 0, 3),
        ("2025-06-30", 3, 3, 1, 2, 0, 4),
    ]


def test_monthly_cashflow_by_bank_and_without_transfers(run, ledger):
    assert sorted(run("monthly_cashflow_by_bank", ledger)) == [
        ("Giro", "2025-01-01", "-80", "100"),
        ("Giro", "2025-02-01", "-20", "0"),
        ("Spar", "2025-02-01", "0", "50"),
    ]
    expected = [("2025-02-01", "-20", "0", "-20"), ("2025-01-01", "-30", "100", "70")]
    assert run("cashflow_without_transfers", ledger) == expected


def test_running_balance_sums_expenses_over_rolling_30_day_window(run, ledger):
    assert sorted(run("daily_running_balance", ledger)) == [
        ("Giro", "2025-01-01", "90", "90", "-10"),
        ("Giro", "2025-01-30", "-20", "70", "-30"),
        ("Giro", "2025-01-31", "-50", "20", "-70"),
        ("Giro", "2025-02-01", "-20", "0", "-90"),
        ("Spar", "2025-02-01", "50", "50", "0"),
    ]


def test_top_payees_and_spending_by_category(run, ledger):
    assert sorted(
        run("top_payees_per_bank", ledger, "place counterpart spent share")
    ) == [
        (1, "Me", "50", 0.5),
        (2, "AMAZON", "20", 0.2),
        (3, "AMAZON REWE", "20", 0.2),
        (4, "REWE", "10", 0.1),
    ]
    expected = [("Other", "-50"), ("Groceries", "-30"), ("Shopping", "-20")]
    assert run("spending_by_category", ledger) == expected


def test_crypto_exchange_reports(run, frame):
    trades = table(
        "trade_date type shares price_eur total_eur fee_eur",
        ("2025-01-01", "buy", 3, 10, 30, 1),
        ("2025-01-31", "sell", 1, 30, 30, None),
        ("2025-03-01", "sell", 4, 0, None, 2),
        ("2025-03-02", "gift", 9, 9, 9, 9),
    )
    wallets = table("id balance_eur", ("a", None), ("c", 5), ("b", 5))
    data = {
        "crypto_trades": frame(schemas.CRYPTO_TRADES, trades, asset_symbol="COIN"),
        "crypto_wallets": frame(schemas.CRYPTO_WALLETS, wallets),
    }
    assert sorted(run("crypto_monthly_activity", data)) == [
        ("COIN", "2025-01-01", 2, "30", "30", "1", "2", "2", 15.0),
        ("COIN", "2025-03-01", 1, "0", "0", "2", "-4", "-2", None),
    ]
    assert run("wallet_listing", data, "id") == [("b",), ("c",), ("a",)]
    assert run("crypto_summary", data) == [(3, 4)]


def test_raw_input_reports(spark, run):
    exec_dates = ["", "1.2.25", "3.2.25", "3.2.25", "2.2.25", "1.1.25", "1.1.24"]
    orders = [
        f"{n} {'x' * 30};XX1;Offen;Kauf;;{day};1;1;1;1"
        for n, day in enumerate(exec_dates)
    ]
    entries = entry("2020-01-01", "1"), entry("soon", "1")
    response = [
        account(*entries, type="giro"),
        account(type="giro"),
        account(),
        account(iban=None),
    ]
    bank = ["1.1.2025,1,A,,,", "1.1.2025,1,A,,,", "junk"]
    raw = raw_tables(spark, bank=bank, orders=orders, feed=[response])
    assert sorted(
        run("source_row_counts", raw, "kind file_path accepted rejected")
    ) == [
        ("bank_csv", "in/giro/a.csv", 2, 1),
        ("bank_feed", None, 1, 1),
        ("broker_csv", "in/depot/a.csv", 7, 0),
    ]
    expected = [(rank, f"{n} {'x' * 18}") for rank, n in enumerate([2, 3, 4, 1, 5], 1)]
    assert sorted(run("preview_orders", raw, "place security_name")) == expected
    expected = [("giro", "DE01", "giro", "Giro"), ("giro", "DE01", None, "Giro")]
    assert sort_rows(run("bank_feed_accounts", raw)) == expected


def test_portfolio_performance_reflects_price_changes_not_cash_flows(run, frame):
    fills = table(
        "broker_name execution_date direction quantity_executed execution_price",
        ("Mine", "2025-03-10", "Kauf", 10, 10),
        ("Mine", "2025-03-20", "Kauf", 90, 20),
        ("Other", "2025-04-30", "Verkauf", 1, 5),
        ("Mine", "2025-06-01", "Verkauf", 200, 15),
    )
    orders_df = frame(schemas.SECURITIES_ORDERS, fills, isin="XX1", status="Ausgeführt")
    assert sorted(run("depot_performance", {"securities_orders": orders_df})) == [
        ("Mine", "2025-03-01", "2000", pytest.approx(2), 1),
        ("Mine", "2025-04-01", "500", pytest.approx(0.5), pytest.approx(0.25)),
        ("Mine", "2025-05-01", "500", pytest.approx(0.5), pytest.approx(0.25)),
        ("Mine", "2025-06-01", "0", pytest.approx(1.5), pytest.approx(0.75)),
        *(("Other", f"2025-0{month}-01", "0", 1, 1) for month in (4, 5, 6)),
    ]
