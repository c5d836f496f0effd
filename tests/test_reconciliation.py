"""Test cross-source reconciliation queries against hand-calculated results."""

from ledgerflow import schemas
from ledgerflow.analytics import queries
from tests.support import account, entry, raw_tables, table, values


def test_double_booked_payments_are_counted_once_per_id_pair(spark):
    export_lines = ["2.6.2025,-5,A,one,,"] * 2 + [
        "2.6.2025,-5,A,two,,",
        "3.6.2025,-5,A,,,",
    ]
    feed_account = account(
        *(entry("2025-06-02", "-5.0", purpose=text) for text in "xyz")
    )
    tables = raw_tables(spark, bank=export_lines, feed=[[feed_account], [feed_account]])
    result_df = queries.double_booked_payments(spark, tables)
    assert values(result_df) == [("Giro", "2025-06-02", "-5", 2, 3, 2, "-10")]


def test_reported_balance_is_reconciled_with_transactions_up_to_its_date(spark, frame):
    accounts = [
        account(entry("2025-06-29", "-2"), balance="100"),
        account(iban="B", balance="1"),
    ]
    source_tables = raw_tables(
        spark, bank=["1.6.2025,-1,A,,,", "30.6.2025,-900,A,,,"], feed=[accounts]
    )
    existing_rows = table(
        "bank_name booking_date amount",
        ("Giro", "2020-01-01", 50),
        ("Giro", None, 900),
        ("giro", "2020-01-01", 900),
    )
    tables = source_tables | {
        "bank_transactions": frame(schemas.BANK_TRANSACTIONS, existing_rows)
    }
    result_df = queries.balance_reconciliation(spark, tables)
    assert values(result_df) == [("Giro", 2, "2025-06-29", "101", "47", "54")]


def test_reconciliation_includes_wallet_only_and_trade_only_assets(spark, frame):
    wallets = table(
        "asset_symbol balance", ("BOTH", "1.00000001"), ("HELD", None), (None, 5)
    )
    trades = table(
        "asset_symbol type shares",
        ("BOTH", "buy", 3),
        ("BOTH", "sell", 2),
        ("BOTH", "BUY", 9),
        ("SOLD", "sell", 4),
    )
    tables = {
        "crypto_wallets": frame(schemas.CRYPTO_WALLETS, wallets),
        "crypto_trades": frame(schemas.CRYPTO_TRADES, trades),
    }
    assert sorted(values(queries.wallet_trade_reconciliation(spark, tables))) == [
        ("BOTH", 1, 3, "1.00000001", "1", "0.00000001"),
        ("HELD", 1, 0, "0", "0", "0"),
        ("SOLD", 0, 1, "0", "-4", "4"),
    ]
