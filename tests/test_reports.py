"""Test the standard reports on small tables against hand-calculated results."""

from functools import partial

import pytest

from ledgerflow import schemas
from ledgerflow.reports import cash, categories, securities, wealth
from tests.support import TODAY, column_values, sort_rows, table, values


@pytest.fixture
def ledger(frame):
    return partial(frame, schemas.BANK_TRANSACTIONS)


@pytest.fixture
def orders(frame):
    columns = "isin status direction quantity_executed execution_price"
    return lambda *rows: frame(schemas.SECURITIES_ORDERS, table(columns, *rows))


def test_monthly_cashflow_sorts_null_month_last(ledger):
    transactions = [
        ("2025-01-31", -3),
        ("2025-01-01", 5),
        ("2030-03-01", None),
        (None, 0),
    ]
    ledger_df = ledger(table("booking_date amount", *transactions))
    expected = [
        ("2030-03-01", "0", "0", None),
        ("2025-01-01", "-3", "5", "2"),
        (None, "0", "0", "0"),
    ]
    assert values(cash.monthly_cashflow(ledger_df, months=None)) == expected
    assert values(cash.monthly_cashflow(ledger_df, months=2)) == expected[:2]


def test_transaction_lists_use_strict_bounds_and_break_ties_by_id(ledger):
    ledger_df = ledger(
        table(
            "id booking_date amount",
            ("b", "2025-06-01", -5),
            ("B", "2025-07-15", -5),
            ("old", "2025-05-31", -9),
            ("undated", None, 0),
            ("hundred", "2025-01-01", 100),
            ("more", "2025-01-01", "100.01"),
        )
    )
    assert column_values(cash.top_expenses(ledger_df), "id") == ["old", "B", "b"]
    assert column_values(cash.top_expenses_this_month(ledger_df, TODAY), "id") == [
        "B",
        "b",
    ]
    assert column_values(cash.large_credits(ledger_df), "id") == ["more"]
    assert column_values(cash.recent_transactions(ledger_df), "id")[-3:] == [
        "hundred",
        "more",
        "undated",
    ]


def test_categorize_uses_first_matching_rule_and_is_case_sensitive(ledger):
    payees = ["AMAZON bei REWE", "xAMAZONx", "Amazon", None, "100% Bio"]
    ledger_df = ledger([{"counterpart": payee} for payee in payees])
    default_df = categories.categorize(ledger_df)
    assert (
        column_values(default_df, "category")
        == ["Groceries", "Shopping"] + ["Other"] * 3
    )
    custom_rules = {
        "Organic": ["%"],
        "Online": ["AMAZON", "Amazon"],
        **categories.DEFAULT_RULES,
    }
    custom_df = categories.categorize(ledger_df, custom_rules)
    assert column_values(custom_df, "category") == ["Online"] * 3 + ["Other", "Organic"]


def test_cashflow_cube_distinguishes_subtotals_from_null_groups(ledger):
    cube_df = categories.cashflow_cube(
        ledger(table("bank_name amount", (None, -1), ("A", 3)))
    )
    bank_totals_df = cube_df.filter("NOT by_month AND NOT by_category")
    assert sort_rows(values(bank_totals_df, "by_bank bank_name net")) == [
        (False, None, "2"),
        (True, "A", "3"),
        (True, None, "-1"),
    ]


def test_portfolio_valuation_and_recent_executed_orders(orders):
    orders_df = orders(
        ("held", "Ausgeführt", "Kauf", 10, 10),
        ("held", "ausgeführt", None, 1, 0),
        ("held", "Ausgeführt", "kauf", 2, None),
        ("held", "Ausgeführt", "Verkauf", None, 10),
        ("held", "AUSGEFÜHRT", "Kauf", 99, 99),
        ("closed", "Ausgeführt", "Kauf", 1, 1),
        ("closed", "Ausgeführt", "Verkauf", 1, 1),
        ("short", "Ausgeführt", "Verkauf", 1, 1),
        (None, "Ausgeführt", "Kauf", 4, None),
    )
    assert values(securities.portfolio_valuation(orders_df).drop("security_name")) == [
        ("held", "7", pytest.approx(20 / 3), "46.67"),
        (None, "4", None, None),
    ]
    assert securities.recent_executed_orders(orders_df).count() == 7


def test_compare_positions_distinguishes_missing_position_from_missing_price(orders):
    initial_orders = [
        ("sold", "Ausgeführt", "Kauf", 1, 2),
        (None, "Ausgeführt", "Kauf", 1, None),
    ]
    new_orders = [
        ("sold", "Ausgeführt", "Verkauf", 1, 2),
        (None, "Ausgeführt", "Kauf", 1, 3),
    ]
    changes_df = securities.compare_positions(
        orders(*initial_orders), orders(*initial_orders, *new_orders)
    )
    assert sort_rows(values(changes_df.drop("security_name"))) == [
        ("sold", "1", "0", "2", "0"),
        (None, "1", "2", None, "6"),
    ]


def test_total_wealth_includes_stale_values_of_empty_wallets(frame, ledger, orders):
    ledger_df = ledger(table("amount", ("9999999999.99",), ("9999999999.99",), (None,)))
    wallets_df = frame(schemas.CRYPTO_WALLETS, [{"balance": 0, "balance_eur": "0.02"}])
    total_df = wealth.total_wealth(
        ledger_df, orders(("A", "Ausgeführt", "Kauf", 3, "0.5")), wallets_df
    )
    assert values(total_df) == [("19999999999.98", 1.5, "0.02", 20000000001.5)]


def test_allocation_changes_are_relative_to_previous_snapshot_date(frame):
    holdings = table(
        "snapshot_date asset_type value_eur",
        ("2025-01-31", "cash", 10),
        ("2025-01-31", None, -10),
        ("2025-03-31", None, 5),
        ("2025-04-30", "cash", 30),
    )
    allocation_df = wealth.asset_allocation(
        frame(schemas.PORTFOLIO_SNAPSHOTS, holdings)
    )
    sorted_df = allocation_df.orderBy("snapshot_date", "asset_type")
    assert values(sorted_df, "share change_eur") == [(None, None)] * 2 + [
        (1, "15"),
        (1, "30"),
    ]
