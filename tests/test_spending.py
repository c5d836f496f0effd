"""Tests for spending analytics, covering thresholds and a random ledger with ties and nulls."""

import random
from datetime import date, timedelta
from functools import partial
from itertools import accumulate

import pytest

from ledgerflow import schemas
from ledgerflow.analytics import queries, spending
from ledgerflow.analytics.transfers import internal_transfers
from ledgerflow.named_queries import get_query_sql
from tests.support import assert_matches_sql, column_values, table, values

START_DATE = date(2025, 1, 1)


def day(number):
    return START_DATE + timedelta(days=number)


@pytest.fixture
def ledger(frame):
    defaults = {
        "bank_name": "Giro",
        "counterpart": "Shop",
        "currency": "EUR",
        "description": "x",
    }
    return partial(frame, schemas.BANK_TRANSACTIONS, **defaults)


@pytest.mark.usefixtures("small_partitions")
@pytest.mark.parametrize(
    "name",
    [
        "budget_tracking",
        "daily_running_balance",
        "internal_transfers",
        "top_payees_per_bank",
        "unusual_expenses",
    ],
)
def test_query_matches_reference_sql_on_random_ledger(spark, ledger, tmp_path, name):
    rng = random.Random(7)
    choices = {
        "bank_name": ["A"] * 5 + ["B", "C", "", None],
        "booking_date": [None, *map(day, range(120))],
        "amount": [-5, 5, -20, 20] * 20 + [-900, 0, None],
        "currency": ["EUR"] * 8 + ["USD", None],
        "description": ["move"] * 8 + ["", None],
        "counterpart": ["REWE", "AMAZON", "a", "B", "ä", "🙂", "", None],
    }
    rows = [
        {key: rng.choice(options) for key, options in choices.items()}
        for _ in range(3000)
    ]
    ledger(rows).write.parquet(f"{tmp_path}/bank_transactions.parquet")
    result = getattr(queries, name)(spark, str(tmp_path))
    assert not result.isEmpty()
    assert_matches_sql(result, get_query_sql(name), tmp_path)


def test_budget_is_exceeded_only_when_spending_is_above_a_configured_limit(ledger):
    rows = table(
        "booking_date counterpart amount",
        (day(0), "REWE", -30),
        (day(1), "REWE", 500),
        (day(2), "REWE", "-0.01"),
        (day(2), "Shop", -9999),
    )
    usage_df = spending.compute_budget_usage(ledger(rows), {"Groceries": 30}).orderBy(
        "category"
    )
    assert values(usage_df, "budget remaining exceeded_on") == [
        ("30", "-0.01", "2025-01-03"),
        (None, None, None),
    ]


def test_detects_recurring_payments(ledger):
    gaps_by_payee = {
        "just regular": [26, 35, 30, 30, 99],
        "irregular": [30, 30, 30, 36],
        "too short": [30, 30],
        "quarterly": [85, 97, 90],
    }
    rows = [
        {"counterpart": payee, "booking_date": day(offset), "amount": -1 - index}
        for payee, gaps in gaps_by_payee.items()
        for index, offset in enumerate(accumulate(gaps, initial=0))
    ]
    rows += [rows[-1], rows[-1] | {"amount": 50}, rows[-1] | {"booking_date": None}]
    recurring_df = spending.detect_recurring_payments(ledger(rows))
    columns = "counterpart cadence payment_count typical_amount last_amount"
    assert sorted(values(recurring_df, columns)) == [
        ("just regular", "monthly", 6, "-4", "-6"),
        ("quarterly", "quarterly", 4, "-3", "-8"),
    ]


def test_unusual_expense_baseline_uses_only_preceding_days(ledger):
    history = [{"booking_date": day(0), "amount": -1}] * 10
    candidates = table(
        "id booking_date amount",
        ("same day", day(-91), -500),
        ("tenfold", day(90), -10),
        ("above", day(90), "-10.01"),
        ("too late", day(91), -500),
    )
    outliers_df = spending.unusual_expenses(ledger(history + candidates))
    assert values(outliers_df, "id history_count history_mean") == [("above", 10, -1.0)]


def test_transfer_leg_is_not_rematched_when_its_best_match_is_taken(ledger):
    rows = table(
        "id bank_name booking_date amount",
        ("d1", "A", day(0), -5),
        ("d2", "A", day(0), -5),
        ("c0", "A", day(1), 5),
        ("c1", "B", day(1), 5),
        ("c2", "C", day(3), 5),
        ("early", "B", day(-1), 5),
    )
    pairs_df = internal_transfers(ledger(rows))
    assert values(pairs_df, "debit_id credit_id lag_days") == [("d1", "c1", 1)]
    assert (
        column_values(internal_transfers(ledger(rows), max_lag_days=0), "debit_id")
        == []
    )
