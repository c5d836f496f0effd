"""Test refund matching and merchant rankings against hand-calculated and brute-force results."""

import os
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from ledgerflow import schemas
from ledgerflow.analytics import queries
from ledgerflow.sources.dataset import Dataset
from tests.support import sort_rows, table, values

CARD_PAYMENT_COLUMNS = "payment_id booking_date amount counterpart"


@pytest.fixture
def cards(frame):
    def build_tables(*rows):
        defaults = {"bank_name": "Giro", "currency": "EUR"}
        payments_df = frame(
            schemas.CARD_PAYMENTS, table(CARD_PAYMENT_COLUMNS, *rows), **defaults
        )
        return {
            "bank_transactions": frame(schemas.BANK_TRANSACTIONS),
            "card_payments": payments_df,
        }

    return build_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(spark, data_root, request):
    if not os.path.isdir(f"{data_root}/{request.param}"):
        pytest.skip("the data folder has no irregular tables")
    return Dataset(spark, f"{data_root}/{request.param}")


def collect_payments_and_merchants(spark, tables):
    table_names = {"ledger": "bank_transactions", "card": "card_payments"}
    rows = [
        (origin, row)
        for origin, name in table_names.items()
        for row in tables[name].collect()
    ]
    return rows, dict(
        values(queries.merchant_name_grouping(spark, tables), "counterpart merchant")
    )


def match_refunds_brute_force(spark, tables):
    rows, merchants = collect_payments_and_merchants(spark, tables)
    events_by_key = defaultdict(list)
    for origin, row in rows:
        is_complete = None not in (
            row.bank_name,
            row.currency,
            row.booking_date,
            row.amount,
        )
        if is_complete and row.counterpart not in (None, "", "Unbekannt", "Unknown"):
            merchant = merchants.get(row.counterpart, row.counterpart)
            group = events_by_key[origin, row.bank_name, row.currency, merchant]
            group.append((row.booking_date, row[0], row.amount))
    for (origin, bank, _, merchant), events in events_by_key.items():
        remaining = {
            (expense_date, expense_id): -amount
            for expense_date, expense_id, amount in events
            if amount < 0
        }
        for refund_date, refund_id, amount in sorted(
            event for event in events if event[2] > 0
        ):
            candidates = [
                (
                    refundable != amount,
                    refund_date - expense_date,
                    expense_id,
                    expense_date,
                )
                for (expense_date, expense_id), refundable in remaining.items()
                if refundable >= amount and 0 <= (refund_date - expense_date).days <= 90
            ]
            if candidates:
                *_, expense_id, expense_date = min(candidates)
                remaining[expense_date, expense_id] -= amount
                ids = str(refund_id), str(expense_id)
                yield origin, *ids, bank, merchant, refund_date, expense_date, amount, remaining[
                    expense_date, expense_id
                ]


def test_refund_matching_prefers_exact_amount_then_latest_expense(spark, cards):
    tables = cards(
        (1, "2025-01-01", -30, "AMAZON"),
        (10, "2025-02-01", -50, "Amazon"),
        (9, "2025-02-01", -50, "Amazon 7"),
        (2, "2025-04-01", 30, "Amazon"),
        (3, "2025-04-02", 30, "Amazon"),
        (4, "2025-04-02", 51, "Amazon"),
        (5, "2025-04-03", 20, "Amazon"),
        (6, "2025-05-03", 50, "Amazon"),
    )
    actual = values(
        queries.refund_matching(spark, tables), "refund_id expense_id remaining"
    )
    assert sorted(actual) == [("2", "1", "0"), ("3", "9", "20"), ("5", "9", "0")]
    assert sorted(values(queries.net_spending(spark, tables))) == [
        ("Giro", "2025-01-01", "Shopping", "30", "30", "0"),
        ("Giro", "2025-02-01", "Shopping", "100", "50", "50"),
    ]


def test_high_volume_merchant_refunds_match_brute_force(spark, cards):
    rng = random.Random(1)
    amounts = [-9, -6, -4, -3, 0, 1, 2, 3, 5, 8, 12]
    dates = [date(2025, 1, 1) + timedelta(9 * n) for n in range(30)]
    tables = cards(
        *((n, rng.choice(dates), rng.choice(amounts), "Shop") for n in range(900))
    )
    actual = queries.refund_matching(spark, tables).collect()
    assert sort_rows(actual) == sort_rows(match_refunds_brute_force(spark, tables))


def test_sample_refunds_match_brute_force(spark, sample):
    actual = queries.refund_matching(spark, sample).collect()
    assert actual and sort_rows(actual) == sort_rows(
        match_refunds_brute_force(spark, sample)
    )


def test_sample_merchant_ranking_matches_brute_force_and_preserves_categories(
    spark, sample
):
    def categorize_counterpart(name):
        if "REWE" in (name or "") or "EDEKA" in (name or ""):
            return "Groceries"
        return "Shopping" if "AMAZON" in (name or "") else "Other"

    rows, merchants = collect_payments_and_merchants(spark, sample)
    expenses = defaultdict(list)
    categories = defaultdict(set)
    for _, row in rows:
        merchant = merchants.get(row.counterpart, row.counterpart)
        categories[merchant].add(categorize_counterpart(row.counterpart))
        if (row.amount or 0) < 0:
            expenses[merchant].append(row)
    total_spend = {
        merchant: -sum(row.amount for row in payments)
        for merchant, payments in expenses.items()
    }
    ranks, expected = defaultdict(int), []
    for merchant in sorted(
        total_spend, key=lambda name: (-total_spend[name], name is None, name)
    ):
        category = min(
            categories[merchant], key=["Groceries", "Shopping", "Other"].index
        )
        ranks[category] += 1
        payments = expenses[merchant]
        counts = len(payments), len({row.bank_name for row in payments} - {None})
        expected.append(
            (merchant, category, ranks[category], *counts, total_spend[merchant])
        )

    actual = queries.spending_by_merchant(spark, sample).collect()
    assert sort_rows(actual) == sort_rows(expected)
    assert all(
        categories[row.merchant] == {"Other"}
        for row in actual
        if row.category == "Other"
    )
