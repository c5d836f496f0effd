"""Tests for sketch accuracy against exact results and model accuracy on held-out data."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.analytics import forecast, sketches
from ledgerflow.analytics.classifier import CategoryModel, extract_labelled_transactions
from ledgerflow.plans.categorization import train_and_predict_categories
from ledgerflow.reports.categories import categorize
from ledgerflow.sources.dataset import Dataset
from tests.support import BANK_HEADER, column_values, raw_tables, table, values

MAY = date(2025, 5, 1)


@pytest.fixture
def sample(spark, data_root):
    return Dataset(spark, f"{data_root}/sf0.1")


@pytest.fixture(params=["small", "sample"])
def ledger(frame, sample, request):
    if request.param == "sample":
        return sample["bank_transactions"].repartition(5)
    rng = random.Random(11)
    choices = {
        "booking_date": ["2024-12-31", "2025-01-01", "2025-02-01", None],
        "amount": ["-9999999999.99", "-0.01", -5, -5, 0, 7, None],
        "counterpart": ["", " ", "REWE", "rewe", None],
        "bank_name": ["", None],
    }
    rows = [
        {name: rng.choice(options) for name, options in choices.items()}
        for _ in range(200)
    ]
    return frame(schemas.BANK_TRANSACTIONS, rows)


def test_distinct_counts_are_within_five_percent(ledger):
    rows_by_period = defaultdict(list)
    for row in ledger.dropna(subset=["booking_date"]).collect():
        month = row.booking_date.replace(day=1)
        for period in [
            ("month", month),
            ("year", month.replace(month=1)),
            ("all", None),
        ]:
            rows_by_period[period].append(row)

    def approx_distinct(rows, name):
        return pytest.approx(len({row[name] for row in rows} - {None}), rel=0.05)

    assert {
        row[:2]: row[2:] for row in sketches.estimate_distinct_counts(ledger).collect()
    } == {
        period: (
            len(rows),
            approx_distinct(rows, "counterpart"),
            approx_distinct(rows, "bank_name"),
        )
        for period, rows in rows_by_period.items()
    }


def test_quantiles_are_observed_amounts_within_rank_tolerance(ledger):
    groups = defaultdict(list)
    for row in (
        categorize(ledger).filter("amount < 0 AND booking_date IS NOT NULL").collect()
    ):
        groups[row.category, row.booking_date.replace(day=1)].append(-row.amount)
    actual = sketches.estimate_expense_quantiles(ledger).collect()
    assert {row[:2]: row.expense_count for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        amounts = sorted(groups[row[:2]])
        tolerance = 0.005 * len(amounts) + 1
        assert row.p50 <= row.p90 <= row.p99
        for quantile, amount in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_frequent_payees_have_full_recall_and_bounded_count_error(ledger):
    exact_counts = Counter(
        column_values(
            ledger.filter("amount < 0 AND counterpart IS NOT NULL"), "counterpart"
        )
    )
    total = exact_counts.total()
    actual = sketches.frequent_payees(ledger).collect()
    assert {row.counterpart for row in actual} >= {
        p for p in exact_counts if exact_counts[p] >= 0.005 * total
    }
    for payee, payment_count, total_count in actual:
        assert total_count == total
        assert exact_counts[payee] >= 0.004 * total
        assert abs(payment_count - exact_counts[payee]) <= 0.001 * total


def test_forecast_beats_previous_month_baseline(sample):
    spending, active_in_june = defaultdict(int), set()
    for row in (
        sample["bank_transactions"]
        .dropna(subset=["bank_name", "booking_date"])
        .collect()
    ):
        month = f"{row.booking_date:%Y-%m}"
        spending[row.bank_name, month] -= min(row.amount or 0, 0)
        if month == "2025-06":
            active_in_june.add(row.bank_name)
    required_months = ["2024-11", "2024-12", "2025-01", "2025-02", "2025-03", "2025-04"]
    expected = [
        (bank, spending[bank, "2025-04"], spending[bank, "2025-05"])
        for bank in sorted(active_in_june)
        if all(spending[bank, month] for month in required_months)
    ]
    results = forecast.backtest(sample["bank_transactions"], MAY).collect()
    assert sorted(row[:3] for row in results) == expected and len(results) >= 200
    forecast_error = sum(abs(row.forecast - float(row.actual)) for row in results)
    assert forecast_error <= 0.95 * float(
        sum(abs(row.previous - row.actual) for row in results)
    )


def test_forecast_ignores_outliers_and_future_data(frame):
    history = [
        ("2025-01-15", -10),
        ("2025-02-15", -10),
        ("2025-03-15", -900),
        ("2025-04-15", -10),
    ]
    ignored = [
        ("2025-05-01", -5000),
        ("2025-06-01", -5000),
        (None, -5000),
        ("2025-04-01", None),
    ]
    for rows in (history, history + ignored):
        transactions = table("booking_date amount", *rows)
        ledger = frame(schemas.BANK_TRANSACTIONS, transactions, bank_name="A")
        assert values(forecast.forecast_spending(ledger, MAY)) == [("A", 10.0)]


def test_predicted_categories_match_held_out_labels(sample, frame, tmp_path):
    ledger = sample["bank_transactions"]
    predictions = train_and_predict_categories(
        extract_labelled_transactions(sample), ledger, str(tmp_path)
    ).collect()
    matches = [
        row.category == row.held_out_label for row in predictions if row.held_out_label
    ]
    assert len(predictions) == ledger.count() and len(matches) >= 200
    assert sum(matches) / len(matches) >= 0.85
    (report_path,) = tmp_path.glob("accuracy/*.json")
    expected = {
        "example_count": len(matches),
        "accuracy": pytest.approx(sum(matches) / len(matches)),
    }
    assert json.loads(report_path.read_text()) == expected

    model = CategoryModel.load(f"{tmp_path}/model")
    assert dict(values(model.categorize(ledger), "id category")) == dict(
        row[:2] for row in predictions
    )
    (prediction,) = column_values(
        model.categorize(frame(schemas.BANK_TRANSACTIONS, [{}])), "category"
    )
    assert prediction in {row.held_out_label for row in predictions} - {None}


@pytest.mark.parametrize(("new_label", "category"), [(" Food ", "Food"), (" ", None)])
def test_stored_transaction_labels_are_excluded_from_training(
    spark, tmp_path, new_label, category
):
    lines = [
        "1.1.2025,-1,Cinema,,,,",
        "1.1.2025,-1,Cinema,,,,Fun",
        "1.1.2025,-1,Cinema,,,,Later",
    ]
    lines.append(f"2.1.2025,-9,Bakery,,,,{new_label}")
    header = f"{BANK_HEADER},Kategorie"
    raw = raw_tables(
        spark, bank=[{"header_text": header, "record_text": line} for line in lines]
    )
    labelled_df = extract_labelled_transactions(raw)
    ledger = labelled_df.filter(F.col("counterpart") == "Cinema").drop("label")
    predictions_df = train_and_predict_categories(labelled_df, ledger, str(tmp_path))
    assert values(predictions_df, "category held_out_label") == [(category, "Fun")]


def test_classifier_learns_rarest_of_many_labels(spark):
    labels_df = spark.range(499).selectExpr(
        "translate(id DIV 2, '0123456789', 'abcdefghij') label"
    )
    feature_exprs = "'Shop ' || label counterpart", "label description", "-1 amount"
    training_df = labels_df.selectExpr("label", *feature_exprs)
    predictions = values(
        CategoryModel.train(training_df).categorize(training_df), "label category"
    )
    assert ("cej", "cej") in predictions
    assert len({category for _, category in predictions}) == 250
