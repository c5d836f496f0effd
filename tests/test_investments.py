"""Test cost basis, returns and balance history against pure-Python reference implementations."""

import random
from collections import defaultdict, deque
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import groupby

import pytest

from ledgerflow import schemas
from ledgerflow.analytics import average_cost, performance
from ledgerflow.analytics.lots import compute_open_lots, compute_realized_gains
from ledgerflow.analytics.wallet_history import compute_balance_periods
from ledgerflow.sources.dataset import Dataset
from ledgerflow.sources.exchange import check_wallets
from tests.support import TODAY, page, raw_tables, table, values, wallet


def cents(amount):
    return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)


def days_ago(days):
    return TODAY - timedelta(days=days)


def generate_random_rows(seed, count, **choices):
    rng = random.Random(seed)
    return [
        {name: rng.choice(options) for name, options in choices.items()}
        for _ in range(count)
    ]


@pytest.fixture(params=["crowded", "sample"])
def orders(spark, frame, data_root, request):
    if request.param == "sample":
        return Dataset(spark, f"{data_root}/sf0.01")["securities_orders"]
    rows = generate_random_rows(
        8,
        1500,
        broker_name=["hot"] * 6 + ["a", "b", "", None],
        isin=["hot"] * 6 + ["X", None],
        status=["Ausgeführt"] * 6 + ["ausgeführt", "Offen"],
        direction=["Kauf", "Kauf", "Verkauf", None],
        execution_date=[
            None,
            *map(days_ago, [-1, 0, 1, 2, 40, 41, 300, 301, 700, 701]),
        ],
        quantity_executed=["0.00000001", "0.33333333", 1, 1, 2, 7, "12.5", 0, -1, None],
        execution_price=["0.005", "9.9999", 10, "12.3456", 15, 0, None],
    )
    return frame(schemas.SECURITIES_ORDERS, rows)


@pytest.fixture(params=["crowded", "sample"])
def trades(spark, frame, data_root, request):
    if request.param == "sample":
        return Dataset(spark, f"{data_root}/sf0.01")["crypto_trades"]
    rows = generate_random_rows(
        9,
        900,
        asset_symbol=["A", "A", "", None],
        trade_date=[None, *map(days_ago, range(60))],
        type=["buy", "buy", "sell", "sell", "BUY", None],
        shares=["0.00000001", 1, 1, 2, "3.5", 0, None],
        total_eur=[0, "9.99", 100, -5, None],
        fee_eur=["0.0149", None],
    )
    return frame(schemas.CRYPTO_TRADES, rows)


def get_sorted_fills(orders):
    fills = [
        row
        for row in orders.collect()
        if row.status in ("Ausgeführt", "ausgeführt")
        and None not in (row.broker_name, row.isin, row.execution_date)
        and row.execution_date <= TODAY
        and min(row.quantity_executed or 0, row.execution_price or 0) > 0
    ]
    return sorted(
        fills, key=lambda row: (row.execution_date, row.direction != "Kauf", row.id)
    )


@pytest.mark.usefixtures("small_partitions")
@pytest.mark.parametrize("hot_key_rows", [20, 10_000])
def test_realized_gains_and_open_lots_match_fifo_reference(orders, hot_key_rows):
    lot_queues, expected = defaultdict(deque), {}
    for fill in get_sorted_fills(orders):
        lots = lot_queues[fill.broker_name, fill.isin]
        if fill.direction == "Kauf":
            lots.append((fill.id, fill.quantity_executed, fill.execution_price))
            continue
        unmatched, cost = fill.quantity_executed, 0
        while unmatched and lots:
            lot_id, shares, price = lots.popleft()
            sold_shares = min(shares, unmatched)
            unmatched = unmatched - sold_shares
            cost = cost + sold_shares * price
            if shares > sold_shares:
                lots.appendleft((lot_id, shares - sold_shares, price))
        matched = fill.quantity_executed - unmatched
        proceeds = cents(matched * fill.execution_price)
        expected[fill.id] = (
            matched,
            unmatched,
            cents(cost),
            proceeds,
            proceeds - cents(cost),
        )
    actual = compute_realized_gains(orders, TODAY, hot_key_rows).collect()
    assert len(actual) == len(expected) > 100
    assert {row.id: tuple(row[4:]) for row in actual} == expected

    expected_lots = [
        (lot_id, n, cents(n * price))
        for lots in lot_queues.values()
        for lot_id, n, price in lots
    ]
    open_lots_df = compute_open_lots(orders, TODAY, hot_key_rows).select(
        "id", "remaining_quantity", "cost"
    )
    assert sorted(map(tuple, open_lots_df.collect())) == sorted(expected_lots)


def test_moving_average_cost_matches_sequential_reference(trades):
    valid_trades = [
        row
        for row in trades.collect()
        if row.type in ("buy", "sell")
        and None not in (row.asset_symbol, row.trade_date, row.total_eur)
        and (row.shares or 0) > 0
    ]
    positions = defaultdict(lambda: (0, 0))
    expected = {}
    for row in sorted(valid_trades, key=lambda row: (row.trade_date, row.type)):
        (held, cost), shares = positions[row.asset_symbol], Fraction(row.shares)
        if row.type == "buy":
            held = held + shares
            cost = cost + Fraction(row.total_eur + (row.fee_eur or 0))
        else:
            held, cost = (
                (held - shares, cost * (1 - shares / held)) if shares < held else (0, 0)
            )
        positions[row.asset_symbol] = held, cost
        avg_cost = pytest.approx(float(cost / held), rel=1e-9) if held else None
        expected[row.asset_symbol, row.trade_date] = (held, avg_cost)
    actual = average_cost.moving_average_costs(trades).collect()
    assert len(actual) == len(expected) > 50
    assert {
        row[:2]: (Fraction(row.held_shares), row.average_cost) for row in actual
    } == expected


def test_money_weighted_return_solves_irr_equation(orders):
    cash_flows = defaultdict(list)
    end_values = defaultdict(Decimal)
    for fill in get_sorted_fills(orders):
        amount = float(fill.quantity_executed * fill.execution_price)
        years = (TODAY - fill.execution_date).days / 365
        cash_flows[fill.broker_name].append(
            (-amount if fill.direction == "Kauf" else amount, years)
        )
    for position in performance.compute_market_positions(orders, TODAY).collect():
        end_values[position.broker_name] += position.market_value

    def net_future_value(broker, rate):
        compounded = sum(
            amount * (1 + rate) ** years for amount, years in cash_flows[broker]
        )
        return float(end_values[broker]) + compounded

    actual = performance.compute_money_weighted_returns(orders, TODAY).collect()
    assert sorted(row.broker_name for row in actual) == sorted(cash_flows)
    assert any(row.solvable for row in actual)
    for broker, fill_count, end_value, solvable, rate in actual:
        assert (fill_count, end_value) == (len(cash_flows[broker]), end_values[broker])
        assert solvable == (
            net_future_value(broker, -0.9) > 0.01
            and net_future_value(broker, 10) < -0.01
        )
        assert (rate is not None) == solvable
        if solvable:
            assert (
                net_future_value(broker, rate - 1e-6)
                > 0
                > net_future_value(broker, rate + 1e-6)
            )


def test_money_weighted_returns_match_known_rates(frame):
    rows = table(
        "broker_name execution_date direction execution_price",
        ("gain", days_ago(730), "Kauf", 100),
        ("gain", days_ago(0), "Verkauf", 121),
        ("misdated", days_ago(365_730), "Kauf", 100),
        ("misdated", days_ago(365_000), "Verkauf", 121),
        ("misdated", days_ago(0), "Verkauf", 1),
        ("only sells", days_ago(10), "Verkauf", 5),
    )
    defaults = {"isin": "X", "status": "Ausgeführt", "quantity_executed": 1}
    orders = frame(schemas.SECURITIES_ORDERS, rows, **defaults)
    result_df = performance.compute_money_weighted_returns(orders, TODAY)
    expected_rate = pytest.approx(0.1, abs=1e-6)
    rates = dict(values(result_df, "broker_name annual_rate"))
    assert rates == {
        "gain": expected_rate,
        "misdated": expected_rate,
        "only sells": None,
    }


@pytest.mark.usefixtures("small_partitions")
@pytest.mark.parametrize("hot_key_rows", [100, 10_000])
def test_balance_periods_group_consecutive_equal_balances(spark, hot_key_rows):
    readings = generate_random_rows(
        10, 600, id=["hot"] * 8 + ["a", "z"], balance=[0, 1, 1, 1, 1]
    )
    for i, reading in enumerate(readings):
        reading |= {"balance_eur": i, "at": f"2025-06-{1 + i // 30:02d} 00:00:00"}
    pages = [
        {
            "fetched_at": first["at"],
            "body": page(*(wallet(r["id"], **r) for r in (first, second))),
        }
        for first, second in zip(readings[::2], readings[1::2], strict=True)
    ]
    expected = []
    for wallet_id in ["a", "hot", "z"]:
        wallet_readings = (
            reading for reading in readings if reading["id"] == wallet_id
        )
        runs = [
            list(run)
            for _, run in groupby(
                wallet_readings, key=lambda reading: reading["balance"]
            )
        ]
        start_times = [run[0]["at"] for run in runs] + [None]
        for i, run in enumerate(runs):
            balances = str(run[-1]["balance"]), str(run[-1]["balance_eur"])
            expected.append(
                (wallet_id, i + 1, *balances, *start_times[i : i + 2], len(run))
            )
    checked_df = check_wallets(raw_tables(spark, wallets=pages)["crypto_wallet_pages"])
    assert sorted(values(compute_balance_periods(checked_df, hot_key_rows))) == expected
