"""Tests for parsing and validating bank feed responses and exchange API pages."""

from hashlib import md5

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.sources import feed
from ledgerflow.sources.checked import read_checked_feed_entries
from ledgerflow.sources.exchange import check_trades, check_wallets
from ledgerflow.sources.paging import classify_polls
from tests.support import (
    TODAY,
    account,
    column_values,
    entry,
    page,
    raw_tables,
    table,
    trade,
    values,
    wallet,
)


@pytest.fixture
def entries(spark):
    return lambda *responses: read_checked_feed_entries(
        raw_tables(spark, feed=responses)
    ).orderBy(*feed.FEED_ORDER)


@pytest.fixture
def pages(spark):
    return lambda *bodies: raw_tables(spark, trades=bodies)["crypto_trade_pages"]


def test_feed_entries_get_defaults_and_stable_ids(entries):
    df = entries(
        [None, account(entry("", " -7.255 ", booking_date="2025-06-02"))], None, []
    )
    expected_id = md5(b"DE01_2025-06-02_-7.255_").hexdigest()
    assert values(
        df, "account_pos entry_pos id amount counterpart description reason"
    ) == [(1, 0, expected_id, "-7.26", "Unknown", "", None)]


def test_feed_entries_report_first_validation_error(entries):
    invalid_account = account(
        entry("2025-6-2", "1", booking_date="2025-06-02"),
        None,
        entry("2025-06-02", "1,5"),
        entry("2025-06-02", "1e10"),
        {"date": "2025-06-02"},
    )
    df = entries([account(entry(None, None), iban=None), invalid_account])
    assert (
        column_values(df, "reason")
        == ["missing_id"] + ["bad_date"] * 2 + ["bad_number"] * 3
    )
    assert '"1,5"' in column_values(df, "raw_content")[3]


@pytest.mark.parametrize(("days", "kept"), [((), [1, 2]), ((0,), [2])])
def test_feed_window_bounds_are_inclusive(entries, days, kept):
    booking_dates = ["2025-03-31", "2025-04-01", "2025-06-30", "2025-07-01"]
    df = entries([account(*(entry(day, "1") for day in booking_dates))])
    assert (
        column_values(df.filter(feed.in_window(F.lit(TODAY), *days)), "entry_pos")
        == kept
    )


def test_uses_latest_valid_balance_per_account(spark):
    responses = table(
        "fetched_at accounts",
        ("2025-06-03", [account(balance="locked"), account(iban=None, balance="9")]),
        ("2025-06-02", [account(balance="2"), account(balance="3.005")]),
        ("2025-06-01", [account(balance="1"), account(iban="DE02", balance="-4")]),
    )
    raw = raw_tables(spark, feed=responses)
    balances_df = feed.balances(raw["bank_feed_responses"], raw["source_registry"])
    assert sorted(values(balances_df, "iban balance fetched_at")) == [
        ("DE01", "3.01", "2025-06-02 00:00:00"),
        ("DE02", "-4", "2025-06-01 00:00:00"),
    ]
    string_balances = F.col("balances").cast("map<string,string>")
    maps_df = feed.build_balance_maps(balances_df, raw["source_registry"]).select(
        "bank_name", string_balances
    )
    assert values(maps_df) == [("Giro", {"DE01": "3.01", "DE02": "-4.00"})]


def test_builds_one_balance_map_per_bank(spark, frame):
    banks = table(
        "source_id source_name", ("giro", "Giro"), ("before", "Giro"), ("new", "New")
    )
    registry_df = frame(schemas.SOURCE_REGISTRY, banks, kind="bank_feed", enabled=True)
    columns = [
        "if(id = 0, 'before', 'giro') source_id",
        "string(id) iban",
        "id balance",
    ]
    maps_df = feed.build_balance_maps(
        spark.range(150_001).selectExpr(*columns), registry_df
    )
    sizes_df = maps_df.select("bank_name", "account_count", F.size("balances"))
    assert sorted(values(sizes_df)) == [("Giro", 150_000, 150_000), ("New", 0, 0)]


def test_trades_preserve_local_date_and_decimal_precision(pages):
    body = page(
        trade(
            "t", cryptocoin_symbol="", asset_symbol="GOLD", amount_cryptocoin=7, fee={}
        )
    )
    df = check_trades(pages(body.replace("7", "1234567890.123456785")))
    assert values(
        df, "trade_date asset_symbol asset_type shares price_eur fee_eur reason"
    ) == [("2025-06-01", "GOLD", None, "1234567890.12345679", "0", "0", None)]


def test_invalid_trades_are_rejected_individually(pages):
    cases = [
        (trade(None), "missing_id"),
        (None, "missing_id"),
        (5, "missing_id"),
        ({"id": "a"}, "bad_date"),
        (trade("b", time=None, price=None), "bad_date"),
        (trade("c", price=None), "bad_number"),
        (trade("d", price="n/a"), "bad_number"),
        (trade("e", price=1e8), "bad_number"),
        (trade("f", fee=None), "bad_number"),
        (trade("g", fee={"amount": None}), "bad_number"),
        (trade("", price=" 1e-2 "), None),
    ]
    df = check_trades(pages(page(*(element for element, _ in cases))))
    assert column_values(df.orderBy("pos"), "reason") == [reason for _, reason in cases]


def test_malformed_pages_are_rejected_and_empty_pages_yield_no_rows(pages):
    valid = page(trade("a"))
    # These bodies are intentionally malformed.
    bodies = [
        None,
        "",
        "<html>",
        valid[:-1],
        valid + "<html>",
        f"[{valid}]",
        '{"data": null}',
        "{}",
    ]
    bodies += ['{"data": {}}', '{"data": "[]"}', valid.replace('"', "'")]
    bodies += [f"{valid},{valid}", f"{valid}]<html>", f"{valid},1]"]
    df = check_trades(pages(*bodies, page())).orderBy("page_id")
    assert values(df, "pos reason raw_content") == [
        (None, "bad_page", body) for body in bodies
    ]


def test_duplicate_json_keys_are_allowed_regardless_of_session_config(pages, settings):
    def build_duplicate_key_page(*elements, **meta):
        return page(*elements, **meta).replace(
            '"id"', '"note": 1, "note": 2, "id": "old", "id"', 1
        )

    def load_with_strict_config(*bodies):
        settings({"spark.sql.variant.allowDuplicateKeys": "false"})
        return pages(*bodies)

    expected = [("a", None), ("b", None)]
    trades = build_duplicate_key_page(trade("a"), trade("b"))
    assert (
        values(check_trades(load_with_strict_config(trades)), "id reason") == expected
    )
    wallets = build_duplicate_key_page(wallet("a"), wallet("b"))
    assert (
        values(check_wallets(load_with_strict_config(wallets)), "id reason") == expected
    )
    polls_df = load_with_strict_config(
        {"poll_id": 1, "body": trades}, {"poll_id": 2, "body": f"{trades},{trades}"}
    )
    outcomes = values(classify_polls(polls_df), "poll_id outcome")
    assert sorted(outcomes) == [(1, "complete"), (2, "broken")]


def test_missing_balance_defaults_to_zero_and_null_balance_is_rejected(pages):
    body = page(
        {"id": "bare"},
        wallet(
            "fiat",
            cryptocoin_symbol=None,
            fiat_symbol="EUR",
            balance=2.5,
            is_default=True,
        ),
        wallet("void", balance=None, is_default=None),
        {"id": "hollow", "attributes": None},
    )
    df = check_wallets(pages(body)).orderBy("pos")
    assert values(df, "asset_symbol balance is_default reason") == [
        (None, "0", False, None),
        ("EUR", "2.5", True, None),
        (None, None, False, "bad_number"),
        (None, "0", False, "bad_number"),
    ]


@pytest.mark.parametrize("short_poll", [0, 2, 200])
def test_classifies_poll_outcomes(pages, short_poll):
    def page_with_cursor(cursor):
        return page(trade("t"), next_cursor=cursor)

    saved_pages = table(
        "poll_id request_cursor body",
        (1, None, page_with_cursor("a")),
        (1, "a", "<html>"),
        (1, "a", page_with_cursor("")),
        (1, "a", page_with_cursor("retried")),
        (1, "stray", page_with_cursor("a")),
        (2, None, page_with_cursor("a")),
        (2, "b", page_with_cursor(None)),
        (3, None, page_with_cursor("a")),
        (3, "a", page(next_cursor="a")),
        (4, "", page_with_cursor(None)),
        (5, None, None),
        *(
            (6, str(step) if step else None, page_with_cursor(str(step + 1)))
            for step in range(70)
        ),
    )
    assert sorted(values(classify_polls(pages(*saved_pages), short_poll))) == [
        (1, "complete", 2, 2, 1, None),
        (2, "broken", 1, 1, 1, "a"),
        (3, "loop", 2, 1, 0, None),
        (4, "broken", 0, 0, 1, None),
        (5, "broken", 0, 0, 0, None),
        (6, "broken", 70, 70, 0, "70"),
    ]
