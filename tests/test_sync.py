"""Tests for load and sync: keep-first deduplication, idempotency and failure isolation."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans.channels import (
    BANK_CSV,
    BROKER_CSV,
    CHANNELS,
    WALLETS,
    FeedWindow,
)
from ledgerflow.plans.loads import load
from ledgerflow.plans.order_status import merge_order_states
from ledgerflow.plans.sync import SYNCED_TABLES, sync
from ledgerflow.reports.summary import compute_control_totals, warehouse_summary
from ledgerflow.sources.checked import read_checked_orders
from ledgerflow.sources.configured import Source, SourceFiles
from ledgerflow.sources.outcome import accepted
from tests.support import (
    BANK_HEADER,
    NOW,
    account,
    column_values,
    entry,
    sort_rows,
    page,
    raw_tables,
    table,
    trade,
    values,
    wallet,
)

OPEN_ORDER = "Acme;XX1;Offen;Kauf;2.1.25;;10;;;"
EXECUTED_ORDER = "Acme;XX1;Ausgeführt;Kauf;2.1.25;3.1.25;10;10;5;50"


@pytest.fixture
def raw(spark):
    entries = [entry("2025-06-02", "-5"), entry("2025-03-31", "-6"), entry("soon", "1")]
    return raw_tables(
        spark,
        bank=[f"1.1.1999,-1,A,{'x' * 50}{suffix},," for suffix in ("first", "second")]
        + ["junk"],
        orders=[OPEN_ORDER, EXECUTED_ORDER],
        feed=[[account(*entries)]],
        trades=[
            page(trade("t", price=None), trade("t", price=2), trade("t", price=3)),
            None,
        ],
        wallets=[page(wallet("w", balance_eur=1), wallet("w", balance_eur=2))],
    )


def counts(result):
    return sorted(
        values(result.counts, "table_name loaded inserted skipped updated rejected")
    )


def snapshot_tables(warehouse):
    names = [*SYNCED_TABLES, "rejected_rows", "rejected_feed_records"]
    return {name: sort_rows(warehouse[name].collect()) for name in names}


def test_sync_keeps_first_row_per_key_and_is_idempotent(spark, warehouse, raw):
    assert counts(sync(spark, raw, warehouse.location, NOW)) == [
        ("bank_transactions", 3, 2, 1, 0, 2),
        ("crypto_trades", 2, 1, 1, 0, 2),
        ("crypto_wallets", 2, 1, 0, 1, 0),
        ("securities_orders", 2, 1, 1, 0, 0),
    ]
    assert sorted(column_values(warehouse["bank_transactions"], "description")) == [
        "",
        "x" * 50 + "first",
    ]
    assert column_values(warehouse["securities_orders"], "status") == ["Offen"]
    assert values(warehouse["crypto_trades"], "price_eur synced_at") == [
        ("2", str(NOW))
    ]
    assert values(warehouse["rejected_rows"], "reason record_text") == [
        ("short_row", "junk")
    ]
    assert sorted(values(warehouse["rejected_feed_records"], "kind reason")) == [
        ("bank_feed", "bad_date"),
        ("trade", "bad_number"),
        ("trade", "bad_page"),
    ]

    first_snapshot = snapshot_tables(warehouse)
    rerun = sync(spark, raw, warehouse.location, NOW)
    assert [load_result.inserted for load_result in rerun.loads] == [0, 0, 0, 0]
    assert snapshot_tables(warehouse) == first_snapshot
    assert warehouse["sync_runs"].count() == 8


def test_sync_reads_each_page_once(spark, warehouse, raw):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    names = ["crypto_trade_pages", "crypto_wallet_pages"]
    pages = {name: raw[name].mapInArrow(count_rows, raw[name].schema) for name in names}
    assert sync(spark, raw | pages, warehouse.location, NOW).errors == []
    assert rows_read.value == 3


def test_load_releases_its_staged_batch(warehouse, raw, stages_left):
    assert load(warehouse, raw, [BANK_CSV], NOW).inserted == 1
    assert stages_left() == 0


@pytest.mark.parametrize("kind", ["trade", "wallet", "bank_feed"])
def test_only_rejected_elements_are_serialized_to_json(raw, kind):
    rows = CHANNELS[kind].check(raw, FeedWindow()).collect()
    assert rows and all(row.raw_content is None for row in rows if row.reason is None)
    assert all(row.raw_content for row in rows if row.reason and row.pos is not None)


def test_disabled_sources_are_not_read(spark, warehouse, raw):
    exports = {
        name: raw[name] for name in raw if "feed" not in name and "page" not in name
    }
    result = sync(spark, exports, warehouse.location, NOW, exchange=False, feed=False)
    assert result.errors == []
    assert sorted(values(result.summary)) == [
        ("bank", "Giro", 1, "1999-01-01", "1999-01-01", "-1"),
        ("crypto", "trades", 0, None, None, None),
        ("crypto", "wallets", 0, None, None, None),
    ]


def test_failed_sources_are_reported_and_recovered_on_next_run(spark, warehouse, raw):
    outage = F.isnull(F.raise_error("storage is offline"))
    failing = raw | {
        "bank_export_records": raw["bank_export_records"].coalesce(1).filter(outage)
    }
    del failing["crypto_trade_pages"]
    result = sync(spark, failing, warehouse.location, NOW)
    assert [error.split(":")[0] for error in result.errors] == ["trade", "bank_csv"]
    assert "storage is offline" in result.errors[1]
    assert [load_result.rows_after for load_result in result.loads] == [0, 1, 1, 1]
    failed_sources = values(
        result.sources.filter("status = 'failed'"), "kind source_id"
    )
    assert sorted(failed_sources) == [("bank_csv", "giro"), ("trade", "exchange")]
    with pytest.raises(Exception, match="storage is offline"):
        load(warehouse, failing, [BANK_CSV], NOW)

    assert sync(spark, raw, warehouse.location, NOW).errors == []
    assert sorted(values(compute_control_totals(warehouse, NOW))) == [
        ("bank_transactions", 2, 2, 2, "-6"),
        ("crypto_trades", 1, 1, 1, "0"),
        ("crypto_wallets", 1, 1, 1, "2"),
        ("securities_orders", 1, 1, 1, "0"),
    ]


def test_unreachable_path_is_an_error_but_missing_path_is_not(
    spark, warehouse, tmp_path
):
    (tmp_path / "a.csv").write_text(f"{BANK_HEADER}\n1.1.2025,1,A,,,", encoding="utf-8")
    paths = {
        "far": "unknown://bucket/exports",
        "gone": f"{tmp_path}/gone",
        "here": str(tmp_path),
    }
    sources = [
        Source(name, "bank_csv", path, enabled=True) for name, path in paths.items()
    ]
    result = load(warehouse, SourceFiles(spark, sources), [BANK_CSV], NOW)
    assert result.inserted == 1
    assert result.errors == (
        "bank_csv: source far: cannot read unknown://bucket/exports",
    )
    assert values(warehouse["rejected_rows"], "source_id reason") == [
        ("far", "unreadable_file")
    ]


def test_each_failed_source_is_reported_with_its_path(spark, warehouse, tmp_path):
    # The .gz file is not valid gzip, and the second page is deliberately malformed.
    (tmp_path / "a.gz").write_text("not compressed")
    (tmp_path / "1.json").write_text(page(trade("t"), trade("t")))
    (tmp_path / "2.json").write_text("<html>")
    paths = {"far": "unknown://bucket/input", "torn": f"{tmp_path}/a.gz"}
    broken = [(kind, name, path) for kind in CHANNELS for name, path in paths.items()]
    reachable = [
        ("trade", "here", str(tmp_path)),
        ("wallet", "gone", f"{tmp_path}/gone"),
    ]
    sources = [
        Source(name, kind, path, enabled=True)
        for kind, name, path in broken + reachable
    ]
    result = sync(spark, SourceFiles(spark, sources), warehouse.location, NOW)

    assert sorted(result.errors) == sorted(
        f"{k}: source {n}: cannot read {p}" for k, n, p in broken
    )
    outcomes = values(
        result.sources, "kind source_id status loaded inserted failure_count"
    )
    expected = [
        ("trade", "here", "partial", 2, 1, 1),
        ("wallet", "gone", "empty", 0, 0, 0),
    ]
    assert sorted(outcomes) == sorted(
        expected + [(k, n, "failed", 0, 0, 1) for k, n, _ in broken]
    )
    failures = values(warehouse["sync_failures"], "kind source_id file_path")
    assert sorted(failures) == sorted(
        [*broken, ("trade", "here", f"{tmp_path}/2.json")]
    )


def test_sync_recovers_from_interrupted_writes(spark, warehouse, raw):
    sync(spark, raw, warehouse.location, NOW)
    expected = snapshot_tables(warehouse)
    for name in ("bank_transactions", "crypto_wallets", "rejected_feed_records"):
        target = warehouse.table(name)
        Path(target.path(target.writes()[-1]), "_SUCCESS").unlink()
    rerun = sync(spark, raw, warehouse.location, NOW)
    assert [load_result.inserted for load_result in rerun.loads] == [0, 1, 2, 0]
    assert snapshot_tables(warehouse) == expected


def test_failure_in_one_table_does_not_block_other_tables(spark, warehouse, raw):
    load(warehouse, raw, [BROKER_CSV], NOW)
    for file in Path(warehouse.location).glob("securities_orders/**/*.parquet"):
        # Deliberately corrupt the file.
        file.write_bytes(b"not parquet")
    *other_loads, orders_load = sync(spark, raw, warehouse.location, NOW).loads
    assert orders_load.errors and orders_load.rows_after is None
    assert [load_result.inserted for load_result in other_loads] == [1, 1, 2]


def test_wallet_upsert_preserves_metadata_and_uses_latest_balance(
    spark, warehouse, frame
):
    existing_rows = table(
        "id wallet_name balance", ("known", None, 1), ("idle", "Idle", 2)
    )
    yesterday = NOW - timedelta(days=1)
    wallets_df = frame(schemas.CRYPTO_WALLETS, existing_rows, synced_at=yesterday)
    warehouse.table("crypto_wallets").append(wallets_df)
    pages = table(
        "fetched_at body",
        (
            "2025-06-29",
            page(wallet("new", name="Later", balance=4), wallet("idle", balance=None)),
        ),
        (
            "2025-06-28",
            page(wallet("new", name="New", balance=3), wallet("known", name="Named")),
        ),
    )
    load(warehouse, raw_tables(spark, wallets=pages), [WALLETS], NOW)
    assert sorted(
        values(warehouse["crypto_wallets"], "id wallet_name balance synced_at")
    ) == [
        ("idle", "Idle", "2", str(yesterday)),
        ("known", None, "0", str(NOW)),
        ("new", "New", "4", str(NOW)),
    ]


def test_order_state_merge_updates_status_without_modifying_orders_table(
    spark, warehouse, raw
):
    load(warehouse, raw, [BROKER_CSV], NOW)
    stored_df = warehouse["securities_orders"]
    exported_df = accepted(read_checked_orders(raw))
    for action in ["updated", "unchanged"]:
        merged_df = merge_order_states(warehouse, stored_df, exported_df, NOW)
        assert values(merged_df, "status value action") == [
            ("Ausgeführt", "50", action)
        ]
    assert column_values(warehouse["securities_orders"], "status") == ["Offen"]


def test_summary_of_missing_warehouse_has_zero_counts(spark, warehouse):
    summary_df = warehouse_summary(spark, warehouse)
    assert sorted(values(summary_df, "name row_count")) == [
        ("trades", 0),
        ("wallets", 0),
    ]
