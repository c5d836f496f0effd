"""Tests for incremental load I/O, table maintenance and quarantine replay."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators.graph import connected_components
from ledgerflow.plans import loads, queries
from ledgerflow.plans.channels import BANK_CSV, BROKER_CSV, WALLETS
from ledgerflow.plans.loads import load
from ledgerflow.plans.replay import replay_quarantine
from ledgerflow.sources.checked import read_checked_bank_records
from ledgerflow.sources.configured import Source, SourceFiles
from ledgerflow.streaming.totals import refresh_monthly_totals
from ledgerflow.warehouse import probe
from ledgerflow.warehouse.maintenance import maintain, compact_small_writes
from ledgerflow.warehouse.table import Write
from tests.support import (
    BANK_HEADER,
    NOW,
    ORDER_HEADER,
    column_values,
    sort_rows,
    page,
    raw_tables,
    values,
    wallet,
)


def load_bank_lines(warehouse, *lines):
    return load(warehouse, raw_tables(warehouse.spark, bank=lines), [BANK_CSV], NOW)


def corrupt_files(warehouse, pattern):
    """Corrupt the files matching the glob pattern so that any job reading them fails."""
    files = list(Path(warehouse.location).glob(pattern))
    assert files
    for file in files:
        file.write_bytes(b"not parquet")


def test_single_month_batch_does_not_read_or_rewrite_other_partitions(warehouse):
    load_bank_lines(warehouse, "1.5.2025,-1,A,,,", "1.6.2025,-2,A,,,")
    refresh_monthly_totals(warehouse)
    corrupt_files(warehouse, "bank_transactions/*/id_month=202505/*.parquet")
    corrupt_files(warehouse, "monthly_totals/*/month=2025-05-01/*.parquet")
    counts = load_bank_lines(warehouse, "1.6.2025,-2,A,,,", "2.6.2025,-3,A,,,")
    assert (counts.rows_before, counts.inserted, counts.skipped) == (2, 1, 1)
    refresh_monthly_totals(warehouse)
    june_df = warehouse["monthly_totals"].filter("month = '2025-06-01'")
    assert values(june_df, "transaction_count expenses") == [(2, "-5")]


@pytest.mark.parametrize("bytes_per_shard", [probe.BYTES_PER_SHARD, 300])
def test_load_deduplicates_against_imported_rows_regardless_of_date(
    spark, warehouse, monkeypatch, bytes_per_shard
):
    monkeypatch.setattr(probe, "BYTES_PER_SHARD", bytes_per_shard)
    lines = [f"1.6.2025,{amount},A,,," for amount in range(40)]
    df = read_checked_bank_records(raw_tables(spark, bank=lines)).withColumn(
        "synced_at", F.lit(None)
    )
    misdated_df = df.withColumn(
        "booking_date", F.when(F.col("amount") > 0, F.lit("1999-01-01"))
    )
    warehouse.take_over(
        {"bank_transactions": misdated_df.coalesce(1)}, ["bank_transactions"]
    )
    counts = load_bank_lines(warehouse, *lines[:2], "1.6.2025,-1,New,,,")
    assert (
        counts.inserted,
        counts.skipped,
        warehouse["bank_transactions"].count(),
    ) == (1, 2, 41)

    ledger = warehouse.table("bank_transactions")
    ids_read = probe.find_candidate_ids(
        ledger, ledger.writes()[:1], df.filter("amount = 5"), 1
    ).count()
    assert 0 < ids_read < 20 if bytes_per_shard == 300 else ids_read == 40


def test_wallet_updates_write_single_row_deltas_until_compaction(
    spark, warehouse, frame, monkeypatch
):
    monkeypatch.setattr(loads, "WRITES_BEFORE_MERGE", 3)
    table = warehouse.table("crypto_wallets")
    table.append(
        frame(schemas.CRYPTO_WALLETS, [{}] * 30, balance=1, wallet_name="Old").coalesce(
            1
        )
    )
    for balance, n_writes in [(2, 2), (3, 3), (4, 2)]:
        wallet_page = page(wallet("r00007", name="New", balance=balance))
        counts = load(
            warehouse, raw_tables(spark, wallets=[wallet_page]), [WALLETS], NOW
        )
        assert counts.rows_after == 30
        assert len(table.writes()) == n_writes
        delta_df = table.read(table.writes()[-1:])
        assert values(delta_df, "wallet_name balance") == [("Old", str(balance))]
        assert sum(map(int, column_values(table.read(), "balance"))) == 29 + balance


def test_repeated_file_loads_do_not_duplicate_rejects_or_add_writes(
    spark, warehouse, tmp_path
):
    (tmp_path / "b.csv").write_text(
        f"{BANK_HEADER}\njunk\njunk\n1.1.2025,1,A,,,", encoding="utf-8"
    )
    raw = SourceFiles(spark, [Source("giro", "bank_csv", str(tmp_path), enabled=True)])
    for day in range(3):
        load(warehouse, raw, [BANK_CSV], NOW + timedelta(days=day))
        (tmp_path / f"a{day}.csv").write_text(
            f"{BANK_HEADER}\n1.1.2025,1,A,,,", encoding="utf-8"
        )
    assert (
        values(warehouse["rejected_rows"], "record_text synced_at")
        == [("junk", str(NOW))] * 2
    )
    assert len(list(Path(warehouse.location).glob("*/write=*"))) == 2


def test_maintenance_preserves_rows_and_deletes_only_writes_from_current_run(warehouse):
    batches = [(f"1.{month}.2025,-1,A,,,", f"junk {month}") for month in (1, 2, 2, 3)]
    for batch in batches:
        load_bank_lines(warehouse, *batch)
    orphan_dir = Path(
        warehouse.location, "bank_transactions", "write=000009-add-0-abandoned"
    )
    orphan_dir.mkdir()

    def snapshot_tables():
        return {name: sort_rows(df.collect()) for name, df in warehouse.items()}

    before = snapshot_tables()
    report = {row.table_name: row for row in maintain(warehouse).collect()}
    assert snapshot_tables() == before
    assert all(row.files_after < row.files_before for row in report.values())
    assert (
        report["bank_transactions"].left_to_delete == [str(orphan_dir)]
        and orphan_dir.exists()
    )

    write_dirs = sorted(Path(warehouse.location).glob("*/write=*"))
    assert len(write_dirs) == 3
    maintain(warehouse)
    assert load_bank_lines(warehouse, *batches[-1]).inserted == 0
    assert sorted(Path(warehouse.location).glob("*/write=*")) == write_dirs


def test_compaction_skips_large_writes_and_applies_only_on_commit(
    warehouse, frame, monkeypatch
):
    monkeypatch.setattr("ledgerflow.warehouse.maintenance.SMALL_WRITE_BYTES", 12_000)
    table = warehouse.table("crypto_trades")
    for label, n_rows in zip("abcde", [1, 1, 5000, 1, 1], strict=True):
        table.append(
            frame(schemas.CRYPTO_TRADES, [{}] * n_rows, type=label).coalesce(1)
        )
    original_writes = table.writes()
    compact_small_writes(table)
    first, large, last = table.writes()
    assert (first.merged, large, last.merged) == ((1, 2), original_writes[2], (4, 5))
    assert table.read().count() == 5004
    Path(table.path(last), "_SUCCESS").unlink()
    assert table.writes() == [first, *original_writes[2:]]


def test_merge_preserves_writes_with_same_sequence_number(
    warehouse, frame, monkeypatch
):
    table = warehouse.table("crypto_trades")
    write_ids = iter([(1, "a"), (2, "b"), (2, "c"), (3, "d")])

    def fake_next_write(mode, buckets=0, label=None):
        number, label = next(write_ids)
        return Write(number, mode, buckets, label)

    monkeypatch.setattr(table, "_next_write", fake_next_write)
    writes = [
        table.append(frame(schemas.CRYPTO_TRADES, [{"id": row_id}])) for row_id in "xyz"
    ]
    table.merge(writes[:2])
    assert sorted(column_values(table.read(), "id")) == ["x", "y", "z"]


def test_connected_components_releases_intermediate_stages(spark, stages_left):
    components_df = connected_components(
        spark.range(5).selectExpr("id node", "id + 1 other")
    )
    assert len(set(column_values(components_df, "leader"))) == 1
    assert stages_left() == 1


def test_quarantine_replay_loads_files_with_alternate_delimiter(spark, warehouse):
    def make_records(delimiter, header, *lines):
        swapped_header = header.replace(",", delimiter).replace(";", delimiter)
        return [{"header_text": swapped_header, "record_text": line} for line in lines]

    lines = [
        "1.1.2025;-1;A;;;",
        "2.1.2025;-2,5;B;;;",
        "2.1.2025;-2,5;B;;;",
        "never;1;C;;;",
    ]
    bank = [
        "1.1.2025,-1,A,,,",
        "3.1.2025;-3;D;;;",
        *make_records(";", BANK_HEADER, *lines),
    ]
    orders = make_records(",", ORDER_HEADER, "Acme,XX1,Offen,Kauf,2.1.25,,10,,,")
    raw = raw_tables(spark, bank=bank, orders=orders)
    for channel in (BANK_CSV, BROKER_CSV):
        load(warehouse, raw, [channel], NOW)

    replay_time = NOW + timedelta(days=1)
    outcomes_df = replay_quarantine(warehouse, raw["source_registry"], replay_time)
    assert sorted(values(outcomes_df, "kind record_id outcome reason")) == [
        ("bank_csv", 1, "rejected", "short_row"),
        ("bank_csv", 2, "skipped", None),
        ("bank_csv", 3, "inserted", None),
        ("bank_csv", 4, "skipped", None),
        ("bank_csv", 5, "rejected", "bad_date"),
        ("broker_csv", 0, "inserted", None),
    ]
    load(warehouse, raw, [BANK_CSV], replay_time)
    rerun_df = replay_quarantine(warehouse, raw["source_registry"], replay_time)
    still_rejected = [(1, "rejected", None), (5, "rejected", None)]
    assert sorted(values(rerun_df, "record_id outcome id")) == still_rejected
    stored_rows = values(warehouse["bank_transactions"], "amount synced_at")
    assert sorted(stored_rows) == [("-1", str(NOW)), ("-2.5", str(replay_time))]
    assert column_values(warehouse["securities_orders"], "isin") == ["XX1"]


def test_replay_of_sample_data_changes_only_records_with_alternate_delimiter(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.1"
    reasons = {
        row[:2]: row.reason for row in queries.rejected_rows(spark, data_dir).collect()
    }
    alt_keys = {
        (f"{kind}_csv", row.record_id)
        for kind, sep, alt_sep in [("bank", ",", ";"), ("broker", ";", ",")]
        for row in spark.read.parquet(f"{data_dir}/{kind}_export_records.parquet")
        .filter(
            F.col("header_text").contains(alt_sep) & ~F.col("header_text").contains(sep)
        )
        .collect()
    }
    outcomes = {
        row[:2]: row for row in queries.quarantine_replay(spark, data_dir).collect()
    }
    assert outcomes.keys() == reasons.keys()
    assert all(
        row.reason == reasons[key]
        for key, row in outcomes.items()
        if key not in alt_keys
    )
    inserted_ids = [row.id for row in outcomes.values() if row.outcome == "inserted"]
    assert inserted_ids and len(inserted_ids) == len(set(inserted_ids))
