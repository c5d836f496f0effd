"""Tests that streams match a single batch load regardless of batching, restarts or replays."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from ledgerflow.plans.channels import BANK_CSV, BANK_FEED, WALLETS
from ledgerflow.plans.loads import load
from ledgerflow.reports.cash import monthly_totals
from ledgerflow.sources.configured import Source
from ledgerflow.sources.dataset import Dataset
from ledgerflow.streaming.loads import FileStream, RecordStream
from ledgerflow.streaming.replay import replay
from ledgerflow.streaming.totals import refresh_monthly_totals
from ledgerflow.warehouse import Warehouse
from tests.support import (
    BANK_HEADER,
    NOW,
    account,
    column_values,
    entry,
    sort_rows,
    raw_tables,
    values,
)


@pytest.fixture
def stream_of(warehouse, tmp_path):
    def build_stream(channel, raw, **options):
        paths = (str(tmp_path / "landing"), str(tmp_path / "progress"))
        options |= {"registry": raw["source_registry"], "clock": lambda: NOW}
        return RecordStream(warehouse, channel, *paths, **options)

    return build_stream


def write_to_landing(stream, raw):
    raw[stream.channel.raw_table].write.parquet(stream.landing, mode="append")


@pytest.mark.parametrize("deliveries", [1, 5])
@pytest.mark.parametrize(
    "channel", [BANK_CSV, WALLETS], ids=lambda channel: channel.kind
)
def test_stream_matches_batch_load(
    spark, data_root, tmp_path, stream_of, channel, deliveries
):
    dataset = Dataset(spark, f"{data_root}/sf0.001")
    stream = stream_of(channel, dataset)
    replay(stream, dataset[channel.raw_table], deliveries)
    assert stream.warehouse.table(channel.target).writes()[-1].number == deliveries
    batch_warehouse = Warehouse(spark, str(tmp_path / "at once"))
    load(batch_warehouse, dataset, [channel], NOW)
    for name in (channel.target, channel.quarantine):
        streamed_df, batch_df = (
            tables[name] for tables in (stream.warehouse, batch_warehouse)
        )
        assert sort_rows(streamed_df.collect()) == sort_rows(batch_df.collect())


@pytest.mark.parametrize("totals_written", [False, True])
def test_batch_replay_after_crash_is_idempotent(
    spark, warehouse, stream_of, totals_written
):
    def crash(target):
        if totals_written:
            refresh_monthly_totals(target)
        raise RuntimeError("power cut")

    first_batch = raw_tables(spark, bank=["1.6.2025,-1,A,,,"])
    stream = stream_of(BANK_CSV, first_batch, after_batch=refresh_monthly_totals)
    write_to_landing(stream, first_batch)
    stream.drain()
    lines = ["1.6.2025,-1,A,,,", "2.6.2025,5,B,,,", "1.1.1999,-7,Late,,,", "junk"]
    write_to_landing(stream, raw_tables(spark, bank=lines))
    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(stream, after_batch=crash).drain()
    stream.drain()

    assert warehouse["bank_transactions"].count() == 3
    assert column_values(warehouse["rejected_rows"], "record_text") == ["junk"]
    assert sorted(values(warehouse["monthly_totals"])) == [
        ("Giro", "1999-01-01", 1, "-7", "0"),
        ("Giro", "2025-06-01", 2, "-1", "5"),
    ]
    writes = warehouse.table("bank_transactions").writes()
    stream.drain()
    assert warehouse.table("bank_transactions").writes() == writes


def test_file_stream_reads_each_export_once_regardless_of_mtime(warehouse, tmp_path):
    export_dir = tmp_path / "exports" / "my giro"
    export_dir.mkdir(parents=True)
    source = Source("giro", "bank_csv", str(export_dir), enabled=True)
    paths = (str(export_dir.parent), str(tmp_path / "progress"))
    stream = FileStream(warehouse, BANK_CSV, *paths, sources=[source])
    for name, days in {"a.csv": [1], "b.csv": [1, 2], "c.txt": [3]}.items():
        lines = [
            BANK_HEADER,
            *(f"{day}.6.2025,{day},A,,," for day in days),
            f"end of {name}",
        ]
        (export_dir / name).write_text("\n".join(lines), encoding="utf-8")
        if name == "b.csv":
            os.utime(export_dir / name, (10**9, 10**9))
        stream.drain()
    assert sorted(column_values(warehouse["bank_transactions"], "amount")) == ["1", "2"]
    rejected = column_values(warehouse["rejected_rows"], "record_text")
    assert sorted(rejected) == ["end of a.csv", "end of b.csv"]


def test_backlog_drains_in_ordered_batches_without_listing_old_files(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.delattr("ledgerflow.sources.listing._list")
    export_dir, row_counts = tmp_path / "exports", []
    export_dir.mkdir()
    for age, name in enumerate(["a", "b", "export 08:00"]):
        lines = [
            BANK_HEADER,
            f"1.6.2025,1,A,{'x' * 50}{name},,",
            f"1.6.2025,-1,{name},,,",
        ]
        (export_dir / f"{name}.csv").write_text("\n".join(lines), encoding="utf-8")
        os.utime(export_dir / f"{name}.csv", (10**9 - age, 10**9 - age))
    FileStream(
        warehouse,
        BANK_CSV,
        str(export_dir),
        str(tmp_path / "progress"),
        after_batch=lambda target: row_counts.append(
            target["bank_transactions"].count()
        ),
        max_files=2,
        sources=[Source("giro", "bank_csv", str(export_dir), enabled=True)],
    ).drain()
    assert row_counts == [3, 4]
    assert (
        max(column_values(warehouse["bank_transactions"], "description"))
        == "x" * 50 + "export 08:00"
    )


def test_monthly_totals_stay_consistent_after_batch_loads_and_compaction(
    spark, warehouse
):
    for day in (1, 2, 3):
        load(
            warehouse,
            raw_tables(spark, bank=[f"{day}.6.2025,-{day},A,,,"]),
            [BANK_CSV],
            NOW,
        )
        if day == 2:
            warehouse.table("bank_transactions").compact()
        refresh_monthly_totals(warehouse)
        expected = monthly_totals(warehouse["bank_transactions"])
        assert values(warehouse["monthly_totals"]) == values(expected)


def test_running_feed_stream_uses_date_window_of_each_response(
    spark, warehouse, stream_of
):
    days = ["2025-03-17", "2025-03-18", "2025-06-16", "2025-06-17"]
    accounts = [account(*(entry(day, "1") for day in days))]
    raw = raw_tables(
        spark, feed=[{"fetched_at": "2025-06-16 23:59:00", "accounts": accounts}]
    )
    stream = stream_of(BANK_FEED, raw)
    write_to_landing(stream, raw)
    query = stream.start(every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        sorted(column_values(warehouse["bank_transactions"], "booking_date"))
        == days[1:3]
    )
