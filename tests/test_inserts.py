"""Test that all insert strategies give the same result and avoid shuffling large target tables."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.warehouse import Warehouse, buckets, inserts
from tests.support import values

pytestmark = pytest.mark.usefixtures("small_partitions")


@pytest.fixture
def target(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/o'dd [place] 100%").table("crypto_trades")


@pytest.fixture
def trades(frame):
    def build_trades(ids, label):
        df = frame(
            schemas.CRYPTO_TRADES,
            [{"id": str(trade_id)} for trade_id in ids],
            type=label,
        )
        return df.withColumn("arrival", F.col("type"))

    return build_trades


@pytest.fixture
def insert(target, monkeypatch):
    """Return an insert function that simulates a 1 TB table and a given broadcast row limit."""
    monkeypatch.setattr(inserts, "size_in_bytes", lambda df: 10**12)

    def insert_batch(batch_df, broadcast_limit):
        monkeypatch.setattr(inserts, "BROADCAST_LIMIT", broadcast_limit)
        inserts.insert_new(target, batch_df, ["arrival"], batch_df.count())

    return insert_batch


@pytest.mark.parametrize("bucket_count", [0, 3])
def test_small_and_large_batches_are_deduplicated_by_id(
    spark, target, trades, insert, bucket_count
):
    target.replace(trades(range(20), "a"), buckets=bucket_count)
    for size, label, limit in [
        (40, "b", 0),
        (60, "c", 1000),
        (80, "d", 0),
        (80, "e", 0),
    ]:
        insert(trades(range(size), "repeat").union(trades(range(size), label)), limit)
    expected = [(str(trade_id), "abcd"[trade_id // 20]) for trade_id in range(80)]
    assert sorted(values(target.read(), "id type")) == sorted(expected)
    bucket_counts = [write.buckets for write in target.writes()]
    assert bucket_counts == [bucket_count, bucket_count, 0, bucket_count, bucket_count]
    assert all(
        catalog_table.isTemporary for catalog_table in spark.catalog.listTables()
    )


@pytest.mark.parametrize("limit", [0, 1000])
def test_existing_ids_are_not_shuffled(
    target, trades, insert, monkeypatch, capsys, limit
):
    target.replace(trades(range(20), "a"), buckets=3)
    monkeypatch.setattr(target, "append", lambda df, *_, **__: df.explain())
    insert(trades(range(40), "b"), limit)
    plan = re.sub(r".*- (Filter|Project) .*\n", "", capsys.readouterr().out)
    parent_node, scan_node = re.search(r"(.*)\n(.*FileScan.*)", plan).groups()
    assert "ReadSchema: struct<id:string>" in scan_node
    assert ("BroadcastHashJoin" if limit else "Sort") in parent_node
    assert ("Bucketed: true" in scan_node) == (limit == 0)


def test_compaction_buckets_only_large_tables(target, trades, monkeypatch):
    assert [buckets.bucket_count(size) for size in (10**9, 2**40, 10**14)] == [
        0,
        4096,
        8192,
    ]
    target.append(trades(range(20), "a"))
    assert target.compact().buckets == 0
    monkeypatch.setattr(
        "ledgerflow.warehouse.table.bucket_count", lambda size: 2 if size else 0
    )
    assert target.compact().buckets == 2
    assert target.read().count() == 20 and len(target.read().inputFiles()) == 2
