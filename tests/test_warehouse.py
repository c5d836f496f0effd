"""Tests for warehouse tables, views and the shared working directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.reports.views import run_sql
from ledgerflow.session import work_folder
from ledgerflow.warehouse import Warehouse
from tests.support import column_values, table, values


@pytest.fixture
def wallets(frame):
    return lambda *ids: frame(
        schemas.CRYPTO_WALLETS, [{"id": wallet_id} for wallet_id in ids]
    )


@pytest.fixture
def holdings(frame):
    return lambda *rows: frame(
        schemas.HOLDINGS, table("snapshot_date value_eur", *rows)
    )


def test_set_up_creates_empty_typed_tables_and_preserves_existing_data(
    warehouse, wallets
):
    assert list(warehouse) == []
    warehouse.set_up()
    assert list(warehouse) == [
        *schemas.STORED_TABLES,
        "net_worth",
        "securities_portfolio",
    ]
    assert warehouse["bank_transactions"].schema == schemas.BANK_TRANSACTIONS
    warehouse.take_over({"crypto_wallets": wallets("a")}, ["crypto_wallets"])
    warehouse.set_up()
    assert sum(column_values(warehouse.inventory(), "row_count")) == 1
    with pytest.raises(ValueError, match="crypto_wallets"):
        warehouse.take_over({"crypto_wallets": wallets("b")}, ["crypto_wallets"])


def test_append_replace_and_compact(spark, tmp_path, wallets):
    target = Warehouse(spark, f"{tmp_path}/odd [place] 100%").table("crypto_wallets")
    target.append(wallets("a"))
    snapshot_df = target.read()
    target.append(wallets("b"))
    assert column_values(snapshot_df, "id") == ["a"]
    target.replace(target.read().withColumn("id", F.upper("id")))
    target.append(wallets("c"))
    target.compact()
    assert sorted(column_values(target.read(), "id")) == ["A", "B", "c"]
    assert len(target.read().inputFiles()) == 1
    assert len(target.unused_folders()) == 4


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(warehouse, wallets, write):
    target = warehouse.table("crypto_wallets")
    target.append(wallets("a"))
    failing_df = (
        wallets("b", "c")
        .repartition(2)
        .filter(F.isnull(F.assert_true(F.col("id") != "c")))
    )
    with pytest.raises(Exception, match="is not true"):
        getattr(target, write)(failing_df)
    target.append(wallets("d"))
    assert sorted(column_values(target.read(), "id")) == ["a", "d"]


def test_files_without_success_marker_are_not_read(warehouse, wallets):
    target = warehouse.table("crypto_wallets")
    target.append(wallets("a"))
    incomplete_write = target.replace(wallets("b"))
    Path(target.location, incomplete_write.folder, "_SUCCESS").unlink()
    assert column_values(target.read(), "id") == ["a"]


def test_replace_partitions_overwrites_only_specified_partitions(warehouse, holdings):
    target = warehouse.table("portfolio_snapshots")
    target.replace(holdings(("2025-01-31", 1), ("2025-02-28", 2), ("2025-03-31", 3)))
    target.replace_partitions(
        holdings(("2025-02-28", 20)), [date(2025, 2, 28), date(2025, 3, 31)]
    )
    assert sorted(values(warehouse["net_worth"])) == [
        ("2025-01-31", "1"),
        ("2025-02-28", "20"),
    ]


def test_run_sql_reflects_later_writes_and_binds_parameters(spark, warehouse, holdings):
    warehouse.set_up()
    statement = (
        "SELECT total_value_eur, :note FROM net_worth WHERE snapshot_date >= :since"
    )
    # The note value simulates a SQL injection attempt.
    parameters = {"since": date(2025, 2, 1), "note": "'; DROP TABLE net_worth; --"}
    assert values(run_sql(spark, warehouse, statement, parameters)) == []
    warehouse.table("portfolio_snapshots").replace(
        holdings(("2025-01-31", 1), ("2025-02-28", 2))
    )
    reopened = Warehouse(spark, warehouse.location)
    assert values(run_sql(spark, reopened, statement, parameters)) == [
        ("2", parameters["note"])
    ]
    assert values(
        run_sql(spark, reopened, "SELECT count(*) + ? FROM net_worth", [1])
    ) == [(3,)]


def test_registered_views_refresh_on_write_and_do_not_leak_across_warehouses(
    spark, warehouse, tmp_path, holdings, wallets
):
    other_warehouse = Warehouse(spark, f"{tmp_path}/earlier")
    other_warehouse.table("crypto_wallets").append(wallets("old"))
    other_warehouse.register()
    warehouse.register()
    other_warehouse.table("crypto_wallets").append(wallets("older"))
    assert not spark.catalog.tableExists("crypto_wallets")

    reopened = Warehouse(spark, f"file:{warehouse.location}/")
    for value in (1, 2):
        reopened.table("portfolio_snapshots").replace(holdings(("2025-01-31", value)))
        assert values(spark.sql("SELECT total_value_eur FROM net_worth")) == [
            (str(value),)
        ]
    assert run_sql(spark, other_warehouse, "SELECT * FROM crypto_wallets").count() == 2
    for name in ("crypto_wallets", "net_worth"):
        with pytest.raises(AnalysisException, match="cannot be found"):
            run_sql(spark, {}, f"SELECT * FROM {name}")
    assert spark.table("net_worth").count() == 1


def test_work_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert work_folder(session, "stage").startswith(
        "hdfs:///work/ledgerflow/app/stage-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_folder(SimpleNamespace(sparkContext=context, conf={}), "stage")
