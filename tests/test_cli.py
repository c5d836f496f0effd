"""End-to-end CLI tests using files on disk and the example config."""

import json
from pathlib import Path

import pytest

from ledgerflow.cli import main
from ledgerflow.config import ConfigError, read_config
from tests.support import (
    BANK_HEADER,
    ORDER_HEADER,
    account,
    entry,
    page,
    trade,
    values,
    wallet,
)

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "ledgerflow.toml"
INPUT_FILES = {
    "exports/giro/june.csv": f'{BANK_HEADER},Kategorie\n2.6.2025,"-120,00",Bahn,,,,Reisen\n'
    * 2,
    "exports/savings.csv": "Text,Name,Umsatz,Buchungstag\nZinsen,Bank,200,2025-06-03\n",
    "exports/depot/a.csv": f"{ORDER_HEADER}\nAcme;XX1;Ausgeführt;Kauf;2.5.25;3.5.25;10;10;5;50\n",
    "feeds/business/1.json": json.dumps(
        {"accounts": [account(entry("2025-06-04", "-5"))]}
    ),
    "exchange/trades/1.json": page(
        trade("t", asset_symbol="COIN", amount_cryptocoin=1, price=9)
    ),
    "exchange/wallets/1.json": page(
        wallet("w", fiat_symbol="COIN", balance=1, balance_eur=9)
    ),
    "manual_trades.csv": "date, type\n2025-01-02, BUY\n",
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    for name, content in INPUT_FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content, encoding="utf-8")
    config_path = tmp_path / "ledgerflow.toml"
    config_path.write_text(
        EXAMPLE_CONFIG_PATH.read_text().replace('"data/', f'"{tmp_path}/')
    )

    def run_cli(*args, status=0):
        assert (
            main(["--config", str(config_path), "--at", "2025-06-30 08:00", *args])
            == status
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_commands_end_to_end(spark, run, warehouse, tmp_path):
    assert "securities_portfolio|view" in run("init")
    assert "|csv|1|2025-06-03|Savingsaccount|200.00|Bank|" in run("preview")
    assert "|bank_transactions|0|4|3|1|0|3|1|" in run("sync")
    assert "|75.00|50.0|9.00|134.0|" in run("reports")
    assert "|2025-06-30|134.00|" in run("snapshot")
    assert "|2025-05-31|XX1|security|" in run("backfill", "2025-05-01")
    assert "|unchanged|1|" in run("order-status")
    assert "|Travel|99.50|120.00|-20.50|2025-06-02|" in run("query", "budget_tracking")
    query = "SELECT sum(amount) FROM bank_transactions WHERE booking_date > :after"
    assert "|195.00|" in run("sql", query, "--param", "after=2025-06-02")

    assert "|savings|" not in run("query", "export_header_audit")
    run("learn", f"{tmp_path}/model")
    assert "|Reisen|" in run("categorize", f"{tmp_path}/model")

    run("export", f"{tmp_path}/export")
    exported_df = spark.read.csv(f"{tmp_path}/export", header=True)
    assert sorted(values(exported_df, "origin")) == [
        ("broker",),
        ("exchange",),
        ("manual",),
    ]

    late_csv = f"{BANK_HEADER}\n5.6.2025,-1,A,,,"
    (tmp_path / "exports/giro/late.csv").write_text(late_csv, encoding="utf-8")
    run("stream", "bank_csv", f"{tmp_path}/exports", f"{tmp_path}/progress")
    assert ("Current account", "-121") in values(
        warehouse["monthly_totals"], "bank_name expenses"
    )
    assert "|bank_csv|rejected|1|" in run("replay")
    assert run("compact", "bank_transactions").count("write=") == 2
    assert "|bank_transactions|" in run("maintain")


def test_imported_tables_match_source_dataset(run, data_root):
    data_dir = f"{data_root}/sf0.001"
    assert run("init", "--take-over", data_dir) == run(
        "init", "--take-over", data_dir, status=1
    )
    assert run("query", "bank_balances") == run(
        "query", "bank_balances", "--data", data_dir
    )


def test_failures_return_nonzero_exit_status(run, tmp_path):
    (tmp_path / "taken" / "top_expenses").mkdir(parents=True)
    assert "total_wealth" in run("reports", "--output", f"{tmp_path}/taken", status=1)
    run("sql", "SELECT * FROM nowhere", status=2)
    config_path = tmp_path / "ledgerflow.toml"
    for path in ("exchange/trades", "manual_trades.csv"):
        config_path.write_text(
            config_path.read_text().replace(f"{tmp_path}/{path}", "unknown://bucket/x")
        )
    assert "|trade|" in run("sync", status=1)
    run("export", f"{tmp_path}/export", status=1)


@pytest.mark.parametrize(
    "mistake",
    [
        "exchnage = true",
        "categories = { Food = 'Bakery' }",
        "layouts = { bank = { mine = {} } }",
        "sources = [{ source_id = 'a', kind = 'pdf', path = 'x' }]",
        "not toml",
    ],
)
def test_invalid_config_raises_config_error(tmp_path, mistake):
    (tmp_path / "settings.toml").write_text(f"warehouse = 'w'\n{mistake}")
    with pytest.raises(ConfigError, match="settings.toml"):
        read_config(f"{tmp_path}/settings.toml")
