"""Tests for reading CSV and JSON files from disk."""

import csv
import io
import json
import random
from collections import defaultdict

import pytest

from ledgerflow.sources import files
from ledgerflow.sources.bank import check_bank_records
from ledgerflow.sources.checked import (
    read_checked_bank_records,
    read_checked_feed_entries,
)
from ledgerflow.sources.configured import Source, SourceFiles
from ledgerflow.sources.dataset import Dataset
from ledgerflow.sources.exchange import check_trades
from ledgerflow.sources.exports import cell_columns, scan_exports
from ledgerflow.sources.layouts import BANK_EXPORTS, BROKER_EXPORTS
from ledgerflow.sources.manual import manual_trades
from ledgerflow.sources.records import MAX_QUOTED_CELL_BYTES
from tests.support import (
    BANK_HEADER,
    account,
    column_values,
    entry,
    page,
    raw_tables,
    trade,
    values,
)


def save(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(path)


@pytest.fixture(params=[files.SPLIT_BYTES, 5], ids=["one split", "many splits"])
def read(spark, request):
    return lambda paths: files.read_exports(spark, paths, ",", request.param).orderBy(
        "record_id"
    )


@pytest.mark.parametrize(
    ("name", "exports"),
    [("bank_export_records", BANK_EXPORTS), ("broker_export_records", BROKER_EXPORTS)],
)
def test_files_and_raw_tables_yield_same_cells(
    spark, data_root, tmp_path, name, exports
):
    dataset = Dataset(spark, f"{data_root}/sf0.01")
    records_by_file = defaultdict(list)
    for row in dataset[name].orderBy("record_id").collect():
        records_by_file[row.file_path, row.header_text].append(row.record_text)
    for (path, header), records in records_by_file.items():
        save(tmp_path / path, "\r\n".join([header, *records, ""]))
    sources = [
        Source(
            row.source_id,
            row.kind,
            f"{tmp_path}/{row.csv_path}",
            None,
            row.layout,
            row.enabled,
        )
        for row in dataset["source_registry"].collect()
    ]

    def collect_cells(raw):
        scanned_df = scan_exports(raw[name], raw["source_registry"], exports)
        ordered_df = scanned_df.orderBy("source_id", "file_path", "record_id")
        return values(
            ordered_df.select("source_id", *cell_columns(exports), "is_short")
        )

    assert collect_cells(SourceFiles(spark, sources)) == collect_cells(dataset)


def test_record_boundaries_match_csv_reader(read, tmp_path):
    rng = random.Random(3)
    body = "".join(rng.choices('aä,,""\n', k=4000)) + '\nx"\nend'
    lines = io.StringIO(body).readlines()
    reader, records, start = csv.reader(lines), [], 0
    for _ in reader:
        records.append("".join(lines[start : reader.line_num]).removesuffix("\n"))
        start = reader.line_num
    df = read(save(tmp_path / "a.csv", f'\N{BYTE ORDER MARK}"two\nlines",b\n{body}'))
    assert values(df, "header_text record_text") == [
        ('"two\nlines",b', r) for r in records
    ]


def test_malformed_records_do_not_affect_other_records(read, tmp_path):
    # The second record has an invalid byte and the fourth has an unclosed quote.
    path = save(tmp_path / "a.csv", b'h\r\n"a\r\nb"\r\xff\n\n"open,1\nlast\n')
    expected = ['"a\r\nb"', "\N{REPLACEMENT CHARACTER}", "", '"open,1', "last"]
    assert column_values(read(path), "record_text") == expected


def test_unclosed_quote_preserves_earlier_multiline_cell(read, tmp_path):
    record = '1.6.2025,-1,A,"two\nlines",,"DE1'
    assert column_values(
        read(save(tmp_path / "a.csv", f"h\n{record}\nx")), "record_text"
    ) == [record, "x"]


@pytest.mark.parametrize("split_bytes", [files.SPLIT_BYTES, 700_000])
def test_quotes_beyond_cell_size_limit_do_not_merge_records(
    spark, tmp_path, split_bytes
):
    lines = [
        'a,"stray',
        *["x" * 1000] * (3 * MAX_QUOTED_CELL_BYTES // 1000),
        'b,"c\nd"',
    ]
    path = save(tmp_path / "a.csv", "\n".join(["h", *lines]))
    df = files.read_exports(spark, path, ",", split_bytes)
    assert [text for _, text in sorted(values(df, "record_id record_text"))] == lines


def test_quoted_crlf_yields_same_id_from_file_and_table(spark, tmp_path):
    record = '1.6.2025,-1,A,"x\r\ny",,'
    path = save(tmp_path / "a.csv", f"{BANK_HEADER}\r\n{record}\r\n")
    file_df = read_checked_bank_records(
        SourceFiles(spark, [Source("giro", "bank_csv", path, enabled=True)])
    )
    table_df = read_checked_bank_records(raw_tables(spark, bank=[record]))
    assert values(file_df, "id description") == values(table_df, "id description")


@pytest.mark.parametrize(
    ("kind", "raw_table"),
    [
        ("bank_csv", "bank_export_records"),
        ("broker_csv", "broker_export_records"),
        ("manual", "manual_trade_records"),
    ],
)
def test_reads_files_with_names_spark_skips_or_rejects(
    spark, tmp_path, kind, raw_table
):
    names = [".x.csv", "_june.csv", "export 08:00.csv"]
    for name in names:
        save(tmp_path / name, f"h\n{name}")
    raw = SourceFiles(spark, [Source("one", kind, str(tmp_path), enabled=True)])
    assert [
        text for _, text in sorted(values(raw[raw_table], "record_id record_text"))
    ] == names


def test_file_selection_and_read_order(read, tmp_path, caplog):
    folder = tmp_path / "Köln [1] 50% {a}"
    for name in ["b 2.csv", "a#1.csv", "c.CSV", "d.csv.bak", "year=2024/e.csv"]:
        save(folder / name, f"h\n{name}\n")
    save(folder / "header only.csv", "h\n")
    save(folder / "empty.csv", "")
    paths = {
        "one": str(folder / "d.csv.bak"),
        "all": str(folder),
        "gone": str(tmp_path / "gone"),
    }
    assert values(read(paths), "source_id file_path record_text") == [
        ("one", f"{folder}/d.csv.bak", "d.csv.bak"),
        ("all", f"{folder}/a#1.csv", "a#1.csv"),
        ("all", f"{folder}/b 2.csv", "b 2.csv"),
    ]
    assert "Source gone has no readable path" in caplog.text


def test_unreadable_file_is_rejected_without_affecting_others(spark, read, tmp_path):
    # The first file has a .gz extension but is not compressed.
    corrupt_path = save(tmp_path / "a.csv.gz", "not compressed")
    valid_path = save(tmp_path / "b.csv", f"{BANK_HEADER}\n1.1.2025,1,A,B,,\n")
    sources = [
        Source(path, "bank_csv", path, enabled=True)
        for path in (corrupt_path, valid_path)
    ]
    records_df = read({source.source_id: source.path for source in sources})
    registry_df = SourceFiles(spark, sources)["source_registry"]
    df = check_bank_records(records_df, registry_df).orderBy("record_id")
    assert values(df, "file_path reason") == [
        (corrupt_path, "unreadable_file"),
        (valid_path, None),
    ]


def test_reads_manual_trade_files(spark, tmp_path):
    lines = [f"2024-03-15, BUY, XX1, Acme, {shares}, 2, 3, EUR" for shares in range(40)]
    header = "date, type, isin, name, shares, price, total, currency"
    path = save(tmp_path / "trades.csv", "\n".join([header, *lines, "", ""]))
    df = manual_trades(files.read_manual_trades(spark, path, 100)).orderBy("record_id")
    assert column_values(df, "shares") == [str(shares) for shares in range(40)]


def test_reads_saved_exchange_pages(spark, tmp_path):
    metadata = {
        "fetched_at": "2025-06-01T10:00:00",
        "poll_id": 7,
        "request_cursor": "c",
    }
    save(
        tmp_path / "1.json",
        json.dumps(json.loads(page(trade("a"))) | metadata, indent=2),
    )
    save(tmp_path / "2.json", "\N{BYTE ORDER MARK}" + page(trade("b")))
    save(tmp_path / "3.json", "<html>")
    pages_df = files.read_pages(spark, str(tmp_path)).orderBy("page_id")
    with_metadata, without_metadata, _ = values(
        pages_df, "fetched_at poll_id request_cursor"
    )
    assert with_metadata == ("2025-06-01 10:00:00", 7, "c")
    assert without_metadata[0] is not None and without_metadata[1:] == (0, None)
    checked_df = check_trades(pages_df).orderBy("page_id")
    assert values(checked_df, "id reason") == [
        ("a", None),
        ("b", None),
        (None, "bad_page"),
    ]


def test_reads_saved_feed_responses(spark, tmp_path):
    response = {
        "fetched_at": "2025-06-03",
        "accounts": [account(entry("2025-06-02", -7.25))],
    }
    save(tmp_path / "1.json", json.dumps(response, indent=2))
    truncated_path = save(tmp_path / "2.json", json.dumps(response)[:-5])
    raw = SourceFiles(
        spark, [Source("giro", "bank_feed", str(tmp_path), "Giro", enabled=True)]
    )
    valid, rejected = read_checked_feed_entries(raw).orderBy("document_id").collect()
    assert (valid.bank_name, str(valid.amount), valid.reason) == ("Giro", "-7.25", None)
    assert (rejected.reason, rejected.raw_content) == ("bad_page", truncated_path)
