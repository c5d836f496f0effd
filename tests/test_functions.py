"""Tests for column expressions against hand-computed values and Python's standard library."""

import csv
import io
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerflow.functions.dates import parse_export_date, parse_iso_date
from ledgerflow.functions.delimited import cell_at, split_cells
from ledgerflow.functions.ids import format_number_for_id
from ledgerflow.functions.money import value_at_mean_price
from ledgerflow.functions.numbers import parse_export_number, parse_number
from ledgerflow.functions.text import strip
from ledgerflow.schemas import LONG, MONEY, TEXT, make_struct
from ledgerflow.sources.records import iter_records
from tests.support import column_values, table


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def apply(frame, settings, request):
    """Return a helper that evaluates an expression on column ``text`` as ``{input: result}``."""
    settings({"spark.sql.ansi.enabled": request.param})

    def evaluate(expression, texts):
        df = frame(make_struct(text=TEXT), [{"text": text} for text in texts]).coalesce(
            1
        )
        return dict(
            zip(
                texts,
                column_values(df.select(expression.alias("out")), "out"),
                strict=True,
            )
        )

    return evaluate


def test_parses_export_numbers(apply):
    expected = {
        "-7,50": "-7.5",
        "-7.50": "-7.5",
        "EUR -7,50\N{NO-BREAK SPACE}€": "-7.5",
        "9.876,54": "9876.54",
        "1,234.56": "1.23456",
        "1.000": "1",
        "+,5": "0.5",
        "5.": "5",
        "2E2": "200",
        "E€UR3": "3",
        "0.00000000005": "0.0000000001",
        "-0,00": "0",
        "0e99": "0",
        "1e-999999999": "0",
        "999999999999999999": "999999999999999999",
    }
    invalid = [
        "1e18",
        "1e99999999999",
        "1.234.567",
        "1,2,3",
        "5-",
        "1 000",
        "nan",
        "1_0",
        "1d",
    ]
    invalid += [
        ".",
        "1,5 .",
        "",
        " ",
        "\N{MINUS SIGN}5",
        "\N{ARABIC-INDIC DIGIT FIVE}",
        None,
    ]
    expected |= dict.fromkeys(invalid)
    assert apply(parse_export_number("text"), expected) == expected


def test_parses_plain_numbers_without_double_rounding(apply):
    expected = {
        "1.005": "1.01",
        " -1.005 ": "-1.01",
        "0.004999999999999": "0",
        "1e-2": "0.01",
    }
    expected |= dict.fromkeys(["9999999999.995", "1,5", "\t1", "1\n", "Infinity", ""])
    assert apply(parse_number("text", MONEY), expected) == expected


def test_formats_numbers_for_ids(apply):
    expected = {
        "2500,00": "2500.0",
        "-,750": "-0.75",
        "0": "0.0",
        "1e-8": "0.00000001",
        "x": None,
    }
    assert (
        apply(format_number_for_id(parse_export_number("text")), expected) == expected
    )


def test_parses_export_dates(apply):
    valid = [
        "01.03.2023",
        "1.3.2023",
        "2023-3-1",
        "01/03/2023",
        "\t1.03.2023\N{EM SPACE}",
    ]
    invalid = [
        "29.02.2023",
        "03/13/2023",
        "1.3.23",
        "1.3/2023",
        "1.3.2023 10:00",
        "2023-03",
    ]
    invalid += ["2023.03.01", "1.1.0000", "001.1.2023", "1.1.20234", "", None]
    expected = dict.fromkeys(valid, "2023-03-01") | dict.fromkeys(invalid)
    expected |= {
        "29.2.2024": "2024-02-29",
        "10.10.1582": "1582-10-10",
        "1.1.0001": "0001-01-01",
    }
    assert apply(parse_export_date("text").cast("string"), expected) == expected


def test_two_digit_years_pivot_at_1969(apply):
    expected = {"1.3.68": "2068-03-01", "1.3.69": "1969-03-01", "29.2.00": "2000-02-29"}
    expected |= {"1.3.1968": "1968-03-01", "1/3/23": None, "1.3.023": None}
    assert apply(parse_export_date("text", short_years=True), expected) == expected


def test_iso_date_parsing_is_strict(apply):
    expected = {"2024-02-29": "2024-02-29"}
    expected |= dict.fromkeys(
        ["2024-2-29", " 2024-02-29", "2023-02-29", "0000-01-01", "2024"]
    )
    assert apply(parse_iso_date("text"), expected) == expected


def test_strip_removes_only_whitespace(apply):
    zero_width_text = "\N{ZERO WIDTH SPACE}a"
    expected = {
        "\t\N{IDEOGRAPHIC SPACE} a  b\r\n": "a  b",
        " \t": "",
        zero_width_text: zero_width_text,
    }
    assert apply(strip("text"), expected) == expected


@pytest.mark.parametrize("separator", [",", ";", "|", "\t"])
def test_split_cells_round_trips_csv_writer_output(apply, tmp_path, separator):
    rng = random.Random(1)
    cells_by_line = {}
    for _ in range(300):
        cells = [
            "".join(rng.choices('ab ,;|\t""\n\\ä🙂', k=rng.randint(0, 5)))
            for _ in range(rng.randint(1, 6))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, delimiter=separator, quoting=quoting).writerow(cells)
        cells_by_line[buffer.getvalue().removesuffix("\r\n")] = cells
    cells_col = split_cells("text", separator)
    assert (
        apply(F.transform(cells_col, lambda _, i: cell_at(cells_col, i)), cells_by_line)
        == cells_by_line
    )
    for ending in ("", "\n"):
        assert read_csv_records(
            tmp_path, "\n".join(cells_by_line) + ending, separator
        ) == list(cells_by_line)


def test_long_cells_are_not_split_or_truncated(apply, tmp_path):
    text = 'a"b,\n' * 100_000
    line = '1,"' + text.replace('"', '""') + '",2'
    assert apply(cell_at(split_cells("text", ","), F.lit(1)), [line]) == {line: text}
    assert read_csv_records(tmp_path, line, ",") == [line]


def read_csv_records(folder, text, separator):
    (folder / "a.csv").write_bytes(text.encode())
    return [record.decode() for _, record in iter_records(f"{folder}/a.csv", separator)]


def test_value_at_mean_price_is_exact(frame):
    rng = random.Random(2)
    cases = [("1", "0.0150", 3), ("0.99999999", "0.0150", 3), ("1", "-0.0150", 3)]
    for digits in range(1, 13):
        for _ in range(30):
            count = rng.randint(1, 10**digits)
            quantity = Decimal(rng.randint(1, count * 10**10)).scaleb(-8)
            price_sum = Decimal(rng.randint(-count * 10**6, count * 10**8)).scaleb(-4)
            cases.append((quantity, price_sum, count))
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        expected = [
            (Decimal(q) * Decimal(p) / n).quantize(Decimal("0.01")) for q, p, n in cases
        ]
    schema = make_struct(q=DecimalType(28, 8), p=DecimalType(22, 4), n=LONG)
    df = frame(schema, table("q p n", *cases, ("1", None, 0)))
    actual = df.select(value_at_mean_price(df.q, df.p, df.n)).collect()
    assert [value for (value,) in actual] == [*expected, None]
