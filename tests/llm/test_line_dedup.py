"""Test line deduplication against a dictionary that maps each line to its first document."""

import random

import hypothesis
import pytest
from hypothesis import strategies

from ledgerflow.llm.line_dedup import (
    compress_bitmap,
    drop_duplicate_lines,
    expand_bitmap,
)
from tests.support import sort_rows, values


@hypothesis.settings(database=None, deadline=None)
@hypothesis.given(
    strategies.sets(strategies.integers(0, 40) | strategies.integers(0, 20_000))
)
def test_bitmap_compression_round_trips(dropped_indices):
    keep_mask = expand_bitmap(compress_bitmap(sorted(dropped_indices)), 20_001)
    assert (
        len(keep_mask) == 20_001
        and {i for i, is_kept in enumerate(keep_mask) if not is_kept} == dropped_indices
    )


def test_long_runs_compress_to_a_few_bytes():
    assert len(compress_bitmap(list(range(5000, 90_000)))) == 5


@pytest.mark.parametrize("rows_per_batch", ["10000", "7"])
@pytest.mark.usefixtures("small_partitions")
def test_keeps_duplicate_lines_only_in_first_document(
    documents, odd_rows, settings, rows_per_batch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch})
    rng = random.Random(1)
    lines = ["a very common line"] * 30 + [
        " A Very Common Line\r",
        "",
        "nine char",
        "ÄÄÄÄÄÄÄÄÄ",
    ]
    lines += ["ten chars.", "Ä" * 10, "ä" * 10, *(f"rare line {n}" for n in range(60))]
    generated_rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 9)))) for n in range(1, 90)
    ]
    rows = odd_rows + generated_rows[::-1] + [(0, "a very common line\n" * 150)]

    def normalize(line):
        return line.encode().strip().lower().decode()

    first_doc_by_line = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for line in text.split("\n"):
            first_doc_by_line.setdefault(normalize(line), doc_id)

    def deduplicate_lines(doc_id, text):
        if doc_id is None or text is None:
            return text
        kept_lines = (
            x
            for x in text.split("\n")
            if len(normalize(x)) < 10 or first_doc_by_line[normalize(x)] == doc_id
        )
        return "\n".join(kept_lines)

    actual = values(drop_duplicate_lines(documents(rows)), "doc_id text")
    assert sort_rows(actual) == sort_rows(
        (n, deduplicate_lines(n, text)) for n, text in rows
    )


def test_preserves_other_columns_and_updates_text_length(documents):
    first_row = (1, "shared line", "en", "web", None)
    input_df = documents(
        [first_row, (2, "shared line\nown", None, None, 15), (3, "shared line")]
    )
    expected_df = documents(
        [first_row, (2, "own", None, None, 3), (3, "", None, None, 0)]
    )
    result_df = drop_duplicate_lines(input_df)
    assert (
        result_df.dtypes == input_df.dtypes
        and sorted(result_df.collect()) == expected_df.collect()
    )
