"""Deduplicate lines across documents, shuffling only hashes and bitmaps."""

from collections.abc import Iterator
from functools import partial
from itertools import compress, cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerflow.llm.arrays import to_pylist, sizes_to_offsets
from ledgerflow.llm.frames import (
    MAX_BROADCAST_IDS,
    select_id_and_text,
    quoted,
    sanitize_text,
)
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.tasks import (
    ColumnBatch,
    map_partitions,
    map_slices,
    distribute_library,
)
from ledgerflow.session import materialize, release_stages

_HASH_COLUMNS = ("hash_high", "hash_low")
_OCCURRENCE_SCHEMA = "hash_high long, hash_low long, doc_id long, line int"
_MAX_BROADCAST_BYTES = 32 * 1024**2


def build_keep_bitmaps(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """Return ``(doc_id, n_dropped, keep_bitmap)`` for each document with lines to drop.

    Texts are split on ``\\n``. A line's dedup key is the line with ASCII whitespace trimmed and
    ASCII letters lowercased. A key of at least ``min_length`` code points is kept only in the
    document with the smallest ``doc_id``, which retains all its occurrences. See
    :func:`compress_bitmap` for the bitmap format.

    Rows are range-partitioned by 128-bit key hash, document id and line number, so a hot key is
    spread across many tasks, and each task streams through its sorted partition. Only the first
    key of a partition can continue from an earlier partition; these few boundary keys are
    resolved in a second pass.

    A null text is treated as one empty line, and duplicate rows count as one document. A row with
    a null id keeps all its lines and does not affect other documents.
    """
    texts = select_id_and_text(documents).filter(F.col("doc_id").isNotNull())
    line_hashes = materialize(
        map_slices(texts, partial(_hash_lines, min_length), _OCCURRENCE_SCHEMA)
    )
    sorted_hashes = line_hashes.repartitionByRange(
        *line_hashes.columns
    ).sortWithinPartitions(*line_hashes.columns)
    flagged = materialize(
        map_partitions(
            sorted_hashes,
            _find_partition_duplicates,
            f"{_OCCURRENCE_SCHEMA}, repeat boolean",
        )
    )
    release_stages(line_hashes)

    boundary_rows = flagged.filter("NOT repeat")
    first_doc_ids = boundary_rows.groupBy(*_HASH_COLUMNS).agg(
        F.min("doc_id").alias("owner")
    )
    boundary_duplicates = lookup_join(
        boundary_rows, first_doc_ids, _HASH_COLUMNS
    ).filter("doc_id > owner")
    duplicates = (
        flagged.filter("repeat")
        .select("doc_id", "line")
        .union(boundary_duplicates.select("doc_id", "line"))
    )
    dropped = duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line")).alias("lines")
    )

    def to_bitmaps(batch: pa.RecordBatch) -> ColumnBatch:
        dropped_lines = [indices.tolist() for indices in to_pylist(batch["lines"])]
        return (
            batch["doc_id"],
            list(map(len, dropped_lines)),
            list(map(compress_bitmap, dropped_lines)),
        )

    schema = "doc_id long, n_dropped long, keep_bitmap binary"
    bitmaps = materialize(map_slices(dropped, to_bitmaps, schema))
    release_stages(flagged)
    return bitmaps


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``(document, n_dropped, kept_text)``, where ``document`` is the input row as a struct.

    Bitmaps are broadcast if their row count and byte size are small enough, to avoid shuffling
    text. Texts with no dropped lines, including nulls, are returned unchanged.
    """
    distribute_library(documents.sparkSession)
    n_rows, n_bytes = bitmaps.agg(F.count("*"), F.sum(F.length("keep_bitmap"))).first()
    if n_rows <= MAX_BROADCAST_IDS and (n_bytes or 0) <= _MAX_BROADCAST_BYTES:
        bitmaps = F.broadcast(bitmaps)
    rows = documents.select(F.struct(*map(quoted, documents.columns)).alias("document"))
    rows = rows.join(bitmaps, F.col("document.doc_id") == F.col("doc_id"), "left")
    text_to_filter = F.when(
        F.col("keep_bitmap").isNotNull(), sanitize_text("document.text")
    )
    filtered_text = F.arrow_udf(_filter_lines, "string")(text_to_filter, "keep_bitmap")
    return rows.select(
        "document",
        F.zeroifnull("n_dropped").alias("n_dropped"),
        F.coalesce(filtered_text, "document.text").alias("kept_text"),
    )


def drop_duplicate_lines(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """All rows and columns, with repeated lines gone from ``text`` and any ``n_chars`` updated."""
    columns = {name: F.col("document")[name] for name in documents.columns}
    columns["text"] = F.col("kept_text")
    if "n_chars" in columns:
        length = F.length("kept_text").cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_dropped") > 0, length).otherwise(
            columns["n_chars"]
        )
    deduplicated = apply_bitmaps(documents, build_keep_bitmaps(documents, min_length))
    return deduplicated.select(*(value.alias(name) for name, value in columns.items()))


def compress_bitmap(dropped: list[int]) -> bytes:
    """Build a run-length encoded keep bitmap from the sorted line indices in ``dropped``.

    Runs alternate between kept and dropped lines, and all lines after the last run are kept. Run
    lengths are unsigned LEB128 varints: seven bits per byte, least significant first, with the
    high bit set on every byte but the last.
    """
    runs, position = [], 0
    for line in dropped:
        if runs and line == position:
            runs[-1] += 1
        else:
            runs += [line - position, 1]
        position = line + 1
    encoded = bytearray()
    for run in runs:
        while run >= 0x80:
            encoded.append(run & 0x7F | 0x80)
            run >>= 7
        encoded.append(run)
    return bytes(encoded)


def expand_bitmap(bitmap: bytes, n_lines: int) -> list[bool]:
    """Decode a run-length encoded bitmap into one keep flag per line."""
    keep_mask = []
    run_values = cycle([True, False])
    run = 0
    shift = 0
    for byte in bitmap:
        run = run | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            keep_mask += [next(run_values)] * run
            run = shift = 0
    return keep_mask + [True] * (n_lines - len(keep_mask))


def _hash_lines(min_length: int, batch: pa.RecordBatch) -> ColumnBatch:
    lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
    keys = pc.ascii_trim_whitespace(lines.flatten())
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    digests = map(
        xxh3_128_digest, to_pylist(keys.take(eligible_indices).cast(pa.large_binary()))
    )
    hashes = np.frombuffer(b"".join(digests), np.int64)
    offsets = sizes_to_offsets(lines.value_lengths().to_numpy())
    row_indices = np.searchsorted(offsets, eligible_indices, side="right") - 1
    return (
        hashes[0::2],
        hashes[1::2],
        batch["doc_id"].take(row_indices),
        eligible_indices - offsets[row_indices],
    )


def _find_partition_duplicates(
    slices: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    """Yield a sorted partition's duplicates, plus the first occurrences of its first and last keys."""
    first_key = None
    carryover_row = np.empty((4, 0), np.int64)
    for batch in slices:
        rows = np.hstack(
            [carryover_row, [column.to_numpy() for column in batch.columns]]
        )
        keys, doc_ids = rows[:2], rows[2]
        first_key = keys[:, :1] if first_key is None else first_key
        is_group_start = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
        group_starts = np.flatnonzero(is_group_start)
        is_duplicate = doc_ids != doc_ids[group_starts][np.cumsum(is_group_start) - 1]
        output_mask = is_duplicate | (keys == first_key).all(axis=0)
        yield *rows[:, output_mask], is_duplicate[output_mask]
        carryover_row = rows[:, group_starts[-1:]]
    if carryover_row.size:
        yield *carryover_row, [False]


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def filter_text(text: pa.Scalar, bitmap: bytes | None) -> str | None:
        if bitmap is None:
            return None
        lines = text.as_py().split("\n")
        return "\n".join(compress(lines, expand_bitmap(bitmap, len(lines))))

    return pa.array(
        map(filter_text, texts, to_pylist(bitmaps)), texts.type, size=len(texts)
    )
