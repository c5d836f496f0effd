"""Read CSV and JSON files into the raw tables consumed by the loads.

Every reader takes a file or directory path, or a mapping from source ids to such paths. Tasks
receive their files together with the source ids, so file content is never shuffled. Text is
decoded as UTF-8, with invalid bytes replaced by U+FFFD. Each row has the ``LINEAGE_SCHEMA``
columns in addition to those of its raw table. A listing or read error produces one row with
``fault`` set.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.documents import with_parsed_json
from ledgerflow.functions.text import or_default, strip_bom
from ledgerflow.operators.tasks import flat_map_rows
from ledgerflow.session import materialize
from ledgerflow.sources.listing import READ_ERRORS, Paths, find_files, assign_id_offsets
from ledgerflow.sources.outcome import BAD_PAGE, LINEAGE_SCHEMA, UNREADABLE_FILE
from ledgerflow.sources.records import (
    COMPRESSED_SUFFIX_PATTERN,
    ends_inside_quotes,
    open_file,
    iter_records,
)

log = logging.getLogger(__name__)

# Approximate number of bytes read per task. The value does not affect the resulting records.
SPLIT_BYTES = 64 * 1024**2

_FILE_OPEN_COST_BYTES = 64 * 1024
# Record ids are byte offsets across all files. Each compressed file reserves this many ids.
_COMPRESSED_FILE_ID_SPAN = 2**40
_FILE_COLUMNS = ("source_id", "file_path", "saved_at", "first_no")
_FILE_SCHEMA = (
    "source_id string, file_path string, saved_at timestamp_ntz, first_no long"
)


def read_exports(
    spark: SparkSession, paths: Paths, separator: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read bank or broker export records, each with its file's header.

    Record ids increase by source, then by file name, then by position within the file.
    """
    records = _read_records(find_files(spark, paths, ".csv"), separator, split_bytes)
    renamed = records.withColumnRenamed("saved_at", "received_at")
    return renamed.select(
        *dict.fromkeys([*schemas.EXPORT_RECORDS.names, *LINEAGE_SCHEMA.names])
    )


def read_manual_trades(
    spark: SparkSession, paths: Paths, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the lines of manual trade files, skipping headers and empty lines."""
    lines = _read_records(find_files(spark, paths, ".csv"), None, split_bytes)
    non_empty = lines.filter(~F.col("record_text").eqNullSafe(""))
    return non_empty.select(
        *dict.fromkeys([*schemas.MANUAL_TRADE_RECORDS.names, *LINEAGE_SCHEMA.names])
    )


def read_pages(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read exchange responses, one JSON file per page, and number them in file name order.

    A file may include the optional keys ``fetched_at``, ``poll_id`` and ``request_cursor``.
    ``fetched_at`` defaults to the file's modification time and ``poll_id`` defaults to 0.
    """
    metadata_schema = (
        "struct<fetched_at: string, poll_id: bigint, request_cursor: string>"
    )
    return _read_documents(find_files(spark, paths, ".json"), metadata_schema).select(
        F.col("first_no").alias("page_id"),
        or_default("saved.poll_id", 0).alias("poll_id"),
        _fetched_at(),
        "saved.request_cursor",
        "body",
        *LINEAGE_SCHEMA.names,
    )


def read_feed_responses(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read bank feed responses, stored as one JSON object with ``accounts`` per file.

    ``fetched_at`` works as in :func:`read_pages`. A file without a JSON object gets a ``fault``.
    """
    schema = f"struct<fetched_at: string, accounts: array<{schemas.FEED_ACCOUNT.simpleString()}>>"
    responses = _read_documents(find_files(spark, paths, ".json"), schema)
    checked = responses.withColumn(
        "fault", F.coalesce("fault", F.when(F.isnull("saved"), BAD_PAGE))
    )
    return checked.select(
        F.col("first_no").alias("response_id"),
        _fetched_at(),
        "saved.accounts",
        *LINEAGE_SCHEMA.names,
    )


def _read_records(
    files: DataFrame, separator: str | None, split_bytes: int
) -> DataFrame:
    is_compressed = F.col("file_path").rlike(COMPRESSED_SUFFIX_PATTERN)
    id_span = F.when(is_compressed, _COMPRESSED_FILE_ID_SPAN).otherwise(F.col("size"))
    split_size = F.when(is_compressed, _COMPRESSED_FILE_ID_SPAN).otherwise(split_bytes)
    splits = (
        assign_id_offsets(files.withColumn("span", id_span), "span")
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.col("span") - 1, split_size))
        )
        .withColumn("end", F.least(F.col("start") + split_size, "span"))
    )
    num_tasks, max_file_size = _estimate_workload(files)
    if separator and max_file_size > split_bytes:
        quote_states = _find_splits_inside_quotes(splits, separator, num_tasks)
        splits = splits.join(quote_states, ["first_no", "start"], "left").fillna(
            {"inside": False}
        )
    else:
        splits = splits.withColumn("inside", F.lit(False))
    task_inputs = splits.select(
        "location", "start", "end", "inside", *_FILE_COLUMNS
    ).repartition(num_tasks)
    schema = f"{_FILE_SCHEMA}, file_offset long, header binary, content binary"
    return flat_map_rows(
        task_inputs, partial(_read_split, separator), schema
    ).withColumns(
        {
            "record_id": F.col("first_no") + F.col("file_offset"),
            "header_text": _decode_utf8("header"),
            "record_text": _decode_utf8("content"),
            "fault": F.when(F.isnull("content"), UNREADABLE_FILE),
        }
    )


def _find_splits_inside_quotes(
    splits: DataFrame, separator: str, num_tasks: int
) -> DataFrame:
    """Determine which splits start inside a quoted cell, without reading files sequentially.

    Each split is probed from both initial states, inside and outside quotes. It either resets the
    state (both probes end the same way), preserves it, or toggles it. A split therefore ends
    inside quotes if ``opens`` is true for an odd number of splits from the last reset up to and
    including that split.
    """
    non_final_splits = splits.filter("end < span").select(
        "first_no", "location", "start", "end"
    )
    schema = "first_no long, start long, opens boolean, stays boolean"
    probes = flat_map_rows(
        non_final_splits.repartition(num_tasks),
        partial(_probe_split_quote_state, separator),
        schema,
    )
    window = Window.partitionBy("first_no").orderBy("start")
    opens = F.col("opens").cast("long")
    with_flips = probes.withColumn("flips", F.sum(opens).over(window))
    flips_before_reset = F.max(
        F.when(F.col("opens") == F.col("stays"), F.col("flips") - opens)
    ).over(window)
    in_quotes = (F.col("flips") - F.zeroifnull(flips_before_reset)) % 2 == 1
    return materialize(
        with_flips.select("first_no", "start", in_quotes.alias("inside"))
    )


def _probe_split_quote_state(
    separator: str, file: int, location: str, start: int, end: int
) -> Iterator[tuple]:
    try:
        end_states = [
            ends_inside_quotes(location, separator, start, end, inside)
            for inside in (False, True)
        ]
    except READ_ERRORS as error:
        log.error("%s cannot be read: %s", location, error)
    else:
        yield file, end, *end_states


def _read_split(
    separator: str | None,
    location: str | None,
    start: int,
    end: int,
    inside: bool,
    *file: object,
) -> Iterator[tuple]:
    try:
        records = iter_records(location, separator, start, inside)
        _, header = next(
            iter_records(location, separator) if start else records, (0, b"")
        )
        for offset, content in takewhile(lambda record: record[0] < end, records):
            yield *file, offset, header, content
    except READ_ERRORS as error:
        log.error("%s cannot be read: %s", location, error)
        yield *file, end - 1, None, None


def _read_documents(files: DataFrame, schema: str) -> DataFrame:
    """Read each file's text into ``body`` and parse it as JSON with ``schema`` into ``saved``."""
    numbered = assign_id_offsets(files.withColumn("one", F.lit(1)), "one")
    task_inputs = numbered.select("location", *_FILE_COLUMNS).repartition(
        _estimate_workload(files)[0]
    )
    documents = flat_map_rows(
        task_inputs, _read_whole_file, f"{_FILE_SCHEMA}, content binary"
    ).withColumns(
        {
            "body": strip_bom(_decode_utf8("content")),
            "file_offset": F.lit(0).cast("long"),
            "fault": F.when(F.isnull("content"), UNREADABLE_FILE),
        }
    )
    return with_parsed_json(documents.drop("content"), "saved", "body", schema)


def _read_whole_file(location: str | None, *file: object) -> Iterator[tuple]:
    try:
        with open_file(location) as stream:
            yield *file, stream.read()
    except READ_ERRORS as error:
        log.error("%s cannot be read: %s", location, error)
        yield *file, None


def _estimate_workload(files: DataFrame) -> tuple[int, int]:
    """Return the number of read tasks to use and the size of the largest file."""
    cost_bytes, max_file_size = files.agg(
        F.sum(F.col("size") + _FILE_OPEN_COST_BYTES), F.max("size")
    ).first()
    cores = files.sparkSession.sparkContext.defaultParallelism
    cost_bytes = cost_bytes or 1
    return (
        max(math.ceil(cost_bytes / SPLIT_BYTES), min(cores, cost_bytes // 1024**2)),
        max_file_size or 0,
    )


def _decode_utf8(column_name: str) -> Column:
    return F.make_valid_utf8(F.col(column_name).cast("string"))


def _fetched_at() -> Column:
    recorded_at = F.col("saved.fetched_at").try_cast(schemas.TIMESTAMP_NTZ)
    return F.coalesce(recorded_at, "saved_at").alias("fetched_at")
