"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerflow.filesystem import FileSystem
from ledgerflow.session import work_folder

# A function's output columns, as equal-length lists, NumPy arrays or Arrow arrays.
ColumnBatch = Sequence

# Text is processed in slices of about this size because intermediate arrays are many times larger.
SLICE_BYTES = 2 * 1024**2
_ESTIMATED_ROW_BYTES = 512
_MAX_OUTPUT_BATCH_ROWS = 8192
_TEXT_TYPES = (pa.string(), pa.large_string())
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "ledgerflow-tasks.zip"
_distribution_lock = threading.Lock()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func`` in slices of about ``SLICE_BYTES``."""
    distribute_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(slice_batches(batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused across tasks and would otherwise hold Arrow memory while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of rows independently. Slices are never empty."""
    return map_partitions(df, lambda slices: map(func, slices), schema)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with the values of each row and stream out the rows it yields.

    Intended for rows that each represent a large unit of work, such as a file to read.
    """

    def process_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return batch_rows(
            output_row for row in iter_rows(slices) for output_row in func(*row)
        )

    return map_partitions(df, process_partition, schema)


def iter_rows(slices: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples of Python values."""
    for batch in slices:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def batch_rows(rows: Iterable[tuple]) -> Iterator[ColumnBatch]:
    """Group tuples into column batches, bounded by row count and by bytes in the last column."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row[-1]) if isinstance(row[-1], bytes) else 0
        if len(buffer) >= _MAX_OUTPUT_BATCH_ROWS or n_bytes >= SLICE_BYTES:
            yield list(zip(*buffer, strict=True))
            buffer, n_bytes = [], 0
    if buffer:
        yield list(zip(*buffer, strict=True))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[dict[str, np.ndarray]], ColumnBatch],
    schema: str,
    turn: Column | None = None,
) -> DataFrame:
    """Group by the integer ``keys`` and apply ``func`` to each group as NumPy columns.

    The caller must bound the group size. Groups are transferred together in sorted batches, which
    is much cheaper than ``applyInArrow`` when most have only two or three rows. They are
    hash-partitioned by key, or assigned round-robin by ``turn``, a number that must be the same
    for all rows of a group.
    """

    def process_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        buffer, n_rows = [], 0
        for group in _iter_groups(slices, keys):
            columns = func(group)
            if len(columns[0]):
                buffer.append(columns)
                n_rows += len(columns[0])
            if n_rows >= _MAX_OUTPUT_BATCH_ROWS:
                yield _concat_column_batches(buffer)
                buffer, n_rows = [], 0
        if buffer:
            yield _concat_column_batches(buffer)

    if turn is None:
        partitioned_df = df.repartition(*keys)
    else:
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned_df = df.repartitionById(
            n_partitions, F.pmod(turn, F.lit(n_partitions)).cast("int")
        )
    return map_partitions(
        partitioned_df.sortWithinPartitions(*keys), process_partition, schema
    )


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed.

    Also caps Arrow batches at two slices, unless the session already sets a limit. Both the JVM
    and the Python worker hold several copies of a batch outside Spark's memory accounting.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * SLICE_BYTES)
    sc = spark.sparkContext
    package_root = Path(__file__).parents[1]
    with _distribution_lock:
        submitted_as_archive = not package_root.is_dir()
        if submitted_as_archive or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for file in package_root.rglob("*.py"):
                archive.writestr(
                    str(file.relative_to(package_root.parent)), file.read_bytes()
                )
        path = f"{work_folder(spark, 'code')}/{_ARCHIVE_NAME}"
        fs = FileSystem(spark, path)
        fs.create(path, buffer.getvalue())
        sc.addPyFile(fs.absolute(path))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of text each."""
    for batch in filter(len, batches):
        row_sizes = np.full(len(batch), _ESTIMATED_ROW_BYTES)
        for column in batch.columns:
            if column.type in _TEXT_TYPES:
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        target_size = row_sizes.sum() / max(round(row_sizes.sum() / SLICE_BYTES), 1)
        split_points = (
            np.flatnonzero(np.diff((np.cumsum(row_sizes) - row_sizes) // target_size))
            + 1
        )
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def _iter_groups(
    slices: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[dict[str, np.ndarray]]:
    pending_group = None
    for batch in slices:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        if pending_group:
            columns = {
                name: np.concatenate([pending_group[name], columns[name]])
                for name in columns
            }
        key_changed = np.any(
            [columns[key][1:] != columns[key][:-1] for key in keys], axis=0
        )
        bounds = pairwise([0, *(np.flatnonzero(key_changed) + 1), None])
        *complete_groups, pending_group = (
            {name: values[start:end] for name, values in columns.items()}
            for start, end in bounds
        )
        yield from complete_groups
    if pending_group:
        yield pending_group


def _concat_column_batches(batches: list[ColumnBatch]) -> ColumnBatch:
    return [np.concatenate(column) for column in zip(*batches, strict=True)]
