"""Source file discovery. Directories are listed on executors and the result stays a DataFrame.

Files are listed and read through Arrow, because Spark's built-in readers skip names that start
with ``_`` or ``.`` and cannot open names that contain a colon.
"""

import logging
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.filesystem import FileSystem, resolve_arrow_path
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.tasks import flat_map_rows
from ledgerflow.schemas import TIMESTAMP_NTZ, LONG, TEXT, make_struct
from ledgerflow.session import create_local_dataframe, materialize

log = logging.getLogger(__name__)

# Exceptions a filesystem raises when a path cannot be listed or read.
READ_ERRORS = (OSError, pa.ArrowException)

# A mapping from source id to path, a single path used as its own source id, or an existing listing.
Paths = Mapping[str, str] | str | DataFrame

_SOURCES_SCHEMA = make_struct(source_no=LONG, source_id=TEXT, path=TEXT, location=TEXT)
_LISTING_SCHEMA = (
    "source_no long, source_id string, file_path string, location string, "
    "size long, modified timestamp, is_missing boolean"
)


def find_files(spark: SparkSession, paths: Paths, suffix: str) -> DataFrame:
    """Return one row per non-empty file, with its ``source_id``, ``size`` and ``saved_at``.

    Each path is a single file, or a directory whose files are filtered by ``suffix``.
    ``file_path`` starts with the path exactly as given, and ``location`` is absolute. A missing
    path logs a warning and yields no rows. A path that cannot be listed yields one row with a null
    location.
    """
    if isinstance(paths, DataFrame):
        return paths
    listing = materialize(
        flat_map_rows(
            _create_sources_df(spark, paths), partial(_list, suffix), _LISTING_SCHEMA
        )
    )
    for source_id, path in (
        listing.filter("is_missing").select("source_id", "file_path").collect()
    ):
        log.warning(
            "Source %s has no readable path: %s does not exist.", source_id, path
        )
    return _select_file_columns(listing.filter("size > 0"), landed=F.lit(0))


def find_arrived_files(
    arrivals: DataFrame, paths: Mapping[str, str], suffix: str
) -> DataFrame:
    """Build the :func:`find_files` output from Spark ``binaryFile`` rows, without listing paths.

    Within a source, these files are ordered by modification time.
    """
    location = F.col("path")
    file_name = F.substring_index("path", "/", -1)
    parent_dir = F.left(location, F.length(location) - F.length(file_name) - 1)
    source_candidates = F.array(
        F.struct(location.alias("owner"), F.lit("").alias("rest")),
        F.struct(
            F.when(file_name.endswith(suffix), parent_dir),
            F.concat(F.lit("/"), file_name),
        ).cast("struct<owner: string, rest: string>"),
    )
    files = arrivals.filter("length > 0").select(
        location.alias("location"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified"),
        F.inline(source_candidates),
    )
    sources = _create_sources_df(arrivals.sparkSession, paths).withColumnRenamed(
        "location", "owner"
    )
    matched = lookup_join(files, sources, ["owner"]).withColumn(
        "file_path", F.concat("path", "rest")
    )
    return materialize(_select_file_columns(matched, landed=F.unix_micros("modified")))


def assign_id_offsets(files: DataFrame, span_column: str) -> DataFrame:
    """Add ``first_no``, the sum of ``span_column`` over all preceding files.

    Files are ordered by source, then by ``landed``, then by path.
    """
    preceding_rows = (Window.unboundedPreceding, -1)
    file_window = Window.partitionBy("source_no").orderBy("landed", "file_path")
    source_window = Window.orderBy("source_no").rowsBetween(*preceding_rows)
    source_offsets = files.groupBy("source_no").agg(
        F.sum(F.sum(span_column)).over(source_window).alias("base")
    )
    offset_in_source = F.sum(span_column).over(file_window.rowsBetween(*preceding_rows))
    first_no = F.zeroifnull("base") + F.zeroifnull(offset_in_source)
    return (
        files.join(source_offsets, "source_no")
        .withColumn("first_no", first_no)
        .drop("base")
    )


def _create_sources_df(
    spark: SparkSession, paths: Mapping[str, str] | str
) -> DataFrame:
    paths_by_source = {paths: paths} if isinstance(paths, str) else paths
    rows = (
        {
            "source_no": n,
            "source_id": source_id,
            "path": path,
            "location": _absolute(spark, path),
        }
        for n, (source_id, path) in enumerate(paths_by_source.items())
    )
    return create_local_dataframe(spark, _SOURCES_SCHEMA, rows)


def _absolute(spark: SparkSession, path: str) -> str:
    """Make a path absolute, or leave it for Arrow to try if Hadoop does not support its scheme."""
    try:
        return FileSystem(spark, path).absolute(path)
    except (Py4JJavaError, PySparkException):
        return path


def _select_file_columns(listing: DataFrame, landed: Column) -> DataFrame:
    saved_at = F.col("modified").cast(TIMESTAMP_NTZ).alias("saved_at")
    return listing.select(
        "source_no",
        "source_id",
        "file_path",
        "location",
        "size",
        saved_at,
        landed.alias("landed"),
    )


def _list(
    suffix: str, source_no: int, source_id: str, path: str, location: str
) -> Iterator[tuple]:
    try:
        filesystem, fs_path = resolve_arrow_path(location)
        path_info = filesystem.get_file_info(fs_path)
        if path_info.type == fs.FileType.Directory:
            entries = filesystem.get_file_info(fs.FileSelector(fs_path))
            files = {
                f"/{entry.base_name}": entry
                for entry in entries
                if entry.path.endswith(suffix)
            }
        else:
            files = {"": path_info}
    except READ_ERRORS as error:
        log.error(
            "The path %s of source %s cannot be listed: %s", path, source_id, error
        )
        yield source_no, source_id, path, None, 1, None, False
        return
    for subpath, file in files.items():
        is_missing = file.type == fs.FileType.NotFound
        yield source_no, source_id, path + subpath, location + subpath, file.size, file.mtime, is_missing
