"""Bucket large tables by id so that loads can avoid shuffling existing ids.

Spark stores bucketing metadata in its catalog rather than in the files. This module registers
external tables for the duration of one write or join; dropping them leaves the files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ledgerflow.filesystem import FileSystem

_BYTES_PER_BUCKET = 256 * 1024**2
# Fewer buckets would underutilize a cluster, and more would create too many files per load.
_MIN_BUCKETS = 64
_MAX_BUCKETS = 8192


def bucket_count(table_bytes: int) -> int:
    """Return the bucket count for a table size, or 0 if shuffling its ids is cheap enough."""
    num_buckets = table_bytes // _BYTES_PER_BUCKET
    return min(num_buckets, _MAX_BUCKETS) if num_buckets >= _MIN_BUCKETS else 0


def save_bucketed(
    spark: SparkSession, writer: DataFrameWriter, path: str, buckets: int
) -> None:
    """Write Parquet files bucketed by id to ``path``."""
    options = {"path": FileSystem(spark, path).absolute(path), "__globPaths__": False}
    with _temp_table_name(spark) as table_name:
        writer.bucketBy(buckets, "id").saveAsTable(
            table_name, format="parquet", **options
        )


@contextmanager
def bucketed_ids(
    spark: SparkSession, location: str, writes: Sequence[str], buckets: int
) -> Iterator[DataFrame]:
    """Yield the ids under ``<location>/write=<name>`` from a temporary bucketed table."""
    absolute_path = FileSystem(spark, location).absolute(location)
    escaped_path = absolute_path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} (id STRING, write STRING) USING parquet PARTITIONED BY (write) "
            f"CLUSTERED BY (id) INTO {buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        partitions = " ".join(f"PARTITION (write = '{write}')" for write in writes)
        spark.sql(f"ALTER TABLE {name} ADD {partitions}")
        yield spark.table(name).select("id")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"ledgerflow_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
