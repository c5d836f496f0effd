"""A Parquet table with atomic writes."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerflow.filesystem import FileSystem, literal_path
from ledgerflow.operators.columns import conform_to_schema, union_all
from ledgerflow.operators.merge import deduplicate_by_key
from ledgerflow.operators.partitions import size_in_bytes
from ledgerflow.schemas import TEXT
from ledgerflow.session import create_local_dataframe
from ledgerflow.warehouse.buckets import bucket_count, save_bucketed

# Write modes: REPLACE overwrites the table, ADD appends, DATED appends partitioned by the month
# of the date in each id, and DELTA upserts by id.
REPLACE = "replace"
ADD = "add"
DATED = "dated"
DELTA = "delta"
ID_MONTH = "id_month"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and file layout.

    ``partition_by`` names the partition column; partitions can be overwritten independently.
    ``sort_by`` sorts rows within each file, so filters on that column skip most Parquet pages.
    With ``bucket_by_id``, the table is bucketed once it is large. ``id_date`` names the date
    column that loads use to generate row ids.
    """

    schema: StructType
    partition_by: str | None = None
    sort_by: str | None = None
    bucket_by_id: bool = False
    id_date: str | None = None

    def id_month(self) -> Column:
        """Return the month of ``id_date`` as a yyyyMM integer, or 0 if the date is null."""
        return F.zeroifnull(F.year(self.id_date) * 100 + F.month(self.id_date))


class Write(NamedTuple):
    """Metadata for a single table write. ``buckets`` is 0 if the write is not bucketed.

    A write that merges others stores their first and last sequence numbers in ``merged`` and
    inherits the label of the last one.
    """

    number: int
    mode: str
    buckets: int
    label: str
    merged: tuple[int, ...] = ()

    @classmethod
    def of_folder(cls, dir_name: str) -> "Write":
        """Parse a write's metadata from its directory name."""
        numbers, mode, buckets, label = dir_name.removeprefix("write=").split("-", 3)
        number, *merged = map(int, numbers.split("."))
        return cls(number, mode, int(buckets), label, tuple(merged))

    @property
    def name(self) -> str:
        """All fields serialized as a single string."""
        numbers = ".".join(f"{number:06d}" for number in (self.number, *self.merged))
        return f"{numbers}-{self.mode}-{self.buckets}-{self.label}"

    @property
    def folder(self) -> str:
        """The name of the directory containing the write's files."""
        return f"write={self.name}"

    @property
    def span(self) -> tuple[int, ...]:
        """The inclusive range of sequence numbers that this write covers."""
        return self.merged or (0 if self.mode == REPLACE else self.number, self.number)

    def supersedes(self, other: "Write") -> bool:
        """Return whether this write makes the earlier write ``other`` obsolete."""
        return (
            other.number < self.number and self.span[0] <= other.span[1] <= self.span[1]
        )


class Table:
    """A table stored as one subdirectory per write. ``on_change`` is called after each write.

    A write is committed once Spark creates its ``_SUCCESS`` marker, so a failed job leaves the
    table unchanged. Files are immutable, which lets a job overwrite the table it is reading.
    Jobs may concurrently append rows or write disjoint partitions; any other write requires
    exclusive access.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        on_change: Callable[[], None] = lambda: None,
    ) -> None:
        self.spark = spark
        self.location = location
        self.spec = spec
        self.storage = FileSystem(spark, location)
        self._on_change = on_change

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self.storage.exists(self.location)

    def create(self) -> None:
        """Create the table if it does not exist."""
        if not self.exists():
            self.storage.make_folder(self.location)
            self._on_change()

    def writes(self) -> list[Write]:
        """Return the committed writes that have not been superseded, in ingestion order."""
        active: list[Write] = []
        committed = self.storage.matching(self.location, "write=*/_SUCCESS")
        for write in sorted(Write.of_folder(dir_name) for dir_name, _ in committed):
            active = [
                earlier for earlier in active if not write.supersedes(earlier)
            ] + [write]
        return sorted(active, key=lambda write: write.span[1])

    def path(self, write: Write) -> str:
        """Return the path to a write's directory."""
        return f"{self.location}/{write.folder}"

    def read(self, writes: Sequence[Write] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given writes. Later writes are not visible."""
        writes = self.writes() if writes is None else writes
        if self.spec.partition_by:
            return self.scan(self._newest_partitions(writes).values())
        base_df = self.scan(self.path(write) for write in writes if write.mode != DELTA)
        deltas = [
            self.scan([self.path(write)]) for write in writes if write.mode == DELTA
        ]
        if not deltas:
            return base_df
        changes = union_all(
            delta.withColumn("turn", F.lit(i)) for i, delta in enumerate(deltas)
        )
        value_cols = base_df.drop("id").columns
        latest = (
            deduplicate_by_key(changes, "id", ["turn"], value_cols)
            if deltas[1:]
            else deltas[0]
        )
        return base_df.join(changes, "id", "left_anti").unionByName(latest)

    def scan(self, directories: Iterable[str], notes: Sequence[str] = ()) -> DataFrame:
        """Read the given table directories, including the metadata columns named in ``notes``."""
        schema = self._schema(notes)
        paths = list(map(literal_path, directories))
        if not paths:
            return create_local_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema)
        if self.spec.partition_by:
            return reader.option("basePath", self.location).parquet(*paths).to(schema)
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def count(self) -> int:
        """Return the row count recorded with the latest write, or count the rows if it has none."""
        writes = self.writes()
        if not writes:
            return 0
        markers = self.storage.matching(self.path(writes[-1]), "_rows-*")
        return (
            int(markers[0][0].removeprefix("_rows-"))
            if markers
            else self.read(writes).count()
        )

    def note_count(self, row_count: int) -> None:
        """Record the current row count in a marker file so later loads need not recompute it."""
        for write in self.writes()[-1:]:
            if not self.storage.exists(
                marker := f"{self.path(write)}/_rows-{row_count}"
            ):
                self.storage.create(marker)

    def append(
        self,
        rows: DataFrame,
        buckets: int = 0,
        mode: str = ADD,
        notes: Sequence[str] = (),
    ) -> Write:
        """Append to an unpartitioned table. ``notes`` are string columns omitted by ``read``."""
        if self.spec.partition_by:
            raise ValueError(
                f"{self.location} is partitioned; replace its partitions instead."
            )
        return self._save(rows, self._next_write(mode, buckets), notes=notes)

    def withdraw(self, write: Write) -> None:
        """Roll back a write just made by the current run that turned out to be empty."""
        if self.storage.remove_own(self.path(write)):
            self._on_change()

    def replace(
        self, rows: DataFrame, label: str | None = None, buckets: int = 0
    ) -> Write:
        """Overwrite the table with ``rows``. An optional ``label`` can record their lineage."""
        return self._save(rows, self._next_write(REPLACE, buckets, label))

    def replace_partitions(
        self, rows: DataFrame, values: Iterable[object] = (), label: str | None = None
    ) -> Write:
        """Overwrite the partitions present in ``rows`` and truncate any others in ``values``."""
        partitions_to_clear = [f"{self.spec.partition_by}={value}" for value in values]
        return self._save(rows, self._next_write(ADD, label=label), partitions_to_clear)

    def copy_from(self, source_df: DataFrame) -> Write:
        """Overwrite the table with externally stored rows, choosing the layout by their size."""
        return self.replace(source_df, buckets=self._buckets_for(source_df))

    def compact(self) -> Write:
        """Rewrite the whole table as a single write with a few large files."""
        writes = self.writes()
        df = self.read(writes)
        label = writes[-1].label if writes else None
        buckets = self._buckets_for(df)
        return self.replace(df if buckets else df.hint("rebalance"), label, buckets)

    def merge(self, writes: Sequence[Write]) -> Write:
        """Compact consecutive writes of the same mode into one, leaving other writes unchanged."""
        last_write = writes[-1]
        write = self._next_write(last_write.mode, label=last_write.label)
        write = write._replace(merged=(writes[0].span[0], last_write.span[1]))
        # Concurrent writes can share a sequence number, in which case they must be merged together.
        writes = list(filter(write.supersedes, self.writes()))
        df = self.read(writes)
        if self.spec.partition_by:
            return self._save(df, write, self._newest_partitions(writes))
        if last_write.mode == DATED:
            with_month_df = df.withColumn(ID_MONTH, self.spec.id_month())
            return self._save(with_month_df.hint("rebalance", ID_MONTH), write)
        return self._save(df.hint("rebalance"), write)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted write directories. Delete them only while no job runs."""
        active_dirs = {write.folder for write in self.writes()}
        write_dirs = self.storage.matching(self.location, "write=*")
        return [
            f"{self.location}/{name}"
            for (name,) in write_dirs
            if name not in active_dirs
        ]

    def _schema(self, notes: Sequence[str]) -> StructType:
        return StructType(
            [*self.spec.schema, *(StructField(name, TEXT) for name in notes)]
        )

    def _newest_partitions(self, writes: Sequence[Write]) -> dict[str, str]:
        """Map each partition to its path in the latest of ``writes`` that contains it."""
        return {
            part: f"{self.path(write)}/{part}"
            for write in writes
            for (part,) in self.storage.matching(
                self.path(write), f"{self.spec.partition_by}=*"
            )
        }

    def _buckets_for(self, df: DataFrame) -> int:
        return bucket_count(size_in_bytes(df)) if self.spec.bucket_by_id else 0

    def _next_write(
        self, mode: str, buckets: int = 0, label: str | None = None
    ) -> Write:
        write_dirs = self.storage.matching(self.location, "write=*")
        last_number = max(
            (Write.of_folder(name).number for (name,) in write_dirs), default=0
        )
        return Write(last_number + 1, mode, buckets, label or uuid.uuid4().hex[:8])

    def _save(
        self,
        rows: DataFrame,
        write: Write,
        partitions_to_clear: Iterable[str] = (),
        notes: Sequence[str] = (),
    ) -> Write:
        spec, path = self.spec, self.path(write)
        self.storage.make_own_folder(path)
        for partition in partitions_to_clear:
            self.storage.make_folder(f"{path}/{partition}")
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        rows = conform_to_schema(rows, self._schema(notes))
        partition_cols = []
        if write.buckets:
            writer = rows.repartition(write.buckets, "id").write.sortBy(
                spec.sort_by or "id"
            )
            save_bucketed(
                self.spark,
                writer.mode("append").options(**options),
                path,
                write.buckets,
            )
        else:
            if spec.partition_by:
                rows = rows.hint("rebalance", spec.partition_by)
                partition_cols = [spec.partition_by]
            elif write.mode == DATED:
                rows = rows.withColumn(ID_MONTH, spec.id_month())
                partition_cols = [ID_MONTH]
            if spec.sort_by:
                rows = rows.sortWithinPartitions(*partition_cols, spec.sort_by)
            rows.write.options(**options).partitionBy(*partition_cols).parquet(
                path, mode="append"
            )
        self._on_change()
        return write
