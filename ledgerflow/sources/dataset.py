"""Table lookup by name. Jobs accept any mapping of names to DataFrames, including a plain dict."""

from abc import abstractmethod
from collections.abc import Collection, Iterator, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.filesystem import FileSystem, literal_path
from ledgerflow.functions.dates import timestamp_ntz_literal
from ledgerflow.operators.partitions import spread
from ledgerflow.schemas import INPUT_TABLES, RAW_TABLES
from ledgerflow.session import create_local_dataframe

Tables = Mapping[str, DataFrame]
# Input to a named query: a dataset directory or an existing table mapping.
DataSource = str | Tables

_PARSED_TABLES = RAW_TABLES.keys() - {"source_registry"}


class LazyTables(Tables):
    """A mapping that opens each table on access, so a read failure affects only that table."""

    possible_names: Collection[str]

    @abstractmethod
    def __getitem__(self, name: str) -> DataFrame: ...

    def __contains__(self, name: object) -> bool:
        return name in self.possible_names and self._exists(name)

    def __iter__(self) -> Iterator[str]:
        return filter(self._exists, self.possible_names)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def _exists(self, name: str) -> bool:
        return True


class Dataset(LazyTables):
    """A read-only directory of raw or stored tables, each saved as ``<name>.parquet``."""

    possible_names = tuple(INPUT_TABLES)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        df = self.spark.read.schema(INPUT_TABLES[name]).parquet(
            literal_path(self._path(name))
        )
        return spread(df) if name in _PARSED_TABLES else df

    def _exists(self, name: str) -> bool:
        return FileSystem(self.spark, self.folder).exists(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


class AsOfTables(LazyTables):
    """A point-in-time view of ``tables``, excluding raw input received or fetched after ``time``."""

    def __init__(self, tables: Tables, time: datetime) -> None:
        self.possible_names = tables.keys()
        self.tables = tables
        self.time = time

    def __getitem__(self, name: str) -> DataFrame:
        df = self.tables[name]
        for timestamp_column in {"received_at", "fetched_at"}.intersection(df.columns):
            df = df.filter(df[timestamp_column] <= timestamp_ntz_literal(self.time))
        return df


def open_tables(spark: SparkSession, data: DataSource) -> Tables:
    """Resolve a named query's input to a table mapping, opening a path as a :class:`Dataset`."""
    return data if isinstance(data, Mapping) else Dataset(spark, str(data))


def get_table_or_empty(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Return a stored table, or an empty DataFrame with its schema if it does not exist yet."""
    return (
        tables[name]
        if name in tables
        else create_local_dataframe(spark, INPUT_TABLES[name])
    )
