"""Raw tables read from the files of configured sources."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import SOURCE_REGISTRY
from ledgerflow.session import create_local_dataframe
from ledgerflow.sources import files
from ledgerflow.sources.dataset import LazyTables
from ledgerflow.sources.feed import FEED_KIND
from ledgerflow.sources.layouts import BANK_EXPORTS, BROKER_EXPORTS, ExportFormat
from ledgerflow.sources.listing import Paths, find_arrived_files


class _ReaderSpec(NamedTuple):
    """The source kind, file extension and reader function for a raw table."""

    kind: str
    suffix: str
    read: Callable[[SparkSession, Paths], DataFrame]


def _make_export_reader(exports: ExportFormat) -> _ReaderSpec:
    return _ReaderSpec(
        exports.kind, ".csv", partial(files.read_exports, separator=exports.separator)
    )


_READERS = {
    "bank_export_records": _make_export_reader(BANK_EXPORTS),
    "broker_export_records": _make_export_reader(BROKER_EXPORTS),
    "bank_feed_responses": _ReaderSpec(FEED_KIND, ".json", files.read_feed_responses),
    "crypto_trade_pages": _ReaderSpec("trade", ".json", files.read_pages),
    "crypto_wallet_pages": _ReaderSpec("wallet", ".json", files.read_pages),
    "manual_trade_records": _ReaderSpec("manual", ".csv", files.read_manual_trades),
}
SOURCE_KINDS = tuple(reader.kind for reader in _READERS.values())


@dataclass(frozen=True)
class Source:
    """A bank account, brokerage account or exchange login, and its input file or directory.

    ``source_id`` is used to derive the ids of exported rows and must never change. ``name`` is
    stored with the rows and defaults to ``source_id``.
    """

    source_id: str
    kind: str
    path: str
    name: str | None = None
    layout: str | None = None
    enabled: bool = False

    def __post_init__(self) -> None:
        if self.kind not in SOURCE_KINDS:
            raise ValueError(
                f"Source {self.source_id!r} must be one of {', '.join(SOURCE_KINDS)}."
            )


def validate_sources(sources: Sequence[Source]) -> None:
    """Raise ``ValueError`` if two sources have the same ``source_id`` and ``kind``."""
    if len({(source.source_id, source.kind) for source in sources}) < len(sources):
        raise ValueError("Two sources of the same kind have the same source_id.")


class SourceFiles(LazyTables):
    """The registry and raw tables for ``sources``. Paths of disabled sources are never opened.

    If given, ``arrivals`` (rows from Spark's ``binaryFile`` source) is used instead of listing
    the paths.
    """

    possible_names = ("source_registry", *_READERS)

    def __init__(
        self,
        spark: SparkSession,
        sources: Sequence[Source],
        arrivals: DataFrame | None = None,
    ) -> None:
        validate_sources(sources)
        self.spark = spark
        self.sources = sources
        self.arrivals = arrivals

    def __getitem__(self, name: str) -> DataFrame:
        if name == "source_registry":
            return create_local_dataframe(
                self.spark, SOURCE_REGISTRY, map(_to_registry_row, self.sources)
            )
        kind, suffix, read = _READERS[name]
        enabled_sources = [
            source for source in self.sources if source.enabled and source.kind == kind
        ]
        paths = {source.source_id: source.path for source in enabled_sources}
        if self.arrivals is None:
            return read(self.spark, paths)
        return read(self.spark, find_arrived_files(self.arrivals, paths, suffix))


def _to_registry_row(source: Source) -> dict[str, object]:
    return {
        "source_id": source.source_id,
        "kind": source.kind,
        "source_name": source.name or source.source_id,
        "csv_path": source.path,
        "layout": source.layout,
        "enabled": source.enabled,
    }
