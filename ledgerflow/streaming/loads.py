"""Continuously ingest a channel's input from a landing directory.

Each micro-batch runs as a regular batch load, and the target table is the stream's only state.
There is deliberately no watermark: late transactions are always accepted, and duplicates are
detected however late they arrive. Replaying a batch after a crash is therefore idempotent.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ledgerflow.plans.channels import Channel, FeedWindow
from ledgerflow.plans.loads import held, store
from ledgerflow.schemas import RAW_TABLES
from ledgerflow.sources.configured import Source, SourceFiles
from ledgerflow.sources.feed import FEED_LOOKBACK_DAYS
from ledgerflow.warehouse import Warehouse

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class StreamLoad(ABC):
    """Base class for streaming from ``landing`` into the warehouse, checkpointed in ``checkpoint``.

    Loads keep the first row per id and the latest balance per wallet, so files must land in row
    arrival order, each fully written and under a new name. Exports and feeds require the source
    ``registry``. ``clock`` supplies each batch's ``synced_at``, and the ``after_batch`` callback
    can refresh derived tables. A backlog is processed ``max_files`` at a time, oldest first.
    """

    warehouse: Warehouse
    channel: Channel
    landing: str
    checkpoint: str
    registry: DataFrame | None = None
    feed_days: int = FEED_LOOKBACK_DAYS
    clock: Callable[[], datetime] = datetime.now
    after_batch: Callable[[Warehouse], None] | None = None
    max_files: int | None = 1000

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the stream with the trigger interval ``every``, e.g. "5 minutes".

        Without an interval, the stream processes the available files and then stops. A failed
        batch stops the stream and is retried on the next start.
        """
        self.warehouse.table(self.channel.target).create()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._stream.writeStream.foreachBatch(self._load).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint).start()

    def drain(self) -> None:
        """Process all files that have landed since the last run, blocking until they are loaded."""
        self.start().awaitTermination()

    @cached_property
    def _stream(self) -> DataFrame:
        return self._arrivals()

    @abstractmethod
    def _arrivals(self) -> DataFrame:
        """Return a streaming DataFrame over the landing directory."""

    @abstractmethod
    def _checked(self, batch_df: DataFrame) -> DataFrame:
        """Return the channel's validated rows for one micro-batch of :meth:`_arrivals`."""

    def _reader(self) -> DataStreamReader:
        # Raise maxFileAge, as the default would skip files modified more than a week ago.
        reader = self.warehouse.spark.readStream
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.options(maxFileAge="36500d", recursiveFileLookup=True)

    def _check(self, df: DataFrame, registry: DataFrame | None) -> DataFrame:
        raw_tables = {self.channel.raw_table: df, "source_registry": registry}
        return self.channel.check(raw_tables, FeedWindow(days=self.feed_days))

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        with held(self.channel, self._checked(batch_df)) as batch:
            store(self.warehouse, self.channel.target, [batch], self.clock())
            for message in batch.errors():
                log.error(message)
        counts = (batch.accepted_count, batch.rejected_count)
        log.info(
            "%s batch %d: %d rows loaded, %d rejected",
            self.channel.kind,
            batch_id,
            *counts
        )
        if self.after_batch:
            self.after_batch(self.warehouse)


@dataclass(frozen=True)
class RecordStream(StreamLoad):
    """Streams Parquet files that match the schema of the channel's raw table."""

    def _arrivals(self) -> DataFrame:
        reader = self._reader().schema(RAW_TABLES[self.channel.raw_table])
        return self._check(reader.parquet(self.landing), self.registry)

    def _checked(self, batch_df: DataFrame) -> DataFrame:
        return batch_df


@dataclass(frozen=True)
class FileStream(StreamLoad):
    """Streams the CSV or JSON files of the ``sources`` located under the landing directory.

    The stream carries only the paths of new files, which are passed directly to the reader tasks.
    Each path is processed once, so overwritten or unreadable files require a batch sync. So do
    files whose names start with ``_`` or ``.``, which the stream treats as still being written.
    """

    sources: Sequence[Source] = ()

    def _arrivals(self) -> DataFrame:
        reader = self._reader().format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        return reader.load(self.landing).drop("content")

    def _checked(self, batch_df: DataFrame) -> DataFrame:
        files = SourceFiles(self.warehouse.spark, self.sources, batch_df)
        return self._check(
            files[self.channel.raw_table], self.registry or files["source_registry"]
        )
