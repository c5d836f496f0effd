"""Write and read a tokenized corpus as bit-packed binary shards, directly on the executors."""

import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.filesystem import FileSystem, resolve_arrow_path, literal_path
from ledgerflow.llm.frames import select_id_and_text, estimate_range_partitions
from ledgerflow.llm.pretokens import TokenizerFile, encode_texts, encoder_for
from ledgerflow.llm.shard_format import ShardReader, ShardWriter, required_bit_width
from ledgerflow.operators.tasks import ColumnBatch, map_partitions

_MANIFEST_SCHEMA = (
    "shard int, file string, first_doc_id long, last_doc_id long, n_tokens long"
)


def write_shards(
    documents: DataFrame, tokenizer_path: str, folder: str, end_id: int
) -> None:
    """Encode every text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Each ``doc_id`` range becomes one :mod:`ledgerflow.llm.shard_format` file in ``folder/shards``,
    using the minimum bit width for the vocabulary. Each task attempt writes to a unique file name,
    and only files that Spark commits to the ``folder/manifest`` table belong to the corpus, so an
    executor failure cannot drop or duplicate documents. The folder must not already contain a
    corpus, and must be on a file system that Arrow can write to.

    A null or empty text is stored as just ``end_id``. Duplicate rows are kept. Rows with a null
    id cannot be ordered and are dropped.
    """
    spark = documents.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        TokenizerFile.read(tokenizer_path)
    )
    vocab_size = encoder_for(tokenizer_broadcast.value).n_ids
    if not 0 <= end_id < vocab_size:
        raise ValueError(
            f"The end id {end_id} is not among the tokenizer's {vocab_size} ids."
        )
    shard_folder = _resolve_shard_folder(spark, folder)
    FileSystem(spark, shard_folder).make_folder(shard_folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"{shard_id:06d}-{uuid.uuid4().hex}.tokens"
        fs, path = resolve_arrow_path(f"{shard_folder}/{file_name}")
        with fs.open_output_stream(path) as stream:
            writer = ShardWriter(stream, required_bit_width(vocab_size))
            for batch in chain([first_batch], batches):
                ids, offsets = encode_texts(batch["text"], tokenizer_broadcast.value)
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                writer.add_block(
                    batch["doc_id"].to_numpy(), np.diff(offsets) + 1, terminated_ids
                )
            doc_ids = writer.finish()
        yield [shard_id], [file_name], doc_ids[:1], doc_ids[-1:], [writer.n_tokens]

    texts_df = select_id_and_text(documents).filter(F.col("doc_id").isNotNull())
    sorted_df = texts_df.repartitionByRange(
        estimate_range_partitions(texts_df), "doc_id"
    ).sortWithinPartitions("doc_id")
    map_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shard's file, ``doc_id`` range, token count and global token offset ``start``."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        literal_path(f"{folder}/manifest")
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    return manifest_df.withColumn("start", cumulative_tokens - F.col("n_tokens"))


def read_shards(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids_crc32, ids)`` for every stored document.

    ``start`` is the document's global token offset, and ``ids_crc32`` is the checksum of its
    unpacked ids as little-endian 32-bit integers. Set ``with_ids=False`` to omit the ``ids``
    column, for example in an audit.
    """
    shard_folder = _resolve_shard_folder(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = resolve_arrow_path(f"{shard_folder}/{shard['file']}")
            with fs.open_input_file(path) as file:
                for doc_ids, offsets, ids in ShardReader(file).blocks():
                    local_offsets = offsets - offsets[0]
                    checksums = [
                        zlib.crc32(ids[start:end])
                        for start, end in pairwise(local_offsets)
                    ]
                    id_columns = (
                        [pa.ListArray.from_arrays(local_offsets, ids.view("<i4"))]
                        if with_ids
                        else []
                    )
                    yield doc_ids, shard["start"] + offsets[:-1], np.diff(
                        offsets
                    ), checksums, *id_columns

    manifest_df = read_manifest(spark, folder)
    partitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_partitions(
        partitioned_df, read_partition, schema + ", ids array<int>" * with_ids
    )


def _resolve_shard_folder(spark: SparkSession, folder: str) -> str:
    return FileSystem(spark, folder).absolute(f"{folder}/shards")
