"""Exact token counts using a two-tier lookup of pre-token lengths, without shuffling pre-tokens."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ledgerflow.llm.arrays import to_pylist, sizes_to_offsets, hash_strings
from ledgerflow.llm.frames import select_id_and_text
from ledgerflow.llm.hash_table import HashTable
from ledgerflow.llm.pretokens import (
    TokenizerFile,
    encode_pretokens_cached,
    pretokenize,
    encoder_for,
)
from ledgerflow.operators.tasks import ColumnBatch, map_partitions, map_slices

# Number of tasks that sample frequent pre-tokens, and the approximate cap on each task's counter.
_NUM_SAMPLING_TASKS = 8
_MAX_COUNTED_PRETOKENS = 1_000_000
_MAX_TABLE_ENTRY_LENGTH = 64


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    table_size: int = 2**18,
    sample_size: int = 20_000,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` per row, matching the tokenizer library's counts.

    The first tier is a broadcast hash table with the token counts of up to ``table_size`` frequent
    pre-tokens, at nine bytes per slot. Misses are encoded by the library and cached on each
    worker. The table is built from a random sample of about ``sample_size`` documents. It is only
    an optimization: every text is counted in full, and the results do not depend on its contents.

    No special tokens are added. A null or empty text has 0 bytes and 0 tokens. Duplicate rows and
    rows with a null id are counted like any other.
    """
    texts_df = select_id_and_text(documents)
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(TokenizerFile.read(tokenizer_path))
    table_broadcast = sc.broadcast(
        _build_token_count_table(texts_df, tokenizer_broadcast, table_size, sample_size)
    )

    def count_batch(batch: pa.RecordBatch) -> ColumnBatch:
        pretokens = pretokenize(
            batch["text"], tokenizer_broadcast.value.is_sentencepiece
        )
        lengths = table_broadcast.value.get(hash_strings(pretokens.distinct)).astype(
            np.int64
        )
        misses = np.flatnonzero(lengths == 0)
        encoded = encode_pretokens_cached(
            pretokens.distinct.take(misses), tokenizer_broadcast.value
        )
        lengths[misses] = pc.binary_length(encoded).to_numpy() // 4
        n_tokens = np.diff(sizes_to_offsets(lengths[pretokens.codes])[pretokens.bounds])
        return batch["doc_id"], pc.binary_length(batch["text"]), n_tokens

    return map_slices(texts_df, count_batch, "doc_id long, n_bytes long, n_tokens long")


def _build_token_count_table(
    texts_df: DataFrame,
    tokenizer_broadcast: Broadcast,
    table_size: int,
    sample_size: int,
) -> HashTable:
    def find_frequent_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnBatch]:
        counts = Counter()
        for batch in batches:
            distinct, codes, _ = pretokenize(
                batch["text"], tokenizer_broadcast.value.is_sentencepiece
            )
            counts.update(
                dict(zip(to_pylist(distinct), np.bincount(codes).tolist(), strict=True))
            )
            if len(counts) > _MAX_COUNTED_PRETOKENS:
                counts = Counter(dict(counts.most_common(_MAX_COUNTED_PRETOKENS // 2)))
        most_common = counts.most_common(table_size)
        words = [
            word
            for word, n in most_common
            if n > 1 and len(word.encode()) <= _MAX_TABLE_ENTRY_LENGTH
        ]
        keys = hash_strings(pa.array(words, pa.string())).view(np.int64)
        lengths = list(map(len, encoder_for(tokenizer_broadcast.value).encode(words)))
        yield keys, lengths, [counts[word] for word in words]

    fraction = min(1.0, sample_size / max(texts_df.count(), 1))
    sample_df = (
        texts_df.select("text")
        .sample(fraction, seed=0)
        .repartition(_NUM_SAMPLING_TASKS)
    )
    partial_counts_df = map_partitions(
        sample_df, find_frequent_pretokens, "key long, length short, n int"
    ).filter("length > 0")
    totals = (
        partial_counts_df.toArrow()
        .group_by("key")
        .aggregate([("n", "sum"), ("length", "max")])
    )
    top_pretokens = totals.sort_by([("n_sum", "descending")]).slice(0, table_size)
    keys = top_pretokens["key"].to_numpy()
    lengths = top_pretokens["length_max"].to_numpy()
    return HashTable(keys.view(np.uint64), lengths.astype(np.uint8))
