"""Test token counts and token shards against the reference tokenizer libraries."""

import json
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import queries
from ledgerflow.llm.corpus import (
    BYTE_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
    get_tokenizer_path,
)
from ledgerflow.llm.hash_table import HashTable
from ledgerflow.llm.pretokens import TokenizerFile, encode_texts
from ledgerflow.llm.shard_format import (
    ShardReader,
    ShardWriter,
    required_bit_width,
    pack_ids,
    unpack_ids,
)
from ledgerflow.llm.token_counts import count_tokens
from ledgerflow.llm.token_shards import read_manifest, read_shards, write_shards
from ledgerflow.llm.worker_cache import WorkerCache
from tests.support import sort_rows


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL_FILE, BYTE_TOKENIZER_FILE, "word_bpe_49k.json"]
)
def test_per_pretoken_encoding_matches_full_text_encoding(library_encoder, name):
    fragments = [*"     \n\r\t.,'s1aZé\u0301\u00a0\u0085\u2003▁\u3000\x1c中😀"]
    fragments += ["the", " word", " voilà", " да", "<|endoftext|>"]
    rng = random.Random(1)
    encode = library_encoder(name)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(20_000)
    ]
    prose_fragments = [" the", " word", " é", "s", "\nAnd", *" \n\n.,!-&(/:;?'\""]
    texts += ["".join(rng.choices(prose_fragments, k=9)) for _ in range(20_000)]
    ids, offsets = encode_texts(
        pa.array(texts), TokenizerFile.read(get_tokenizer_path(name))
    )
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


def test_rejects_context_dependent_tokenizer(tmp_path):
    config = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER_FILE)).read_bytes())
    config["normalizer"] = {"type": "Prepend", "prepend": "x"}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="on its own"):
        TokenizerFile.read(f"{tmp_path}/other.json")


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_hash_table_returns_stored_values_and_zero_for_missing_keys(size):
    keys = np.arange(2 * size + 1, dtype=np.uint64) ** 3
    values = np.arange(1, size + 1)
    assert HashTable(keys[:size], values).get(keys).tolist() == [
        *values,
        *[0] * (size + 1),
    ]


@pytest.mark.parametrize("capacity", [1, 20, 10_000])
def test_worker_cache_is_correct_and_avoids_recomputation_within_capacity(capacity):
    rng, cache_misses = random.Random(1), []

    def double_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [word.encode() * 2 for word in words.to_pylist()], pa.large_binary()
        )

    cache = WorkerCache(double_words, capacity)
    for _ in range(200):
        words = ["x" * length for length in rng.sample(range(1, 30), 4)]
        assert cache(pa.array(words)).to_pylist() == [
            word.encode() * 2 for word in words
        ]
    assert (len(cache_misses) == 29) == (capacity == 10_000)


@pytest.mark.parametrize(
    ("name", "table_size"),
    [
        (SENTENCEPIECE_MODEL_FILE, 2**18),
        (SENTENCEPIECE_MODEL_FILE, 0),
        (BYTE_TOKENIZER_FILE, 50),
    ],
)
def test_token_counts_match_reference_tokenizer(
    documents, sample, odd_rows, library_encoder, name, table_size
):
    rows = sample + odd_rows
    encode = library_encoder(name)
    result_df = count_tokens(documents(rows), get_tokenizer_path(name), table_size)
    expected = [
        (n, len((text or "").encode()), len(encode(text or ""))) for n, text in rows
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_token_counting_avoids_shuffle_and_flags_documents_over_limit(
    spark, documents, tmp_path, capsys
):
    rows = [(n, " ".join(["the"] * n)) for n in (4096, 4097)]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    counts_df = queries.token_counts(spark, str(tmp_path))
    assert sorted((row.n_tokens, row.over_limit) for row in counts_df.collect()) == [
        (4096, False),
        (4097, True),
    ]
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_compact_and_round_trips(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 42), 2**bits - 1)
    packed = pack_ids(ids, bits)
    assert required_bit_width(2**bits) == bits and len(packed) == 6 * bits
    assert int.from_bytes(packed, "little") == sum(
        int(x) << n * bits for n, x in enumerate(ids)
    )
    assert unpack_ids(packed, bits)[:43].tolist() == ids.tolist()


def test_shard_reader_supports_random_access():
    ids = np.arange(30) * 1000
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, 15)
    writer.add_block(np.array([3, 5]), np.array([1, 10]), ids[:11])
    writer.add_block(np.array([9]), np.array([19]), ids[11:])
    writer.finish()
    content = stream.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    for start in range(32):
        for end in range(start, 33):
            assert reader.tokens(start, end).tolist() == ids[start:end].tolist()
    assert reader.document(5).tolist() == ids[1:11].tolist()
    with pytest.raises(KeyError):
        reader.document(4)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize(
    ("name", "bits"), [(BYTE_TOKENIZER_FILE, 16), (SENTENCEPIECE_MODEL_FILE, 15)]
)
def test_shards_round_trip_reference_token_ids_in_order(
    spark, documents, sample, odd_rows, library_encoder, tmp_path, name, bits
):
    rows = sample[::-1] + odd_rows
    encode = library_encoder(name)
    output_dir = f"{tmp_path}/odd [1] 5%"
    write_shards(documents(rows), get_tokenizer_path(name), output_dir, end_id=2)
    # Simulate a partial file left behind by a task that failed mid-write.
    Path(output_dir, "shards", "000000-lost.tokens").write_bytes(b"half")

    expected, offset = [], 0
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        ids = [*encode(text or ""), 2]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        offset += len(ids)
    assert sorted(map(tuple, read_shards(spark, output_dir).collect())) == expected
    shards = read_manifest(spark, output_dir).collect()
    with pa.memory_map(f"{output_dir}/shards/{shards[0].file}") as file:
        assert len(shards) > 1 and ShardReader(file).bits == bits
    with pytest.raises(Exception, match="already exists"):
        write_shards(documents(rows), get_tokenizer_path(name), output_dir, end_id=2)
