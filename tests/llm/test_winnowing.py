"""Test winnowing against a pure-Python rolling hash and a brute-force scan of every window."""

import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerflow.llm.winnowing import (
    CHARACTER_PATTERN,
    Winnowing,
    format_fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    find_matching_positions,
)
from tests.support import sort_rows, values

SPARK_SEED = 42


def rotate_left(value, bits):
    return (value << bits | value >> 64 - bits) % 2**64


def reference_winnow(tokens, gram_size, window_size):
    token_hashes = [xxh64_intdigest(token, SPARK_SEED) for token in tokens]
    if not token_hashes:
        return []
    token_hashes += [0] * (gram_size - len(token_hashes))
    hashes, rolling_hash = [], 0
    for position, incoming in enumerate(token_hashes):
        outgoing = token_hashes[position - gram_size] if position >= gram_size else 0
        rolling_hash = (
            rotate_left(rolling_hash, 1) ^ incoming ^ rotate_left(outgoing, gram_size)
        )
        hashes.append(rolling_hash % 2**63 >> 12)
    indexed_hashes = list(enumerate(hashes[gram_size - 1 :]))
    windows = (
        indexed_hashes[start : start + window_size]
        for start in range(max(len(indexed_hashes) - window_size, 0) + 1)
    )
    return sorted(
        {min(window, key=lambda entry: (entry[1], -entry[0])) for window in windows}
    )


@pytest.mark.parametrize(
    ("gram", "window", "tokens"),
    [(4, 6, r"\S+"), (1, 1, r"\S+"), (7, 16, CHARACTER_PATTERN)],
)
def test_selects_rightmost_minimum_hash_per_window(
    documents, sample, odd_rows, gram, window, tokens
):
    rows = sample[:20] + odd_rows + [(-2, "tie " * 40), (-3, "a b " * 30)]
    actual = fingerprint_documents(
        documents(rows), Winnowing(gram, window, tokens)
    ).collect()
    tokenized_rows = [(n, re.findall(tokens, text or "", re.ASCII)) for n, text in rows]
    expected = [
        (n, reference_winnow(doc_tokens, gram, window))
        for n, doc_tokens in tokenized_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_locates_long_shared_passages_and_ignores_short_ones(spark):
    rng, winnowing = random.Random(1), Winnowing()

    def make_words(count):
        return [f"w{rng.getrandbits(40)}" for _ in range(count)]

    cases = []
    for length in [winnowing.guarantee, winnowing.gram - 1] * 100:
        passage, starts = make_words(length), (rng.randrange(20), rng.randrange(20))
        cases.append(
            (
                length,
                *starts,
                *(" ".join(make_words(n) + passage + make_words(9)) for n in starts),
            )
        )
    pairs_df = spark.createDataFrame(
        cases, ["length", "start", "other_start", "a", "b"]
    )
    matches_col = find_matching_positions(
        winnowing.fingerprint(F.col("a")), winnowing.fingerprint(F.col("b"))
    )
    for length, left_start, right_start, _, _, matches in pairs_df.select(
        "*", matches_col
    ).collect():
        assert bool(matches) == (length == winnowing.guarantee)
        assert all(
            0 <= left - left_start == right - right_start < length
            for left, right in matches
        )


def test_jaccard_similarity_and_fingerprint_formatting(spark):
    cjk_text = "".join(map(chr, range(0x4E00, 0x4F00)))
    pairs = [("a b c", " a\nb  c"), ("a b c", "a b d"), (None, " "), ("", "a")]
    pairs.append((cjk_text, cjk_text[99:]))
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    left, right = (Winnowing().fingerprint(F.col(name)) for name in "ab")
    scores, formatted = zip(
        *values(
            pairs_df.select(jaccard_similarity(left, right), format_fingerprint(left))
        ),
        strict=True,
    )
    assert scores == (1, 0, 1, 0, pytest.approx(0.6, abs=0.1))
    assert (
        formatted[0] == f"0:{reference_winnow('abc', 4, 6)[0][1]:X}"
        and formatted[2] == ""
    )
