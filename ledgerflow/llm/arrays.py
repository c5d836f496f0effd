"""Helpers for processing strings and hashes as flat NumPy arrays on executors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Flattened word hashes and lengths for a batch. Text ``i`` starts at offset ``bounds[i]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-copy data buffer and the offsets of a string array that has no nulls."""
    binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the segments of ``values`` delimited by ``offsets``."""
    byte_offsets = offsets if values.itemsize == 1 else offsets * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays that were split by a boolean mask, restoring the original order."""
    positions = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask))
    return pa.concat_arrays([true_values, false_values]).take(positions - 1)


def to_pylist(strings: pa.Array) -> list:
    """Convert a string array to a list, several times faster than ``Array.to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    encoded = to_pylist(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and tokenize on ASCII whitespace. Word lengths are in bytes."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    lengths = pc.binary_length(encoded.dictionary).to_numpy()[indices]
    non_empty = lengths > 0
    offsets = sizes_to_offsets(non_empty)[
        sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
    ]
    return TokenizedTexts(
        hash_strings(encoded.dictionary)[indices[non_empty]],
        lengths[non_empty],
        offsets,
    )


def gram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of token hashes. Input shorter than ``ngram_size`` is hashed as one n-gram."""
    ngram_size = min(ngram_size, len(hashes))
    n_ngrams = len(hashes) - ngram_size + 1
    ngrams = hashes[:n_ngrams]
    for offset in range(1, ngram_size):
        ngrams = mix64(ngrams) + hashes[offset : offset + n_ngrams]
    return ngrams


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values, several times faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
