"""Vectorized shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from ledgerflow.llm.arrays import (
    GOLDEN_GAMMA,
    gram_hashes,
    mix64,
    sorted_unique,
    split_words,
)

# Signature length. It is prime so that any stride visits every slot.
NUM_SLOTS = 241
_RANK_SHIFT = np.uint64(56)
_EMPTY_SLOT = np.uint64(2**64 - 1)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``width`` words.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    hashes, _, offsets = split_words(texts)
    return [
        sorted_unique(gram_hashes(hashes[start:end], width))
        for start, end in pairwise(offsets.tolist())
    ]


def compute_signatures(
    shingle_sets: list[np.ndarray], stop_early: bool = True
) -> np.ndarray:
    """Compute a signature of ``NUM_SLOTS`` values for each set.

    The probability that two signatures match in a slot is the Jaccard index of their sets.

    Each element visits the slots in its own random permutation. Its candidate value for the slot
    at rank j is j plus a random fraction, and each slot keeps the minimum. An element uses each
    rank only once, so the minima are spread more evenly across elements than in MinHash, which
    lowers the variance. The permutation is defined by a random start and stride. This needs no
    memory and makes any pair of ranks as random as a full shuffle would, which is all that the
    variance depends on.

    Ranks are processed in ascending order. With ``stop_early``, a set is skipped once all its
    slots are filled, since higher ranks cannot lower them; a large set thus costs one step per
    element.
    """
    signatures = np.full((len(shingle_sets), NUM_SLOTS), _EMPTY_SLOT)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    seeds = mix64(np.concatenate(shingle_sets))
    slots = (seeds % np.uint64(NUM_SLOTS)).astype(np.int32)
    strides = 1 + ((seeds >> np.uint64(32)) % np.uint64(NUM_SLOTS - 1)).astype(np.int32)
    row_starts = np.repeat(np.arange(len(shingle_sets)) * NUM_SLOTS, sizes)
    active_rows = np.flatnonzero(sizes)
    for rank in range(NUM_SLOTS):
        if not len(active_rows):
            break
        seeds += np.uint64(GOLDEN_GAMMA)
        candidates = mix64(seeds) >> np.uint64(8) | np.uint64(rank) << _RANK_SHIFT
        np.minimum.at(signatures.ravel(), row_starts + slots, candidates)
        slots += strides
        slots[slots >= NUM_SLOTS] -= NUM_SLOTS
        has_empty_slot = (signatures[active_rows] == _EMPTY_SLOT).any(axis=1)
        if stop_early and not has_empty_slot.all():
            active_indices = np.flatnonzero(
                np.repeat(has_empty_slot, sizes[active_rows])
            )
            seeds = seeds[active_indices]
            slots = slots[active_indices]
            strides = strides[active_indices]
            row_starts = row_starts[active_indices]
            active_rows = active_rows[has_empty_slot]
    return signatures
