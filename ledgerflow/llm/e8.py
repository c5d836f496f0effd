"""Locality-sensitive hashing (LSH) of unit vectors to cells of the E8 lattice."""

from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np

from ledgerflow.llm.arrays import mix64

# Offsets to the 240 nearest lattice points: two entries of ±1, or eight of ±1/2 with an even sum.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if root.count(0) == 6]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)
_CELL_BITS = 56


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional row (Conway and Sloane, 1982)."""
    integer = _nearest_d8_points(points)
    half_integer = _nearest_d8_points(points - 0.5) + 0.5
    distances = [
        np.square(points - candidate).sum(axis=1, keepdims=True)
        for candidate in (integer, half_integer)
    ]
    return np.where(distances[0] <= distances[1], integer, half_integer)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with ``tables`` hash tables, each a random projection to ``blocks`` lattices.

    In addition to its own cell, a vector probes the ``probes`` nearest neighbouring cells.
    Projections are scaled so that vectors with cosine similarity ``threshold`` lie ``spread`` apart
    per coordinate. The defaults give about 99.9% recall on such pairs, and almost never miss more
    similar ones.
    """

    threshold: float = 0.95
    tables: int = 16
    blocks: int = 3
    probes: int = 4
    spread: float = 0.14
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.tables <= 128):
            raise ValueError("The threshold must be in (0, 1], with 1 to 128 tables.")

    @classmethod
    def for_corpus(cls, n_vectors: int, threshold: float = 0.95) -> "LatticeHash":
        """Choose parameters that keep the default recall with few false positives per vector.

        Each extra block makes random collisions 100 times rarer and requires twice as many tables.
        """
        extra_blocks = sum(n_vectors > size for size in (10**5, 10**7, 10**9))
        return cls(
            threshold,
            tables=cls.tables << extra_blocks,
            blocks=cls.blocks + extra_blocks,
        )

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each unit vector's own cell key, followed by the keys of the cells it probes.

        Keys increase with the table index. Vectors and projections are quantized so that all sums
        are exact, which makes the keys deterministic across batches and machines.
        """
        projection, shift, weights, key_offsets = _build_lsh_table(
            self, unit_vectors.shape[1], table
        )
        points = (_quantize(unit_vectors, 20) @ projection + shift).reshape(-1, 8)
        centres = nearest_lattice_points(points)
        base_keys = _linear_hash(
            centres.reshape(len(unit_vectors), -1), weights.ravel()
        )[:, None]
        probe_scores = ((points - centres) @ ROOTS.T).reshape(len(unit_vectors), -1)
        keys = [base_keys]
        row_idx = np.arange(len(unit_vectors))
        for _ in range(self.probes):
            best_probe = probe_scores.argmax(axis=1)
            probe_scores[row_idx, best_probe] = -np.inf
            keys.append(base_keys + key_offsets[best_probe, None])
        hashed = mix64(np.hstack(keys)) >> np.uint64(64 - _CELL_BITS)
        return hashed.view(np.int64) | table << _CELL_BITS

    @staticmethod
    def table_of(cell_key: int) -> int:
        """Extract the hash table index from a cell key."""
        return int(cell_key) >> _CELL_BITS


@lru_cache(maxsize=512)
def _build_lsh_table(
    hashing: LatticeHash, dimensions: int, table: int
) -> tuple[np.ndarray, ...]:
    """Return a table's projection, shift, linear hash weights and neighbour key offsets."""
    rng = np.random.default_rng([hashing.seed, dimensions, table])
    scale = hashing.spread / max(np.sqrt(2 - 2 * hashing.threshold), 0.01)
    projection = _quantize(rng.normal(0, scale, (dimensions, 8 * hashing.blocks)), 10)
    shift = _quantize(rng.uniform(0, 2, 8 * hashing.blocks), 10)
    weights = rng.integers(0, 2**64, (hashing.blocks, 8), np.uint64)
    return projection, shift, weights, _linear_hash(ROOTS, weights.T).T.ravel()


def _linear_hash(lattice_points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (2 * lattice_points).astype(np.int64).view(np.uint64) @ weights


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    return np.rint(values * 2**bits) / 2**bits


def _nearest_d8_points(points: np.ndarray) -> np.ndarray:
    """Round to integer points with an even sum, re-rounding the largest-error entry if it is odd."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    max_error_idx = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_idx] += np.copysign(
        1, errors[np.arange(len(odd_rows)), max_error_idx]
    )
    return rounded
