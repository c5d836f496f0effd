"""Test lattice hashing, and check near-duplicate vector detection against an all-pairs comparison."""

from dataclasses import replace

import numpy as np
import pytest

from ledgerflow.llm.e8 import ROOTS, LatticeHash, nearest_lattice_points
from ledgerflow.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.brute_force import smallest_reachable
from tests.support import sort_rows


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.fixture
def embeddings(spark):
    def build(rows):
        df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
        return df.coalesce(2).selectExpr(
            "*", "'mine' id", "'mine' digest1", "'mine' n_links"
        )

    return build


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (2000, 8))
    nearest = nearest_lattice_points(points)
    assert len(ROOTS) == 240 and (np.square(ROOTS).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        (nearest - nearest[:, :1]) % 1 == 0
    ).all()
    assert ((points - nearest) @ ROOTS.T).max() <= 1


@pytest.mark.parametrize(
    ("dimensions", "corpus"),
    [(8, 1), (64, 1), (384, 1), (64, 10**6), (64, 10**8), (64, 10**10)],
)
def test_recall_at_threshold_with_and_without_probing(dimensions, corpus):
    rng = np.random.default_rng(dimensions)
    hasher = LatticeHash.for_corpus(corpus)
    vectors = l2_normalize(rng.normal(size=(1000, dimensions)))

    def compute_recall(hasher, cosine):
        perturbed = make_vectors_at_cosine(vectors, cosine, rng)
        collided = np.zeros(len(vectors), bool)
        for table in range(hasher.tables):
            left = hasher.cells(vectors, table)
            right = hasher.cells(perturbed, table)
            collided |= ((left[:, :1] == right) | (right[:, :1] == left)).any(axis=1)
        return collided.mean()

    assert (
        compute_recall(hasher, 0.95)
        > 0.99
        > compute_recall(replace(hasher, probes=0), 0.95)
    )
    assert compute_recall(hasher, 0.0) < 0.005


@pytest.mark.parametrize("block_size", [512, 10])
def test_near_duplicate_vectors_match_brute_force(embeddings, block_size):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(150, 64)))
    chain = [base_vectors[:1]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.965, rng))
    cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[1:2], 60, axis=0), 0.99, rng
    )
    near_misses = make_vectors_at_cosine(base_vectors[50:80], 0.9499, rng)
    vectors = np.vstack(
        [
            base_vectors,
            *chain,
            cluster,
            near_misses,
            cluster[:3],
            cluster[:1],
            5 * base_vectors[3:9],
        ]
    )
    vectors = rng.permutation(vectors)

    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    component_ids = smallest_reachable(np.argwhere(adjacency).tolist())
    expected = [
        (n, row.sum() - 1, component_ids[n], component_ids[n] == n)
        for n, row in enumerate(adjacency)
    ]
    result_df = find_near_duplicate_vectors(
        embeddings(enumerate(vectors.tolist())), block_size=block_size
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_invalid_vectors_have_no_matches(embeddings):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [(21, [1e300, 1e300]), (22, [1e-300, 1e-300]), (23, [1.0, 1.0, 0.0])]
    expected = [(n, 0, n, True) for n in [*range(len(invalid_vectors)), None, 23]]
    expected += [(n, 2, 20, n == 20) for n in (20, 20, 21, 22)]
    result_df = find_near_duplicate_vectors(embeddings(rows))
    assert sort_rows(result_df.collect()) == sort_rows(expected)
