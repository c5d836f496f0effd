"""Near-duplicate embedding detection with lattice LSH candidates verified by cosine similarity."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components, union_find
from ledgerflow.llm.e8 import LatticeHash
from ledgerflow.llm.tiles import (
    assign_tiles,
    map_tiles,
    get_tile_pairs,
    prune_singleton_buckets,
)
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.tasks import ColumnBatch, map_partitions
from ledgerflow.session import materialize, materialize_job


def find_near_duplicate_vectors(
    embeddings_df: DataFrame, threshold: float = 0.95, block_size: int = 512
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Two vectors share an edge if one probes the other's bucket in any hash table and their cosine
    similarity, in double precision, is at least ``threshold``. ``n_links`` is the node degree,
    ``component_id`` is the smallest ID in the connected component, and ``kept`` flags that ID.

    Exact duplicates are collapsed before hashing. Only keys and IDs are shuffled to find buckets
    with collisions, which are then compared by matrix multiplication in tiles of about
    ``block_size`` by ``block_size``. A pair is counted only in the first bucket where it collides,
    so a tile can return edge counts and a spanning forest instead of all pairs.

    Vectors that are null, empty, all zero, or contain a null or non-finite value have no edges, and
    vectors of different dimensions never match. Duplicate rows count once and get the same result.
    A row with a null ID has no edges and no component, and is kept.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    digests = {
        f"digest{n}": F.when(is_valid, F.xxhash64(F.lit(n), vector)) for n in (1, 2)
    }
    hashed_df = embeddings_df.select(F.col("vec_id").cast("long"), vector).withColumns(
        digests
    )

    classes = materialize(
        hashed_df.dropna(subset=list(digests))
        .groupBy(*digests, vector)
        .agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"))
    )
    hashing = LatticeHash.for_corpus(classes.count(), threshold)
    edges_df = materialize_job(
        partial(_find_similarity_edges, classes, hashing, block_size)
    )
    degrees_df = edges_df.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components_df = connected_components(edges_df.select("id", "other"))
    results_df = classes.drop("embedding").join(
        degrees_df.join(components_df, "id", "left"), "id", "left"
    )

    component_id = F.coalesce("component_id", "id", "vec_id")
    return lookup_join(
        hashed_df.drop("embedding"), results_df, list(digests), "left"
    ).select(
        "vec_id",
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _find_similarity_edges(
    classes: DataFrame, hashing: LatticeHash, block_size: int
) -> DataFrame:
    """Return ``(id, other, n_links)``: a node, its root and its degree within each tile."""
    vectors_df = classes.select("id", "embedding", "copies")
    schema = "bucket long, id long, resident boolean"
    entries_df = prune_singleton_buckets(
        map_partitions(vectors_df, partial(_assign_lsh_buckets, hashing), schema)
    )
    bucket_sizes_df = entries_df.groupBy("bucket").agg(
        F.count_if("resident").alias("resident_load"),
        F.count_if(~F.col("resident")).alias("visitor_load"),
    )
    candidate_buckets_df = materialize(
        bucket_sizes_df.filter("resident_load > 0 AND resident_load + visitor_load > 1")
    )
    tiles_df = lookup_join(
        assign_tiles(entries_df, candidate_buckets_df, block_size), vectors_df, ["id"]
    )
    find_edges = partial(_find_tile_edges, hashing)
    return map_tiles(tiles_df, find_edges, "id long, other long, n_links long")


def _assign_lsh_buckets(
    hashing: LatticeHash, slices: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in slices:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            same_dim_batch = batch.filter(dims == dim)
            unit_vectors = _l2_normalize(
                same_dim_batch["embedding"].flatten().to_numpy().reshape(-1, dim)
            )
            ids = np.repeat(same_dim_batch["id"].to_numpy(), 1 + hashing.probes)
            is_home_bucket = np.arange(len(ids)) % (1 + hashing.probes) == 0
            for table in range(hashing.tables):
                yield hashing.cells(unit_vectors, table).ravel(), ids, is_home_bucket


def _find_tile_edges(hashing: LatticeHash, tile: dict[str, np.ndarray]) -> ColumnBatch:
    unit_vectors = _l2_normalize(np.stack(tile["embedding"]))
    left, right, pair_mask = get_tile_pairs(tile)
    rows, cols = np.nonzero(
        pair_mask & (unit_vectors[left] @ unit_vectors[right].T >= hashing.threshold)
    )
    left = left[rows]
    right = right[cols]
    current_bucket = tile["bucket"][0]

    for table in range(hashing.table_of(current_bucket) + 1):
        if not len(left):
            return [], [], []
        buckets = hashing.cells(unit_vectors, table)
        collided_earlier = np.zeros(len(left), bool)
        for home_idx, probe_idx in ((left, right), (right, left)):
            home_buckets = buckets[home_idx, :1]
            collided_earlier |= (home_buckets[:, 0] < current_bucket) & (
                buckets[probe_idx] == home_buckets
            ).any(axis=1)
        left = left[~collided_earlier]
        right = right[~collided_earlier]

    degrees = np.zeros(len(unit_vectors), np.int64)
    np.add.at(degrees, left, tile["copies"][right])
    np.add.at(degrees, right, tile["copies"][left])
    connected = np.flatnonzero(degrees)
    roots = union_find(len(unit_vectors), left, right)
    return tile["id"][connected], tile["id"][roots[connected]], degrees[connected]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, pre-scaling by a power of two to avoid overflow and underflow."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))
