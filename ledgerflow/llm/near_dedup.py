"""Near-duplicate detection using SuperMinHash, LSH banding, exact Jaccard checks and union-find."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.frames import filter_by_ids, select_id_and_text, drop_duplicate_rows
from ledgerflow.llm.superminhash import (
    NUM_SLOTS,
    compute_shingle_sets,
    compute_signatures,
)
from ledgerflow.llm.tiles import (
    assign_tiles,
    map_tiles,
    get_tile_pairs,
    prune_singleton_buckets,
)
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.tasks import ColumnBatch, map_slices
from ledgerflow.session import materialize, materialize_job

_EDGE_SCHEMA = "id long, other long"
# Documents are weighted by shingle count, in units of this size, so that tiles fit in memory.
_SHINGLES_PER_LOAD_UNIT = 2048
# A pair stays a candidate if its estimated similarity is at most this many standard deviations
# below the threshold.
_SKETCH_TOLERANCE = 5
# A component is moved to a dedicated bucket from buckets that hold at least this fraction of it.
_POOLING_FRACTION = 0.2


@dataclass(frozen=True)
class SimilarityConfig:
    """When texts are near duplicates, and how many slots of a signature make a band.

    With the defaults, a pair exactly at the threshold is missed less than once in 100,000 times.
    Lower thresholds need narrower bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_slots: int = 6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not (
            0 < self.threshold <= 1 and 2 <= self.band_slots <= 8
        ):
            raise ValueError(
                "Shingles need a word, bands 2 to 8 slots, and 0 < threshold <= 1."
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands per signature."""
        return NUM_SLOTS // self.band_slots

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def reached(
        self, numerator: np.ndarray | int, denominator: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether ``numerator / denominator`` meets the threshold, using integer arithmetic."""
        return numerator * self._ratio[1] >= denominator * self._ratio[0]

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Whether two sorted shingle sets are near duplicates."""
        if not (len(left) and len(right)):
            return False
        n_shared = np.count_nonzero(
            left.take(np.searchsorted(left, right), mode="clip") == right
        )
        return self.reached(n_shared, len(left) + len(right) - n_shared)


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    crowd: int = 16,
    block_size: int = 256,
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, n_shingles, component_id, kept)`` per row.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Two documents share an edge
    if the Jaccard similarity of their full shingle sets meets the threshold. ``component_id`` is
    the smallest id in the connected component, and that document is marked ``kept``.

    Documents with identical shingle sets are collapsed into one. In buckets with more than
    ``crowd`` members, each member is first compared with a single hub document, which merges large
    clusters in linear time. All pairs in a bucket that are still in different components are then
    compared, in tiles of about ``block_size`` squared. Only texts in candidate pairs are fetched.

    Null, empty and blank texts have no shingles and match nothing. Duplicate rows get the same
    result. A row with a null id matches nothing, has no component and is kept.
    """
    texts = select_id_and_text(documents)
    schema = "doc_id long, n_shingles long, digest binary, sketch binary"
    signatures = materialize(
        map_slices(texts, partial(_compute_minhash_batch, similarity), schema)
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    by_shingle_set = signatures.filter(is_eligible).groupBy(
        "digest", "n_shingles", "sketch"
    )
    classes = materialize(by_shingle_set.agg(F.min("doc_id").alias("id")))
    components = materialize_job(
        partial(_cluster_duplicates, classes, texts, similarity, crowd, block_size)
    )

    digest_components = classes.select("digest", "id").join(components, "id", "left")
    doc_digests = signatures.select(
        "doc_id", "n_shingles", F.when(is_eligible, F.col("digest")).alias("digest")
    )
    component_id = F.coalesce("component_id", "id", "doc_id")
    return lookup_join(doc_digests, digest_components, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Of each group of near duplicates or repeated rows, one row with the smallest id."""
    duplicate_ids = materialize_job(
        lambda: find_near_duplicates(documents, similarity)
        .filter("NOT kept")
        .select("doc_id")
    )
    return filter_by_ids(drop_duplicate_rows(documents), duplicate_ids, "left_anti")


def _cluster_duplicates(
    classes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    crowd: int,
    block_size: int,
) -> DataFrame:
    """Return ``(id, component_id)`` for each distinct shingle set that has a near duplicate."""
    members = materialize(_find_candidate_buckets(classes, similarity))
    hub_components = connected_components(
        _find_hub_edges(members.filter(F.col("size") > crowd), texts, similarity)
    )
    tiles = _tile_unresolved_members(
        materialize(_find_unresolved_members(members, hub_components, crowd)),
        block_size,
    )
    edges = _find_edges_in_tiles(
        lookup_join(tiles, classes.drop("digest"), ["id"]), texts, similarity
    )
    return connected_components(edges.union(hub_components))


def _compute_minhash_batch(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> ColumnBatch:
    """Return the id, shingle count, shingle set digest and MinHash sketch of each document.

    A sketch keeps the lowest byte of each slot, so unequal slots collide with probability 1/256.
    """
    shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
    sketches = [
        row.tobytes() for row in compute_signatures(shingle_sets).astype(np.uint8)
    ]
    return (
        batch["doc_id"],
        list(map(len, shingle_sets)),
        list(map(xxh3_128_digest, shingle_sets)),
        sketches,
    )


def _find_candidate_buckets(
    classes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(bucket, id, load, size)`` for the members of LSH buckets with more than one member.

    The top byte of a bucket key is its band index. Buckets with identical members are
    deduplicated, keeping the smallest key.
    """
    band = F.col("band")
    band_width = similarity.band_slots
    band_hash = F.xxhash64(
        F.col("sketch").substr(band * band_width + 1, F.lit(band_width))
    )
    band_indices = F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    entries = classes.withColumn("band", band_indices).select(
        (F.shiftleft(band.cast("long"), 56) + F.shiftrightunsigned(band_hash, 8)).alias(
            "bucket"
        ),
        "id",
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_LOAD_UNIT).alias("load"),
    )
    entries = prune_singleton_buckets(entries)
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("membership")
    )
    by_membership = bucket_stats.filter("size > 1").groupBy("size", "membership")
    distinct_buckets = by_membership.agg(F.min("bucket").alias("bucket")).drop(
        "membership"
    )
    return lookup_join(entries, distinct_buckets, ["bucket"])


def _find_hub_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges from each member to its hub, the most frequent minimum id of its buckets."""
    hubs = members.groupBy("bucket").agg(F.min("id").alias("other"))
    hub_candidates = lookup_join(members, hubs, ["bucket"]).filter("id != other")
    pairs = materialize(
        hub_candidates.groupBy("id").agg(F.mode("other", True).alias("other"))
    )
    pair_texts = _fetch_texts(texts, pairs.select(F.explode(F.array("id", "other"))))
    for join_key in ("other", "id"):
        pairs = lookup_join(
            pairs, pair_texts.toDF(join_key, f"{join_key}_text"), [join_key]
        )

    def verify_pairs(batch: pa.RecordBatch) -> ColumnBatch:
        text_columns = batch["id_text"], batch["other_text"]
        shingle_sets = [
            compute_shingle_sets(column, similarity.shingle_words)
            for column in text_columns
        ]
        matches = batch.filter(np.fromiter(map(similarity.links, *shingle_sets), bool))
        return matches["id"], matches["other"]

    return map_slices(pairs, verify_pairs, _EDGE_SCHEMA)


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, crowd: int
) -> DataFrame:
    """Return the bucket members that still need pairwise comparison.

    Members of a bucket's largest component are already connected, so they get ``resident = false``
    and are compared only with the rest of the bucket.

    A large component appears in one bucket of nearly every band, alongside mostly the same other
    documents. To avoid repeating those comparisons, it is moved to a dedicated bucket in band 0,
    where it is compared with each of those documents once.
    """
    component_sizes = components.groupBy("component_id").agg(
        F.count("*").alias("group_size")
    )
    grouped = lookup_join(
        members,
        lookup_join(components, component_sizes, ["component_id"]),
        ["id"],
        "left",
    ).select(
        "bucket",
        "id",
        "load",
        "group_size",
        F.coalesce("component_id", "id").alias("group"),
    )
    group_counts = grouped.groupBy("bucket", "group", "group_size").agg(
        F.count("*").alias("present")
    )
    bucket_stats = group_counts.groupBy("bucket").agg(
        F.max(F.struct("present", "group", "group_size")).alias("largest"),
        F.count("*").alias("n"),
    )
    is_resident = F.col("group") != F.col("largest.group")
    largest_count = F.col("largest.present")
    is_pooled = (largest_count > crowd) & (
        largest_count >= _POOLING_FRACTION * F.col("largest.group_size")
    )
    pool_bucket = F.shiftrightunsigned(F.xxhash64("largest.group"), 8)
    target_buckets = F.array(
        F.when(is_resident | ~is_pooled, F.col("bucket")),
        F.when(is_pooled, pool_bucket),
    )
    assignments = lookup_join(grouped, bucket_stats.filter("n > 1"), ["bucket"]).select(
        F.explode(target_buckets).alias("bucket"),
        "id",
        "group",
        "load",
        is_resident.alias("resident"),
    )
    return assignments.filter("bucket IS NOT NULL").distinct()


def _tile_unresolved_members(
    unresolved_members: DataFrame, block_size: int
) -> DataFrame:
    resident_load = F.sum(F.when(F.col("resident"), F.col("load")).otherwise(0))
    bucket_loads = unresolved_members.groupBy("bucket").agg(
        resident_load.alias("resident_load"),
        (F.sum("load") - resident_load).alias("visitor_load"),
    )
    return assign_tiles(unresolved_members.drop("load"), bucket_loads, block_size)


def _find_edges_in_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prefilter each tile by sketch, then fetch the candidate texts and return the verified edges."""

    def filter_candidates(tile: dict[str, np.ndarray]) -> ColumnBatch:
        candidate_rows = np.unique(
            np.concatenate(_find_candidate_pairs(similarity, tile))
        )
        return [values[candidate_rows] for values in tile.values()]

    def verify_pairs(tile: dict[str, np.ndarray]) -> ColumnBatch:
        shingle_sets = compute_shingle_sets(
            pa.array(tile["text"], pa.large_string()), similarity.shingle_words
        )
        groups, edges = tile["group"].copy(), []
        for left, right in zip(*_find_candidate_pairs(similarity, tile), strict=True):
            if groups[left] != groups[right] and similarity.links(
                shingle_sets[left], shingle_sets[right]
            ):
                groups[groups == groups[right]] = groups[left]
                edges.append((left, right))
        return tile["id"][np.array(edges, np.int64).reshape(-1, 2).T]

    candidates = materialize(map_tiles(tiles, filter_candidates, tiles.schema.toDDL()))
    candidate_texts = _fetch_texts(texts, candidates.select("id"))
    return map_tiles(
        lookup_join(candidates, candidate_texts.toDF("id", "text"), ["id"]),
        verify_pairs,
        _EDGE_SCHEMA,
    )


def _fetch_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    return drop_duplicate_rows(filter_by_ids(texts, ids))


def _find_candidate_pairs(
    similarity: SimilarityConfig, tile: dict[str, np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return the row index pairs that pass the size and sketch filters and share no earlier band."""
    left, right, pair_mask = get_tile_pairs(tile)
    sizes = tile["n_shingles"][left, None], tile["n_shingles"][right]
    pair_mask &= tile["group"][left, None] != tile["group"][right]
    rows, columns = np.nonzero(
        pair_mask & similarity.reached(np.minimum(*sizes), np.maximum(*sizes))
    )
    left, right = left[rows], right[columns]

    sketches = np.frombuffer(b"".join(tile["sketch"]), np.uint8).reshape(-1, NUM_SLOTS)
    band_index = tile["bucket"][0] >> 56
    band_width = similarity.band_slots
    earlier_bands = np.zeros((len(sketches), band_index, 8), np.uint8)
    earlier_bands[:, :, :band_width] = sketches[:, : band_index * band_width].reshape(
        len(sketches), -1, band_width
    )
    band_keys = earlier_bands.view(np.uint64)[:, :, 0]
    is_new_pair = (band_keys[left] != band_keys[right]).all(axis=1)
    left = left[is_new_pair]
    right = right[is_new_pair]

    expected_matches = NUM_SLOTS * similarity.threshold
    min_matches = expected_matches - _SKETCH_TOLERANCE * math.sqrt(
        expected_matches * (1 - similarity.threshold)
    )
    is_candidate = (
        np.count_nonzero(sketches[left] == sketches[right], axis=1) >= min_matches
    )
    return left[is_candidate], right[is_candidate]
