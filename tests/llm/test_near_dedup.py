"""Test near-duplicate text detection against an all-pairs comparison."""

import random
from collections import Counter
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from ledgerflow.llm.superminhash import NUM_SLOTS, compute_signatures
from ledgerflow.llm.tiles import TILE_KEY, assign_tiles, map_tiles
from tests.llm.brute_force import smallest_reachable
from tests.support import sort_rows


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[n : n + width]) for n in range(max(len(words) - width, 0) + 1)
    } - {()}


def make_overlapping_signatures(size, shared, count):
    elements = np.random.default_rng(size).integers(
        0, 2**64, (count, 2 * size - shared), np.uint64
    )
    return compute_signatures(list(elements[:, :size])), compute_signatures(
        list(elements[:, -size:])
    )


def test_early_stopping_does_not_change_signatures():
    sets = [np.arange(size, dtype=np.uint64) for size in (0, 1, 2, 30, 0, 241, 9000)]
    assert np.array_equal(
        compute_signatures(sets), compute_signatures(sets, stop_early=False)
    )


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    left, right = make_overlapping_signatures(size=45, shared=40, count=2000)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.002)
    assert estimates.var() < 0.6 * 0.8 * 0.2 / NUM_SLOTS


@pytest.mark.parametrize("size", [9, 90, 900])
def test_pairs_at_threshold_share_an_lsh_band(size):
    left, right = make_overlapping_signatures(size, size * 8 // 9, count=3000)
    assert (
        (left == right)[:, :-1]
        .reshape(3000, -1, SimilarityConfig().band_slots)
        .all(2)
        .any(1)
        .all()
    )


@pytest.mark.parametrize(
    ("width", "crowd", "block_size"), [(2, 16, 256), (5, 3, 4), (2, 999, 8)]
)
def test_clusters_match_brute_force(
    documents, sample, odd_rows, width, crowd, block_size
):
    rng = random.Random(width)
    words = [f"w{n}" for n in range(400)]
    texts = [" ".join(words[n : n + 100]) for n in range(0, 300, 9)]
    for n in range(90):
        mutation_rate = n / 400 / width
        prefixes = (f"x{n}" if rng.random() < mutation_rate else "y" for _ in range(80))
        texts.append(" ".join(map(str.__add__, prefixes, words)))
    texts += [
        "Ä b",
        "ä b",
        "ä\tB ",
        "one",
        "ONE",
        "a b c d e",
        "a b c d e f",
        "a b c d",
    ]
    rows = sample + odd_rows + list(enumerate(rng.sample(texts, len(texts)), 1000))

    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    valid_docs = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets.items()
        if shingle_set and doc_id is not None
    ]
    component_ids = smallest_reachable(
        (a, b)
        for (a, x), (b, y) in combinations(valid_docs, 2)
        if 100 * len(x & y) >= 80 * (len(x) + len(y) - len(x & y))
    )
    expected = [
        (n, len(shingle_sets[n]), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, _ in rows
    ]
    result_df = find_near_duplicates(
        documents(rows), SimilarityConfig(width), crowd, block_size
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_keeps_one_row_per_cluster_with_all_columns(documents):
    input_df = documents(
        [(2, "a b"), (1, "A B"), (1, "A B"), (3, ""), (4, None), (None, "a b")]
    )
    expected_df = documents([(1, "A B"), (3, ""), (4, None), (None, "a b")])
    assert sort_rows(drop_near_duplicates(input_df).collect()) == sort_rows(
        expected_df.collect()
    )


def test_connected_components_of_chain_and_star_exceeding_task_limit(spark):
    ids = random.Random(1).sample(range(-999, 999), 300)
    edges = [
        *zip(ids[:149], ids[1:150], strict=True),
        *((ids[150], other) for other in ids[150:]),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "id long, other long"), links_per_task=110
    )
    assert dict(result_df.collect()) == smallest_reachable(edges)


def test_skewed_bucket_splits_into_bounded_tiles_that_each_contain_residents(spark):
    members_df = spark.range(3000).selectExpr("7L bucket", "id", "id < 200 resident")
    bucket_sizes_df = spark.sql(
        "SELECT 7L bucket, 200 resident_load, 2800 visitor_load"
    )
    grouped_tiles = assign_tiles(members_df, bucket_sizes_df, 100).groupBy(*TILE_KEY)
    tile_sizes = grouped_tiles.agg(
        F.count("*").alias("n"), F.count_if("resident").alias("residents")
    ).collect()
    assert len(tile_sizes) == 3 + 2 * 28
    assert all(0 < tile.residents <= tile.n < 260 for tile in tile_sizes)


def test_skewed_bucket_tiles_are_balanced_across_partitions(spark):
    members_df = spark.range(3000).selectExpr("7L bucket", "id", "id < 400 resident")
    bucket_sizes_df = spark.sql(
        "SELECT 7L bucket, 400 resident_load, 2600 visitor_load"
    )

    def get_tile_partition(tile):
        return tile["tile_no"][:1], [TaskContext.get().partitionId()]

    assignments = map_tiles(
        assign_tiles(members_df, bucket_sizes_df, 100),
        get_tile_partition,
        "tile_no long, task long",
    ).collect()
    assert sorted(row.tile_no for row in assignments) == list(range(10 + 4 * 26))
    assert set(Counter(row.task for row in assignments).values()) == {14, 15}
