"""Connected components using per-partition union-find, with graph contraction between passes."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import mix64
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.tasks import ColumnBatch, map_partitions
from ledgerflow.session import materialize, release_stages

# Approximate maximum number of edges that one task holds in memory.
EDGES_PER_TASK = 500_000


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node from 0 to ``n_nodes - 1`` to the smallest node in its connected component.

    Each iteration applies all unions at once, followed by full path compression.
    """
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
        left, right = left[left != right], right[left != right]
    return parent


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return ``(id, component_id)`` for each node connected to another by an ``(id, other)`` edge.

    The component ID is its smallest node ID. Edges are partitioned evenly regardless of degree
    skew. Each task runs union-find on its partition, choosing roots by hash. Every node is then
    merged into its lowest-ranked root, and the contracted graph goes into the next pass. A pass
    removes at least a quarter of the nodes on average, and usually nearly all of them.
    """
    endpoints = [
        F.least("id", "other").alias("id"),
        F.greatest("id", "other").alias("other"),
    ]
    edges_df = materialize(edges_df.filter("id != other").select(*endpoints).distinct())
    n_partitions = math.ceil(edges_df.count() / links_per_task)
    schema = "id long, root long, rank long"
    if n_partitions <= 1:
        roots_df = map_partitions(
            edges_df.repartition(1), partial(_union_find_partition, None), schema
        )
        result_df = materialize(
            roots_df.select("id", F.col("root").alias("component_id"))
        )
        release_stages(edges_df)
        return result_df

    partitioned_df = edges_df.repartitionByRange(n_partitions, "id", "other")
    roots_df = map_partitions(
        partitioned_df, partial(_union_find_partition, seed), schema
    )
    leaders_df = materialize(
        roots_df.groupBy("id").agg(F.min_by("root", "rank").alias("leader"))
    )
    contracted_df = edges_df
    for endpoint in ("id", "other"):
        joined_df = lookup_join(
            contracted_df, leaders_df.toDF(endpoint, "leader"), [endpoint]
        )
        contracted_df = joined_df.drop(endpoint).withColumnRenamed("leader", endpoint)
    leader_components_df = connected_components(contracted_df, links_per_task, seed + 1)
    groups_df = lookup_join(
        leaders_df, leader_components_df.toDF("leader", "group"), ["leader"], "left"
    )
    groups_df = materialize(
        groups_df.select("id", F.coalesce("group", "leader").alias("group"))
    )
    release_stages(edges_df, leaders_df, leader_components_df)
    component_ids_df = groups_df.groupBy("group").agg(F.min("id").alias("component_id"))
    return lookup_join(groups_df, component_ids_df, ["group"]).select(
        "id", "component_id"
    )


def _union_find_partition(
    seed: int | None, slices: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Find each node's root within a partition: the lowest by seeded hash, or by ID if unseeded."""
    batches = list(slices)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["id"].to_numpy(), edges["other"].to_numpy()])
    ranks = (
        endpoints
        if seed is None
        else mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed))
    )
    ranks, first_idx, nodes = np.unique(
        ranks.view(np.int64), return_index=True, return_inverse=True
    )
    roots = union_find(len(ranks), *np.split(nodes, 2))
    yield endpoints[first_idx], endpoints[first_idx][roots], ranks[roots]
