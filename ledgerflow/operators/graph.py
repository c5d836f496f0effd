"""Connected components and reachability in a number of iterations logarithmic in graph depth."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import lookup_join
from ledgerflow.session import run_in_parallel, materialize, release_stages


def with_component_id(df: DataFrame, member: str, link: str) -> DataFrame:
    """Add a ``group`` column identifying members transitively connected by shared ``link`` values.

    Null links are ignored. The group id is an arbitrary member of the group. Members that share a
    link get an edge only to the smallest of them, which avoids generating all pairs.
    ``df`` is scanned several times, so it should be cheap to read.
    """
    links_df = df.select(member, link).dropna()
    min_members_df = links_df.groupBy(link).agg(F.min(member).alias("other"))
    edges_df = lookup_join(links_df, min_members_df, [link]).select(
        F.col(member).alias("node"), "other"
    )
    groups_df = connected_components(edges_df).toDF(member, "group")
    return lookup_join(df, groups_df, [member], "left").withColumn(
        "group", F.coalesce("group", member)
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` for each node with an undirected ``(node, other)`` edge to another.

    Nodes in the same component get the same leader. Each iteration ranks the nodes by a newly
    seeded hash and contracts each node into the first-ranked of itself and its neighbours. This
    removes a constant fraction of the remaining nodes and never adds an edge (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). The first iteration ranks by node id
    instead, which collapses any star centred on its smallest node in a single step.
    """
    leader_dfs = []
    edges_df = materialize(_normalize_edges(edges_df))
    while not edges_df.isEmpty():
        leader_dfs.append(materialize(_elect_leaders(edges_df, seed=len(leader_dfs))))
        contracted_df = edges_df
        for endpoint in ("node", "other"):
            joined_df = lookup_join(
                contracted_df, leader_dfs[-1].toDF(endpoint, "leader"), [endpoint]
            )
            contracted_df = joined_df.drop(endpoint).withColumnRenamed(
                "leader", endpoint
            )
        previous_edges_df = edges_df
        edges_df = materialize(_normalize_edges(contracted_df))
        release_stages(previous_edges_df)
    if len(leader_dfs) < 2:
        return leader_dfs[0] if leader_dfs else edges_df.toDF("node", "leader")

    components_df = leader_dfs[-1]
    for leader_df in reversed(leader_dfs[:-1]):
        resolved_df = lookup_join(
            leader_df, components_df.toDF("leader", "final"), ["leader"], "left"
        )
        components_df = resolved_df.select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
    components_df = materialize(components_df)
    release_stages(edges_df, *leader_dfs)
    return components_df


def find_reachable_nodes(start_nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes_df`` via ``(node, next)`` edges, once.

    Each node has at most one outgoing edge, and cycles are allowed. Uses pointer jumping: the jump
    length doubles in each iteration, and paths that have ended are dropped from the jump table.
    """
    visited_df, jumps_df = start_nodes_df, edges_df
    while True:
        targets_df = jumps_df.join(visited_df, "node", "left_semi").select(
            F.col("next").alias("node")
        )
        doubled_df = lookup_join(jumps_df, jumps_df.toDF("next", "beyond"), ["next"])
        result_dfs = [
            targets_df.subtract(visited_df),
            doubled_df.select("node", F.col("beyond").alias("next")),
        ]
        jobs = [partial(materialize, df) for df in result_dfs]
        new_nodes_df, next_jumps_df = run_in_parallel(start_nodes_df.sparkSession, jobs)
        if jumps_df is not edges_df:
            release_stages(jumps_df)
        jumps_df = next_jumps_df
        if new_nodes_df.isEmpty():
            release_stages(new_nodes_df, jumps_df)
            return visited_df
        visited_df = visited_df.union(new_nodes_df)


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    no_self_loops_df = edges_df.filter(F.col("node") != F.col("other"))
    endpoints = [
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    ]
    return no_self_loops_df.select(*endpoints).distinct()


def _elect_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    def rank_endpoint(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("leader"))

    min_endpoint = F.least(rank_endpoint("node"), rank_endpoint("other")).alias("offer")
    candidates_df = edges_df.select(
        F.explode(F.array("node", "other")).alias("node"), min_endpoint
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))
