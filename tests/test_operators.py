"""Test the generic DataFrame operators against brute-force results."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.graph import connected_components, find_reachable_nodes
from ledgerflow.operators.merge import select_new_rows, deduplicate_by_key, upsert
from ledgerflow.operators.ranking import rank_top_n
from ledgerflow.operators.running import with_preceding_aggregates, assign_range_blocks
from ledgerflow.schemas import LONG, TEXT, make_struct
from tests.support import column_values, table, values

ROW_SCHEMA = make_struct(key=TEXT, arrival=LONG, name=TEXT, size=LONG)


@pytest.fixture
def rows(frame):
    return lambda *tuples: frame(ROW_SCHEMA, table("key arrival name size", *tuples))


def test_deduplicate_by_key_preserves_nulls_in_selected_rows(rows):
    batch_df = rows(("a", 2, "second", 2), ("a", 3, "third", None), ("a", 1, None, 1))
    assert values(deduplicate_by_key(batch_df, "key", ["arrival"])) == [("a", None, 1)]
    assert values(deduplicate_by_key(batch_df, "key", ["arrival"], ["size"])) == [
        ("a", None, None)
    ]


def test_select_new_rows_drops_existing_keys_and_duplicates(rows):
    existing_df = rows(("a", 0, "", 0), ("z", 0, "", 0))
    batch_df = rows(("a", 1, "known", 1), ("b", 3, "repeat", 3), ("b", 2, "new", 2))
    assert values(select_new_rows(batch_df, existing_df, "key", ["arrival"])) == [
        ("b", "new", 2)
    ]


def test_upsert_updates_only_specified_columns(rows):
    existing_df = rows(
        ("a", 0, None, 1), ("b", 0, "b", None), ("c", 0, "c", 3), ("d", 0, "d", 4)
    )
    updates_df = rows(
        ("a", 1, "x", 9), ("b", 1, "x", None), ("c", 1, "x", None), ("e", 1, None, 5)
    )
    assert sorted(
        values(upsert(existing_df, updates_df, "key", ["size"]), "key name size action")
    ) == [
        ("a", None, 9, "updated"),
        ("b", "b", None, "unchanged"),
        ("c", "c", None, "updated"),
        ("d", "d", 4, "unchanged"),
        ("e", None, 5, "inserted"),
    ]


def test_rank_top_n(rows):
    batch_df = rows(("a", 2, "", 5), ("b", 1, "", 5), ("c", 3, "", 1), ("d", 0, "", 9))
    ranked_df = rank_top_n(batch_df, ["size", "arrival"], 3)
    assert values(ranked_df, "place key") == [(1, "c"), (2, "b"), (3, "a")]


@pytest.mark.usefixtures("small_partitions")
def test_running_aggregates_span_hot_key_blocks(rows):
    rng = random.Random(4)
    keys = rng.choices(["hot", "a", "z"], weights=[8, 1, 1], k=400)
    data = [
        (key, n, "", rng.choice([None, *range(-n, n + 1, 9)]))
        for n, key in enumerate(keys)
    ]
    blocks_df = assign_range_blocks(rows(*data), ["key"], ["arrival"])
    assert blocks_df.filter("key = 'hot'").select("block").distinct().count() >= 6
    expected = []
    for key, arrival, _, _ in data:
        preceding_sizes = [
            row[3] for row in data[:arrival] if row[0] == key and row[3] is not None
        ]
        expected.append((sum(preceding_sizes), max(preceding_sizes, default=None)))
    result_df = with_preceding_aggregates(
        blocks_df, ["key"], ["arrival"], {"sum": "size"}, {"max": "size"}
    )
    assert values(result_df.orderBy("arrival"), "sum max") == expected


def test_connected_components_on_path_star_and_random_graphs(frame):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(500)] + [(700, 700), (1, 0)]
    edges += [(1000, leaf) for leaf in range(1001, 1300)]
    edges += [(rng.randint(2000, 2400), rng.randint(2000, 2400)) for _ in range(200)]
    component_by_node = {}
    for src, dst in edges:
        if src != dst:
            merged = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    edges_df = frame(make_struct(node=LONG, other=LONG), table("node other", *edges))
    result_df = (
        connected_components(edges_df)
        .groupBy("leader")
        .agg(F.collect_list("node").alias("nodes"))
    )
    expected = {tuple(sorted(nodes)) for nodes in component_by_node.values()}
    assert sorted(
        tuple(sorted(nodes)) for nodes in column_values(result_df, "nodes")
    ) == sorted(expected)


def test_find_reachable_nodes_handles_long_paths_and_cycles(frame):
    rng = random.Random(6)
    successors = {node: node + 1 for node in range(150)} | {150: 40}
    successors |= {node: rng.randint(200, 420) for node in range(200, 400)}
    start_nodes = [10, 200, 201, 999]
    expected = set()
    for node in start_nodes:
        while node is not None and node not in expected:
            expected.add(node)
            node = successors.get(node)
    result_df = find_reachable_nodes(
        frame(make_struct(node=LONG), [{"node": node} for node in start_nodes]),
        frame(
            make_struct(node=LONG, next=LONG), table("node next", *successors.items())
        ),
    )
    assert sorted(column_values(result_df, "node")) == sorted(expected)
