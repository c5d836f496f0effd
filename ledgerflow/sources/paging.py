"""Pagination checks that each exchange poll fetched a customer's complete trade history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import null_if_empty
from ledgerflow.operators.graph import find_reachable_nodes
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.merge import deduplicate_by_key
from ledgerflow.session import materialize
from ledgerflow.sources.exchange import parse_pages

# Polls with at most this many pages are traversed in one pass, within a single row.
SHORT_POLL_THRESHOLD = 200


def classify_polls(
    pages: DataFrame, short_poll_threshold: int = SHORT_POLL_THRESHOLD
) -> DataFrame:
    """Follow each poll's cursor chain from its first page and classify how it ends.

    The outcome is ``complete`` if the chain reaches a page without a next cursor, ``loop`` if it
    revisits a page, and ``broken`` if a page is missing or invalid; ``resume_cursor`` then
    identifies the page to refetch. If a page was retried, the first valid attempt is used.
    """
    next_cursor = null_if_empty("page.meta.next_cursor")
    attempts = (
        parse_pages(pages)
        .filter(F.isnotnull("page.data"))
        .select(
            _request_key(F.col("request_cursor")).alias("node"),
            F.when(F.isnotnull(next_cursor), _request_key(next_cursor)).alias("next"),
            F.size("page.data").alias("elements"),
            "fetched_at",
            "page_id",
        )
    )
    responses = materialize(
        deduplicate_by_key(attempts, "node", ["fetched_at", "page_id"])
    )
    visited = _find_reachable_requests(
        pages, responses.select("node", "next").dropna(), short_poll_threshold
    )

    is_visited = F.isnotnull("walked")
    has_response = F.isnotnull("elements")
    is_reached = is_visited & has_response
    is_missing = is_visited & ~has_response
    outcome = (
        F.when(F.bool_or(is_missing), "broken")
        .when(F.bool_or(is_reached & F.isnull("next")), "complete")
        .otherwise("loop")
    )
    return (
        responses.join(visited.withColumn("walked", F.lit(True)), "node", "full")
        .groupBy("node.poll_id")
        .agg(
            outcome.alias("outcome"),
            F.count_if(is_reached).alias("pages_reached"),
            F.sum(F.when(is_reached, F.col("elements")).otherwise(0)).alias(
                "elements_reached"
            ),
            F.count_if(~is_visited).alias("pages_unreached"),
            F.max(F.when(is_missing, F.col("node.cursor"))).alias("resume_cursor"),
        )
    )


def _find_reachable_requests(
    pages: DataFrame, edges: DataFrame, short_poll_threshold: int
) -> DataFrame:
    """Return every request in a poll's cursor chain as ``node``, with or without a response."""
    first_request = _request_key(F.lit(None).cast("string"))
    polls = pages.groupBy("poll_id").agg(
        (F.count("*") <= short_poll_threshold).alias("is_short")
    )
    edges = lookup_join(
        edges.withColumn("poll_id", F.col("node.poll_id")), polls, ["poll_id"]
    )

    def append_next_node(acc: Column, _: Column) -> Column:
        next_node = F.try_element_at("links", F.element_at(acc, -1))
        return F.array_compact(F.array_append(acc, next_node))

    links = F.map_from_entries(F.collect_list(F.struct("node", "next"))).alias("links")
    links_by_poll = edges.filter("is_short").groupBy("poll_id").agg(links)
    start = F.array(first_request).cast(
        "array<struct<poll_id: bigint, cursor: string>>"
    )
    chain = F.coalesce(
        F.array_distinct(F.aggregate(F.map_keys("links"), start, append_next_node)),
        start,
    )
    short_polls = polls.filter("is_short").join(links_by_poll, "poll_id", "left")
    visited = short_polls.select(F.explode(chain).alias("node"))

    long_polls = polls.filter("NOT is_short").select(first_request.alias("node"))
    if long_polls.isEmpty():
        return visited
    return visited.union(
        find_reachable_nodes(
            long_polls, edges.filter("NOT is_short").select("node", "next")
        )
    )


def _request_key(cursor: Column) -> Column:
    return F.struct("poll_id", cursor.alias("cursor"))
