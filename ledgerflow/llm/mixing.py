"""Mixing a corpus to target weights by hierarchical budgeting, in built-in functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.frames import MAX_BROADCAST_IDS, quoted, drop_duplicate_rows
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.running import with_preceding_aggregates, assign_range_blocks
from ledgerflow.session import materialize, materialize_job

HIERARCHY_LEVELS = ("domain", "lang", "source")
# Weights count to this many parts of one, so that budgets can be split in whole numbers.
_WEIGHT_SCALE = 10**6


@dataclass(frozen=True)
class Recipe:
    """What a mixture should hold, over the tree domain, language, source.

    ``domains`` assigns sources to domains, and all others belong to ``other_domain``. Weights are
    relative among siblings, to six decimals. Whatever a mapping does not name weighs as its entry
    ``"*"`` says, or else 1; a weight of 0 leaves a branch out. The mixture gets ``tokens`` tokens,
    or if that is None ``share`` times those of the corpus. No document is used more than
    ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "web"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        amounts = [self.tokens or 0, self.share, self.max_epochs - 1]
        if min(chain(amounts, *(weights.values() for weights in self.weights))) < 0:
            raise ValueError(
                "Weights and budgets cannot be negative, and one epoch is the least."
            )

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        """The weights on each of the ``LEVELS``."""
        return self.domain_weights, self.lang_weights, self.source_weights


def plan_mixture(
    documents: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """One row per use of a document: ``doc_id``, the ``LEVELS``, ``epoch``, and its tokens.

    Each leaf of the tree runs through its documents once per epoch, from 0, in an order that the
    seed and the epoch decide, and is cut off at the budget that :func:`leaf_budgets` gives it.
    ``start`` counts the leaf's tokens before a use. ``n_taken`` equals ``n_tokens`` but for a
    leaf's last use, so it adds up to ``leaf_budget`` exactly. Running totals are carried between
    sorted ranges of ids, so a huge leaf is spread over many tasks, and no text is shuffled.

    ``tokens`` is a document's size, by default its number of words. Documents without tokens or
    without an id are never used, and repeated rows are one document. A null language or source is
    a branch of its own. Ties in the order go to the smaller id.
    """
    size = F.regexp_count("text", F.lit(r"\S+")) if tokens is None else tokens
    domain = F.coalesce(
        _map_lookup(recipe.domains, "source"), F.lit(recipe.other_domain)
    )
    sized = documents.select(
        F.col("doc_id").cast("long"),
        domain.alias("domain"),
        "lang",
        "source",
        size.alias("size"),
    )
    sized = sized.groupBy("doc_id", *HIERARCHY_LEVELS).agg(
        F.max("size").cast("long").alias("n_tokens")
    )
    usable = sized.filter("doc_id IS NOT NULL AND n_tokens > 0")
    usable = materialize(
        usable.withColumn("leaf", F.to_json(F.struct(*HIERARCHY_LEVELS)))
    )
    leaves = usable.groupBy("leaf", *HIERARCHY_LEVELS).agg(
        F.sum("n_tokens").alias("available")
    )
    budgets = allocate_leaf_budgets(materialize(leaves), recipe).filter("budget > 0")
    last_epoch = F.expr("CAST((budget - 1) DIV available AS int)").alias("last_epoch")
    budgets = materialize(
        budgets.select("leaf", F.col("budget").alias("leaf_budget"), last_epoch)
    )

    uses = lookup_join(usable, budgets, ["leaf"])
    uses = uses.withColumn("epoch", F.explode(F.sequence(F.lit(0), "last_epoch")))
    uses = uses.withColumn("draw", F.xxhash64(F.lit(recipe.seed), "epoch", "doc_id"))
    order = ["epoch", "draw", "doc_id"]
    uses = with_preceding_aggregates(
        assign_range_blocks(uses, ["leaf"], order),
        ["leaf"],
        order,
        {"start": "n_tokens"},
    )
    taken = F.least("n_tokens", F.col("leaf_budget") - F.col("start")).alias("n_taken")
    return uses.filter("start < leaf_budget").select(
        "doc_id", *HIERARCHY_LEVELS, "epoch", "start", "n_tokens", taken, "leaf_budget"
    )


def mix_documents(
    documents: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """The rows of the mixture, whole and with all their columns, each once per use.

    The uses are broadcast if they are counted as few enough, so that no text is shuffled.
    """
    uses = materialize_job(
        lambda: plan_mixture(documents, recipe, tokens).select("doc_id")
    )
    if uses.count() <= MAX_BROADCAST_IDS:
        uses = F.broadcast(uses)
    mixed = drop_duplicate_rows(documents).join(uses, "doc_id")
    return mixed.select(*map(quoted, documents.columns))


def allocate_leaf_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a ``budget`` to one row per leaf, given its ``LEVELS`` and the tokens ``available``.

    Budgets flow down from the root, and no node gets more than its whole subtree can supply. So
    what a leaf lacks is made up by its siblings, and reaches its cousins only when all of those
    are used up. The root gets less than it asks for only if the corpus is used up.
    """
    weights = {
        f"{level}_weight": _weight(by_name, level)
        for level, by_name in zip(HIERARCHY_LEVELS, recipe.weights, strict=True)
    }
    supply = F.when(
        F.least(*weights) > 0, F.col("available") * recipe.max_epochs
    ).otherwise(0)
    tree = leaves.withColumns(weights).withColumn("supply", supply)
    share = F.round(leaves.agg(F.sum("available")).scalar() * recipe.share)
    wanted = F.lit(share if recipe.tokens is None else recipe.tokens).cast("long")
    budgets = None
    for depth, weight in enumerate(weights):
        family = _path(HIERARCHY_LEVELS[:depth]).alias("node"), _path(
            HIERARCHY_LEVELS[: depth + 1]
        ).alias("child")
        children = tree.groupBy(*family, F.col(weight).alias("weight"))
        children = children.agg(F.sum("supply").alias("supply")).filter("supply > 0")
        funded = (
            children.join(budgets, "node")
            if depth
            else children.withColumn("budget", wanted)
        )
        budgets = _allocate_child_budgets(funded)
    placed = leaves.withColumn("node", _path(HIERARCHY_LEVELS)).join(
        budgets, "node", "left"
    )
    return placed.select(*leaves.columns, F.zeroifnull("budget").alias("budget"))


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each node's budget by weight among its children, none beyond its supply.

    In the order of supply per weight, a child is drained if its share of what the earlier ones
    leave is at least its supply. The others split the rest, rounded along their running total so
    that no token is lost.
    """
    siblings = Window.partitionBy("node").orderBy(
        F.col("supply") / F.col("weight"), "child"
    )
    so_far = siblings.rowsBetween(Window.unboundedPreceding, 0)
    whole = siblings.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    supply, weight = (
        F.col(name).cast("decimal(19,0)") for name in ("supply", "weight")
    )
    budget_left = F.col("budget") - F.sum("supply").over(so_far) + F.col("supply")
    weight_left = (
        F.sum("weight").over(whole) - F.sum("weight").over(so_far) + F.col("weight")
    )
    marked = children.withColumn(
        "drained", budget_left * weight >= supply * weight_left
    )

    open_weight = F.when(F.col("drained"), 0).otherwise(F.col("weight"))
    spent = F.sum(F.when(F.col("drained"), F.col("supply")).otherwise(0)).over(whole)
    totals = {
        "rest": (F.col("budget") - spent).cast("decimal(19,0)"),
        "through": F.sum(open_weight).over(so_far),
        "total": F.sum(open_weight).over(whole),
    }
    part = F.expr("rest * through DIV total - rest * (through - weight) DIV total")
    budget = F.when(F.col("drained"), F.col("supply")).otherwise(part)
    return marked.withColumns(totals).select(
        F.col("child").alias("node"), budget.alias("budget")
    )


def _path(levels: Sequence[str]) -> Column:
    """A node's name, which is not null even if a step on its path is."""
    return F.to_json(F.struct(*levels)) if levels else F.lit("")


def _map_lookup(mapping: Mapping[str, object], column: str) -> Column:
    if not mapping:
        return F.lit(None)
    table = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.try_element_at(table, F.col(column).cast("string"))


def _weight(by_name: Mapping[str, float], level: str) -> Column:
    units = {name: round(weight * _WEIGHT_SCALE) for name, weight in by_name.items()}
    return F.coalesce(
        _map_lookup(units, level), F.lit(units.get("*", _WEIGHT_SCALE))
    ).cast("long")
