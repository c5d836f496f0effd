"""Extract the main text of web pages, using a minimum cut to remove boilerplate."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.additive_model import sigmoid
from ledgerflow.llm.arrays import to_pylist
from ledgerflow.llm.frames import sanitize_text
from ledgerflow.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Element,
    Region,
    extract_text_blocks,
)
from ledgerflow.llm.min_cut import solve_min_cut
from ledgerflow.operators.tasks import ColumnBatch, map_slices

# Block features and their prior weights, as contributions to the log-odds of being content.
PRIOR_WEIGHTS = {
    "constant": -6.0,
    "log_length": 0.7,
    "link_share": -7.0,
    "ends_sentence": 0.7,
    "is_paragraph": 0.7,
    "is_heading": 0.7,
    "is_title": 1.5,
    "prose_around": 3.0,
    "in_main_part": 2.5,
}
_PRIOR_STRENGTH = 0.05
_BLOCKS_PER_TRAINING_PAGE = 50
# Classifier logits are clipped before markup logits are added, so explicit markup takes precedence.
_LOGIT_RANGE = (-6.0, 4.0)
_MARKUP_LOGITS = {Region.CONTENT: 3.0, Region.UNMARKED: 0.0, Region.FURNITURE: -12.0}
_OUTSIDE_CONTENT_LOGIT = -4.0
# Penalties for giving different labels to consecutive blocks on the page, under the same parent,
# and under the same grandparent.
_EDGE_WEIGHTS = (0.4, 1.0, 0.3)
_CAPACITY_UNIT = 0.01
# Multiplier for body text in the title's sibling group when selecting the main container.
_TITLED_PROSE_FACTOR = 4
_PARAGRAPH_TAGS = ("p", "pre", "blockquote")
_SENTENCE_TERMINATORS = tuple('.!?:"”»。！？')


def train_block_classifier(
    pages: DataFrame, max_training_pages: int = 2000
) -> np.ndarray:
    """Fit a logistic regression that classifies blocks as content or boilerplate; return its weights.

    Labels come from pages whose markup identifies both classes, so the model can generalize to
    pages without markup hints. Training uses up to 50 blocks per page from at most
    ``max_training_pages`` pages, sampled by a hash of the page id. The weights are regularized
    towards ``PRIOR_WEIGHTS`` and equal them if there are no labels.
    """
    page_ids = pages.select("page_id").distinct().orderBy(F.xxhash64("page_id"))
    sampled_pages = pages.join(
        F.broadcast(page_ids.limit(max_training_pages)), "page_id", "left_semi"
    )
    training_pages = sampled_pages.select(
        "page_id", sanitize_text("html")
    ).dropDuplicates(["page_id"])
    column_names = ["label", *PRIOR_WEIGHTS]

    def label_batch(batch: pa.RecordBatch) -> ColumnBatch:
        rows = [
            row
            for html in to_pylist(batch["html"])
            for row in _extract_labelled_blocks(html)
        ]
        return np.array(rows, float).reshape(-1, len(column_names)).T

    table = map_slices(
        training_pages,
        label_batch,
        ", ".join(f"{name} double" for name in column_names),
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in column_names])
    labels, *features = (column.to_numpy() for column in table.columns)
    return _fit_logistic(np.column_stack(features), labels)


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> DataFrame:
    """Return ``(page_id, url, text)`` for each ``(page_id, url, html)`` row, without a shuffle.

    ``text`` contains the article's blocks in page order, separated by blank lines. It excludes
    menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments, and is empty
    if the page is null, empty or has no content. Malformed HTML is parsed on a best-effort basis.
    Duplicate rows and rows with a null id or URL are processed like any other row.
    """

    def extract_batch(batch: pa.RecordBatch) -> ColumnBatch:
        texts = [extract_page_text(html, weights) for html in to_pylist(batch["html"])]
        return batch["page_id"], batch["url"], texts

    columns = (
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html"),
    )
    return map_slices(
        pages.select(*columns), extract_batch, "page_id long, url string, text string"
    )


def extract_page_text(
    html: str, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> str:
    """Extract one page's main text, with block logits as terminal capacities and edges for smoothing."""
    blocks = extract_text_blocks(html)
    if not blocks:
        return ""
    markup_logits = dict(_MARKUP_LOGITS)
    if any(block.prose and block.element.region is Region.CONTENT for block in blocks):
        markup_logits[Region.UNMARKED] = _OUTSIDE_CONTENT_LOGIT
    logits = np.clip(np.dot(_features(blocks), weights), *_LOGIT_RANGE)
    logits += [markup_logits[block.element.region] for block in blocks]
    terminal_capacities = np.rint(logits / _CAPACITY_UNIT).astype(int).tolist()
    content_blocks = compress(
        blocks, solve_min_cut(terminal_capacities, _build_block_edges(blocks))
    )
    return "\n\n".join(block.text for block in content_blocks)


def _features(blocks: list[Block]) -> list[tuple[float, ...]]:
    group_keys = [_sibling_group_key(block.element) for block in blocks]
    prose_by_group = Counter()
    for group_key, block in zip(group_keys, blocks, strict=True):
        prose_by_group[group_key] += block.prose * (
            block.element.region is not Region.FURNITURE
        )
    total_prose = max(prose_by_group.total(), 1)
    main_container = _find_main_container(blocks, prose_by_group)
    return [
        (
            1.0,
            math.log2(1 + min(len(block.text), 1000) / 10),
            block.link_length / len(block.text),
            block.text.endswith(_SENTENCE_TERMINATORS),
            block.element.tag in _PARAGRAPH_TAGS,
            block.element.tag in HEADING_TAGS,
            block.element.tag == "h1",
            prose_by_group[group_keys[index]] / total_prose,
            main_container.start <= index < main_container.end,
        )
        for index, block in enumerate(blocks)
    ]


def _sibling_group_key(element: Element) -> tuple[Element, frozenset[str]]:
    """Return the key that groups siblings, including blocks in matching single-block wrappers."""
    parent = _get_logical_parent(element)
    if parent.end - parent.start > 1:
        return parent, frozenset()
    return _get_logical_parent(parent), parent.names


def _find_main_container(blocks: list[Block], prose_by_group: Counter) -> Element:
    """Return the container of the sibling group with the most body text.

    The container is expanded to include its title, unless it would then span the whole page.
    """
    title_indices = [
        index
        for index, block in enumerate(blocks)
        if block.element.tag == "h1" and block.element.region is not Region.FURNITURE
    ]
    boosts = {
        _sibling_group_key(blocks[index].element): _TITLED_PROSE_FACTOR
        for index in title_indices
    }
    container = top_container = max(
        prose_by_group, key=lambda key: prose_by_group[key] * boosts.get(key, 1)
    )[0]
    title_index = max(
        (index for index in title_indices if index < container.end),
        default=container.start,
    )
    while container.start > title_index:
        container = container.parent
    return container if container.end - container.start < len(blocks) else top_container


def _get_logical_parent(element: Element) -> Element:
    """Return the parent element, skipping the wrapper tags of one list, table or blockquote."""
    parent = element.parent or element
    for wrapper_tags in (
        ("tr",),
        ("thead", "tbody", "tfoot"),
        ("table", "ul", "ol", "dl", "blockquote"),
    ):
        if parent.tag in wrapper_tags:
            parent = parent.parent
    return parent


def _build_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to its predecessor within the page, parent and grandparent."""
    capacities = [round(weight / _CAPACITY_UNIT) for weight in _EDGE_WEIGHTS]
    last_indices: list[dict] = [{} for _ in capacities]
    for index, block in enumerate(blocks):
        parent = _get_logical_parent(block.element)
        scopes = None, parent, _get_logical_parent(parent)
        for scope, last_by_scope, capacity in zip(
            scopes, last_indices, capacities, strict=True
        ):
            if scope in last_by_scope:
                yield last_by_scope[scope], index, capacity
            last_by_scope[scope] = index


def _extract_labelled_blocks(html: str) -> list[tuple[float, ...]]:
    blocks = extract_text_blocks(html)
    if not {Region.CONTENT, Region.FURNITURE} <= {
        block.element.region for block in blocks
    }:
        return []
    rows = [
        (block.element.region is Region.CONTENT, *features)
        for block, features in zip(blocks, _features(blocks), strict=True)
        if block.element.region is not Region.UNMARKED
    ]
    return rows[:: math.ceil(len(rows) / _BLOCKS_PER_TRAINING_PAGE)]


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, n_iterations: int = 50
) -> np.ndarray:
    """Minimize the mean log loss plus an L2 penalty on the distance from the prior weights.

    Updates use a fixed upper bound on the Hessian, so the objective decreases monotonically.
    """
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    weights = prior.copy()
    n_rows = max(len(labels), 1)
    hessian_bound = features.T @ features / (4 * n_rows) + _PRIOR_STRENGTH * np.eye(
        len(prior)
    )
    for _ in range(n_iterations):
        errors = sigmoid(features @ weights) - labels
        gradient = features.T @ errors / n_rows + _PRIOR_STRENGTH * (weights - prior)
        weights -= np.linalg.solve(hessian_bound, gradient)
    return weights
