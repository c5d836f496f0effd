"""Test budgets against hand-computed values, and sampling against a per-leaf sort in Python."""

import random
import struct
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from xxhash import xxh64_intdigest

from ledgerflow.llm.mixing import (
    Recipe,
    allocate_leaf_budgets,
    mix_documents,
    plan_mixture,
)
from tests.support import sort_rows, values

RECIPE = Recipe(
    domain_weights={"web": 3}, source_weights={"b": 2, "spam": 0}, tokens=800
)
MIXTURE_COMPONENTS = [
    ("web", "en", "a", 10),
    ("web", "en", "b", 1000),
    ("web", "en", "c", 1000),
    ("web", "en", "spam", 1000),
    ("web", None, "d", 400),
    ("books", "en", "e", 1000),
]


@pytest.mark.parametrize(
    ("changes", "budgets"),
    [
        pytest.param({}, [10, 193, 97, 0, 300, 200], id="siblings make up for a leaf"),
        pytest.param({"tokens": 1600}, [10, 526, 264, 0, 400, 400], id="then cousins"),
        pytest.param(
            {"tokens": 3400}, [10, 1000, 1000, 0, 400, 990], id="then other domains"
        ),
        pytest.param(
            {"tokens": None, "share": 9, "max_epochs": 2},
            [20, 2000, 2000, 0, 800, 2000],
            id="until all epochs are used up",
        ),
    ],
)
def test_redistributes_shortfall_at_lowest_possible_tree_level(spark, changes, budgets):
    leaves_df = spark.createDataFrame(
        MIXTURE_COMPONENTS, ["domain", "lang", "source", "available"]
    )
    result_df = allocate_leaf_budgets(leaves_df.coalesce(1), replace(RECIPE, **changes))
    budget_by_source = dict(values(result_df, "source budget"))
    assert [budget_by_source[leaf[2]] for leaf in MIXTURE_COMPONENTS] == budgets


def draw(seed, epoch, doc_id):
    state = 42
    for part in (
        struct.pack("<i", seed),
        struct.pack("<i", epoch),
        struct.pack("<q", doc_id),
    ):
        state = xxh64_intdigest(part, state)
    return state ^ 2**63


@pytest.mark.usefixtures("small_partitions")
def test_fills_each_leaf_budget_in_seeded_epoch_order(documents):
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["rare", None]
    rows = [
        (n, "word " * rng.randint(1, 30), rng.choice(["en", None]), rng.choice(sources))
        for n in range(400)
    ]
    invalid_rows = [
        (None, "no id", "en", "hot"),
        (-1, None, "en", "hot"),
        (-2, " ", "xx", "blank"),
    ]
    recipe = Recipe(domains={"rare": "books"}, tokens=4000, max_epochs=3, seed=7)
    actual = plan_mixture(documents(rows + rows[:9] + invalid_rows), recipe).collect()

    token_counts_by_leaf = defaultdict(dict)
    expected = []
    for doc_id, text, lang, source in rows:
        token_counts_by_leaf["books" if source == "rare" else "web", lang, source][
            doc_id
        ] = len(text.split())
    for leaf, budget in {row[1:4]: row.leaf_budget for row in actual}.items():
        offset = 0
        candidates = sorted(
            (epoch, draw(7, epoch, n), n)
            for epoch in range(3)
            for n in token_counts_by_leaf[leaf]
        )
        for epoch, _, doc_id in candidates:
            n_tokens = token_counts_by_leaf[leaf][doc_id]
            if offset < budget:
                n_taken = min(n_tokens, budget - offset)
                expected.append(
                    (doc_id, *leaf, epoch, offset, n_tokens, n_taken, budget)
                )
            offset += n_tokens
    assert sort_rows(actual) == sort_rows(expected)
    assert sum(row.n_taken for row in actual) == 4000 and {
        row.epoch for row in actual
    } == {0, 1, 2}


def test_mixing_emits_unchanged_rows_once_per_sampled_epoch(documents, odd_rows):
    input_df = documents(odd_rows)
    valid_rows = {
        row
        for row in input_df.collect()
        if row.doc_id is not None and (row.text or "").strip()
    }
    mixed_df = mix_documents(input_df, Recipe(share=2, max_epochs=2))
    assert Counter(mixed_df.collect()) == dict.fromkeys(valid_rows, 2)


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        Recipe(lang_weights={"en": -1})
