"""Test the minimum cut against exhaustive search, and text extraction on a range of page layouts."""

import html
import random
import re
from itertools import product

import pytest

from ledgerflow.llm import corpus, queries
from ledgerflow.llm.html_blocks import extract_text_blocks
from ledgerflow.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    extract_page_text,
    train_block_classifier,
)
from ledgerflow.llm.min_cut import solve_min_cut
from tests.support import values

FIRST_PARAGRAPH = (
    "The river rose through the night, and by morning the lower town was under water. "
    * 2
)
SECOND_PARAGRAPH = (
    "Nobody was hurt, the mayor said, but the old bridge will stay closed for some weeks. "
    * 2
)
EXPECTED_ARTICLE_BLOCKS = [
    "Flood",
    FIRST_PARAGRAPH.strip(),
    "Rain.",
    "What now",
    SECOND_PARAGRAPH.strip(),
]
BODY_HTML = f"<p>{FIRST_PARAGRAPH}<p>Rain.<h2 id='share-now'>What now</h2><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_HTML = f"<h1>Flood</h1>{BODY_HTML}"
LINK_LIST_HTML = "<ul>" + "<li><a href='/x'>Somewhere else to go</a>" * 4 + "</ul>"
COMMENT_HTML = "<p>I have lived here for forty years and have never seen anything like this at all.</p>"
PAGES = {
    "semantic": f"<header><h1>Daily</h1></header><nav>{LINK_LIST_HTML}</nav><main><article>{ARTICLE_HTML}"
    f"</article><aside>{COMMENT_HTML}</aside></main><footer>{COMMENT_HTML}</footer>",
    "named": f"<div id=topBar>{LINK_LIST_HTML}</div><div class='cookie-notice'>{COMMENT_HTML}</div>"
    f"<div class='post tag-social'>{ARTICLE_HTML}</div><div class=sidebar>{COMMENT_HTML}</div>",
    "unmarked": f"<div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{LINK_LIST_HTML}</div>"
    "<div>© Daily</div>",
    "bare": ARTICLE_HTML,
    "table": f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Home</a> | <a href=/>Us</a>",
    "comments": f"<article>{ARTICLE_HTML}<section id=comments><article>{COMMENT_HTML * 30}</article></section>",
    "interrupted": f"<article><header><h1>Flood</h1></header><div class=ad>{COMMENT_HTML}</div>{BODY_HTML}"
    f"<form>{COMMENT_HTML}<input></form>{LINK_LIST_HTML}</article>",
    "wrapped": f"<form><div class=sidebar-layout><div>{ARTICLE_HTML}</div><nav>{LINK_LIST_HTML}</nav></div></form>",
    "beside": f"<div>{COMMENT_HTML}</div><article>{ARTICLE_HTML}</article><div>{COMMENT_HTML}</div>",
    "unmarked comments": f"<div><div>{ARTICLE_HTML}</div><div><h3>3 Comments</h3>"
    + f"<div><div><a href=/u>ann</a></div>{COMMENT_HTML}</div>" * 3,
    "teasers": f"<main><article>{ARTICLE_HTML}</article><div><h3>Read on</h3>"
    + f"<article><h3><a href=/x>Another story</a></h3>{COMMENT_HTML}</article>" * 2,
}


@pytest.fixture(scope="module")
def trained(spark, data_root):
    return train_block_classifier(
        corpus.read_table(spark, f"{data_root}/sf0.01", "pages")
    )


def test_min_cut_matches_brute_force():
    rng = random.Random(1)

    def compute_cost(labels, scores, edges):
        unary_cost = sum(
            abs(x) for x, label in zip(scores, labels, strict=True) if label != (x > 0)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    for _ in range(300):
        scores = [rng.randint(-9, 9) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 5)) for _ in range(9)]
        min_cost = min(
            compute_cost(labels, scores, edges)
            for labels in product([False, True], repeat=7)
        )
        assert compute_cost(solve_min_cut(scores, edges), scores, edges) == min_cost


@pytest.mark.parametrize("style", PAGES)
def test_extracts_only_article_text(trained, style):
    assert extract_page_text(PAGES[style]).split("\n\n") == EXPECTED_ARTICLE_BLOCKS
    assert (
        extract_page_text(PAGES[style], trained).split("\n\n")
        == EXPECTED_ARTICLE_BLOCKS
    )


def test_ambiguous_block_takes_label_of_adjacent_blocks():
    ambiguous_block = "<p>Map</p>"
    assert "Map" in extract_page_text(
        f"<div><p>{FIRST_PARAGRAPH}</p>{ambiguous_block}<p>{SECOND_PARAGRAPH}</p></div>"
    )
    assert "Map" not in extract_page_text(
        f"<div>{LINK_LIST_HTML}{ambiguous_block}{LINK_LIST_HTML}</div><div>{BODY_HTML}</div>"
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a&nbsp;\n b&amp;lt;&#x41;&copy <b>c</b>d<br>e", ["a b&lt;A© cd e"]),
        (
            "<title>t</title><script>'</p>x'</script><style>y</style>a<!-- <p>z -->b",
            ["ab"],
        ),
        ("<div>a<p>b</div>c</p></span><hr>d < e", ["a", "b", "c", "d < e"]),
        (
            "<p hidden>a<p>b<i style='display: none'>c</i><svg><title>d</title></svg>",
            ["b"],
        ),
        ("<![bad[ x ]]><?php y ?><ul><li hidden>a<li>b</ul>", ["b"]),
        ("<p>a <button><span><div>x</div></span></button>b", ["a b"]),
        ("<P title='a>b'>c<svg/><script src=x />d<!-->e<a href='cut off", ["cde"]),
        ("a<!-- never closed <p>b", ["a"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="long references"
        ),
        pytest.param(
            "x" + "<a " * 100_000 + "<!--" * 100_000, ["x"], id="many unclosed tags"
        ),
    ],
)
def test_text_blocks_match_browser_rendering(markup, blocks):
    assert [block.text for block in extract_text_blocks(markup)] == blocks


def test_handles_edge_case_pages(spark):
    long_html = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000
    nested_html = "<article>" + "<div><b>" * 20_000 + FIRST_PARAGRAPH
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", f"<nav>{LINK_LIST_HTML}"),
        (3, "u", long_html),
    ]
    rows += [(4, "u", nested_html)] * 2
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df = pages_df.selectExpr("*", "1 text")
    weights = train_block_classifier(pages_df)
    assert weights.tolist() == list(PRIOR_WEIGHTS.values())
    texts = [
        "",
        "",
        "",
        "\n\n".join([FIRST_PARAGRAPH.strip()] * 20_000),
        FIRST_PARAGRAPH.strip(),
        FIRST_PARAGRAPH.strip(),
    ]
    expected = [(*row[:2], text) for row, text in zip(rows, texts, strict=True)]
    assert values(extract_main_text(pages_df, weights)) == expected


def test_extracts_exact_article_text_from_sample_pages(spark, data_root):
    def extract_article(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        parts = (
            re.sub("<br?>", " ", part) for part in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    data_dir = f"{data_root}/sf0.1"
    pages = corpus.read_table(spark, data_dir, "pages").collect()
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert sorted(values(queries.main_texts(spark, data_dir))) == sorted(expected)
