"""Tests for main-text extraction from corpus pages and synthetic HTML."""

import html
import random
import re

import pytest

from tests.llm.support import create_df, load, generate_text, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tillstream.llm.html_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    extract_main_text,
    propagate_labels,
    extract_page_text,
)
from tillstream.llm.queries import page_texts

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 60)
COMMENT = generate_text(3, 60)
NAV_LINKS_HTML = "<div><a href=/a>Home</a> <a href=/b>News</a></div>"
KEYWORDS = "cheap fast quality shoes boots sandals sneakers discount outlet brands sale online store"
TEASER_HTML = "<article><h3><a href=/x>Other story</a></h3></article>"
SHORT_TEXT = "The bridge over the river is closed for the rest of the week, and the ferry is free."

PAGES = {
    "no semantic markup": (
        f"Shop{NAV_LINKS_HTML}Posted today<h2>Title</h2><div>{FIRST}</div><div>Yes.</div>{SECOND}<p>Print<p>{KEYWORDS}<p>© Us",
        ["Title", FIRST, "Yes.", SECOND],
    ),
    "furniture in and around an article": (
        f"""<header><h1>Site</h1></header><div id=cookieNotice>{COMMENT}</div><article><header><h1>Title</h1></header>
        <p>Short.<div class="ad top">Buy</div><p>{FIRST}<span class=advert>Buy</span>{NAV_LINKS_HTML}<p>{KEYWORDS}
        <form><label>Name</label></form><section class=comments><article>{COMMENT}</article></section></article>
        <aside>{COMMENT}</aside><footer>{COMMENT}</footer>""",
        ["Title", "Short.", FIRST, KEYWORDS],
    ),
    "unclosed elements": (
        f"<ul><li class=menu>Go<li>{FIRST}</ul><p class=ad>Buy<p><b>{SECOND}",
        [FIRST, SECOND],
    ),
    "references, white space and breaks": (
        "<main><p> a &amp;lt;\n\t<i>b</i>c&#233;&#x1F600; 1 < 2<br>d<br> <br>e</p></main>",
        ["a &lt; bcé😀 1 < 2 d", "e"],
    ),
    "scripts, styles and hidden text": (
        '<title>T</title><main>a<script>x="</p>"</script><style>p{}</style><!-- <p>c --><b hidden>h</b><![x]>b</main>',
        ["ab"],
    ),
    "wrapper named like furniture": (
        f"<form><div class='content-sidebar-wrap'><article class='tag-ads'>{FIRST}</article></div></form>",
        [FIRST],
    ),
    "content named by its class": (
        f"{NAV_LINKS_HTML}<div class=post-body><p>Yes.<p>{KEYWORDS}</div>Print",
        ["Yes.", KEYWORDS],
    ),
    "unclosed menu": (
        f"<nav>{NAV_LINKS_HTML}<article class='post comments-open'>Yes.</article>",
        ["Yes."],
    ),
    "teaser marked as an article": (
        f"<div>{FIRST}</div><article><a href=/x>Read on</a></article>",
        [FIRST],
    ),
    "teaser with a heading beside an unmarked story": (
        f"<div><p>{FIRST}<p>{SECOND}</div>{TEASER_HTML}",
        [FIRST, SECOND],
    ),
    "teasers around a named story": (
        f"{TEASER_HTML}<div class=post-content>{FIRST}<p>Yes.</div>{TEASER_HTML}",
        [FIRST, "Yes."],
    ),
    "teaser beside a brief story": (
        f"<div>{SHORT_TEXT}</div>{TEASER_HTML}",
        [SHORT_TEXT],
    ),
    "teaser without a link": (
        f"<article><h3>Other story</h3></article><div>{FIRST}</div>",
        [FIRST],
    ),
    "teaser in the main element": (
        f"<main><h1>Title</h1><article>{FIRST}</article>{TEASER_HTML}</main>",
        ["Title", FIRST],
    ),
    "story that goes on after its article": (
        f"<article>{FIRST}</article><p>Yes.<p>{SECOND}<p>{KEYWORDS}{NAV_LINKS_HTML}",
        [FIRST, "Yes.", SECOND],
    ),
    "wrapped story beside a teaser": (
        f"<form><article>{FIRST}</article></form>{TEASER_HTML}",
        [FIRST],
    ),
    "article in a sidebar": (
        f"<div>{FIRST}</div><div class=sidebar><article>{SHORT_TEXT}</article></div>",
        [FIRST],
    ),
    "title above a marked body": (
        f"<article><h1>Title</h1>{NAV_LINKS_HTML}<div itemprop=articleBody>{FIRST}</div></article>",
        ["Title", FIRST],
    ),
    "cut off in a tag": ('<article>Text<a href="/never', ["Text"]),
    "endless references": (
        f"<main>&#{'0' * 5000}65;&#{'9' * 5000};<p hidden>x<p>y",
        ["A\ufffd", "y"],
    ),
    "only furniture": (f"<nav>{NAV_LINKS_HTML}</nav><footer>{FIRST}</footer>", []),
    "only comments": (f"<div id=comments><article>{COMMENT}</article></div>", []),
    "deep nesting": ("<div><b>" * 20_000 + FIRST + "</i>" * 20_000, [FIRST]),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_content_blocks(name):
    page, expected_blocks = PAGES[name]
    assert extract_page_text(page) == "\n".join(expected_blocks)


@pytest.mark.parametrize(
    "labels, kept",
    [
        ([GOOD, SHORT, SHORT, GOOD], [0, 1, 2, 3]),
        ([BAD, SHORT, NEAR_GOOD, BAD], []),
        ([GOOD, SHORT, NEAR_GOOD, SHORT, BAD], [0, 1, 2]),
        ([SHORT, NEAR_GOOD, SHORT, GOOD, SHORT], [1, 2, 3]),
    ],
)
def test_ambiguous_blocks_inherit_labels_from_neighbours(labels, kept):
    resolved_labels = propagate_labels(labels, [False] * len(labels), in_article=False)
    assert [i for i, label in enumerate(resolved_labels) if label == GOOD] == kept


def test_extracts_exact_article_text_from_corpus_pages(spark, corpus_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in load(corpus_dir, "pages")
    ]
    assert_same_rows(
        page_texts(spark, corpus_dir), [(*row, len(row[2])) for row in expected]
    )


def test_fuzzed_markup_does_not_raise():
    rng = random.Random(0)
    fragments = [
        *"<>/!?[]-&#;='\" \n\0x9",
        "<p",
        "</",
        "<!--",
        "<![",
        "<!d",
        "<script>",
        "<a href",
        "<br>",
        "<main>",
        "&#x",
    ]
    for _ in range(20_000):
        extract_page_text("".join(rng.choices(fragments, k=rng.randrange(20)))).encode()


def test_null_empty_long_and_duplicate_pages(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, f"<p>{FIRST}" * 3000),
        (3, "<main>x"),
        (3, "<main>x"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, "page_id long, html string"), "text"
    )
    expected = [(None, ""), (1, ""), (2, "\n".join([FIRST] * 3000)), (3, "x"), (3, "x")]
    assert_same_rows(extract_main_text(pages_df).drop("html"), expected)
    assert extract_main_text(create_df(spark, [], "html string")).isEmpty()
