"""Main text of pages made up for the tests, in layouts and with names that the model did not learn from."""

from __future__ import annotations

import pytest

from souk.llm.labelled_pages import LABELLED_PAGES
from souk.llm.page_text import PageModel, extract_main_text

SHORT = "The council has decided to open the old bridge again, and the first carts will cross it on Monday morning at eight."
LONG = SHORT + " Many came to see the first of them roll over the new planks, and the baker gave out bread to all who had waited there."
NAV = '<nav><a href="/">Start</a> <a href="/b">Blog</a></nav>'
FOOT = "<footer><p>All rights kept by us</p></footer>"
PARTS = ["The old bridge opens", LONG, SHORT, "Bread", "Carts and planks", SHORT]


@pytest.fixture(scope="module")
def model():
    return PageModel().fit(LABELLED_PAGES)


def article(inside="", after=""):
    link = '<a href="/x">%s</a>'
    items = "".join(f"<li>{link % item}</li>" for item in PARTS[3:5])
    return f"<body>{NAV}<article><h1>{link % PARTS[0]}</h1><p>{LONG}</p><p>{link % SHORT}</p><ul>{items}</ul><p>{SHORT}</p>{inside}</article>{after}{FOOT}</body>"


@pytest.mark.parametrize("holder", ['div class="content"', 'div class="post"', "article", "main", 'div class="blog-post"', 'div class="page"', 'div id="main-content"', "section", "div"])
@pytest.mark.parametrize("paragraphs", [[LONG], [SHORT], [SHORT, SHORT + " So it was."]], ids=["long", "short", "two"])
@pytest.mark.parametrize("framed", [False, True])
def test_few_paragraphs_are_an_article(model, holder, paragraphs, framed):
    page = f"<{holder}>{''.join(f'<p>{p}</p>' for p in paragraphs)}</{holder.split()[0]}>"
    assert model.main_text(f"<body>{NAV}{page}{FOOT}</body>" if framed else page) == "\n".join(paragraphs)


@pytest.mark.parametrize(
    "page",
    [
        article(),
        article(inside=f'<div class="advertisement"><p>{SHORT} Buy now.</p></div>'),
        article(inside='<div class="advertisement">Buy two, get one free</div>'),
        article(after=f'<section class="more-stories"><h2>More stories</h2><article><h3>Another</h3><p>{LONG}</p></article></section>'),
    ],
)
def test_links_belong_to_the_article_and_adverts_do_not(model, page):
    assert model.main_text(page) == "\n".join(PARTS)


def test_odd_rows(spark):
    long = "<p>" + "word &amp; " * 60_000 + "</p>"
    pages = [None, "", "plain text without any tag, long enough to be read by someone", f"<article>{long}</article>", "<nav><a>x</a></nav>", article(), article()]
    rows = spark.createDataFrame([(k, None, html, "x") for k, html in enumerate(pages)], "page_id long, url string, html string, text string")
    texts = {r.page_id: r.text for r in extract_main_text(rows).collect()}
    assert len(texts) == len(pages) and texts[0] == texts[1] == texts[4] == ""
    assert texts[3] == ("word & " * 60_000).strip() and texts[5] == texts[6] == "\n".join(PARTS)
    assert extract_main_text(rows.limit(0)).count() == 0
