"""Main text of web pages; all pages are made up for the tests."""

from __future__ import annotations

import pytest

from hirelens.llm.main_text import blocks_of, extract_main_text, main_text, train_tree

_LONG = "Some sentence with quite a few words in it. " * 6
_LINKS = '<ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a><li><a href="/c">About us</a></ul>'

PAGES = {
    "article": (
        f"<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body><nav>{_LINKS}</nav><!-- <p>no</p> -->"
        f'<div class="ad">Buy this now.</div><article><h1>A &amp; B</h1><p><b>First\n\t one.<br><p>{_LONG}<script>var t="</p>";</script>'
        f'<p>See <a href="#">this</a>.</p></article><footer>&copy; us</footer></body></html>',
        f"A & B\nFirst one.\n{_LONG.strip()}\nSee this.",
    ),
    "parts within an article": (
        f'<article class="post no-sidebar"><header><h1>Title</h1></header><p>{_LONG}</p><aside>Aside text</aside>'
        '<form><label>Mail</label><input><button>Go</button></form><div class="cookie-notice">We use cookies.</div>'
        f'<p hidden>Hidden</p><p>End.</p><section id="comments"><article><p>{_LONG}</p></article></section></article>',
        f"Title\n{_LONG.strip()}\nEnd.",
    ),
    "no article element": (
        f'<body><div class="top">{_LINKS}</div><div><h2>A title of some words</h2><p>{_LONG}</p><p>{_LONG}</p></div>'
        f'<div id="sidebar"><p>{_LONG}</p></div><div>{_LINKS}</div></body>',
        f"A title of some words\n{_LONG.strip()}\n{_LONG.strip()}",
    ),
    "plain text": ("one &lt;b&gt; a < b", "one <b> a < b"),
    "cut off within a tag": ('<p>one two<a href="x', "one two"),
    "only a menu": (f"<nav>{_LINKS}</nav>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_keeps_the_article_alone(name):
    page, expected = PAGES[name]
    assert main_text(page, train_tree()) == expected


def test_blocks_count_linked_words():
    (first, second) = blocks_of('<p>one <a href="x">two three</a></p>four')
    assert (first.text, first.words, first.linked) == ("one two three", 3, 2)
    assert (second.text, second.linked) == ("four", 0)


def test_every_row_has_a_text(spark):
    long_page = "<article>" + "<p>word</p>" * 50_000 + "</article>"
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p>x"), (3, "u", "<p>x"), (None, "u", long_page)]
    table = spark.createDataFrame([(*r, "old", 5) for r in rows], "page_id long, url string, html string, text string, place int")
    found = extract_main_text(table)
    assert found.columns == ["page_id", "url", "place", "text"]
    texts = sorted(((r.page_id or 0, r.text) for r in found.collect()))
    assert texts == [(0, "\n".join(["word"] * 50_000)), (1, ""), (2, ""), (3, "x"), (3, "x")]
    assert extract_main_text(table.limit(0)).collect() == []
