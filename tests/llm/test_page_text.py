"""Main text of made-up pages: markup that authors may leave out, odd rows, and titles inside an article's header."""

import pytest

from tidemark.llm.page_text import extract_main_text, main_text

LONG = "A long sentence of plain running text that says several different things about rivers and bridges. " * 2
TEXT = LONG.strip()


@pytest.mark.parametrize("html, expected", [
    (f"<html><head><title>T</title><meta charset=utf-8><body><p>{LONG}", TEXT),
    (f'<body><form id="f"><div class="menu"><a href="/">Home</a></div><div><p>{LONG}</p><p>{LONG}</p></div></form>', f"{TEXT}\n\n{TEXT}"),
    (f"<body><form><article><p>{LONG}</p></article><p>{LONG}</p><nav>Home</nav></form>", f"{TEXT}\n\n{TEXT}"),
    (f"<article><p>{LONG}</p><form><p>{LONG}</p></form></article>", TEXT),
    (f"<body><p>{LONG}</p><p>{LONG}</p><form><p>{LONG}</p></form>", f"{TEXT}\n\n{TEXT}"),
    (f"<article><svg /><p>{LONG}</p></article>", TEXT),
    (f"<article><svg><svg><text>x</text></svg><text>y</text></svg><p>{LONG}</p></article>", TEXT),
    (f"<article><button>Go<p>{LONG}</p></article>", f"Go\n\n{TEXT}"),
    (f"<article><button><b>Go</b></button><p>{LONG}</p><button>Stop</button></article>", TEXT),
    (f'<article><header class="entry-header"><h1>Rivers</h1></header><p>{LONG}</p></article>', f"Rivers\n\n{TEXT}"),
    (f'<div class="header">Site</div><article><p>{LONG}</p></article>', TEXT),
    (f'<article><section class="related-work"><p>{LONG}</p></section><div class="related-posts"><p>More</p></div></article>', TEXT),
    (f'<article><h2 id="search">Search</h2><p>{LONG}</p><div id="search">Find</div></article>', f"Search\n\n{TEXT}"),
    (f'<article><p>{LONG}</p><section id="comments"><p>{LONG}</p></section></article>', TEXT),
    ("<script>" + "x" * 100, ""),
])
def test_main_text(html, expected):
    assert main_text(html) == expected


def test_long_page_without_an_article():
    page = "".join(f"<div><p>{LONG if i % 3 else '<a href=/>Buy now</a>'}</p></div>" for i in range(9000))
    assert main_text(page) == "\n\n".join([TEXT] * 6000)


def test_pages_as_a_table(spark):
    page = f"<article><p>{LONG}</p></article>"
    rows = [(1, "a", page, "x", 0), (1, "a", page, "x", 0), (2, None, None, "x", 0), (None, "b", "", "x", 0), (3, "c", f"<p>{LONG * 5000}</p>", "x", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    result = extract_main_text(pages)
    assert result.columns == ["page_id", "url", "text", "n_chars"]
    got = sorted((r.page_id or 0, r.url, r.text, r.n_chars) for r in result.collect() if r.page_id != 2)
    long = (LONG * 5000).strip()
    assert got == [(0, "b", "", 0), (1, "a", TEXT, len(TEXT)), (1, "a", TEXT, len(TEXT)), (3, "c", long, len(long))]
    assert result.where("page_id = 2 AND url IS NULL AND text = '' AND n_chars = 0").count() == 1
    assert extract_main_text(pages.limit(0)).count() == 0
