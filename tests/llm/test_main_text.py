"""Article text of pages without an article element, on pages made up for these tests."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from linkcorpus.llm import main_text

LONG = "A sentence of the article, which has commas, words and some length to it. "
MENU = "<div class='menu'><ul><li><a href='/'>Home</a></li></ul></div>"


def page(body: str) -> str:
    return f"<html><body>{MENU}<div class='text'>{body}</div><div class='footer'>Imprint</div></body></html>"


def test_named_headings_and_words_stay():
    body = f"<h1 class='page-header'>Title</h1><p>{LONG * 3}</p><h2 class='section-header'>Part</h2><p>One <span class='search-hit'>marked</span> word. {LONG}</p>"
    found = main_text.article_text(page(body))
    assert found == " ".join(f"Title {LONG * 3} Part One marked word. {LONG}".split())


def test_short_sections_stay():
    parts = [LONG * 8, "Short.", LONG * 2, "<h2>End</h2><p>Done.</p>"]
    body = "".join(f"<section><p>{p}</p></section>" if "<" not in p else f"<section>{p}</section>" for p in parts)
    found = main_text.article_text(page(body))
    assert found == " ".join(f"{LONG * 8} Short. {LONG * 2} End Done.".split())


def test_deeply_nested_cells_take_no_time():
    html = "<html><body>" + "<table><tr><td>x, y" * 8000
    start = time.perf_counter()
    assert main_text.article_text(html).count("x, y") == 8000
    assert time.perf_counter() - start < 5


def test_pages_as_a_table(spark):
    rows = [(1, "u", page(f"<p>{LONG}</p>")), (1, "u", page(f"<p>{LONG}</p>")), (2, None, None), (3, "u", ""), (None, "v", "plain &amp; simple")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({"text": F.lit(1), "n_chars": F.lit(1)})
    found = main_text.extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    texts = sorted((r.page_id or 0, r.text, r.n_chars) for r in found.collect())
    assert texts == [(0, "plain & simple", 14), (1, LONG.strip(), len(LONG.strip())), (1, LONG.strip(), len(LONG.strip())), (2, "", 0), (3, "", 0)]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
