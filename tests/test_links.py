"""Redirect resolution, regrouping and the corpus plans on small hand-made page tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linkcorpus.operators import links, pages
from linkcorpus.plans import corpus
from linkcorpus.sources.tables import WIKI_PAGES, read_table

P = "https://en.wikipedia.org/wiki/"


def page_table(spark, rows):
    """Rows of (page_id, title, ns, redirect, wikitext) as a page table."""
    full = [(pid, t, ns, r, w, pid, None) for pid, t, ns, r, w in rows]
    return spark.createDataFrame(full, WIKI_PAGES)


def corpus_of(df):
    return {r.page_id: [[l.target, l.start, l.stop] for l in r.links] for r in df.collect()}


def test_relational_edge_cases(spark):
    # Made-up pages: a two-page cycle, a fragment link, a redirect outside the
    # main namespace, a dirty redirect target, missing and external targets,
    # repeated links, a shared title and a source redirecting twice.
    t = page_table(
        spark,
        [
            (1, "A", "0", "B", None),
            (2, "B", "0", "A", None),
            (3, "Linker", "0", None, "[[A]] [[A#x]] [[Portal:Q]] [[NY]] [[Nowhere]] [http://e.org/p e] [[B]] [[B]]"),
            (4, "Portal:Q", "4", "Target", None),
            (5, "NY", "0", " new york_", None),
            (6, "Twin", "0", None, "[[C]]"),
            (7, "Twin", "0", None, "x [[D]]"),
            (8, "C", "0", "Zed", None),
            (9, "C", "0", "Yon", None),
        ],
    )
    out = corpus_of(corpus.page_table_to_corpus(t))
    assert out[3] == [
        [P + "B", 0, 1],
        [P + "A#x", 2, 5],
        [P + "Target", 6, 14],
        [P + "New_york", 15, 17],
        [P + "Nowhere", 18, 25],
        ["e.org/p", 26, 28],
        [P + "A", 29, 30],
        [P + "A", 31, 32],
    ]
    assert out[6] == [[P + "Yon", 0, 1]]
    assert out[7] == [[P + "D", 2, 3]]
    assert set(out) == {3, 6, 7}


def test_keep_unlinked_and_counts(spark):
    t = page_table(spark, [(1, "A", "0", None, "[[B]]"), (2, "B", "0", None, "plain"), (3, "C", "0", None, "{{gone}}")])
    kept = corpus_of(corpus.page_table_to_corpus(t, keep_unlinked=True))
    assert kept == {1: [[P + "B", 0, 1]], 2: [], 3: []}
    assert set(corpus_of(corpus.page_table_to_corpus(t))) == {1}


def test_resolution_changes_no_text_or_spans(spark, data_dir):
    wiki = read_table(spark, os.path.join(data_dir, "sf0.01"), "wiki_pages")
    built = {r.page_id: r for r in corpus.build_articles(wiki).collect()}
    resolved = corpus.page_table_to_corpus(wiki, keep_unlinked=True).collect()
    assert len(resolved) == len(built)
    redirects = {r.source: r.target for r in pages.redirect_table(wiki).collect()}
    for r in resolved:
        b = built[r.page_id]
        assert r.text == b.text
        assert [(l.start, l.stop) for l in r.links] == [(l.start, l.stop) for l in b.links]
        assert [l.target for l in r.links] == [redirects.get(l.target, l.target) for l in b.links]


def test_result_independent_of_partitioning(spark, data_dir):
    wiki = read_table(spark, os.path.join(data_dir, "sf0.01"), "wiki_pages")
    a = corpus.page_table_to_corpus(wiki).collect()
    b = corpus.page_table_to_corpus(wiki.repartition(3)).collect()
    assert sorted(a) == sorted(b)


def test_mentions_and_counts(spark, data_dir):
    wiki = read_table(spark, os.path.join(data_dir, "sf0.01"), "wiki_pages")
    built = corpus.build_articles(wiki)
    mentions = links.link_mentions(built, anchors=True)
    n_links = built.select(F.sum(F.size("links"))).first()[0]
    assert mentions.count() == n_links
    resolved = links.resolve_redirects(mentions, pages.redirect_table(wiki))
    assert resolved.count() == n_links
    rows = resolved.collect()
    counts = {r.target: (r.mentions, r.articles) for r in links.link_target_counts(resolved).collect()}
    for target, (m, a) in counts.items():
        assert m == sum(1 for r in rows if r.target == target)
        assert a == len({r.page_id for r in rows if r.target == target})
    top = links.top_linked_targets(links.link_target_counts(resolved)).collect()
    internal = sorted(((-a, -m, t) for t, (m, a) in counts.items() if t.startswith(P)))[:100]
    assert [(r.rank, r.target) for r in top] == [(i + 1, t) for i, (_, _, t) in enumerate(internal)]
    anchors = {(r.anchor, r.target): r.mentions for r in links.anchor_target_counts(resolved).collect()}
    assert sum(anchors.values()) == n_links


def test_redirect_table_keeps_smallest_target(spark):
    t = page_table(spark, [(1, "S", "0", "b", None), (2, "S", "3", "a x", None), (3, "T", "0", "T", None)])
    got = {r.source: r.target for r in pages.redirect_table(t).collect()}
    assert got == {P + "S": P + "A_x", P + "T": P + "T"}


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_collect_links_orders_by_position(spark, data_dir, table):
    wiki = read_table(spark, os.path.join(data_dir, table), "wiki_pages")
    built = {r.page_id: [tuple(l) for l in r.links] for r in corpus.build_articles(wiki).collect()}
    grouped = links.collect_links(links.link_mentions(corpus.build_articles(wiki))).collect()
    for r in grouped:
        assert [tuple(l) for l in r.links] == built[r.page_id]
    assert {r.page_id for r in grouped} == {k for k, v in built.items() if v}
