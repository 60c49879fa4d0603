"""Redirect chains and the link graph against brute-force computations in Python."""

from __future__ import annotations

import os

import numpy as np
import pytest

from linkcorpus.operators import graph, pages, redirects
from linkcorpus.plans import corpus, jobs
from linkcorpus.sources.tables import WIKI_PAGES, read_table

P = "https://en.wikipedia.org/wiki/"


def walk(table: dict, source: str):
    seen, cur, hops = {source}, table[source], 1
    while cur in table:
        if cur in seen:
            return None, None
        seen.add(cur)
        cur, hops = table[cur], hops + 1
    return cur, hops


def test_closure_and_cycles_on_made_up_chains(spark):
    # Made-up redirect graph: a long chain, a self-loop, a 3-cycle with a tail, a fragment target.
    chain = [(f"c{i}", f"c{i + 1}") for i in range(40)]
    rows = chain + [("s", "s"), ("x", "y"), ("y", "z"), ("z", "x"), ("t", "x"), ("f", "c0#h")]
    df = spark.createDataFrame(rows, "source string, target string")
    table = dict(rows)
    got = {r.source: (r.final_target, r.hops, r.cyclic) for r in redirects.redirect_closure(df).collect()}
    for s in table:
        final, hops = walk(table, s)
        assert got[s] == (final, hops, final is None), s
    cycles = sorted((tuple(r.members), r.size) for r in redirects.redirect_cycles(df).collect())
    assert cycles == [(("s",), 1), (("x", "y", "z"), 3)]


def test_closure_on_snapshot(spark, data_dir):
    wiki = read_table(spark, os.path.join(data_dir, "sf0.01"), "wiki_pages")
    r = pages.redirect_table(wiki)
    table = {x.source: x.target for x in r.collect()}
    got = {x.source: (x.final_target, x.hops) for x in redirects.redirect_closure(r).collect()}
    assert got == {s: walk(table, s) for s in table}
    double = {x.source: x.next_target for x in redirects.double_redirects(r).collect()}
    assert double == {s: table[t] for s, t in table.items() if t in table}


def test_reciprocal_links_keep_the_counts_of_both_directions(spark):
    edges = spark.createDataFrame([(1, 2, 5), (2, 1, 3), (3, 1, 4), (2, 2, 9)], "src_page_id long, dst_page_id long, mentions long")
    assert [tuple(r) for r in graph.reciprocal_links(edges).collect()] == [(1, 2, 5, 3)]


def test_graph_jobs_match_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    wiki = read_table(spark, folder, "wiki_pages")
    page_rows = wiki.collect()
    min_id = {}
    for p in page_rows:
        min_id[p.title] = min(min_id.get(p.title, p.page_id), p.page_id)
    resolved = jobs.resolve_redirects(spark, folder).collect()
    want = {}
    for m in resolved:
        if not m.target.startswith(P):
            continue
        title = m.target[len(P):].split("#", 1)[0]
        if title in min_id:
            key = (m.page_id, min_id[title])
            want[key] = want.get(key, 0) + 1
    edges_df = jobs.link_graph_edges(spark, folder)
    edges = {(r.src_page_id, r.dst_page_id): r.mentions for r in edges_df.collect()}
    assert edges == want

    articles = {r.page_id for r in jobs.select_articles(spark, folder).collect()}
    aedges = {(s, d) for (s, d) in edges if s != d and s in articles and d in articles}
    orphans = {r.page_id for r in graph.orphan_articles(jobs.select_articles(spark, folder), edges_df).collect()}
    assert orphans == articles - {d for _, d in aedges}
    recip = {tuple(r) for r in graph.reciprocal_links(edges_df).collect()}
    assert recip == {(a, b, edges[a, b], edges[b, a]) for (a, b) in edges if a < b and (b, a) in edges}
    assert {r.page_id: r.mentions for r in graph.self_links(edges_df).collect()} == {s: m for (s, d), m in edges.items() if s == d}

    # Components by union-find.
    parent = {a: a for a in articles}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for s, d in aedges:
        ra, rb = find(s), find(d)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for a in articles:
        groups.setdefault(find(a), []).append(a)
    want_comp = {a: (min(g), len(g)) for g in groups.values() for a in g}
    got_comp = {r.page_id: (r.component, r.size) for r in graph.link_components(jobs.select_articles(spark, folder), edges_df).collect()}
    assert got_comp == want_comp

    # PageRank by dense power iteration.
    ids = sorted(articles)
    idx = {a: i for i, a in enumerate(ids)}
    n = len(ids)
    out = {}
    for s, d in aedges:
        out.setdefault(s, []).append(d)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n + 0.85 * sum(rank[idx[a]] for a in ids if a not in out) / n)
        for s, ds in out.items():
            for d in ds:
                new[idx[d]] += 0.85 * rank[idx[s]] / len(ds)
        if np.abs(new - rank).sum() < 1e-15:
            rank = new
            break
        rank = new
    got_rank = {r.page_id: r.rank for r in graph.article_pagerank(jobs.select_articles(spark, folder), edges_df).collect()}
    assert set(got_rank) == set(ids)
    for a in ids:
        assert got_rank[a] == pytest.approx(rank[idx[a]], rel=1e-3)
    assert sum(got_rank.values()) == pytest.approx(1.0, rel=1e-6)


def test_multi_hop_follows_chains(spark):
    rows = [
        (1, "A", "0", "B", None, 1, None),
        (2, "B", "0", "C", None, 2, None),
        (3, "C", "0", None, "end", 3, None),
        (4, "X", "0", "Y", None, 4, None),
        (5, "Y", "0", "X", None, 5, None),
        (6, "L", "0", None, "[[A]] [[X]] [[B]]", 6, None),
    ]
    wiki = spark.createDataFrame(rows, WIKI_PAGES)
    got = {r.page_id: [l.target for l in r.links] for r in corpus.multi_hop_corpus(wiki).collect()}
    assert got == {6: [P + "C", P + "Y", P + "C"]}
