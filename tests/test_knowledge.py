"""Facts, names, phrases and relations taken from the corpus, against plain versions of each."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from linkcorpus.functions.links import LINK_TYPE
from linkcorpus.operators import links, phrases, related
from linkcorpus.operators.pages import redirect_table, select_articles
from linkcorpus.plans import corpus
from linkcorpus.sources.tables import WIKI_PAGES, read_table

P = "https://en.wikipedia.org/wiki/"


def plain_probability(articles) -> set:
    """Every phrase tried at every place of every text."""
    linked = {r.page_id: {r.text[l.start : l.stop] for l in r.links if l.target.startswith(P)} for r in articles}
    word = lambda c: c.isalpha() or c.isdecimal()
    every = {a for found in linked.values() for a in found if any(map(word, a))}
    counts = {a: [0, 0] for a in every}
    for r in articles:
        text = r.text
        for phrase in every:
            at = text.find(phrase)
            while at >= 0 and ((at and word(text[at - 1])) or word(text[at + len(phrase) :][:1] or " ")):
                at = text.find(phrase, at + 1)
            counts[phrase][0] += phrase in linked[r.page_id]
            counts[phrase][1] += phrase in linked[r.page_id] or at >= 0
    return {(a, n, m, n / m) for a, (n, m) in counts.items()}


def test_anchor_link_probability_on_whole_articles(spark, data_dir):
    articles = corpus.build_articles(read_table(spark, os.path.join(data_dir, "sf0.001"), "wiki_pages")).cache()
    found = phrases.anchor_link_probability(articles)
    assert {tuple(r) for r in found.collect()} == plain_probability(articles.collect())
    articles.unpersist()


@pytest.mark.parametrize("bits", [6, 27])
def test_anchor_link_probability_of_odd_phrases(spark, bits):
    # With 64 bits nearly every window passes the filter, and the result stays the same.
    long = "a phrase of many words, " * 5 + "end"
    rows = [
        (1, f"New York. {long} x", [(P + "a", 0, 8), (P + "b", 10, 10 + len(long))]),
        (2, f"New Yorker in New York? {long}s and {long}", [("host/x", 0, 3)]),
        (3, "(a) -- 東京 b_c New York", [(P + "a", 0, 3), (P + "a", 4, 6), (P + "t", 7, 9), (P + "c", 10, 11)]),
        (4, "x(a) (a)y 東京都 b_c", []),
        (5, "", []),
    ]
    articles = spark.createDataFrame(rows, f"page_id long, text string, links {LINK_TYPE}")
    found = {tuple(r) for r in phrases.anchor_link_probability(articles, bits=bits).collect()}
    assert found == plain_probability(articles.collect()) and len(found) == 5
    assert phrases.anchor_link_probability(articles.limit(0)).count() == 0


@pytest.mark.parametrize("many_links", [2, 8, 1000])
def test_related_articles(spark, many_links):
    rng = random.Random(3)
    edges = {(rng.randrange(60), rng.randrange(60)) for _ in range(250)} | {(90, n) for n in range(40)} | {(91, n) for n in range(20, 60)}
    edges = sorted((a, b) for a, b in edges if a != b)
    linkers = defaultdict(set)
    for a, b in edges:
        linkers[b].add(a)
    expected = set()
    for one in linkers:
        near = [(len(s := linkers[one] & linkers[b]) / len(linkers[one] | linkers[b]), len(s), b) for b in linkers if b != one]
        best = sorted((x for x in near if x[1]), key=lambda x: (-x[0], -x[1], x[2]))[:10]
        expected |= {(one, rank + 1, b, shared, similarity) for rank, (similarity, shared, b) in enumerate(best)}
    found = related.related_articles(spark.createDataFrame(edges, "src long, dst long"), many_links=many_links)
    assert {tuple(r) for r in found.collect()} == expected


def plain_facts(page_id: int, text: str) -> dict:
    found, pos, i = {}, 0, 0
    while (start := text.find("{{", i)) >= 0:
        depth, end = 0, start
        while end < len(text) and (depth or end == start):
            depth += {"{": 1, "}": -1}.get(text[end], 0)
            end += 1
        if depth:
            break
        inside, i = text[start + 2 : end - 2], end
        if not inside.strip().lower().startswith("infobox"):
            continue
        pieces, at = [""], ""
        for c in inside:
            outside = at.count("{") == at.count("}") and at.count("[") == at.count("]")
            at += c
            if c == "|" and outside:
                pieces.append("")
            elif c == "=" and outside and "\0" not in pieces[-1]:
                pieces[-1] += "\0"
            else:
                pieces[-1] += c
        for piece in pieces[1:]:
            name, equals, value = piece.partition("\0")
            if equals and name.strip():
                found[page_id, pos, pieces[0].replace("\0", "=").strip(), name.strip()] = value.strip()
        pos += 1
    return found


def test_entity_dictionary(spark):
    rows = [
        (1, "New_York", "0", None, "[[Paris|the city]] [[NY]] [[Big_Apple|NY]] [[NY#x|NY]] [[Portal:NY|p]] [[No|NY]] [http://e.org NY]"),
        (2, "Paris", "0", None, "[[NY| NY]] [[Paris|NY]] [[Talk:Paris|t]]"),
        (3, "NY", "0", " new York", None),
        (4, "Portal:NY", "4", "New York", None),
        (5, "Lost", "0", "Nowhere", None),
        (6, "Paris", "0", None, "twin"),
        (7, "Talk:Paris", "1", None, "talk"),
        (8, "Deep", "0", "New York#History", None),
    ]
    pages = spark.createDataFrame([(i, t, ns, r, w, i, None) for i, t, ns, r, w in rows], WIKI_PAGES)
    mentions = links.link_mentions(corpus.build_articles(pages), anchors=True)
    resolved = links.resolve_redirects(mentions, redirect_table(pages))
    found = {(r.name, r.page_id): (r.is_title, r.is_redirect, r.mentions, r.share) for r in links.entity_dictionary(resolved, pages).collect()}
    assert found == {
        ("New York", 1): (True, False, 0, None),
        ("Paris", 2): (True, False, 0, None),
        ("Paris", 6): (True, False, 0, None),
        ("NY", 1): (False, True, 2, 2 / 3),
        ("NY", 2): (False, False, 1, 1 / 3),
        ("Deep", 1): (False, True, 0, None),
        ("the city", 2): (False, False, 1, 1.0),
        ("p", 1): (False, False, 1, 1.0),
    }
    shares = Counter()
    for (name, _), (*_, share) in found.items():
        shares[name] += share or 0
    assert all(total in (0, 1) for total in shares.values())
