"""Link and redirect reports, records and HTML anchors against brute-force Python."""

from __future__ import annotations

import json
import math
import os
import re
from linkcorpus.operators import links, pages
from linkcorpus.plans import jobs
from linkcorpus.plans.refresh import corpus_diff


def test_records_round_trip(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    built = {r.page_id: r for r in jobs.build_articles(spark, folder).collect()}
    records = jobs.to_records(spark, folder).collect()
    assert len(records) == len(built)
    for r in records:
        rec = json.loads(r.record)
        b = built[r.page_id]
        assert set(rec) == {"title", "text", "links"}
        assert rec["title"] == b.title and rec["text"] == b.text
        assert rec["links"] == [{"target": l.target, "start": l.start, "stop": l.stop} for l in b.links]


def test_template_usage(spark):
    # Made-up wikitext: nested, unclosed and triple braces, a parser function, repeated uses.
    rows = [(1, "{{cite web |a={{Cite_web}}}} {{{x}}} {{#if:a}}"), (2, "{{ cite web_ <!-- c -->}} {{ {{open"), (3, "none")]
    df = spark.createDataFrame(rows, "page_id long, text string")
    got = {tuple(r) for r in pages.template_usage_counts(df).collect()}
    assert got == {("Cite_web", 3, 2), ("Open", 1, 1)}


def test_corpus_diff(spark):
    schema = "page_id long, title string, text string, links array<struct<target:string,start:int,stop:int>>"
    old = spark.createDataFrame([(1, "A", "x", []), (2, "B", "y", [("t", 0, 1)]), (3, "C", "z", [])], schema)
    new = spark.createDataFrame([(1, "A", "x", []), (2, "B2", "y", [("u", 0, 1)]), (4, "D", "w", [])], schema)
    got = {r.page_id: tuple(r)[1:] for r in corpus_diff(old, new).collect()}
    assert got == {
        2: ("changed", ["title", "links"], "B", "B2"),
        3: ("removed", [], "C", None),
        4: ("added", [], None, "D"),
    }
