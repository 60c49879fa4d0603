"""Page-table reports, dump audits and estimates against SQL and plain-Python checks."""

from __future__ import annotations

import math
import os
import xml.etree.ElementTree as ET

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from linkcorpus.operators import pages, sketches
from linkcorpus.plans import corpus, jobs
from linkcorpus.sources.dump import parse_elements
from linkcorpus.sources.tables import read_table


def _duck(folder):
    con = duckdb.connect()
    for name in ("wiki_pages", "namespaces", "page_edits", "dump_pages", "dump_shards"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _rows(rows):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "sql,job",
    [
        (pages.SELECT_ARTICLES_SQL, jobs.select_articles),
        (pages.TITLE_COLLISIONS_SQL, jobs.title_collisions),
        (pages.NAMESPACE_PAGE_COUNTS_SQL, jobs.namespace_page_counts),
    ],
)
def test_page_jobs_match_sql(spark, data_dir, table, sql, job):
    folder = os.path.join(data_dir, table)
    assert _rows(job(spark, folder).collect()) == _rows(_duck(folder).execute(sql).fetchall())


def _element_problem(xml: str):
    try:
        e = ET.fromstring(xml)
    except ET.ParseError:
        return "xml"
    title, ns, pid = e.find("title"), e.find("ns"), e.find("id")
    if title is None or not title.text or ns is None or not ns.text or pid is None or not (pid.text or "").isdigit():
        return "fields"
    return None


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_quarantine_and_shard_audit(spark, data_dir, table):
    folder = os.path.join(data_dir, table)
    rows = read_table(spark, folder, "dump_pages").dropDuplicates(["shard", "offset"]).collect()
    bad = {(r.shard, r.offset) for r in rows if _element_problem(r.xml)}
    got = {(r.shard, r.offset) for r in jobs.page_parse_quarantine(spark, folder).collect()}
    assert got == bad
    listing = {r.shard: r for r in read_table(spark, folder, "dump_shards").collect()}
    report = {r.shard: r for r in jobs.dump_shard_audit(spark, folder).collect()}
    assert set(report) == set(listing) | {r.shard for r in rows}
    for shard, rep in report.items():
        mine = [r for r in rows if r.shard == shard]
        assert rep.listed == (shard in listing) and rep.present == bool(mine)
        assert rep.elements == len(mine)
        assert rep.malformed == sum(1 for r in mine if _element_problem(r.xml))
        assert rep.repeated == len(mine) - len({r.xml for r in mine})
        lo_hi = (listing[shard].first_page_id, listing[shard].last_page_id) if shard in listing else None
        oor = 0
        for r in mine:
            if lo_hi and not _element_problem(r.xml):
                pid = int(ET.fromstring(r.xml).find("id").text)
                oor += not (lo_hi[0] <= pid <= lo_hi[1])
        assert rep.out_of_range == oor


def test_parse_pages_fields(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = read_table(spark, folder, "dump_pages").collect()
    got = sorted(tuple(r) for r in jobs.parse_pages(spark, folder).collect())
    want = []
    for r in rows:
        if _element_problem(r.xml):
            continue
        e = ET.fromstring(r.xml)
        red = e.find("redirect")
        redirect = None if red is None else red.get("title")
        revs = e.findall("revision")
        text = revs[0].findtext("text") if revs else None
        want.append((int(e.findtext("id")), e.findtext("title").replace(" ", "_"), e.findtext("ns"), redirect,
                     None if redirect is not None or not text else text))
    assert got == sorted(want)


def test_dump_accounting_adds_up(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = jobs.dump_corpus_accounting(spark, folder).collect()
    per_shard = dict(_duck(folder).execute("SELECT shard, count(*) FROM dump_pages GROUP BY shard").fetchall())
    assert {s: sum(r.elements for r in got if r.shard == s) for s in per_shard} == per_shard
    total = lambda outcome: sum(r.elements for r in got if r.outcome == outcome)
    assert total("malformed") == jobs.page_parse_quarantine(spark, folder).count()
    elements = parse_elements(read_table(spark, folder, "dump_pages")).where("reason is null").dropDuplicates(["xml_hash"])
    assert total("published") == corpus.page_table_to_corpus(elements).count()
    assert total("redirect") == elements.where("redirect is not null").count()


def test_sample_is_stable_and_sized(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    built = corpus.build_articles(read_table(spark, folder, "wiki_pages"))
    n = built.count()
    a = sorted(r.page_id for r in sketches.sample_articles(built, 0.01, 7).collect())
    b = sorted(r.page_id for r in sketches.sample_articles(built.repartition(5), 0.01, 7).collect())
    assert a == b
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    full = {r.page_id: r for r in built.collect()}
    for r in sketches.sample_articles(built, 0.01, 7).collect():
        assert r == full[r.page_id]
    assert built.where(F.col("page_id").isNull()).count() == 0
