"""Streams over small edit logs made up for these tests, against results worked out by hand."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from linkcorpus.sources.tables import PAGE_EDITS, WIKI_PAGES
from linkcorpus.streaming import edits as streams
from linkcorpus.streaming.shards import read_shard_stream, start_shard_corpus
from linkcorpus.streaming.versions import list_children, read_pages, replace_pages

P = "https://en.wikipedia.org/wiki/"
START = datetime(2026, 11, 1, 10)


def event(event_id, hours, action, page_id, title, text=None, redirect=None, user="Ann", ns="0"):
    at = START + timedelta(hours=hours)
    return {
        "event_id": event_id, "event_ts": at, "logged_ts": at, "action": action, "page_id": page_id, "title": title,
        "wikitext": text, "redirect": redirect, "user_name": user, "ns": ns, "rev_id": event_id, "minor": False,
    }


@pytest.fixture
def run(spark, scratch_dir):
    """Land batches of events one by one and restart the stream for each."""

    def run(start, *batches):
        names = spark.createDataFrame([], PAGE_EDITS).columns
        for batch in batches:
            spark.createDataFrame([tuple(e.get(n) for n in names) for e in batch], PAGE_EDITS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
            query = start(streams.read_edit_stream(spark, f"{scratch_dir}/in"), f"{scratch_dir}/checkpoint")
            query.awaitTermination()
            assert query.exception() is None

    return run


def test_one_page_rewrites_one_bucket(spark, scratch_dir):
    table, rows = f"{scratch_dir}/t", spark.createDataFrame([(n, "a") for n in range(500)], "page_id long, text string")
    replace_pages(table, 0, rows.select("page_id"), rows)
    one = rows.where("page_id = 7")
    replace_pages(table, 1, one.select("page_id"), one.limit(0))
    assert len([b for b in list_children(spark, f"{table}/v=1") if b.startswith("bucket=")]) == 1
    assert {r.page_id for r in read_pages(spark, table).collect()} == set(range(500)) - {7}
    assert read_pages(spark, table, below=1).count() == 500
    # A bucket that loses its only page stays empty.
    lone = f"{scratch_dir}/lone"
    replace_pages(lone, 0, one.select("page_id"), one)
    replace_pages(lone, 1, one.select("page_id"), one.limit(0))
    assert read_pages(spark, lone).count() == 0


def test_a_bucket_is_written_as_one_file(spark, scratch_dir):
    rows = spark.range(0, 2000, 1, 8).select(F.col("id").alias("page_id"), F.lit("a").alias("text"))
    replace_pages(f"{scratch_dir}/t", 0, rows.select("page_id"), rows)
    assert {len(glob.glob(f"{folder}/*.parquet")) for folder in glob.glob(f"{scratch_dir}/t/v=0/bucket=*")} == {1}
    assert read_pages(spark, f"{scratch_dir}/t").count() == 2000


def test_waiting_shards_are_converted_together(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    for n in range(3):
        page = f"<page><title>T{n}</title><ns>0</ns><id>{n}</id><revision><text>see [[x]]</text></revision></page>"
        with open(f"{scratch_dir}/in/{n}.xml", "w") as f:
            f.write(f"<mediawiki>{page}</mediawiki>")
    query = start_shard_corpus(read_shard_stream(spark, f"{scratch_dir}/in"), f"{scratch_dir}/out", f"{scratch_dir}/bad", f"{scratch_dir}/checkpoint")
    query.awaitTermination()
    assert len(glob.glob(f"{scratch_dir}/out/batch=*")) == 1
    assert {r.title for r in spark.read.json(f"{scratch_dir}/out").collect()} == {"T0", "T1", "T2"}


def test_redirects_follow_the_edits(spark, run, scratch_dir):
    snapshot = spark.createDataFrame(
        [(1, "NY", "0", "New York", None, 1, START), (2, "Old", "0", "Paris", None, 2, START), (3, "Town", "0", None, "text", 3, START)], WIKI_PAGES
    )
    table = f"{scratch_dir}/redirects"
    run(
        lambda s, ck: streams.start_redirect_table(s, snapshot, table, ck),
        [event(10, 5, "edit", 1, "NY", "now a page"), event(11, 6, "create", 4, "La ville", None, "Paris")],
        # The edit of NY is older than the one before it and changes nothing.
        [event(12, 2, "edit", 1, "NY", None, "Late"), event(13, 8, "move", 2, "New name"), event(11, 6, "create", 4, "La ville", None, "Paris")],
        [event(14, 9, "delete", 4, "La ville"), event(15, 9, "edit", 3, "Town", None, "city")],
    )
    found = {(r.source, r.target) for r in streams.read_redirects(spark, table).collect()}
    assert found == {(P + "New_name", P + "Paris"), (P + "Town", P + "City")}
    assert read_pages(spark, table).where("e.wikitext is not null or s.wikitext is not null").count() == 0


def test_corpus_follows_the_edits(spark, run, scratch_dir):
    table = f"{scratch_dir}/corpus"
    run(
        lambda s, ck: streams.start_corpus_from_edits(s, f"{scratch_dir}/state", table, ck),
        [event(1, 1, "create", 1, "A page", "see [[b]]"), event(2, 1, "create", 2, "B", "gone"), event(3, 1, "create", 3, "C", "old")],
        [event(4, 2, "move", 1, "New A"), event(5, 2, "delete", 2, "B"), event(6, 3, "edit", 3, "C", "'''new'''"), event(7, 1, "edit", 3, "C", "late")],
    )
    found = {(r.page_id, r.title, r.text, len(r.links)) for r in read_pages(spark, table).collect()}
    assert found == {(1, "New_A", "see b", 1), (3, "C", "new", 0)}


def test_hours_are_written_once_when_final(spark, run, scratch_dir):
    out = f"{scratch_dir}/hours"
    run(
        lambda s, ck: streams.start_hourly_counts(s, out, ck),
        [event(1, 0, "edit", 1, "A"), event(2, 0.5, "edit", 1, "A", user="192.0.2.7"), event(2, 0.5, "edit", 1, "A", user="192.0.2.7")],
        [event(3, 60, "create", 5, "T", ns="1"), event(4, 0.2, "restore", 2, "B", user=None), event(5, 60.9, "protect", 5, "T", ns="1")],
        [event(6, 200, "edit", 1, "A")],
    )
    rows = [(r.window_start, r.ns, r.edits, r.pages, r.anonymous) for r in spark.read.parquet(out).collect()]
    assert sorted(rows) == [(START, "0", 3, 2, 2), (START + timedelta(hours=60), "1", 1, 1, 0)]


def test_records_count_each_event_once(spark, run, scratch_dir):
    out = f"{scratch_dir}/records"
    run(
        lambda s, ck: streams.start_edit_records(s, out, ck),
        [event(1, 1, "create", 1, "A b", "== T ==\n[[x]]"), event(2, 1, "edit", 2, "R", "#REDIRECT", "A"), event(3, 1, "edit", 3, "Talk:x", "t", ns="1")],
        [event(1, 1, "create", 1, "A b", "== T ==\n[[x]]"), event(4, 2, "delete", 1, "A b")],
    )
    assert [(r.event_id, r.title, r.text) for r in spark.read.parquet(out).collect()] == [(1, "A_b", "T\nx")]
