"""The edit log jobs against a sequential replay of the events in plain Python."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timezone

import duckdb
import pytest

from linkcorpus.operators import edits as ed
from linkcorpus.sources.tables import read_table


def replay(pages, events):
    """Apply events one by one in (event_ts, event_id) order; returns final pages and title versions."""
    state = {p.page_id: dict(title=p.title, ns=p.ns, redirect=p.redirect, wikitext=p.wikitext, rev_id=p.rev_id, rev_ts=p.rev_ts) for p in pages}
    versions = {pid: [[s["title"], None, None]] for pid, s in state.items()}
    for e in sorted(events, key=lambda e: (e.event_ts, e.event_id)):
        pid, title = e.page_id, (e.title or "").replace(" ", "_")
        cur = state.get(pid)
        vs = versions.setdefault(pid, [])
        if e.action in ("create", "edit", "restore"):
            state[pid] = dict(
                title=title, ns=e.ns, redirect=e.redirect,
                wikitext=None if e.redirect is not None else e.wikitext, rev_id=e.rev_id, rev_ts=e.event_ts,
            )
            if cur is None:
                vs.append([title, e.event_ts, None])
            elif cur["title"] != title:
                vs[-1][2] = e.event_ts
                vs.append([title, e.event_ts, None])
        elif e.action == "move" and cur is not None:
            if cur["title"] != title:
                vs[-1][2] = e.event_ts
                vs.append([title, e.event_ts, None])
            cur["title"] = title
        elif e.action == "delete" and cur is not None:
            vs[-1][2] = e.event_ts
            del state[pid]
    return state, versions


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    pages = read_table(spark, folder, "wiki_pages")
    events = ed.edit_dedup(read_table(spark, folder, "page_edits"))
    return folder, pages, events


def test_dedup_keeps_one_row_per_event(tables):
    _, _, events = tables
    rows = events.collect()
    assert len(rows) == len({r.event_id for r in rows})


def test_latest_state_matches_replay(tables):
    _, pages, events = tables
    want, _ = replay(pages.collect(), events.collect())
    got = {r.page_id: r.asDict() for r in ed.latest_page_state(pages, events).collect()}
    assert set(got) == set(want)
    for pid, row in got.items():
        for k, v in want[pid].items():
            assert row[k] == v, (pid, k)


def test_latest_state_keeps_texts_out_of_aggregates(tables):
    folder, pages, _ = tables
    raw = read_table(pages.sparkSession, folder, "page_edits")
    state = ed.latest_page_state(pages, raw)
    plan = state._jdf.queryExecution().optimizedPlan().toString()
    # Only the texts that win, one row per event, are ever grouped.
    assert not [line for line in plan.splitlines() if "Aggregate [page_id" in line and "wikitext#" in line]
    assert sorted(state.select("page_id", "rev_id").collect()) == sorted(
        ed.latest_page_state(pages, ed.edit_dedup(raw)).select("page_id", "rev_id").collect()
    )


@pytest.mark.parametrize("bucket", ["hour", "year"])
def test_title_versions_match_replay(tables, bucket):
    _, pages, events = tables
    _, want = replay(pages.collect(), events.collect())
    flat = sorted((pid, t, f or datetime.min.replace(tzinfo=None), to) for pid, vs in want.items() for t, f, to in vs)
    got = sorted(
        (r.page_id, r.title, r.valid_from or datetime.min.replace(tzinfo=None), r.valid_to)
        for r in ed.title_versions(pages, events, bucket).collect()
    )
    assert got == flat


@pytest.mark.parametrize("bucket", ["hour", "year"])
def test_revision_chain_breaks_match_replay(tables, bucket):
    _, pages, events = tables
    snap = {p.page_id: p.rev_id for p in pages.collect()}
    last = {}
    want = set()
    for e in sorted((e for e in events.collect() if e.rev_id is not None), key=lambda e: (e.event_ts, e.event_id)):
        expected = last.get(e.page_id, snap.get(e.page_id))
        if e.parent_rev_id != expected:
            want.add((e.event_id, e.page_id, e.parent_rev_id, expected))
        last[e.page_id] = e.rev_id
    got = {tuple(r) for r in ed.revision_chain_breaks(pages, events, bucket).collect()}
    assert got == want


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("page_edits", "wiki_pages", "namespaces"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize(
    "sql,job",
    [
        (ed.LATE_EDITS_SQL, lambda p, e: ed.late_edits(e)),
        (ed.MOST_EDITED_PAGES_SQL, lambda p, e: ed.most_edited_pages(e)),
        (ed.EDIT_DEDUP_SQL, lambda p, e: e),
        (ed.LARGE_REMOVALS_SQL, ed.large_removals),
    ],
)
def test_edit_jobs_match_sql(tables, sql, job):
    folder, pages, events = tables
    con = _duck(folder)
    want = sorted(tuple(_norm(v) if not isinstance(v, list) else tuple(v) for v in r) for r in con.execute(sql).fetchall())
    got = sorted(
        tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in job(pages, events).collect()
    )
    assert got == want


def test_stored_corpus_updated_in_place_equals_full_rebuild(spark, tables, scratch_dir):
    from linkcorpus.plans import corpus, refresh
    from linkcorpus.streaming.versions import read_pages

    _, pages, events = tables
    articles, records = f"{scratch_dir}/articles", f"{scratch_dir}/corpus"
    refresh.store_corpus(pages, articles, records)
    assert sorted(read_pages(spark, records).collect()) == sorted(corpus.page_table_to_corpus(pages).collect())
    for _ in range(2):  # an update that is repeated changes nothing more
        current = refresh.update_stored_corpus(pages, events, articles, records, 1)
    assert sorted(read_pages(spark, records).collect()) == sorted(corpus.page_table_to_corpus(current).collect())
    # Neither the first version nor the update scatters a bucket over many files.
    folders = glob.glob(f"{scratch_dir}/*/v=*/bucket=*")
    assert {len(glob.glob(f"{folder}/*.parquet")) for folder in folders} == {1}
