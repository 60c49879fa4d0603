"""Reading dump files: splitting, parsing, quarantine, the end-to-end corpus in both modes."""

from __future__ import annotations

import bz2
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from linkcorpus.plans.dump import dump_to_page_table, process_dump
from linkcorpus.plans.resume import process_dump_resumable, read_completed
from linkcorpus.sources.corpus import read_corpus
from linkcorpus.sources.dump import parse_pages, quarantine, parse_elements, scan_dump

P = "https://en.wikipedia.org/wiki/"

# A seven-page dump made up for the tests: (id, title, ns, redirect, text).
PAGES = [
    (1, "Alpha Centauri", "0", None, "'''Alpha''' is near [[the Sun|our star]] and [[Earth]]."),
    (2, "The Sun", "0", "Sun", "#REDIRECT [[Sun]]"),
    (3, "Sun", "0", None, "A star."),
    (4, "Talk:Sun", "1", None, "See [[Sun]]."),
    (5, "Sol", "0", "The Sun", "#REDIRECT [[The Sun]]"),
    (6, "Earth", "0", None, "Orbits [[Sol]]."),
    (7, "Blank", "0", None, ""),
]


def _esc(s: str) -> str:
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def page_xml(pid, title, ns, redirect, text) -> str:
    red = f'    <redirect title="{_esc(redirect)}" />\n' if redirect else ""
    body = f'      <text xml:space="preserve">{_esc(text)}</text>\n' if text else "      <text />\n"
    return (
        f"  <page>\n    <title>{_esc(title)}</title>\n    <ns>{ns}</ns>\n    <id>{pid}</id>\n{red}"
        f"    <revision>\n      <id>{900 + pid}</id>\n{body}    </revision>\n  </page>\n"
    )


def dump_text(pages) -> str:
    head = '<mediawiki xmlns="http://www.mediawiki.org/xml/export-0.10/">\n  <siteinfo><sitename>Fixture</sitename></siteinfo>\n'
    return head + "".join(page_xml(*p) for p in pages) + "</mediawiki>\n"


def write_dump(folder: str, name: str, text: str, codec: str = "plain") -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    data = text.encode("utf-8")
    if codec == "bz2":
        data = bz2.compress(data)
    elif codec == "gzip":
        data = gzip.compress(data)
    with open(path, "wb") as f:
        f.write(data)
    return path


EXPECTED_UNRESOLVED = {
    "Alpha_Centauri": ("Alpha is near our star and Earth.", [[P + "The_Sun", 14, 22], [P + "Earth", 27, 32]]),
    "Sun": ("A star.", []),
    "Earth": ("Orbits Sol.", [[P + "Sol", 7, 10]]),
}
EXPECTED_RESOLVED = {
    "Alpha_Centauri": ("Alpha is near our star and Earth.", [[P + "Sun", 14, 22], [P + "Earth", 27, 32]]),
    "Earth": ("Orbits Sol.", [[P + "The_Sun", 7, 10]]),
}


def _as_dict(df):
    return {r.title: (r.text, [[l.target, l.start, l.stop] for l in r.links]) for r in df.collect()}


@pytest.mark.parametrize("codec,name", [("plain", "d.xml"), ("gzip", "d.xml.gz"), ("bz2", "d.xml.bz2")])
def test_seven_page_dump_both_modes(spark, scratch_dir, codec, name):
    src = os.path.join(scratch_dir, "src")
    write_dump(src, name, dump_text(PAGES), codec)
    for resolve, expected in ((False, EXPECTED_UNRESOLVED), (True, EXPECTED_RESOLVED)):
        dst = os.path.join(scratch_dir, f"out-{resolve}")
        process_dump(spark, src, dst, resolve=resolve)
        assert _as_dict(read_corpus(spark, dst)) == expected
        files = [f for f in os.listdir(dst) if f.startswith("part-")]
        assert files and all(f.endswith(".gz") for f in files)
        for f in files:
            with gzip.open(os.path.join(dst, f), "rt") as fh:
                for line in fh:
                    assert set(json.loads(line)) == {"title", "text", "links"}


def test_two_shards_and_glob(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    write_dump(src, "a.xml.bz2", dump_text(PAGES[:3]), "bz2")
    write_dump(src, "b.xml.bz2", dump_text(PAGES[3:]), "bz2")
    write_dump(src, "notes.txt", "<page>ignored</page>")
    dst = os.path.join(scratch_dir, "out")
    process_dump(spark, src, dst, resolve=True, name_glob="*.bz2")
    assert _as_dict(read_corpus(spark, dst)) == EXPECTED_RESOLVED


def test_existing_output_is_refused_unless_overwrite(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    write_dump(src, "d.xml", dump_text(PAGES))
    dst = os.path.join(scratch_dir, "out")
    process_dump(spark, src, dst, resolve=False)
    with pytest.raises(Exception):
        process_dump(spark, src, dst, resolve=False)
    process_dump(spark, src, dst, resolve=True, overwrite=True)
    assert _as_dict(read_corpus(spark, dst)) == EXPECTED_RESOLVED


def test_overwrite_replaces_the_quarantine_too(spark, scratch_dir):
    src, dst, bad = (os.path.join(scratch_dir, name) for name in ("src", "out", "bad"))
    write_dump(src, "d.xml", dump_text(PAGES))
    for _ in range(2):
        dump_to_page_table(spark, src, dst, quarantine_path=bad, overwrite=True)
    with pytest.raises(FileExistsError):
        dump_to_page_table(spark, src, dst + "-new", quarantine_path=bad)
    assert not os.path.exists(dst + "-new")


def test_last_element_of_a_page_id_wins(spark, scratch_dir):
    src, dst = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    first, other = (1, "A", "0", None, "first"), (1, "A", "0", None, "other")
    write_dump(src, "d.xml", dump_text([first, other, first]))
    dump_to_page_table(spark, src, dst)
    assert [r.wikitext for r in spark.read.parquet(dst).collect()] == ["first"]


def test_split_file_loses_and_repeats_nothing(spark, scratch_dir):
    many = [(i, f"Page {i}", "0", None, f"Text {i} [[Page {i + 1}]] " + "x" * (i % 50)) for i in range(1, 3001)]
    src = os.path.join(scratch_dir, "src")
    write_dump(src, "big.xml.bz2", dump_text(many), "bz2")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 8 * 1024)
    try:
        elements = scan_dump(spark, src)
        assert elements.rdd.getNumPartitions() > 1
        ids = [r.page_id for r in parse_pages(elements).select("page_id").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(ids) == list(range(1, 3001))


# Deliberately broken page elements, made up for the tests.
BROKEN = [
    "<page><title>A & B</title><ns>0</ns><id>10</id><revision><text>x</text></revision></page>",
    "<page><title>No id</title><ns>0</ns><revision><id>3</id><text>x</text></revision></page>",
    "<page><title>Bad id</title><ns>0</ns><id>x1</id><revision><text>x</text></revision></page>",
    "<page><title>Cut</title><ns>0</ns><id>11</id><revision><text>abc",
    "<page><title>Fine</title><ns>0</ns><id>12</id><revision><id>5</id><text>ok</text></revision>"
    "<revision><id>4</id><text>older</text></revision></page>",
]


def test_quarantine_and_failfast(spark):
    rows = spark.createDataFrame([("s", i, x) for i, x in enumerate(BROKEN)], "shard string, offset long, xml string")
    parsed = parse_elements(rows)
    bad = {r.offset: r.reason for r in quarantine(parsed).collect()}
    assert set(bad) == {0, 1, 2, 3}
    good = parse_pages(rows, mode="permissive").collect()
    assert [(r.page_id, r.title, r.wikitext) for r in good] == [(12, "Fine", "ok")]
    with pytest.raises(Exception):
        parse_pages(rows).collect()


def test_page_table_keeps_later_duplicate(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    later = [(3, "Sun", "0", None, "A newer star.")]
    write_dump(src, "a.xml", dump_text(PAGES + [PAGES[0]]))
    write_dump(src, "b.xml", dump_text(later))
    dst = os.path.join(scratch_dir, "table")
    dump_to_page_table(spark, src, dst)
    rows = {r.page_id: r for r in spark.read.parquet(dst).collect()}
    assert len(rows) == 7
    assert rows[3].wikitext == "A newer star."
    assert rows[2].redirect == "Sun" and rows[2].wikitext is None
    assert rows[7].wikitext is None


def test_resumable_run_equals_one_run(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    write_dump(src, "a.xml.bz2", dump_text(PAGES[:3]), "bz2")
    write_dump(src, "b.xml.bz2", dump_text(PAGES[3:]), "bz2")
    dst = os.path.join(scratch_dir, "out")
    first = process_dump_resumable(spark, src, dst, listed=["a.xml.bz2", "b.xml.bz2", "c.xml.bz2"], batch_size=1, max_batches=1)
    assert first["processed"] == ["a.xml.bz2"] and first["missing"] == ["c.xml.bz2"]
    second = process_dump_resumable(spark, src, dst, batch_size=1)
    assert second["processed"] == ["b.xml.bz2"]
    assert _as_dict(read_completed(spark, dst)) == EXPECTED_UNRESOLVED


def test_resumed_run_publishes_an_element_of_two_shards_once(spark, scratch_dir):
    src, dst = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    write_dump(src, "a.xml.bz2", dump_text(PAGES[:3]), "bz2")
    write_dump(src, "b.xml.bz2", dump_text(PAGES[2:]), "bz2")
    write_dump(src, "c.xml.bz2", dump_text(PAGES[:1]), "bz2")
    process_dump_resumable(spark, src, dst, batch_size=2, max_batches=1)
    assert process_dump_resumable(spark, src, dst)["done"] == ["a.xml.bz2", "b.xml.bz2", "c.xml.bz2"]
    titles = sorted(r.title for r in read_completed(spark, dst).collect())
    assert titles == sorted(EXPECTED_UNRESOLVED)


def test_shards_of_one_batch_keep_their_names(spark, scratch_dir):
    src, dst = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    write_dump(os.path.join(src, "shard=x y+z"), "part-0.xml", dump_text(PAGES[:3]))
    write_dump(src, "b+c%20d.xml", dump_text(PAGES[3:]))
    done = process_dump_resumable(spark, src, dst)["done"]
    assert done == ["b+c%20d.xml", "x y+z"]
    assert _as_dict(read_completed(spark, dst)) == EXPECTED_UNRESOLVED


def test_dump_rows_parse_like_files(spark, data_dir):
    from linkcorpus.sources.tables import read_table

    rows = read_table(spark, os.path.join(data_dir, "odd"), "dump_pages")
    parsed = parse_elements(rows)
    ok = parsed.where(F.col("reason").isNull())
    assert ok.where(F.col("page_id").isNull() | F.col("title").isNull() | F.col("ns").isNull()).count() == 0
    assert ok.where(F.col("redirect").isNotNull() & F.col("wikitext").isNotNull()).count() == 0


def test_element_with_more_than_one_root_or_an_id_with_line_break_is_unusable(spark):
    page = "<page><title>A</title><ns>0</ns><id>{}</id><revision><text>x</text></revision></page>"
    rows = [(page.format(1),), (page.format(2) + " trailing",), (page.format(3) * 2,), (page.format("4\n"),)]
    parsed = parse_elements(spark.createDataFrame(rows, "xml string"))
    assert [r.reason is None for r in parsed.select("reason").collect()] == [True, False, False, False]
