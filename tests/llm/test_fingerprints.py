"""Stored fingerprints compared without their texts, against plain set differences."""

from __future__ import annotations

import random

from linkcorpus.llm import fingerprints


def test_stored_fingerprints_tell_what_changed(spark):
    rng = random.Random(3)
    line = lambda: " ".join("".join(rng.choices("abcdef", k=5)) for _ in range(8))
    rows = []
    for n in range(60):
        old = [line() for _ in range(rng.randrange(40))]
        new = [line() if rng.random() < 0.1 else one for one in old] + [line()] * (n % 3)
        rows.append((n, "\n".join(old), "\n".join(new)))
    rows += [(100, None, ""), (101, "Same text. Twice.", "Same text. Twice."), (102, "", "one"), (103, "a\na\na", "a\na")]
    rows += [(104, "\n".join(line() for _ in range(500)), "\n".join(line() for _ in range(500)))]
    table = spark.createDataFrame(rows, "id long, old string, new string")
    stored = table.select("id", fingerprints.fingerprint(table["old"]).alias("a"), fingerprints.fingerprint(table["new"]).alias("b"))
    found = {r["id"]: r["c"] for r in stored.select("id", fingerprints.changes(stored["a"], stored["b"]).alias("c")).collect()}
    told = few = 0
    for n, old, new in rows:
        before, after = (set(fingerprints.digests(t).view("int64").tolist()) for t in (old, new))
        few += len(before ^ after) <= fingerprints.WIDTH
        if found[n]["likeness"] is None:
            assert before != after
            continue
        told += len(before ^ after) <= fingerprints.WIDTH
        assert set(found[n]["removed"]) == before - after and set(found[n]["added"]) == after - before
        both = len(before) + len(after)
        assert found[n]["likeness"] == (2 * len(before & after) / both if both else 1.0)
    assert few > 40 and told >= 0.9 * few and found[104]["likeness"] is None


def test_fingerprints_of_other_sizes_or_none_are_not_compared(spark):
    texts = spark.createDataFrame([("one two. three",)], "t string")
    small, large = fingerprints.fingerprint(texts["t"]), fingerprints.fingerprint(texts["t"], 64)
    row = texts.select(small.alias("a"), large.alias("b")).selectExpr("a", "b", "cast(null as string) as n")
    got = row.select(
        fingerprints.changes(row["a"], row["b"])["likeness"].alias("sizes"),
        fingerprints.changes(row["a"], row["n"])["likeness"].alias("none"),
        fingerprints.changes(row["b"], row["b"])["likeness"].alias("same"),
    ).first()
    assert tuple(got) == (None, None, 1.0)
