"""Copies that no centre leads to, and families whose texts are alike but no copies."""

from __future__ import annotations

import random
import time

import numpy as np

from linkcorpus.llm import near_duplicates


def test_copies_among_texts_of_standard_lines(spark):
    """Texts put together from the same lines share bands with many others; the planted copies are found all the same."""
    rng = random.Random(5)
    lines = [" ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(12)) for _ in range(60)]
    texts = [" ".join(rng.choices(lines, k=8)) for _ in range(6000)]
    planted = []
    for n in range(0, 6000, 20):
        changed = texts[n].split()
        for at in rng.sample(range(len(changed)), 4):
            changed[at] = "new" + str(at)
        planted.append((n, len(texts)))
        texts.append(" ".join(changed))
    sets = [near_duplicates.shingles(t, 2) for t in texts]

    def similar(a: int, b: int) -> bool:
        both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        return 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both)

    planted = [pair for pair in planted if similar(*pair)]
    assert len(planted) > 200
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=2)
    group = {r.doc_id: r.component_id for r in found.collect()}
    assert [pair for pair in planted if group[pair[0]] != group[pair[1]]] == []


def test_similar_sets_equal_brute_force():
    rng = np.random.default_rng(1)
    sets = []
    for _ in range(30):
        base = rng.integers(0, 400, 50).astype(np.uint64)
        for _ in range(5):
            changed = base.copy()
            changed[: rng.integers(0, 12)] = rng.integers(0, 10_000)
            sets.append(np.unique(changed[: rng.integers(1, 51)]))
    index = near_duplicates._Sets(sets[:100], 80)
    for one in sets:
        expected = [n for n, other in enumerate(sets[:100]) if 100 * len(np.intersect1d(one, other)) >= 80 * len(np.union1d(one, other))]
        assert index.linked(one).tolist() == expected


def test_texts_from_one_template_take_time_in_proportion():
    rng = np.random.default_rng(2)
    shared = rng.integers(0, 1 << 60, 300).astype(np.uint64)
    sets = [np.unique(np.concatenate([shared, rng.integers(0, 1 << 60, 100).astype(np.uint64)])) for _ in range(2000)]
    began = time.process_time()
    index = near_duplicates._Sets(sets, 80)
    assert all(index.linked(one).tolist() == [n] for n, one in enumerate(sets))
    assert time.process_time() - began < 3


def test_copies_rejected_by_every_centre_form_a_family(spark):
    """Two copies share three bands with texts that are more central and unlike them."""
    rng = np.random.default_rng(3)
    draw = lambda: rng.integers(0, 1 << 16, near_duplicates.REGISTERS).astype(np.uint16)
    bands = near_duplicates.REGISTERS // near_duplicates.ROWS
    copy = draw()
    rows = [(n, copy.tobytes(), [1, 2, 3, *range(1000 * (n + 1), 1000 * (n + 1) + bands - 3)]) for n in (0, 1)]
    rows += [(n, draw().tobytes(), [1, 2, 3, *range(100, 100 + bands - 3)]) for n in range(2, 8)]
    texts = spark.createDataFrame(rows, "doc_id long, registers binary, bands array<long>")
    assert {r.doc_id: r.family for r in near_duplicates._families(texts).collect()} == {0: 0, 1: 0}


def test_comparisons_grow_with_a_family_not_with_its_square(spark, monkeypatch):
    """Variants of one text, none of them close enough to cover another, share their bands with one unlike text."""
    compared = []
    saved = near_duplicates._saved

    def counted(df, name):
        table = saved(df, name)
        if name == "compared":
            compared.append(table.count())
        return table

    monkeypatch.setattr(near_duplicates, "_saved", counted)

    def comparisons(size: int) -> int:
        rng = np.random.default_rng(4)
        draw = lambda: rng.integers(0, 1 << 16, near_duplicates.REGISTERS).astype(np.uint16)
        base, rows = draw(), []
        for n in range(size):
            variant = np.where(rng.random(near_duplicates.REGISTERS) < 0.18, draw(), base)
            rows.append((n, variant.tobytes(), [1, 2, 3]))
        rows.append((size, draw().tobytes(), [1, 2, 3]))
        compared.clear()
        texts = spark.createDataFrame(rows, "doc_id long, registers binary, bands array<long>")
        assert {r.doc_id: r.family for r in near_duplicates._families(texts).collect()} == dict.fromkeys(range(size), 0)
        return sum(compared)

    assert comparisons(160) < 3 * comparisons(80)
