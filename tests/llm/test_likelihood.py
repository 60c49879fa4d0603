"""Text probabilities against plain sums, and on texts that the model should tell apart."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from linkcorpus.llm import jobs, likelihood


def test_spelling_adds_up_all_ways():
    scores = {"▁": -1.0, "▁a": -2.0, "a": -1.5, "b": -2.5, "ab": -3.0, "ba": -1.0, "▁ab": -4.0}
    pieces = likelihood.Pieces(scores, {b: -9.0 for b in range(256)})

    def ways(text: str) -> float:
        if not text:
            return 1.0
        return sum(math.exp(score) * ways(text[len(p) :]) for p, score in pieces.scores.items() if text.startswith(p))

    ends = likelihood.STOP / (1 - likelihood.STOP)
    for word in ("a", "ab", "abba", "baab"):
        assert math.isclose(math.exp(pieces.log_probability(word)), ways("▁" + word) * ends)
    # Fitting counts the pieces of all ways by their probability.
    uses: dict[str, float] = {}
    pieces.add_uses("ab", uses)
    split = {p: math.exp(sum(pieces.scores[q] for q in p)) for p in [("▁", "a", "b"), ("▁", "ab"), ("▁a", "b"), ("▁ab",)]}
    expected = {q: sum(w for p, w in split.items() if q in p) / sum(split.values()) for p in split for q in p}
    assert uses == pytest.approx(expected)
    # Characters without a piece are spelled in bytes, and long words don't underflow.
    assert math.isclose(pieces.log_probability("é") - pieces.log_probability("x"), pieces.byte_scores[0])
    assert -1e6 < pieces.log_probability("ab" * 20_000) < -1e4


@pytest.mark.parametrize("frequent", [0.02, 2.0])
def test_scores_equal_plain_sums(spark, monkeypatch, frequent):
    monkeypatch.setattr(likelihood, "FREQUENT", frequent)
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["The", "the", "cat", "É", "sat", "rare" + str(n)], k=rng.randint(1, 9))) for n in range(60)]
    texts += [None, "", " \t\n", "x y\x0bz", "w" * 5000, texts[0]]
    rows = [(n, t, n % 3 != 0) for n, t in enumerate(texts)] + [(3, texts[3], False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").withColumns({"word": F.lit(1), "score": F.lit(1)})
    tokens = [[*likelihood.words_of(t), b""] for _, t, _ in rows]
    learned = [w for own, (*_, learn) in zip(tokens, rows, strict=True) if learn for w in own]
    base = lambda w: math.log10((learned.count(w) + 1) / (len(learned) + len(set(learned)) + 1))
    found = likelihood.score_texts(docs, F.col("learn"), jobs.pieces_file()).collect()
    assert len(found) == len(rows)
    for row in found:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in learned for w in own), len(learned))
        assert math.isclose(row.base_score, sum(map(base, own)), rel_tol=1e-9)
        assert math.isfinite(row.score) and row.score < 0


def test_likely_texts_score_higher(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("text is not null").select("doc_id", "text")
    rng = random.Random(4)
    scrambled = [(-1 - r.doc_id, "".join(rng.sample(r.text, len(r.text)))) for r in docs.limit(40).collect()]
    both = docs.union(spark.createDataFrame(scrambled, docs.schema))
    found = likelihood.score_texts(both, (F.col("doc_id") >= 0) & (F.col("doc_id") % 3 != 0), jobs.pieces_file())
    found = {r.doc_id: r.score for r in found.collect()}
    assert all(found[-1 - doc_id] < found[doc_id] for doc_id in (-1 - d for d, _ in scrambled))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = likelihood.score_texts(docs, F.lit(None).cast("boolean"), jobs.pieces_file()).collect()
    assert all(r.n_known == r.train_tokens == 0 and r.base_score == 0 for r in found)
    assert likelihood.score_texts(docs.limit(0), F.lit(True), jobs.pieces_file()).count() == 0
