"""Each stage of the document pipeline on rows made up for these tests: odd ones and one that it should catch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

PROSE = "The committee met on Monday to discuss the new library and its opening hours in the old town hall."


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, PROSE, "en", "web"),
        (2, PROSE + " It agreed.", "en", "web"),
        (3, "Der Ausschuss traf sich am Montag, um über die neue Bücherei zu sprechen.", "de", None),
        (4, 'token = "abc123def"', None, "code"),  # a made-up credential
        (5, "", "en", "web"),
        (6, None, "en", "web"),
        (7, " 12 ", "en", "code"),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return table.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))


def ids(table) -> list[int]:
    return sorted(r.doc_id for r in table.select("doc_id").collect())


def test_stages_decide_and_keep_the_columns(spark, docs):
    stages = dict(corpus_pipeline.STAGES)
    expected = {
        "language": [1, 2, 3, 4],  # no letter, no language
        "near_duplicates": [1, 3, 4, 5, 6, 7],
        "secrets": [1, 2, 3, 4, 5, 6, 7],
    }
    for name, kept in expected.items():
        found = stages[name](spark, docs, "")
        assert found.columns == docs.columns and ids(found) == kept, name
        assert stages[name](spark, docs.limit(0), "").count() == 0
    texts = {r.doc_id: r.text for r in stages["secrets"](spark, docs, "").collect()}
    assert texts == {r.doc_id: r.text for r in docs.collect()} | {4: '[SECRET]"'}


def test_mix_and_tokens(spark, docs):
    stages = dict(corpus_pipeline.STAGES)
    mixed = stages["mix"](spark, docs, "")
    assert mixed.columns == docs.columns and set(ids(mixed)) <= {1, 2, 3, 4, 7}
    tokens = {r.doc_id: r.n_tokens for r in stages["tokens"](spark, docs, "").collect()}
    assert len(tokens) == 7 and tokens[5] == tokens[6] == 0 and tokens[1] > 15
