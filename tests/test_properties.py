"""Properties of the cleaner on generated wikitext, and checks of the corpus models."""

from __future__ import annotations

import os
from linkcorpus.operators import models
from linkcorpus.plans import corpus
from linkcorpus.sources.tables import read_table

# Fragments of wikitext markup combined at random; made up for the tests.
PIECES = [
    "a", "b c", " ", "\n", "é", "😀", "[[", "]]", "[[x]]", "[[Y|z]]", "[[:Category:Q]]", "[[Category:Q]]",
    "{{", "}}", "{{t|[[u]]}}", "'''", "''", "\"\"", "==", "== H ==", "<ref>r</ref>", "<!-- c -->", "<b>",
    "&amp;", "&#65;", "&lt;", "[http://e.org/p q]", "[http://e.org]", "|", "||", "\n|", "\n{|", "\n|-",
    "[[File:f.jpg|thumb|cap [[w]]]]", "[[Image:i|]]", "│", "\n[[de:X]]",
]


def test_topic_model_and_word_vectors(spark, data_dir):
    pages = read_table(spark, os.path.join(data_dir, "sf0.01"), "wiki_pages")
    built = corpus.build_articles(pages)
    topics = models.article_topic_model(built, k=5, max_iter=5).collect()
    assert {r.page_id for r in topics} == {r.page_id for r in built.select("page_id").collect()}
    for r in topics:
        assert abs(sum(r.topics) - 1.0) < 1e-6 and 0 <= r.topic < 5
        assert r.topics[r.topic] == max(r.topics)
    vectors = models.word_vectors(built, size=16).collect()
    assert {r.word for r in vectors} == {t for r in models.tokens(built).collect() for t in r.tokens}
    assert all(len(r.vector) == 16 for r in vectors)


def test_words_used_alike_get_nearby_vectors(spark):
    texts = ["red cat sleeps here", "red dog sleeps here", "seven engines need fuel", "lonely", ""]
    articles = spark.createDataFrame(list(enumerate(texts)), "page_id long, text string")
    found = {r.word: r.vector for r in models.word_vectors(articles).collect()}
    assert sum(a * b for a, b in zip(found["cat"], found["dog"])) > 0.999
    assert sum(a * b for a, b in zip(found["cat"], found["engines"])) < 0.9
    assert set(found["lonely"]) == {0.0}
    assert len(models.article_topic_model(articles, k=2, max_iter=2).collect()) == 5
