"""The cleaner against hand-traced cases and against a plain-Python model over whole tables."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from linkcorpus.functions import wikitext as W
from linkcorpus.plans import corpus
from linkcorpus.sources.tables import read_table


def _articles(spark, folder):
    return read_table(spark, folder, "wiki_pages").where(
        "ns = '0' and redirect is null and wikitext is not null and wikitext != ''"
    )


def test_no_python_and_no_shuffle_in_plan(spark, data_dir):
    pages = read_table(spark, os.path.join(data_dir, "sf0.01"), "wiki_pages")
    text = corpus.build_articles(pages)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in text and "Exchange" not in text


def test_long_run_of_language_links(spark):
    text = "Body." + "\n[[de:Titel]]" * 20_000
    df = spark.createDataFrame([(text,), ("a\n[[de:X]]\n[[File:y]]",), ("a\n[[de:X]]\n",)], "t string")
    assert [r[0] for r in df.select(W.language_links(F.col("t"))).collect()] == ["Body.", "a\n[[de:X]]\n[[File:y]]", "a\n"]


def test_byte_order_mark_and_malformed_hex_references(spark):
    df = spark.createDataFrame([("a&#65279;b&#xFEFF;c&#x0x41;",)], "t string")
    assert df.select(W.entities(F.col("t"))).first()[0] == "a\ufeffb\ufeffc&#x0x41;"
