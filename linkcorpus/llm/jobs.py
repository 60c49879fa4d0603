"""Ready-made jobs: each takes a session and the folder that holds the tables as ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkcorpus.llm import bpe, language_id, licences, likelihood, main_text, mixing, near_duplicates, nearest, secret_scan


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level tokenizer in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pieces_file(folder: str | None = None) -> str:
    """The subword vocabulary in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests that prove the round trip."""
    return bpe.round_trip(_table(spark, folder, "documents"), tokenizer_file())


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph that states a known licence."""
    return licences.find_licences(_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents."""
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return nearest.top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all web pages."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on pairs of words."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), size=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with cycling source weights takes from each document."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents."""
    return language_id.identify_languages(_table(spark, folder, "documents"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of all documents under a model of six sevenths of them.

    ``held_out`` marks the documents, chosen by id, that the model hasn't seen.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(True))
    scored = likelihood.score_texts(docs, ~held_out, pieces_file())
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
