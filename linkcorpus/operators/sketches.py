"""Estimates and samples over the corpus: distinct targets, heavy targets, quantiles, samples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.config import DEFAULT_LINK_PREFIX


def approx_distinct_targets(resolved: DataFrame, link_prefix: str = DEFAULT_LINK_PREFIX, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct targets (all and internal) and the exact mention count."""
    internal = F.when(F.startswith(F.col("target"), F.lit(link_prefix)), F.col("target"))
    return resolved.agg(
        F.approx_count_distinct("target", rsd).alias("targets"),
        F.approx_count_distinct(internal, rsd).alias("internal_targets"),
        F.count(F.lit(1)).alias("mentions"),
    )


def approx_heavy_targets(resolved: DataFrame, share: float = 0.005) -> DataFrame:
    """Targets holding at least ``share`` of all mentions, with estimated counts: ``target, est_mentions``.

    One pass over the mentions fills a frequent-items sketch in every task; the
    sketches, each of bounded size, are merged. Estimates are off by at most a
    fiftieth of ``share``. Targets below half of ``share`` are never reported.
    """
    most = math.ceil(2 / share)
    # The sketch's error is 3.5 mentions in as many as it has places, of which it fills three quarters.
    tracked = math.ceil(0.75 * 3.5 * 50 / share)
    found = resolved.agg(
        F.expr(f"approx_top_k(target, {most}, {tracked})").alias("heavy"), F.count("target").alias("mentions")
    )
    return found.select(F.explode("heavy").alias("h"), "mentions").where(F.col("h.count") >= F.col("mentions") * (0.75 * share)).select(
        F.col("h.item").alias("target"), F.col("h.count").alias("est_mentions")
    )


def article_length_quantiles(
    built: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of clean text length and links per article (values that occur)."""
    qs = list(quantiles)
    agg = built.agg(
        F.percentile_approx(F.length("text"), qs, accuracy).alias("t"),
        F.percentile_approx(F.size("links"), qs, accuracy).alias("l"),
        F.count(F.lit(1)).alias("articles"),
    )
    zipped = agg.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("t"), F.col("l"))).alias("z"),
        "articles",
    )
    return zipped.select(
        F.col("z.q").cast("double").alias("q"),
        F.col("z.t").cast("int").alias("text_chars"),
        F.col("z.l").cast("int").alias("links"),
        "articles",
    )


def sample_articles(built: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each article independently with probability ``fraction``, decided by a hash of its page id.

    The decision depends only on the page id and the seed, so the sample does
    not change with the partitioning or the order of the input.
    """
    bucket = F.pmod(F.xxhash64(F.col("page_id"), F.lit(seed)), F.lit(1_000_000))
    return built.where(bucket < int(round(fraction * 1_000_000)))
