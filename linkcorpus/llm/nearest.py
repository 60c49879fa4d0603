"""Exact top-k search by inner product with Voronoi cells.

A few vectors serve as pivots. Every vector joins the cell of its nearest pivot,
and a cell is summed up by its size and radius. For a query q and a cell with
pivot p and radius r no score exceeds q.p + |q| r, so q is sent only to cells
where that reaches the k-th best score q has in a small sample. Cells and query
sets are cut into blocks, so that no task grows with a crowded cell.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkcorpus.config import scratch_path

# Rows of a cell, and queries, that one task compares at a time.
BLOCK = 8192


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, v`` with components ``floor(scale * x)``.

    Rows whose vector is null or holds a null or non-finite component are left
    out. Of rows that share an id, the smallest vector counts.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    return whole.select("vec_id", F.transform(x, lambda c: F.floor(c * scale)).alias("v")).groupBy("vec_id").agg(F.min("v").alias("v"))


def _matrix(rows, width: int | None = None) -> np.ndarray:
    """Vectors as rows; missing components at the end of shorter vectors are 0."""
    rows = [np.asarray(r, np.int64) for r in rows]
    out = np.zeros((len(rows), max([width or 0, *map(len, rows)])), np.int64)
    for n, row in enumerate(rows):
        out[n, : len(row)] = row
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows of a with all rows of b."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    if largest < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _cells(pivots: np.ndarray):
    def cells(vectors: pd.Series) -> pd.DataFrame:
        points = _matrix(vectors)
        width = max(points.shape[1], pivots.shape[1])
        p = np.pad(pivots, ((0, 0), (0, width - pivots.shape[1]))).astype(float)
        x = np.pad(points, ((0, 0), (0, width - points.shape[1]))).astype(float)
        cell = ((p**2).sum(axis=1) - 2 * x @ p.T).argmin(axis=1)
        return pd.DataFrame({"cell": cell, "distance": np.sqrt(((x - p[cell]) ** 2).sum(axis=1))})

    return F.pandas_udf(cells, "cell int, distance double")


def _cells_to_search(pivots: np.ndarray, radius: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, k: int):
    def search(ids: pd.Series, vectors: pd.Series) -> pd.DataFrame:
        q = _matrix(vectors)
        known = _products(q, sample).astype(float)
        known[ids.to_numpy()[:, None] == sample_ids[None, :]] = -np.inf
        least = np.sort(known, axis=1)[:, -k] if known.shape[1] >= k else np.full(len(q), -np.inf)
        most = _products(q, pivots) + np.sqrt((q.astype(float) ** 2).sum(axis=1))[:, None] * radius[None, :]
        reached = most + np.abs(most) * 1e-9 + 1e-6 >= least[:, None]
        return pd.DataFrame({"cells": [np.flatnonzero(r).astype(np.int32) for r in reached], "least": least})

    return F.pandas_udf(search, "cells array<int>, least double")


def _solve(k: int):
    def solve(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(data):
            ids, points = data["vec_id"].to_numpy(), _matrix(data["v"])
            for at in range(0, len(queries), 256):
                part = queries.iloc[at : at + 256]
                scores = _products(_matrix(part["v"]), points)
                for query, least, row in zip(part["query_id"], part["least"], scores, strict=True):
                    near = np.flatnonzero((row >= least) & (ids != query))
                    if len(near) > k:
                        cut = np.partition(row[near], -k)[-k]
                        near = near[row[near] >= cut]
                        near = near[np.lexsort((ids[near], -row[near]))[:k]]
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": row[near]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return solve


def top_products(
    vectors: DataFrame, is_query, k: int = 20, scale: int = 64, pivots: int = 16, sample: int = 1024
) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id, embedding``; ``is_query`` is a condition on
    ``vec_id``. Components count as ``floor(scale * x)``, so scores are exact
    integers. Ties go to the smaller id, and fewer candidates give fewer rows.
    Shorter vectors count as ending in zeros. See ``scaled_vectors`` for nulls
    and repeated ids. ``pivots`` and ``sample`` bound what Spark's driver holds;
    they change the speed and not the result.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vectors")
    scaled_vectors(vectors, scale).write.parquet(path)
    points = spark.read.parquet(path)
    known = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    if not known:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample_ids, sampled = np.array([r["vec_id"] for r in known]), _matrix([r["v"] for r in known])
    pivot = np.unique(sampled, axis=0)
    pivot = pivot[:: -(-len(pivot) // pivots)]

    celled = points.withColumn("c", _cells(pivot)("v")).select("vec_id", "v", "c.*")
    radius, blocks = np.zeros(len(pivot)), [1] * len(pivot)
    for row in celled.groupBy("cell").agg(F.max("distance").alias("r"), F.count("*").alias("n")).collect():
        radius[row["cell"]], blocks[row["cell"]] = row["r"], -(-row["n"] // BLOCK)
    asked = points.where(is_query)
    parts = max(1, -(-asked.count() // BLOCK))

    block_count = F.element_at(F.array(*map(F.lit, blocks)), F.col("cell") + 1)
    search = _cells_to_search(pivot, radius, sample_ids, sampled, k)
    queries = (
        asked.withColumn("s", search("vec_id", "v"))
        .select(
            F.col("vec_id").alias("query_id"), "v", "s.least", F.explode("s.cells").alias("cell"),
            F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"),
        )
        .select("*", F.explode(F.sequence(F.lit(0), block_count - 1)).alias("block"))
    )
    data = celled.select(
        "vec_id", "v", "cell", F.pmod(F.xxhash64("vec_id"), block_count).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
    )
    key = ["cell", "block", "part"]
    found = queries.groupBy(*key).cogroup(data.groupBy(*key)).applyInPandas(_solve(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
