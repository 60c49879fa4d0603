"""Shared settings: the link prefix and where jobs may write intermediate data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Internal link targets are written as this prefix plus the page title.
DEFAULT_LINK_PREFIX = "https://en.wikipedia.org/wiki/"

# Nesting limit for templates: a template whose braces nest deeper than this
# is treated as never closed.
DEFAULT_TEMPLATE_DEPTH = 64


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Jobs that must cut lineage or stage data write below this folder, never to a
    machine-local temporary directory.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the checkpoint folder for one run's staged data."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df):
    """Spread rows over all cores before CPU-heavy per-row work when the input has fewer partitions.

    Meant for a DataFrame read straight from files, whose partition count is
    known from the file splits without running anything. A large input already
    has many more partitions than cores and is returned unchanged; a small one
    (a single Parquet split, say) is dealt round-robin into four partitions per
    core, so a few very long pages do not leave most cores idle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(4 * cores)
    return df
