"""Parquet tables keyed by page id that change a bucket at a time.

Rows are cut into buckets by page id. Each change writes a new version, a folder
``<table>/v=<n>`` with the buckets that it touches, and a reader takes every bucket
from the last version that has it. So a change to one page rewrites one bucket, and
writing a version again after a restart replaces it, which makes ``foreachBatch``
writers idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Buckets of a table keyed by page id.
BUCKETS = 64


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (replacing one that exists)."""
    p, fs = _fs(spark, path)
    fs.create(p, True).close()


def _newest(spark: SparkSession, table: str, below: int | None) -> dict[int, str]:
    """The folder of each bucket in the last version that holds it."""
    versions = sorted((int(name[2:]) for name in list_children(spark, table) if name.startswith("v=")), reverse=True)
    found: dict[int, str] = {}
    for version in versions:
        path = f"{table}/v={version}"
        if (below is not None and version >= below) or not path_exists(spark, f"{path}/_SUCCESS"):
            continue
        for name in list_children(spark, path):
            if name.startswith("bucket="):
                found.setdefault(int(name[7:]), f"{path}/{name}")
        if len(found) == BUCKETS:
            break
    return found


def read_pages(spark: SparkSession, table: str, below: int | None = None, only: list[int] | None = None) -> DataFrame | None:
    """All rows of a table keyed by page id, or those of some buckets; None if there are none yet."""
    found = _newest(spark, table, below)
    paths = [path for bucket, path in found.items() if only is None or bucket in only]
    if not paths:
        return None
    return spark.read.option("basePath", table).parquet(*paths).where("page_id is not null").drop("v", "bucket")


def _bucket(page_id):
    return F.pmod(F.xxhash64(page_id), F.lit(BUCKETS)).cast("int")


def replace_pages(table: str, version: int, touched: DataFrame, rows: DataFrame) -> None:
    """Write a version in which the rows of ``touched`` page ids are replaced by ``rows``.

    Only the buckets of these pages are read and written. Each gets an extra row
    without a page id, so that a bucket that lost all its pages still replaces the
    old one. Writing the same version again gives the same table.
    """
    spark = rows.sparkSession
    hit = [r[0] for r in touched.select(_bucket("page_id")).distinct().collect()]
    if not hit:
        return
    old = read_pages(spark, table, below=version, only=hit)
    if old is not None:
        rows = old.join(touched, "page_id", "left_anti").unionByName(rows)
    marks = spark.createDataFrame([(b,) for b in hit], "bucket int")
    whole = rows.withColumn("bucket", _bucket("page_id")).unionByName(marks, allowMissingColumns=True)
    # Rows of a bucket are brought together, or every task would write a small file into every bucket.
    whole.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/v={version}")
