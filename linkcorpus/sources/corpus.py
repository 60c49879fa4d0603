"""The published corpus: gzipped JSON lines of ``title, text, links``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_SCHEMA = "title string, text string, links array<struct<target:string,start:int,stop:int>>"


def write_corpus(records: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write one JSON object per line into gzip-compressed part files under ``path``.

    An existing ``path`` is an error unless ``overwrite`` is set, in which case
    the old content is replaced.
    """
    (
        records.select("title", "text", "links")
        .write.mode("overwrite" if overwrite else "errorifexists")
        .option("compression", "gzip")
        .json(path)
    )


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus folder back with its explicit schema."""
    return spark.read.schema(RECORD_SCHEMA).json(path)
