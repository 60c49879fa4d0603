"""Converting dump shards as they land in a folder (Structured Streaming file source).

Each micro-batch reads the newly arrived shard files, up to a total size, split at ``</page>``,
parses the page elements, drops elements identical to any seen before (a
streaming de-duplication whose state is one hash per page), and writes the
batch's articles and quarantined elements as gzipped JSON lines into folders
named by batch id. A replayed batch overwrites its own folders, and the
checkpoint records which files were consumed, so a restart neither loses nor
repeats a shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkcorpus.config import DEFAULT_LINK_PREFIX
from linkcorpus.plans.corpus import build_articles
from linkcorpus.sources.dump import parse_elements


# Compressed files of this size in all keep a cluster busy for long enough to outweigh the fixed cost of a micro-batch.
BATCH_BYTES = 1 << 30


def read_shard_stream(spark: SparkSession, folder: str, name_glob: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """The page elements of shard files as they arrive, parsed, identical ones once.

    A micro-batch takes all files that wait, up to ``BATCH_BYTES``, or a fixed number of them.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.option("lineSep", "</page>").option(*limit)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    raw = reader.schema("value string").text(folder).select("value", F.col("_metadata.file_path").alias("__file"))
    elements = raw.where(F.instr("value", "<page>") > 0).select(
        F.concat(F.expr("substring(value, instr(value, '<page>'))"), F.lit("</page>")).alias("xml"),
        F.regexp_extract("__file", r"([^/]+)$", 1).alias("shard"),
        F.lit(None).cast("bigint").alias("offset"),
    )
    return parse_elements(elements).dropDuplicates(["xml_hash"])


def start_shard_corpus(
    parsed: DataFrame,
    corpus_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    link_prefix: str = DEFAULT_LINK_PREFIX,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each batch's articles (unresolved links) and quarantined elements."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            bad = batch.where(F.col("reason").isNotNull()).select("shard", "offset", "reason")
            bad.write.mode("overwrite").json(f"{quarantine_dir}/batch={batch_id}", compression="gzip")
            pages = batch.where(F.col("reason").isNull())
            articles = build_articles(pages, link_prefix).select("title", "text", "links")
            articles.write.mode("overwrite").option("compression", "gzip").json(f"{corpus_dir}/batch={batch_id}")
        finally:
            batch.unpersist()

    return (
        parsed.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


__all__ = ["read_shard_stream", "start_shard_corpus"]
