"""A restartable dump-to-corpus run without redirect resolution.

Without redirects every shard converts independently. The run takes the shards
in batches, one Spark job each, and writes a batch's records to a folder of its
own. After the job has committed, every shard of the batch gets a marker below
``<dst>/_done`` that names the folder. A restarted run leaves marked shards alone
and converts the others into new folders, so the output of a run that stopped
halfway never counts. Elements that occur in several shards are published once.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote, unquote

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkcorpus.config import DEFAULT_LINK_PREFIX, spread
from linkcorpus.operators.cleaning import annotate
from linkcorpus.operators.pages import is_article
from linkcorpus.sources.corpus import RECORD_SCHEMA
from linkcorpus.sources.dump import FAILFAST, drop_repeats, parse_elements, scan_dump, usable_pages
from linkcorpus.streaming.versions import list_children, touch


def shard_files(spark: SparkSession, src: str) -> dict[str, str]:
    """Shard name to path for the shards under ``src`` (Hive-style ``shard=`` folders or plain files)."""
    out = {}
    for name in list_children(spark, src):
        if name.startswith(("_", ".")):
            continue
        shard = name[len("shard="):] if name.startswith("shard=") else name
        out[shard] = f"{src}/{name}"
    return out


def _finished(spark: SparkSession, dst: str) -> dict[str, str]:
    """Finished shards and the batch folder that holds their records."""
    markers = [name.split("@", 1) for name in list_children(spark, f"{dst}/_done")]
    return {unquote(shard): batch for batch, shard in markers}


def _shard_of(path: Column, shards: list[str]) -> Column:
    """The shard that a file belongs to: the one named like the file itself, else like its folder."""
    names = F.split(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "/")
    file, folder = F.element_at(names, -1), F.regexp_replace(F.element_at(names, -2), "^shard=", "")
    return F.when(file.isin(shards), file).otherwise(folder)


def _convert(spark: SparkSession, files: dict[str, str], out: str, mode: str, link_prefix: str) -> None:
    """Write the records of some shards, each with its shard and the hash of its page element."""
    elements = scan_dump(spark, list(files.values()), shard=_shard_of(F.col("_metadata.file_path"), list(files)))
    # Persisted because the search for repeated elements and the articles both read it.
    parsed = parse_elements(spread(elements)).drop("xml").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pages = usable_pages(parsed, mode).where(is_article())
        articles = annotate(pages.select("shard", "xml_hash", "title", F.col("wikitext").alias("text")), "text", link_prefix)
        articles.write.parquet(out)
    finally:
        parsed.unpersist()


def process_dump_resumable(
    spark: SparkSession,
    src: str,
    dst: str,
    listed: list[str] | None = None,
    batch_size: int = 8,
    max_batches: int | None = None,
    mode: str = FAILFAST,
    link_prefix: str = DEFAULT_LINK_PREFIX,
) -> dict:
    """Convert the shards under ``src`` that have no completion marker yet.

    Returns ``{"done": [...], "processed": [...], "missing": [...]}`` where
    ``missing`` are shard names in ``listed`` that have no input files.
    ``max_batches`` stops after that many batches (the rest is left for a
    later run). ``read_completed`` gives the corpus of the finished shards.

    A run that stops loses the batch it was in, while every batch costs a job of
    its own. Many small shards are best taken in a few large batches.
    """
    files = shard_files(spark, src)
    finished = _finished(spark, dst)
    pending = sorted(set(files) - set(finished))
    batches = [pending[at : at + batch_size] for at in range(0, len(pending), batch_size)][:max_batches]
    for shards in batches:
        batch = f"batch-{uuid.uuid4().hex[:12]}"
        _convert(spark, {shard: files[shard] for shard in shards}, f"{dst}/{batch}", mode, link_prefix)
        for shard in shards:
            touch(spark, f"{dst}/_done/{batch}@{quote(shard, safe='')}")
    processed = [shard for shards in batches for shard in shards]
    return {
        "done": sorted((set(finished) & set(files)) | set(processed)),
        "processed": processed,
        "missing": sorted(set(listed or []) - set(files)),
    }


def read_completed(spark: SparkSession, dst: str) -> DataFrame:
    """The corpus records of completed shards only, those of repeated page elements once."""
    finished = _finished(spark, dst)
    if not finished:
        return spark.createDataFrame([], RECORD_SCHEMA)
    written = spark.read.parquet(*[f"{dst}/{batch}" for batch in sorted(set(finished.values()))])
    # A run that stopped between the markers of a batch leaves shards there that count elsewhere.
    batch = F.element_at(F.split("_metadata.file_path", "/"), -2)
    kept = spark.createDataFrame(list(finished.items()), "shard string, batch string")
    parts = written.withColumn("batch", batch).join(F.broadcast(kept), ["shard", "batch"], "left_semi")
    records = drop_repeats(parts, ["xml_hash"], ["shard", "xml_hash"])
    return records.select("title", "text", "links")
