"""Dump-to-corpus jobs: from bz2 shard files to the published corpus or a page table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import SparkSession

from linkcorpus.config import DEFAULT_LINK_PREFIX
from linkcorpus.operators.pages import redirect_table
from linkcorpus.plans.corpus import build_articles, page_partitioned, resolve_articles
from linkcorpus.sources.corpus import write_corpus
from linkcorpus.sources.dump import FAILFAST, parse_dump, quarantine, usable_pages
from linkcorpus.streaming.versions import path_exists


def _refuse_existing(spark: SparkSession, paths: list[str | None], overwrite: bool) -> None:
    """Fail before any input is read if an output exists and may not be replaced."""
    found = [p for p in paths if p and not overwrite and path_exists(spark, p)]
    if found:
        raise FileExistsError(f"output exists: {', '.join(found)}")


def process_dump(
    spark: SparkSession,
    src: str,
    dst: str,
    resolve: bool = True,
    mode: str = FAILFAST,
    quarantine_path: str | None = None,
    overwrite: bool = False,
    link_prefix: str = DEFAULT_LINK_PREFIX,
    name_glob: str | None = None,
) -> None:
    """Convert the dump shards under ``src`` into the gzipped JSON-lines corpus at ``dst``.

    The parsed elements are persisted because the quarantine, the
    de-duplication, the articles and the redirect table all read them, so each
    shard is decompressed and parsed once; when resolving, the cleaned articles
    are persisted hash-partitioned by page id because the link resolution and
    the join back both read them, so each article is cleaned once. Both are
    released after the write.
    """
    _refuse_existing(spark, [dst, quarantine_path], overwrite)
    parsed = parse_dump(spark, src, name_glob).persist(StorageLevel.MEMORY_AND_DISK)
    kept = [parsed]
    try:
        if quarantine_path:
            quarantine(parsed).write.mode("overwrite" if overwrite else "errorifexists").parquet(quarantine_path)
        pages = usable_pages(parsed, mode)
        articles = build_articles(pages, link_prefix)
        if resolve:
            by_page = page_partitioned(articles).persist(StorageLevel.MEMORY_AND_DISK)
            kept.append(by_page)
            articles = resolve_articles(by_page, redirect_table(pages, link_prefix), reuse="none")
        write_corpus(articles, dst, overwrite)
    finally:
        for df in kept:
            df.unpersist()


def dump_to_page_table(
    spark: SparkSession,
    src: str,
    dst: str,
    mode: str = FAILFAST,
    quarantine_path: str | None = None,
    overwrite: bool = False,
    name_glob: str | None = None,
) -> None:
    """Parse the dump once into a Parquet page table keyed by page id.

    When elements share a page id, the last one in (shard, offset) order is kept.
    """
    _refuse_existing(spark, [dst, quarantine_path], overwrite)
    parsed = parse_dump(spark, src, name_glob).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine_path:
            quarantine(parsed).write.mode("overwrite" if overwrite else "errorifexists").parquet(quarantine_path)
        pages = usable_pages(parsed, mode, last_per_page=True)
        (
            pages.select("page_id", "title", "ns", "redirect", "wikitext")
            .write.mode("overwrite" if overwrite else "errorifexists")
            .parquet(dst)
        )
    finally:
        parsed.unpersist()
