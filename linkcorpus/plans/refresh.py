"""Bringing a stored corpus up to date with the edit log, recomputing only what changed.

Two tables are kept, both in buckets by page id: the cleaned articles with
unresolved links, and the published corpus. An update

1. applies the de-duplicated events to the page snapshot (``latest_page_state``);
2. cleans again only the pages the log touched (edited, moved, deleted, created);
3. finds redirect sources whose target changed, appeared or vanished;
4. resolves links again only for touched articles and for articles that
   mention a changed source, and replaces those records in the corpus
   (records of deleted pages, new redirects, pages that left the main namespace or
   were blanked drop out).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.config import DEFAULT_LINK_PREFIX, checkpoint_dir
from linkcorpus.operators.edits import latest_page_state
from linkcorpus.operators.links import link_mentions
from linkcorpus.operators.pages import redirect_table
from linkcorpus.plans.corpus import build_articles, resolve_articles
from linkcorpus.streaming.versions import read_pages, replace_pages


def changed_redirect_sources(old: DataFrame, new: DataFrame) -> DataFrame:
    """Sources whose redirect target differs between two redirect tables (including added or removed)."""
    o = old.select("source", F.col("target").alias("o"))
    n = new.select("source", F.col("target").alias("n"))
    return o.join(n, "source", "full_outer").where(~F.col("o").eqNullSafe(F.col("n"))).select("source")


def _resolved_again(
    snapshot: DataFrame, current: DataFrame, touched: DataFrame, articles: DataFrame, link_prefix: str
) -> tuple[DataFrame, DataFrame]:
    """Ids of pages that were touched or mention a changed redirect, and the records of those that are articles.

    The ids and the current redirects are read several times, so both are checkpointed.
    """
    checkpoint_dir(snapshot.sparkSession)
    new_redirects = redirect_table(current, link_prefix).checkpoint()
    changed = changed_redirect_sources(redirect_table(snapshot, link_prefix), new_redirects)
    mentioning = (
        link_mentions(articles)
        .join(changed.withColumnRenamed("source", "target"), "target", "left_semi")
        .select("page_id")
    )
    affected = touched.unionByName(mentioning).distinct().checkpoint()
    return affected, resolve_articles(articles.join(affected, "page_id", "left_semi"), new_redirects, reuse="none")


def store_corpus(pages: DataFrame, articles_table: str, corpus_table: str, link_prefix: str = DEFAULT_LINK_PREFIX) -> None:
    """Store the corpus of a page snapshot as the tables that ``update_stored_corpus`` keeps current."""
    articles = build_articles(pages, link_prefix)
    replace_pages(articles_table, 0, pages.select("page_id"), articles)
    stored = read_pages(pages.sparkSession, articles_table)
    records = resolve_articles(stored, redirect_table(pages, link_prefix), reuse="none")
    replace_pages(corpus_table, 0, pages.select("page_id"), records)


def update_stored_corpus(
    snapshot: DataFrame, events: DataFrame, articles_table: str, corpus_table: str, version: int, link_prefix: str = DEFAULT_LINK_PREFIX
) -> DataFrame:
    """Apply events to a stored corpus, whose tables were computed from ``snapshot``; returns the current pages.

    Records are replaced, added or dropped by page id, and only the buckets that hold
    such pages are written. ``version`` counts up from 1; an update that failed is
    repeated with the same version.
    """
    spark = snapshot.sparkSession
    current = latest_page_state(snapshot, events)
    touched = events.select("page_id").distinct()
    replace_pages(articles_table, version, touched, build_articles(current.join(touched, "page_id", "left_semi"), link_prefix))
    articles = read_pages(spark, articles_table, below=version + 1)
    affected, records = _resolved_again(snapshot, current, touched, articles, link_prefix)
    replace_pages(corpus_table, version, affected, records)
    return current


def corpus_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Records added, removed or changed between two corpora, matched by page id.

    Returns ``page_id, status, changed_fields, old_title, new_title``. Texts and
    links are compared by their digests, so no text is shuffled.
    """

    def digests(corpus: DataFrame, side: str) -> DataFrame:
        return corpus.select("page_id", F.struct("title", F.sha2("text", 256).alias("text"), F.sha2(F.to_json("links"), 256).alias("links")).alias(side))

    both = digests(old, "old").join(digests(new, "new"), "page_id", "full_outer")
    fields = F.array(*[F.when(F.col(f"old.{c}") != F.col(f"new.{c}"), F.lit(c)) for c in ("title", "text", "links")])
    changed = F.array_compact(fields)
    status = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(changed) > 0, "changed")
    rows = both.select("page_id", status.alias("status"), changed.alias("changed_fields"), F.col("old.title").alias("old_title"), F.col("new.title").alias("new_title"))
    return rows.where(F.col("status").isNotNull())
