"""End-to-end corpus jobs built from the operators.

``build_articles`` is a narrow plan (no shuffle). Resolving redirects adds the
three shuffles the job inherently needs: mentions to redirect sources, mentions
back to their article, and one shuffle of the articles by page id. The cleaned
articles are materialised once (checkpointed to the shared checkpoint folder, or
persisted when the caller manages the lifetime); the mention branch and the join
back both read that copy, so each article is cleaned once and its text shuffled
once at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.config import DEFAULT_LINK_PREFIX, DEFAULT_TEMPLATE_DEPTH, checkpoint_dir
from linkcorpus.operators.cleaning import annotate
from linkcorpus.operators.links import attach_links, collect_links, link_mentions, resolve_redirects
from linkcorpus.operators.pages import redirect_table, select_articles


def build_articles(
    pages: DataFrame, link_prefix: str = DEFAULT_LINK_PREFIX, max_depth: int = DEFAULT_TEMPLATE_DEPTH
) -> DataFrame:
    """Page table to annotated articles: ``page_id, title, text, links`` with unresolved targets."""
    return annotate(select_articles(pages), "text", link_prefix, max_depth).select(
        "page_id", "title", "text", "links"
    )


def page_partitioned(articles: DataFrame) -> DataFrame:
    """Hash-partition articles by page id into the session's shuffle partition count.

    The count is given explicitly so that adaptive execution keeps it, and the
    later aggregation and join by page id line up with it without a shuffle.
    """
    n = int(articles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return articles.repartition(n, "page_id")


def resolve_articles(
    articles: DataFrame, redirects: DataFrame, keep_unlinked: bool = False, reuse: str = "checkpoint"
) -> DataFrame:
    """Rewrite every article's link targets one hop through ``redirects``.

    Text and offsets are unchanged. Articles without links are dropped unless
    ``keep_unlinked``. ``reuse`` says how the articles are kept for their two
    readers: ``"checkpoint"`` checkpoints them eagerly (reliable, lineage cut)
    and leaves them in place, since a checkpoint forgets how rows were
    partitioned; ``"none"`` reads ``articles`` as given, for a caller that has
    already persisted or checkpointed them.
    """
    by_page = articles
    if reuse == "checkpoint":
        checkpoint_dir(articles.sparkSession)
        by_page = articles.checkpoint(eager=True)
    resolved = resolve_redirects(link_mentions(by_page), redirects)
    return attach_links(by_page, collect_links(resolved), keep_unlinked)


def page_table_to_corpus(
    pages: DataFrame,
    link_prefix: str = DEFAULT_LINK_PREFIX,
    keep_unlinked: bool = False,
    max_depth: int = DEFAULT_TEMPLATE_DEPTH,
) -> DataFrame:
    """The redirect-resolved corpus from a typed page table, keyed by page id."""
    articles = build_articles(pages, link_prefix, max_depth)
    return resolve_articles(articles, redirect_table(pages, link_prefix), keep_unlinked)


def multi_hop_redirects(redirects: DataFrame, closure: DataFrame) -> DataFrame:
    """Redirect table whose targets are final destinations; cyclic chains keep their one-hop target."""
    c = closure.select("source", "final_target", "cyclic")
    return redirects.join(c, "source", "left").select(
        "source", F.when(F.col("cyclic"), F.col("target")).otherwise(F.coalesce("final_target", "target")).alias("target")
    )


def multi_hop_corpus(
    pages: DataFrame,
    link_prefix: str = DEFAULT_LINK_PREFIX,
    keep_unlinked: bool = False,
    max_depth: int = DEFAULT_TEMPLATE_DEPTH,
) -> DataFrame:
    """The corpus with link targets followed through redirect chains to their final destination."""
    from linkcorpus.operators.redirects import redirect_closure

    redirects = redirect_table(pages, link_prefix)
    final = multi_hop_redirects(redirects, redirect_closure(redirects))
    articles = build_articles(pages, link_prefix, max_depth)
    return resolve_articles(articles, final, keep_unlinked)
