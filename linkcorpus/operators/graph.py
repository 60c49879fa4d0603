"""The article link graph: edges, PageRank, components, orphans, reciprocal and self links.

Iterative algorithms run as a loop of DataFrame joins and aggregations; the
driver only reads one number per round (a change count or a convergence
measure). State is checkpointed to the shared checkpoint folder every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.config import DEFAULT_LINK_PREFIX, checkpoint_dir
from linkcorpus.operators.links import page_title_key


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def link_graph_edges(resolved: DataFrame, pages: DataFrame, link_prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    """Page-to-page edges with mention counts: ``src_page_id, dst_page_id, mentions``.

    Mentions are first counted per (linking page, title) in every task, so a
    hot target is pre-aggregated before the join with the title table; a
    title shared by several pages resolves to the smallest page id.
    """
    internal = resolved.where(F.startswith(F.col("target"), F.lit(link_prefix)))
    per_title = internal.groupBy(
        F.col("page_id").alias("src_page_id"), page_title_key(F.col("target"), link_prefix).alias("__title")
    ).agg(F.count(F.lit(1)).alias("mentions"))
    titles = pages.groupBy(F.col("title").alias("__title")).agg(F.min("page_id").alias("dst_page_id"))
    return per_title.join(titles, "__title").select("src_page_id", "dst_page_id", "mentions")


def article_edges(edges: DataFrame, articles: DataFrame) -> DataFrame:
    """Distinct article-to-article edges between different pages: ``src, dst``."""
    ids = articles.select("page_id")
    e = edges.where(F.col("src_page_id") != F.col("dst_page_id")).select(
        F.col("src_page_id").alias("src"), F.col("dst_page_id").alias("dst")
    )
    e = e.join(ids.withColumnRenamed("page_id", "src"), "src", "left_semi")
    return e.join(ids.withColumnRenamed("page_id", "dst"), "dst", "left_semi").select("src", "dst").distinct()


def article_pagerank(
    articles: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-5
) -> DataFrame:
    """PageRank over articles with uniform teleport; dangling mass spread over all nodes.

    Iterates until the largest relative change of any rank is below ``tol``;
    one aggregation per round yields both that change and the dangling mass.
    """
    nodes = articles.select("page_id").distinct()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    e = _checkpointed(article_edges(edges, articles))
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = _checkpointed(e.join(outdeg, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w")))
    has_out = outdeg.select(F.col("src").alias("page_id"), F.lit(True).alias("has_out"))
    ranks = _checkpointed(
        nodes.join(has_out, "page_id", "left").select(
            "page_id", F.lit(1.0 / n).alias("rank"), F.coalesce("has_out", F.lit(False)).alias("has_out")
        )
    )
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    while True:
        base = (1.0 - damping) / n + damping * dangling / n
        contrib = (
            weighted.join(ranks.select(F.col("page_id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("page_id"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        )
        new = ranks.join(contrib, "page_id", "left").select(
            "page_id",
            (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"),
            "has_out",
            (F.abs(F.col("rank") - (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))))).alias("diff"),
        )
        new = _checkpointed(new)
        stats = new.agg(
            F.max(F.col("diff") / F.col("rank")).alias("rel"),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(F.lit(0.0))).alias("dangling"),
        ).first()
        ranks = new.drop("diff")
        dangling = stats["dangling"] or 0.0
        if stats["rel"] < tol:
            return ranks.select("page_id", "rank")


def link_components(articles: DataFrame, edges: DataFrame) -> DataFrame:
    """Weakly connected components of articles: ``page_id, component, size``.

    The graph is contracted until no edge is left: every node merges into the
    first of its neighbours and itself in an order drawn anew each time. Sizes and
    smallest ids are summed up on the way. They return to the articles through the
    same merges in reverse, so nothing is joined on the label of a giant component.
    """
    linked = article_edges(edges, articles)
    linked = _checkpointed(linked.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    nodes = articles.select("page_id").distinct()
    nodes = _checkpointed(nodes.select(F.col("page_id").alias("node"), F.col("page_id").alias("component"), F.lit(1).cast("long").alias("size")))
    merges = []
    while not linked.isEmpty():
        drawn = lambda name, n=len(merges): F.struct(F.xxhash64(F.lit(n), name).alias("draw"), F.col(name).alias("to"))
        both = linked.union(linked.select("dst", "src"))
        first = both.groupBy("src").agg(F.min(drawn("dst")).alias("near")).select(
            F.col("src").alias("node"), F.least("near", drawn("src"))["to"].alias("to")
        )
        merged = _checkpointed(nodes.join(first, "node", "left").withColumn("to", F.coalesce("to", "node")))
        merges.append(merged.select("node", "to"))
        nodes = merged.groupBy(F.col("to").alias("node")).agg(F.min("component").alias("component"), F.sum("size").alias("size"))
        nodes = _checkpointed(nodes)
        linked = (
            linked.join(first.select(F.col("node").alias("src"), F.col("to").alias("a")), "src")
            .join(first.select(F.col("node").alias("dst"), F.col("to").alias("b")), "dst")
            .where("a != b")
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct()
        )
        linked = _checkpointed(linked)
    for merge in reversed(merges):
        nodes = merge.join(nodes.withColumnRenamed("node", "to"), "to").select("node", "component", "size")
    return nodes.withColumnRenamed("node", "page_id")


def orphan_articles(articles: DataFrame, edges: DataFrame) -> DataFrame:
    """Articles that no other article links to."""
    e = article_edges(edges, articles)
    return articles.join(e.select(F.col("dst").alias("page_id")), "page_id", "left_anti").select("page_id", "title")


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """Pairs of distinct pages linking to each other: ``page_a < page_b`` with both counts."""
    src, dst, mentions = F.col("src_page_id"), F.col("dst_page_id"), F.col("mentions")
    pairs = edges.where(src != dst).groupBy(F.least(src, dst).alias("page_a"), F.greatest(src, dst).alias("page_b"))
    both = pairs.agg(F.sum(F.when(src < dst, mentions)).alias("mentions_ab"), F.sum(F.when(src > dst, mentions)).alias("mentions_ba"))
    return both.where(F.col("mentions_ab").isNotNull() & F.col("mentions_ba").isNotNull())


def self_links(edges: DataFrame) -> DataFrame:
    """Pages with an edge to themselves and its mention count."""
    return edges.where(F.col("src_page_id") == F.col("dst_page_id")).select(
        F.col("src_page_id").alias("page_id"), "mentions"
    )
