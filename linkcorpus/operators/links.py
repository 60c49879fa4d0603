"""Link occurrences: explode, resolve through redirects, regroup, attach, count.

Mentions are small rows (ids, target, two offsets), so the shuffles here move
link data, not article text. The only shuffle that moves text is the join back
to the articles in ``attach_links``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkcorpus.config import DEFAULT_LINK_PREFIX, checkpoint_dir
from linkcorpus.functions.links import LINK_TYPE
from linkcorpus.functions.titles import strip_ws
from linkcorpus.operators.pages import redirect_table, select_articles


def link_mentions(articles: DataFrame, anchors: bool = False) -> DataFrame:
    """One row per link occurrence: ``page_id, title, pos, target, start, stop``.

    ``posexplode_outer`` keeps the explode from duplicating upstream expressions;
    articles without links give a null ``pos`` and are dropped. With ``anchors``
    each row also carries its anchor text, cut from the article text inside the
    row before exploding, so no join back to the text is needed.
    """
    links = F.col("links")
    if anchors:
        links = F.transform(
            "links",
            lambda l: F.struct(
                l["target"].alias("target"),
                l["start"].alias("start"),
                l["stop"].alias("stop"),
                F.substring(F.col("text"), l["start"] + 1, l["stop"] - l["start"]).alias("anchor"),
            ),
        )
    exploded = articles.select("page_id", "title", F.posexplode_outer(links).alias("pos", "link"))
    cols = [
        "page_id",
        "title",
        F.col("pos").cast("int").alias("pos"),
        F.col("link.target").alias("target"),
        F.col("link.start").alias("start"),
        F.col("link.stop").alias("stop"),
    ]
    if anchors:
        cols.append(F.col("link.anchor").alias("anchor"))
    return exploded.where(F.col("pos").isNotNull()).select(*cols)


def resolve_redirects(mentions: DataFrame, redirects: DataFrame) -> DataFrame:
    """Rewrite each mention's target through the redirect table, one hop.

    A left equi-join on the exact target string: a match takes the redirect's
    target, anything else (external, dangling, ``#fragment``) stays. Redirect
    sources are unique, so the mention count never changes. Spark broadcasts the
    redirect side only when its measured size is under the broadcast threshold;
    otherwise it is a sort-merge join whose hot targets adaptive execution splits.
    """
    r = redirects.select(F.col("source").alias("__source"), F.col("target").alias("__target"))
    joined = mentions.join(r, mentions["target"] == r["__source"], "left")
    cols = [c if c != "target" else F.coalesce("__target", "target").alias("target") for c in mentions.columns]
    return joined.select(*cols)


def collect_links(mentions: DataFrame) -> DataFrame:
    """Regroup mentions into one link list per page id, in ``pos`` (text) order, repeats kept."""
    grouped = mentions.groupBy("page_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "target", "start", "stop"))).alias("l")
    )
    return grouped.select(
        "page_id",
        F.transform("l", lambda x: F.struct(x["target"].alias("target"), x["start"].alias("start"), x["stop"].alias("stop")))
        .cast(LINK_TYPE)
        .alias("links"),
    )


def attach_links(articles: DataFrame, links: DataFrame, keep_unlinked: bool = False) -> DataFrame:
    """Join link lists back to the article text by page id.

    With ``keep_unlinked`` articles without links stay with an empty list;
    otherwise they are dropped.
    """
    base = articles.select("page_id", "title", "text")
    if keep_unlinked:
        out = base.join(links, "page_id", "left")
        return out.select(
            "page_id", "title", "text", F.coalesce("links", F.array().cast(LINK_TYPE)).alias("links")
        )
    return base.join(links, "page_id", "inner").select("page_id", "title", "text", "links")


def _mention_counts(mentions: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Mention rows and distinct linking pages per key.

    Counting distinct pages is done as two aggregations (distinct key+page,
    then count), both with map-side partial aggregation, so a hot target is
    pre-aggregated in every task before the shuffle.
    """
    per_page = mentions.groupBy(*keys, "page_id").agg(F.count(F.lit(1)).alias("n"))
    return per_page.groupBy(*keys).agg(
        F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("articles")
    )


def anchor_target_counts(resolved: DataFrame) -> DataFrame:
    """How often each exact anchor text links to each resolved target (mentions with ``anchor``)."""
    return _mention_counts(resolved, ["anchor", "target"]).select("anchor", "target", "mentions", "articles")


def anchor_ambiguity(resolved: DataFrame, link_prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    """Anchor texts with several internal targets, ranked by the entropy of their targets.

    Returns ``rank, anchor, mentions, targets, entropy``. Ranks come from a range
    sort: the place within a sorted part plus the sizes of the parts before it.
    """
    counts = anchor_target_counts(resolved.where(F.startswith(F.col("target"), F.lit(link_prefix))))
    n = F.col("mentions")
    per_anchor = counts.groupBy("anchor").agg(F.sum(n).alias("mentions"), F.count(F.lit(1)).alias("targets"), F.sum(n * F.log2(n)).alias("s"))
    scored = per_anchor.where("targets > 1").select("anchor", "mentions", "targets", (F.log2(n) - F.col("s") / n).alias("entropy"))
    order = [F.desc("order"), F.desc("mentions"), F.asc("anchor")]
    checkpoint_dir(resolved.sparkSession)
    parts = scored.withColumn("order", F.round("entropy", 12)).repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    placed = parts.withColumn("id", F.monotonically_increasing_id()).withColumn("part", F.shiftright("id", 33))
    # One row per part of the sort.
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    place = F.col("id").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("before") + 1
    return placed.join(F.broadcast(before), "part").select(place.alias("rank"), "anchor", "mentions", "targets", "entropy")


def link_target_counts(resolved: DataFrame) -> DataFrame:
    """Incoming mentions and linking pages for every resolved target."""
    return _mention_counts(resolved, ["target"]).select("target", "mentions", "articles")


def top_linked_targets(counts: DataFrame, n: int = 100, link_prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    """The ``n`` internal targets linked from the most distinct articles, ranked 1..n."""
    internal = counts.where(F.startswith(F.col("target"), F.lit(link_prefix)))
    # Top-k: each task keeps its best n, then the n survivors are ranked in one small task.
    top = internal.orderBy(F.desc("articles"), F.desc("mentions"), F.asc("target")).limit(n)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("articles"), F.desc("mentions"), F.asc("target"))).cast("int"),
    )
    return ranked.select("rank", "target", "articles", "mentions")


def page_title_key(target: Column, link_prefix: str = DEFAULT_LINK_PREFIX) -> Column:
    """The title a prefixed target names: prefix removed, cut before the first ``#``."""
    rest = F.substring(target, len(link_prefix) + 1, 1 << 30)
    return F.substring_index(rest, "#", 1)


def dangling_links(resolved: DataFrame, pages: DataFrame, link_prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    """Internal targets naming no existing page, with their mention and page counts."""
    internal = resolved.where(F.startswith(F.col("target"), F.lit(link_prefix)))
    counts = _mention_counts(internal, ["target"])
    counts = counts.withColumn("__title", page_title_key(F.col("target"), link_prefix))
    titles = pages.select(F.col("title").alias("__title")).distinct()
    return counts.join(titles, "__title", "left_anti").select("target", "mentions", "articles")


def external_link_hosts(mentions: DataFrame, link_prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    """External link occurrences and linking pages per host (lower-cased)."""
    ext = mentions.where(~F.startswith(F.col("target"), F.lit(link_prefix)))
    ext = ext.withColumn("host", F.translate(
        F.regexp_extract("target", r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    ))
    return _mention_counts(ext, ["host"]).select("host", "mentions", "articles")


def entity_dictionary(resolved: DataFrame, pages: DataFrame, link_prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    """Every name of every article with its evidence: ``name, page_id, is_title, is_redirect, mentions, share``.

    Names are article titles, titles of main-namespace redirects that lead to the
    article, and anchors of links that do (``resolved`` mentions with ``anchor``). ``mentions``
    counts the latter, and ``share`` is the article's part of all mentions of the
    name, null if it has none. A target leads to the page of its title, the smallest
    page id if several share it. In names, ``_`` is a space and outer white space is
    dropped; otherwise they compare exactly.
    """
    articles = select_articles(pages).select("page_id", "title")
    by_title = pages.groupBy("title").agg(F.min("page_id").alias("page_id")).join(articles.select("page_id"), "page_id", "left_semi")

    def leading(names: DataFrame) -> DataFrame:
        """Rows whose ``target`` leads to an article, with its ``page_id``."""
        internal = names.where(F.startswith("target", F.lit(link_prefix)))
        return internal.withColumn("title", page_title_key(F.col("target"), link_prefix)).join(by_title, "title")

    def evidence(rows: DataFrame, name: str, **columns: Column) -> DataFrame:
        found = {"is_title": F.lit(False), "is_redirect": F.lit(False), "mentions": F.lit(0).cast("long")} | columns
        return rows.select(strip_ws(F.translate(name, "_", " ")).alias("name"), "page_id", *[c.alias(n) for n, c in found.items()])

    sources = pages.where("ns = '0' and redirect is not null").select(F.concat(F.lit(link_prefix), "title").alias("source")).distinct()
    redirects = redirect_table(pages, link_prefix).join(sources, "source", "left_semi")
    redirects = redirects.withColumn("alias", F.substring("source", len(link_prefix) + 1, 1 << 30))
    anchors = resolved.groupBy("anchor", "target").agg(F.count("*").alias("n"))
    names = (
        evidence(articles, "title", is_title=F.lit(True))
        .union(evidence(leading(redirects), "alias", is_redirect=F.lit(True)))
        .union(evidence(leading(anchors), "anchor", mentions=F.col("n")))
    )
    merged = names.where("name != ''").groupBy("name", "page_id").agg(
        F.max("is_title").alias("is_title"), F.max("is_redirect").alias("is_redirect"), F.sum("mentions").alias("mentions")
    )
    total = F.sum("mentions").over(Window.partitionBy("name"))
    return merged.withColumn("share", F.when(total > 0, F.col("mentions") / total))
