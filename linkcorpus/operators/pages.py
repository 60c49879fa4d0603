"""Page-table filters and projections: articles, the redirect alias table, records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.config import DEFAULT_LINK_PREFIX
from linkcorpus.functions.titles import WHITE_SPACE, canonical_target, upper_first_if_lower


def is_article(ns="ns", redirect="redirect", text="wikitext"):
    """Main namespace, not a redirect, raw text neither null nor empty."""
    return (F.col(ns) == "0") & F.col(redirect).isNull() & F.col(text).isNotNull() & (F.col(text) != "")


def select_articles(pages: DataFrame) -> DataFrame:
    """Keep article pages: ``page_id, title, text`` (the raw wikitext)."""
    return pages.where(is_article()).select("page_id", "title", F.col("wikitext").alias("text"))


def redirect_table(pages: DataFrame, link_prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    """Redirect pages of every namespace as ``source -> target``, both prefixed.

    The source is the stored title; the target is the canonical redirect
    attribute. A source held by several pages keeps its smallest target, so
    every source has exactly one row and joins on it never multiply rows.
    """
    pairs = pages.where(F.col("redirect").isNotNull()).select(
        F.concat(F.lit(link_prefix), F.col("title")).alias("source"),
        canonical_target(F.concat(F.lit(link_prefix), F.col("redirect")), link_prefix).alias("target"),
    )
    return pairs.groupBy("source").agg(F.min("target").alias("target"))


def template_usage_counts(articles: DataFrame) -> DataFrame:
    """How often each template is used: ``template, uses, articles``, from raw wikitext.

    Exactly two opening braces start a use. Its name runs to the next pipe, brace
    or angle bracket and is written like a page title. Parser functions, whose
    names start with ``#``, are left out.
    """
    starts = F.slice(F.split("text", r"(?<!\{)\{\{(?!\{)", -1), 2, 1 << 30)
    names = F.transform(starts, lambda p: F.regexp_extract(p, r"^[^|{}<>]*+", 0))
    uses = articles.select("page_id", F.explode(names).alias("name"))
    title = upper_first_if_lower(F.btrim(F.translate("name", " ", "_"), F.lit(WHITE_SPACE + "_")))
    named = uses.select("page_id", title.alias("template")).where("template != '' and not startswith(template, '#')")
    per_article = named.groupBy("template", "page_id").agg(F.count(F.lit(1)).alias("n"))
    return per_article.groupBy("template").agg(F.sum("n").alias("uses"), F.count(F.lit(1)).alias("articles"))


def canonicalize_targets(df: DataFrame, col: str = "target", link_prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    """Make a column of raw link or redirect targets joinable (canonical after the prefix)."""
    return df.withColumn(col, canonical_target(F.col(col), link_prefix))


def to_records(articles: DataFrame) -> DataFrame:
    """The published record as a JSON string per article: ``page_id, record``."""
    return articles.select(
        "page_id",
        F.to_json(F.struct("title", "text", F.col("links"))).alias("record"),
    )


def title_collisions(pages: DataFrame) -> DataFrame:
    """Titles held by more than one page id, with the ids sorted ascending."""
    return (
        pages.groupBy("title")
        .agg(F.array_sort(F.collect_set("page_id")).alias("page_ids"))
        .withColumn("pages", F.size("page_ids").cast("bigint"))
        .where(F.col("pages") > 1)
    )


def namespace_page_counts(pages: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Pages, redirects and articles per namespace, named from the namespace list."""
    counts = pages.groupBy("ns").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count("redirect").alias("redirects"),
        F.sum(is_article().cast("long")).alias("articles"),
    )
    listed = namespaces.select("ns_key", "name", F.col("ns_key").cast("string").alias("ns"))
    joined = listed.join(counts, "ns", "full_outer")
    return joined.select(
        F.coalesce(F.col("ns_key"), F.expr("try_cast(ns as int)")).alias("ns_key"),
        "name",
        F.coalesce("pages", F.lit(0)).alias("pages"),
        F.coalesce("redirects", F.lit(0)).alias("redirects"),
        F.coalesce("articles", F.lit(0)).alias("articles"),
    )


# Reference SQL (DuckDB dialect, tables as views under their names) for tests.
SELECT_ARTICLES_SQL = """
SELECT page_id, title, wikitext AS text
FROM wiki_pages
WHERE ns = '0' AND redirect IS NULL AND wikitext IS NOT NULL AND wikitext <> ''
"""

TITLE_COLLISIONS_SQL = """
SELECT title, list_sort(array_agg(DISTINCT page_id)) AS page_ids, count(DISTINCT page_id) AS pages
FROM wiki_pages
GROUP BY title
HAVING count(DISTINCT page_id) > 1
"""

NAMESPACE_PAGE_COUNTS_SQL = """
WITH c AS (
  SELECT ns, count(*) AS pages, count(redirect) AS redirects,
         sum(CASE WHEN ns = '0' AND redirect IS NULL AND wikitext IS NOT NULL AND wikitext <> ''
                  THEN 1 ELSE 0 END) AS articles
  FROM wiki_pages GROUP BY ns
)
SELECT coalesce(n.ns_key, try_cast(c.ns AS INTEGER)) AS ns_key, n.name,
       coalesce(c.pages, 0) AS pages, coalesce(c.redirects, 0) AS redirects,
       CAST(coalesce(c.articles, 0) AS BIGINT) AS articles
FROM namespaces n FULL OUTER JOIN c ON CAST(n.ns_key AS VARCHAR) = c.ns
"""
