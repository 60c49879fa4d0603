"""Related articles by shared linkers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkcorpus.config import checkpoint_dir


def _best(pairs: DataFrame, key: str, n: int) -> DataFrame:
    """The first ``n`` rows of each key by similarity, then shared linkers, then the smaller id; adds ``rank``."""
    order = Window.partitionBy(key).orderBy(F.desc("similarity"), F.desc("shared"), "related_page_id")
    return pairs.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)


def _similarity(shared: Column, one: Column, other: Column) -> Column:
    return shared / (one + other - shared)


def related_articles(edges: DataFrame, n: int = 10, many_links: int = 1000) -> DataFrame:
    """The ``n`` articles most related to each: ``page_id, rank, related_page_id, shared, similarity``.

    ``edges`` has distinct links ``src, dst`` between different articles. Two
    articles share the linkers that link to both; similarity is the share of these
    among all linkers of either. All links count.

    Linkers with up to ``many_links`` links make pairs of what they link to. Pairs of
    one that links to half the wiki would be too many. Articles that have the same
    such linkers and equally many linkers in all are alike to everyone else through
    them, so it's enough to compare these classes and to keep the first members of
    each. Pairs that also share other linkers are among the pairs of the first kind,
    and their classes' linkers are added there.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    out = edges.groupBy("src").agg(F.count("*").alias("links"))
    listing = out.where(F.col("links") > many_links).select("src")
    few, many = edges.join(listing, "src", "left_anti"), edges.join(listing, "src")

    lists = many.groupBy("dst").agg(F.array_sort(F.collect_set("src")).alias("lists"))
    articles = edges.groupBy("dst").agg(F.count("*").alias("linkers")).join(lists, "dst", "left")
    none = F.array().cast("array<long>")
    articles = articles.select("dst", "linkers", F.coalesce("lists", none).alias("lists")).checkpoint()

    pairs = few.alias("a").join(few.alias("b"), "src").where("a.dst < b.dst").groupBy("a.dst", "b.dst").count().toDF("one", "other", "few")
    side = lambda name: articles.select(F.col("dst").alias(name), F.col("linkers").alias(f"n_{name}"), F.col("lists").alias(f"l_{name}"))
    scored = pairs.join(side("one"), "one").join(side("other"), "other")
    scored = scored.withColumn("shared", F.col("few") + F.size(F.array_intersect("l_one", "l_other")))
    scored = scored.withColumn("similarity", _similarity(F.col("shared"), F.col("n_one"), F.col("n_other")))
    columns = ["shared", "similarity"]
    both = scored.select(F.col("one").alias("page_id"), F.col("other").alias("related_page_id"), *columns).union(
        scored.select(F.col("other").alias("page_id"), F.col("one").alias("related_page_id"), *columns)
    )

    # Each member may itself be among the first of its class, hence one more.
    place = F.row_number().over(Window.partitionBy("lists", "linkers").orderBy("dst"))
    firsts = articles.where(F.size("lists") > 0).withColumn("place", place).where(F.col("place") <= n + 1)
    classes = firsts.groupBy("lists", "linkers").agg(F.collect_list("dst").alias("members")).checkpoint()
    by_list = classes.select(F.explode("lists").alias("list"), "lists", "linkers")
    near = (
        by_list.alias("a")
        .join(by_list.alias("b"), "list")
        .groupBy(F.col("a.lists"), F.col("a.linkers"), F.col("b.lists").alias("b_lists"), F.col("b.linkers").alias("b_linkers"))
        .agg(F.count("*").alias("shared"))
        .join(classes.select(F.col("lists").alias("b_lists"), F.col("linkers").alias("b_linkers"), "members"), ["b_lists", "b_linkers"])
        .withColumn("similarity", _similarity(F.col("shared"), F.col("linkers"), F.col("b_linkers")))
        .select(F.struct("lists", "linkers").alias("class"), F.explode("members").alias("related_page_id"), *columns)
    )
    best = _best(near, "class", n + 1).select("class.*", "related_page_id", *columns)
    through_lists = articles.join(best, ["lists", "linkers"]).where("dst != related_page_id")
    every = both.union(through_lists.select(F.col("dst").alias("page_id"), "related_page_id", *columns))
    # A pair found both ways has its full count from the first.
    whole = every.groupBy("page_id", "related_page_id").agg(F.max("shared").alias("shared"), F.max("similarity").alias("similarity"))
    return _best(whole, "page_id", n).select("page_id", "rank", "related_page_id", "shared", "similarity")
