"""Mix sources to target weights with exact word budgets.

Every document gets a hash as its place in a random order of its source. Running
totals of words along that order decide which documents the mix takes. They are
built in two steps, within ranges of the hash and over the totals of the ranges,
so the largest source is spread over as many tasks as there are ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranges of the hash into which each source is cut.
RANGES = 4096


def word_count(text):
    """Number of words, that is runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the rows of ``source`` in order of code points, null last."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % 3 + 1).cast("double"))


def source_targets(sizes: DataFrame, most_epochs: float = 3.0) -> DataFrame:
    """Words the mix takes from each source: adds ``target`` to ``source, source_size, weight``.

    The sources share the total size by weight. None gives more than
    ``most_epochs`` times its size; what it can't give is shared by weight among
    the others. Sources are filled in order of how soon they run out, so one
    pass over the table of sources settles all targets.
    """
    limit = F.col("source_size") * most_epochs
    order = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    return (
        sizes.withColumn("_level", (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("_full", limit <= F.col("_level") * F.col("weight"))
        .withColumn("_share", F.min(F.when(~F.col("_full"), F.struct(limit / F.col("weight"), "_level"))).over(everything)["_level"])
        .withColumn("target", F.when(F.col("_full"), limit).otherwise(F.col("_share") * F.col("weight")))
        .drop("_level", "_full", "_share")
    )


def mix_sources(docs: DataFrame, weigh=cycling_weights, most_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """Words taken from each document: ``doc_id, source, size, source_size, target, taken``.

    ``weigh`` adds a positive ``weight`` to the table of distinct sources. A
    target beyond a source's size repeats all of its documents; the rest is
    taken along the random order, and the last document gives only the words
    still missing, so each source meets its target to the word. The order
    depends on ``seed`` and ``doc_id`` alone and reruns agree. Null texts are
    empty documents, null sources form one source, repeated rows count as often
    as they occur, and an empty table gives an empty result.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).withColumn(
        "_key", F.xxhash64(F.lit(seed), "doc_id")
    )
    sized = sized.withColumn("_range", F.pmod(F.shiftright("_key", 40), F.lit(RANGES)))
    ranges = sized.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    along = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.withColumn("_offset", F.coalesce(F.sum("_words").over(along), F.lit(0)))
    sources = ranges.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(weigh(sources), most_epochs)
    plan = offsets.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    plan = plan.select(F.col("source").alias("_source"), F.col("_range").alias("_at"), "_offset", "source_size", "target")

    within = Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_at"))
    goal = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0)
    rest = goal - epochs * F.col("source_size") - F.col("_offset") - F.col("_before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.join(plan, same).select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs`` repeated as often as taken, a last part cut after its words.

    Takes the options of ``mix_sources``. Ids must be unique; documents without
    words leave no row.
    """
    taken = mix_sources(docs, **options).where("taken > 0").select(
        "doc_id", F.col("size").alias("_size"), F.col("taken").alias("_taken")
    )
    words = F.col("_taken") - F.col("_epoch") * F.col("_size")
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    repeats = docs.join(taken, "doc_id").withColumn(
        "_epoch", F.explode(F.sequence(F.lit(0), (F.ceil(F.col("_taken") / F.col("_size")) - 1).cast("int")))
    )
    cut = F.when(words < F.col("_size"), F.array_join(F.slice(pieces, 1, words.cast("int")), "")).otherwise(F.col("text"))
    mixed = repeats.withColumn("text", cut)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)
