"""A Merkle tree over a dataset's rows, with a proof for every row.

Each row is a leaf, rows of a group form a tree of eight-fold nodes, and the
groups' roots form a tree of their own. Whoever keeps the dataset's root can tell
from a row and its proof that the row is unchanged.

A tree is cut into partitions of consecutive leaves, aligned to its nodes. Every
partition computes its own subtree. Then partitions swap what they have in rounds,
each with one partition of every neighbouring subtree, and all of them hash the
common ancestor. After the last round each partition knows its way up to the root,
so nothing has to be passed down again. Only digests are shuffled.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkcorpus.config import scratch_path

FAN_OUT = 8
# Levels of the tree within a partition, which holds FAN_OUT ** LEVELS leaves.
LEVELS = 4
PROOF = "array<struct<before:string,after:string>>"


def leaf(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text, or ``-`` for null."""

    def written(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def folded(node: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, node, lambda h, level: F.sha2(F.concat(level["before"], h, level["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof, from the leaf upwards and from left to right, in one string."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _placed(leaves: DataFrame, levels: int) -> DataFrame:
    """Number the leaves of each ``tree`` by ``key``: adds ``place`` from 0, ``size`` of the tree and ``part``.

    Rows are sorted over all tasks. Each task numbers its own, and counts per tree
    and task give what comes before them.
    """
    order = ["tree", "key", "node"]
    rows = _saved(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "leaves")
    task = F.shiftright("at", 33).alias("task")
    along = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        rows.groupBy("tree", task)
        .agg(F.min("at").alias("first"), F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(along), F.lit(0)))
        .withColumn("size", F.sum("n").over(Window.partitionBy("tree")))
        .drop("n")
    )
    placed = rows.withColumn("task", task).join(runs, ["tree", "task"])
    return placed.withColumn("place", F.col("before") + F.col("at") - F.col("first")).withColumn(
        "part", F.floor(F.col("place") / FAN_OUT**levels)
    ).drop("task", "at", "first", "before")


def _hash(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _grown(leaves: pd.DataFrame, levels: int) -> list[list[str]]:
    """The nodes of a partition's subtree, level by level from its ordered leaves up to its root."""
    grown, size = [leaves["node"].tolist()], int(leaves["size"].iloc[0])
    while size > 1 and len(grown) <= levels:
        below = grown[-1]
        grown.append([_hash(below[n : n + FAN_OUT]) for n in range(0, len(below), FAN_OUT)])
        size = -(-size // FAN_OUT)
    return grown


def _exchanged(parts: DataFrame) -> DataFrame:
    """Let partitions swap subtree roots until each has its tree's root as ``node`` and the way there as ``proof``."""
    most = parts.agg(F.max("parts")).first()[0] or 0
    parts, width = parts.withColumn("proof", F.array().cast(PROOF)), 1
    while width < most:
        parts, width = _round(parts, width), width * FAN_OUT
    return parts


def _round(parts: DataFrame, width: int) -> DataFrame:
    """One round, in which every ``node`` stands for ``width`` partitions and is known to all of them.

    A partition's place within its subtree decides which partition of each
    neighbouring subtree it hears from. The last subtree can be smaller than its
    neighbours; its partitions then serve several others.
    """
    subtree = F.floor(F.col("part") / width)
    within = F.col("part") - subtree * width
    served = F.least(F.lit(width), F.col("parts") - subtree * width)
    run = F.floor(subtree / FAN_OUT) * FAN_OUT
    places = F.sequence(within, F.lit(width - 1).cast("long"), served)
    others = F.flatten(F.transform(F.sequence(run, run + FAN_OUT - 1), lambda s: F.transform(places, lambda place: s * width + place)))
    is_open = F.col("parts") > width
    to = F.when(is_open, F.filter(others, lambda p: p < F.col("parts"))).otherwise(F.array("part"))
    sent = parts.select("tree", "parts", "proof", F.col("part").alias("by"), F.struct(subtree.alias("subtree"), "node").alias("message"), F.explode(to).alias("part"))
    heard = sent.groupBy("tree", "part", "parts").agg(
        F.array_sort(F.collect_list("message")).alias("run"),
        F.first(F.when(F.col("by") == F.col("part"), F.col("proof")), ignorenulls=True).alias("proof"),
    )
    joined = lambda messages: F.array_join(F.transform(messages, lambda m: m["node"]), "")
    before, after = F.filter("run", lambda m: m["subtree"] < subtree), F.filter("run", lambda m: m["subtree"] > subtree)
    level = F.struct(joined(before).alias("before"), joined(after).alias("after"))
    return heard.select(
        "tree",
        "part",
        "parts",
        F.when(is_open, F.sha2(joined(F.col("run")), 256)).otherwise(F.col("run")[0]["node"]).alias("node"),
        F.when(is_open, F.concat("proof", F.array(level))).otherwise(F.col("proof")).alias("proof"),
    )


def _grow(leaves: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """The numbered leaves, and their partitions with root and proof."""

    def subtree(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("place", ignore_index=True)
        parts = -(-own["size"] // FAN_OUT**levels)
        return pd.DataFrame({"tree": own["tree"], "part": own["part"], "parts": parts, "node": _grown(own, levels)[-1][0]})[:1]

    placed = _saved(_placed(leaves, levels), "placed")
    subtrees = placed.select("tree", "part", "place", "size", "node").groupBy("tree", "part").applyInPandas(
        subtree, "tree string, part long, parts long, node string"
    )
    return placed, _saved(_exchanged(_saved(subtrees, "subtrees")), "partitions")


def _prove(placed: DataFrame, parts: DataFrame, levels: int) -> DataFrame:
    """Give every leaf its whole ``proof``, continuing that of its partition, and the partition's other columns."""
    own = [c for c in placed.columns if c not in ("tree", "part", "place", "size")]
    told = [c for c in parts.columns if c not in ("tree", "part", "parts", "node", "proof")]

    def prove(leaves: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        leaves, part = leaves.sort_values("place"), part.iloc[0]
        above = [{"before": p["before"], "after": p["after"]} for p in part["proof"]]
        steps = []
        for nodes in _grown(leaves, levels)[:-1]:
            runs = [nodes[n : n + FAN_OUT] for n in range(0, len(nodes), FAN_OUT)]
            steps.append([{"before": "".join(run[:n]), "after": "".join(run[n + 1 :])} for run in runs for n in range(len(run))])
        proofs = [[step[n // FAN_OUT**k] for k, step in enumerate(steps)] + above for n in range(len(leaves))]
        return leaves[own].assign(proof=proofs, **{c: part[c] for c in told})

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema if f.name in own]
    fields += [f"proof {PROOF}", *[f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema if f.name in told]]
    key = ["tree", "part"]
    return placed.groupBy(*key).cogroup(parts.groupBy(*key)).applyInPandas(prove, ", ".join(fields))


def prove_rows(docs: DataFrame, fields: list[str], group: str, key: str, keep: tuple[str, ...] = (), levels: int = LEVELS) -> DataFrame:
    """A proof for every row of a table: ``key, leaf, subroot, root, proof`` and the columns of ``keep``.

    The leaf covers ``fields``. Leaves of a ``group`` ascend by ``key``, null
    first; rows that share a key go by their digests, so the order of the input
    doesn't matter. ``subroot`` is the root of the row's group and ``root`` that of
    the table, whose groups ascend by their names' bytes, null first. ``proof``
    lists, per level, the joined digests before and after the row's own node; see
    ``folded``. Repeated rows are leaves of their own, columns not named are not
    read, and an empty table gives an empty result. ``levels`` sets the size of
    partitions and not the result.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = [F.col(c).alias(f"kept_{n}") for n, c in enumerate(keep)]
    leaves = docs.select(name.alias("tree"), F.col(key).alias("key"), leaf(*map(F.col, fields)).alias("node"), *kept)
    placed, parts = _grow(_saved(leaves, "digests"), levels)
    subroots = parts.where("part = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node")
    placed_roots, root_parts = _grow(subroots, levels)
    groups = _prove(placed_roots, root_parts.withColumn("root", F.col("node")), levels).select(
        F.col("key").alias("tree"), F.col("node").alias("subroot"), F.col("proof").alias("further"), "root"
    )
    known = parts.join(groups, "tree").withColumn("proof", F.concat("proof", "further")).drop("further")
    return _prove(placed, known, levels).select(
        F.col("key").alias(key),
        F.col("node").alias("leaf"),
        "subroot",
        "root",
        "proof",
        *[F.col(f"kept_{n}").alias(c) for n, c in enumerate(keep)],
    )
