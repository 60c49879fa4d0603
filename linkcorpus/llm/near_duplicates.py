"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

1. Every text becomes a set of word shingles and a sketch of it: the smallest
   hash in each bucket, kept as its number of leading zeros and a few mantissa
   bits. Texts with equal sets are one text from here on.
2. Bands of the sketch are hashed. Texts that share a band are compared, by
   their sketches, with the most central text of that band, so a band of n texts
   costs n comparisons. This groups texts into families.
3. Texts that a centre rejects may still be copies of each other. They meet again
   where they share two bands, and elect new centres among themselves until no
   text is left. Only texts of different families are compared, and bands that
   one family has to itself are done, so a large family costs no more for a few
   unlike texts in its bands.
4. Families are settled on full sets. Texts linked to the family's centre need no
   further comparison among themselves; each of the others is compared with the
   texts of its family that share one of its rarest shingles, which all texts
   similar enough do. Large families are cut into blocks.

No link between texts of one family is missed, whatever its size. Two texts at
the threshold share no band with a probability of about 3 in a million, and
fewer than two, which matters only if centres reject both, of 5 in 100,000.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkcorpus.config import scratch_path
from linkcorpus.llm.hashing import mix, shingles
from linkcorpus.llm.memory import give_back

REGISTERS, ROWS = 160, 5
MANTISSA_BITS = 10
# Chance that different smallest hashes of a bucket give the same register.
COLLISION = 0.4 / (1 << MANTISSA_BITS)
# Least estimated similarity to its centre that makes a text part of a family.
FAMILY = 0.5
# Estimated similarity to a centre from which on all copies of a text are in the centre's family too.
COVERED = 0.8
# Shingles of a family that one task compares at a time.
BLOCK = 1_000_000

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_SEEDS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64))
_PLACES = mix(np.arange(1000, 1000 + ROWS, dtype=np.uint64)) | np.uint64(1)
_BANDS = mix(np.arange(2000, 2000 + REGISTERS // ROWS, dtype=np.uint64))


def registers(found: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of hashes, 16 bits per bucket.

    A round deals the hashes over the buckets. Buckets that stay empty are filled
    by later rounds, which deal the same hashes in another way; the last rounds
    serve one bucket each, so small sets fill all buckets too.
    """
    least, at = np.full(REGISTERS, _EMPTY), 0
    while (least == _EMPTY).any():
        rounds = np.arange(at, min(2 * REGISTERS, at + 1 + 4 * REGISTERS // len(found)))
        hashes = mix(found[None, :] ^ _SEEDS[rounds][:, None])
        buckets = np.where((rounds < REGISTERS)[:, None], hashes % np.uint64(REGISTERS), (rounds - REGISTERS)[:, None])
        values = rounds.astype(np.uint64)[:, None] << np.uint64(54) | hashes >> np.uint64(10)
        np.minimum.at(least, buckets.astype(np.int64).ravel(), values.ravel())
        at = rounds[-1] + 1
    # A float holds just what a register keeps: the position of the first set bit, and the bits after it.
    bits = ((least & np.uint64((1 << 54) - 1)) | np.uint64(1)).astype(np.float64).view(np.uint64)
    return ((bits >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1023 << MANTISSA_BITS)).astype(np.uint16)


def estimate(a: bytes, b: bytes) -> float:
    """Jaccard similarity of two sketches, corrected for registers that agree by chance."""
    same = float((np.frombuffer(a, np.uint16) == np.frombuffer(b, np.uint16)).mean())
    return max(0.0, (same - COLLISION) / (1 - COLLISION))


def _estimates(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([estimate(x, y) for x, y in zip(a, b, strict=True)], dtype=float)


def _sketches(size: int):
    def sketch(texts: pd.Series) -> pd.DataFrame:
        give_back()
        rows = []
        for text in texts:
            found = shingles(text, size)
            if not len(found):
                rows.append((0, None, None, None))
                continue
            kept = registers(found)
            bands = mix((kept.reshape(-1, ROWS).astype(np.uint64) * _PLACES).sum(axis=1, dtype=np.uint64) + _BANDS)
            digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
            rows.append((len(found), digest, kept.tobytes(), bands.view(np.int64)))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "registers", "bands"])

    return F.pandas_udf(sketch, "n_shingles long, digest binary, registers binary, bands array<long>")


def _saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back, so that a lost executor costs no earlier step."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph given as ``a, b``: ``node, component``, the smallest node reachable.

    Every node moves to the first of its neighbours and itself in a random
    order, which merges nodes until no edge is left. An order serves two steps:
    the first makes the first node of a star its centre, the second ends the star.
    """
    steps = []
    while not edges.isEmpty():
        place = lambda c, n=len(steps) // 2: F.struct(F.xxhash64(F.lit(n), c).alias("h"), F.col(c).alias("to"))
        both = edges.union(edges.select("b", "a"))
        moved = both.groupBy("a").agg(F.min(place("b")).alias("near")).select(
            F.col("a").alias("node"), F.least("near", place("a"))["to"].alias("to")
        )
        moved = _saved(moved, "moved")
        steps.append(moved)
        edges = (
            edges.join(moved.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(moved.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        edges = _saved(edges, "edges")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0]
    for step in steps[1:]:
        step = step.select(F.col("node").alias("to"), F.col("to").alias("next"))
        found = found.join(step, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    least = found.groupBy("to").agg(F.min("node").alias("component"))
    return found.join(least, "to").select("node", "component")


def _shared(entries: DataFrame) -> DataFrame:
    """Entries ``doc_id, key`` whose key other texts have too, with their number as ``texts``."""
    shared = entries.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
    return entries.join(shared, "key")


def _between_families(entries: DataFrame) -> DataFrame:
    """Entries of the keys that several families share, with the number of their family's texts there as ``alike``."""
    sizes = entries.groupBy("key", "family").agg(F.count("*").alias("alike"))
    several = sizes.groupBy("key").agg(F.count("*").alias("families")).where("families > 1").select("key")
    return entries.join(several, "key").join(sizes, ["key", "family"])


def _elect(entries: DataFrame, sketches: DataFrame, centres: int) -> tuple[DataFrame, DataFrame]:
    """Compare the texts of each key with centres of other families, which the smallest families provide first.

    Returns the links ``a, b`` between families, and the entries whose copies may have escaped.
    """
    order = Window.partitionBy("key").orderBy("alike", F.desc("central"), "doc_id")
    chosen = entries.withColumn("place", F.row_number().over(order)).where(F.col("place") <= centres)
    chosen = chosen.select("key", F.col("doc_id").alias("centre"), F.col("family").alias("other"))
    met = entries.join(chosen, "key").where("family != other")
    compare = F.pandas_udf(_estimates, "double")
    compared = _saved(
        met.select("doc_id", "family", "centre", "other")
        .distinct()
        .join(sketches, "doc_id")
        .join(sketches.select(F.col("doc_id").alias("centre"), F.col("registers").alias("others")), "centre")
        .select("doc_id", "family", "centre", "other", compare("registers", "others").alias("likeness")),
        "compared",
    )
    covered = compared.where(F.col("likeness") >= COVERED).select("doc_id", "centre")
    done = met.join(covered, ["doc_id", "centre"]).select("key", "doc_id").union(chosen.select("key", "centre"))
    close = compared.where(F.col("likeness") >= FAMILY).select(F.col("family").alias("a"), F.col("other").alias("b"))
    return close, entries.drop("alike").join(done, ["key", "doc_id"], "left_anti")


def _pairs_of_keys(entries: DataFrame) -> DataFrame:
    """Replace the keys of each text by all pairs of them."""
    keys = entries.groupBy("doc_id", "central", "family").agg(F.array_sort(F.collect_set("key")).alias("keys"))
    later = lambda at: F.slice("keys", at + 2, F.size("keys"))
    pairs = F.flatten(F.transform("keys", lambda one, at: F.transform(later(at), lambda other: F.xxhash64(one, other))))
    return keys.select("doc_id", F.explode(pairs).alias("key"), "central", "family")


def _merged(texts: DataFrame, merger: DataFrame) -> DataFrame:
    """Texts with their ``family`` replaced by the one that it became part of."""
    merger = merger.select(F.col("node").alias("family"), "component")
    return texts.join(merger, "family", "left").withColumn("family", F.coalesce("component", "family")).drop("component")


def _families(texts: DataFrame) -> DataFrame:
    """Group texts around central ones: ``doc_id, family, central``, from ``doc_id, registers, bands``."""
    members = _saved(_shared(texts.select("doc_id", F.explode("bands").alias("key"))), "bands")
    central = members.groupBy("doc_id").agg(F.sum("texts").alias("central")).withColumn("family", F.col("doc_id"))
    sketches = texts.select("doc_id", "registers")
    entries = _saved(members.drop("texts").join(central, "doc_id").withColumn("alike", F.lit(1)), "entries")
    mergers, centres = [], 1
    while not entries.isEmpty():
        close, left = _elect(entries, sketches, centres)
        merger = _saved(connected(close.distinct()), "merger")
        left = _between_families(_merged(left, merger))
        if not mergers:
            left = _between_families(_pairs_of_keys(left))
        else:
            # More centres each time, so that a key of many unlike texts takes few steps.
            centres *= 4
        mergers.append(merger)
        entries = _saved(left, "entries")
    found = central
    for merger in mergers:
        found = _merged(found, merger)
    # A text that is close to no other needs no family.
    grown = reduce(DataFrame.union, [m.select(F.col("component").alias("family")) for m in mergers], central.select("family").limit(0))
    return found.join(grown.distinct(), "family", "left_semi").select("doc_id", "family", "central")


class _Sets:
    """Shingle sets side by side, searchable for those similar to a given one.

    Shingles are ordered from rare to frequent. Two sets that are similar enough
    share one of the first few of each, so only sets that do are compared in full.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.rank = np.empty(len(counts), np.int64)
        self.rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        ranks = self.rank[codes]
        self.ranks = ranks[np.lexsort((ranks, owner))]
        rare = np.arange(len(owner)) - self.starts[owner] < self._rarest(self.sizes)[owner]
        order = np.argsort(self.ranks[rare], kind="stable")
        self.having = owner[rare][order]
        self.ends = np.cumsum(np.bincount(self.ranks[rare], minlength=len(counts)))
        self.marks = np.zeros(len(counts), np.int64)

    def _rarest(self, size):
        """How many of the rarest shingles of a set must hold one of every similar set's."""
        return size - -(-self.percent * size // 100) + 1

    def linked(self, shingle_set: np.ndarray) -> np.ndarray:
        """Positions of the sets that are similar enough to the given one."""
        size = len(shingle_set)
        at = np.searchsorted(self.values, shingle_set)
        at = at[self.values[np.minimum(at, len(self.values) - 1)] == shingle_set]
        known = np.sort(self.rank[at])
        # Shingles that no set here has are the rarest of all.
        rare = known[: max(0, self._rarest(size) - (size - len(known)))]
        lists = [self.having[self.ends[r - 1] if r else 0 : self.ends[r]] for r in rare]
        near = np.unique(np.concatenate(lists)) if lists else np.empty(0, np.int64)
        sizes = self.sizes[near]
        alike = 100 * np.minimum(sizes, size) >= self.percent * np.maximum(sizes, size)
        near, sizes = near[alike], sizes[alike]
        if not len(near):
            return near
        first = np.cumsum(sizes) - sizes
        self.marks[known] = 1
        both = np.add.reduceat(self.marks[self.ranks[np.arange(sizes.sum()) + np.repeat(self.starts[near] - first, sizes)]], first)
        self.marks[known] = 0
        return near[100 * both >= self.percent * (sizes + size - both)]


def _settle(size: int, percent: int):
    """Links within a block of a family that join all that belongs together, and which texts the centre doesn't reach."""

    def settle(block: pd.DataFrame) -> pd.DataFrame:
        give_back()
        block = block.drop_duplicates("doc_id").sort_values(["central", "doc_id"], ascending=[False, True])
        ids = block["doc_id"].to_numpy()
        sets = [shingles(t, size) for t in block["text"]]
        index = _Sets(sets, percent)
        label = np.arange(len(ids))
        for n, shingle_set in enumerate(sets):
            if n and label[n] == label[0]:
                continue
            joined = np.unique(label[index.linked(shingle_set)])
            label[np.isin(label, joined)] = joined.min()
        return pd.DataFrame({"a": ids, "b": ids[label], "apart": label != label[0]})

    return settle


def _settle_apart(size: int, percent: int):
    """Links between texts that their family's centre doesn't reach and the texts of one other block."""

    def settle(block: pd.DataFrame) -> pd.DataFrame:
        asked, others = block[block["asked"]], block[~block["asked"]]
        links = []
        if len(asked) and len(others):
            index, ids = _Sets([shingles(t, size) for t in others["text"]], percent), others["doc_id"].to_numpy()
            labels = others["label"].to_numpy()
            for doc_id, text in zip(asked["doc_id"], asked["text"], strict=True):
                near = index.linked(shingles(text, size))
                _, first = np.unique(labels[near], return_index=True)
                links += [(doc_id, other) for other in ids[near][first]]
        return pd.DataFrame(links, columns=["a", "b"]).astype("int64")

    return settle


def _links(docs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links ``a, b`` that connect exactly the texts of each component."""
    families = _families(texts).join(texts.select("doc_id", "n_shingles"), "doc_id")
    totals = families.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"),
        F.max(F.struct("central", (-F.col("doc_id")).alias("id"))).alias("centre"),
    )
    placed = families.join(totals, "family").withColumn("is_centre", -F.col("centre.id") == F.col("doc_id"))
    own = F.array(F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = placed.select(
        "doc_id", "family", "blocks", "central", F.explode(F.when(F.col("is_centre"), everywhere).otherwise(own)).alias("block")
    )
    placed = _saved(placed, "families")
    # The families grow with the corpus, so they are never broadcast to the texts.
    content = docs.select("doc_id", "text").join(placed.hint("merge"), "doc_id")
    settled = content.groupBy("family", "block").applyInPandas(_settle(size, percent), "a long, b long, apart boolean")
    settled = _saved(settled, "settled")
    links = settled.where("a != b").select("a", "b")

    cut = placed.where("blocks > 1")
    apart = cut.join(settled.where("apart").select(F.col("a").alias("doc_id")).distinct(), "doc_id")
    if apart.isEmpty():
        return links
    labels = settled.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("label"))
    groups = (
        apart.join(texts.select("doc_id", "n_shingles"), "doc_id")
        .groupBy("family")
        .agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("groups"))
    )
    group = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.col("groups")).cast("int")
    asked = apart.join(groups, "family").select(
        "doc_id", "family", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), group.alias("group"), F.lit(True).alias("asked")
    )
    others = cut.join(groups, "family").select(
        "doc_id", "family", "block", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), F.lit(False).alias("asked")
    )
    rows = asked.union(others).join(labels, "doc_id").join(docs.select("doc_id", "text"), "doc_id")
    more = rows.groupBy("family", "block", "group").applyInPandas(_settle_apart(size, percent), "a long, b long")
    return links.union(more.where("a != b"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if the Jaccard similarity of their sets of ``size``-word
    shingles is at least ``percent`` %. ``component_id`` is the smallest id that
    links reach, and ``kept`` marks the document that has it. A text with fewer
    words is one shingle. A null text or one without words has none, stands
    alone and is kept. Rows that repeat an id stay and are taken for the same
    document; further columns are not read.
    """
    sketch = _sketches(size)(F.col("text"))
    sketched = _saved(docs.select("doc_id", sketch.alias("s")).select("doc_id", "s.*"), "sketches")
    copies = sketched.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = _saved(copies, "copies")
    texts = sketched.join(copies.select("digest", F.col("first").alias("doc_id")), ["digest", "doc_id"]).dropDuplicates(["doc_id"])
    texts = _saved(texts.drop("digest"), "texts")
    found = connected(_saved(_links(docs, texts, size, percent), "links"))
    groups = copies.join(found.withColumnRenamed("node", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component")
    )
    return (
        sketched.select("doc_id", "n_shingles", "digest")
        .join(groups, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
