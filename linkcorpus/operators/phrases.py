"""Find a large dictionary of phrases in all article texts.

The phrases are the link anchors of the corpus itself, so there can be as many as
there are links. No task holds them: their hashes set bits in a filter of fixed
size, each task hashes the text windows that start and end at word borders, and the
few windows that pass the filter are counted by their exact text. What passed by
chance has no link and falls out there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.config import DEFAULT_LINK_PREFIX, checkpoint_dir

# Longer phrases are looked for where their first characters, so many, are found.
LONG = 64

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _slots(windows: np.ndarray, length: int, bits: int) -> np.ndarray:
    """The filter's bit for each window hash of a length."""
    mixed = (windows ^ np.uint64(length * 0x632BE59BD9B4E019 & (1 << 64) - 1)) * np.uint64(0xFF51AFD7ED558CCD)
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xC4CEB9FE1A85EC53) >> np.uint64(64 - bits)


class _Text:
    """Hashes of any part of a text in constant time, and where words begin and end."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(points), _BASE)]))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum((points + np.uint64(1)) * powers[:-1], dtype=np.uint64)])
        self.inverse = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(points), _INVERSE)]))
        kinds, at = np.unique(points, return_inverse=True)
        word = np.array([chr(c).isalpha() or chr(c).isdecimal() for c in kinds], bool)[at] if len(points) else np.empty(0, bool)
        # A phrase may start after, and end before, anything but a letter or digit.
        self.starts = np.flatnonzero(~np.concatenate([[False], word[:-1]])) if len(points) else np.empty(0, np.int64)
        self.may_end = ~np.concatenate([word, [False]])

    def windows(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[starts + length] - self.sums[starts]) * self.inverse[starts]


def _anchors(text: str, links, link_prefix: str) -> set[str]:
    found = {text[l["start"] : l["stop"]] for l in links if l["target"].startswith(link_prefix)}
    return {a for a in found if any(c.isalpha() or c.isdecimal() for c in a)}


def _filter(articles: DataFrame, link_prefix: str, bits: int) -> tuple[np.ndarray, list[int]]:
    """The filter of all anchors, and the lengths that occur."""

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for anchor in set().union(*(_anchors(t, l, link_prefix) for t, l in zip(batch["text"], batch["links"], strict=True))):
                text, first = _Text(anchor), np.zeros(1, np.int64)
                for length in {len(anchor), min(len(anchor), LONG)}:
                    slot = int(_slots(text.windows(first, length), length, bits)[0])
                    rows.append((length, slot >> 6, np.uint64(1 << (slot & 63)).astype(np.int64)))
            yield pd.DataFrame(rows, columns=["length", "slot", "bits"]).drop_duplicates()

    marks = articles.select("text", "links").mapInPandas(mark, "length int, slot long, bits long").checkpoint()
    found = np.zeros(1 << (bits - 6), np.uint64)
    for row in marks.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toLocalIterator():
        found[row["slot"]] = np.int64(row["bits"]).astype(np.uint64)
    return found, sorted(r["length"] for r in marks.select("length").distinct().collect())


def _occurring(text: str, known: np.ndarray, lengths: list[int], bits: int) -> set[str]:
    """Parts of a text, between word borders, that pass the filter."""
    own, found = _Text(text), set()

    def passing(starts: np.ndarray, length: int) -> np.ndarray:
        starts = starts[starts + length <= len(text)]
        slots = _slots(own.windows(starts, length), length, bits)
        return starts[(known[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)]

    starts = own.starts
    for length in lengths:
        near = passing(starts, length)
        found.update(text[n : n + length] for n in near[own.may_end[near + length]].tolist())
        if length == LONG:
            starts = near
    return found


def anchor_link_probability(articles: DataFrame, link_prefix: str = DEFAULT_LINK_PREFIX, bits: int = 27) -> DataFrame:
    """How many of the articles that contain an anchor text also link it: ``phrase, linked, containing, probability``.

    ``articles`` are annotated ones. An article contains a phrase if it links it or
    if the phrase stands anywhere in its text without a letter or digit directly
    before or after it. Comparison is exact. Anchors of external links and those
    without any letter or digit don't count. The filter has ``2 ** bits`` bits
    however many phrases there are; more phrases let more windows through to the
    count, which doesn't change the result.
    """
    checkpoint_dir(articles.sparkSession)
    articles = articles.select("text", "links").checkpoint()
    known, lengths = _filter(articles, link_prefix, bits)
    # Lengths above LONG start from what LONG lets through, so LONG itself is always looked up before them.
    lengths = sorted({*lengths, *([LONG] if lengths and lengths[-1] > LONG else [])})
    shared = articles.sparkSession.sparkContext.broadcast(known)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            phrases, linked = [], []
            for text, links in zip(batch["text"], batch["links"], strict=True):
                own = _anchors(text, links, link_prefix)
                every = list(own | _occurring(text, shared.value, lengths, bits))
                phrases += every
                linked += [int(p in own) for p in every]
            yield pd.DataFrame({"phrase": np.array(phrases, object), "linked": np.array(linked, np.int64)})

    counts = articles.mapInPandas(find, "phrase string, linked long").groupBy("phrase").agg(
        F.sum("linked").alias("linked"), F.count("*").alias("containing")
    )
    return counts.where("linked > 0").withColumn("probability", F.col("linked") / F.col("containing"))
