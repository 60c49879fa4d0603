"""Document fingerprints that tell what changed between two versions.

A text is cut into short runs of words within its paragraphs, and their digests
are added up in the cells of an invertible Bloom lookup table. Subtracting the
tables of two texts leaves the digests they don't share. Cells that hold a
single digest give it away, which frees further cells, until all are recovered.
If that gets stuck, the two tables are built again four times as large.

A fingerprint is such a table, written as text. Two stored fingerprints are
compared without their texts, or found too small for what has changed.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkcorpus.llm.hashing import mix

# Up to eight words of a line, ending early where a sentence does.
PIECE = re.compile(r"(?:\S*[^\s.!?][^\S\n]+){0,7}\S+")
# A digest goes into one cell of each of three tables; the first try has this many cells per table.
TABLES, WIDTH = 3, 8
_TABLE_SEEDS = mix(np.arange(1, TABLES + 1, dtype=np.uint64))
# Texts compared together are limited to about this many characters.
TOGETHER = 2_000_000


def digests(text: str | None) -> np.ndarray:
    """Distinct 64-bit digests of a text's pieces; repetitions are numbered so that each counts."""
    found = np.array(list(map(xxhash.xxh3_64_intdigest, PIECE.findall(text or ""))), np.uint64)
    if not len(found):
        return found
    order = np.argsort(found, kind="stable")
    ordered = found[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    place = np.arange(len(found))
    return mix(ordered + (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64))


class Sketches:
    """Tables of many texts at once: number, sum and checksum of the digests in each cell."""

    def __init__(self, texts: int, width: int):
        self.width = width
        self.cells = texts * TABLES * width
        self.count = np.zeros(self.cells, np.int64)
        self.total, self.check = np.zeros(self.cells, np.uint64), np.zeros(self.cells, np.uint64)

    @classmethod
    def of(cls, sets: list[np.ndarray], width: int) -> Sketches:
        """The tables of texts given by their digests."""
        tables = cls(len(sets), width)
        digest = np.concatenate([*sets, np.empty(0, np.uint64)])
        tables.add(np.repeat(np.arange(len(sets)), [len(s) for s in sets]), digest, np.ones(len(digest), np.int64))
        return tables

    @classmethod
    def read(cls, fingerprints: list[str]) -> Sketches:
        """The tables of stored fingerprints, all of one size."""
        cells = np.frombuffer(b"".join(map(base64.b64decode, fingerprints)), "<u8").reshape(-1, 3)
        tables = cls(len(fingerprints), len(cells) // (len(fingerprints) * TABLES))
        tables.count, tables.total, tables.check = cells[:, 0].astype(np.int64), cells[:, 1].copy(), cells[:, 2].copy()
        return tables

    def minus(self, other: Sketches) -> Sketches:
        """Tables of what differs: with a count of 1 what only these hold, with -1 what only the others do."""
        left = Sketches(self.cells // (TABLES * self.width), self.width)
        left.count, left.total, left.check = self.count - other.count, self.total - other.total, self.check - other.check
        return left

    def sizes(self) -> np.ndarray:
        """How many digests each text has."""
        return self.count.reshape(-1, TABLES, self.width)[:, 0].sum(axis=1)

    def places(self, text: np.ndarray, digest: np.ndarray) -> np.ndarray:
        within = mix(digest[None, :] ^ _TABLE_SEEDS[:, None]) % np.uint64(self.width)
        return (text[None, :] * TABLES + np.arange(TABLES)[:, None]) * self.width + within.astype(np.int64)

    def add(self, text: np.ndarray, digest: np.ndarray, sign: np.ndarray) -> np.ndarray:
        """Add digests to the tables of their texts, or take them away where the sign is -1; gives the cells."""
        at, factor = self.places(text, digest).ravel(), sign.astype(np.int64)
        np.add.at(self.count, at, np.tile(factor, TABLES))
        np.add.at(self.total, at, np.tile(digest * factor.view(np.uint64), TABLES))
        np.add.at(self.check, at, np.tile(mix(digest) * factor.view(np.uint64), TABLES))
        return at

    def written(self) -> list[str]:
        """Each text's tables as base64 of the counts, sums and checksums."""
        cells = np.stack([self.count.view(np.uint64), self.total, self.check], axis=1)
        rows = cells.reshape(-1, TABLES * self.width * 3)
        return [base64.b64encode(row.astype("<u8").tobytes()).decode() for row in rows]

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recover what the tables hold: text, digest and sign of each, and which texts got stuck."""
        found, at = [], np.arange(self.cells)
        while len(at):
            sign = self.count[at]
            at, sign = at[abs(sign) == 1], sign[abs(sign) == 1]
            digest = self.total[at] * sign.view(np.uint64)
            single = mix(digest) * sign.view(np.uint64) == self.check[at]
            text, digest, sign = at[single] // (TABLES * self.width), digest[single], sign[single]
            _, once = np.unique(mix(digest + mix(text.astype(np.uint64))), return_index=True)
            if not len(once):
                break
            found.append((text[once], digest[once], sign[once]))
            at = np.unique(self.add(text[once], digest[once], -sign[once]))
        stuck = ((self.count != 0) | (self.total != 0)).reshape(-1, TABLES * self.width).any(axis=1)
        parts = [np.concatenate([f[n] for f in found]) if found else np.empty(0, np.int64) for n in range(3)]
        return parts[0], parts[1], parts[2], stuck


def recovered(tables: Sketches) -> list[tuple[np.ndarray, np.ndarray] | None]:
    """For each pair of versions the digests that were removed and those that were added; None if the tables are too small."""
    text, digest, sign, stuck = tables.peel()
    order = np.argsort(text, kind="stable")
    digest, sign, ends = digest[order], sign[order], np.searchsorted(text[order], np.arange(len(stuck) + 1))
    parts = [(digest[ends[n] : ends[n + 1]], sign[ends[n] : ends[n + 1]]) for n in range(len(stuck))]
    return [None if failed else (own[by > 0], own[by < 0]) for failed, (own, by) in zip(stuck, parts, strict=True)]


def differences(old: list[np.ndarray], new: list[np.ndarray], width: int = WIDTH) -> list[tuple[np.ndarray, np.ndarray]]:
    """The digests removed and added between the versions, from tables of at least the given width."""
    result: list = [None] * len(old)
    left = list(range(len(old)))
    while left:
        found = recovered(Sketches.of([old[n] for n in left], width).minus(Sketches.of([new[n] for n in left], width)))
        for n, change in zip(left, found, strict=True):
            result[n] = change
        left, width = [n for n in left if result[n] is None], width * 4
    return result


def _likeness(pieces: int, change: tuple[np.ndarray, np.ndarray]) -> float:
    """Twice the common pieces over all pieces of two texts."""
    return float(pieces - len(change[0]) - len(change[1])) / pieces if pieces else 1.0


def fingerprint(text: Column, width: int = WIDTH) -> Column:
    """Fingerprint of a text, null being empty, to store and compare with ``changes`` later.

    It holds 3 * ``width`` cells, which usually tell up to ``width`` changed pieces apart.
    """

    def written(texts: pd.Series) -> pd.Series:
        return pd.Series([Sketches.of([digests(t)], width).written()[0] for t in texts], dtype=object)

    return F.pandas_udf(written, "string")(text)


def _changes(old: pd.Series, new: pd.Series) -> pd.DataFrame:
    rows: list = [(None, None, None)] * len(old)
    sizes = old.str.len().where(old.str.len() == new.str.len())
    for _, same in sizes.dropna().groupby(sizes):
        at = [old.index.get_loc(n) for n in same.index]
        before, after = Sketches.read(old.iloc[at].tolist()), Sketches.read(new.iloc[at].tolist())
        for n, pieces, change in zip(at, before.sizes() + after.sizes(), recovered(before.minus(after)), strict=True):
            if change is not None:
                rows[n] = (_likeness(pieces, change), *(part.view(np.int64) for part in change))
    return pd.DataFrame(rows, columns=["likeness", "removed", "added"])


def changes(old: Column, new: Column) -> Column:
    """What differs between two stored fingerprints: ``struct<likeness, removed, added>``.

    ``removed`` and ``added`` are digests of pieces. All three are null if more has
    changed than the fingerprints can tell, so that larger ones are needed, if
    their sizes differ, and if one is null.
    """
    return F.pandas_udf(_changes, "likeness double, removed array<long>, added array<long>")(old, new)


def _compare(texts: pd.Series, *versions: pd.Series) -> pd.DataFrame:
    """Fingerprints of each text and its versions, and how alike they are."""
    out, start, size = [], 0, 0
    columns = [texts, *versions]
    for end in range(1, len(texts) + 1):
        size += sum(len(c.iloc[end - 1] or "") for c in columns)
        if size < TOGETHER and end < len(texts):
            continue
        sets = [[digests(t) for t in c.iloc[start:end]] for c in columns]
        tables = [Sketches.of(s, WIDTH) for s in sets]
        printed, alike = [t.written() for t in tables], []
        for table, other in zip(tables[1:], sets[1:], strict=True):
            found = recovered(tables[0].minus(table))
            stuck = [n for n, change in enumerate(found) if change is None]
            larger = differences([sets[0][n] for n in stuck], [other[n] for n in stuck], 4 * WIDTH)
            for n, change in zip(stuck, larger, strict=True):
                found[n] = change
            alike.append(list(map(_likeness, tables[0].sizes() + table.sizes(), found)))
        for n in range(end - start):
            out.append(([p[n] for p in printed], [a[n] for a in alike]))
        start, size = end, 0
    return pd.DataFrame(out, columns=["fingerprints", "likeness"])


def compare_versions(docs: DataFrame, text: str, versions: list[str]) -> DataFrame:
    """Add ``fingerprints`` (of ``text``, then of each version) and ``likeness`` (of each version to ``text``).

    Likeness is the share of pieces that two texts have in common, from 0 to 1,
    as twice the common ones over all. It comes from the fingerprints, or from
    larger ones where those are too small for the differences, and is exact. Equal texts have equal fingerprints and likeness 1. A null text
    counts as empty; two empty texts are alike. Existing columns of those two
    names are replaced.
    """
    compare = F.pandas_udf(_compare, "fingerprints array<string>, likeness array<double>")
    found = docs.withColumn("_compared", compare(text, *versions))
    return found.withColumns({c: F.col("_compared")[c] for c in ("fingerprints", "likeness")}).drop("_compared")
