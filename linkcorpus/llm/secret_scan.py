"""Find credentials in texts: known forms, and strings that pass for random.

Three forms are matched as such (assignments, access keys, hex digests). Other
long strings of letters and digits are put through a battery of randomness
tests under the encoding their characters suggest. How high a string must score
is set per length from the distinct strings of the whole corpus, so that few of
those reported are ordinary text and few random ones are lost: short strings that
pass by luck need a higher score than long ones.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkcorpus.llm.memory import give_back

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}")

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

# Encodings from the narrowest to the widest, each with its characters in order.
_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ENCODINGS = (
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _UPPER + "234567",
    _DIGITS + _LOWER,
    _DIGITS + _UPPER,
    _DIGITS + _UPPER + _LOWER,
    _UPPER + _LOWER + _DIGITS + "+/",
    _UPPER + _LOWER + _DIGITS + "-_",
    _UPPER + _LOWER + _DIGITS + "+/-_",
)

# Letters that make up two thirds of ordinary text in most languages.
_FREQUENT = "aeinorst"

# Lengths are banded by powers of two from 16; scores are kept in this many steps.
BANDS, STEPS = 12, 200
SCANNED = "known array<struct<start:int,end:int,kind:string>>, opaque array<struct<start:int,end:int,band:int,step:int,digest:long>>"


def _both_sides(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _uniform(counts: np.ndarray, expected: np.ndarray) -> float:
    """The p-value of a chi-squared test."""
    chi2, df = float(((counts - expected) ** 2 / expected).sum()), len(counts) - 1
    return 0.5 * math.erfc((((chi2 / df) ** (1 / 3)) - 1 + 2 / (9 * df)) / math.sqrt(4 / (9 * df)))


def _sort_of(symbol: str) -> int:
    """Digits and signs, then frequent and other letters of either case."""
    return (1 + 2 * symbol.isupper() + (symbol.lower() in _FREQUENT)) if symbol.isalpha() else 0


_SORTS = {a: np.array([_sort_of(c) for c in a]) for a in ENCODINGS}


def randomness(string: str) -> float:
    """How well a string passes for uniformly random symbols of its encoding, from 0 to 1.

    The least of four p-values, corrected for taking the least, so that random
    strings score evenly from 0 to 1: chi-squared uniformity of the symbols and of
    sorts of symbols (names have few digits and capitals, and many of the frequent
    letters), number of runs above and below the middle of the alphabet, and
    correlation of neighbours. Strings without both letters and digits are words
    or numbers and score 0.
    """
    body = string.rstrip("=")
    if not (re.search("[0-9]", body) and re.search("[A-Za-z]", body)):
        return 0.0
    alphabet = next((a for a in ENCODINGS if not set(body) - set(a)), None)
    if alphabet is None:
        return 0.0
    values = np.array([alphabet.index(c) for c in body], float)
    n, size = len(values), len(alphabet)
    counts = np.bincount(values.astype(int), minlength=size)
    uniform = _uniform(counts, np.full(size, n / size))
    share = np.bincount(_SORTS[alphabet]) / size
    sorts = _uniform(np.bincount(_SORTS[alphabet], counts)[share > 0], n * share[share > 0])
    high = values >= size / 2
    above = int(high.sum())
    below = n - above
    if not above or not below:
        return 0.0
    expected = 2 * above * below / n + 1
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    runs = _both_sides((1 + int((high[1:] != high[:-1]).sum()) - expected) / spread)
    centred = values - values.mean()
    serial = _both_sides(float((centred[1:] * centred[:-1]).sum() / max((centred**2).sum(), 1e-9)) * math.sqrt(n))
    return 1 - (1 - min(uniform, sorts, runs, serial)) ** 4


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the three known forms, leftmost and non-overlapping within a form, in code points."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _band(length: int) -> int:
    return min(BANDS - 1, max(0, length.bit_length() - 5))


def _digest(string: str) -> int:
    return int.from_bytes(hashlib.blake2b(string.encode(), digest_size=8).digest(), signed=True)


def _scan_text(text: str) -> tuple[list, list]:
    """Spans of the known forms, and ``start, end, band, step, digest`` of each long string outside them."""
    known, opaque = known_spans(text), []
    for m in OPAQUE.finditer(text):
        if not any(start < m.end() and m.start() < end for start, end, _ in known):
            score = randomness(m[0])
            opaque.append((*m.span(), _band(len(m[0])), min(STEPS - 1, int(score * STEPS)), _digest(m[0])))
    return known, opaque


def _scan(texts: pd.Series) -> pd.DataFrame:
    rows = [_scan_text(text or "") for text in texts]
    as_dicts = lambda spans, names: [dict(zip(names, s, strict=True)) for s in spans]
    return pd.DataFrame(
        {
            "known": [as_dicts(k, ("start", "end", "kind")) for k, _ in rows],
            "opaque": [as_dicts(o, ("start", "end", "band", "step", "digest")) for _, o in rows],
        }
    )


def least_steps(counts: dict[tuple[int, int], int], false_share: float) -> list[int]:
    """The lowest score per length band from which strings are reported.

    ``counts`` has the distinct strings per band and step. Scores are p-values of
    randomness. Strings are first rejected as ordinary by the Benjamini-Hochberg
    procedure, with at most ``false_share`` of the rejected being random; this
    needs no least number of strings. Scores of random strings are uniform, and
    ordinary ones get rarer towards 1. So the top quarter of a band, with room for
    chance, tells how many random strings there are. The cut rises up to the middle
    until the rest above it is within ``false_share``; if it never is, what scores
    high is the tail of the ordinary strings, and the band reports nothing.
    """
    cuts = []
    for band in range(BANDS):
        seen = np.array([counts.get((band, step), 0) for step in range(STEPS)], float)
        above = seen[::-1].cumsum()[::-1]
        rejected = np.flatnonzero(np.arange(1, STEPS + 1) / STEPS <= false_share * seen.cumsum() / max(1.0, seen.sum()))
        top = above[3 * STEPS // 4]
        random = (4 * (top + math.sqrt(top)) + 2) * (1 - np.arange(STEPS) / STEPS)
        good = (above > 0) & (random >= (1 - false_share) * above)
        good[: max(1, rejected[-1] + 1 if len(rejected) else 0)] = False
        good[STEPS // 2 + 1 :] = False
        cuts.append(int(good.argmax()) if good.any() else STEPS)
    return cuts


def find_secrets(docs: DataFrame, false_share: float = 0.1) -> DataFrame:
    """Every credential of every whole text: ``doc_id, spans``, spans as ``array<struct<start,end,kind>>``.

    Spans are half-open, count code points and come ordered by start. Kinds are
    ``assign``, ``access``, ``hex`` and ``random``; the last never overlaps
    another. A null or empty text has no spans, repeated rows stay, and further
    columns are not read. The cuts for ``random`` come from all documents; only
    the counts of distinct strings per length and score reach Spark's driver.
    """
    scanned = _scanned()
    least = F.array(*[F.lit(c) for c in _cuts(docs, false_share)])
    added = F.transform(
        F.filter(scanned["opaque"], lambda o: o["step"] >= F.element_at(least, o["band"] + 1)),
        lambda o: F.struct(o["start"].alias("start"), o["end"].alias("end"), F.lit("random").alias("kind")),
    )
    spans = F.when(F.size(added) == 0, scanned["known"]).otherwise(F.array_sort(F.concat(scanned["known"], added), _by_start))
    return docs.select("doc_id", spans.alias("spans"))


def _scanned() -> Column:
    return F.pandas_udf(_scan, SCANNED)(F.col("text"))


def _cuts(docs: DataFrame, false_share: float) -> list[int]:
    """The lowest score per length band from which strings of these documents are reported."""
    counted = (
        docs.where(F.col("text").rlike(OPAQUE.pattern))
        .select(F.explode(_scanned()["opaque"]).alias("o"))
        .select("o.digest", "o.band", "o.step")
        .distinct()
        .groupBy("band", "step")
        .count()
        .collect()
    )
    return least_steps({(r["band"], r["step"]): r["count"] for r in counted}, false_share)


def _by_start(a: Column, b: Column) -> Column:
    order = lambda s: s["start"].cast("long") * len(KINDS) + F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    return F.signum(order(a) - order(b)).cast("int")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and positions of credentials per document.

    ``doc_id, n_assign, n_access, n_hex, n_random, base_sha256, spans``: spans are
    written ``kind:start:end`` and joined by commas; ``base_sha256`` is the
    digest of that list for the three known forms alone.
    """
    found = find_secrets(docs)
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def _redacted(text: str, cuts: list[int]) -> str:
    known, opaque = _scan_text(text)
    spans = [(start, end) for start, end, _ in known] + [(start, end) for start, end, band, step, _ in opaque if step >= cuts[band]]
    out, at = [], 0
    for start, end in sorted(spans, key=lambda s: s[0]):
        if end > at:
            out += [text[at : max(at, start)], "[SECRET]" if start >= at else ""]
            at = end
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame, false_share: float = 0.1) -> DataFrame:
    """``docs`` with each credential replaced by ``[SECRET]``; overlapping ones share one mark. Null texts stay null.

    Texts are scanned and rewritten in one pass. Two chained functions would need
    two Python workers for each running task, and Spark keeps those, with their
    memory, while the next steps run.
    """
    cuts = _cuts(docs, false_share)

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = pd.Series([t if t is None else _redacted(t, cuts) for t in texts])
            del texts
            give_back()
            yield found
            del found
        give_back()

    return docs.withColumn("text", redact(F.col("text")))
