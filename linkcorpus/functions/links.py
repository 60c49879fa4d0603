"""Turning marked links into plain text plus link spans, as Column expressions.

The result is a struct ``(text, links)`` where ``links`` is an array of
``{target, start, stop}``: half-open spans in code points of the final text,
in text order, repeats kept. Internal targets are made canonical.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkcorpus.config import DEFAULT_LINK_PREFIX
from linkcorpus.functions.titles import canonical_target

LINK_TYPE = "array<struct<target:string,start:int,stop:int>>"

_NOT_MARK = r"[^\x{01}-\x{06}]"


def _normalise_marks(col: Column) -> Column:
    """Keep only complete innermost links with a non-empty anchor, as ``\\x04 T \\x05 A \\x06``.

    Empty-anchor links are dropped, and marks of links that were cut or that
    enclose another link are removed (the enclosing link's target with them).
    """
    col = F.regexp_replace(col, rf"\x{{01}}{_NOT_MARK}*+\x{{02}}\x{{03}}", "")
    col = F.regexp_replace(col, rf"\x{{01}}({_NOT_MARK}*+)\x{{02}}({_NOT_MARK}++)\x{{03}}", "\x04$1\x05$2\x06")
    col = F.regexp_replace(col, rf"\x{{01}}{_NOT_MARK}*+\x{{02}}", "")
    return F.regexp_replace(col, r"[\x{01}-\x{03}]", "")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (which may use it many times)."""
    return F.aggregate(F.array(F.lit(0)), value, lambda acc, _: acc, body)


def prefix_sums(lengths: Column, max_doublings: int = 31) -> Column:
    """Inclusive running sums of an int array in O(n log n) element steps.

    Each round adds the element ``d`` places back (d = 1, 2, 4, ...); rounds with
    ``d`` at or beyond the array size are skipped, so short arrays cost a few
    passes. Arrays up to 2^max_doublings elements are summed exactly.
    """

    def add_back(d: int):
        def step(a: Column) -> Column:
            shifted = F.transform(a, lambda v, i: v + F.when(i >= d, F.get(a, i - d)).otherwise(F.lit(0)))
            return F.when(F.size(a) > d, shifted).otherwise(a)

        return step

    x = lengths
    for k in range(max_doublings):
        x = let(x, add_back(1 << k))
    return x


def annotate_normalised(col: Column, link_prefix: str = DEFAULT_LINK_PREFIX) -> Column:
    """``struct(text, links)`` from text whose links are ``\\x04 T \\x05 A \\x06``.

    Text and targets come from compiled regular expressions; the offsets are
    running sums over the lengths of the pieces between marks.
    """
    targets = F.regexp_extract_all(col, F.lit(r"\x{04}([^\x{05}]*)\x{05}"), F.lit(1))
    text = F.regexp_replace(col, r"\x{04}[^\x{05}]*\x{05}|\x{06}", "")
    # pieces alternate: text before the first link, its anchor, the gap, the next anchor, ...
    lengths = F.transform(
        F.split(F.regexp_replace(col, r"\x{04}[^\x{05}]*\x{05}", "\x04"), r"[\x{04}\x{06}]", -1), lambda s: F.length(s)
    )
    links = let(
        prefix_sums(lengths),
        lambda ends: F.transform(
            targets,
            lambda t, i: F.struct(
                canonical_target(t, link_prefix).alias("target"),
                F.get(ends, i * 2).alias("start"),
                F.get(ends, i * 2 + 1).alias("stop"),
            ),
        ),
    )
    return F.struct(text.alias("text"), links.cast(LINK_TYPE).alias("links"))


def normalise_marks(col: Column) -> Column:
    """Marked text to the ``\\x04 T \\x05 A \\x06`` form (see ``_normalise_marks``)."""
    return _normalise_marks(col)


def annotate_marked(col: Column, link_prefix: str = DEFAULT_LINK_PREFIX) -> Column:
    """Replace marked links by their anchors and return ``struct(text, links)``."""
    return annotate_normalised(_normalise_marks(col), link_prefix)


def mark_html_anchors(col: Column) -> Column:
    """Mark one-line ``<a href="T">A</a>`` elements (T and A non-empty, shortest match) as links.

    Existing control characters in the input are reserved marks and are removed first.
    """
    clean = F.regexp_replace(col, r"[\x{04}-\x{06}]", "")
    return F.regexp_replace(clean, r"(?d)<a href=\"(.+?)\">(.+?)</a>", "\x04$1\x05$2\x06")


def annotate_html(col: Column, link_prefix: str = DEFAULT_LINK_PREFIX) -> Column:
    """Replace one-line HTML anchors by their anchor text and return ``struct(text, links)``."""
    return annotate_normalised(mark_html_anchors(col), link_prefix)
