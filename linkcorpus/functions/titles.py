"""Canonical form of link and redirect targets, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkcorpus.config import DEFAULT_LINK_PREFIX

# Unicode white space as the cleaner's trim understands it: ASCII controls
# tab to carriage return and the information separators, space, next line,
# no-break space, ogham space, Mongolian vowel separator, the en quad to hair
# space range, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u180e"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def upper_first_if_lower(col: Column) -> Column:
    """Upper-case the first character when it is lower-case and its upper case is one character."""
    first = F.substring(col, 1, 1)
    up = F.upper(first)
    is_lower = (F.lower(first) == first) & (up != first) & (F.length(up) == 1)
    return F.when(is_lower, F.concat(up, F.substring(col, 2, 1 << 30))).otherwise(col)


def canonical_title(col: Column) -> Column:
    """Title rule: spaces to _, outer _ trimmed, outer white space trimmed, first letter upper-cased."""
    s = F.btrim(F.translate(col, " ", "_"), F.lit("_"))
    s = strip_ws(s)
    return upper_first_if_lower(s)


def canonical_target(col: Column, link_prefix: str = DEFAULT_LINK_PREFIX) -> Column:
    """Canonicalise values that start with the link prefix; pass other values through."""
    n = len(link_prefix)
    rest = F.substring(col, n + 1, 1 << 30)
    return F.when(
        F.startswith(col, F.lit(link_prefix)),
        F.concat(F.lit(link_prefix), canonical_title(rest)),
    ).otherwise(col)
