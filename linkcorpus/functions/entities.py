"""One-pass decoding of HTML character references, as a Column expression.

A reference is ``&name;`` for an HTML 4 entity name, ``&#n;`` in decimal or
``&#xh;`` in hexadecimal (lower-case x). The semicolon is required; anything
else, including ``&apos;`` and ``&#X41;``, stays as written. Decoded output is
never re-read, so ``&amp;lt;`` becomes ``&lt;``. Surrogates and values above
U+10FFFF stay undecoded.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F


def _entity_map() -> Column:
    """The HTML 4 named character references, from the standard library's table."""
    return F.create_map(
        *[x for name in sorted(name2codepoint) for x in (F.lit(name), F.lit(chr(name2codepoint[name])))]
    )


def _code_point_char(n: Column) -> Column:
    """The character for code point ``n`` (an int column)."""
    # The decoder takes U+FEFF for a byte-order mark and drops it.
    return F.when(n == 0xFEFF, F.lit("\ufeff")).otherwise(F.decode(F.unhex(F.lpad(F.hex(n), 8, "0")), "UTF-32"))


def _decode_piece(p: Column, keep: tuple[int, ...]) -> Column:
    """Decode the reference at the start of ``p`` (text after an ``&``), re-adding the ``&`` otherwise."""
    ref = F.regexp_extract(p, r"^(#x[0-9a-fA-F]+|#[0-9]+|[A-Za-z0-9_]+);", 1)
    tail = F.substring(p, F.length(ref) + 2, 1 << 30)
    is_hex = F.startswith(ref, F.lit("#x"))
    digits = F.when(is_hex, F.substring(ref, 3, 1 << 30)).otherwise(F.substring(ref, 2, 1 << 30))
    trimmed = F.regexp_replace(digits, "^0+(?=.)", "")
    value = F.when(is_hex, F.conv(trimmed, 16, 10)).otherwise(trimmed).try_cast("int")
    fits = F.length(trimmed) <= F.when(is_hex, F.lit(6)).otherwise(F.lit(7))
    ok = fits & (value <= 0x10FFFF) & ~value.between(0xD800, 0xDFFF)
    if keep:
        ok = ok & ~value.isin(*keep)
    named = F.try_element_at(_entity_map(), ref)
    decoded = (
        F.when(ref == "", F.lit(None))
        .when(F.startswith(ref, F.lit("#")), F.when(ok, _code_point_char(value)))
        .otherwise(named)
    )
    return F.when(decoded.isNotNull(), F.concat(decoded, tail)).otherwise(F.concat(F.lit("&"), p))


def decode_entities_col(col: Column, keep: tuple[int, ...] = ()) -> Column:
    """Decode character references in ``col`` once, left to right.

    ``keep`` lists code points whose numeric references must stay undecoded.
    """
    parts = F.split(col, "&", -1)
    head = F.get(parts, 0)
    tail = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    decoded = F.transform(tail, lambda p: _decode_piece(p, keep))
    return F.when(F.instr(col, "&") == 0, col).otherwise(F.concat(head, F.array_join(decoded, "")))
