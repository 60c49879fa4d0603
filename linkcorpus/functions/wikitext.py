"""The wikitext cleaning rules as JVM-side Column expressions.

Each rule is a ``Column -> Column`` builder made of Spark's own functions, so no
Python runs in the tasks. Paired markup is found by cutting the text at its marks
and pairing the pieces. A rule reads its input once: the rules are chained, and a
filter pushed below them would otherwise copy the chain many times over. The
rules, in the order the full cleaner applies them:

* once: language-link trailer, templates, box-drawing bar, file/image captions;
* up to three passes: comments, footnotes, nowiki, math, (first pass only:
  other tags, headings), categories, external/piped/bare links, table markup,
  empty brackets, bold, italics and quotes;
* once: leftover brackets and outer white space, character references.

Links are not turned into text straight away. They are marked with three
control characters that XML text cannot contain (``\\x01`` target ``\\x02``
anchor ``\\x03``) so later rules still see them; ``links.annotate_marked``
takes the marks out last and computes the offsets in the final text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkcorpus.config import DEFAULT_TEMPLATE_DEPTH
from linkcorpus.functions.entities import decode_entities_col
from linkcorpus.functions.titles import strip_ws

LINK_OPEN, LINK_SEP, LINK_CLOSE = "\x01", "\x02", "\x03"

# Code points reserved for marks; numeric references to them stay undecoded.
MARK_CODE_POINTS = (1, 2, 3, 4, 5, 6)


# Longer than any text: a substring of this length runs to the end.
_TO_END = (1 << 31) - 1


def _after(text: Column, n: Column) -> Column:
    """The text without its first ``n`` characters."""
    return F.substring(text, n + 1, F.lit(_TO_END))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _each_line(col: Column, mark: str, rule: Callable[[Column], Column]) -> Column:
    """Apply ``rule`` to the lines that hold ``mark``."""
    changed = F.transform(F.split(col, "\n", -1), lambda line: F.when(F.contains(line, F.lit(mark)), rule(line)).otherwise(line))
    return F.array_join(changed, "\n")


def _pairs(text: Column, mark: Column, inside: Callable[[Column], Column]) -> Column:
    """Take marks off in pairs and apply ``inside`` to the text of each pair; an odd last mark stays.

    Cutting the text at the marks leaves the enclosed pieces at the odd places.
    """

    def joined(pieces: Column) -> Column:
        def piece(p: Column, n: Column) -> Column:
            return F.when(n % 2 == 0, p).when(n == F.size(pieces) - 1, F.concat(mark, p)).otherwise(inside(p))

        return F.array_join(F.transform(pieces, piece), "")

    return _let(F.split(text, mark, -1), joined)


def remove_marks(col: Column) -> Column:
    """Drop the control characters the cleaner reserves for its own marks."""
    return F.regexp_replace(col, r"[\x{01}-\x{06}]", "")


# ---------------------------------------------------------------- run-once rules


def _is_language_link(piece: Column) -> Column:
    """Whether what follows a line's opening brackets is a language code, a colon, a title and the closing brackets."""
    inner = F.substring(piece, F.lit(1), F.length(piece) - 2)
    code = F.substring_index(inner, ":", 1)
    title = F.substring(inner, F.length(code) + 2, F.length(piece))
    plain = (title != "") & (F.translate(title, ":]", "") == title)
    return F.endswith(piece, F.lit("]]")) & plain & F.regexp_like(code, F.lit(r"(?U)^[a-z]{2}[-\w]*\z"))


def split_language_links(col: Column) -> tuple[Column, Column]:
    """The text before the language links that end it, and those links as an array of ``xx:Title]]``.

    The text is cut where a line opens a link; the last piece that isn't a
    language link, or the start of the text, is where the run begins. A final
    line break after the run stays with the text.
    """
    ends = F.endswith(col, F.lit("\n"))
    pieces = F.split(F.when(ends, F.substring(col, F.lit(1), F.length(col) - 1)).otherwise(col), r"\n\[\[", -1)
    kept = F.array_max(F.transform(pieces, lambda p, n: F.when((n == 0) | ~_is_language_link(p), n + 1)))
    before = F.concat(F.array_join(F.slice(pieces, 1, kept), "\n[["), F.when(ends, F.lit("\n")).otherwise(F.lit("")))
    return before, F.slice(pieces, kept + 1, F.size(pieces))


def language_links(col: Column) -> Column:
    """Drop the run of ``[[xx:Title]]`` lines that ends the page."""
    ending = F.regexp_like(F.right(col, F.lit(3)), F.lit(r"\]\]\n?\z"))
    return F.when(ending, split_language_links(col)[0]).otherwise(col)


def template_pattern(max_depth: int = DEFAULT_TEMPLATE_DEPTH) -> str:
    """A pattern for a template: from ``{{`` to where the single braces balance.

    Java patterns cannot recurse, so the balanced group is unrolled to
    ``max_depth`` nested braces. A template that does not balance within that
    depth matches the fallback, which runs to the end of the text.
    """
    group = r"\{[^{}]*+\}"
    for _ in range(max_depth - 1):
        group = r"\{(?:[^{}]++|" + group + r")*+\}"
    return r"(?=\{\{)(?:(" + group + r")|[\s\S]++)"


def closed_templates(col: Column, max_depth: int = DEFAULT_TEMPLATE_DEPTH) -> Column:
    """The outermost templates of a text that are closed, in order."""
    return F.filter(F.regexp_extract_all(col, F.lit(template_pattern(max_depth)), F.lit(1)), lambda t: t != "")


def templates(col: Column, max_depth: int = DEFAULT_TEMPLATE_DEPTH) -> Column:
    """Remove templates at any nesting depth up to ``max_depth``; an unclosed one drops the rest."""
    return F.regexp_replace(col, template_pattern(max_depth), "")


def box_bar(col: Column) -> Column:
    """The box-drawing bar U+2502 becomes an ASCII pipe."""
    return F.translate(col, "│", "|")


# Caption: plain text, single brackets and inner [[...]] links, up to the first
# ]] that does not close an inner link.
_CAPTION = r"((?:[^\[\]]++|\[(?!\[)|\](?!\])|\[\[(?:[^\]]++|\](?!\]))*+\]\])*+)\]\]"


def _embeds(col: Column, word: str) -> Column:
    head = r"\[\[[" + word[0].lower() + word[0].upper() + "]" + word[1:] + r":[^|\]\n]*+\|(?>(?:[^\[\]]*\|)?)"
    marked = F.regexp_replace(col, head + _CAPTION, "\x04$1\x05")
    # Empty caption (only spaces and brackets): nothing. Ends in a full stop: as is.
    # Otherwise: the caption and a full stop.
    marked = F.regexp_replace(marked, r"\x{04}[\] ]*+\x{05}", "")
    marked = F.regexp_replace(marked, r"\x{04}([^\x{05}]*\.[\] ]*)\x{05}", "$1")
    return F.regexp_replace(marked, r"\x{04}([^\x{05}]*)\x{05}", "$1.")


def captions(col: Column) -> Column:
    """Replace File: then Image: embeds by their caption as a sentence.

    The caption follows the last pipe before any inner bracket and runs to the
    closing ``]]``; inner links stay. Embeds without a pipe or without a closing
    ``]]`` are left alone, and a nested embed is emitted once.
    """
    return _embeds(_embeds(col, "File"), "Image")


# ---------------------------------------------------------------- loop rules


def comments(col: Column) -> Column:
    """Drop ``<!-- ... -->``, shortest match, across lines."""
    return F.regexp_replace(col, r"(?s)<!--.*?-->", "")


def _drop_blocks(col: Column, tag: str) -> Column:
    """Drop from each opening ``<tag`` to the first closing tag or ``/>`` after it.

    The text is cut at the opening tags. A piece with an end keeps what follows
    its first end; a piece without one lies inside a block if a later piece has
    an end, and otherwise belongs to a block that never closes and stays.
    """
    ends = rf"</{tag}>|/>"

    def joined(pieces: Column) -> Column:
        rest = F.transform(pieces, lambda p, n: F.when(n > 0, F.get(F.split(p, ends, 2), F.lit(1))))

        def kept(last: Column) -> Column:
            closed = F.array_join(F.slice(pieces, 1, 1), "")
            outside = F.array_join(F.slice(rest, 1, last), "")
            unclosed = F.transform(F.slice(pieces, F.greatest(last, F.lit(1)) + 1, F.size(pieces)), lambda p: F.concat(F.lit(f"<{tag}"), p))
            return F.concat(closed, outside, F.array_join(unclosed, ""))

        return _let(F.coalesce(F.array_max(F.transform(rest, lambda r, n: F.when(r.isNotNull(), n + 1))), F.lit(0)), kept)

    return _let(F.split(col, rf"<{tag}(?=[ >])", -1), joined)


def footnotes(col: Column) -> Column:
    """Drop footnotes with their content."""
    return _drop_blocks(col, "ref")


def nowiki(col: Column) -> Column:
    """Drop nowiki blocks with their content."""
    return _drop_blocks(col, "nowiki")


def math(col: Column) -> Column:
    """Drop math blocks with their content."""
    return _drop_blocks(col, "math")


def other_tags(col: Column) -> Column:
    """Drop each ``<`` through the next ``>``, keeping text between tags."""
    return F.regexp_replace(col, r"<[^>]*+>", "")


def headings(col: Column) -> Column:
    """Keep the trimmed text between equal runs of two or more ``=``.

    Runs pair from left to right, and text already kept isn't read again. A run that
    finds no partner of its length gives up marks until one fits. The text stands on
    one line, though the white space around it may hold line breaks.
    """
    return F.regexp_replace(col, r"(?U)(={2,})\s*+(|[^\n]*?\S)\s*+\1", "$2")


def categories(col: Column) -> Column:
    """Drop ``[[Category:...]]`` (capital C)."""
    return F.regexp_replace(col, r"\[\[Category:[^\[\]]*+\]\]", "")


def _link(target: Column, anchor: Column) -> Column:
    return F.concat(F.lit(LINK_OPEN), target, F.lit(LINK_SEP), anchor, F.lit(LINK_CLOSE))


def external_links(col: Column) -> Column:
    """``[scheme://rest label]`` becomes a link to ``rest`` whose anchor keeps the space.

    The text is cut at closing brackets, so each piece holds at most one link:
    the first that opens on the piece's last line.
    """

    def linked(opened: Column) -> Column:
        inner = F.get(opened, F.lit(1))
        target = F.substring_index(inner, " ", 1)
        return F.concat(F.get(opened, F.lit(0)), _link(target, _after(inner, F.length(target))))

    def joined(pieces: Column) -> Column:
        def piece(p: Column, n: Column) -> Column:
            opened = F.split(p, r"(?U)\[\w+://(?=[^\n]*+\z)", 2)
            link = F.when(F.contains(p, F.lit("://")), _let(opened, lambda o: F.when(F.size(o) == 2, linked(o))))
            return F.when(n == F.size(pieces) - 1, p).otherwise(F.coalesce(link, F.concat(p, F.lit("]"))))

        return F.array_join(F.transform(pieces, piece), "")

    return _let(F.split(col, "]", -1), joined)


def _wiki_links(col: Column, link: Callable[[Column], Column]) -> Column:
    """Replace each ``[[...]]`` without inner brackets by ``link`` of its content, unless that is null."""

    def piece(p: Column, n: Column) -> Column:
        def closed(inner: Column) -> Column:
            whole = (inner != p) & (F.translate(inner, "[]", "") == inner)
            return F.when(whole, F.concat(link(inner), _after(p, F.length(inner) + 2)))

        return F.when(n == 0, p).otherwise(F.coalesce(_let(F.substring_index(p, "]]", 1), closed), F.concat(F.lit("[["), p)))

    return F.array_join(F.transform(F.split(col, r"\[\[(?!\[)", -1), piece), "")


def _without_colon(target: Column) -> Column:
    return F.when(F.startswith(target, F.lit(":")), _after(target, F.lit(1))).otherwise(target)


def piped_links(col: Column, link_prefix: str) -> Column:
    """``[[target|anchor]]`` split at the last pipe; one leading colon dropped."""

    def link(inner: Column) -> Column:
        anchor = F.substring_index(inner, "|", -1)
        target = F.substring(inner, F.lit(1), F.length(inner) - F.length(anchor) - 1)
        return F.when(F.contains(inner, F.lit("|")), _link(F.concat(F.lit(link_prefix), _without_colon(target)), anchor))

    return _wiki_links(col, link)


def bare_links(col: Column, link_prefix: str) -> Column:
    """``[[target]]`` is a link whose anchor is the target; one leading colon dropped."""
    return _wiki_links(col, lambda inner: _link(F.concat(F.lit(link_prefix), _without_colon(inner)), _without_colon(inner)))


def inline_cells(col: Column) -> Column:
    """A double pipe becomes a newline and a pipe."""
    return F.replace(col, F.lit("||"), F.lit("\n|"))


def table_lines(col: Column) -> Column:
    """Blank the lines that frame a table or a row, and drop cell prefixes.

    Frame lines start with ``{|``, ``|-`` or ``|}`` and are neither the first nor
    the last line. On other lines but the first, a leading ``|`` or ``!`` goes,
    with everything through the line's last pipe.
    """

    def joined(lines: Column) -> Column:
        def line_text(line: Column, n: Column) -> Column:
            frame = F.left(line, F.lit(2)).isin("{|", "|-", "|}") & (n < F.size(lines) - 1)
            cell = F.left(line, F.lit(1)).isin("|", "!")
            content = F.when(F.contains(line, F.lit("|")), F.substring_index(line, "|", -1)).otherwise(_after(line, F.lit(1)))
            return F.when(n == 0, line).when(frame, F.lit("")).when(cell, content).otherwise(line)

        return F.array_join(F.transform(lines, line_text), "\n")

    return _let(F.split(col, "\n", -1), joined)


def empty_brackets(col: Column) -> Column:
    """Drop ``[]``."""
    return F.replace(col, F.lit("[]"), F.lit(""))


def _between_apostrophes(col: Column, most: int, rule: Callable[[Column], Column]) -> Column:
    """Apply ``rule`` to the parts of the text that begin where a run of up to ``most`` apostrophes stands."""
    return F.array_join(F.transform(F.split(col, rf"(?<!')(?='{{1,{most}}}(?!'))", -1), rule), "")


def _unwrapped(text: Column, mark: str) -> Column:
    return _pairs(text, F.lit(mark), lambda p: p)


def bold(col: Column) -> Column:
    """Unwrap five-apostrophe runs, then three-apostrophe runs on one line."""
    col = _between_apostrophes(col, 4, lambda part: _unwrapped(part, "'" * 5))
    return _each_line(col, "'" * 3, lambda line: _unwrapped(line, "'" * 3))


def _quoted(text: Column) -> Column:
    return F.concat(F.lit("&quot;"), text, F.lit("&quot;"))


def _quoted_italics(line: Column) -> Column:
    """Each ``''"`` through the next ``"''`` becomes its content between ``&quot;``."""
    opening, closing = "''\"", "\"''"

    def joined(pieces: Column) -> Column:
        def ends(p: Column) -> Column:
            return F.contains(p, F.lit(closing))

        def marked(last: Column) -> Column:
            def piece(p: Column, n: Column) -> Column:
                inner = F.substring_index(p, closing, 1)
                text = F.when(ends(p), F.concat(inner, F.lit("&quot;"), _after(p, F.length(inner) + len(closing)))).otherwise(p)
                starts = (n <= last) & ((n == 1) | ends(F.get(pieces, n - 1)))
                return F.when(n == 0, p).when(starts, F.concat(F.lit("&quot;"), text)).otherwise(F.concat(F.lit(opening), F.when(n <= last, text).otherwise(p)))

            return F.array_join(F.transform(pieces, piece), "")

        return _let(F.coalesce(F.array_max(F.transform(pieces, lambda p, n: F.when((n > 0) & ends(p), n))), F.lit(0)), marked)

    return _let(F.split(line, opening, -1), joined)


def italics(col: Column) -> Column:
    """Italics become ``&quot;x&quot;``; doubled double quotes are unwrapped.

    Italics hold no apostrophe, so the text is cut at single ones. The first of
    three opening apostrophes is text and stays before the quotation.
    """

    def quotation(p: Column) -> Column:
        return F.when(F.startswith(p, F.lit("'")), F.concat(F.lit("'"), _quoted(_after(p, F.lit(1))))).otherwise(_quoted(p))

    col = _each_line(col, "''\"", _quoted_italics)
    col = _between_apostrophes(col, 1, lambda part: _pairs(part, F.lit("''"), quotation))
    return _each_line(col, "\"\"", lambda line: _unwrapped(line, "\"\""))


# ---------------------------------------------------------------- final rules


def leftovers(col: Column) -> Column:
    """Delete every remaining bracket, then trim Unicode white space at both ends."""
    return strip_ws(F.translate(col, "[]", ""))


def entities(col: Column, keep_marks: bool = True) -> Column:
    """Decode character references once (marks stay undecoded when ``keep_marks``)."""
    return decode_entities_col(col, MARK_CODE_POINTS if keep_marks else ())


# ---------------------------------------------------------------- compositions

Stage = Callable[[Column], Column]


def loop_stages(link_prefix: str | None, *, prose: bool, layout: bool, links: bool) -> list[list[Stage]]:
    """The three passes of the loop rules, restricted to the selected rule groups."""
    passes = []
    for n in (1, 2, 3):
        rules: list[Stage] = []
        if prose:
            rules += [comments, footnotes, nowiki, math]
            if n == 1:
                rules.append(other_tags)
        if layout and n == 1:
            rules.append(headings)
        if prose:
            rules.append(categories)
        if links:
            rules += [
                external_links,
                lambda c: piped_links(c, link_prefix),
                lambda c: bare_links(c, link_prefix),
            ]
        if layout:
            rules += [inline_cells, table_lines, empty_brackets, bold, italics]
        passes.append(rules)
    return passes


def apply_all(col: Column, stages: list[Stage]) -> Column:
    for stage in stages:
        col = stage(col)
    return col
