"""Corpus text jobs: DataFrame in, DataFrame out, one narrow projection each.

None of these shuffles; each output row depends on one input row only, so they
scale with the number of tasks and keep the input's partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkcorpus.config import DEFAULT_LINK_PREFIX, DEFAULT_TEMPLATE_DEPTH
from linkcorpus.functions import wikitext as W
from linkcorpus.functions.entities import decode_entities_col
from linkcorpus.functions.links import annotate_normalised, mark_html_anchors, normalise_marks
from linkcorpus.functions.titles import strip_ws


def _staged(df: DataFrame, col: str, out: str, stages) -> DataFrame:
    """Apply ``stages`` to ``col`` as a chain of projections, writing ``out``."""
    df = df.withColumn(out, F.col(col))
    for stage in stages:
        df = df.withColumn(out, stage(F.col(out)))
    return df


def _passes(df: DataFrame, out: str, link_prefix: str | None, **groups) -> DataFrame:
    for rules in W.loop_stages(link_prefix, **groups):
        df = _staged(df, out, out, rules)
    return df


def strip_templates(df: DataFrame, col: str = "text", max_depth: int = DEFAULT_TEMPLATE_DEPTH) -> DataFrame:
    """Remove templates and infoboxes at any nesting depth up to ``max_depth``; nothing else changes."""
    return df.withColumn(col, W.templates(F.col(col), max_depth))


def promote_captions(df: DataFrame, col: str = "text") -> DataFrame:
    """Replace file and image embeds by their caption as a sentence; nothing else changes."""
    return df.withColumn(col, W.captions(W.box_bar(F.col(col))))


def drop_non_prose(df: DataFrame, col: str = "text") -> DataFrame:
    """Remove language links, comments, footnotes, nowiki, math, tags and categories."""
    df = df.withColumn(col, W.language_links(F.col(col)))
    return _passes(df, col, None, prose=True, layout=False, links=False)


def flatten_layout(df: DataFrame, col: str = "text") -> DataFrame:
    """Reduce headings, tables, emphasis and leftover brackets to plain text."""
    df = _passes(df, col, None, prose=False, layout=True, links=False)
    return df.withColumn(col, W.leftovers(F.col(col)))


def decode_entities(df: DataFrame, col: str = "text") -> DataFrame:
    """Decode HTML character references once, left to right."""
    return df.withColumn(col, decode_entities_col(F.col(col)))


def mark_links(
    df: DataFrame,
    col: str = "text",
    out: str = "marked",
    link_prefix: str = DEFAULT_LINK_PREFIX,
    max_depth: int = DEFAULT_TEMPLATE_DEPTH,
) -> DataFrame:
    """Run every cleaning rule over ``col``, leaving links marked in ``out``."""
    df = _staged(
        df,
        col,
        out,
        [W.remove_marks, W.language_links, lambda c: W.templates(c, max_depth), W.box_bar, W.captions],
    )
    df = _passes(df, out, link_prefix, prose=True, layout=True, links=True)
    return _staged(df, out, out, [W.leftovers, W.entities])


def annotate(
    df: DataFrame,
    col: str = "text",
    link_prefix: str = DEFAULT_LINK_PREFIX,
    max_depth: int = DEFAULT_TEMPLATE_DEPTH,
) -> DataFrame:
    """Clean ``col`` and replace it by the plain text, adding ``links`` (spans in text order)."""
    tmp = "__annotated"
    df = mark_links(df, col, tmp, link_prefix, max_depth)
    # Separate projections: the normalised text is read three times by the annotation,
    # and Spark keeps a projection whose expensive output is read more than once.
    df = df.withColumn(tmp, normalise_marks(F.col(tmp)))
    df = df.withColumn(tmp, annotate_normalised(F.col(tmp), link_prefix))
    return df.withColumn(col, F.col(f"{tmp}.text")).withColumn("links", F.col(f"{tmp}.links")).drop(tmp)


def clean_corpus(
    df: DataFrame,
    col: str = "text",
    link_prefix: str = DEFAULT_LINK_PREFIX,
    max_depth: int = DEFAULT_TEMPLATE_DEPTH,
) -> DataFrame:
    """The whole cleaner: plain text with each link reduced to its anchor."""
    return annotate(df, col, link_prefix, max_depth).drop("links")


def annotate_html_anchors(df: DataFrame, col: str = "html", link_prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    """Replace one-line HTML anchors by their text and add ``text`` and ``links`` columns."""
    tmp = "__annotated"
    df = df.withColumn(tmp, mark_html_anchors(F.col(col)))
    df = df.withColumn(tmp, annotate_normalised(F.col(tmp), link_prefix))
    return df.withColumn("text", F.col(f"{tmp}.text")).withColumn("links", F.col(f"{tmp}.links")).drop(tmp)


def html_text(col: Column) -> Column:
    """Web page to text: comments, ref/nowiki/math blocks and tags removed, trimmed, entities decoded."""
    for rule in (W.comments, W.footnotes, W.nowiki, W.math, W.other_tags):
        col = rule(col)
    return decode_entities_col(strip_ws(col))


def html_page_text(df: DataFrame, col: str = "html", out: str = "text") -> DataFrame:
    """Reduce raw web pages to text with the corpus cleaner's tag and entity rules."""
    return df.withColumn(out, html_text(F.col(col)))
