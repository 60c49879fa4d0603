"""MediaWiki XML dumps: split shard files into page elements, parse them, drop repeats.

Shards are read with Spark's text source using ``</page>`` as the record
separator, so plain and bz2 files are split across tasks (gzip files are read
whole), and no page is lost or repeated at a split boundary. Parsing uses the
built-in ``from_xml`` with an explicit schema; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkcorpus.config import spread

PAGE_SCHEMA = (
    "title string, ns string, id string, redirect struct<_title:string>, "
    "revision array<struct<text:string>>, _corrupt_record string"
)

FAILFAST = "failfast"
PERMISSIVE = "permissive"


def scan_dump(spark: SparkSession, path: str | list[str], name_glob: str | None = None, shard: Column | None = None) -> DataFrame:
    """One row per ``<page>`` element of the dump files under ``path`` (one or several).

    Columns: ``xml`` (from ``<page>`` through ``</page>``), ``shard`` (as given, else the Hive-style
    ``shard=`` folder when the files are laid out that way, else the file name)
    and ``offset``, the element's position among the rows read (increasing
    within a file). Chunks without a page start (the site header, the closing
    root tag) give no row. ``name_glob`` selects files by name, e.g. ``*.bz2``.
    """
    reader = spark.read.option("lineSep", "</page>")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return elements_from_chunks(reader.text(path), shard)


def elements_from_chunks(raw: DataFrame, shard: Column | None = None) -> DataFrame:
    """Page elements from text records split at ``</page>`` (batch or streaming)."""
    start = F.instr("value", "<page>")
    if shard is None:
        shard = F.col("shard") if "shard" in raw.columns else F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
    return raw.where(start > 0).select(
        F.concat(F.expr("substring(value, instr(value, '<page>'))"), F.lit("</page>")).alias("xml"),
        shard.alias("shard"),
        F.monotonically_increasing_id().alias("offset"),
    )


def parse_elements(elements: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Parse page elements, keeping every input column plus page fields and a ``reason``.

    ``reason`` is null for a usable page and otherwise names the first problem:
    not well-formed XML, or a missing title, ns or numeric page id. ``xml_hash``
    identifies identical elements.
    """
    p = F.from_xml(
        F.col(xml_col),
        PAGE_SCHEMA,
        {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": "_corrupt_record"},
    )
    parsed = elements.withColumn("__p", p)
    # The parser stops at the end of the first element; anything after it makes the text no single element.
    rest = F.expr(f"substring({xml_col}, instr({xml_col}, '</page>') + 7)")
    title, ns, pid = F.col("__p.title"), F.col("__p.ns"), F.col("__p.id")
    reason = (
        F.when(F.col("__p").isNull() | F.col("__p._corrupt_record").isNotNull() | (F.trim(F.translate(rest, "\r\n\t", "   ")) != ""), F.lit("not well-formed XML"))
        .when(title.isNull() | (title == ""), F.lit("missing title"))
        .when(ns.isNull() | (ns == ""), F.lit("missing ns"))
        .when(pid.isNull() | (pid == ""), F.lit("missing page id"))
        .when(~pid.rlike(r"\A[0-9]+\z") | F.expr("try_cast(__p.id as bigint)").isNull(), F.lit("page id is not a number"))
    )
    redirect = F.col("__p.redirect._title")
    text = F.get(F.col("__p.revision"), 0)["text"]
    return parsed.select(
        *[c for c in elements.columns],
        F.expr("try_cast(__p.id as bigint)").alias("page_id"),
        F.translate(title, " ", "_").alias("title"),
        ns.alias("ns"),
        redirect.alias("redirect"),
        F.when(redirect.isNull(), F.nullif(text, F.lit(""))).alias("wikitext"),
        F.sha2(F.col(xml_col), 256).alias("xml_hash"),
        reason.alias("reason"),
    )


def parse_pages(elements: DataFrame, mode: str = FAILFAST, xml_col: str = "xml") -> DataFrame:
    """Typed page table ``page_id, title, ns, redirect, wikitext`` from page elements.

    In ``failfast`` mode (the default) one unusable element fails the job; in
    ``permissive`` mode unusable elements are left out (see ``quarantine``).
    """
    parsed = parse_elements(elements, xml_col)
    if mode.lower() == FAILFAST:
        parsed = parsed.withColumn(
            "reason", F.when(F.col("reason").isNotNull(), F.raise_error(F.concat(F.lit("unparsable page: "), F.col("reason"))))
        )
    return parsed.where(F.col("reason").isNull()).select("page_id", "title", "ns", "redirect", "wikitext")


def quarantine(parsed: DataFrame) -> DataFrame:
    """The elements that cannot be parsed into pages: ``shard, offset, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("shard", "offset", "reason")


def drop_repeats(df: DataFrame, key: list[str], order: list[str], keep: str = "first") -> DataFrame:
    """Keep one row per ``key``: the first (or last) in ``order``; ``order`` must identify rows.

    The winner per key is found with a partially aggregated ``min``/``max`` over
    small rows, so even a key shared by a large share of the rows is reduced in
    every task before the shuffle. Only keys that occur more than once go into
    the anti-join, which Spark broadcasts when that list is small.
    """
    pick = F.min if keep == "first" else F.max
    small = df.select(*key, F.struct(*order).alias("__o"))
    winners = small.groupBy(*key).agg(pick("__o").alias("__w"), F.count(F.lit(1)).alias("__n")).where("__n > 1")
    losers = (
        small.join(winners.drop("__n"), key)
        .where(F.col("__o") != F.col("__w"))
        .select(*[F.col("__o")[c].alias(c) for c in order])
    )
    return df.join(losers, order, "left_anti")


def usable_pages(parsed: DataFrame, mode: str = FAILFAST, last_per_page: bool = False) -> DataFrame:
    """Parsed elements to pages: unusable ones fail the job (``failfast``) or are left out.

    Identical elements count once; with ``last_per_page``, only the last element
    of each page id counts. ``parsed`` is read twice (the small winner
    computation and the rows), so callers persist it when it comes from an
    expensive scan.
    """
    if mode.lower() == FAILFAST:
        parsed = parsed.withColumn(
            "reason", F.when(F.col("reason").isNotNull(), F.raise_error(F.concat(F.lit("unparsable page: "), F.col("reason"))))
        )
    usable = parsed.where(F.col("reason").isNull())
    key, keep = ("page_id", "last") if last_per_page else ("xml_hash", "first")
    pages = drop_repeats(usable, [key], ["shard", "offset"], keep)
    return pages.select("page_id", "title", "ns", "redirect", "wikitext", "shard", "offset", "xml_hash")


def parse_dump(spark: SparkSession, path: str, name_glob: str | None = None) -> DataFrame:
    """Scan and parse the dump files under ``path``, without the raw elements (spread over all cores when the files are few)."""
    return parse_elements(spread(scan_dump(spark, path, name_glob))).drop("xml")
