"""The edit log: de-duplication, applying events to the page table, reports.

Events of one page are ordered by ``(event_ts, event_id)``. The current state
of a page only depends on its last content event (create, edit, restore), its
last delete and its last move, so it is computed with partially aggregated
``max`` over small rows: a page holding a large share of the log is reduced in
every task before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkcorpus.config import checkpoint_dir

CONTENT_ACTIONS = ("create", "edit", "restore")


def edit_dedup(edits: DataFrame) -> DataFrame:
    """One row per event id (repeated deliveries are identical copies)."""
    return edits.dropDuplicates(["event_id"])


def _order() -> F.Column:
    return F.struct(F.col("event_ts").alias("ts"), F.col("event_id").alias("id"))


def events_to_state(events: DataFrame) -> DataFrame:
    """Summarise events per page as its last content event, last delete and last move.

    ``e``: the last create/edit/restore with the page fields it sets; ``d``: the
    last delete; ``m``: the last move with its new title. Each is a ``max`` of a
    struct led by ``(event_ts, event_id)``, so states merge by taking the max
    again, in any order (late events included).
    """
    act = F.col("action")
    title = F.translate("title", " ", "_")
    content = F.struct(
        F.col("event_ts").alias("ts"),
        F.col("event_id").alias("id"),
        F.col("ns").alias("ns"),
        title.alias("title"),
        F.col("redirect").alias("redirect"),
        F.when(F.col("redirect").isNull(), F.col("wikitext")).alias("wikitext"),
        F.col("rev_id").alias("rev_id"),
    )
    return events.groupBy("page_id").agg(
        F.max(F.when(act.isin(*CONTENT_ACTIONS), content)).alias("e"),
        F.max(F.when(act == "delete", _order())).alias("d"),
        F.max(F.when(act == "move", F.struct(F.col("event_ts").alias("ts"), F.col("event_id").alias("id"), title.alias("title")))).alias("m"),
    ).withColumn("s", F.lit(None).cast(SNAPSHOT_TYPE))


SNAPSHOT_TYPE = "struct<title:string,ns:string,redirect:string,wikitext:string,rev_id:bigint,rev_ts:timestamp>"


def snapshot_state(pages: DataFrame) -> DataFrame:
    """Page-table rows as the starting state of their pages."""
    return pages.select(
        "page_id",
        F.lit(None).cast(CONTENT_TYPE).alias("e"),
        F.lit(None).cast(ORDER_TYPE).alias("d"),
        F.lit(None).cast(MOVE_TYPE).alias("m"),
        F.struct("title", "ns", "redirect", "wikitext", "rev_id", "rev_ts").cast(SNAPSHOT_TYPE).alias("s"),
    )


CONTENT_TYPE = "struct<ts:timestamp,id:bigint,ns:string,title:string,redirect:string,wikitext:string,rev_id:bigint>"
ORDER_TYPE = "struct<ts:timestamp,id:bigint>"
MOVE_TYPE = "struct<ts:timestamp,id:bigint,title:string>"


def merge_states(*states: DataFrame) -> DataFrame:
    """Combine page states: the latest of each kind of event wins."""
    allrows = states[0].select("page_id", "e", "d", "m", "s")
    for st in states[1:]:
        allrows = allrows.unionByName(st.select("page_id", "e", "d", "m", "s"))
    return allrows.groupBy("page_id").agg(
        F.max("e").alias("e"), F.max("d").alias("d"), F.max("m").alias("m"), F.max("s").alias("s")
    )


def current_pages(state: DataFrame) -> DataFrame:
    """The pages that exist in a state, as page-table rows.

    A page exists if its last content event is later than its last delete, or,
    with neither, if it is in the snapshot. A move later than the last content
    event renames it (for a snapshot page, any move).
    """
    has_e = F.col("e").isNotNull()
    deleted = F.col("d").isNotNull() & (~has_e | (F.col("d") > F.struct(F.col("e.ts").alias("ts"), F.col("e.id").alias("id"))))
    exists = ~deleted & (has_e | F.col("s").isNotNull())
    moved = F.col("m").isNotNull() & (
        ~has_e | (F.struct(F.col("m.ts").alias("ts"), F.col("m.id").alias("id")) > F.struct(F.col("e.ts").alias("ts"), F.col("e.id").alias("id")))
    )

    def pick(c: str, e_field: str | None = None) -> F.Column:
        return F.when(has_e, F.col("e." + (e_field or c))).otherwise(F.col("s." + c)).alias(c)

    return state.where(exists).select(
        "page_id",
        F.when(moved, F.col("m.title")).otherwise(pick("title")).alias("title"),
        pick("ns"),
        pick("redirect"),
        pick("wikitext"),
        pick("rev_id"),
        pick("rev_ts", "ts"),
    )


def latest_page_state(pages: DataFrame, events: DataFrame) -> DataFrame:
    """Apply events to the page snapshot: the current page table.

    create/edit/restore set the page from the event (title with ``_``, wikitext
    null for redirects, ``rev_ts`` = event time); move renames an existing page;
    delete removes it; protect and unknown actions change nothing. Repeated
    deliveries of an event are harmless.

    The last events per page are found without their texts. Only the texts that
    end up in the page table are fetched afterwards, and the snapshot's texts
    stay where they are as long as the changes are few enough to be broadcast.
    """
    changes = events_to_state(events.withColumn("wikitext", F.lit(None).cast("string"))).drop("s")
    last = changes.where(F.col("e").isNotNull() & F.col("e.redirect").isNull()).select(F.col("e.id").alias("event_id"))
    texts = events.select("event_id", "page_id", "wikitext").join(last, "event_id", "left_semi").dropDuplicates(["event_id"])
    changes = changes.join(texts.select("page_id", F.col("wikitext").alias("__text")), "page_id", "left").select(
        "page_id", F.when(F.col("e").isNotNull(), F.col("e").withField("wikitext", F.col("__text"))).alias("e"), "d", "m"
    )
    known = pages.join(changes, "page_id", "left").select(
        "page_id", "e", "d", "m", F.struct("title", "ns", "redirect", "wikitext", "rev_id", "rev_ts").cast(SNAPSHOT_TYPE).alias("s")
    )
    created = changes.join(pages.select("page_id"), "page_id", "left_anti").withColumn("s", F.lit(None).cast(SNAPSHOT_TYPE))
    return current_pages(known.unionByName(created))


def _carry(rows: DataFrame, value: F.Column, name: str, keep_nulls: bool = False) -> DataFrame:
    """Add ``name``: ``value`` as of the end of the page's previous bucket(s).

    Per (page, bucket) the value of the last row is found with a partially
    aggregated ``max_by``; a window over the page's bucket rows (a few per
    page) then carries it forward: the previous bucket's last value when
    ``keep_nulls``, else the last non-null one.
    """
    order = F.struct("event_ts", "event_id")
    pick = value if keep_nulls else F.when(value.isNotNull(), value)
    ordering = order if keep_nulls else F.when(value.isNotNull(), order)
    last = rows.groupBy("page_id", "b").agg(F.max_by(pick, ordering).alias("__last"))
    by_b = Window.partitionBy("page_id").orderBy("b")
    if keep_nulls:
        carried = F.lag("__last").over(by_b)
    else:
        carried = F.last("__last", ignorenulls=True).over(by_b.rowsBetween(Window.unboundedPreceding, -1))
    summary = last.select("page_id", "b", carried.alias(name))
    return rows.join(summary, ["page_id", "b"])


def title_versions(pages: DataFrame, events: DataFrame, bucket: str = "hour") -> DataFrame:
    """Validity intervals of page titles: ``page_id, title, valid_from, valid_to``.

    Each event's effect depends on whether the page exists before it, so the
    state (exists, title) is a running value per page in (event_ts, event_id)
    order. A page's events are split into time buckets so a page holding a
    large share of the log is spread over many groups: running values are
    taken inside each bucket and completed with the value carried from the
    page's earlier buckets. A version starts wherever the state changes. The
    event rows, which carry no texts, are checkpointed between these steps.
    """
    checkpoint_dir(pages.sparkSession)
    act = F.col("action")
    relevant = events.where(act.isin(*CONTENT_ACTIONS, "delete", "move")).select(
        "page_id", "event_ts", "event_id", "action", F.translate("title", " ", "_").alias("title")
    )
    snap = pages.select(
        "page_id",
        F.lit(None).cast("timestamp").alias("event_ts"),
        F.lit(None).cast("bigint").alias("event_id"),
        F.lit("snapshot").alias("action"),
        "title",
    )
    rows = snap.unionByName(relevant).withColumn(
        "b", F.coalesce(F.date_trunc(bucket, "event_ts"), F.lit("0001-01-01 00:00:00").cast("timestamp"))
    )
    rows = rows.withColumn(
        "__ex", F.when(act.isin(*CONTENT_ACTIONS, "delete", "snapshot"), act != "delete")
    ).checkpoint()
    in_b = Window.partitionBy("page_id", "b").orderBy(F.col("event_ts").asc_nulls_first(), F.col("event_id").asc_nulls_first())
    running = in_b.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    rows = _carry(rows, F.col("__ex"), "__ex_before")
    rows = rows.withColumn(
        "exists", F.coalesce(F.last("__ex", ignorenulls=True).over(running), F.col("__ex_before"), F.lit(False))
    )
    # The title in force: content events and snapshots set it; moves set it when the page exists.
    sets_title = F.when(act.isin(*CONTENT_ACTIONS, "snapshot") | ((act == "move") & F.col("exists")), F.col("title"))
    rows = _carry(rows.withColumn("__t", sets_title).checkpoint(), F.col("__t"), "__t_before")
    rows = rows.withColumn("cur_title", F.coalesce(F.last("__t", ignorenulls=True).over(running), F.col("__t_before")))
    rows = rows.select("page_id", "b", "event_ts", "event_id", F.when(F.col("exists"), F.col("cur_title")).alias("state"))
    rows = _carry(rows.checkpoint(), F.col("state"), "__s_before", keep_nulls=True)
    rows = rows.withColumn("first_in_b", F.row_number().over(in_b) == 1).withColumn("prev_in_b", F.lag("state").over(in_b))
    prev_state = F.when(F.col("first_in_b"), F.col("__s_before")).otherwise(F.col("prev_in_b"))
    changes = rows.where(~F.col("state").eqNullSafe(prev_state)).select("page_id", "event_ts", "event_id", "state")
    by_time = Window.partitionBy("page_id").orderBy(F.col("event_ts").asc_nulls_first(), F.col("event_id").asc_nulls_first())
    bounds = changes.withColumn("valid_to", F.lead("event_ts").over(by_time))
    return bounds.where(F.col("state").isNotNull()).select(
        "page_id", F.col("state").alias("title"), F.col("event_ts").alias("valid_from"), "valid_to"
    )


def late_edits(events: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Events logged more than ``threshold_seconds`` after they happened."""
    micros = F.unix_micros("logged_ts") - F.unix_micros("event_ts")
    return events.where(micros > threshold_seconds * 1_000_000).select(
        "event_id", "page_id", "event_ts", F.floor(micros / 1_000_000).cast("bigint").alias("delay_seconds")
    )


def most_edited_pages(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` pages with the most new revisions, with distinct editors."""
    revs = events.where(F.col("action").isin(*CONTENT_ACTIONS))
    per_page = revs.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("revisions"), F.count_distinct("user_name").alias("editors")
    )
    top = per_page.orderBy(F.desc("revisions"), F.asc("page_id")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("revisions"), F.asc("page_id"))).cast("int").alias("rank"),
        "page_id",
        "revisions",
        "editors",
    )


def revision_chain_breaks(pages: DataFrame, events: DataFrame, bucket: str = "hour") -> DataFrame:
    """Revisions whose parent is not the page's previous revision (the snapshot revision first).

    A page's events are split into time buckets so that a page holding a large
    share of the log is spread over many groups: the previous revision is a
    lag inside the bucket, and for a bucket's first event the last revision of
    the page's previous non-empty bucket (a partially aggregated ``max_by``
    per bucket, then a lag over the page's few bucket rows).
    """
    revs = events.where(F.col("rev_id").isNotNull()).select(
        "event_id", "page_id", "event_ts", "rev_id", "parent_rev_id", F.date_trunc(bucket, "event_ts").alias("b")
    )
    order = F.struct("event_ts", "event_id")
    in_bucket = Window.partitionBy("page_id", "b").orderBy("event_ts", "event_id")
    revs = revs.withColumn("prev", F.lag("rev_id").over(in_bucket)).withColumn(
        "first", F.row_number().over(in_bucket) == 1
    )
    last = revs.groupBy("page_id", "b").agg(F.max_by("rev_id", order).alias("last_rev"))
    carry = last.withColumn("carry", F.lag("last_rev").over(Window.partitionBy("page_id").orderBy("b"))).select(
        "page_id", "b", "carry", (F.row_number().over(Window.partitionBy("page_id").orderBy("b")) == 1).alias("first_b")
    )
    snap = pages.select("page_id", F.col("rev_id").alias("snap_rev"))
    j = revs.join(carry, ["page_id", "b"]).join(snap, "page_id", "left")
    expected = (
        F.when(~F.col("first"), F.col("prev"))
        .when(F.col("first_b"), F.col("snap_rev"))
        .otherwise(F.col("carry"))
    )
    return j.where(~F.col("parent_rev_id").eqNullSafe(expected)).select(
        "event_id", "page_id", "parent_rev_id", expected.alias("expected_parent")
    )


def large_removals(pages: DataFrame, events: DataFrame, share: float = 0.1, bucket: str = "hour") -> DataFrame:
    """Edits that leave at most ``share`` of a page's text: ``event_id, page_id, old_bytes, new_bytes``.

    Sizes are UTF-8 bytes, 0 for a null text, and the size before an edit is that
    of the page's previous revision, the snapshot's at first. Edits that turn a
    page into a redirect are left out but count as previous revisions. Texts are
    measured where they are read and never shuffled; a page's revisions are split
    into time buckets, each completed with the last size of the one before.
    """
    size = F.coalesce(F.octet_length("wikitext"), F.lit(0)).cast("bigint").alias("new_bytes")
    revisions = events.where(F.col("action").isin(*CONTENT_ACTIONS)).select(
        "page_id", "event_ts", "event_id", ((F.col("action") == "edit") & F.col("redirect").isNull()).alias("reported"), size
    ).dropDuplicates(["event_id"])
    start = pages.select(
        "page_id", F.lit(None).cast("timestamp").alias("event_ts"), F.lit(None).cast("bigint").alias("event_id"),
        F.lit(False).alias("reported"), size,
    )
    rows = start.unionByName(revisions).withColumn(
        "b", F.coalesce(F.date_trunc(bucket, "event_ts"), F.lit("0001-01-01 00:00:00").cast("timestamp"))
    )
    checkpoint_dir(pages.sparkSession)
    rows = _carry(rows.checkpoint(), F.col("new_bytes"), "__before", keep_nulls=True)
    in_bucket = Window.partitionBy("page_id", "b").orderBy("event_ts", "event_id")
    sized = rows.withColumn("old_bytes", F.coalesce(F.lag("new_bytes").over(in_bucket), "__before"))
    return sized.where(F.col("reported") & (F.col("old_bytes") > 0) & (F.col("new_bytes") <= F.col("old_bytes") * share)).select(
        "event_id", "page_id", "old_bytes", "new_bytes"
    )


# Reference SQL (DuckDB dialect, tables as views under their names) for tests.
LARGE_REMOVALS_SQL = """
WITH e AS (SELECT DISTINCT event_id, page_id, event_ts, action, redirect, wikitext FROM page_edits),
r AS (
  SELECT event_id, page_id, event_ts, action, redirect, coalesce(strlen(wikitext), 0) AS new_bytes
  FROM e WHERE action IN ('create', 'edit', 'restore')
  UNION ALL
  SELECT NULL, page_id, NULL, 'snapshot', NULL, coalesce(strlen(wikitext), 0) FROM wiki_pages
),
p AS (
  SELECT *, lag(new_bytes) OVER (PARTITION BY page_id ORDER BY event_ts NULLS FIRST, event_id NULLS FIRST) AS old_bytes
  FROM r
)
SELECT event_id, page_id, old_bytes, new_bytes
FROM p WHERE action = 'edit' AND redirect IS NULL AND old_bytes > 0 AND 10 * new_bytes <= old_bytes
"""

EDIT_DEDUP_SQL = """
SELECT DISTINCT * FROM page_edits
"""

LATE_EDITS_SQL = """
SELECT DISTINCT event_id, page_id, event_ts,
       date_diff('microsecond', event_ts, logged_ts) // 1000000 AS delay_seconds
FROM page_edits
WHERE date_diff('microsecond', event_ts, logged_ts) > 3600000000
"""

MOST_EDITED_PAGES_SQL = """
WITH e AS (SELECT DISTINCT event_id, page_id, action, user_name FROM page_edits),
r AS (
  SELECT page_id, count(*) AS revisions, count(DISTINCT user_name) AS editors
  FROM e WHERE action IN ('create', 'edit', 'restore') GROUP BY page_id
)
SELECT CAST(row_number() OVER (ORDER BY revisions DESC, page_id) AS INTEGER) AS rank, page_id, revisions, editors
FROM r ORDER BY rank LIMIT 20
"""
