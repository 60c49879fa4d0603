"""Structured Streaming jobs over the edit log.

The log arrives as files in a folder (one or more per delivery). Repeated
deliveries share an ``event_id``. Hourly counts drop them within the 72 hours of
lateness after which an hour is final; records drop them however late they come;
per-page state isn't changed by repetitions. Per-page results (the last events,
the corpus) are kept as bucketed Parquet tables written by ``foreachBatch``; a
version is named after its batch and overwritten if the batch is replayed after a
restart, so a restart neither loses nor repeats work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkcorpus.config import DEFAULT_LINK_PREFIX
from linkcorpus.operators import cleaning
from linkcorpus.operators.edits import CONTENT_ACTIONS, current_pages, events_to_state, merge_states, snapshot_state
from linkcorpus.operators.pages import is_article, redirect_table
from linkcorpus.sources.tables import PAGE_EDITS
from linkcorpus.streaming.versions import read_pages, replace_pages

LATENESS = "72 hours"

# An editor shown as an IPv4 or IPv6 address (anonymous edit).
ANONYMOUS_EDITOR = r"^(?:\d{1,3}(?:\.\d{1,3}){3}|[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7})$"


def read_edit_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The edit log files in ``folder`` as a stream, with every delivered row."""
    reader = spark.readStream.schema(PAGE_EDITS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def hourly_counts(edits: DataFrame) -> DataFrame:
    """Content edits per one-hour event-time window and namespace, each event counted once.

    Events are first counted per page and then per namespace, so no state row holds
    the ids of an hour's pages.
    """
    content = edits.where(F.col("action").isin(*CONTENT_ACTIONS)).select("event_id", "event_ts", "ns", "page_id", "user_name")
    once = content.withWatermark("event_ts", LATENESS).dropDuplicatesWithinWatermark(["event_id"])
    anonymous = F.col("user_name").isNull() | F.col("user_name").rlike(ANONYMOUS_EDITOR)
    per_page = once.groupBy(F.window("event_ts", "1 hour").alias("w"), "ns", "page_id").agg(
        F.count("*").alias("edits"), F.sum(anonymous.cast("long")).alias("anonymous")
    )
    per_hour = per_page.groupBy(F.window("w", "1 hour").alias("hour"), "ns").agg(
        F.sum("edits").alias("edits"), F.count("*").alias("pages"), F.sum("anonymous").alias("anonymous")
    )
    return per_hour.select(F.col("hour.start").alias("window_start"), "ns", "edits", "pages", "anonymous")


def _appended(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Append a stream to Parquet files; the file sink's log makes it exactly-once."""
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", path)
    return writer.outputMode("append").trigger(**(trigger or {"availableNow": True})).start()


def start_hourly_counts(edits: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each hour's counts once, when no event can still change them: 72 hours after the hour by the newest event."""
    return _appended(hourly_counts(edits), path, checkpoint, trigger)


def edit_records(edits: DataFrame, link_prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    """New article revisions cleaned into corpus records, each event once: ``event_id, page_id, title, text, links``.

    In a stream, the ids of these events stay in the state, so that a repetition is
    recognised however late it arrives; keep that state in RocksDB for a long log.
    """
    revisions = edits.where(F.col("action").isin(*CONTENT_ACTIONS) & is_article())
    once = revisions.select("event_id", "page_id", F.translate("title", " ", "_").alias("title"), F.col("wikitext").alias("text"))
    return cleaning.annotate(once.dropDuplicates(["event_id"]), "text", link_prefix).select("event_id", "page_id", "title", "text", "links")


def start_edit_records(edits: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append cleaned records to Parquet files at ``path``."""
    return _appended(edit_records(edits), path, checkpoint, trigger)


def start_page_state(edits: DataFrame, state_table: str, checkpoint: str, on_batch=None, trigger: dict | None = None) -> StreamingQuery:
    """Fold each batch of events into a table with the last events of every page.

    Only the buckets of touched pages are rewritten. ``on_batch(changed, version)``
    runs after each batch with the new state of the touched pages.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark, version = batch.sparkSession, batch_id + 1
        delta = events_to_state(batch).persist()  # read by the merge and for the touched page ids
        try:
            touched = delta.select("page_id")
            previous = read_pages(spark, state_table, below=version)
            merged = delta if previous is None else merge_states(previous.join(touched, "page_id", "left_semi"), delta)
            replace_pages(state_table, version, touched, merged)
            if on_batch is not None:
                on_batch(read_pages(spark, state_table, below=version + 1).join(touched, "page_id", "left_semi"), version)
        finally:
            delta.unpersist()

    writer = edits.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fold)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_redirect_table(
    edits: DataFrame, snapshot: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain the redirects of the current pages as events arrive; ``read_redirects`` gives them.

    The table starts from a page snapshot and holds titles and redirects, no texts.
    """
    no_text = F.lit(None).cast("string")
    if read_pages(snapshot.sparkSession, table) is None:
        pages = snapshot_state(snapshot.withColumn("wikitext", no_text))
        replace_pages(table, 0, pages.select("page_id"), pages)
    return start_page_state(edits.withColumn("wikitext", no_text), table, checkpoint, trigger=trigger)


def read_redirects(spark: SparkSession, table: str, link_prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    """The redirect alias table as of the last batch."""
    return redirect_table(current_pages(read_pages(spark, table)), link_prefix)


def start_corpus_from_edits(
    edits: DataFrame,
    state_table: str,
    corpus_table: str,
    checkpoint: str,
    link_prefix: str = DEFAULT_LINK_PREFIX,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep a corpus table (``page_id, title, text, links``) current; ``versions.read_pages`` gives it.

    Each batch cleans the pages it touches, replaces their records and drops those of
    pages that are gone.
    """

    def publish(changed: DataFrame, version: int) -> None:
        articles = current_pages(changed).where(is_article()).select("page_id", "title", F.col("wikitext").alias("text"))
        records = cleaning.annotate(articles, "text", link_prefix).select("page_id", "title", "text", "links")
        replace_pages(corpus_table, version, changed.select("page_id"), records)

    return start_page_state(edits, state_table, checkpoint, publish, trigger)
