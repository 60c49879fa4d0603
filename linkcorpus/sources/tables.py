"""Reading the wiki tables (Parquet) from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WIKI_PAGES = "page_id bigint, title string, ns string, redirect string, wikitext string, rev_id bigint, rev_ts timestamp"
DUMP_PAGES = "shard string, offset bigint, xml string"
DUMP_SHARDS = "shard string, dump_date date, first_page_id bigint, last_page_id bigint"
NAMESPACES = "ns_key int, name string, case_rule string, is_content boolean"
PAGE_EDITS = (
    "event_id bigint, logged_ts timestamp, event_ts timestamp, action string, page_id bigint, ns string, "
    "title string, old_title string, redirect string, rev_id bigint, parent_rev_id bigint, user_name string, "
    "comment string, minor boolean, tags array<string>, wikitext string"
)
WEB_PAGES = "page_id bigint, url string, html string"

SCHEMAS = {
    "wiki_pages": WIKI_PAGES,
    "dump_pages": DUMP_PAGES,
    "dump_shards": DUMP_SHARDS,
    "namespaces": NAMESPACES,
    "page_edits": PAGE_EDITS,
    "pages": WEB_PAGES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
