"""Ready-made jobs over a folder of wiki tables: each takes ``(spark, folder)``.

Every job reads the Parquet tables it needs from ``folder`` and returns a lazy
DataFrame; nothing is collected. They are the entry points a scheduler or a
notebook calls; the operators they combine live in ``linkcorpus.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkcorpus.config import DEFAULT_LINK_PREFIX, scratch_path, spread
from linkcorpus.operators import audit, cleaning, edits, graph, infoboxes, links, phrases, related, sketches
from linkcorpus.operators import pages as pg
from linkcorpus.operators import redirects as rd
from linkcorpus.plans import corpus, refresh
from linkcorpus.sources.tables import read_table
from linkcorpus.streaming.versions import read_pages

P = DEFAULT_LINK_PREFIX


def _wiki(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wiki_pages")


def _wiki_text(spark: SparkSession, folder: str) -> DataFrame:
    """The page snapshot for text cleaning, spread over all cores when its files give fewer splits."""
    return spread(_wiki(spark, folder))


def _raw_articles(spark: SparkSession, folder: str) -> DataFrame:
    return pg.select_articles(_wiki_text(spark, folder))


# ---------------------------------------------------------------- page table


def select_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Article pages of the page snapshot with their raw text."""
    return pg.select_articles(_wiki(spark, folder))


def redirect_table(spark: SparkSession, folder: str) -> DataFrame:
    """The redirect alias table of the page snapshot."""
    return pg.redirect_table(_wiki(spark, folder), P)


def canonicalize_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical redirect targets of the edit log, one per event id."""
    edits = read_table(spark, folder, "page_edits").where(F.col("redirect").isNotNull())
    edits = edits.select("event_id", F.concat(F.lit(P), F.col("redirect")).alias("target")).dropDuplicates(["event_id"])
    return pg.canonicalize_targets(edits, "target", P)


def title_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Titles shared by several page ids."""
    return pg.title_collisions(_wiki(spark, folder))


def namespace_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pages, redirects and articles per namespace."""
    return pg.namespace_page_counts(_wiki(spark, folder), read_table(spark, folder, "namespaces"))


# ---------------------------------------------------------------- text jobs


def strip_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Article text with templates removed."""
    return cleaning.strip_templates(_raw_articles(spark, folder)).select("page_id", "text")


def promote_captions(spark: SparkSession, folder: str) -> DataFrame:
    """Article text with file and image embeds replaced by their captions."""
    return cleaning.promote_captions(_raw_articles(spark, folder)).select("page_id", "text")


def drop_non_prose(spark: SparkSession, folder: str) -> DataFrame:
    """Article text without language links, comments, footnotes, tags and categories."""
    return cleaning.drop_non_prose(_raw_articles(spark, folder)).select("page_id", "text")


def flatten_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Article text with headings, tables, emphasis and brackets flattened."""
    return cleaning.flatten_layout(_raw_articles(spark, folder)).select("page_id", "text")


def clean_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Fully cleaned article text, links reduced to anchors."""
    return cleaning.clean_corpus(_raw_articles(spark, folder), "text", P).select("page_id", "text")


def decode_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages with character references decoded once."""
    web = read_table(spark, folder, "pages")
    return cleaning.decode_entities(web.select("page_id", F.col("html").alias("text")))


def html_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages reduced to text."""
    return cleaning.html_page_text(read_table(spark, folder, "pages")).select("page_id", "text")


def annotate_html_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages with one-line anchors turned into text plus link spans."""
    return cleaning.annotate_html_anchors(read_table(spark, folder, "pages"), "html", P).select(
        "page_id", "text", "links"
    )


# ---------------------------------------------------------------- corpus


def build_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Annotated articles with unresolved, canonical targets."""
    return corpus.build_articles(_wiki_text(spark, folder), P)


def to_records(spark: SparkSession, folder: str) -> DataFrame:
    """Annotated articles as JSON record strings."""
    return pg.to_records(build_articles(spark, folder))


def link_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every link occurrence of every article."""
    return links.link_mentions(build_articles(spark, folder))


def _resolved(spark: SparkSession, folder: str, anchors: bool = False) -> DataFrame:
    wiki = _wiki_text(spark, folder)
    mentions = links.link_mentions(corpus.build_articles(wiki, P), anchors=anchors)
    return links.resolve_redirects(mentions, pg.redirect_table(wiki, P))


def resolve_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Link occurrences with targets resolved one hop."""
    return _resolved(spark, folder)


def collect_links(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved link lists per article."""
    return links.collect_links(_resolved(spark, folder))


def attach_links_keep_unlinked(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved corpus keeping articles without links."""
    return corpus.page_table_to_corpus(_wiki_text(spark, folder), P, keep_unlinked=True)


def page_table_to_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The redirect-resolved corpus of the page snapshot."""
    return corpus.page_table_to_corpus(_wiki_text(spark, folder), P)


def multi_hop_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with targets followed to their final destination."""
    return corpus.multi_hop_corpus(_wiki_text(spark, folder), P)


# ---------------------------------------------------------------- link statistics


def anchor_target_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions and pages per (anchor, resolved target)."""
    return links.anchor_target_counts(_resolved(spark, folder, anchors=True))


def anchor_ambiguity(spark: SparkSession, folder: str) -> DataFrame:
    """Anchor texts with several targets, the most ambiguous first."""
    return links.anchor_ambiguity(_resolved(spark, folder, anchors=True), P)


def anchor_link_probability(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the articles that contain an anchor text also link it, to tell phrases worth linking."""
    return phrases.anchor_link_probability(build_articles(spark, folder), P)


def entity_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Names of articles from titles, redirects and anchors, for an entity linker."""
    return links.entity_dictionary(_resolved(spark, folder, anchors=True), _wiki(spark, folder), P)


def infobox_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Infobox parameters of all articles as a table of facts."""
    return infoboxes.infobox_facts(_raw_articles(spark, folder))


def template_usage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Uses of each template in the raw article texts."""
    return pg.template_usage_counts(pg.select_articles(_wiki(spark, folder)))


def link_target_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions and pages per resolved target."""
    return links.link_target_counts(_resolved(spark, folder))


def top_linked_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 internal targets linked from the most articles."""
    return links.top_linked_targets(link_target_counts(spark, folder), 100, P)


def dangling_links(spark: SparkSession, folder: str) -> DataFrame:
    """Internal targets naming no page."""
    return links.dangling_links(_resolved(spark, folder), _wiki(spark, folder), P)


def external_link_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """External link occurrences per host."""
    return links.external_link_hosts(link_mentions(spark, folder), P)


# ---------------------------------------------------------------- redirects


def redirect_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Every redirect followed to its final destination."""
    return rd.redirect_closure(redirect_table(spark, folder))


def redirect_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Cycles of redirects."""
    return rd.redirect_cycles(redirect_table(spark, folder))


def double_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Redirects pointing at redirects."""
    return rd.double_redirects(redirect_table(spark, folder))


def broken_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Redirects pointing at missing titles."""
    return rd.broken_redirects(redirect_table(spark, folder), _wiki(spark, folder), P)


# ---------------------------------------------------------------- dump rows and audits


def parse_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed pages from the dump's page-element rows; unusable rows left out."""
    from linkcorpus.sources.dump import parse_pages as parse

    return parse(read_table(spark, folder, "dump_pages"), mode="permissive")


def page_parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Dump rows that cannot be parsed into pages."""
    return audit.page_parse_quarantine(read_table(spark, folder, "dump_pages"))


def dump_shard_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Dump download checked against its shard list."""
    return audit.dump_shard_audit(read_table(spark, folder, "dump_shards"), read_table(spark, folder, "dump_pages"))


def dump_corpus_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Dump elements per shard by what became of them on the way to the corpus."""
    return audit.dump_corpus_accounting(spread(read_table(spark, folder, "dump_pages")))


def redirect_table_from_dump(spark: SparkSession, folder: str) -> DataFrame:
    """The redirect alias table of the dump, to compare with the snapshot's."""
    return pg.redirect_table(audit.dump_pages_table(read_table(spark, folder, "dump_pages")), P)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Pages added, removed or changed between the dump and the later snapshot."""
    old = audit.dump_pages_table(read_table(spark, folder, "dump_pages"))
    return audit.snapshot_diff(old, _wiki(spark, folder))


def link_density_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Articles of content namespaces with unusually many or few links for their length."""
    return audit.link_density_outliers(_wiki_text(spark, folder), read_table(spark, folder, "namespaces"), P)


def _raw_and_built(spark: SparkSession, folder: str) -> DataFrame:
    arts = _raw_articles(spark, folder).withColumn("raw", F.col("text"))
    return cleaning.annotate(arts, "text", P)


def article_text_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and clean length and link counts per article."""
    return audit.article_text_stats(_raw_and_built(spark, folder), P)


def empty_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles whose text cleans to nothing."""
    return audit.empty_articles(_raw_and_built(spark, folder))


def markup_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Articles with unclosed templates or embeds."""
    return audit.markup_anomalies(_raw_articles(spark, folder))


def corpus_language_links(spark: SparkSession, folder: str) -> DataFrame:
    """Interlanguage links dropped from the ends of articles."""
    return audit.corpus_language_links(_raw_articles(spark, folder))


# ---------------------------------------------------------------- link graph


def link_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Page-to-page edges of the resolved links."""
    return graph.link_graph_edges(_resolved(spark, folder), _wiki(spark, folder), P)


def article_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of articles."""
    return graph.article_pagerank(_raw_articles(spark, folder), link_graph_edges(spark, folder))


def related_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten articles most related to each, by the articles that link to both."""
    return related.related_articles(graph.article_edges(link_graph_edges(spark, folder), pg.select_articles(_wiki(spark, folder))))


def link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Weakly connected components of articles."""
    return graph.link_components(_raw_articles(spark, folder), link_graph_edges(spark, folder))


def orphan_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles no other article links to."""
    return graph.orphan_articles(_raw_articles(spark, folder), link_graph_edges(spark, folder))


def reciprocal_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of pages linking to each other."""
    return graph.reciprocal_links(link_graph_edges(spark, folder))


def self_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pages linking to themselves."""
    return graph.self_links(link_graph_edges(spark, folder))


# ---------------------------------------------------------------- estimates


def approx_distinct_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct resolved targets."""
    return sketches.approx_distinct_targets(_resolved(spark, folder), P)


def approx_heavy_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Targets taking a large share of all mentions."""
    return sketches.approx_heavy_targets(_resolved(spark, folder))


def article_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of clean length and links per article."""
    return sketches.article_length_quantiles(build_articles(spark, folder))


def sample_articles(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible one-percent sample of articles."""
    return sketches.sample_articles(build_articles(spark, folder), 0.01, 42)


# ---------------------------------------------------------------- edit log


def _edits(spark: SparkSession, folder: str) -> DataFrame:
    return edits.edit_dedup(read_table(spark, folder, "page_edits"))


def edit_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The edit log with repeated deliveries removed."""
    return _edits(spark, folder)


def latest_page_state(spark: SparkSession, folder: str) -> DataFrame:
    """The page table after applying the edit log."""
    return edits.latest_page_state(_wiki(spark, folder), read_table(spark, folder, "page_edits"))


def large_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Edits that remove at least nine tenths of a page's text."""
    return edits.large_removals(_wiki(spark, folder), read_table(spark, folder, "page_edits"))


def title_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Title validity intervals per page."""
    return edits.title_versions(_wiki(spark, folder), _edits(spark, folder))


def late_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Events logged more than an hour late."""
    return edits.late_edits(_edits(spark, folder))


def most_edited_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most revised pages."""
    return edits.most_edited_pages(_edits(spark, folder), 20)


def revision_chain_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions whose parent is not the previous revision."""
    return edits.revision_chain_breaks(_wiki(spark, folder), _edits(spark, folder))


def _before_and_after_edits(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The snapshot's corpus as stored, and after an update in place."""
    wiki, articles, records = _wiki_text(spark, folder), scratch_path(spark, "articles"), scratch_path(spark, "corpus")
    refresh.store_corpus(wiki, articles, records, P)
    refresh.update_stored_corpus(wiki, _edits(spark, folder), articles, records, 1, P)
    return read_pages(spark, records, below=1), read_pages(spark, records)


def corpus_refresh_from_edits(spark: SparkSession, folder: str) -> DataFrame:
    """The resolved corpus after the edit log, which is stored for the snapshot and updated in place."""
    return _before_and_after_edits(spark, folder)[1]


def corpus_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What the edit log changes in the resolved corpus."""
    return refresh.corpus_diff(*_before_and_after_edits(spark, folder))


# ---------------------------------------------------------------- models on the corpus


def article_topic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Topic mixture per article from an LDA model fitted on the cleaned texts."""
    from linkcorpus.operators import models

    return models.article_topic_model(build_articles(spark, folder))


def word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Word embeddings trained on the cleaned corpus text."""
    from linkcorpus.operators import models

    return models.word_vectors(build_articles(spark, folder))
