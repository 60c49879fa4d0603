"""Command line: ``python -m linkcorpus process-dump SRC DST`` (also runnable with spark-submit)."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from linkcorpus.config import DEFAULT_LINK_PREFIX


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="linkcorpus", description="MediaWiki dumps to link-annotated JSON corpora.")
    sub = p.add_subparsers(dest="command", required=True)
    dump = sub.add_parser("process-dump", help="convert dump shards into gzipped JSON lines")
    dump.add_argument("src", help="folder (or file) of dump shards: .xml, .xml.gz or .xml.bz2")
    dump.add_argument("dst", help="output folder for the corpus")
    dump.add_argument("--no-redirect", dest="resolve", action="store_false", help="keep link targets as written")
    dump.add_argument("--permissive", action="store_true", help="set malformed page elements aside instead of failing")
    dump.add_argument("--quarantine", help="folder for malformed page elements (with --permissive)")
    dump.add_argument("--overwrite", action="store_true", help="replace an existing output folder")
    dump.add_argument("--glob", help="only read shard files whose name matches, e.g. '*.bz2'")
    dump.add_argument("--link-prefix", default=DEFAULT_LINK_PREFIX, help="prefix of internal link targets")
    table = sub.add_parser("page-table", help="parse dump shards once into a Parquet page table")
    table.add_argument("src")
    table.add_argument("dst")
    table.add_argument("--permissive", action="store_true")
    table.add_argument("--quarantine")
    table.add_argument("--overwrite", action="store_true")
    table.add_argument("--glob")
    corpus = sub.add_parser("page-corpus", help="convert a Parquet page table into gzipped JSON lines")
    corpus.add_argument("src")
    corpus.add_argument("dst")
    corpus.add_argument("--no-redirect", dest="resolve", action="store_false")
    corpus.add_argument("--overwrite", action="store_true")
    corpus.add_argument("--link-prefix", default=DEFAULT_LINK_PREFIX)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"linkcorpus {args.command}").getOrCreate()
    if args.command == "page-corpus":
        from linkcorpus.plans.corpus import build_articles, page_table_to_corpus
        from linkcorpus.sources.corpus import write_corpus

        convert = page_table_to_corpus if args.resolve else build_articles
        write_corpus(convert(spark.read.parquet(args.src), args.link_prefix), args.dst, args.overwrite)
        return 0
    mode = "permissive" if args.permissive else "failfast"
    if args.command == "process-dump":
        from linkcorpus.plans.dump import process_dump

        process_dump(
            spark, args.src, args.dst, resolve=args.resolve, mode=mode, quarantine_path=args.quarantine,
            overwrite=args.overwrite, link_prefix=args.link_prefix, name_glob=args.glob,
        )
    else:
        from linkcorpus.plans.dump import dump_to_page_table

        dump_to_page_table(
            spark, args.src, args.dst, mode=mode, quarantine_path=args.quarantine, overwrite=args.overwrite,
            name_glob=args.glob,
        )
    return 0


if __name__ == "__main__":
    sys.exit(main())
