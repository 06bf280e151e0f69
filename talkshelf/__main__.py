"""Command line entry points for the catalog jobs.

    python -m talkshelf catalog --talks T --details D --tags G --related R --target OUT [--format json] [--mode overwrite]
    python -m talkshelf topic   ... --required music performance
    python -m talkshelf topics  ... --topic music,performance --topic science
    python -m talkshelf publish --source-dir DIR --target OUT
    python -m talkshelf topic   ... --one-per-id --format CONNECTOR --option NAME VALUE --option NAME VALUE
    python -m talkshelf validate --source-dir DIR --clean OUT1 --quarantine OUT2 --what talks|toggles

Source paths ending in ``.csv`` (or folders of CSV files, with ``--csv``) are
read in the extract's CSV dialect; anything else is read as Parquet. The
session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings
are taken from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import json
import logging

from pyspark.sql import SparkSession

from talkshelf.plans.catalog import run_catalog, run_topic_catalogs
from talkshelf.plans.lookups import publish_to
from talkshelf.plans.quality import check_talks, check_toggles, write_split
from talkshelf.sources.tables import Extracts, read_csv_extracts, read_table

log = logging.getLogger("talkshelf")


def _extracts(spark: SparkSession, args: argparse.Namespace) -> Extracts:
    paths = (args.talks, args.details, args.tags, args.related)
    if args.csv or all(p.endswith(".csv") for p in paths):
        return read_csv_extracts(spark, *paths, multiline=args.multiline)
    return Extracts(*(spark.read.parquet(p) for p in paths))


def _target_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--target", required=True)
    p.add_argument("--format", default="parquet")
    p.add_argument("--mode", default="overwrite")
    p.add_argument("--option", nargs=2, action="append", default=[], metavar=("NAME", "VALUE"),
                   help="an option of the data source, passed on unchanged; may be repeated")


def _extract_args(p: argparse.ArgumentParser) -> None:
    for name in ("talks", "details", "tags", "related"):
        p.add_argument(f"--{name}", required=True)
    _target_args(p)
    p.add_argument("--csv", action="store_true", help="read the extracts as CSV")
    p.add_argument("--multiline", action="store_true", help="quoted CSV values may span lines")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="talkshelf")
    sub = parser.add_subparsers(dest="command", required=True)
    catalog = sub.add_parser("catalog")
    topic = sub.add_parser("topic")
    for p in (catalog, topic):
        _extract_args(p)
        p.add_argument("--one-per-id", action="store_true", help="write one document per _id")
    topic.add_argument("--required", nargs="+", default=["music", "performance"])
    topics = sub.add_parser("topics")
    _extract_args(topics)
    topics.add_argument("--topic", action="append", required=True, help="comma-separated tags")
    publish = sub.add_parser("publish")
    publish.add_argument("--source-dir", required=True)
    _target_args(publish)
    validate = sub.add_parser("validate")
    validate.add_argument("--source-dir", required=True)
    validate.add_argument("--what", choices=["talks", "toggles"], required=True)
    validate.add_argument("--clean", required=True)
    validate.add_argument("--quarantine", required=True)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"talkshelf-{args.command}").getOrCreate()
    if args.command in ("catalog", "topic"):
        required = args.required if args.command == "topic" else None
        audit = run_catalog(_extracts(spark, args), args.target, args.format, args.mode, required,
                            dict(args.option), args.one_per_id)
        log.info("talk rows: %s", json.dumps(audit))
    elif args.command == "topics":
        wanted = [tuple(t.split(",")) for t in args.topic]
        run_topic_catalogs(_extracts(spark, args), args.target, wanted, args.format, args.mode, dict(args.option))
    elif args.command == "publish":
        publish_to(spark, args.source_dir, args.target, args.format, args.mode, dict(args.option))
    else:
        talks = read_table(spark, args.source_dir, "talks")
        if args.what == "talks":
            checked = check_talks(talks)
        else:
            checked = check_toggles(read_table(spark, args.source_dir, "like_toggles"), talks)
        write_split(checked, args.clean, args.quarantine)


if __name__ == "__main__":
    main()
