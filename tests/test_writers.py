"""Jobs that write: each writes into a fresh folder, reruns, and is read back."""

from __future__ import annotations

import json
from collections import Counter

from compare import spark_rows
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from talkshelf.__main__ import main
from talkshelf.plans import catalog, lookups, quality
from talkshelf.sources.documents import read_documents
from talkshelf.sources.tables import read_table


def _extract_paths(source_dir):
    names = {"talks": "talks", "details": "talk_details", "tags": "talk_tags", "related": "related_videos"}
    return [a for flag, table in names.items() for a in (f"--{flag}", f"{source_dir}/{table}.parquet")]


def test_catalog_and_topics_written_twice(spark, odd_dir, tmp_path):
    for _ in range(2):
        main(["catalog", *_extract_paths(odd_dir), "--target", f"{tmp_path}/all", "--format", "json"])
        main(["topics", *_extract_paths(odd_dir), "--target", f"{tmp_path}/topics", "--topic", "music,performance", "--topic", "science"])
    got = read_documents(spark, f"{tmp_path}/all", "json", catalog.CATALOG_SCHEMA)
    want = catalog.build_catalog_job(spark, odd_dir)
    assert spark_rows(got) == spark_rows(want.select(*got.columns))
    topics = catalog.topic_catalogs_batch_job(spark, odd_dir).where("topic IN ('music+performance', 'science')")
    assert spark_rows(read_documents(spark, f"{tmp_path}/topics").select(*topics.columns)) == spark_rows(topics)


def test_topic_collection_holds_one_document_per_id(spark, odd_dir, tmp_path):
    for _ in range(2):
        main(["topic", *_extract_paths(odd_dir), "--target", f"{tmp_path}/topic", "--one-per-id"])
    rows = catalog.build_topic_catalog_job(spark, odd_dir)
    every = spark_rows(rows)
    for got in (read_documents(spark, f"{tmp_path}/topic"), catalog.load_topic_collection_job(spark, odd_dir)):
        stored = spark_rows(got.select(*rows.columns))
        assert stored <= every
        assert Counter(r[0] for r in stored.elements()) == Counter({r[0] for r in every})


def test_connection_options_reach_the_connector_unchanged(spark, odd_dir, tmp_path):
    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            return WriterCommitMessage()

        def commit(self, messages):
            with open(self.options["path"], "w") as f:
                json.dump(dict(self.options), f)

    class Recorder(DataSource):
        @classmethod
        def name(cls):
            return "option_recorder"

        def writer(self, schema, overwrite):
            return Writer(self.options)

    spark.dataSource.register(Recorder)
    # Made-up connection settings.
    options = {"uri": "store://host/db?a=b&c=d e", "format": " x ", "mode": "y=z"}
    main(["topic", *_extract_paths(odd_dir), "--target", f"{tmp_path}/seen", "--format", "option_recorder", "--mode", "append",
          *[a for k, v in options.items() for a in ("--option", k, v)]])
    with open(f"{tmp_path}/seen") as f:
        assert json.load(f).items() >= options.items()


def test_published_documents_and_splits(spark, odd_dir, tmp_path):
    for _ in range(2):
        main(["publish", "--source-dir", odd_dir, "--target", f"{tmp_path}/published"])
        for what in ("talks", "toggles"):
            main(["validate", "--source-dir", odd_dir, "--what", what, "--clean", f"{tmp_path}/{what}", "--quarantine", f"{tmp_path}/{what}-bad"])
    want = lookups.publish_talk_documents_job(spark, odd_dir)
    assert spark_rows(spark.read.parquet(f"{tmp_path}/published").select(*want.columns)) == spark_rows(want)
    jobs = {"talks": ("talks", quality.validate_talks_job), "toggles": ("like_toggles", quality.validate_toggles_job)}
    for what, (table, job) in jobs.items():
        source, bad = read_table(spark, odd_dir, table), spark.read.parquet(f"{tmp_path}/{what}-bad")
        clean = spark.read.parquet(f"{tmp_path}/{what}")
        want = job(spark, odd_dir)
        assert spark_rows(bad.select(*want.columns)) == spark_rows(want)
        assert spark_rows(clean.unionByName(bad.drop("reason")).select(*source.columns)) == spark_rows(source)
