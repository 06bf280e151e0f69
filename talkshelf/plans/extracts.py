"""Reading raw extracts back from CSV, and writing catalog documents.

The talk and detail extracts use the quoted CSV dialect (a doubled quote is a
literal quote, values may hold commas and line breaks); the tag and link
extracts use the plain dialect with backslash escapes and one record per line.
Both are read with every column as nullable text and labelled with the extract
they came from, so one frame can be checked or loaded at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.plans.catalog import CATALOG_SCHEMA, build_catalog
from talkshelf.sources.csv import read_csv_plain, read_csv_quoted
from talkshelf.sources.documents import read_documents, write_documents
from talkshelf.sources.storage import work_dir
from talkshelf.sources.tables import read_extracts

QUOTED_COLUMNS = ["id", "title", "speakers", "url", "event", "description", "duration", "publishedAt", "lang"]
PLAIN_COLUMNS = ["id", "tag", "related_id", "origin"]


def _labelled(frames: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    parts = []
    for source, df in frames.items():
        cols = [F.col(c).cast("string").alias(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns]
        parts.append(df.select(F.lit(source).alias("source"), *cols))
    return reduce(DataFrame.unionByName, parts)


def read_quoted_extracts(spark: SparkSession, talks_path: str, details_path: str) -> DataFrame:
    """Talks and details from quoted-dialect CSV (multi-line records on), labelled by ``source``."""
    return _labelled(
        {
            "talks": read_csv_quoted(spark, talks_path, multiline=True),
            "talk_details": read_csv_quoted(spark, details_path, multiline=True),
        },
        QUOTED_COLUMNS,
    )


def read_plain_extracts(spark: SparkSession, tags_path: str, related_path: str) -> DataFrame:
    """Tags and links from plain-dialect CSV, labelled by ``source``."""
    return _labelled(
        {
            "talk_tags": read_csv_plain(spark, tags_path),
            "related_videos": read_csv_plain(spark, related_path),
        },
        PLAIN_COLUMNS,
    )


def round_trip_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes ``docs`` as JSON Lines and as Parquet under ``folder`` and reads both back.

    Both writes overwrite, so a rerun never appends. Raises when the two copies
    differ as multisets; returns the rows read back from the JSON Lines copy.
    """
    json_path, parquet_path = f"{folder}/json", f"{folder}/parquet"
    write_documents(docs, json_path, format="json", mode="overwrite")
    write_documents(docs, parquet_path, format="parquet", mode="overwrite")
    from_json = read_documents(spark, json_path, format="json", schema=CATALOG_SCHEMA)
    from_parquet = read_documents(spark, parquet_path, format="parquet", schema=CATALOG_SCHEMA)
    diff = from_json.exceptAll(from_parquet).limit(1).count() + from_parquet.exceptAll(from_json).limit(1).count()
    if diff:
        raise AssertionError("JSON Lines and Parquet documents differ")
    return from_json


def write_catalog_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalog written as JSON Lines and Parquet documents, read back from JSON."""
    e = read_extracts(spark, source_dir)
    docs = build_catalog(e.talks, e.details, e.tags, e.related)
    return round_trip_documents(spark, docs, work_dir(spark, "documents"))
