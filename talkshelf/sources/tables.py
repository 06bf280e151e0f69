"""Loading the source tables.

Every table is one Parquet dataset named after the table inside a source
folder (``<folder>/<name>.parquet``). Reads are lazy; callers select the
columns they need so that Catalyst prunes the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from talkshelf.sources.csv import read_csv_plain, read_csv_quoted


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class Extracts:
    """The four raw extracts that make up the catalog, all columns text."""

    talks: DataFrame
    details: DataFrame
    tags: DataFrame
    related: DataFrame


def _as_text(df: DataFrame) -> DataFrame:
    return df.select(*[df[c].cast("string").alias(c) for c in df.columns])


def read_extracts(spark: SparkSession, source_dir: str) -> Extracts:
    """The four extracts from the Parquet tables in ``source_dir``.

    Columns are read as nullable text whatever their stored type, as the
    catalog treats every extract field as a string.
    """
    return Extracts(
        talks=_as_text(read_table(spark, source_dir, "talks")),
        details=_as_text(read_table(spark, source_dir, "talk_details")),
        tags=_as_text(read_table(spark, source_dir, "talk_tags")),
        related=_as_text(read_table(spark, source_dir, "related_videos")),
    )


def read_csv_extracts(
    spark: SparkSession,
    talks: str,
    details: str,
    tags: str,
    related: str,
    multiline: bool = False,
) -> Extracts:
    """The four extracts from CSV files, each in the dialect it is written in.

    Talks and details use the quoted dialect (a doubled quote is a literal
    quote); tags and links use the plain dialect with backslash escapes.
    """
    return Extracts(
        talks=read_csv_quoted(spark, talks, multiline=multiline),
        details=read_csv_quoted(spark, details, multiline=multiline),
        tags=read_csv_plain(spark, tags),
        related=read_csv_plain(spark, related),
    )
