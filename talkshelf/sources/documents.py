"""Writing and reading catalog documents.

A document folder holds one nested record per catalog row, as JSON Lines or
Parquet, or through any other Spark data source installed on the cluster
(a document-database connector, for instance), chosen by name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WRITE_MODES = ("overwrite", "append", "error", "errorifexists", "ignore")


def write_documents(
    df: DataFrame,
    target: str,
    format: str = "parquet",
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Writes each row of ``df`` as one document to ``target``.

    ``mode`` is required to be explicit so that a rerun either replaces the
    documents (``overwrite``) or fails, never silently appends duplicates
    unless asked to. JSON Lines keeps null fields, so a null list and an empty
    list stay apart when read back. ``options`` reach the data source unchanged.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    writer = df.write.format(format).mode(mode)
    if format == "json":
        writer = writer.option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if format in ("json", "parquet", "orc", "csv", "text"):
        writer.save(target)
    else:
        writer.option("path", target).save()


def read_documents(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Reads a document folder back, with the given schema when there is one."""
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    if format == "json":
        reader = reader.option("multiLine", "false").option("mode", "FAILFAST")
    return reader.load(path)
