"""Intermediate tables in the cluster's shared folder, and columns that keep out of an operator's way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkshelf.sources.storage import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to a fresh shared folder and reads it back.

    The written table cuts the lineage, survives lost executors, and has a
    size that Spark knows, so small ones are broadcast and large ones are not.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def set_aside(df: DataFrame, names: list[str]) -> tuple[DataFrame, list[Column]]:
    """``df`` with other names for its columns in ``names``, and what selects the original columns again."""
    other = {c: f"_own_{c}" for c in df.columns if c in names}
    return df.withColumnsRenamed(other), [F.col(other.get(c, c)).alias(c) for c in df.columns]
