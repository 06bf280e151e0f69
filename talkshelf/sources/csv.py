"""The two CSV dialects of the raw extracts.

Both readers take the column names from the header row and read every column
as nullable text: no schema inference, so a stray value never changes a
column's type. Empty fields, quoted or not, read as null.

* quoted dialect (talks, details): ``"`` quotes a value and a doubled quote
  ``""`` inside it is a literal quote. Multi-line records are opt-in.
* plain dialect (tags, links): ``"`` quotes a value and a backslash escapes a
  quote inside it; records never span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _reader(spark: SparkSession):
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )


def read_csv_quoted(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Header CSV where a doubled quote inside a quoted value is a quote.

    With ``multiline=True`` a quoted value may hold line breaks; such files
    are then read whole per file instead of being split by byte ranges.
    """
    return (
        _reader(spark)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true" if multiline else "false")
        .csv(path)
    )


def read_csv_plain(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with backslash escapes and one record per line."""
    return (
        _reader(spark)
        .option("quote", '"')
        .option("escape", "\\")
        .option("multiLine", "false")
        .csv(path)
    )
