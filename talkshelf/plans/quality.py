"""Validation: split raw rows into accepted rows and quarantined rows with a reason.

Each check is a column expression or a keyed aggregate joined back on the
row's key; the first failing check in the documented order names the reason.
The checks run once; their result is written to a clean and a quarantine table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkshelf.operators.links import talk_keys
from talkshelf.sources.documents import write_documents
from talkshelf.sources.tables import read_table

_BLANK = r"(?U)^\s*$"


def check_talks(talks: DataFrame) -> DataFrame:
    """Talk rows with a ``reason`` column: null when the row passes.

    Order: ``null_id`` (null or ''), ``repeated_id`` (the id has differing
    rows; all its rows fail), ``duplicate_row`` (k equal rows: k-1 fail),
    ``null_title`` (null or only white space), ``bad_url`` (null or not
    ``https://``).
    """
    cols = talks.columns
    per_row = talks.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    keyed = per_row.where(F.col("id").isNotNull() & (F.col("id") != ""))
    variants = keyed.groupBy(F.col("id").alias("_vid")).agg(F.count(F.lit(1)).alias("_variants"))
    rows = per_row.join(variants, per_row["id"] == variants["_vid"], "left")
    # Expand each distinct row back to its copies, numbering them 1..k.
    rows = rows.select(*cols, "_variants", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    reason = (
        F.when(F.col("id").isNull() | (F.col("id") == ""), F.lit("null_id"))
        .when(F.col("_variants") > 1, F.lit("repeated_id"))
        .when(F.col("_copy") > 1, F.lit("duplicate_row"))
        .when(F.col("title").isNull() | F.col("title").rlike(_BLANK), F.lit("null_title"))
        .when(F.col("url").isNull() | ~F.startswith(F.col("url"), F.lit("https://")), F.lit("bad_url"))
    )
    return rows.select(*cols, reason.alias("reason"))


def check_toggles(toggles: DataFrame, talks: DataFrame) -> DataFrame:
    """Toggle rows with a ``reason`` column: null when the row passes.

    Order: ``empty_video``, ``empty_user``, ``unknown_video`` (no such talk
    id), ``unknown_outcome`` (ok is null), ``duplicate_delivery`` (all but one
    of the rows of an event id that pass the earlier checks).
    """
    keys = talk_keys(talks).select(F.col("_key").alias("_video"), F.lit(True).alias("_known"))
    rows = toggles.join(keys, toggles["videoId"] == keys["_video"], "left")
    early = (
        F.when(F.col("videoId") == "", F.lit("empty_video"))
        .when(F.col("userId") == "", F.lit("empty_user"))
        .when(F.col("_known").isNull(), F.lit("unknown_video"))
        .when(F.col("ok").isNull(), F.lit("unknown_outcome"))
    )
    rows = rows.withColumn("_early", early)
    copy = F.row_number().over(Window.partitionBy("event_id", "_early").orderBy("ts", "videoId", "userId", "ok"))
    reason = F.coalesce(F.col("_early"), F.when(copy > 1, F.lit("duplicate_delivery")))
    return rows.select(*toggles.columns, reason.alias("reason"))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without ``reason``, quarantined rows with it)."""
    accepted = checked.where(F.col("reason").isNull()).drop("reason")
    quarantined = checked.where(F.col("reason").isNotNull())
    return accepted, quarantined


def write_split(checked: DataFrame, clean_target: str, quarantine_target: str, format: str = "parquet") -> None:
    """Writes accepted rows to the clean table and failures to the quarantine table.

    The checks run once; both writes read their kept result.
    """
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted, quarantined = split_checked(checked)
        write_documents(accepted, clean_target, format=format, mode="overwrite")
        write_documents(quarantined, quarantine_target, format=format, mode="overwrite")
    finally:
        checked.unpersist()


def validate_talks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Talk rows that would corrupt the catalog, with the first failing check."""
    _, bad = split_checked(check_talks(read_table(spark, source_dir, "talks")))
    return bad.select("id", "title", "reason")


def validate_toggles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toggle rows quarantined with the first failing check."""
    checked = check_toggles(read_table(spark, source_dir, "like_toggles"), read_table(spark, source_dir, "talks"))
    _, bad = split_checked(checked)
    return bad.select("event_id", "videoId", "userId", "reason")


VALIDATE_TOGGLES_SQL = """
WITH k AS (SELECT DISTINCT id FROM talks WHERE id IS NOT NULL),
e AS (
  SELECT t.*, CASE WHEN videoId = '' THEN 'empty_video' WHEN userId = '' THEN 'empty_user'
                   WHEN videoId NOT IN (SELECT id FROM k) THEN 'unknown_video'
                   WHEN ok IS NULL THEN 'unknown_outcome' END AS early
  FROM like_toggles t),
n AS (SELECT *, row_number() OVER (PARTITION BY event_id, early ORDER BY ts) AS copy FROM e)
SELECT event_id, videoId, userId, coalesce(early, CASE WHEN copy > 1 THEN 'duplicate_delivery' END) AS reason
FROM n WHERE early IS NOT NULL OR copy > 1
"""

VALIDATE_TALKS_SQL = r"""
WITH v AS (SELECT id, count(*) AS variants FROM (SELECT DISTINCT * FROM talks) WHERE id IS NOT NULL AND id <> '' GROUP BY id),
n AS (SELECT t.*, v.variants,
             row_number() OVER (PARTITION BY t.id, t.title, t.speakers, t.url, t.event) AS copy
      FROM talks t LEFT JOIN v ON t.id = v.id),
r AS (SELECT id, title,
             CASE WHEN id IS NULL OR id = '' THEN 'null_id'
                  WHEN variants > 1 THEN 'repeated_id'
                  WHEN copy > 1 THEN 'duplicate_row'
                  WHEN title IS NULL OR regexp_matches(title, '^[\s\p{Z}\x{85}]*$') THEN 'null_title'
                  WHEN url IS NULL OR NOT starts_with(url, 'https://') THEN 'bad_url' END AS reason
      FROM n)
SELECT * FROM r WHERE reason IS NOT NULL
"""
