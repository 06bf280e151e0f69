"""Keeping stored tables current: catalog upserts and like-state merges.

Stored tables are folders of numbered snapshots (``<root>/v=<n>``). A change
reads the latest snapshot, computes the next one with joins keyed on the
table's key, and writes it as ``v=<n+1>``; readers always take the highest
complete snapshot, so a failed write never leaves a half-updated table and a
snapshot is never overwritten while it is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.operators.likes import PAIR, merge_like_state
from talkshelf.sources.tables import read_table

_DONE = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _snapshots(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Number and folder name of every complete snapshot under ``root``, in order."""
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted((int(n[2:].partition(".")[0]), n) for n in names
                  if n.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{n}/{_DONE}")))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The highest complete snapshot under ``root``, or None when there is none."""
    found = _snapshots(spark, root)
    return spark.read.parquet(f"{root.rstrip('/')}/{found[-1][1]}") if found else None


def write_snapshot(df: DataFrame, root: str, batch: str = "") -> int:
    """Writes ``df`` as the next snapshot under ``root``; returns its number.

    The name of the applied ``batch``, if any, is part of the folder's name, so
    the two are committed together.
    """
    found = _snapshots(df.sparkSession, root)
    number = found[-1][0] + 1 if found else 1
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/v={number}{_suffix(batch)}")
    return number


def _suffix(batch: str) -> str:
    return f".{batch.encode().hex()}" if batch else ""


def upsert_by_key(existing: DataFrame, new: DataFrame, key: str = "_id") -> tuple[DataFrame, DataFrame]:
    """(merged table, set-aside rows) for an upsert of ``new`` into ``existing``.

    For every non-null key in ``new``, all existing rows with that key are
    replaced by the new rows with that key; existing rows with other keys
    stay. New rows with a null key are not merged but returned separately.
    """
    incoming = new.where(F.col(key).isNotNull())
    aside = new.where(F.col(key).isNull())
    keys = incoming.select(F.col(key).alias("_k")).distinct()
    kept = existing.join(keys, existing[key] == keys["_k"], "left_anti")
    return kept.unionByName(incoming), aside


def upsert_catalog(spark: SparkSession, root: str, new_docs: DataFrame, key: str = "_id") -> DataFrame:
    """Merges a new catalog build into the stored document table at ``root``.

    Null-key rows are written to ``<root>/_set_aside`` instead of merged.
    Returns the table after the merge. Rerunning with the same build gives a
    snapshot with the same rows.
    """
    current = latest_snapshot(spark, root)
    if current is None:
        current = spark.createDataFrame([], new_docs.schema)
    merged, aside = upsert_by_key(current, new_docs, key)
    aside.write.mode("overwrite").parquet(f"{root.rstrip('/')}/_set_aside")
    version = write_snapshot(merged, root)
    return spark.read.parquet(f"{root.rstrip('/')}/v={version}")


def merge_like_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Applies a batch of toggles to the stored like state at ``root``.

    Pairs toggled an odd number of confirmed times flip; pairs that become
    unliked are removed. The snapshot carries the batch id in its name, so
    applying the same batch again changes nothing, also after a crash.
    Returns the stored liked pairs after the merge.
    """
    if not any(name.endswith(_suffix(batch_id)) for _, name in _snapshots(spark, root)):
        current = latest_snapshot(spark, root)
        if current is None:
            current = spark.createDataFrame([], "videoId string, userId string")
        write_snapshot(merge_like_state(current.select(*PAIR), batch), root, batch_id)
    return latest_snapshot(spark, root)


def store_like_state(spark: SparkSession, root: str, liked: DataFrame) -> int:
    """Writes an initial like-state snapshot (liked pairs) under ``root``."""
    return write_snapshot(liked.select(*PAIR), root)


def compare_snapshots(earlier: DataFrame, later: DataFrame, key: str = "_id") -> DataFrame:
    """Per key whose documents differ: ``change`` and, for changed ones, ``changed_fields``.

    ``change`` is ``added``, ``removed`` or ``changed``. Rows without a key are
    ignored, equal documents of a key count once, and lists are compared
    without regard to order. A field changed if its distinct values did. Each
    document becomes one short row per field, so no key's documents meet in a row.
    """
    fields = [c for c in earlier.columns if c != key]
    lists = {name for name, kind in earlier.dtypes if kind.startswith("array")}

    def values(docs: DataFrame, side: str) -> DataFrame:
        texts = [F.to_json(F.struct((F.sort_array(c) if c in lists else F.col(c)).alias("v")), {"ignoreNullFields": "false"}) for c in fields]
        pairs = [F.struct(F.lit(c).alias("field"), F.sha2(t, 256).alias("value")) for c, t in zip(fields, texts)]
        pairs.append(F.struct(F.lit(None).cast("string").alias("field"), F.sha2(F.to_json(F.array(*texts)), 256).alias("value")))
        return docs.where(F.col(key).isNotNull()).select(key, F.explode(F.array(*pairs)).alias("_p"), F.lit(side).alias("_side"))

    both = values(earlier, "earlier").unionByName(values(later, "later"))
    sides = both.groupBy(key, "_p.field", "_p.value").agg(
        F.max(F.col("_side") == "earlier").alias("old"), F.max(F.col("_side") == "later").alias("new"))
    one_sided = F.col("old") != F.col("new")
    found = sides.groupBy(key).agg(F.max("old").alias("old"), F.max("new").alias("new"), F.max(one_sided).alias("differs"),
                                   F.sort_array(F.collect_set(F.when(one_sided, F.col("field")))).alias("fields"))
    change = F.when(~F.col("old"), "added").when(~F.col("new"), "removed").otherwise("changed")
    return found.where("differs").select(key, change.alias("change"), F.when(
        F.col("old") & F.col("new"), F.col("fields")).otherwise(F.array().cast("array<string>")).alias("changed_fields"))


def catalog_snapshot_diff_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed between the two stored snapshots of the archive."""
    return compare_snapshots(read_table(spark, source_dir, "archive_earlier"), read_table(spark, source_dir, "archive_later"))


_FIELDS = ["title", "speakers", "description", "duration", "publishedAt"]
_VALUES = ", ".join([f"coalesce(to_json({c})::VARCHAR, 'null')" for c in _FIELDS]
                    + [f"coalesce(to_json(list_sort({c}))::VARCHAR, 'null')" for c in ("tags", "Watch_next_id")])
CATALOG_SNAPSHOT_DIFF_SQL = f"""
WITH d AS (SELECT _id, true AS old, [{_VALUES}] AS v FROM archive_earlier WHERE _id IS NOT NULL
           UNION ALL SELECT _id, false, [{_VALUES}] FROM archive_later WHERE _id IS NOT NULL),
f AS (SELECT _id, old, unnest({[*_FIELDS, 'tags', 'Watch_next_id', '']}) AS field,
             unnest(list_append(v, to_json(v)::VARCHAR)) AS value FROM d),
s AS (SELECT _id, field, value, bool_or(old) AS o, bool_or(NOT old) AS n FROM f GROUP BY ALL)
SELECT _id, CASE WHEN NOT bool_or(o) THEN 'added' WHEN NOT bool_or(n) THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN bool_or(o) AND bool_or(n)
       THEN coalesce(list_sort(list(DISTINCT field) FILTER (o <> n AND field <> '')), []) ELSE [] END AS changed_fields
FROM s GROUP BY _id HAVING bool_or(o <> n)
"""
