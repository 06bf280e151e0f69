"""Stored tables: catalog upserts and like-state merges are safe to rerun."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from talkshelf.operators.likes import apply_like_toggles
from talkshelf.plans.catalog import build_catalog
from talkshelf.plans.maintenance import merge_like_batch, store_like_state, upsert_catalog
from talkshelf.sources.tables import read_extracts


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_upsert_replaces_by_id_and_sets_aside_null_ids(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="run-upsert-") + "/catalog"
    e = read_extracts(spark, odd_dir)
    first = build_catalog(e.talks, e.details.limit(0), e.tags, e.related)
    upsert_catalog(spark, root, first)
    full = build_catalog(e.talks, e.details, e.tags, e.related)
    merged = _rows(upsert_catalog(spark, root, full))
    assert merged == _rows(full.where(F.col("_id").isNotNull()))
    assert spark.read.parquet(f"{root}/_set_aside").count() == full.where(F.col("_id").isNull()).count()
    assert _rows(upsert_catalog(spark, root, full)) == merged


def test_upsert_keeps_rows_of_other_ids(spark):
    root = tempfile.mkdtemp(prefix="run-upsert-") + "/t"
    old = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "c")], "_id string, v string")
    new = spark.createDataFrame([("1", "z"), (None, "n")], "_id string, v string")
    upsert_catalog(spark, root, old)
    assert _rows(upsert_catalog(spark, root, new)) == [("1", "z"), ("2", "c")]


def test_like_merge_is_applied_once(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="run-merge-") + "/state"
    log = spark.read.parquet(f"{odd_dir}/like_toggles.parquet")
    cut = F.lit("2025-04-01 00:00:00").cast("timestamp")
    store_like_state(spark, root, apply_like_toggles(log.where(F.col("ts") < cut)))
    batch = log.where(~(F.col("ts") < cut))
    once = _rows(merge_like_batch(spark, root, batch, "b1"))
    twice = _rows(merge_like_batch(spark, root, batch, "b1"))
    assert once == twice == _rows(apply_like_toggles(log))
