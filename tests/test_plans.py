"""Physical plans: built-in operators only, no pair products, pruned scans."""

from __future__ import annotations

import pytest

from talkshelf.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_catalog_scans_only_needed_columns(spark, small_dir):
    df = catalog.build_topic_catalog_job(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("lang" not in line.split("ReadSchema")[1] for line in scans)
    tag_scans = [line for line in scans if "tag:string" in line]
    assert tag_scans and all("IsNotNull(id)" in line for line in tag_scans)
    assert len(scans) <= 8


def test_plan_size_does_not_grow_with_rows(spark, small_dir, odd_dir):
    small = _plan(catalog.build_topic_catalog_job(spark, small_dir))
    odd = _plan(catalog.build_topic_catalog_job(spark, odd_dir))
    assert abs(len(small.splitlines()) - len(odd.splitlines())) == 0
