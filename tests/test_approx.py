"""Approximate jobs stay within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from talkshelf.functions import parse_seconds
from talkshelf.plans.reports import QUANTILES, approx_duration_quantiles, approx_tag_talk_counts


def test_duration_quantiles_rank_error(spark, odd_dir):
    details = spark.read.parquet(f"{odd_dir}/talk_details.parquet")
    values = sorted(r["s"] for r in details.select(parse_seconds("duration").alias("s")).where("s IS NOT NULL").collect())
    n = len(values)
    got = {r["p"]: r["seconds"] for r in approx_duration_quantiles(details).collect()}
    assert sorted(got) == list(QUANTILES)
    for p, v in got.items():
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        # Some rank of v lies within 0.01 * n of p * n.
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_duration_quantiles_empty(spark):
    empty = spark.createDataFrame([("x", "n/a")], "id string, duration string")
    assert approx_duration_quantiles(empty).count() == 0


def test_tag_talk_estimates(spark, odd_dir):
    tags = spark.read.parquet(f"{odd_dir}/talk_tags.parquet")
    exact = {r["tag"]: r["n"] for r in tags.where("tag IS NOT NULL").groupBy("tag").agg(F.count_distinct("id").alias("n")).collect()}
    est = {r["tag"]: r["talks"] for r in approx_tag_talk_counts(tags).collect()}
    assert est.keys() == exact.keys()
    close = sum(1 for t, n in exact.items() if abs(est[t] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
    assert all(abs(est[t] - n) <= 0.15 * n for t, n in exact.items())
