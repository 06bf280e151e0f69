"""Like state from toggles, batch and merge."""

from __future__ import annotations

import datetime as dt

from talkshelf.operators import likes, ranking
from talkshelf.operators.likes import (
    apply_like_toggles,
    apply_like_toggles_deduped,
    duplicate_delivery_flips,
    late_events,
    merge_like_state,
)
from talkshelf.plans.likes import approx_distinct_likers

SCHEMA = "event_id long, ts timestamp, videoId string, userId string, ok boolean"
T0 = dt.datetime(2025, 1, 1)


def toggles(spark, rows):
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(minutes=i), v, u, ok) for i, (v, u, ok) in enumerate(rows)], SCHEMA
    )


def liked(df):
    return {(r["videoId"], r["userId"]) for r in df.collect()}


def test_golden_flips(spark):
    log = toggles(spark, [
        ("a", "u1", True),                                       # liked
        ("b", "u1", True), ("b", "u1", True),                    # toggled back off
        ("c", "u1", True), ("c", "u1", False),                   # a failed toggle is ignored
        ("d", "u1", None),                                       # unknown outcome is ignored
        ("", "u1", True), ("e", "", True),                       # '' is a value
    ])
    assert liked(apply_like_toggles(log)) == {("a", "u1"), ("c", "u1"), ("", "u1"), ("e", "")}


def test_initial_likes_and_duplicates(spark):
    log = toggles(spark, [("a", "u1", True)])
    initial = spark.createDataFrame([("a", "u1"), ("b", "u1")], "videoId string, userId string")
    assert liked(apply_like_toggles(log, initial)) == {("b", "u1")}
    twice = log.unionByName(log)
    assert liked(apply_like_toggles(twice)) == set()
    assert liked(apply_like_toggles_deduped(twice)) == {("a", "u1")}


def test_merge_equals_replay(spark, small_dir):
    from pyspark.sql import functions as F

    log = spark.read.parquet(f"{small_dir}/like_toggles.parquet")
    cut = F.lit("2025-04-01 00:00:00").cast("timestamp")
    stored = apply_like_toggles(log.where(F.col("ts") < cut))
    merged = merge_like_state(stored, log.where(~(F.col("ts") < cut)))
    assert liked(merged) == liked(apply_like_toggles(log))


def test_late_events_use_prior_maximum(spark):
    rows = [(1, T0, "a", "u", True), (2, T0 + dt.timedelta(hours=5), "a", "u", True),
            (3, T0 + dt.timedelta(hours=1), "a", "u", True), (3, T0 + dt.timedelta(hours=1), "a", "u", True),
            (4, T0 + dt.timedelta(hours=4, minutes=30), "a", "u", True)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["event_id"], r["lag_seconds"]) for r in late_events(df, 3600).collect())
    assert got == [(3, 4 * 3600), (3, 4 * 3600)]


def test_distinct_likers_estimate_within_bounds(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/like_toggles.parquet")
    est = {r["videoId"]: r["users"] for r in approx_distinct_likers(log).collect()}
    from pyspark.sql import functions as F

    counted = log.where("ok").groupBy("videoId").agg(F.count_distinct("userId").alias("n"))
    exact = {r["videoId"]: r["n"] for r in counted.collect()}
    assert est.keys() == exact.keys()
    for video, n in exact.items():
        if n < 100:
            assert est[video] == n
        assert abs(est[video] - n) <= 0.15 * n


def test_distinct_likers_sketch_bounds_on_large_talks(spark):
    # Generated log: talks with many distinct users, each user toggling one
    # to three times, plus a small talk that must be counted exactly.
    users = {"big": 20000, "mid": 1500, "edge": 250, "small": 60}
    taps = [(video, f"user{u}") for video, n in users.items() for u in range(n) for _ in range(1 + u % 3)]
    rows = [(event_id, T0, video, user, True) for event_id, (video, user) in enumerate(taps)]
    log = spark.createDataFrame(rows, SCHEMA)
    est = {r["videoId"]: r["users"] for r in approx_distinct_likers(log).collect()}
    assert est["small"] == 60
    for video, n in users.items():
        assert abs(est[video] - n) <= 0.05 * n, (video, est[video], n)


def test_repeated_deliveries_are_counted_after_the_shuffle(spark):
    rows = [(1, T0, "a", "u", True), (1, T0, "a", "u", True), (2, T0, "a", "u", True), (3, T0, "b", "u", True)]
    flips = duplicate_delivery_flips(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r) for r in flips.collect()] == [("a", "u", True, False, 1)]
    flips = duplicate_delivery_flips(spark.createDataFrame(rows[:2], SCHEMA))
    assert [tuple(r) for r in flips.collect()] == [("a", "u", False, True, 1)]
    assert "RepartitionByExpression [videoId" in flips._jdf.queryExecution().toString()


def test_only_totals_of_talks_are_summed_over_ranges(spark, monkeypatch):
    summed = []
    monkeypatch.setattr(likes, "running_total", lambda df, group, *rest: summed.append(group) or ranking.running_total(df, group, *rest))
    log = toggles(spark, [("v", "a", True), ("v", "b", True), ("v", "a", True), ("v", "b", False), ("v", "a", True)])
    got = likes.likers_at_each_toggle(log.unionByName(log.where("event_id = 2"))).orderBy("event_id").collect()
    assert [(r["event_id"], r["liked"], r["likers"]) for r in got] == [(0, True, 1), (1, True, 2), (2, False, 1), (4, True, 2)]
    assert summed == [["videoId"]]
