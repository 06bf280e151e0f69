"""Streams equal the batch answers for any batching and across restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from compare import assert_same
from compare import duck_for
from talkshelf.plans.likes import LIKED_PAIRS_SQL
from talkshelf.streaming import likes as S
from talkshelf.streaming import taps

PAIR_COUNTS_SQL = """
WITH p AS (SELECT videoId, userId, count(*) % 2 AS odd FROM like_toggles WHERE ok GROUP BY videoId, userId)
SELECT videoId, sum(odd)::BIGINT AS likers FROM p GROUP BY videoId
"""

HOURLY_SQL = """
SELECT time_bucket(INTERVAL 1 hour, ts) AS window_start, time_bucket(INTERVAL 1 hour, ts) + INTERVAL 1 hour AS window_end,
       count(*) AS toggles, count(*) FILTER (WHERE ok) AS confirmed
FROM like_toggles GROUP BY 1, 2
"""


def _split(spark, source_dir, folder, parts):
    log = spark.read.parquet(f"{source_dir}/like_toggles.parquet")
    # Files cover interleaved event ids, so late rows arrive in later batches.
    log.repartition(parts, F.pmod("event_id", F.lit(parts))).write.parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def test_streams_survive_a_restart(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="run-stream-")
    files = _split(spark, odd_dir, f"{work}/all", 6)
    incoming = f"{work}/incoming"
    os.makedirs(incoming)
    for f in files[:3]:
        os.link(f, os.path.join(incoming, os.path.basename(f)))
    S.stream_like_state(spark, incoming, f"{work}/state", max_files_per_trigger=1)
    S.stream_like_counts(spark, incoming, f"{work}/counts", max_files_per_trigger=2)
    for f in files[3:]:
        os.link(f, os.path.join(incoming, os.path.basename(f)))
    state = S.stream_like_state(spark, incoming, f"{work}/state", max_files_per_trigger=1)
    counts = S.stream_like_counts(spark, incoming, f"{work}/counts", max_files_per_trigger=2)
    con = duck_for(odd_dir)
    assert_same(state.where("liked").select("videoId", "userId"), con, LIKED_PAIRS_SQL)
    assert_same(counts, con, PAIR_COUNTS_SQL)


def test_hourly_counts_keep_late_rows(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="run-hourly-")
    _split(spark, odd_dir, f"{work}/log", 4)
    got = S.stream_hourly_counts(spark, f"{work}/log", f"{work}/hourly", max_files_per_trigger=1)
    assert_same(got, duck_for(odd_dir), HOURLY_SQL)


def test_replayed_batch_is_harmless(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-replay-")
    _split(spark, small_dir, f"{work}/log", 2)
    first = S.stream_like_state(spark, f"{work}/log", f"{work}/state", max_files_per_trigger=1)
    before = sorted(map(tuple, first.collect()))
    # Rewriting an already written batch folder (as a replay does) changes nothing.
    batch = spark.read.parquet(f"{work}/state/sink/batch_id=0")
    rows = spark.createDataFrame(batch.collect(), batch.schema)
    S._write_batch(rows, f"{work}/state/sink", 0)
    after = sorted(map(tuple, S.like_state(spark, f"{work}/state/sink").collect()))
    assert before == after


def test_compacted_sinks_give_the_same_answer(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 2)
    work = tempfile.mkdtemp(prefix="run-compact-")
    _split(spark, odd_dir, f"{work}/log", 7)
    con = duck_for(odd_dir)
    state = S.stream_like_state(spark, f"{work}/log", f"{work}/state", max_files_per_trigger=1)
    counts = S.stream_like_counts(spark, f"{work}/log", f"{work}/counts", max_files_per_trigger=1)
    hourly = S.stream_hourly_counts(spark, f"{work}/log", f"{work}/hourly", max_files_per_trigger=1)
    assert os.path.isdir(f"{work}/state/sink/_compacted/2")
    assert_same(state.where("liked").select("videoId", "userId"), con, LIKED_PAIRS_SQL)
    assert_same(counts, con, PAIR_COUNTS_SQL)
    assert_same(hourly, con, HOURLY_SQL)


def test_dedupe_within_counts_a_repeated_delivery_once(spark):
    import datetime as dt

    work = tempfile.mkdtemp(prefix="run-dedupe-")
    t0 = dt.datetime(2025, 1, 1)
    rows = [(1, t0, "a", "u", True), (1, t0, "a", "u", True), (2, t0, "b", "u", True)]
    spark.createDataFrame(rows, S.TOGGLE_SCHEMA).write.parquet(f"{work}/log")
    raw = S.stream_like_state(spark, f"{work}/log", f"{work}/raw")
    deduped = S.stream_like_state(spark, f"{work}/log", f"{work}/dedup", dedupe_within="1 hour")
    assert {(r["videoId"], r["liked"]) for r in raw.collect()} == {("a", False), ("b", True)}
    assert {(r["videoId"], r["liked"]) for r in deduped.collect()} == {("a", True), ("b", True)}


def test_sessions_and_rising_talks_survive_a_restart(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="run-taps-")
    files = _split(spark, odd_dir, f"{work}/all", 4)
    incoming = f"{work}/incoming"
    os.makedirs(incoming)
    talks = spark.read.parquet(f"{odd_dir}/talks.parquet")
    # The second half holds repeated deliveries and taps that fall between earlier ones.
    for part in (files[:2], files[2:]):
        for f in part:
            os.link(f, os.path.join(incoming, os.path.basename(f)))
        sessions = taps.stream_sessions(spark, incoming, f"{work}/sessions", max_files_per_trigger=1)
        rising = taps.stream_rising_talks(spark, incoming, talks, f"{work}/rising", max_files_per_trigger=1)
    con = duck_for(odd_dir)
    assert_same(sessions, con, taps.SESSIONS_SQL)
    assert_same(rising, con, taps.RISING_TALKS_SQL)


def test_sessions_cross_midnight_and_end_after_half_an_hour(spark):
    import datetime as dt

    start = dt.datetime(2025, 1, 1, 23, 50)
    minutes = [0, 20, 49, 79, 79]  # the fourth comes exactly 30 minutes after the third
    rows = [(i, start + dt.timedelta(minutes=m), str(i % 2), "u") for i, m in enumerate(minutes)]
    got = taps.sessions(spark.createDataFrame(rows, taps.TAP_SCHEMA)).orderBy("first_tap").collect()
    assert [(r["taps"], r["talks"]) for r in got] == [(3, 2), (2, 2)]


def test_state_lies_on_disk_and_the_session_keeps_its_settings(spark):
    import datetime as dt

    work = tempfile.mkdtemp(prefix="run-state-")
    spark.createDataFrame([(1, dt.datetime(2025, 1, 1), "a", "u", True)], S.TOGGLE_SCHEMA).write.parquet(f"{work}/log")
    before = {key: spark.conf.get(key, None) for key in S.STATE_STORE}
    talks = spark.createDataFrame([("a",)], "id string")
    assert [r["_id"] for r in taps.stream_rising_talks(spark, f"{work}/log", talks, work).collect()] == ["a"]
    with open(f"{work}/checkpoint/offsets/0") as f:
        assert "RocksDBStateStoreProvider" in f.read()
    assert {key: spark.conf.get(key, None) for key in S.STATE_STORE} == before


def test_taps_are_sorted_by_as_many_tasks_as_there_are_partitions(spark):
    plan = taps.sessions(spark.createDataFrame([], taps.TAP_SCHEMA))._jdf.queryExecution().toString()
    assert "RepartitionByExpression [userId" in plan
