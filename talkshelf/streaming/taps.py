"""Tapping sessions and rising talks kept current over the stream of toggles.

Repeated deliveries are told apart by ``event_id`` in the state store. There is
no watermark, so no tap is dropped however late it arrives; the state is one
entry per event ever seen, kept on disk.

* Sessions: each micro-batch appends its new taps to a table, from which
  :func:`sessions` groups them. A late tap may join two sessions, so sessions
  are settled when they are read.
* Rising talks: a counter per talk and UTC date, of which each micro-batch
  writes those that changed; :func:`rising_talks` ranks the counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talkshelf.operators.links import talk_keys
from talkshelf.operators.ranking import spread, top_per_group
from talkshelf.streaming.likes import _sink_exists, _start, _write_batch, read_latest, read_toggle_stream, run_to_end

TAP_SCHEMA = "event_id bigint, ts timestamp, videoId string, userId string"
DAILY_SCHEMA = "videoId string, day int, taps bigint"
_DAY = 86_400_000_000  # microseconds


def _utc_day():
    return F.floor(F.unix_micros("ts") / F.lit(_DAY)).cast("int")


def run_taps(toggles: DataFrame, checkpoint: str, sink: str) -> StreamingQuery:
    """Starts the stream that stores every tap once, whether confirmed or not."""
    taps = toggles.select("event_id", "ts", "videoId", "userId").dropDuplicates(["event_id"])
    return _start(taps, checkpoint, lambda batch, batch_id: _write_batch(batch, sink, batch_id), "taps")


def taps(spark: SparkSession, sink: str) -> DataFrame:
    """All taps written by :func:`run_taps`."""
    if not _sink_exists(spark, sink):
        return spark.createDataFrame([], TAP_SCHEMA)
    return spark.read.schema(TAP_SCHEMA).parquet(sink)


def sessions(taps: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each user's taps in sessions: ``first_tap``, ``last_tap``, ``taps`` and distinct ``talks``.

    Neighbouring taps less than ``pause_minutes`` apart are in one session.
    Taps are first joined within a user's day, then the stretches found are joined
    across days, so no task sorts all taps of a very active user.
    """
    pause = F.lit(pause_minutes * 60_000_000)
    stretch = ["userId", "day", "stretch"]
    daily = Window.partitionBy("userId", "day").orderBy("at")
    timed = taps.where("userId IS NOT NULL AND ts IS NOT NULL").select(
        "userId", "videoId", "ts", F.unix_micros("ts").alias("at"), _utc_day().alias("day"))
    # Sorting and grouping take many times the shuffled bytes, by which Spark would merge partitions.
    timed = spread(timed, "userId", "day")
    begins = (F.col("at") - F.lag("at").over(daily) >= pause).cast("int")
    timed = timed.withColumn("begins", F.coalesce(begins, F.lit(0))).withColumn("stretch", F.sum("begins").over(daily))
    by_talk = timed.groupBy(*stretch, "videoId").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("taps"))

    whole = Window.partitionBy("userId").orderBy("day", "stretch")
    spans = by_talk.groupBy(*stretch).agg(F.min("first").alias("from"), F.max("last").alias("to"))
    begins = (F.unix_micros("from") - F.unix_micros(F.lag("to").over(whole)) >= pause).cast("int")
    spans = spans.withColumn("begins", F.coalesce(begins, F.lit(0))).withColumn("session", F.sum("begins").over(whole))
    return by_talk.join(spans.select(*stretch, "session"), stretch).groupBy("userId", "session").agg(
        F.min("first").alias("first_tap"), F.max("last").alias("last_tap"), F.sum("taps").alias("taps"),
        F.count_distinct("videoId").alias("talks")).drop("session")


def run_daily_taps(toggles: DataFrame, checkpoint: str, sink: str) -> StreamingQuery:
    """Starts the stream that counts confirmed taps per talk and UTC date."""
    once = toggles.where("ok").select("event_id", "videoId", _utc_day().alias("day")).dropDuplicates(["event_id"])
    counts = once.groupBy("videoId", "day").agg(F.count(F.lit(1)).alias("taps"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, sink, batch_id, ["videoId", "day"], DAILY_SCHEMA)

    return _start(counts, checkpoint, handle, "daily_taps")


def daily_taps(spark: SparkSession, sink: str) -> DataFrame:
    """Current ``(videoId, day, taps)`` written by :func:`run_daily_taps`; days since 1970."""
    return read_latest(spark, sink, ["videoId", "day"], DAILY_SCHEMA)


def rising_talks(daily: DataFrame, talks: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` known talks whose taps rose most above their mean of the seven days before.

    Rises are compared in sevenths, as whole numbers, so equal ones tie exactly; ties go by id.
    """
    keys = talk_keys(talks)
    week = Window.partitionBy("videoId").orderBy("day").rangeBetween(-7, -1)
    sevenths = 7 * F.col("taps") - F.coalesce(F.sum("taps").over(week), F.lit(0))
    known = daily.join(keys, daily["videoId"] == keys["_key"], "left_semi").withColumn("sevenths", sevenths)
    ranked = top_per_group(known.where("sevenths > 0"), ["day"], [F.col("sevenths").desc(), F.col("videoId").asc()], k)
    return ranked.select(F.date_from_unix_date("day").alias("day"), "rank", F.col("videoId").alias("_id"), "taps",
                         (F.col("sevenths") / 7).alias("rise"))


def stream_sessions(spark: SparkSession, toggle_path: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the tap stream over ``toggle_path`` to its end; returns the sessions."""
    stream = read_toggle_stream(spark, toggle_path, max_files_per_trigger)
    run_to_end(run_taps(stream, f"{work}/checkpoint", f"{work}/sink"))
    return sessions(taps(spark, f"{work}/sink"))


def stream_rising_talks(spark: SparkSession, toggle_path: str, talks: DataFrame, work: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the daily counts over ``toggle_path`` to their end; returns the rising talks of every day."""
    stream = read_toggle_stream(spark, toggle_path, max_files_per_trigger)
    run_to_end(run_daily_taps(stream, f"{work}/checkpoint", f"{work}/sink"))
    return rising_talks(daily_taps(spark, f"{work}/sink"), talks)


SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT event_id, ts, videoId, userId FROM like_toggles),
b AS (SELECT *, coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY userId ORDER BY ts) >= 1800000000, false) AS begins FROM e),
s AS (SELECT *, sum(begins::INT) OVER (PARTITION BY userId ORDER BY ts) AS session FROM b)
SELECT userId, min(ts) AS first_tap, max(ts) AS last_tap, count(*) AS taps, count(DISTINCT videoId) AS talks
FROM s GROUP BY userId, session
"""

RISING_TALKS_SQL = """
WITH e AS (SELECT DISTINCT event_id, videoId, CAST(ts AS DATE) AS day FROM like_toggles
           WHERE ok AND videoId IN (SELECT id FROM talks WHERE id IS NOT NULL)),
c AS (SELECT videoId, day, count(*) AS taps FROM e GROUP BY ALL),
r AS (SELECT *, 7 * taps - coalesce((SELECT sum(p.taps) FROM c p WHERE p.videoId = c.videoId
                                     AND p.day BETWEEN c.day - 7 AND c.day - 1), 0) AS sevenths FROM c),
k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY sevenths DESC, videoId) AS rank FROM r WHERE sevenths > 0)
SELECT day, rank::INTEGER AS rank, videoId AS _id, taps, sevenths / 7 AS rise FROM k WHERE rank <= 10
"""
