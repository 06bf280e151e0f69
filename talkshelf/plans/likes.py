"""Like-state jobs over the toggle log.

Every job starts from the same pair aggregation (see
:mod:`talkshelf.operators.likes`): confirmed toggles counted per
``(videoId, userId)``, with map-side combining, so a talk that draws a tenth of
all toggles costs one partial count per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.operators import likes as L
from talkshelf.operators.links import talk_keys
from talkshelf.operators.ranking import top_k, top_per_group
from talkshelf.sources.tables import read_table


def _toggles(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "like_toggles")


def _talks(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "talks").select("id")


def apply_like_toggles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Liked pairs after the whole log."""
    return L.apply_like_toggles(_toggles(spark, source_dir))


def like_state_deduped_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Liked pairs counting each delivered event once."""
    return L.apply_like_toggles_deduped(_toggles(spark, source_dir))


def duplicate_delivery_flips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs whose state is inverted by repeated deliveries."""
    return L.duplicate_delivery_flips(_toggles(spark, source_dir))


def like_counts_per_talk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users currently liking each talk id (known talk or not)."""
    return L.like_counts(L.apply_like_toggles(_toggles(spark, source_dir)))


def talk_like_lists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each known talk with its sorted list of liking users (``[]`` if none)."""
    keys = talk_keys(_talks(spark, source_dir)).select(F.col("_key").alias("_id"))
    liked = L.apply_like_toggles(_toggles(spark, source_dir))
    return L.attach_likes(keys, liked)


def top_liked_talks_job(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` known talks with the most likers (ties by id)."""
    counts = L.like_counts(L.apply_like_toggles(_toggles(spark, source_dir)))
    keys = talk_keys(_talks(spark, source_dir))
    known = counts.join(keys, counts["videoId"] == keys["_key"], "left_semi")
    ranked = top_k(known, [F.col("likers").desc(), F.col("videoId").asc()], k)
    return ranked.select("rank", F.col("videoId").alias("_id"), "likers")


def user_liked_talks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user, the sorted talks they like now and how many."""
    liked = L.apply_like_toggles(_toggles(spark, source_dir))
    lists = liked.groupBy("userId").agg(F.sort_array(F.collect_list("videoId")).alias("talks"))
    return lists.select("userId", "talks", F.size("talks").alias("liked_count"))


def orphan_likes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Liked pairs whose talk id is no known talk."""
    liked = L.apply_like_toggles(_toggles(spark, source_dir))
    keys = talk_keys(_talks(spark, source_dir))
    return liked.join(keys, liked["videoId"] == keys["_key"], "left_anti")


def user_activity_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: toggles, confirmed toggles, talks touched, likes now, first and last tap."""
    return L.user_activity(_toggles(spark, source_dir))


def toggle_outcomes_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day: confirmed, failed and unknown toggles with the failure rate."""
    return L.daily_outcomes(_toggles(spark, source_dir))


def late_toggle_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toggles tapped more than an hour before an earlier event's tap."""
    return L.late_events(_toggles(spark, source_dir), allowed_seconds=3600)


def approx_distinct_likers(toggles: DataFrame, log_entries: int = 12) -> DataFrame:
    """Estimated distinct users with a confirmed toggle, per talk id.

    A theta sketch per talk holds the users themselves while they are fewer
    than ``2 ** log_entries``, so such counts are exact, and a sample of that
    size beyond, which puts 5% at about three standard deviations. Sketches
    are merged map-side, so a hot talk costs one sketch per partition.
    """
    # Sketches leave out empty texts, and "" is a user id.
    sketch = F.theta_sketch_agg(F.concat(F.lit("u"), "userId"), log_entries)
    return L.confirmed(toggles).groupBy("videoId").agg(F.theta_sketch_estimate(sketch).cast("long").alias("users"))


def approx_distinct_likers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct confirming users per talk id."""
    return approx_distinct_likers(_toggles(spark, source_dir))


def top_liked_per_tag_job(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """For each tag, the ``k`` talks carrying it with the most likers."""
    tags = read_table(spark, source_dir, "talk_tags")
    pairs = tags.where(F.col("id").isNotNull() & F.col("tag").isNotNull()).select("tag", "id").distinct()
    counts = L.like_counts(L.apply_like_toggles(_toggles(spark, source_dir)))
    scored = pairs.join(counts, pairs["id"] == counts["videoId"]).select("tag", F.col("id").alias("_id"), "likers")
    ranked = top_per_group(scored, ["tag"], [F.col("likers").desc(), F.col("_id").asc()], k)
    return ranked.select("tag", "rank", "_id", "likers")


LIKED_PAIRS_SQL = """
SELECT videoId, userId FROM like_toggles WHERE ok
GROUP BY videoId, userId HAVING count(*) % 2 = 1
"""

LIKED_PAIRS_DEDUPED_SQL = """
SELECT videoId, userId FROM like_toggles WHERE ok
GROUP BY videoId, userId HAVING count(DISTINCT event_id) % 2 = 1
"""

DUPLICATE_DELIVERY_FLIPS_SQL = """
SELECT videoId, userId, count(*) % 2 = 1 AS liked_raw,
       count(DISTINCT event_id) % 2 = 1 AS liked_deduped,
       count(*) - count(DISTINCT event_id) AS extra_deliveries
FROM like_toggles WHERE ok GROUP BY videoId, userId
HAVING count(*) % 2 <> count(DISTINCT event_id) % 2
"""

LIKE_COUNTS_SQL = f"""
SELECT videoId, count(*) AS likers FROM ({LIKED_PAIRS_SQL}) GROUP BY videoId
"""

TALK_LIKE_LISTS_SQL = f"""
WITH liked AS ({LIKED_PAIRS_SQL}),
lists AS (SELECT videoId, list_sort(list(userId)) AS likes FROM liked GROUP BY videoId)
SELECT k.id AS _id, coalesce(l.likes, []::VARCHAR[]) AS likes
FROM (SELECT DISTINCT id FROM talks WHERE id IS NOT NULL) k LEFT JOIN lists l ON k.id = l.videoId
"""

TOP_LIKED_TALKS_SQL = f"""
WITH c AS ({LIKE_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY likers DESC, videoId) AS INTEGER) AS rank, videoId AS _id, likers
FROM c WHERE videoId IN (SELECT id FROM talks WHERE id IS NOT NULL)
ORDER BY likers DESC, videoId LIMIT 10
"""

USER_LIKED_TALKS_SQL = f"""
SELECT userId, list_sort(list(videoId)) AS talks, CAST(count(*) AS INTEGER) AS liked_count
FROM ({LIKED_PAIRS_SQL}) GROUP BY userId
"""

ORPHAN_LIKES_SQL = f"""
SELECT videoId, userId FROM ({LIKED_PAIRS_SQL})
WHERE videoId NOT IN (SELECT id FROM talks WHERE id IS NOT NULL)
"""

USER_ACTIVITY_SQL = """
WITH p AS (
  SELECT userId, videoId, count(*) AS n, count(*) FILTER (WHERE ok) AS c, min(ts) AS f, max(ts) AS l
  FROM like_toggles GROUP BY userId, videoId)
SELECT userId, sum(n)::BIGINT AS toggles, sum(c)::BIGINT AS confirmed, count(*) AS talks_touched,
       count(*) FILTER (WHERE c % 2 = 1) AS liked_now, min(f) AS first_ts, max(l) AS last_ts
FROM p GROUP BY userId
"""

TOGGLE_OUTCOMES_DAILY_SQL = """
SELECT CAST(ts AS DATE) AS day, count(*) AS toggles,
       count(*) FILTER (WHERE ok) AS confirmed, count(*) FILTER (WHERE NOT ok) AS failed,
       count(*) FILTER (WHERE ok IS NULL) AS unknown,
       CASE WHEN count(ok) > 0 THEN (count(*) FILTER (WHERE NOT ok)) / count(ok) END AS failure_rate
FROM like_toggles GROUP BY 1
"""

LATE_TOGGLE_EVENTS_SQL = """
WITH m AS (SELECT event_id, max(ts) AS mts FROM like_toggles GROUP BY event_id),
p AS (SELECT event_id, max(mts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM m)
SELECT t.event_id, t.ts, CAST(floor((epoch_us(p.prior_max) - epoch_us(t.ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM like_toggles t JOIN p ON t.event_id = p.event_id
WHERE epoch_us(p.prior_max) - epoch_us(t.ts) > CAST(3600000000 AS BIGINT)
"""

DISTINCT_LIKERS_SQL = """
SELECT videoId, count(DISTINCT userId) AS users FROM like_toggles WHERE ok GROUP BY videoId
"""

TOP_LIKED_PER_TAG_SQL = f"""
WITH c AS ({LIKE_COUNTS_SQL}),
t AS (SELECT DISTINCT tag, id FROM talk_tags WHERE id IS NOT NULL AND tag IS NOT NULL),
s AS (SELECT t.tag, t.id AS _id, c.likers,
             row_number() OVER (PARTITION BY t.tag ORDER BY c.likers DESC, t.id) AS rank
      FROM t JOIN c ON t.id = c.videoId)
SELECT tag, CAST(rank AS INTEGER) AS rank, _id, likers FROM s WHERE rank <= 3
"""


def like_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The periods during which each user liked each talk."""
    return L.liking_periods(_toggles(spark, source_dir))


LIKE_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT videoId, userId, ts, event_id FROM like_toggles WHERE ok),
n AS (SELECT *, row_number() OVER w AS k, lead(ts) OVER w AS liked_until FROM e
      WINDOW w AS (PARTITION BY videoId, userId ORDER BY ts, event_id))
SELECT videoId, userId, CAST((k + 1) // 2 AS INTEGER) AS period, ts AS liked_from, liked_until FROM n WHERE k % 2 = 1
"""


def likers_at_each_toggle_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every confirmed toggle with the number of users who liked the talk right after it."""
    return L.likers_at_each_toggle(_toggles(spark, source_dir)).select("event_id", "ts", "videoId", "userId", "liked", "likers")


LIKERS_AT_EACH_TOGGLE_SQL = """
WITH e AS (SELECT DISTINCT event_id, ts, videoId, userId FROM like_toggles WHERE ok),
     l AS (SELECT *, row_number() OVER (PARTITION BY videoId, userId ORDER BY ts, event_id) % 2 = 1 AS liked FROM e)
SELECT event_id, ts, videoId, userId, liked,
       sum(CASE WHEN liked THEN 1 ELSE -1 END) OVER (PARTITION BY videoId ORDER BY ts, event_id)::BIGINT AS likers FROM l
"""
