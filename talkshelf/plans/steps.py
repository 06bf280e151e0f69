"""Each catalog-building step run on its own over the source tables.

The catalog jobs chain these steps in one plan; running a step alone shows
its intermediate result (for checks, or to load it elsewhere). Every function
reads the tables of ``source_dir`` and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.functions.durations import format_duration, parse_seconds
from talkshelf.operators.links import (
    attach_watch_next,
    collect_adjacency,
    dedupe_edges,
    drop_dangling_edges,
    prune_references,
    talk_keys,
)
from talkshelf.operators.shape import (
    DETAIL_FIELDS,
    attach_details,
    attach_tags,
    collect_tags,
    filter_all_tags,
    filter_non_null_key,
    project_columns,
    promote_key,
)
from talkshelf.plans.catalog import CATALOG_SQL, DEFAULT_TOPIC, build_catalog
from talkshelf.sources.tables import read_extracts


def project_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The detail fields the catalog keeps, renamed to their catalog names."""
    details = read_extracts(spark, source_dir).details
    return project_columns(details, {"id": "id", **{f: f for f in DETAIL_FIELDS}})


def promote_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Talk rows with the key renamed to ``_id`` and first."""
    return promote_key(read_extracts(spark, source_dir).talks)


def filter_non_null_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Talk rows that have a key."""
    return filter_non_null_key(read_extracts(spark, source_dir).talks)


def attach_details_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Talk rows with their detail fields (one row per matching detail row)."""
    e = read_extracts(spark, source_dir)
    return attach_details(e.talks, e.details)


def collect_tags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One sorted tag list per talk id."""
    return collect_tags(read_extracts(spark, source_dir).tags)


def attach_tags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Talk rows with their tag lists."""
    e = read_extracts(spark, source_dir)
    return attach_tags(e.talks, collect_tags(e.tags))


def dedupe_edges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link rows with whole-row repeats removed."""
    return dedupe_edges(read_extracts(spark, source_dir).related)


def drop_dangling_edges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct link rows whose target is a talk."""
    e = read_extracts(spark, source_dir)
    return drop_dangling_edges(dedupe_edges(e.related), talk_keys(e.talks))


def collect_adjacency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One sorted list of valid targets per source id."""
    e = read_extracts(spark, source_dir)
    adjacency = collect_adjacency(drop_dangling_edges(dedupe_edges(e.related), talk_keys(e.talks)))
    return adjacency.withColumnRenamed("_adj_key", "id")


def attach_watch_next_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Talk ids with their valid watch-next lists (null without links)."""
    e = read_extracts(spark, source_dir)
    adjacency = collect_adjacency(drop_dangling_edges(dedupe_edges(e.related), talk_keys(e.talks)))
    return attach_watch_next(e.talks.select(F.col("id").alias("_id")), adjacency)


def filter_all_tags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows carrying both music and performance, links not yet pruned."""
    e = read_extracts(spark, source_dir)
    return filter_all_tags(build_catalog(e.talks, e.details, e.tags, e.related), DEFAULT_TOPIC)


def prune_references_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The music-and-performance rows with links pruned to their own ids."""
    return prune_references(filter_all_tags_job(spark, source_dir))


def duration_readings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every detail row's raw duration, its seconds and its ``MM:SS`` form."""
    details = read_extracts(spark, source_dir).details
    seconds = parse_seconds("duration")
    return details.select("id", "duration", seconds.alias("seconds"), format_duration(seconds).alias("formatted"))


# Reference SQL (DuckDB dialect) for the steps.

PROJECT_COLUMNS_SQL = "SELECT id, description, duration, publishedAt FROM talk_details"

PROMOTE_KEY_SQL = "SELECT id AS _id, title, speakers, url, event FROM talks"

FILTER_NON_NULL_KEY_SQL = "SELECT * FROM talks WHERE id IS NOT NULL"

ATTACH_DETAILS_SQL = """
SELECT t.*, d.description, d.duration, d.publishedAt FROM talks t LEFT JOIN talk_details d ON t.id = d.id
"""

COLLECT_TAGS_SQL = """
SELECT id, coalesce(list_sort(list(tag) FILTER (WHERE tag IS NOT NULL)), []::VARCHAR[]) AS tags
FROM talk_tags WHERE id IS NOT NULL GROUP BY id
"""

ATTACH_TAGS_SQL = f"SELECT t.*, c.tags FROM talks t LEFT JOIN ({COLLECT_TAGS_SQL}) c ON t.id = c.id"

DEDUPE_EDGES_SQL = "SELECT DISTINCT id, related_id, origin FROM related_videos"

DROP_DANGLING_EDGES_SQL = f"""
SELECT * FROM ({DEDUPE_EDGES_SQL}) WHERE related_id IN (SELECT id FROM talks WHERE id IS NOT NULL)
"""

COLLECT_ADJACENCY_SQL = f"""
SELECT id, list_sort(list(related_id)) AS Watch_next_id FROM ({DROP_DANGLING_EDGES_SQL}) WHERE id IS NOT NULL GROUP BY id
"""

ATTACH_WATCH_NEXT_SQL = f"""
SELECT t.id AS _id, a.Watch_next_id FROM talks t LEFT JOIN ({COLLECT_ADJACENCY_SQL}) a ON t.id = a.id
"""

FILTER_ALL_TAGS_SQL = f"SELECT * FROM ({CATALOG_SQL}) WHERE list_has_all(tags, ['music', 'performance'])"

PRUNE_REFERENCES_SQL = f"""
WITH topic AS ({FILTER_ALL_TAGS_SQL}),
k AS (SELECT DISTINCT _id FROM topic WHERE _id IS NOT NULL),
p AS (SELECT s._id, list_sort(list(DISTINCT s.w)) AS kept
      FROM (SELECT DISTINCT _id, unnest(Watch_next_id) AS w FROM topic) s JOIN k ON s.w = k._id GROUP BY s._id)
SELECT t._id, t.title, t.speakers, t.url, t.event, t.description, t.duration, t.publishedAt, t.tags,
       CASE WHEN t.Watch_next_id IS NOT NULL THEN coalesce(p.kept, []::VARCHAR[]) END AS Watch_next_id
FROM topic t LEFT JOIN p ON t._id = p._id
"""

DURATION_READINGS_SQL = """
WITH s AS (
  SELECT id, duration,
         CASE WHEN regexp_matches(trim(duration), '^([+-]?[0-9]+)([.][0-9]+)?$')
              THEN TRY_CAST(regexp_extract(trim(duration), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER) END AS seconds
  FROM talk_details)
SELECT id, duration, seconds,
       CASE WHEN seconds IS NOT NULL THEN printf('%02d:%02d', CAST(floor(seconds / 60) AS BIGINT), ((seconds % 60) + 60) % 60) END AS formatted
FROM s
"""
