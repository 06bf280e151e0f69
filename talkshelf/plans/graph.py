"""Jobs over the watch-next link graph of the talks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.operators import graph as G
from talkshelf.operators.likes import apply_like_toggles, like_counts
from talkshelf.operators.shape import collect_tags, filter_all_tags
from talkshelf.plans.catalog import DEFAULT_TOPIC
from talkshelf.sources.storage import cut_lineage
from talkshelf.sources.tables import read_table


def _graph(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    talks = read_table(spark, source_dir, "talks").select("id")
    related = read_table(spark, source_dir, "related_videos").select("id", "related_id")
    return G.graph_nodes(talks), G.graph_edges(talks, related)


def watch_next_pagerank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of every talk in the link graph."""
    nodes, edges = _graph(spark, source_dir)
    return G.pagerank(nodes, edges)


def watch_next_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected clusters of talks, links taken in either direction."""
    nodes, edges = _graph(spark, source_dir)
    return G.connected_components(nodes, edges)


def watch_next_hops_job(spark: SparkSession, source_dir: str, max_hops: int = 3) -> DataFrame:
    """For each watch-next request, the talks within three hops and their distance."""
    nodes, edges = _graph(spark, source_dir)
    requests = read_table(spark, source_dir, "next_requests").select("request_id", "idx")
    valid = requests.join(nodes, requests["idx"] == nodes["node"], "left_semi")
    reach = G.reachable_within(valid.select(F.col("idx").alias("start")), edges, max_hops)
    return valid.join(reach, valid["idx"] == reach["start"]).select(
        "request_id", F.col("node").alias("_id"), F.col("hops").cast("int")
    )


def two_hop_suggestions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each talk, six talks two links away that it does not link to yet."""
    _, edges = _graph(spark, source_dir)
    return G.two_hop_suggestions(edges, k=6)


def create_playlists_job(spark: SparkSession, source_dir: str, length: int = 6) -> DataFrame:
    """For each talk, what plays when the viewer starts there and goes on to the best-liked linked talk."""
    nodes, edges = _graph(spark, source_dir)
    return G.playlists(nodes, edges, like_counts(apply_like_toggles(read_table(spark, source_dir, "like_toggles"))), length)


def complete_topic_links_job(spark: SparkSession, source_dir: str, required: Iterable[str] = DEFAULT_TOPIC,
                             page_size: int = 6) -> DataFrame:
    """For each talk of a topic, a full page of talks of the topic that its links lead to."""
    nodes, edges = _graph(spark, source_dir)
    tags = collect_tags(read_table(spark, source_dir, "talk_tags"))
    topic = filter_all_tags(tags, required).join(nodes, F.col("id") == F.col("node"), "left_semi").select(F.col("id").alias("node"))
    found = G.complete_links(cut_lineage(topic), cut_lineage(edges), page_size)
    return found.select(F.col("node").alias("_id"), "rank", F.col("target").alias("suggested_id"), "hops")


GRAPH_EDGES_SQL = """
SELECT DISTINCT id AS src, related_id AS dst FROM related_videos
WHERE id <> related_id AND id IN (SELECT id FROM talks WHERE id IS NOT NULL)
  AND related_id IN (SELECT id FROM talks WHERE id IS NOT NULL)
"""

WATCH_NEXT_HOPS_SQL = f"""
WITH RECURSIVE e AS ({GRAPH_EDGES_SQL}),
s AS (SELECT DISTINCT idx AS start FROM next_requests WHERE idx IN (SELECT id FROM talks WHERE id IS NOT NULL)),
walk(start, node, hops) AS (
  SELECT start, start, 0 FROM s
  UNION
  SELECT w.start, e.dst, w.hops + 1 FROM walk w JOIN e ON w.node = e.src WHERE w.hops < 3),
best AS (SELECT start, node, min(hops) AS hops FROM walk GROUP BY start, node)
SELECT r.request_id, b.node AS _id, CAST(b.hops AS INTEGER) AS hops
FROM next_requests r JOIN best b ON r.idx = b.start WHERE b.node <> b.start
"""

TWO_HOP_SUGGESTIONS_SQL = f"""
WITH e AS ({GRAPH_EDGES_SQL}),
p AS (SELECT a.src AS a, b.dst AS c, count(*) AS paths FROM e a JOIN e b ON a.dst = b.src
      WHERE a.src <> b.dst AND NOT EXISTS (SELECT 1 FROM e d WHERE d.src = a.src AND d.dst = b.dst)
      GROUP BY 1, 2),
r AS (SELECT a, c, paths, row_number() OVER (PARTITION BY a ORDER BY paths DESC, c) AS rank FROM p)
SELECT a AS _id, CAST(rank AS INTEGER) AS rank, c AS suggested_id, paths FROM r WHERE rank <= 6
"""

PLAYLISTS_SQL = f"""
WITH RECURSIVE e AS ({GRAPH_EDGES_SQL}),
p AS (SELECT videoId FROM like_toggles WHERE ok GROUP BY videoId, userId HAVING count(*) % 2 = 1),
l AS (SELECT videoId, count(*) AS likers FROM p GROUP BY videoId),
r AS (SELECT src, dst, row_number() OVER (PARTITION BY src ORDER BY coalesce(likers, 0) DESC, dst) AS place
      FROM e LEFT JOIN l ON dst = videoId),
walk(played, last) AS (
  SELECT DISTINCT [id], id FROM talks WHERE id IS NOT NULL
  UNION ALL
  SELECT list_append(played, following), following FROM (
    SELECT played, arg_min(dst, place) AS following FROM walk JOIN r ON last = src
    WHERE NOT list_contains(played, dst) AND len(played) < 6 GROUP BY played))
SELECT played[1] AS start_id, len(played)::INTEGER AS position, last AS _id FROM walk
"""
