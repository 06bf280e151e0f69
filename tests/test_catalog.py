"""Catalog and topic catalog on small hand-built extracts."""

from __future__ import annotations

from pyspark.sql import functions as F

from talkshelf.operators.links import prune_references
from talkshelf.plans.catalog import build_catalog, build_topic_catalog, topic_catalogs

TALKS = [(i,) for i in ["1", "2", "3", "4", "5", "6", "7", "8", None]]
DETAILS = [("1", "754"), ("2", "6000"), ("3", "59"), ("4", "n/a"), ("6", "12.7"), ("99", "1")]
TAGS = [
    ("1", "music"), ("1", "performance"), ("1", "art"),
    ("2", "music"), ("2", "performance"), ("2", "music"),
    ("3", "music"), ("3", "music"),
    ("4", "music"), ("4", "performance"),
    ("5", "performance"), ("5", "music"),
    ("7", "Music"), ("7", "performance"),
    ("8", None),
]
RELATED = [
    ("1", "2", "a"), ("1", "2", "a"), ("1", "2", "b"), ("1", "3", "a"), ("1", "99", "a"),
    ("2", "3", "a"), ("3", "1", "a"), ("4", "99", "a"), ("5", "5", "a"), ("98", "1", "a"),
]


def frames(spark, details=DETAILS):
    talks = spark.createDataFrame(TALKS, "id string").select(
        "id", F.lit("t").alias("title"), F.lit("s").alias("speakers"), F.lit("u").alias("url"), F.lit("e").alias("event")
    )
    det = spark.createDataFrame(details, "id string, duration string").select(
        "id", F.lit("d").alias("description"), "duration", F.lit("p").alias("publishedAt"), F.lit("en").alias("lang")
    )
    tags = spark.createDataFrame(TAGS, "id string, tag string")
    related = spark.createDataFrame(RELATED, "id string, related_id string, origin string")
    return talks, det, tags, related


def rows(df):
    return sorted(
        [(r["_id"], r["duration"], r["tags"], r["Watch_next_id"]) for r in df.collect()],
        key=lambda r: (r[0] is None, r[0] or "", r[1] or ""),
    )


def test_catalog_golden(spark):
    got = rows(build_catalog(*frames(spark)))
    assert got == [
        ("1", "754", ["art", "music", "performance"], ["2", "2", "3"]),
        ("2", "6000", ["music", "music", "performance"], ["3"]),
        ("3", "59", ["music", "music"], ["1"]),
        ("4", "n/a", ["music", "performance"], None),
        ("5", None, ["music", "performance"], ["5"]),
        ("6", "12.7", None, None),
        ("7", None, ["Music", "performance"], None),
        ("8", None, [], None),
        (None, None, None, None),
    ]


def test_catalog_keeps_columns_in_order(spark):
    cols = build_catalog(*frames(spark)).columns
    assert cols == ["_id", "title", "speakers", "url", "event", "description", "duration", "publishedAt", "tags", "Watch_next_id"]


def test_topic_catalog_golden(spark):
    got = rows(build_topic_catalog(*frames(spark)))
    assert got == [
        ("1", "12:34", ["art", "music", "performance"], ["2"]),
        ("2", "100:00", ["music", "music", "performance"], []),
        ("4", None, ["music", "performance"], None),
        ("5", None, ["music", "performance"], ["5"]),
    ]


def test_repeated_detail_row_repeats_talk_not_links(spark):
    talks, det, tags, related = frames(spark, DETAILS + [("3", "60")])
    cat = build_catalog(talks, det, tags, related)
    assert cat.where("_id = '3'").count() == 2
    assert cat.where("_id = '1'").first()["Watch_next_id"] == ["2", "2", "3"]


def test_every_topic_link_is_a_topic_talk(spark, small_dir):
    from talkshelf.sources.tables import read_extracts

    e = read_extracts(spark, small_dir)
    topic = build_topic_catalog(e.talks, e.details, e.tags, e.related)
    ids = {r["_id"] for r in topic.collect()}
    for r in topic.collect():
        assert set(r["Watch_next_id"] or []) <= ids


def test_prune_references_is_idempotent_and_keeps_null_apart(spark):
    docs = spark.createDataFrame(
        [("1", ["2", "3", "2", "9"]), ("2", ["1"]), ("3", None), ("4", ["9"])],
        "_id string, Watch_next_id array<string>",
    )
    once = prune_references(docs)
    twice = prune_references(once)
    got = {r["_id"]: r["Watch_next_id"] for r in once.collect()}
    assert got == {"1": ["2", "3"], "2": ["1"], "3": None, "4": []}
    assert {r["_id"]: r["Watch_next_id"] for r in twice.collect()} == got


def test_topics_prune_links_to_their_own_subset(spark):
    talks, det, tags, related = frames(spark)
    extra = spark.createDataFrame([("2", "art"), ("3", "art")], "id string, tag string")
    both = topic_catalogs(talks, det, tags.unionByName(extra), related, [("music", "performance"), ("art",)])
    got = {(r["topic"], r["_id"]): r["Watch_next_id"] for r in both.collect()}
    assert got[("music+performance", "1")] == ["2"]
    assert got[("art", "1")] == ["2", "3"]
