"""Published documents, paged lookups and the client's card views.

``publish_talk_documents`` is what the client reads: catalog rows with the
current likes and the text analysis attached. The lookup jobs answer whole
tables of paged requests: pages are made from the tag or link rows alone, and
details, likes and analysis are read only for talks on a page. The card jobs
reshape the answers to the client's fields, with its defaults for missing values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.operators import likes as L
from talkshelf.operators import lookup as Q
from talkshelf.operators.links import talk_keys, valid_edges
from talkshelf.operators.shape import attach_details, attach_tags, collect_tags
from talkshelf.plans.catalog import CATALOG_SQL, build_catalog
from talkshelf.plans.likes import LIKED_PAIRS_SQL
from talkshelf.sources.documents import write_documents
from talkshelf.sources.tables import Extracts, read_extracts, read_table

SEARCH_FIELDS = ["title", "speakers", "url", "description", "tags"]
NEXT_FIELDS = ["title", "speakers", "url", "description"]


def publish_documents(catalog: DataFrame, toggles: DataFrame, analysis: DataFrame) -> DataFrame:
    """Catalog rows with ``likes`` (sorted, ``[]`` if none) and ``comprehend_analysis``."""
    liked = L.apply_like_toggles(toggles)
    with_likes = L.attach_likes(catalog, liked)
    slim = analysis.select(F.col("id").alias("_analysis_key"), "comprehend_analysis")
    joined = with_likes.join(slim, with_likes["_id"] == slim["_analysis_key"], "left")
    return joined.drop("_analysis_key")


def _catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    e = read_extracts(spark, source_dir)
    return build_catalog(e.talks, e.details, e.tags, e.related)


def _published(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_documents(
        _catalog(spark, source_dir),
        read_table(spark, source_dir, "like_toggles"),
        read_table(spark, source_dir, "talk_analysis"),
    )


def publish_talk_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents the client reads."""
    return _published(spark, source_dir)


def publish_to(spark: SparkSession, source_dir: str, target: str, format: str = "parquet", mode: str = "overwrite",
               options: Mapping[str, str] | None = None) -> None:
    """Writes the published documents to a serving target."""
    write_documents(_published(spark, source_dir), target, format=format, mode=mode, options=options)


def _tag_pages(e: Extracts, requests: DataFrame) -> DataFrame:
    """The talks on each tag request's page."""
    keys = talk_keys(e.talks)
    pairs = e.tags.join(keys, e.tags["id"] == keys["_key"], "left_semi")
    return Q.answered_pages(requests, "tag", pairs.select(F.col("tag").alias("_group"), F.col("id").alias("_id")).distinct())


def next_pages(e: Extracts, requests: DataFrame) -> DataFrame:
    """The linked talks on each watch-next request's page."""
    edges, keys = valid_edges(e.related, e.talks), talk_keys(e.talks)
    links = edges.join(keys, edges["id"] == keys["_key"], "left_semi")
    return Q.answered_pages(requests, "idx", links.select(F.col("id").alias("_group"), F.col("related_id").alias("_id")).distinct())


def _page_documents(e: Extracts, hits: DataFrame) -> DataFrame:
    """Catalog rows, without links, of the talks on the answered pages."""
    docs = attach_details(Q.on_pages(e.talks, "id", hits), Q.on_pages(e.details, "id", hits))
    return attach_tags(docs, collect_tags(Q.on_pages(e.tags, "id", hits))).withColumnRenamed("id", "_id")


def search_by_tag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every tag request answered against the catalog, one page each."""
    requests = read_table(spark, source_dir, "tag_requests").select("request_id", "tag", "page", "doc_per_page")
    e = read_extracts(spark, source_dir)
    hits = _tag_pages(e, requests)
    found = hits.join(Q.one_row_per_id(_page_documents(e, hits), SEARCH_FIELDS), "_id")
    return found.select("request_id", "rank", "_id", *SEARCH_FIELDS)


def search_talks_by_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every tag request read as freely typed text and answered from the archive, one page each."""
    requests = read_table(spark, source_dir, "tag_requests").select("request_id", F.col("tag").alias("query"), "page", "doc_per_page")
    return Q.search_by_text(read_table(spark, source_dir, "archive_later"), requests)


def watch_next_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every watch-next request answered against the catalog, one page each."""
    requests = read_table(spark, source_dir, "next_requests").select("request_id", "idx", "page", "doc_per_page")
    e = read_extracts(spark, source_dir)
    hits = next_pages(e, requests)
    found = hits.join(Q.one_row_per_id(_page_documents(e, hits), NEXT_FIELDS), "_id")
    return found.select("request_id", "rank", "_id", *NEXT_FIELDS)


def paginate_catalog_job(spark: SparkSession, source_dir: str, page: int = 3, doc_per_page: int = 6) -> DataFrame:
    """One page of the catalog's distinct talk ids in id order."""
    ids = _catalog(spark, source_dir).where(F.col("_id").isNotNull()).select("_id").distinct()
    return Q.paginate(ids, ["_id"], page, doc_per_page).select(F.col("rank").cast("int"), "_id")


def _cards(spark: SparkSession, source_dir: str, e: Extracts, hits: DataFrame, with_phrases: bool) -> DataFrame:
    """Request hits joined to one published row per ``_id``, in card shape."""
    cols = ["title", "description", "speakers", "url", "likes"] + (["comprehend_analysis"] if with_phrases else [])
    toggles = Q.on_pages(read_table(spark, source_dir, "like_toggles"), "videoId", hits)
    analysis = Q.on_pages(read_table(spark, source_dir, "talk_analysis"), "id", hits)
    one = Q.one_row_per_id(publish_documents(_page_documents(e, hits), toggles, analysis), cols)
    rows = Q.with_documents(hits, one)
    extra = [Q.key_phrases("comprehend_analysis").alias("keyPhrases")] if with_phrases else []
    return rows.select(
        "request_id",
        "rank",
        F.col("_id").alias("id"),
        Q.text_or_empty("title").alias("title"),
        Q.text_or_empty("description").alias("details"),
        Q.text_or_empty("speakers").alias("mainSpeaker"),
        Q.text_or_empty("url").alias("url"),
        F.coalesce(F.col("likes"), Q.empty_list()).alias("likes"),
        *extra,
        Q.flag_liked("likes", "user_id").alias("isLiked"),
    )


def tag_search_cards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag requests answered as cards with key phrases and the viewer's like flag."""
    requests = read_table(spark, source_dir, "tag_requests").select("request_id", "user_id", "tag", "page", "doc_per_page")
    e = read_extracts(spark, source_dir)
    return _cards(spark, source_dir, e, _tag_pages(e, requests), with_phrases=True)


def watch_next_cards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Watch-next requests answered as cards with the viewer's like flag."""
    requests = read_table(spark, source_dir, "next_requests").select("request_id", "user_id", "idx", "page", "doc_per_page")
    e = read_extracts(spark, source_dir)
    return _cards(spark, source_dir, e, next_pages(e, requests), with_phrases=False)


def talk_cards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every published document as a card; a null id becomes ''."""
    return Q.project_cards(_published(spark, source_dir), id_default="")


def key_phrases_per_talk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each analysed talk's key phrases as a flat text list, ``[]`` when missing."""
    analysis = read_table(spark, source_dir, "talk_analysis")
    phrases = Q.key_phrases("comprehend_analysis")
    return analysis.select("id", phrases.alias("keyPhrases")).withColumn(
        "phrase_count", F.size("keyPhrases").cast("int")
    )


# Reference SQL (DuckDB dialect) for the exact lookup queries. A talk with
# several catalog rows contributes its smallest row (fields compared in order,
# nulls first), which is the row the jobs pick.


PUBLISHED_SQL = f"""
WITH catalog AS ({CATALOG_SQL}), liked AS ({LIKED_PAIRS_SQL}),
lists AS (SELECT videoId, list_sort(list(userId)) AS likes FROM liked GROUP BY videoId)
SELECT c.*, coalesce(l.likes, []::VARCHAR[]) AS likes, a.comprehend_analysis
FROM catalog c LEFT JOIN lists l ON c._id = l.videoId LEFT JOIN talk_analysis a ON c._id = a.id
"""


def _one_row_sql(source: str, fields: list[str]) -> str:
    order = ", ".join(f"{f} NULLS FIRST" for f in fields)
    cols = ", ".join(fields)
    return (
        f"SELECT _id, {cols} FROM (SELECT _id, {cols}, row_number() OVER "
        f"(PARTITION BY _id ORDER BY {order}) AS rn FROM {source} WHERE _id IS NOT NULL) WHERE rn = 1"
    )


_PAGE = "k.rank > (r.page - 1) * r.doc_per_page AND k.rank <= r.page * r.doc_per_page AND r.page >= 1 AND r.doc_per_page >= 1"

SEARCH_BY_TAG_SQL = f"""
WITH catalog AS ({CATALOG_SQL}),
pairs AS (SELECT DISTINCT _id, tag FROM (SELECT _id, unnest(tags) AS tag FROM catalog WHERE _id IS NOT NULL)),
ranked AS (SELECT tag, _id, row_number() OVER (PARTITION BY tag ORDER BY _id) AS rank FROM pairs),
one AS ({_one_row_sql('catalog', SEARCH_FIELDS)})
SELECT r.request_id, CAST(k.rank AS INTEGER) AS rank, k._id, o.title, o.speakers, o.url, o.description, o.tags
FROM tag_requests r JOIN ranked k ON r.tag = k.tag JOIN one o ON o._id = k._id
WHERE r.tag <> '' AND {_PAGE}
"""

WATCH_NEXT_SQL = f"""
WITH catalog AS ({CATALOG_SQL}),
links AS (SELECT DISTINCT src, _id FROM (SELECT _id AS src, unnest(Watch_next_id) AS _id FROM catalog WHERE _id IS NOT NULL)),
ranked AS (SELECT src, _id, row_number() OVER (PARTITION BY src ORDER BY _id) AS rank FROM links),
one AS ({_one_row_sql('catalog', NEXT_FIELDS)})
SELECT r.request_id, CAST(k.rank AS INTEGER) AS rank, k._id, o.title, o.speakers, o.url, o.description
FROM next_requests r JOIN ranked k ON r.idx = k.src JOIN one o ON o._id = k._id
WHERE r.idx <> '' AND {_PAGE}
"""

PAGINATE_CATALOG_SQL = f"""
WITH catalog AS ({CATALOG_SQL}),
r AS (SELECT CAST(row_number() OVER (ORDER BY _id) AS INTEGER) AS rank, _id
      FROM (SELECT DISTINCT _id FROM catalog WHERE _id IS NOT NULL))
SELECT rank, _id FROM r WHERE rank BETWEEN 13 AND 18
"""

_CARD_FIELDS = ["title", "description", "speakers", "url", "likes"]

TAG_SEARCH_CARDS_SQL = f"""
WITH published AS ({PUBLISHED_SQL}),
pairs AS (SELECT DISTINCT _id, tag FROM (SELECT _id, unnest(tags) AS tag FROM published WHERE _id IS NOT NULL)),
ranked AS (SELECT tag, _id, row_number() OVER (PARTITION BY tag ORDER BY _id) AS rank FROM pairs),
one AS ({_one_row_sql('published', _CARD_FIELDS + ['comprehend_analysis'])})
SELECT r.request_id, CAST(k.rank AS INTEGER) AS rank, k._id AS id, coalesce(o.title, '') AS title,
       coalesce(o.description, '') AS details, coalesce(o.speakers, '') AS mainSpeaker, coalesce(o.url, '') AS url,
       o.likes, coalesce(list_transform(o.comprehend_analysis.KeyPhrases, lambda x: coalesce(x, 'null')), []::VARCHAR[]) AS keyPhrases,
       list_contains(o.likes, r.user_id) AS isLiked
FROM tag_requests r JOIN ranked k ON r.tag = k.tag JOIN one o ON o._id = k._id
WHERE r.tag <> '' AND {_PAGE}
"""

WATCH_NEXT_CARDS_SQL = f"""
WITH published AS ({PUBLISHED_SQL}),
links AS (SELECT DISTINCT src, _id FROM (SELECT _id AS src, unnest(Watch_next_id) AS _id FROM published WHERE _id IS NOT NULL)),
ranked AS (SELECT src, _id, row_number() OVER (PARTITION BY src ORDER BY _id) AS rank FROM links),
one AS ({_one_row_sql('published', _CARD_FIELDS)})
SELECT r.request_id, CAST(k.rank AS INTEGER) AS rank, k._id AS id, coalesce(o.title, '') AS title,
       coalesce(o.description, '') AS details, coalesce(o.speakers, '') AS mainSpeaker, coalesce(o.url, '') AS url,
       o.likes, list_contains(o.likes, r.user_id) AS isLiked
FROM next_requests r JOIN ranked k ON r.idx = k.src JOIN one o ON o._id = k._id
WHERE r.idx <> '' AND {_PAGE}
"""

TALK_CARDS_SQL = f"""
SELECT coalesce(_id, '') AS id, coalesce(title, '') AS title, coalesce(description, '') AS details,
       coalesce(speakers, '') AS mainSpeaker, coalesce(url, '') AS url, coalesce(likes, []::VARCHAR[]) AS likes
FROM ({PUBLISHED_SQL})
"""

KEY_PHRASES_PER_TALK_SQL = """
SELECT id, coalesce(list_transform(comprehend_analysis.KeyPhrases, lambda x: coalesce(x, 'null')), []::VARCHAR[]) AS keyPhrases,
       CAST(len(coalesce(comprehend_analysis.KeyPhrases, []::VARCHAR[])) AS INTEGER) AS phrase_count
FROM talk_analysis
"""
