"""The catalog jobs: nesting the extracts into documents, and topic cuts.

``build_catalog`` produces one document per talk row and detail row, with the
talk's tag list and its validated watch-next links. ``build_topic_catalog``
keeps the talks carrying every required tag, keeps only links that stay inside
that subset and shows durations as ``MM:SS``.

Plan shape. Every join and aggregation is keyed on the talk id, so Spark
hash-partitions the talks once and the tag and link aggregates arrive already
partitioned on the same key; the left joins then run without further
exchanges (or as broadcasts when AQE measures a small side). Links are
validated with a semi-join against the distinct talk keys. The topic cut reads
each extract once: one aggregation over the tag rows yields both the tag lists
and topic membership, and one aggregation over the valid links yields each
source's targets inside the topic, so no list of ids ever passes through the
driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.functions.durations import format_duration, parse_seconds
from talkshelf.operators.links import (
    attach_watch_next,
    collect_adjacency,
    talk_keys,
    valid_edges,
)
from talkshelf.operators.lookup import one_row_per_id
from talkshelf.operators.shape import (
    DETAIL_FIELDS,
    attach_details,
    attach_tags,
    audit_keys,
    collect_tags,
)
from talkshelf.sources.documents import read_documents, write_documents
from talkshelf.sources.storage import work_dir
from talkshelf.sources.tables import Extracts, read_extracts

DEFAULT_TOPIC = ("music", "performance")
DEFAULT_TOPICS = (("music", "performance"), ("science",), ("art", "design"))

CATALOG_SCHEMA = (
    "_id string, title string, speakers string, url string, event string, "
    "description string, duration string, publishedAt string, "
    "tags array<string>, Watch_next_id array<string>"
)


def _nest(talks: DataFrame, details: DataFrame, tag_rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Talks with details, tag lists and the adjacency lists of ``edges``."""
    others = [c for c in talks.columns if c != "id" and c not in DETAIL_FIELDS]
    docs = attach_tags(attach_details(talks.select("id", *others), details), collect_tags(tag_rows))
    docs = docs.select(F.col("id").alias("_id"), *others, *DETAIL_FIELDS, "tags")
    return attach_watch_next(docs, collect_adjacency(edges))


def build_catalog(talks: DataFrame, details: DataFrame, tags: DataFrame, related: DataFrame) -> DataFrame:
    """The full nested catalog, one row per talk row and matching detail row.

    Columns: ``_id``, the talk columns, ``description``, ``duration``,
    ``publishedAt``, ``tags`` (sorted, repeats kept; null without tag rows,
    ``[]`` when all are null) and ``Watch_next_id`` (sorted targets of the
    whole-row distinct links whose target is a talk; null without such links).
    Rows with a null id stay, with null tags and links.
    """
    return _nest(talks, details, tags, valid_edges(related, talks))


def build_topic_catalog(
    talks: DataFrame,
    details: DataFrame,
    tags: DataFrame,
    related: DataFrame,
    required: Iterable[str] = DEFAULT_TOPIC,
) -> DataFrame:
    """Catalog rows carrying every required tag, with links pruned to the topic.

    ``Watch_next_id`` keeps, in list order without repeats, the links whose
    target is itself in the topic; a talk with no valid links keeps a null
    list, one whose links all leave the topic gets ``[]``. ``duration`` is
    shown as ``MM:SS`` (see :func:`talkshelf.functions.format_duration`).
    """
    return _topic_cuts(talks, details, tags, related, [required]).drop("topic")


def topic_name(required: Iterable[str]) -> str:
    """A topic's label: its tags sorted by code point and joined by ``+``."""
    return "+".join(sorted(set(required)))


def topic_catalogs(
    talks: DataFrame,
    details: DataFrame,
    tags: DataFrame,
    related: DataFrame,
    topics: Sequence[Iterable[str]] = DEFAULT_TOPICS,
) -> DataFrame:
    """Several topic catalogs in one plan, with a leading ``topic`` column.

    Each topic's links are pruned to that topic's own talks, so a talk in two
    topics may carry two different lists. All topics share one pass over the
    extracts; see :func:`_topic_cuts`.
    """
    return _topic_cuts(talks, details, tags, related, topics)


def _topic_cuts(
    talks: DataFrame,
    details: DataFrame,
    tags: DataFrame,
    related: DataFrame,
    topics: Sequence[Iterable[str]],
) -> DataFrame:
    """Rows of every topic catalog, computed in one pass over the extracts.

    One aggregation over the tag rows gives each talk's tag list and, per
    topic, whether it carries all of that topic's tags. One aggregation over
    the valid links gives, per source and per topic, the targets inside the
    topic. Both are keyed on the talk id, like the joins that attach them, so
    the shuffles do not grow with the number of topics; each catalog row is
    then repeated once per topic it belongs to by a narrow explode. Topics are
    a short parameter list, so the per-topic columns are few.
    """
    cuts = [(topic_name(t), sorted(set(t))) for t in topics]
    if not cuts:
        raise ValueError("at least one topic is required")
    every = sorted({tag for _, wanted in cuts for tag in wanted})
    carries = {
        tag: F.coalesce(F.max((F.col("tag") == F.lit(tag)).cast("int")), F.lit(0)).alias(f"_has_{i}")
        for i, tag in enumerate(every)
    }
    per_talk = tags.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("_tag_key")).agg(
        F.sort_array(F.collect_list("tag")).alias("tags"), *carries.values()
    )
    flags = []
    for k, (_, wanted) in enumerate(cuts):
        cond = F.lit(True)
        for tag in wanted:
            cond = cond & (F.col(f"_has_{every.index(tag)}") == F.lit(1))
        flags.append(cond.alias(f"_in_{k}"))
    member = per_talk.select("_tag_key", "tags", *flags)
    member = member.where(_any_of([F.col(f"_in_{k}") for k in range(len(cuts))]))
    others = [c for c in talks.columns if c != "id" and c not in DETAIL_FIELDS]
    docs = talks.select("id", *others).join(member, F.col("id") == F.col("_tag_key")).drop("_tag_key")
    docs = attach_details(docs, details)
    # Per source: its valid links and, per topic, those pointing inside it.
    inside_keys = member.select(
        F.col("_tag_key").alias("_inside_key"),
        *[F.col(f"_in_{k}").alias(f"_to_{k}") for k in range(len(cuts))],
    ).join(talk_keys(talks), F.col("_inside_key") == F.col("_key"), "left_semi")
    edges = valid_edges(related, talks)
    marked = edges.join(inside_keys, edges["related_id"] == inside_keys["_inside_key"], "left")
    per_source = marked.groupBy(F.col("id").alias("_adj_key")).agg(
        *[
            F.sort_array(F.collect_set(F.when(F.col(f"_to_{k}"), F.col("related_id")))).alias(f"_inside_{k}")
            for k in range(len(cuts))
        ]
    )
    docs = docs.join(per_source, docs["id"] == per_source["_adj_key"], "left")
    cut = F.explode(
        F.filter(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("topic"),
                        F.col(f"_in_{k}").alias("member"),
                        F.col(f"_inside_{k}").alias("links"),
                    )
                    for k, (name, _) in enumerate(cuts)
                ]
            ),
            lambda c: c["member"],
        )
    ).alias("_cut")
    return docs.select("*", cut).select(
        F.col("_cut.topic").alias("topic"),
        F.col("id").alias("_id"),
        *others,
        "description",
        format_duration(parse_seconds("duration")).alias("duration"),
        "publishedAt",
        "tags",
        F.when(F.col("_adj_key").isNotNull(), F.col("_cut.links")).alias("Watch_next_id"),
    )


def _any_of(conds: Sequence[Column]) -> Column:
    """True when any of ``conds`` is true."""
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def catalog_audit(talks: DataFrame) -> dict[str, int]:
    """Counts reported before nesting: all talk rows, keyed rows, distinct keys."""
    row = audit_keys(talks).first()
    return {"total_rows": row["total_rows"], "keyed_rows": row["keyed_rows"], "distinct_keys": row["distinct_keys"]}


def run_catalog(
    extracts: Extracts,
    target: str,
    format: str = "parquet",
    mode: str = "overwrite",
    required: Iterable[str] | None = None,
    options: Mapping[str, str] | None = None,
    one_per_id: bool = False,
) -> dict[str, int]:
    """Builds the catalog (or a topic cut when ``required`` is given) and writes it.

    Returns the talk audit. The documents are written by one action. With
    ``one_per_id``, as a collection of a document database needs it, of the
    rows that share an ``_id`` one is written whole and rows without one are not.
    ``options`` are the connector's own, such as its connection settings.
    """
    audit = catalog_audit(extracts.talks)
    if required is None:
        docs = build_catalog(extracts.talks, extracts.details, extracts.tags, extracts.related)
    else:
        docs = build_topic_catalog(extracts.talks, extracts.details, extracts.tags, extracts.related, required)
    if one_per_id:
        docs = one_row_per_id(docs, [c for c in docs.columns if c != "_id"])
    write_documents(docs, target, format=format, mode=mode, options=options)
    return audit


def run_topic_catalogs(
    extracts: Extracts,
    target: str,
    topics: Sequence[Iterable[str]] = DEFAULT_TOPICS,
    format: str = "parquet",
    mode: str = "overwrite",
    options: Mapping[str, str] | None = None,
) -> None:
    """Writes several topic catalogs, each into its own ``topic=`` partition."""
    docs = topic_catalogs(extracts.talks, extracts.details, extracts.tags, extracts.related, topics)
    write_documents(docs, target, format=format, mode=mode, partition_by=["topic"], options=options)


# Queries over the source tables of a folder.

def build_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full catalog of the extracts in ``source_dir``."""
    e = read_extracts(spark, source_dir)
    return build_catalog(e.talks, e.details, e.tags, e.related)


def build_topic_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The music-and-performance topic catalog of ``source_dir``."""
    e = read_extracts(spark, source_dir)
    return build_topic_catalog(e.talks, e.details, e.tags, e.related, DEFAULT_TOPIC)


def load_topic_collection_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The topic catalog loaded as a collection, one document per ``_id``, and read back."""
    target = work_dir(spark, "collection")
    run_catalog(read_extracts(spark, source_dir), target, required=DEFAULT_TOPIC, one_per_id=True)
    return read_documents(spark, target, schema=CATALOG_SCHEMA)


def topic_catalogs_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The default topic catalogs of ``source_dir`` in one result."""
    e = read_extracts(spark, source_dir)
    return topic_catalogs(e.talks, e.details, e.tags, e.related, DEFAULT_TOPICS)


def audit_talk_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Talk rows, keyed talk rows and distinct keys, before nesting."""
    return audit_keys(read_extracts(spark, source_dir).talks)


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the catalog queries return; the tests compare the jobs with it.

CATALOG_SQL = """
WITH tag_lists AS (
  SELECT id, coalesce(list_sort(list(tag) FILTER (WHERE tag IS NOT NULL)), []::VARCHAR[]) AS tags
  FROM talk_tags WHERE id IS NOT NULL GROUP BY id),
keys AS (SELECT DISTINCT id FROM talks WHERE id IS NOT NULL),
edges AS (SELECT DISTINCT id, related_id, origin FROM related_videos),
adjacency AS (
  SELECT id, list_sort(list(related_id)) AS Watch_next_id FROM edges
  WHERE id IS NOT NULL AND related_id IN (SELECT id FROM keys) GROUP BY id)
SELECT t.id AS _id, t.title, t.speakers, t.url, t.event,
       d.description, d.duration, d.publishedAt, tl.tags, a.Watch_next_id
FROM talks t
LEFT JOIN talk_details d ON t.id = d.id
LEFT JOIN tag_lists tl ON t.id = tl.id
LEFT JOIN adjacency a ON t.id = a.id
"""

DURATION_SECONDS_SQL = (
    "CASE WHEN regexp_matches(trim({c}), '^([+-]?[0-9]+)([.][0-9]+)?$') "
    "THEN TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER) END"
)



def topic_catalog_sql(required) -> str:
    """Reference SQL of :func:`build_topic_catalog` for the given tags."""
    wanted = ", ".join("'" + t.replace("'", "''") + "'" for t in sorted(set(required)))
    return f"""
WITH catalog AS ({CATALOG_SQL}),
topic AS (SELECT * FROM catalog WHERE list_has_all(tags, [{wanted}]::VARCHAR[])),
topic_keys AS (SELECT DISTINCT _id FROM topic WHERE _id IS NOT NULL),
pruned AS (
  SELECT s._id, list_sort(list(DISTINCT s.w)) AS kept
  FROM (SELECT DISTINCT _id, unnest(Watch_next_id) AS w FROM topic) s
  JOIN topic_keys k ON s.w = k._id GROUP BY s._id),
secs AS (SELECT *, {DURATION_SECONDS_SQL.format(c='duration')} AS s FROM topic)
SELECT t._id, t.title, t.speakers, t.url, t.event, t.description,
       CASE WHEN t.s IS NOT NULL THEN printf('%02d:%02d', CAST(floor(t.s / 60) AS BIGINT), ((t.s % 60) + 60) % 60) END AS duration,
       t.publishedAt, t.tags,
       CASE WHEN t.Watch_next_id IS NOT NULL THEN coalesce(p.kept, []::VARCHAR[]) END AS Watch_next_id
FROM secs t LEFT JOIN pruned p ON t._id = p._id
"""


TOPIC_CATALOG_SQL = topic_catalog_sql(DEFAULT_TOPIC)

TOPIC_CATALOGS_BATCH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{topic_name(t)}' AS topic, * FROM ({topic_catalog_sql(t)})" for t in DEFAULT_TOPICS
)

AUDIT_TALK_KEYS_SQL = """
SELECT count(*) AS total_rows, count(id) AS keyed_rows, count(DISTINCT id) AS distinct_keys FROM talks
"""
