"""Reports over the extracts: tags, durations, speakers, phrases and links.

All are single aggregation plans. Distinct counts are computed by grouping on
``(group, id)`` first, so Spark combines map-side and a popular tag costs one
row per talk rather than one row per tag row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.functions.durations import duration_category, parse_seconds
from talkshelf.functions.text import normal_tag, publish_month, speaker_names
from talkshelf.operators.links import talk_keys
from talkshelf.operators.ranking import top_k
from talkshelf.sources.tables import read_table

QUANTILES = (0.25, 0.5, 0.75, 0.95, 0.99)


def _tag_pairs(tags: DataFrame) -> DataFrame:
    """Distinct ``(tag, id)`` with both non-null."""
    return tags.where(F.col("id").isNotNull() & F.col("tag").isNotNull()).select("tag", "id").distinct()


def tag_talk_counts(tags: DataFrame) -> DataFrame:
    """Per non-null tag: distinct non-null ids carrying it and its rows."""
    per_pair = tags.where(F.col("tag").isNotNull()).groupBy("tag", "id").agg(F.count(F.lit(1)).alias("_rows"))
    return per_pair.groupBy("tag").agg(
        F.count("id").alias("talks"), F.sum("_rows").cast("long").alias("tag_rows")
    )


def tag_cooccurrence(tags: DataFrame) -> DataFrame:
    """Per pair of different tags (``tag_a < tag_b``): ids whose tag set holds both.

    Each talk's pairs are generated from its own sorted tag set, so the work is
    bounded by the talks' set sizes, never by how many talks share a tag.
    """
    sets = _tag_pairs(tags).groupBy("id").agg(F.array_sort(F.collect_list("tag")).alias("_set"))
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "_set",
                    lambda a, i: F.transform(
                        F.slice("_set", i + 2, F.greatest(F.size("_set") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
                    ),
                )
            )
        ).alias("_pair")
    )
    return pairs.groupBy(F.col("_pair.tag_a").alias("tag_a"), F.col("_pair.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("talks")
    )


def duration_summary_by_tag(tags: DataFrame, details: DataFrame) -> DataFrame:
    """Per tag: talks with a readable non-negative duration, and its min, max, mean."""
    secs = parse_seconds("duration")
    pairs = (
        details.where(F.col("id").isNotNull())
        .select("id", secs.alias("seconds"))
        .where(F.col("seconds") >= 0)
        .distinct()
    )
    joined = _tag_pairs(tags).join(pairs, "id")
    return joined.groupBy("tag").agg(
        F.count_distinct("id").alias("talks"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.avg("seconds").alias("mean_seconds"),
    )


def talks_published_per_month(details: DataFrame) -> DataFrame:
    """Distinct talk ids per publication month; unreadable dates count under null."""
    per = details.where(F.col("id").isNotNull()).select(publish_month("publishedAt").alias("month"), "id").distinct()
    months = details.select(publish_month("publishedAt").alias("month")).distinct()
    counts = per.groupBy("month").agg(F.count(F.lit(1)).alias("talks"))
    return months.join(counts, months["month"].eqNullSafe(counts["month"]), "left").select(
        months["month"], F.coalesce(counts["talks"], F.lit(0)).alias("talks")
    )


def top_speakers(talks: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` speaker names on the most distinct talks (ties by name)."""
    names = (
        talks.where(F.col("id").isNotNull() & F.col("speakers").isNotNull())
        .select(F.explode(speaker_names("speakers")).alias("speaker"), "id")
        .distinct()
    )
    counts = names.groupBy("speaker").agg(F.count(F.lit(1)).alias("talks"))
    return top_k(counts, [F.col("talks").desc(), F.col("speaker").asc()], k).select(
        F.col("rank").cast("int"), "speaker", "talks"
    )


def key_phrase_frequencies(analysis: DataFrame) -> DataFrame:
    """Per phrase: analysed talks whose list holds it, and all its occurrences."""
    phrases = analysis.select("id", F.explode("comprehend_analysis.KeyPhrases").alias("phrase")).where(
        F.col("phrase").isNotNull() & (F.col("phrase") != F.lit(""))
    )
    per_talk = phrases.groupBy("phrase", "id").agg(F.count(F.lit(1)).alias("_n"))
    return per_talk.groupBy("phrase").agg(
        F.count(F.lit(1)).alias("talks"), F.sum("_n").cast("long").alias("occurrences")
    )


def valid_links(talks: DataFrame, related: DataFrame) -> DataFrame:
    """Distinct ``(id, related_id)`` links whose both ends are talk keys."""
    keys = talk_keys(talks)
    pairs = related.select("id", "related_id").distinct()
    both = pairs.join(keys, pairs["id"] == keys["_key"], "left_semi")
    return both.join(keys, both["related_id"] == keys["_key"], "left_semi")


def watch_next_degrees(talks: DataFrame, related: DataFrame) -> DataFrame:
    """Per talk: distinct valid outgoing and incoming links, and a self-link flag."""
    links = valid_links(talks, related)
    out = links.groupBy(F.col("id").alias("_id")).agg(
        F.count(F.lit(1)).alias("out_links"), F.max(F.col("id") == F.col("related_id")).alias("self_link")
    )
    inc = links.groupBy(F.col("related_id").alias("_id")).agg(F.count(F.lit(1)).alias("in_links"))
    keys = talk_keys(talks).select(F.col("_key").alias("_id"))
    return keys.join(out, "_id", "left").join(inc, "_id", "left").select(
        "_id",
        F.coalesce("out_links", F.lit(0)).alias("out_links"),
        F.coalesce("in_links", F.lit(0)).alias("in_links"),
        F.coalesce("self_link", F.lit(False)).alias("self_link"),
    )


def reciprocal_links(talks: DataFrame, related: DataFrame) -> DataFrame:
    """Pairs ``talk_a < talk_b`` with a valid link in each direction (no join)."""
    links = valid_links(talks, related).where(F.col("id") != F.col("related_id"))
    keyed = links.select(
        F.least("id", "related_id").alias("talk_a"),
        F.greatest("id", "related_id").alias("talk_b"),
        (F.col("id") < F.col("related_id")).alias("_forward"),
    )
    both = keyed.groupBy("talk_a", "talk_b").agg(F.count_distinct("_forward").alias("_dirs"))
    return both.where(F.col("_dirs") == 2).select("talk_a", "talk_b")


def dangling_links_report(talks: DataFrame, related: DataFrame) -> DataFrame:
    """Per source id: raw links, distinct links, dangling, self-links, known source."""
    keys = talk_keys(talks)
    targets = keys.select(F.col("_key").alias("_target"), F.lit(True).alias("_known_target"))
    rows = related.where(F.col("id").isNotNull())
    flagged = rows.join(targets, rows["related_id"] == targets["_target"], "left")
    per = flagged.groupBy("id").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_distinct(F.struct("related_id", "origin")).alias("distinct_links"),
        F.count_if(F.col("_known_target").isNull()).alias("dangling"),
        F.count_if(F.col("related_id") == F.col("id")).alias("self_links"),
    )
    sources = keys.select(F.col("_key").alias("_source"), F.lit(True).alias("_known"))
    return per.join(sources, per["id"] == sources["_source"], "left").select(
        "id", "links", "distinct_links", "dangling", "self_links",
        F.coalesce("_known", F.lit(False)).alias("known_source"),
    )


def duplicate_detail_ids(details: DataFrame, talks: DataFrame) -> DataFrame:
    """Detail ids with two or more rows: row count, distinct rows, known talk."""
    cols = details.columns
    per = details.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("detail_rows"),
        F.count_distinct(F.struct(*cols)).alias("distinct_rows"),
    ).where(F.col("detail_rows") >= 2)
    keys = talk_keys(talks).select(F.col("_key").alias("_source"), F.lit(True).alias("_known"))
    return per.join(keys, per["id"] == keys["_source"], "left").select(
        "id", "detail_rows", "distinct_rows", F.coalesce("_known", F.lit(False)).alias("in_talks")
    )


def tag_variant_report(tags: DataFrame) -> DataFrame:
    """Normal forms (trimmed, lower-cased) with two or more raw spellings."""
    rows = tags.where(F.col("tag").isNotNull()).select("tag", normal_tag("tag").alias("normal_tag"))
    rows = rows.where(F.col("normal_tag") != F.lit(""))
    per_spelling = rows.groupBy("normal_tag", "tag").agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_spelling.groupBy("normal_tag").agg(
        F.sort_array(F.collect_list("tag")).alias("spellings"), F.sum("_n").cast("long").alias("tag_rows")
    )
    return grouped.where(F.size("spellings") >= 2)


def duration_parse_report(details: DataFrame) -> DataFrame:
    """Detail rows per duration category (null, unparsed, negative, truncated, clean)."""
    return details.groupBy(duration_category("duration").alias("category")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def approx_duration_quantiles(details: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of readable durations (rank error about 1/accuracy)."""
    secs = details.select(parse_seconds("duration").alias("s")).where(F.col("s").isNotNull())
    qs = [float(q) for q in quantiles]
    values = secs.agg(F.percentile_approx("s", qs, accuracy).alias("_v"))
    probs = F.array(*[F.lit(q) for q in qs])
    return values.where(F.col("_v").isNotNull()).select(
        F.explode(F.arrays_zip(probs.alias("p"), F.col("_v").alias("seconds"))).alias("_q")
    ).select(F.col("_q.p").cast("double").alias("p"), F.col("_q.seconds").cast("int").alias("seconds"))


def approx_tag_talk_counts(tags: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ids per tag, one HyperLogLog++ sketch per tag."""
    return tags.where(F.col("tag").isNotNull()).groupBy("tag").agg(
        F.approx_count_distinct("id", rsd).alias("talks")
    )


# Queries over the tables of a source folder.

def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def tag_talk_counts_job(spark: SparkSession, d: str) -> DataFrame:
    return tag_talk_counts(_t(spark, d, "talk_tags"))


def tag_cooccurrence_job(spark: SparkSession, d: str) -> DataFrame:
    return tag_cooccurrence(_t(spark, d, "talk_tags"))


def duration_summary_by_tag_job(spark: SparkSession, d: str) -> DataFrame:
    return duration_summary_by_tag(_t(spark, d, "talk_tags"), _t(spark, d, "talk_details"))


def talks_published_per_month_job(spark: SparkSession, d: str) -> DataFrame:
    return talks_published_per_month(_t(spark, d, "talk_details"))


def top_speakers_job(spark: SparkSession, d: str) -> DataFrame:
    return top_speakers(_t(spark, d, "talks"))


def key_phrase_frequencies_job(spark: SparkSession, d: str) -> DataFrame:
    return key_phrase_frequencies(_t(spark, d, "talk_analysis"))


def watch_next_degrees_job(spark: SparkSession, d: str) -> DataFrame:
    return watch_next_degrees(_t(spark, d, "talks"), _t(spark, d, "related_videos"))


def reciprocal_links_job(spark: SparkSession, d: str) -> DataFrame:
    return reciprocal_links(_t(spark, d, "talks"), _t(spark, d, "related_videos"))


def dangling_links_report_job(spark: SparkSession, d: str) -> DataFrame:
    return dangling_links_report(_t(spark, d, "talks"), _t(spark, d, "related_videos"))


def duplicate_detail_ids_job(spark: SparkSession, d: str) -> DataFrame:
    return duplicate_detail_ids(_t(spark, d, "talk_details"), _t(spark, d, "talks"))


def tag_variant_report_job(spark: SparkSession, d: str) -> DataFrame:
    return tag_variant_report(_t(spark, d, "talk_tags"))


def duration_parse_report_job(spark: SparkSession, d: str) -> DataFrame:
    return duration_parse_report(_t(spark, d, "talk_details"))


def approx_duration_quantiles_job(spark: SparkSession, d: str) -> DataFrame:
    return approx_duration_quantiles(_t(spark, d, "talk_details"))


def approx_tag_talk_counts_job(spark: SparkSession, d: str) -> DataFrame:
    return approx_tag_talk_counts(_t(spark, d, "talk_tags"))


SECONDS = (
    "CASE WHEN regexp_matches(trim(duration), '^([+-]?[0-9]+)([.][0-9]+)?$') "
    "THEN TRY_CAST(regexp_extract(trim(duration), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER) END"
)

TAG_TALK_COUNTS_SQL = """
SELECT tag, count(DISTINCT id) AS talks, count(*) AS tag_rows FROM talk_tags WHERE tag IS NOT NULL GROUP BY tag
"""

TAG_COOCCURRENCE_SQL = """
WITH p AS (SELECT DISTINCT id, tag FROM talk_tags WHERE id IS NOT NULL AND tag IS NOT NULL)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS talks
FROM p a JOIN p b ON a.id = b.id AND a.tag < b.tag GROUP BY 1, 2
"""

DURATION_SUMMARY_BY_TAG_SQL = f"""
WITH s AS (SELECT DISTINCT id, {SECONDS} AS seconds FROM talk_details WHERE id IS NOT NULL),
p AS (SELECT * FROM s WHERE seconds >= 0),
t AS (SELECT DISTINCT tag, id FROM talk_tags WHERE id IS NOT NULL AND tag IS NOT NULL)
SELECT t.tag, count(DISTINCT p.id) AS talks, min(p.seconds) AS min_seconds, max(p.seconds) AS max_seconds,
       avg(p.seconds) AS mean_seconds
FROM t JOIN p ON t.id = p.id GROUP BY t.tag
"""

TALKS_PUBLISHED_PER_MONTH_SQL = """
WITH m AS (
  SELECT id, CASE WHEN regexp_matches(publishedAt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN substr(publishedAt, 1, 7)
                  WHEN regexp_matches(publishedAt, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                  THEN substr(publishedAt, 7, 4) || '-' || substr(publishedAt, 4, 2) END AS month
  FROM talk_details)
SELECT month, count(DISTINCT id) AS talks FROM m GROUP BY month
"""

TOP_SPEAKERS_SQL = """
WITH n AS (
  SELECT DISTINCT id, regexp_replace(s, '^[\\s\\p{Z}\\x{85}]+|[\\s\\p{Z}\\x{85}]+$', '', 'g') AS speaker
  FROM (SELECT id, unnest(regexp_split_to_array(speakers, ', | & ')) AS s FROM talks
        WHERE id IS NOT NULL AND speakers IS NOT NULL)),
c AS (SELECT speaker, count(*) AS talks FROM n WHERE speaker <> '' GROUP BY speaker)
SELECT CAST(row_number() OVER (ORDER BY talks DESC, speaker) AS INTEGER) AS rank, speaker, talks
FROM c ORDER BY talks DESC, speaker LIMIT 20
"""

KEY_PHRASE_FREQUENCIES_SQL = """
WITH e AS (SELECT id, unnest(comprehend_analysis.KeyPhrases) AS phrase FROM talk_analysis)
SELECT phrase, count(DISTINCT id) AS talks, count(*) AS occurrences FROM e
WHERE phrase IS NOT NULL AND phrase <> '' GROUP BY phrase
"""

VALID_LINKS_SQL = """
SELECT DISTINCT id, related_id FROM related_videos
WHERE id IN (SELECT id FROM talks WHERE id IS NOT NULL)
  AND related_id IN (SELECT id FROM talks WHERE id IS NOT NULL)
"""

WATCH_NEXT_DEGREES_SQL = f"""
WITH l AS ({VALID_LINKS_SQL}), k AS (SELECT DISTINCT id FROM talks WHERE id IS NOT NULL)
SELECT k.id AS _id,
       (SELECT count(*) FROM l WHERE l.id = k.id) AS out_links,
       (SELECT count(*) FROM l WHERE l.related_id = k.id) AS in_links,
       EXISTS (SELECT 1 FROM l WHERE l.id = k.id AND l.related_id = k.id) AS self_link
FROM k
"""

RECIPROCAL_LINKS_SQL = f"""
WITH l AS ({VALID_LINKS_SQL})
SELECT a.id AS talk_a, a.related_id AS talk_b FROM l a JOIN l b ON a.id = b.related_id AND a.related_id = b.id
WHERE a.id < a.related_id
"""

DANGLING_LINKS_REPORT_SQL = """
WITH k AS (SELECT DISTINCT id FROM talks WHERE id IS NOT NULL)
SELECT r.id, count(*) AS links,
       (SELECT count(*) FROM (SELECT DISTINCT related_id, origin FROM related_videos x WHERE x.id = r.id)) AS distinct_links,
       count(*) FILTER (WHERE r.related_id IS NULL OR r.related_id NOT IN (SELECT id FROM k)) AS dangling,
       count(*) FILTER (WHERE r.related_id = r.id) AS self_links,
       r.id IN (SELECT id FROM k) AS known_source
FROM related_videos r WHERE r.id IS NOT NULL GROUP BY r.id
"""

DUPLICATE_DETAIL_IDS_SQL = """
SELECT d.id, count(*) AS detail_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM talk_details x WHERE x.id = d.id)) AS distinct_rows,
       d.id IN (SELECT id FROM talks WHERE id IS NOT NULL) AS in_talks
FROM talk_details d WHERE d.id IS NOT NULL GROUP BY d.id HAVING count(*) >= 2
"""

DURATION_PARSE_REPORT_SQL = f"""
SELECT CASE WHEN duration IS NULL THEN 'null'
            WHEN ({SECONDS}) IS NULL THEN 'unparsed'
            WHEN ({SECONDS}) < 0 THEN 'negative'
            WHEN regexp_extract(trim(duration), '^([+-]?[0-9]+)([.][0-9]+)?$', 2) <> '' THEN 'truncated'
            ELSE 'clean' END AS category, count(*) AS rows
FROM talk_details GROUP BY 1
"""

_WS = r"[\s\p{Z}\x{85}]"

TAG_VARIANT_REPORT_SQL = rf"""
WITH n AS (SELECT tag, lower(regexp_replace(tag, '^{_WS}+|{_WS}+$', '', 'g')) AS normal_tag
           FROM talk_tags WHERE tag IS NOT NULL)
SELECT normal_tag, list_sort(list(DISTINCT tag)) AS spellings, count(*) AS tag_rows
FROM n WHERE normal_tag <> '' GROUP BY normal_tag HAVING count(DISTINCT tag) >= 2
"""
