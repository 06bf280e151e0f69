"""Jobs over the raw answers of the watch-next service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.functions.responses import decode_cards, decode_responses, response_outcome
from talkshelf.plans.lookups import WATCH_NEXT_SQL, next_pages
from talkshelf.sources.tables import read_extracts, read_table


def decode_api_responses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per returned talk, with the response's outcome label."""
    return decode_responses(read_table(spark, source_dir, "api_responses"))


def decode_tag_search_responses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored answers read as answers of the tag search, one row per talk card."""
    return decode_cards(read_table(spark, source_dir, "api_responses"))


def outcome_summary(responses: DataFrame) -> DataFrame:
    """Per outcome: responses, returned talks with an id, distinct requests."""
    labelled = responses.select("request_id", response_outcome("status", "body").alias("outcome"))
    per_outcome = labelled.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct("request_id").alias("requests")
    )
    talks = decode_responses(responses).groupBy("outcome").agg(F.count("_id").alias("talks"))
    return per_outcome.join(talks, "outcome", "left").select(
        "outcome", "responses", F.coalesce("talks", F.lit(0).cast("long")).alias("talks"), "requests"
    )


def response_outcome_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the service answered: responses, talks and requests per outcome."""
    return outcome_summary(read_table(spark, source_dir, "api_responses"))


def reconcile(decoded: DataFrame, requests: DataFrame, expected: DataFrame) -> DataFrame:
    """Per request with an ok or empty answer: expected vs returned talk ids."""
    answered = (
        decoded.where(F.col("outcome").isin("ok", "empty")).select("request_id").distinct()
        .join(requests.select("request_id"), "request_id", "left_semi")
    )
    returned = decoded.where((F.col("outcome") == "ok") & F.col("_id").isNotNull()).select(
        "request_id", "_id", F.lit(True).alias("_ret")
    ).distinct()
    wanted = expected.select("request_id", "_id", F.lit(True).alias("_exp")).distinct()
    both = returned.join(wanted, ["request_id", "_id"], "full_outer").join(answered, "request_id", "left_semi")
    counts = both.groupBy("request_id").agg(
        F.count_if(F.col("_exp")).alias("expected_count"),
        F.count_if(F.col("_ret")).alias("returned_count"),
        F.count_if(F.col("_exp") & F.col("_ret").isNull()).alias("missing_count"),
        F.count_if(F.col("_ret") & F.col("_exp").isNull()).alias("extra_count"),
    )
    zero = F.lit(0).cast("long")
    out = answered.join(counts, "request_id", "left").select(
        "request_id",
        *[F.coalesce(c, zero).alias(c) for c in ("expected_count", "returned_count", "missing_count", "extra_count")],
    )
    return out.withColumn(
        "verdict",
        F.when((F.col("missing_count") == 0) & (F.col("extra_count") == 0), F.lit("match")).otherwise(F.lit("mismatch")),
    )


def reconcile_watch_next_responses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service answers compared with the catalog's own watch-next pages."""
    requests = read_table(spark, source_dir, "next_requests").select("request_id", "idx", "page", "doc_per_page")
    expected = next_pages(read_extracts(spark, source_dir), requests)
    decoded = decode_responses(read_table(spark, source_dir, "api_responses"))
    return reconcile(decoded, requests, expected)


RESPONSE_OUTCOME_SUMMARY_SQL = """
WITH r AS (
  SELECT request_id, body, status,
         CASE WHEN status <> 200 THEN 'http_error'
              WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                THEN CASE WHEN json_array_length(body) > 0 THEN 'ok' ELSE 'empty' END
              WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_exists(body, '$.suggestions')
                THEN CASE WHEN json_type(body, '$.suggestions') = 'ARRAY' AND json_array_length(body, '$.suggestions') > 0
                          THEN 'ok' ELSE 'empty' END
              ELSE 'bad_format' END AS outcome
  FROM api_responses),
t AS (
  SELECT r.outcome, r.request_id,
         CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE json_array_length(body, '$.suggestions') END AS n,
         CASE WHEN json_type(body) = 'ARRAY' THEN body ELSE json_extract(body, '$.suggestions') END AS lst
  FROM r WHERE outcome = 'ok'),
ids AS (
  SELECT count(*) AS talks FROM t, range(CAST(n AS BIGINT)) g(i)
  WHERE json_extract_string(lst, '$[' || i || ']._id') IS NOT NULL)
SELECT outcome, count(*) AS responses,
       CASE WHEN outcome = 'ok' THEN (SELECT talks FROM ids) ELSE 0 END AS talks,
       count(DISTINCT request_id) AS requests
FROM r GROUP BY outcome
"""

DECODE_API_RESPONSES_SQL = """
WITH r AS (
  SELECT request_id, status, body,
         CASE WHEN status <> 200 THEN 'http_error'
              WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                THEN CASE WHEN json_array_length(body) > 0 THEN 'ok' ELSE 'empty' END
              WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_exists(body, '$.suggestions')
                THEN CASE WHEN json_type(body, '$.suggestions') = 'ARRAY' AND json_array_length(body, '$.suggestions') > 0
                          THEN 'ok' ELSE 'empty' END
              ELSE 'bad_format' END AS outcome
  FROM api_responses),
ok AS (
  SELECT request_id, status, outcome,
         CASE WHEN json_type(body) = 'ARRAY' THEN body ELSE json_extract(body, '$.suggestions') END AS lst
  FROM r WHERE outcome = 'ok'),
el AS (
  SELECT request_id, status, outcome, CAST(i AS INTEGER) AS pos, json_extract(lst, '$[' || i || ']') AS e
  FROM ok, range(CAST(json_array_length(lst) AS BIGINT)) g(i))
SELECT request_id, status, outcome, pos,
       CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$._id') END AS _id,
       CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.title') END AS title,
       CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.description') END AS description,
       CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.speakers') END AS speakers,
       CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.url') END AS url,
       CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.likes') = 'ARRAY'
            THEN json_transform(json_extract(e, '$.likes'), '["VARCHAR"]') END AS likes
FROM el
UNION ALL
SELECT request_id, status, outcome, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM r WHERE outcome <> 'ok'
"""

RECONCILE_WATCH_NEXT_RESPONSES_SQL = f"""
WITH d AS ({DECODE_API_RESPONSES_SQL}),
expected AS (SELECT DISTINCT request_id, _id FROM ({WATCH_NEXT_SQL})),
answered AS (SELECT DISTINCT request_id FROM d WHERE outcome IN ('ok', 'empty')
             AND request_id IN (SELECT request_id FROM next_requests)),
returned AS (SELECT DISTINCT request_id, _id FROM d WHERE outcome = 'ok' AND _id IS NOT NULL),
c AS (
  SELECT a.request_id,
    (SELECT count(*) FROM expected e WHERE e.request_id = a.request_id) AS expected_count,
    (SELECT count(*) FROM returned x WHERE x.request_id = a.request_id) AS returned_count,
    (SELECT count(*) FROM expected e WHERE e.request_id = a.request_id
       AND NOT EXISTS (SELECT 1 FROM returned x WHERE x.request_id = e.request_id AND x._id = e._id)) AS missing_count,
    (SELECT count(*) FROM returned x WHERE x.request_id = a.request_id
       AND NOT EXISTS (SELECT 1 FROM expected e WHERE x.request_id = e.request_id AND x._id = e._id)) AS extra_count
  FROM answered a)
SELECT *, CASE WHEN missing_count = 0 AND extra_count = 0 THEN 'match' ELSE 'mismatch' END AS verdict FROM c
"""
