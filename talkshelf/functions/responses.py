"""Decoding raw answers of the watch-next service.

A successful answer is a JSON list of talk objects, or an object whose
``suggestions`` key holds that list. Anything else is labelled instead of
failing the job, so one malformed body never stops a run. Types are those of the
parsed value, never guessed from its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Outcome labels, in the order a response is checked.
OUTCOMES = ("http_error", "bad_format", "empty", "ok")

# Fields a returned talk object may carry.
TALK_FIELDS = ("_id", "title", "description", "speakers", "url")
# Their names on the client's cards.
CARD_FIELDS = ("id", "title", "details", "mainSpeaker", "url")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parsed(body: Column) -> Column:
    """The body as a variant, or null unless all of it is one JSON value.

    Parsing stops after the first value, so the body is put into a list before
    a mark that only a whole value leaves in its place. Of repeated member
    names the last one counts, which Spark has as a setting of the session.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(body).cast("string")
    both = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), mark, F.lit("]")))
    return F.when(F.try_variant_get(both, "$[1]", "string") == mark, F.try_variant_get(both, "$[0]", "variant"))


def talk_list(body: Column | str, list_only: bool = False) -> Column:
    """The returned talk elements as variants, or null when the body has no such list.

    A list body is its own list; unless ``list_only``, an object with the key
    ``suggestions`` gives that value's elements, none if it is not a list.
    """
    value = _parsed(_col(body))
    listed = F.try_variant_get(value, "$", "array<variant>")
    if list_only:
        return listed
    keys = F.map_keys(F.try_variant_get(value, "$", "map<string,variant>"))
    suggested = F.coalesce(F.try_variant_get(value, "$.suggestions", "array<variant>"), F.array().cast("array<variant>"))
    return F.coalesce(listed, F.when(F.array_contains(keys, "suggestions"), suggested))


def response_outcome(status: Column | str, body: Column | str, list_only: bool = False) -> Column:
    """``http_error``, ``bad_format``, ``empty`` or ``ok`` for one response."""
    return _outcome(_col(status), talk_list(body, list_only))


def _outcome(status: Column, listed: Column) -> Column:
    return (F.when(status != F.lit(200), F.lit("http_error")).when(listed.isNull(), F.lit("bad_format"))
            .when(F.size(listed) > 0, F.lit("ok")).otherwise(F.lit("empty")))


def _elements(responses: DataFrame, status: str, body: str, list_only: bool) -> DataFrame:
    """Every input column but the body, then ``outcome``, ``pos`` and ``_element``."""
    keep = [c for c in responses.columns if c != body]
    listed = responses.select(*keep, talk_list(body, list_only).alias("_listed"))
    labelled = listed.withColumn("outcome", _outcome(F.col(status), F.col("_listed")))
    return labelled.select(*keep, "outcome", F.posexplode_outer(F.when(F.col("outcome") == "ok", F.col("_listed"))).alias("pos", "_element"))


def _field(name: str, kind: str = "string") -> Column:
    return F.try_variant_get("_element", f"$.{name}", kind)


def decode_responses(responses: DataFrame, status: str = "status", body: str = "body", list_only: bool = False) -> DataFrame:
    """One row per returned talk, labelled with the response's outcome.

    Output columns: every input column except the body, then ``outcome``,
    ``pos`` (0-based position in the list), ``_id``, ``title``,
    ``description``, ``speakers``, ``url`` (text, null when absent or when the
    element is not an object) and ``likes`` (a string list, null when absent).
    Responses other than ``ok`` give one row with null position and fields.
    ``list_only`` refuses lists inside a ``suggestions`` object.
    """
    keep = [c for c in responses.columns if c != body]
    return _elements(responses, status, body, list_only).select(
        *keep, "outcome", "pos", *[_field(name).alias(name) for name in TALK_FIELDS], _field("likes", "array<string>").alias("likes"))


def decode_cards(responses: DataFrame, status: str = "status", body: str = "body") -> DataFrame:
    """Answers of the tag search, which may only be lists, as the client's talk cards.

    As :func:`decode_responses`, with the card's field names and with an empty
    text or list for whatever a returned talk lacks.
    """
    keep = [c for c in responses.columns if c != body]
    cards = _elements(responses, status, body, True)
    returned = F.col("pos").isNotNull()
    texts = [F.when(returned, F.coalesce(_field(name), F.lit(""))).alias(card) for name, card in zip(TALK_FIELDS, CARD_FIELDS)]
    none = F.array().cast("array<string>")
    phrases = F.transform(_field("comprehend_analysis.KeyPhrases", "array<string>"), lambda p: F.coalesce(p, F.lit("null")))
    return cards.select(*keep, "outcome", "pos", *texts,
                        F.when(returned, F.coalesce(_field("likes", "array<string>"), none)).alias("likes"),
                        F.when(returned, F.coalesce(phrases, none)).alias("keyPhrases"))
