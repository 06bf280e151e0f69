"""Shaping flat extracts into catalog rows: projections, keys, tags, details.

All functions are DataFrame-to-DataFrame and lazy. Joins are equi-joins on the
talk key, compared as exact text; a null key matches nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DETAIL_FIELDS = ("description", "duration", "publishedAt")


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Selects the columns named in ``mapping`` and renames each to its value."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def promote_key(df: DataFrame, key: str = "id", name: str = "_id") -> DataFrame:
    """Renames the key to ``_id`` and puts it first; other columns keep their order."""
    return df.select(F.col(key).alias(name), *[F.col(c) for c in df.columns if c != key])


def filter_non_null_key(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows that have a key ('' counts as a key)."""
    return df.where(F.col(key).isNotNull())


def audit_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """One row: all rows, rows with a non-null key and distinct non-null keys.

    Counts in a single aggregation; the rows themselves are not removed.
    """
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.col(key)).alias("keyed_rows"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
    )


def has_all_tags(tags: Column | str, required: Iterable[str]) -> Column:
    """True when the tag list holds every required tag (exact text).

    A null list is never a match; with no required tags any non-null list is.
    """
    tag_col = F.col(tags) if isinstance(tags, str) else tags
    wanted = sorted(set(required))
    if not wanted:
        return tag_col.isNotNull()
    cond = tag_col.isNotNull()
    for tag in wanted:
        cond = cond & F.array_contains(tag_col, F.lit(tag))
    return F.coalesce(cond, F.lit(False))


def filter_all_tags(df: DataFrame, required: Iterable[str], tags: str = "tags") -> DataFrame:
    """Rows whose tag list carries every required tag (AND, case-sensitive)."""
    return df.where(has_all_tags(tags, required))


def attach_details(talks: DataFrame, details: DataFrame, key: str = "id") -> DataFrame:
    """Left equi-join of the detail fields; talks without details get nulls.

    Only ``description``, ``duration`` and ``publishedAt`` are taken from the
    details; a talk with several detail rows appears once per detail row.
    """
    slim = details.select(F.col(key).alias("_detail_key"), *DETAIL_FIELDS)
    return talks.join(slim, talks[key] == slim["_detail_key"], "left").drop("_detail_key")


def collect_tags(tags: DataFrame, key: str = "id", tag: str = "tag") -> DataFrame:
    """One sorted tag list per key; repeats kept, null tags skipped.

    A key whose only tag rows are null gets ``[]``. Rows with a null key are
    dropped, since a null key never joins back to a talk.
    """
    return (
        tags.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(key))
        .agg(F.sort_array(F.collect_list(tag)).alias("tags"))
    )


def attach_tags(docs: DataFrame, tag_lists: DataFrame, key: str = "id") -> DataFrame:
    """Left equi-join of the tag lists; untagged talks get a null list."""
    slim = tag_lists.select(F.col(key).alias("_tag_key"), "tags")
    return docs.join(slim, docs[key] == slim["_tag_key"], "left").drop("_tag_key")
