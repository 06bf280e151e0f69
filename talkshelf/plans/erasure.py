"""Deleting what the stored tables hold about users who asked to be forgotten."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.sources.tables import read_table, table_path

#: The column that names the user, for each table that has one.
USER_COLUMNS = {"like_toggles": "userId", "archive_likes": "userId", "tag_requests": "user_id", "next_requests": "user_id"}


def without_named(responses: DataFrame, users: DataFrame) -> DataFrame:
    """Responses whose body holds none of the ``user_id`` in double quotes; the body need not be valid JSON.

    Texts between two quotes are matched by a join with the ids, so the work does not
    grow with users times bodies. An id that holds a quote itself meets the
    text before it, and the whole id is then looked for in the body.
    """
    pieces = F.split("body", '"')
    quoted = F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 2, F.lit(0)))
    digest = F.sha2("body", 256)
    found = responses.where("body IS NOT NULL").select(digest.alias("_digest"), F.explode(F.array_distinct(quoted)).alias("_piece"))
    ids = users.select(F.col("user_id").alias("_user"), F.split("user_id", '"')[0].alias("_piece"))
    named = found.join(ids, "_piece").select("_digest", "_user").distinct()
    holds = F.contains(responses["body"], F.concat(F.lit('"'), named["_user"], F.lit('"')))
    return responses.join(named, (F.sha2(responses["body"], 256) == named["_digest"]) & holds, "left_anti")


def erase_users(tables: dict[str, DataFrame], users: DataFrame) -> dict[str, DataFrame]:
    """The rows of each table that stay when all about ``users`` (column ``user_id``) is deleted.

    Besides the rows of :data:`USER_COLUMNS`, ``api_responses`` loses the answers to
    deleted requests and those that name such a user. Nulls and ``""`` are nobody and never erased.
    """
    users = users.where("user_id <> ''").select("user_id").distinct()
    kept = {name: tables[name].join(users, tables[name][column] == users["user_id"], "left_anti")
            for name, column in USER_COLUMNS.items()}
    asked = tables["next_requests"].join(users, "user_id", "left_semi").select("request_id").distinct()
    answers = tables["api_responses"]
    answers = answers.join(asked, "request_id", "left_anti").select(*answers.columns)
    return kept | {"api_responses": without_named(answers, users)}


def erase_users_from(spark: SparkSession, source_dir: str, users: DataFrame, target: str) -> DataFrame:
    """Writes what stays of the five tables to the new folder ``target``; returns ``kept`` and ``deleted`` rows per table.

    The source stays as it is, so a failed run loses nothing; a table that exists in ``target`` is not overwritten.
    """
    tables = {name: read_table(spark, source_dir, name) for name in [*USER_COLUMNS, "api_responses"]}
    counts = []
    for name, rows in erase_users(tables, users).items():
        rows.write.parquet(table_path(target, name))
        before = tables[name].agg(F.count(F.lit(1)).alias("before"), F.lit(0).cast("long").alias("kept"))
        after = read_table(spark, target, name).agg(F.lit(0).cast("long").alias("before"), F.count(F.lit(1)).alias("kept"))
        counts.append(before.unionByName(after).select(F.lit(name).alias("table_name"), "before", "kept"))
    total = reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(F.sum("before").alias("before"), F.sum("kept").alias("kept"))
    return total.select("table_name", "kept", (F.col("before") - F.col("kept")).alias("deleted"))
