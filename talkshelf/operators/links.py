"""Watch-next links: deduplication, validation, adjacency lists and pruning.

Links are directed ``(id -> related_id)`` rows. They are validated with
semi-joins against the talk keys rather than by collecting keys to the driver,
so the plan size never depends on the number of talks and Spark may pick a
broadcast or a shuffled join from the measured size at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_edges(edges: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Removes rows equal in all columns (or in ``subset``); nulls compare equal."""
    return edges.dropDuplicates(subset) if subset else edges.distinct()


def talk_keys(talks: DataFrame, key: str = "id") -> DataFrame:
    """Distinct non-null talk keys, as a one-column frame named ``_key``."""
    return talks.where(F.col(key).isNotNull()).select(F.col(key).alias("_key")).distinct()


def drop_dangling_edges(
    edges: DataFrame, keys: DataFrame, target: str = "related_id"
) -> DataFrame:
    """Edges whose target is a known talk; a semi-join, so keys never multiply edges."""
    return edges.join(keys, edges[target] == keys["_key"], "left_semi")


def keep_sources(edges: DataFrame, keys: DataFrame, source: str = "id") -> DataFrame:
    """Edges whose source is in ``keys`` (a semi-join)."""
    return edges.join(keys, edges[source] == keys["_key"], "left_semi")


def collect_adjacency(
    edges: DataFrame, source: str = "id", target: str = "related_id", name: str = "Watch_next_id"
) -> DataFrame:
    """One sorted target list per source id, repeats kept."""
    return (
        edges.where(F.col(source).isNotNull())
        .groupBy(F.col(source).alias("_adj_key"))
        .agg(F.sort_array(F.collect_list(target)).alias(name))
    )


def attach_watch_next(docs: DataFrame, adjacency: DataFrame, key: str = "_id") -> DataFrame:
    """Left equi-join of the adjacency lists; talks without valid links get null."""
    return docs.join(adjacency, docs[key] == adjacency["_adj_key"], "left").drop("_adj_key")


def valid_edges(related: DataFrame, talks: DataFrame) -> DataFrame:
    """Whole-row distinct links whose target is a non-null talk key."""
    return drop_dangling_edges(dedupe_edges(related), talk_keys(talks))


def prune_references(
    docs: DataFrame, column: str = "Watch_next_id", key: str = "_id"
) -> DataFrame:
    """Keeps only the list entries that are keys of ``docs`` itself.

    The induced subgraph of the rows in ``docs``: entries keep their
    first-occurrence order and lose repeats; a null list stays null and a list
    that loses every entry becomes ``[]``. Rows are never multiplied, even when
    a key repeats in ``docs``.
    """
    keys = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("_key")).distinct()
    lists = docs.where(F.col(column).isNotNull()).select(
        F.col(key).alias("_src"), F.col(column).alias("_list")
    ).distinct()
    entries = lists.select("_src", "_list", F.posexplode("_list").alias("_pos", "_dst"))
    kept = (
        entries.join(keys, entries["_dst"] == keys["_key"], "left_semi")
        .groupBy("_src", "_list", "_dst")
        .agg(F.min("_pos").alias("_pos"))
        .groupBy("_src", "_list")
        .agg(F.sort_array(F.collect_list(F.struct("_pos", "_dst"))).alias("_kept"))
        .select("_src", "_list", F.transform("_kept", lambda e: e["_dst"]).alias("_pruned"))
    )
    joined = docs.join(
        kept,
        (docs[key].eqNullSafe(kept["_src"])) & (docs[column] == kept["_list"]),
        "left",
    )
    pruned = F.when(F.col(column).isNotNull(), F.coalesce(F.col("_pruned"), F.array().cast("array<string>")))
    return joined.select(
        *[pruned.alias(c) if c == column else docs[c] for c in docs.columns]
    )
