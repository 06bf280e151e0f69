"""Joins in which a single key may carry a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key that carries more than one in this many rows is frequent, so there are never more frequent keys than this.
SHARE = 1000


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, row_count: int) -> DataFrame:
    """Every row with what ``lookup`` holds for its ``key``; rows without an entry are left out.

    ``lookup`` has one row per key and in ``_rows`` how many of the
    ``row_count`` rows carry it. Frequent keys, ``SHARE`` at the most, are
    broadcast, so their rows stay in the tasks that read them. Only the
    others are shuffled, and none of those can fill a task.
    """
    frequent = F.col("_rows") * SHARE > row_count
    few = F.broadcast(lookup.where(frequent).drop("_rows"))
    others = rows.join(few.select(key), key, "left_anti").join(lookup.where(~frequent).drop("_rows"), key)
    return rows.join(few, key).unionByName(others)
