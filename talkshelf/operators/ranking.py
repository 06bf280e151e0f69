"""Positions in a sorted order without funnelling a group into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of
a group to one task, so a group holding a third of the rows stalls the job.
:func:`ordered_positions` instead range-partitions on ``(g, o)``, numbers the
rows inside each range partition, and adds the row counts of the preceding
partitions. Only small tables cross the partitions: one row per partition,
and one row per (partition, group) to find where each group starts. Top-k
per group with a literal ``k`` should use :func:`top_per_group`, which lets
Spark trim each group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkshelf.sources.storage import cut_lineage

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def spread(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Hash-partitions ``df`` on ``keys`` into ``spark.sql.shuffle.partitions`` parts, or ``at_least`` so many.

    Adaptive execution merges small shuffle outputs by their size, which is
    right for most stages but not for a stage whose explode multiplies each
    row many times: merged into a few tasks, that work runs on a few cores. A
    shuffle with an explicit partition count is kept as it is, so an
    aggregation on ``keys`` placed after this reuses its partitioning and the
    multiplying stage runs on every partition.
    """
    return df.repartition(max(_partitions(df), at_least), *keys)


def ordered_positions(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str = "rank",
) -> DataFrame:
    """Adds ``name``: the 1-based position of each row within its group.

    ``order`` must make the order total within a group (ties would be numbered
    arbitrarily). Groups may be empty, which numbers the whole frame.
    """
    keys = [*group, *order]
    n = _partitions(df)
    # Range bounds are sampled anew whenever the shuffle runs, so its result is
    # stored once; partition sizes and rows then come from the same split.
    ranged = cut_lineage(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _INDEX_BITS))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a proven size bound, so it is broadcast.
    placed = ranged.join(F.broadcast(offsets), "_part").withColumn("_pos", F.col("_offset") + F.col("_idx"))
    if group:
        # A group's start is its smallest global position. It is found from
        # one row per (partition, group) and joined back on (partition, group),
        # so a hot group, already spread over many range partitions, stays
        # spread over as many join tasks.
        firsts = placed.groupBy("_part", *group).agg(F.min("_pos").alias("_first"))
        starts = firsts.groupBy(*group).agg(F.min("_first").alias("_start"))
        spans = firsts.join(starts, [*group]).select("_part", *group, "_start")
        placed = placed.join(spans, ["_part", *group])
        position = F.col("_pos") - F.col("_start") + 1
    else:
        position = F.col("_pos") + 1
    cols = [c for c in df.columns]
    return placed.select(*cols, position.cast("int").alias(name))


def running_total(df: DataFrame, group: Sequence[str], order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the group's rows up to and including this one.

    ``order`` must make the order total within a group. As for
    :func:`ordered_positions`, a hot group is spread over range partitions; only one
    row per (partition, group) crosses them.
    """
    keys = [*group, *order]
    ranged = df.withColumn("_value", value).repartitionByRange(_partitions(df), *keys)
    ranged = cut_lineage(ranged.withColumn("_part", F.spark_partition_id()))
    sums = ranged.groupBy("_part", *group).agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_part", *group, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    upto = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.withColumn("_upto", F.sum("_value").over(upto)).join(starts, ["_part", *group])
    return within.select(*df.columns, (F.col("_start") + F.col("_upto")).alias(name))


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1 to ``k``.

    ``k`` is a literal, so Spark plans a partial group limit before the
    shuffle and a hot group sends at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(int(k)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole frame, numbered 1 to ``k``.

    Spark keeps ``k`` rows per partition and merges them; only ``k`` rows meet
    in the final step.
    """
    head = df.orderBy(*order).limit(int(k))
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
