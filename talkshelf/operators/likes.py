"""Like state from the toggle log.

A toggle carries no direction: each confirmed toggle flips whether a user likes
a talk, and a failed one is rolled back by the client. So a pair is liked when
it was liked before the log started XOR its number of confirmed toggles is odd.
Order and timestamps do not matter, and the state is a plain aggregation keyed
on ``(videoId, userId)``; Spark combines counts map-side before the shuffle,
so a user toggling one talk thousands of times costs one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talkshelf.operators.ranking import running_total, spread
from talkshelf.sources.storage import cut_lineage

PAIR = ["videoId", "userId"]


def confirmed(toggles: DataFrame) -> DataFrame:
    """Toggle rows the service confirmed (``ok`` true); false and null are ignored."""
    return toggles.where(F.col("ok"))


def toggle_parity(toggles: DataFrame) -> DataFrame:
    """Per pair with confirmed toggles: the count and whether it is odd (``liked``)."""
    return (
        confirmed(toggles)
        .groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("toggles"))
        .withColumn("liked", (F.col("toggles") % 2) == 1)
    )


def apply_like_toggles(toggles: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """The liked ``(videoId, userId)`` pairs after the whole log.

    Every delivered row counts, so an event delivered twice cancels itself.
    ``initial`` holds pairs liked before the log started; each counts as one
    more toggle.
    """
    flips = confirmed(toggles).select(*PAIR)
    if initial is not None:
        flips = flips.unionByName(initial.select(*PAIR).distinct())
    return (
        flips.groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where((F.col("_n") % 2) == 1)
        .select(*PAIR)
    )


def apply_like_toggles_deduped(toggles: DataFrame) -> DataFrame:
    """Liked pairs counting each confirmed ``event_id`` once per pair."""
    return (
        confirmed(toggles)
        .groupBy(*PAIR)
        .agg(F.count_distinct("event_id").alias("_n"))
        .where((F.col("_n") % 2) == 1)
        .select(*PAIR)
    )


def duplicate_delivery_flips(toggles: DataFrame) -> DataFrame:
    """Pairs whose state differs when repeated deliveries are counted once.

    ``liked_raw`` counts every row, ``liked_deduped`` each event once, and
    ``extra_deliveries`` is the number of repeated rows.
    """
    # Hardly any events repeat: counting before the shuffle would only fill the memory of the tasks that read the log.
    events = spread(confirmed(toggles).select(*PAIR, "event_id"), *PAIR, "event_id")
    per_event = events.groupBy(*PAIR, "event_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_pair = per_event.groupBy(*PAIR).agg(
        F.sum("_rows").alias("_raw"), F.count(F.lit(1)).alias("_unique")
    )
    return per_pair.where((F.col("_raw") % 2) != (F.col("_unique") % 2)).select(
        *PAIR,
        ((F.col("_raw") % 2) == 1).alias("liked_raw"),
        ((F.col("_unique") % 2) == 1).alias("liked_deduped"),
        (F.col("_raw") - F.col("_unique")).alias("extra_deliveries"),
    )


def likers_at_each_toggle(toggles: DataFrame) -> DataFrame:
    """Every confirmed event once, with ``liked`` and ``likers`` right after it.

    Events count in the order of ``ts``, then ``event_id``, however late they
    arrived. ``liked``: whether the user likes the talk then; ``likers``: how many users do.
    """
    order = ["ts", "event_id"]
    # Copies of an event follow each other in their pair, so one shuffle by pair both drops them and numbers the rest.
    pair = Window.partitionBy(*PAIR).orderBy(*order)
    events = confirmed(toggles).select("event_id", "ts", *PAIR, F.lag("event_id").over(pair).alias("_before"))
    events = events.where(~F.col("event_id").eqNullSafe(F.col("_before"))).drop("_before")
    judged = events.withColumn("liked", F.row_number().over(pair) % 2 == 1)
    return running_total(judged, ["videoId"], order, F.when(F.col("liked"), 1).otherwise(-1), "likers")


def like_counts(liked: DataFrame) -> DataFrame:
    """Users currently liking each talk (``likers``), from liked pairs."""
    return liked.groupBy("videoId").agg(F.count(F.lit(1)).alias("likers"))


def attach_likes(docs: DataFrame, liked: DataFrame, key: str = "_id") -> DataFrame:
    """Adds ``likes``: the sorted users liking each document's talk, ``[]`` if none."""
    lists = liked.groupBy(F.col("videoId").alias("_like_key")).agg(
        F.sort_array(F.collect_list("userId")).alias("_likes")
    )
    joined = docs.join(lists, docs[key] == lists["_like_key"], "left")
    return joined.select(
        *[docs[c] for c in docs.columns],
        F.coalesce(F.col("_likes"), F.array().cast("array<string>")).alias("likes"),
    )


def merge_like_state(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The liked pairs after applying a new batch of toggles to a stored state.

    Pairs toggled an odd number of confirmed times in the batch flip; the
    others keep their stored state. Only the batch is aggregated; the stored
    table is joined once on the pair key.
    """
    flips = toggle_parity(batch).where(F.col("liked")).select(*PAIR, F.lit(True).alias("_flip"))
    state = stored.select(*PAIR, F.lit(True).alias("_liked"))
    merged = state.join(flips, PAIR, "full_outer")
    return merged.where(
        F.coalesce(F.col("_liked"), F.lit(False)) != F.coalesce(F.col("_flip"), F.lit(False))
    ).select(*PAIR)


def user_activity(toggles: DataFrame) -> DataFrame:
    """Per user: rows, confirmed rows, talks touched, liked pairs, first and last tap.

    Aggregates per pair first, so the per-user step sees one row per pair.
    """
    pairs = toggles.groupBy("userId", "videoId").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("ok")).alias("_ok"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
    )
    return pairs.groupBy("userId").agg(
        F.sum("_rows").alias("toggles"),
        F.sum("_ok").alias("confirmed"),
        F.count(F.lit(1)).alias("talks_touched"),
        F.count_if((F.col("_ok") % 2) == 1).alias("liked_now"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )


def daily_outcomes(toggles: DataFrame) -> DataFrame:
    """Per UTC date of ``ts``: rows, confirmed, failed and unknown toggles, failure rate."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    counts = toggles.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("toggles"),
        F.count_if(F.col("ok")).alias("confirmed"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.count_if(F.col("ok").isNull()).alias("unknown"),
    )
    decided = F.col("confirmed") + F.col("failed")
    return counts.withColumn(
        "failure_rate", F.when(decided > 0, F.col("failed") / decided)
    )


def late_events(toggles: DataFrame, allowed_seconds: int = 3600) -> DataFrame:
    """Rows whose tap time is more than ``allowed_seconds`` before an earlier event's.

    ``prior_max`` is the latest ``ts`` among rows with a smaller ``event_id``.
    It is a running maximum in ``event_id`` order computed without a global
    window: rows are range-partitioned on ``event_id`` (equal ids stay
    together), each partition keeps its own running maximum, and the maxima of
    earlier partitions come from a table with one row per partition.
    """
    n = int(toggles.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # Stored once: range bounds are sampled anew whenever the shuffle runs.
    ranged = cut_lineage(
        toggles.select("event_id", "ts")
        .repartitionByRange(n, "event_id")
        .withColumn("_part", F.spark_partition_id())
    )
    part_max = ranged.groupBy("_part").agg(F.max("ts").alias("_pmax"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.select("_part", F.max("_pmax").over(earlier).alias("_carry"))
    local = Window.partitionBy("_part").orderBy("event_id").rangeBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_local", F.max("ts").over(local))
    # One row per partition: a proven size bound, so it is broadcast.
    joined = within.join(F.broadcast(carried), "_part")
    prior = F.greatest(F.col("_local"), F.col("_carry"))
    lag = F.unix_micros(prior) - F.unix_micros(F.col("ts"))
    return joined.where(lag > F.lit(allowed_seconds * 1_000_000)).select(
        "event_id", "ts", F.floor(lag / F.lit(1_000_000)).cast("long").alias("lag_seconds")
    )


def liking_periods(toggles: DataFrame) -> DataFrame:
    """The periods during which each user liked each talk, numbered from 1 per pair.

    Confirmed toggles of a pair, each delivery id once, alternately start and
    end a period in the order of ``ts`` and ``event_id``; ``liked_until`` is
    null while the last one lasts.
    """
    pair = Window.partitionBy(*PAIR).orderBy("ts", "event_id")
    events = confirmed(toggles).select(*PAIR, "ts", "event_id", F.lag("event_id").over(pair).alias("_before"))
    events = events.where(~F.col("event_id").eqNullSafe(F.col("_before")))
    numbered = events.select(*PAIR, F.row_number().over(pair).alias("_n"), F.col("ts").alias("liked_from"),
                             F.lead("ts").over(pair).alias("liked_until"))
    return numbered.where(F.col("_n") % 2 == 1).select(
        *PAIR, ((F.col("_n") + 1) / 2).cast("int").alias("period"), "liked_from", "liked_until")
