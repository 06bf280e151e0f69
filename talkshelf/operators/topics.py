"""All topics with enough talks: the sets of tags that many talks share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.operators.links import talk_keys
from talkshelf.sources.storage import cut_lineage


def shared_tag_sets(talks: DataFrame, tags: DataFrame, least: int = 6) -> DataFrame:
    """``tags`` (sorted) and number of ``talks`` of every topic that at least ``least`` talks carry.

    Sets with the same talks are one topic, named by all tags that these talks carry. Topics grow by one tag
    a round, each followed by the other tags that come with it. A topic grows
    only by tags after the one it last grew by, and is left out where a tag before
    that one comes along: it is then found from there (Uno et al., 2004). So every topic is found once
    and none has to be remembered. Talks with the same tags are one row with their number.
    """
    keys = talk_keys(talks)
    pairs = tags.where("id IS NOT NULL AND tag IS NOT NULL").select("id", "tag").distinct()
    pairs = pairs.join(keys, pairs["id"] == keys["_key"], "left_semi")
    usual = pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least).select("tag")
    kinds = pairs.join(usual, "tag").groupBy("id").agg(F.array_sort(F.collect_set("tag")).alias("carried"))
    kinds = cut_lineage(kinds.groupBy("carried").agg(F.count(F.lit(1)).alias("n")))

    # Tags that every talk carries belong to every topic.
    total = kinds.agg(F.sum("n")).first()[0] or 0
    common = kinds.select(F.explode("carried").alias("tag"), "n").groupBy("tag").agg(F.sum("n").alias("n")).where(F.col("n") == total)
    root = sorted(r["tag"] for r in common.collect())
    first = F.array(*[F.lit(t) for t in root]).cast("array<string>")
    found = [kinds.limit(1).select(first.alias("tags"), F.lit(total).cast("long").alias("talks")).where(F.size("tags") > 0)]

    live = kinds.select(first.alias("topic"), F.lit(None).cast("string").alias("last"), "carried", "n")
    while True:
        more = F.filter(F.array_except("carried", "topic"), lambda t: F.col("last").isNull() | (t > F.col("last")))
        grown = live.select("topic", "carried", "n", F.explode(more).alias("by"))
        sizes = grown.groupBy("topic", "by").agg(F.sum("n").alias("talks")).where(F.col("talks") >= least)
        along = grown.select("topic", "by", "n", F.explode("carried").alias("tag")).groupBy("topic", "by", "tag").agg(F.sum("n").alias("talks"))
        whole = along.join(sizes, ["topic", "by", "talks"]).groupBy("topic", "by", "talks").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
        earlier = F.filter(F.array_except("tags", "topic"), lambda t: t < F.col("by"))
        whole = cut_lineage(whole.where(F.size(earlier) == 0))
        if whole.isEmpty():
            break
        found.append(whole.select("tags", "talks"))
        live = cut_lineage(grown.join(whole, ["topic", "by"]).select(F.col("tags").alias("topic"), F.col("by").alias("last"), "carried", "n"))
    return reduce(DataFrame.unionByName, found)
