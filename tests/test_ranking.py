"""Positions within groups, checked against a plain window over the same rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from talkshelf.operators.ranking import ordered_positions, top_k, top_per_group


def _rows(spark):
    # One hot group holding most rows, many one-row groups and ids that only
    # differ by a leading zero (compared as text).
    hot = [("hot", f"{i:05d}") for i in range(3000)]
    small = [(f"g{i}", str(i)) for i in range(200)]
    odd = [("pad", "1"), ("pad", "01"), ("pad", "001"), ("", "x")]
    return spark.createDataFrame(hot + small + odd, "g string, id string")


def test_positions_match_window(spark):
    df = _rows(spark)
    got = ordered_positions(df, ["g"], ["id"], name="rank")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("id")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_positions_without_group_number_the_whole_frame(spark):
    df = _rows(spark)
    got = ordered_positions(df, [], ["g", "id"], name="pos").orderBy("pos").collect()
    assert [r["pos"] for r in got] == list(range(1, df.count() + 1))
    assert [(r["g"], r["id"]) for r in got] == sorted((r["g"], r["id"]) for r in df.collect())


def test_top_per_group_and_top_k(spark):
    df = _rows(spark)
    top = top_per_group(df, ["g"], [F.col("id").desc()], 2).where(F.col("g") == "hot").orderBy("rank")
    assert [r["id"] for r in top.collect()] == ["02999", "02998"]
    first = top_k(df, [F.col("id").asc()], 3).orderBy("rank").collect()
    assert [r["id"] for r in first] == ["0", "00000", "00001"]


def test_positions_do_not_depend_on_a_reused_shuffle(spark):
    """Enough rows for sampled range bounds, and a column outside the sort keys."""
    df = spark.range(300_000).select(F.xxhash64("id").alias("k"), F.col("id").alias("other"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = ordered_positions(df, [], ["k"], name="pos")
        assert got.select("pos").distinct().count() == 300_000
        assert tuple(got.agg(F.min("pos"), F.max("pos")).first()) == (1, 300_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
