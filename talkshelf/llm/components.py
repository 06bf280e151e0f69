"""Connected components of a large undirected graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.llm.skew import join_lookup
from talkshelf.llm.storage import stored


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every end of ``edges(a, b)``.

    Each round links every node's larger neighbours, then every node's smaller
    neighbours, to the smallest node around it (Kiveris et al., 2014), which
    turns each component into a star in a logarithmic number of rounds.
    Rounds join and aggregate on the node and are written to the shared folder;
    no neighbourhood is ever collected, and the links of a node with very many
    of them stay spread over tasks. Raises if ``max_rounds`` do not suffice.
    """
    links = stored(_larger_first(edges.select("a", "b")), "links")
    state = _state(links)
    for _ in range(max_rounds):
        if not state[0]:
            break
        # Both stars read their links several times: storing them in between keeps each plan small.
        links = stored(_large_star(links, state[0]), "links")
        links = stored(_small_star(links, state[0]), "links")
        state, before = _state(links), state
        if state == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def _state(links: DataFrame) -> tuple:
    h = F.xxhash64("a", "b")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(F.shiftright(h, 20))).first())


def _larger_first(links: DataFrame) -> DataFrame:
    links = links.where(F.col("a") != F.col("b"))
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame, count: int) -> DataFrame:
    ends = links.select(F.col("a").alias("n"), F.col("b").alias("near"), F.lit(0).alias("second"))
    ends = ends.unionByName(links.select(F.col("b").alias("n"), F.col("a").alias("near"), F.lit(1).alias("second")))
    low = ends.groupBy("n").agg(F.least(F.min("near"), "n").alias("low"), F.sum("second").alias("_rows")).where("_rows > 0")
    # A larger neighbour of n is the first end of a link whose second end is n.
    moved = join_lookup(links.select("a", F.col("b").alias("n")), low, "n", count)
    return _larger_first(moved.select("a", F.col("low").alias("b")))


def _small_star(links: DataFrame, count: int) -> DataFrame:
    """``count`` may exceed the number of links."""
    low = links.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("_rows"))
    moved = join_lookup(links.select(F.col("a").alias("n"), "b"), low, "n", count).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _larger_first(moved.unionByName(low.select(F.col("n").alias("a"), F.col("low").alias("b"))))
