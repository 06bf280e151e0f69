"""Algorithms over the watch-next link graph, as iterated DataFrame joins.

Nodes are the distinct non-null talk ids; edges are the distinct
``(id, related_id)`` links whose both ends are nodes, without self-links.
Iterative algorithms keep every round a join plus an aggregation keyed on the
node id, persist each round's result and cut the lineage into the shared
checkpoint folder every few rounds, so a lost executor recomputes at most a
few rounds and the plan never grows with the number of rounds.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talkshelf.operators.links import talk_keys
from talkshelf.operators.ranking import ordered_positions, spread, top_per_group
from talkshelf.sources.storage import cut_lineage

CHECKPOINT_EVERY = 5
#: PageRank goes on from a mixture of this many results.
MIXED = 4
#: The paths over two links that a task makes, about.
PATHS = 1_000_000


def graph_nodes(talks: DataFrame) -> DataFrame:
    """Distinct non-null talk ids as ``node``."""
    return talk_keys(talks).select(F.col("_key").alias("node"))


def graph_edges(talks: DataFrame, related: DataFrame) -> DataFrame:
    """Distinct directed ``(src, dst)`` links between two different nodes."""
    keys = talk_keys(talks)
    pairs = related.select(F.col("id").alias("src"), F.col("related_id").alias("dst")).distinct()
    pairs = pairs.where(F.col("src") != F.col("dst"))
    pairs = pairs.join(keys, pairs["src"] == keys["_key"], "left_semi")
    return pairs.join(keys, pairs["dst"] == keys["_key"], "left_semi")


class _Rounds:
    """Persists each round's frame and checkpoints every few rounds.

    A round's frame is released two rounds later, once the round built on it
    has been computed, so no round is ever recomputed from scratch.
    """

    def __init__(self) -> None:
        self.round = 0
        self.kept: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        self.round += 1
        if self.round % CHECKPOINT_EVERY == 0:
            kept = cut_lineage(df)
        else:
            kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.kept.append(kept)
        while len(self.kept) > 2:
            self.kept.pop(0).unpersist()
        return kept


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 400,
) -> DataFrame:
    """PageRank scores (summing to 1) by power iteration.

    ``score(v) = (1-d)/N + d * (sum over u->v of score(u)/outdeg(u)
    + sum over nodes w without out-links of score(w)/N)``.

    With uniform teleport and uniform redistribution of the mass of nodes
    without out-links, the scores are proportional to the solution of
    ``y = 1/N + d * M y`` (mass of such nodes simply leaks), so the rounds need
    no global sum and the scores are ``y`` normalised once at the end. Each
    round is one join of the weighted links with ``y`` keyed on the source and
    one sum per target, combined map-side; the links are dealt and sorted by
    source once. Rounds are chained lazily and cut into the shared checkpoint
    folder every few rounds; the relative L1 change is checked there and
    iteration stops below ``tol``. Until then the next rounds start from the mixture
    of the last few results that changes least (Anderson, 1965), which about halves
    the rounds. Should that ever gain less than plain rounds are sure to, it ends.
    """
    # Numbers instead of ids, as every round shuffles and compares them.
    names = cut_lineage(nodes.select(F.col("node").alias("_id"), F.monotonically_increasing_id().alias("node")))
    n = names.count()
    if n == 0:
        return nodes.select(F.col("node").alias("_id"), F.lit(0.0).alias("score")).limit(0)
    src, dst = (names.select(F.col("_id").alias(end), F.col("node").alias(f"_{end}")) for end in ("src", "dst"))
    links = cut_lineage(edges.join(src, "src").join(dst, "dst").select(F.col("_src").alias("src"), F.col("_dst").alias("dst")))
    outdeg = links.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    weighted = links.join(outdeg, "src").select("src", "dst", (F.lit(damping) / F.col("_deg")).alias("_w"))
    weighted = spread(weighted, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    teleport = 1.0 / n
    y = names.select("node", F.lit(teleport).alias("y"))
    past = names.select("node", F.array().cast("array<double>").alias("past"))
    last, mixing = float("inf"), True
    for done in range(0, max_rounds, CHECKPOINT_EVERY):
        for _ in range(CHECKPOINT_EVERY):
            # Each node sends its own value to itself (kept as _prev) and a
            # damped share along each link; one reference to the last round.
            sent = y.join(weighted, y["node"] == weighted["src"], "left").select(
                F.explode(
                    F.array(
                        F.struct(F.col("node").alias("to"), F.lit(0.0).alias("_in"), F.col("y").alias("_old")),
                        F.struct(F.col("dst").alias("to"), (F.col("y") * F.col("_w")).alias("_in"),
                                 F.lit(None).cast("double").alias("_old")),
                    )
                ).alias("_m")
            ).where(F.col("_m.to").isNotNull())
            y = sent.groupBy(F.col("_m.to").alias("node")).agg(
                (F.lit(teleport) + F.sum("_m._in")).alias("y"), F.max("_m._old").alias("_prev")
            )
        # The last results, newest first, each followed by its change.
        kept = F.slice(F.concat(F.array(F.col("y"), F.col("y") - F.col("_prev")), "past"), 1, 2 * MIXED)
        past = cut_lineage(y.join(past, "node").select("node", kept.alias("past")))
        y = past.select("node", F.get("past", F.lit(0)).alias("y"))
        size = min(done // CHECKPOINT_EVERY + 1, MIXED)
        changes = [F.get("past", F.lit(2 * i + 1)) for i in range(size)]
        products = [F.sum(a * b) for a in changes for b in changes]
        delta, total, *products = past.agg(F.sum(F.abs(changes[0])), F.sum(F.get("past", F.lit(0))), *products).first()
        change = delta / total
        if change < tol:
            break
        mixing = mixing and change < last * damping**CHECKPOINT_EVERY
        last = change
        if mixing:
            shares = _least_change(np.array(products).reshape(size, size))
            y = past.select("node", sum(F.lit(float(s)) * F.get("past", F.lit(2 * i)) for i, s in enumerate(shares)).alias("y"))
    else:
        raise RuntimeError(f"scores did not settle in {max_rounds} rounds")
    weighted.unpersist()
    return y.join(names, "node").select("_id", (F.col("y") / F.lit(total)).alias("score"))


def _least_change(products: np.ndarray) -> np.ndarray:
    """The shares, adding up to 1, that make the smallest mixture of vectors with these inner products."""
    k = len(products)
    system = np.ones((k + 1, k + 1))
    system[:k, :k] = products / np.trace(products)
    system[k, k] = 0
    return np.linalg.lstsq(system, np.append(np.zeros(k), 1.0), rcond=None)[0][:k]


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    return both.where(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Links every larger neighbour of ``u`` to the smallest node around ``u``."""
    low = e.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("_m"))
    emitted = e.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("a"), F.col("_m").alias("b"))
    return _undirected(emitted.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _small_star(e: DataFrame) -> DataFrame:
    """Links ``u`` and its smaller neighbours to the smallest of them.

    Every link is handled from its larger end, so links to larger neighbours
    are re-emitted by those neighbours.
    """
    smaller = e.where(F.col("v") < F.col("u"))
    low = smaller.groupBy("u").agg(F.min("v").alias("_m"))
    to_min = smaller.join(low, "u").select(F.col("v").alias("src"), F.col("_m").alias("dst"))
    self_to_min = low.select(F.col("u").alias("src"), F.col("_m").alias("dst"))
    return _undirected(to_min.unionByName(self_to_min))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Per node: ``component`` (its smallest node id) and ``size``.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn
    every component into a star around its smallest node in a logarithmic
    number of rounds; each round is a min-aggregation and a join keyed on the
    node, never a collection of a neighbourhood.
    """
    e = cut_lineage(_undirected(edges))
    for _ in range(max_rounds):
        # Each round reads the previous edge set several times, so every round
        # is written to the shared checkpoint folder to keep the plan small.
        nxt = cut_lineage(_small_star(_large_star(e)))
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    centre = e.groupBy("u").agg(F.min("v").alias("_m")).select(
        F.col("u").alias("node"), F.least("u", "_m").alias("component")
    )
    labelled = nodes.join(centre, "node", "left").select(
        F.col("node").alias("_id"), F.coalesce("component", "node").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("_id", "component", "size")


def reachable_within(starts: DataFrame, edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """Per distinct ``start``: every other node reachable in 1..max_hops, with ``hops``.

    Breadth-first: each hop joins the new frontier with the edges on the
    frontier node and drops nodes already reached, so a node is expanded at
    most once per start. Each hop is stored in the shared checkpoint folder.
    """
    starts = starts.select("start").distinct()
    reached = starts.select("start", F.col("start").alias("node"), F.lit(0).alias("hops"))
    frontier = reached
    for hop in range(1, max_hops + 1):
        step = (
            frontier.join(edges, frontier["node"] == edges["src"])
            .select("start", F.col("dst").alias("node"))
            .distinct()
            .join(reached.select("start", "node"), ["start", "node"], "left_anti")
            .withColumn("hops", F.lit(hop))
        )
        step = cut_lineage(step)
        reached = reached.unionByName(step)
        frontier = step
    return reached.where(F.col("hops") > 0)


def playlists(nodes: DataFrame, edges: DataFrame, likers: DataFrame, length: int = 6) -> DataFrame:
    """``start_id, position, _id``: from every node, always on to the best-liked linked node not yet played.

    ``nodes`` has ``node``, ``edges`` has ``src`` and ``dst``, ``likers`` has ``videoId`` and
    ``likers`` (none counts as 0; ties go to the smaller id). At most ``length`` - 1 nodes have been
    played before a step, so a node's ``length`` best-liked links always hold the next one.
    """
    liked = edges.join(likers, edges["dst"] == likers["videoId"], "left").select("src", "dst", F.coalesce("likers", F.lit(0)).alias("likers"))
    best = top_per_group(liked, ["src"], [F.desc("likers"), F.asc("dst")], length)
    best = cut_lineage(best.groupBy("src").agg(F.array_sort(F.collect_list(F.struct("rank", "dst"))).alias("links")))
    played = nodes.select(F.array("node").alias("played"))
    for _ in range(length - 1):
        # Most playlists soon pass the same few nodes: their rows are split by Spark, as the other side has one row a node.
        step = played.join(best, F.element_at("played", -1) == best["src"], "left")
        following = F.get(F.filter("links", lambda link: ~F.array_contains("played", link["dst"])), F.lit(0))["dst"]
        # A playlist that has ended looks for its last node again and finds nothing new.
        played = step.select(F.when(following.isNotNull(), F.array_append("played", following)).otherwise(F.col("played")).alias("played"))
    return played.select(F.get("played", F.lit(0)).alias("start_id"), F.posexplode("played").alias("pos", "_id")).select(
        "start_id", (F.col("pos") + 1).alias("position"), "_id")


def two_hop_suggestions(edges: DataFrame, k: int = 6) -> DataFrame:
    """Per node ``a``: up to ``k`` nodes two links away that ``a`` does not link to.

    ``paths`` counts distinct middle nodes; ties go to the smaller id. A middle
    node has as many paths as links in times links out. Where these are many, its links in
    are dealt into slices, so that tasks, whose number grows with all paths, make about
    ``PATHS`` each.
    """
    edges = cut_lineage(edges)
    ends = edges.select(F.col("dst").alias("b"), F.lit(1).alias("into"), F.lit(0).alias("out"))
    ends = ends.unionByName(edges.select(F.col("src").alias("b"), F.lit(0).alias("into"), F.lit(1).alias("out")))
    middle = ends.groupBy("b").agg((F.sum("into") * F.sum("out")).alias("_paths")).where("_paths > 0")
    middle = cut_lineage(middle.select("b", "_paths", F.ceil(F.col("_paths") / PATHS).cast("int").alias("slices")))
    tasks = (middle.agg(F.sum("_paths")).first()[0] or 0) // PATHS + 1
    middle = middle.drop("_paths")
    first = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).join(middle, "b")
    first = first.select("a", "b", F.pmod(F.xxhash64("a"), "slices").cast("int").alias("slice"))
    second = edges.select(F.col("src").alias("b"), F.col("dst").alias("c")).join(middle, "b")
    second = second.select("b", "c", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    # Few links make very many paths, so neither side is broadcast or merged into few tasks by its size.
    first, second = (spread(side, "b", "slice", at_least=tasks) for side in (first, second))
    paths = first.join(second.hint("merge"), ["b", "slice"]).where(F.col("a") != F.col("c"))
    direct = edges.select(F.col("src").alias("a"), F.col("dst").alias("c"), F.lit(True).alias("linked"))
    # Nearly all pairs of ends have few paths: counting before the shuffle would only fill memory.
    ends = spread(paths.select("a", "c", F.lit(False).alias("linked")).unionByName(direct), "a", "c", at_least=tasks)
    counted = ends.groupBy("a", "c").agg(F.count(F.lit(1)).alias("paths"), F.bool_or("linked").alias("linked"))
    counted = counted.where("NOT linked").drop("linked")
    ranked = top_per_group(counted, ["a"], [F.col("paths").desc(), F.col("c").asc()], k)
    return ranked.select(F.col("a").alias("_id"), F.col("rank").cast("int"), F.col("c").alias("suggested_id"), "paths")


def nearest_marked(marked: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """For every node, the ``k`` marked nodes that links lead to in the fewest ``hops``; ties go by id.

    ``marked`` has one column ``node``; a marked node is nearest to itself. Each
    round hands what a node has just found to the nodes that link to it. A target
    among a node's ``k`` nearest is also among those of the next node on the way
    there, so no node ever keeps more than ``k``, however rare marked nodes are.
    Nodes that have found ``k`` are done: their links and targets leave the later rounds.
    """
    held = cut_lineage(marked.select("node", F.col("node").alias("target"), F.lit(0).alias("hops"), F.lit(k == 1).alias("done")))
    found = front = held.drop("done")
    hops = 0
    while not front.isEmpty():
        hops += 1
        done = held.where("done").select("node").distinct()
        edges = cut_lineage(edges.join(done, edges["src"] == done["node"], "left_anti"))
        reached = front.join(edges, front["node"] == edges["dst"]).select(F.col("src").alias("node"), "target", F.lit(hops).alias("hops"))
        # What a node already holds has fewer hops, so it stays ahead of what has just reached the node.
        known = held.where("NOT done").drop("done").unionByName(reached).groupBy("node", "target").agg(F.min("hops").alias("hops"))
        best = top_per_group(known, ["node"], [F.col("hops").asc(), F.col("target").asc()], k, "_place")
        size = F.count(F.lit(1)).over(Window.partitionBy("node"))
        held = cut_lineage(best.select("node", "target", "hops", (size == k).alias("done")))
        front = held.where(F.col("hops") == hops).drop("done")
        found = found.unionByName(front)
        if hops % CHECKPOINT_EVERY == 0:
            found = cut_lineage(found)
    return found


def complete_links(marked: DataFrame, edges: DataFrame, page_size: int = 6) -> DataFrame:
    """For each marked node, the other marked nodes it reaches, nearest first: a full page, and all direct links.

    Returns ``node``, ``rank``, ``target`` and ``hops``. Links may lead through unmarked nodes.
    """
    inside = edges.join(marked, edges["src"] == marked["node"], "left_semi")
    inside = inside.join(marked, inside["dst"] == marked["node"], "left_semi")
    direct = inside.select(F.col("src").alias("node"), F.col("dst").alias("target"), F.lit(1).alias("hops"))
    # One more than a page, as every marked node also finds itself.
    further = nearest_marked(marked, edges, page_size + 1).where("hops > 1").join(marked, "node", "left_semi")
    ranked = ordered_positions(direct.unionByName(further), ["node"], ["hops", "target"])
    return ranked.where((F.col("rank") <= page_size) | (F.col("hops") == 1)).select("node", "rank", "target", "hops")
