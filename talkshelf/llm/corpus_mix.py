"""Mixing sources to target weights by a multivariate-hypergeometric splitting tree.

Each source's documents are strung together in a random order; its target is a
number of words from the start of that string, read again from the beginning
when the target exceeds the source; the text in which it ends is taken whole or left out,
whichever comes nearer. The target is cut into blocks of equal length. A tree then halves the output shards again and again and draws at each
branch, without replacement, how many blocks of each source go left, so every
shard gets a random but exact share of each source's quota. The shards take
disjoint runs of each source's permuted blocks and order their documents at
random. Everything is built from SQL functions and repeats exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkshelf.llm.storage import set_aside, stored
from talkshelf.operators.ranking import ordered_positions
from talkshelf.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
STRIDE = 2_147_483_647  # a prime above any quota, so that multiplying by it permutes the blocks
STRATUM_ROWS = 20_000
GROUP_SOURCES = 500
ADDED = ["size", "source_size", "target", "draws"]


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int) -> DataFrame:
    """``source, source_size, target``: shares of all words by weight, capped at ``max_repeats`` times the source.

    What capped sources cannot take is shared among the others by weight
    until none is above its cap. Sources without a weight get nothing.
    """
    w = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    table = stored(sizes.join(w, sizes["source"].eqNullSafe(w["_source"]), "left")
                   .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")), "sources")
    cap = F.col("source_size") * float(max_repeats)
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level >= cap
        taken, open_weight, count = table.where("weight > 0").agg(
            F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))), F.sum(full.cast("long"))).first()
        if not open_weight or count == capped:
            break
        level, capped = (total - taken) / open_weight, count
    return table.select("source", "source_size", F.least(cap, F.col("weight") * level).alias("target"))


def _hypergeometric(successes: Column, population: Column, draws: Column, seed: list[Column]) -> Column:
    """One draw of the number of successes among ``draws`` without replacement."""
    mean = draws * successes / population
    spread = 10 * F.sqrt(mean * (1 - successes / population)) + 10
    low = F.greatest(F.lit(0), draws + successes - population, F.floor(mean - spread)).cast("long")
    high = F.least(draws, successes, F.ceil(mean + spread)).cast("long")

    def step(acc: Column, k: Column) -> Column:
        # acc.w is the relative probability of k; k replaces the pick in proportion to it.
        total = acc["total"] + acc["w"]
        chance = F.pmod(F.xxhash64(*seed, k), F.lit(1 << 52)) / float(1 << 52)
        ratio = (successes - k) * (draws - k) / ((k + 1) * F.greatest(population - successes - draws + k + 1, F.lit(1))).cast("double")
        return F.struct((acc["w"] * ratio).alias("w"), total.alias("total"),
                        F.when(chance * total < acc["w"], k).otherwise(acc["pick"]).alias("pick"))

    start = F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("total"), low.alias("pick"))
    return F.aggregate(F.sequence(low, high), start, step, lambda acc: acc["pick"])


def _left_share(parts: Column, draws: Column, seed: list[Column]) -> Column:
    """How many of each part's quota are among ``draws`` blocks drawn from all of them."""
    def draw(acc: Column, part: Column) -> Column:
        left = F.when((part["quota"] == 0) | (acc["draws"] == 0), F.lit(0).cast("long")).otherwise(
            _hypergeometric(part["quota"], acc["rest"], acc["draws"], [*seed, F.xxhash64(part["name"])]))
        return F.transform(F.array(left), lambda n: F.struct(
            (acc["draws"] - n).alias("draws"), (acc["rest"] - part["quota"]).alias("rest"), F.concat(acc["left"], F.array(n)).alias("left")))[0]

    start = F.struct(draws.alias("draws"), _total(parts).alias("rest"), F.slice(F.transform(parts, lambda s: s["quota"]), 1, 0).alias("left"))
    return F.aggregate(parts, start, draw, lambda acc: acc["left"])


def _total(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total + part["quota"])


def shard_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """``source, shard, blocks`` for ``2 ** levels`` shards from ``quotas(source, quota)``.

    Sources are dealt in groups of about ``GROUP_SOURCES``. At every node of the tree the
    blocks that go left are first drawn for whole groups, then in each group
    for its sources, so no row holds all sources.
    """
    groups = 1 + quotas.count() // GROUP_SOURCES
    group = F.pmod(F.xxhash64("source"), F.lit(groups)).alias("group")
    nodes = quotas.groupBy(group).agg(F.sort_array(F.collect_list(F.struct(F.col("source").alias("name"), "quota"))).alias("parts"))
    nodes = nodes.withColumn("node", F.lit(1).cast("long"))
    for _ in range(levels):
        sums = nodes.groupBy("node").agg(F.sort_array(F.collect_list(F.struct(F.col("group").alias("name"), _total(F.col("parts")).alias("quota")))).alias("sums"))
        half = F.floor(_total(F.col("sums")) / 2).cast("long")
        drawn = sums.withColumn("drawn", _left_share(F.col("sums"), half, [F.lit(seed), F.col("node")]))
        drawn = drawn.select("node", F.explode(F.arrays_zip("sums.name", "drawn")).alias("d")).select("node", F.col("d.name").alias("group"), "d.drawn")
        nodes = nodes.join(drawn, ["node", "group"])
        nodes = stored(nodes.withColumn("left", _left_share(F.col("parts"), F.col("drawn"), [F.lit(seed), F.col("node"), F.col("group")])), "tree")
        left = F.zip_with("parts", "left", lambda part, n: F.struct(part["name"].alias("name"), n.alias("quota")))
        right = F.zip_with("parts", "left", lambda part, n: F.struct(part["name"].alias("name"), (part["quota"] - n).alias("quota")))
        both = F.array(F.struct((2 * F.col("node")).alias("node"), left.alias("parts")), F.struct((2 * F.col("node") + 1).alias("node"), right.alias("parts")))
        nodes = nodes.select("group", F.explode(both).alias("n")).select("group", "n.node", "n.parts")
    return nodes.select((F.col("node") - (1 << levels)).alias("shard"), F.explode("parts").alias("s")).select(
        F.col("s.name").alias("source"), "shard", F.col("s.quota").alias("blocks"))


def plan_mix(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_repeats: int = 3,
             levels: int = 6, blocks_per_shard: int = 1024, seed: int = 1) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``draws`` to every row.

    ``weights`` has ``source`` and ``weight``. ``draws`` lists what the mix
    takes of the row, once for each copy: all its ``words``, a ``shard`` and a random ``place`` in
    it. Sources that are too small for a block of their own are dealt to the shards row by row. A null source is a source;
    null texts and texts without words are never drawn. Very long texts are drawn whole or not at all. Rows that are equal in
    id and size may swap places. Columns named like the added ones are replaced.
    """
    docs = docs.drop(*ADDED)
    strata = max(64, docs.count() // STRATUM_ROWS)
    sized = docs.withColumn("size", F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long"))
    sized = sized.withColumn("_order", F.xxhash64(F.lit(seed), id_col)).withColumn("_stratum", F.pmod("_order", F.lit(strata)))
    sums = stored(sized.groupBy("source", "_stratum").agg(F.sum("size").alias("words")), "strata")
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)

    # One row per source from here on: whole blocks that add up to about the shards' capacity.
    total = targets.agg(F.sum("target")).first()[0] or 1.0
    quotas = stored(targets.withColumn("quota", F.round(F.col("target") / total * (blocks_per_shard << levels)).cast("long")), "quotas")
    by_shard = shard_quotas(quotas.select("source", "quota"), levels, seed)
    ends = by_shard.withColumn("end", F.sum("blocks").over(Window.partitionBy("source").orderBy("shard")))
    ends = ends.groupBy(F.col("source").alias("_s")).agg(F.sort_array(F.collect_list("end")).alias("ends"))
    plan = quotas.join(ends, quotas["source"].eqNullSafe(ends["_s"])).drop("_s")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("_stratum")) - F.col("words")
    starts = sums.withColumn("start", before).select(F.col("source").alias("_s"), F.col("_stratum").alias("_t"), "start")
    plan = stored(starts.join(plan, starts["_s"].eqNullSafe(plan["source"])).drop("source"), "mix-plan")

    place = Window.partitionBy("source", "_stratum").orderBy("_order", id_col, "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("_at", F.sum("size").over(place) - F.col("size"))
    placed = placed.join(plan, placed["source"].eqNullSafe(plan["_s"]) & (placed["_stratum"] == plan["_t"]))
    wanted = F.floor("target")

    def draw(copy: Column) -> Column:
        at = F.col("start") + F.col("_at") + copy * F.col("source_size")
        block = F.least(F.floor(at * F.col("quota") / F.greatest(wanted, F.lit(1))), F.col("quota") - 1)
        turn = F.pmod(block * STRIDE, F.greatest("quota", F.lit(1)))
        place = F.size(F.filter("ends", lambda e: e <= turn))
        shard = F.when(F.col("quota") > 0, place).otherwise(F.pmod(F.xxhash64(F.lit(seed), copy, id_col), F.lit(1 << levels)))
        words = F.when(2 * (wanted - at) >= F.col("size"), F.col("size")).otherwise(0)
        return F.struct(words.alias("words"), shard.cast("int").alias("shard"), F.xxhash64(F.lit(seed), id_col, copy).alias("place"))

    draws = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), draw), lambda d: d["words"] > 0)
    return placed.select(*docs.columns, "size", "source_size", "target", draws.alias("draws"))


def mix(docs: DataFrame, weights: DataFrame, text_col: str = "text", levels: int = 6, **options) -> DataFrame:
    """The mixed rows with the columns of ``docs`` as they are: one row per draw, shard by shard, in random order."""
    renamed, original = set_aside(docs, ADDED)
    planned = plan_mix(renamed, weights, text_col=text_col, levels=levels, **options)
    dealt = planned.withColumn("draws", F.explode("draws")).repartition(1 << levels, "draws.shard")
    return dealt.sortWithinPartitions("draws.shard", "draws.place").select(*original)


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Gives the sources, in code point order with null last, the given weights in turn."""
    sources = ordered_positions(docs.select(F.col("source").isNull().alias("last"), "source").distinct(), [], ["last", "source"])
    turn = F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int")
    return sources.select("source", F.get(F.array(*map(F.lit, weights)), turn).alias("weight"))


def document_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of every document, and for which shards."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    planned = plan_mix(docs, cycled_weights(docs))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"])
    return planned.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.col("draws.shard").alias("shards"))
