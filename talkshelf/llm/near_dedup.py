"""Near duplicates by HyperMinHash registers, confirmed on the full shingle sets.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; a group is what links connect. The steps:

1. *Registers.* Shingle hashes fall into buckets; each bucket keeps the leading
   zeros and the next mantissa bits of its smallest hash. Empty buckets of
   small sets borrow from others, so a register agrees with the probability of
   the similarity for sets of any size.
2. *Bands.* Documents with equal sets are folded into one; the rest meet where
   a band of registers is equal.
3. *Typical members first.* In each band bucket everyone is compared with one
   member, the one that meets most others overall, so a bucket of n copies
   costs n - 1 comparisons, not n squared.
   An estimate from the compressed registers, corrected for chance
   collisions, rules out hopeless pairs of larger sets before full sets are fetched.
4. *The rest.* Bucket mates that the first links leave in different groups are
   compared with each other in blocks of bounded size.

Every link is confirmed on full sets. A pair at similarity 0.8 misses every
band with a probability of about one in 80,000; closer pairs far less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.llm.components import connected_components
from talkshelf.llm.storage import stored
from talkshelf.llm.words import U, WordHasher, mix, row_slices, shingle_set, text_bytes
from talkshelf.sources.tables import read_table

BANDS, ROWS = 48, 7
BUCKETS = BANDS * ROWS
MANTISSA_BITS = 10
NIBBLES = 16  # 4-bit registers in a packed long
PACKED = BUCKETS // NIBBLES
#: Five standard deviations of the similarity estimated from BUCKETS registers of sets above SMALL_SET.
MARGIN = 0.13
#: Smaller sets borrow most registers, so their estimates spread widely; their full comparison is cheap.
SMALL_SET = 64
#: Most documents and shingles, on average, in a block of candidates that is compared in one task.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1000, 500_000


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers, one row per non-empty sorted shingle set."""
    k = U(BUCKETS)
    bucket = [((s >> U(32)) * k >> U(32)).astype(np.int64) for s in sets]
    out = np.zeros((len(sets), BUCKETS), np.uint16)
    filled = np.zeros((len(sets), BUCKETS), bool)
    for i, (s, b) in enumerate(zip(sets, bucket)):
        # Sorted hashes fall into ascending buckets, smallest first.
        first = np.flatnonzero(np.diff(b, prepend=-1))
        rest = mix(s[first]) | U(1) if len(s) == 1 else (s[first] * k) | U(1)
        zeros = 63 - np.floor(np.log2(rest.astype(np.float64))).astype(np.int64).clip(0, 63)
        shifted = rest << zeros.astype(U) << U(1)
        out[i, b[first]] = (zeros.astype(U) << U(MANTISSA_BITS)) | (shifted >> U(64 - MANTISSA_BITS))
        filled[i, b[first]] = True
    row, col = np.nonzero(~filled)
    attempt = 0
    full = out.copy()
    while len(row):
        attempt += 1
        donor = (mix(col.astype(U) + U(attempt << 20)) % k).astype(np.int64)
        ok = filled[row, donor]
        full[row[ok], col[ok]] = out[row[ok], donor[ok]]
        row, col = row[~ok], col[~ok]
    return full


def band_keys(regs: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different for different bands."""
    parts = regs.reshape(len(regs), BANDS, ROWS).astype(U)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=U), parts.shape[:2])
    for i in range(ROWS):
        key = mix(key * U(0x100000001B3) + parts[:, :, i])
    return key.view(np.int64)


def pack(regs: np.ndarray) -> np.ndarray:
    """The low four mantissa bits of every register, sixteen to a long."""
    nibbles = (regs & 15).astype(U).reshape(len(regs), PACKED, NIBBLES)
    return (nibbles << (U(4) * np.arange(NIBBLES, dtype=U))).sum(axis=2, dtype=U).view(np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1]
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, width, dtype=np.int32), pa.array(rows.ravel()))


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part in row_slices(batch, 1):
                sets = [shingle_set(hasher.text(t), size) for t in text_bytes(part.column(1))]
                keep = [i for i, s in enumerate(sets) if len(s)]
                if not keep:
                    continue
                sets = [sets[i] for i in keep]
                regs = registers(sets)
                digest = [s.sum(dtype=U).tobytes() + mix(s ^ U(0x5555)).sum(dtype=U).tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(keep)), pa.array(digest, pa.binary()),
                     pa.array([len(s) for s in sets], pa.int64()), _lists(band_keys(regs)), _lists(pack(regs))],
                    ["id", "digest", "n", "bands", "packed"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part in row_slices(batch, 1):
                sets = [shingle_set(hasher.text(t), size).view(np.int64) for t in text_bytes(part.column(1))]
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets)))], ["id", "shingles"])
    return run


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from packed registers; one agreement in sixteen is chance."""
    differ = F.lit(0)
    for i in range(PACKED):
        x = a[i].bitwiseXOR(b[i])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        differ = differ + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return F.lit(1.0) - differ / F.lit(BUCKETS * 15 / 16)


def _plausible(a: str, b: str, percent: int) -> Column:
    """Whether sizes and, of larger sets, registers leave room for the threshold."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    near = estimated_similarity(F.col(f"{a}.packed"), F.col(f"{b}.packed")) >= percent / 100 - MARGIN
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((F.least(n, m) <= SMALL_SET) | near)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_sb"))
    both = pairs.join(left, "a").join(right, "b")
    both = both.withColumn("_common", F.size(F.array_intersect("_sa", "_sb")))
    union = F.size("_sa") + F.size("_sb") - F.col("_common")
    return both.where(100 * F.col("_common") >= percent * union).select("a", "b")


def _block_links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Links that connect similar documents of one pair of blocks, at most one per document."""
        ids, side = table["id"].to_numpy(), table["side"].to_numpy()
        column = table["shingles"].combine_chunks()
        sizes = np.diff(column.offsets.to_numpy())
        doc = np.repeat(np.arange(len(ids)), sizes)
        _, word, count = np.unique(column.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = count > 1
        number = np.cumsum(shared) - 1
        doc, word = doc[shared[word]], number[word[shared[word]]]
        order = np.argsort(word, kind="stable")
        doc, word = doc[order], word[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for start in range(0, int(shared.sum()), 4096):
            lo, hi = np.searchsorted(word, (start, start + 4096))
            part = np.zeros((len(ids), 4096), np.float32)
            part[doc[lo:hi], word[lo:hi] - start] = 1
            common += part @ part.T
        alike = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        if side.any():
            alike &= side[:, None] != side[None, :]
        np.fill_diagonal(alike, False)
        a, b, todo = [], [], np.ones(len(ids), bool)
        for root in range(len(ids)):
            front = [root] if todo[root] else []
            todo[root] = False
            while front:
                at = front.pop()
                found = np.flatnonzero(alike[at] & todo)
                todo[found] = False
                front.extend(found)
                a.extend(ids[found])
                b.extend([ids[at]] * len(found))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _compared_in_blocks(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within each family of candidates, found by comparing all full sets.

    A family is dealt into blocks of bounded size and every pair of blocks is
    compared in a task of its own, so no task holds a whole large family. A
    task returns no more links than it holds documents.
    """
    members = families.join(sets, families["node"] == sets["id"]).select("id", F.col("component").alias("family"), "shingles")
    size = F.greatest(F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum(F.size("shingles")) / BLOCK_SHINGLES)
    blocks = members.groupBy("family").agg(F.ceil(size).cast("int").alias("blocks"))
    dealt = members.join(blocks, "family").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                         (F.col("own") > F.col("other")).cast("int").alias("side"), "id", "shingles")
    # Rows arrive dealt by family, which would satisfy the grouping and leave all its blocks in one task.
    dealt = dealt.repartition("family", "i", "j")
    return dealt.groupBy("family", "i", "j").applyInArrow(_block_links(percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row with an id: ``id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to. Texts that are
    null or hold no word have no shingles and are linked with nothing; a text
    shorter than a shingle is one shingle. Very long texts are compared whole; their
    sets of shingles take eight bytes a word. Rows that share an id are one
    document. Rows without an id are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    marks = stored(texts.mapInArrow(_signatures(shingle_words),
                                    "id long, digest binary, n long, bands array<long>, packed array<long>"), "marks")
    # Equal sets are one node, named by the smallest id.
    firsts = stored(marks.groupBy("digest").agg(F.min("id").alias("first")), "firsts")
    nodes = marks.join(firsts, (marks["id"] == firsts["first"]) & (marks["digest"] == firsts["digest"]), "left_semi")

    banded = nodes.select("id", F.explode("bands").alias("key"))
    crowded = banded.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    mates = stored(banded.join(crowded, "key"), "mates")
    weight = mates.groupBy("id").agg(F.sum("size").alias("weight"))
    typical = (mates.join(weight, "id").groupBy("key")
               .agg(F.max(F.struct("weight", (-F.col("id")).alias("minus"))).alias("top"))
               .select("key", (-F.col("top.minus")).alias("lead")))
    mates = stored(mates.join(typical, "key").select("key", "id", "lead"), "led")

    members = mates.select("id").distinct()
    light = stored(nodes.select("id", "n", "packed").join(members, "id", "left_semi").dropDuplicates(["id"]), "light")
    sets = stored(texts.join(members, "id", "left_semi")
                  .mapInArrow(_sets(shingle_words), "id long, shingles array<long>").dropDuplicates(["id"]), "sets")

    led = mates.where("id != lead").select(F.greatest("id", "lead").alias("a"), F.least("id", "lead").alias("b")).distinct()
    led = (led.join(light.alias("x"), F.col("a") == F.col("x.id")).join(light.alias("y"), F.col("b") == F.col("y.id"))
           .where(_plausible("x", "y", percent)).select("a", "b"))
    links = stored(_confirmed(led, sets, percent), "led-links")
    groups = connected_components(links)

    # Bucket mates, other than the typical one, that are still in different groups.
    rest = (mates.where("id != lead").join(groups, mates["id"] == groups["node"], "left")
            .select("key", "id", F.coalesce("component", "id").alias("component")))
    split = (rest.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.min("id").alias("low"))
             .where("lo != hi").select("key", "low"))
    apart = stored(rest.join(split, "key").select(F.col("id").alias("a"), F.col("low").alias("b")).distinct(), "apart")
    more = stored(_compared_in_blocks(connected_components(apart), sets, percent), "more-links")
    groups = connected_components(links.unionByName(more))

    named = (firsts.join(groups, firsts["first"] == groups["node"], "left")
             .select(F.col("digest").alias("_digest"), F.coalesce("component", "first").alias("component_id")))
    found = marks.select("id", "digest", "n").join(named, F.col("digest") == F.col("_digest"))
    found = found.select(F.col("id").alias("_id"), "n", "component_id")
    found = found.groupBy("_id").agg(F.max("n").alias("n"), F.min("component_id").alias("component_id"))
    return texts.select("id").distinct().join(found, F.col("id") == F.col("_id"), "left").select(
        "id", F.coalesce("n", F.lit(0)).alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest id; rows without an id stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, percent)
    gone = groups.where("id != component_id").select(F.col("id").alias("_gone"))
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its near-duplicate group, on shingles of four words."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    groups = near_duplicate_groups(docs, shingle_words=4)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         (F.col("id") == F.col("component_id")).alias("kept"))
