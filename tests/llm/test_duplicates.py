"""Exact and near duplicates against plain comparisons of all texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from talkshelf.llm import components, exact_dedup, near_dedup, storage
from talkshelf.llm.components import connected_components

SPACES = re.compile(r"[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def same_texts(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(SPACES.sub(" ", text or ""), []).append(i)
    return {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}


def marked(df):
    return {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in df.collect()}


def test_exact_duplicates(odd_docs):
    want = same_texts([(r["doc_id"], r["text"]) for r in odd_docs.collect()])
    assert marked(exact_dedup.mark_duplicates(odd_docs)) == want


def test_exact_duplicates_when_tables_spill(odd_docs):
    want = same_texts([(r["doc_id"], r["text"]) for r in odd_docs.collect()])
    assert marked(exact_dedup.mark_duplicates(odd_docs, memory_bytes=1500)) == want


def test_grace_fold_keeps_texts_with_equal_hashes_apart():
    records = [("0" * 64, text, i, 1) for i, text in enumerate(["a", "b", "a", "c", "b", "a"])]
    for memory in (1 << 20, 500):
        assert sorted(exact_dedup.grace_fold(records, memory)) == [("0" * 64, "a", 0, 3), ("0" * 64, "b", 1, 2), ("0" * 64, "c", 3, 1)]


def test_exact_duplicates_of_clashing_columns_and_missing_ids(odd_docs, no_docs):
    docs = odd_docs.withColumn("kept", F.lit("theirs")).withColumn("group_size", F.lit(-1))
    assert marked(exact_dedup.mark_duplicates(docs)) == marked(exact_dedup.mark_duplicates(odd_docs))
    nameless = odd_docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert exact_dedup.drop_duplicates(nameless).count() == odd_docs.count()
    assert exact_dedup.drop_duplicates(no_docs).columns == no_docs.columns
    assert exact_dedup.drop_duplicates(no_docs).count() == 0


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def linked(rows, size, percent=80):
    sets = {i: shingles(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def grouped(docs, size):
    return {r["id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicate_groups(docs, shingle_words=size).collect()}


def test_near_duplicates_of_odd_texts(odd_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    for size in (4, 5):
        assert grouped(odd_docs, size) == linked(rows, size)


def test_near_duplicates_in_chains_and_large_groups(spark):
    """Texts that drift apart by one word a step, and many variants of one text."""
    rng = random.Random(3)
    rows, words = [], [f"w{rng.randrange(10**6)}" for _ in range(120)]
    for step in range(40):
        words[rng.randrange(120)] = f"step{step}"
        rows.append((len(rows), " ".join(words)))
    stem = [f"v{rng.randrange(10**6)}" for _ in range(150)]
    for _ in range(150):
        own = list(stem)
        for _ in range(rng.randrange(7)):
            own[rng.randrange(150)] = f"n{rng.randrange(10**6)}"
        rows.append((len(rows), " ".join(own)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert grouped(docs, 4) == linked(rows, 4)


def test_short_texts_at_the_threshold(spark):
    """Pairs that share 8 of 10 shingles and whose registers agree far less than that."""
    rows = []
    for pair in (2156, 2290, 2624, 4001, 4235, 5069):
        words = [f"w{pair}x{i}" for i in range(13)]
        rows += [(len(rows), " ".join(words[:12])), (len(rows) + 1, " ".join(words[1:]))]
    found = grouped(spark.createDataFrame(rows, "doc_id long, text string"), 4)
    assert found == linked(rows, 4) == {i: (9, i - i % 2) for i in range(12)}


def test_near_duplicates_of_empty_tables_and_missing_ids(odd_docs, no_docs):
    assert near_dedup.drop_near_duplicates(no_docs).count() == 0
    nameless = odd_docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert near_dedup.drop_near_duplicates(nameless).count() == odd_docs.count()
    clashing = odd_docs.withColumnsRenamed({"lang": "id", "source": "component_id"})
    kept = near_dedup.drop_near_duplicates(clashing)
    assert kept.columns == clashing.columns
    assert kept.count() == len({c for _, c in grouped(odd_docs, 5).values()})


def test_compressed_registers_estimate_the_similarity():
    rng = np.random.default_rng(1)
    both = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    a, b = np.unique(both[:2700]), np.unique(both[300:])
    left, right = near_dedup.registers([a, b])
    assert abs((left == right).mean() - 0.8) < 0.09


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 200), (300, 300)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    want = {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}
    assert {r["node"]: r["component"] for r in found.collect()} == want


def test_plans_of_components_stay_small(spark, monkeypatch):
    """A round's plans hold few copies of what they read, so that many rounds fit into the driver's memory."""
    leaves = []

    def stored(df, name):
        leaves.append(df._jdf.queryExecution().optimizedPlan().collectLeaves().size())
        return storage.stored(df, name)

    monkeypatch.setattr(components, "stored", stored)
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)], "a long, b long")
    assert {r["component"] for r in components.connected_components(edges).collect()} == {0}
    assert len(leaves) > 3 and max(leaves) <= 15


def test_components_with_very_popular_nodes(spark):
    """Hubs with the smallest, a middle and the largest id, next to many small groups."""
    edges = [(hub, i) for hub, ids in ((0, range(1, 3000)), (5000, range(3500, 6500)), (20_000, range(7000, 9000))) for i in ids if i != hub]
    edges += [(i, i + 1) for i in range(10_000, 14_000, 2)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    want = {i: 0 for i in range(3000)} | {i: 3500 for i in range(3500, 6500)} | {i: 7000 for i in [*range(7000, 9000), 20_000]}
    want |= {i: i - i % 2 for i in range(10_000, 14_000)}
    assert sorted((r["node"], r["component"]) for r in found.collect()) == sorted(want.items())
