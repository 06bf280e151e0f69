"""Fingerprints, lexical search and fill-in-the-middle against plain versions; all texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from talkshelf.llm import fill_in_middle, lexical_search, order_minhash


def sentence(rng, n):
    return " ".join(rng.choices("the cat sat on a mat while it rained over green hills and slow rivers".split(), k=n))


def fingerprints(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return order_minhash.with_fingerprint(docs)


def alike(spark, text, others):
    found = fingerprints(spark, [text, *others])
    first = found.where("doc_id = 0").select(F.col("fingerprint").alias("first"))
    both = found.where("doc_id > 0").crossJoin(first).orderBy("doc_id")
    return [r[0] for r in both.select(order_minhash.likeness(F.col("fingerprint"), F.col("first"))).collect()]


def test_likeness_falls_with_edits_and_with_another_order(spark):
    rng = random.Random(8)
    words = [f"w{rng.randrange(10**6)}" for _ in range(600)]
    edited = []
    for edits in (0, 5, 60, 300):
        own = list(words)
        for at in rng.sample(range(600), edits):
            own[at] = f"new{at}"
        edited.append(" ".join(own))
    swapped = " ".join(words[300:] + words[:300])
    other = " ".join(f"x{rng.randrange(10**6)}" for _ in range(600))
    same, few, some, many, moved, none = alike(spark, " ".join(words), [*edited, swapped, other])
    assert 1 == same > few > some > many >= none == 0
    # The halves hold the same pairs of words; only their order tells the texts apart.
    assert 0.25 < moved < 0.75


def test_repeated_words_count(spark):
    assert alike(spark, "a b " * 10, ["a b " * 10, "a b " * 11, "a b " * 60])[0] == 1
    assert alike(spark, "a b " * 10, ["a b " * 200])[0] < 0.5


def test_fingerprints_of_odd_texts(odd_docs, no_docs):
    rows = order_minhash.with_fingerprint(odd_docs.withColumn("fingerprint", F.lit("theirs"))).collect()
    assert len(rows) == odd_docs.count()
    by_words = {}
    for r in rows:
        words = tuple(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        by_words.setdefault(words, set()).add(r["fingerprint"])
        assert len(r["fingerprint"]) == (order_minhash.ORDERS * order_minhash.DIGITS if words else 0)
    assert all(len(f) == 1 for f in by_words.values())
    assert len(set.union(*by_words.values())) == len(by_words)
    assert order_minhash.with_fingerprint(no_docs).count() == 0


def ranked(docs, items, k):
    """All scores, document by document, with exact integers."""
    def terms(text):
        plain = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", plain))

    docs = [(i, terms(t)) for i, t in docs]
    count, total = sum(1 for _, t in docs if t), sum(sum(t.values()) for _, t in docs)
    df = Counter(w for _, t in docs for w in t)
    wanted = {}
    for i, text in items:
        wanted.setdefault(i, set()).update(terms(text))
    out = set()
    for item, words in wanted.items():
        scores = []
        for i, t in docs:
            m = 10 + 90 * sum(t.values()) * count // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 8 * m))
                        for w in words if w in t)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out |= {(item, rank + 1, s[3], -s[0]) for rank, s in enumerate(sorted(scores, key=lambda s: s[:3])[:k])}
    return out


def found(frame):
    return {(r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in frame.collect()}


def test_search_finds_the_best_documents(spark, monkeypatch):
    """Common and rare words, so that queries close early and late."""
    rng = random.Random(9)
    rare = [f"rare{i}" for i in range(300)]
    texts = [sentence(rng, rng.randint(1, 60)) + " " + " ".join(rng.choices(rare, k=rng.randint(0, 4))) for _ in range(500)]
    items = [(i, " ".join(rng.choices(rare, k=i % 7)) + " " + sentence(rng, 8) + " Unheard-of") for i in range(30)] + [(None, "the CAT"), (40, "unheard")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    queries = spark.createDataFrame(items, "item_id long, text string")
    for band in (2, 16):
        monkeypatch.setattr(lexical_search, "BAND", band)
        for k in (1, 10):
            assert found(lexical_search.rank_documents(docs, queries, k=k)) == ranked(enumerate(texts), items, k)


def test_search_in_odd_texts(spark, odd_docs, no_docs):
    items = [(1, "the word"), (1, "cat"), (2, None), (3, ""), (4, "日本語のテキスト"), (5, "one TWO"), (None, "a\x00b")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    clashing = odd_docs.withColumnsRenamed({"lang": "score", "source": "item_id"})
    assert found(lexical_search.rank_documents(clashing, queries)) == ranked(rows, items, 10)
    nameless = odd_docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert len(lexical_search.rank_documents(nameless, queries).collect()) == len(ranked(rows, items, 10))
    assert found(lexical_search.rank_documents(no_docs, queries)) == set()
    assert found(lexical_search.rank_documents(odd_docs, queries.limit(0))) == set()


def middles(i, text, units=lambda t: list(range(len(t)))):
    """What becomes of a text; ``units`` gives where each unit starts."""
    text = text or ""
    starts = [*units(text), len(text)]
    digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted(x % len(starts) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(starts) - 1, "plain", None, None, text
    prefix, middle, suffix = text[: starts[a]], text[starts[a] : starts[b]], text[starts[b] :]
    if h[3] % 100 < 20:
        return len(starts) - 1, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(starts) - 1, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, units", [
    ("characters", lambda t: list(range(len(t)))), ("words", lambda t: [m.start() for m in re.finditer(r"[^\x20\x09-\x0D]+", t)])])
def test_middles(spark, odd_docs, no_docs, odd_texts, unit, units):
    marked = spark.createDataFrame([(1001, "a<S>b", None, None, 0), (None, "no id", None, None, 0), (1003, "ends in <", None, None, 0)], odd_docs.schema)
    docs = odd_docs.unionByName(marked).withColumn("output", F.lit("theirs"))
    docs = docs.unionByName(docs.where("doc_id IS NOT NULL").withColumn("doc_id", F.col("doc_id") + 2000))
    cut = fill_in_middle.fill_in_middle(docs, unit=unit)
    rows = cut.withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == docs.count() and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r["n"], r["form"], r["prefix_units"], r["middle_units"], r["output"]) == middles(r["doc_id"], r["text"], units)
        assert r["back"] == (r["text"] or "")
    assert fill_in_middle.fill_in_middle(no_docs, unit=unit).count() == 0


def test_shared_passages_become_the_same_chunks():
    rng = np.random.default_rng(2)
    shared = rng.integers(97, 123, 50_000, np.uint8)
    texts = [np.concatenate((rng.integers(97, 123, n, np.uint8), shared)) for n in (3, 777)]
    chunks = []
    for t in texts:
        ends = fill_in_middle.chunk_ends(t).tolist()
        chunks.append({t[a:b].tobytes() for a, b in zip([0, *ends], ends)})
    assert len(chunks[0] & chunks[1]) > 0.9 * len(chunks[0])
    assert max(np.diff(fill_in_middle.chunk_ends(np.full(100_000, 97, np.uint8)), prepend=0)) <= fill_in_middle.LONGEST


def test_a_full_cache_starts_anew():
    finder = fill_in_middle.UnitFinder(cache_bytes=2000)
    rng = random.Random(1)
    for _ in range(20):
        text = "".join(rng.choice("aé日🙂 ") for _ in range(3000))
        n, cuts, places = finder.cut(np.frombuffer(text.encode(), np.uint8), lambda n: (n // 3, n))
        assert (n, places) == (3000, [len(text[:1000].encode()), len(text.encode())])
        assert finder.held <= fill_in_middle.LONGEST
