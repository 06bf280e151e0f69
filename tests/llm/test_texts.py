"""Rules, tokens, pieces, languages, quality and mixing, against plain versions or held-out rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from talkshelf.llm import corpus_mix, language_id, piece_codec, quality_classifier, quality_rules, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizers")


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(repeated)


def test_text_statistics(odd_docs):
    rows = odd_docs.select("text", quality_rules.text_statistics(F.col("text")).alias("s")).collect()
    assert [tuple(r["s"]) for r in rows] == [statistics(r["text"]) for r in rows]


def made_up_prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_rules_reject_outliers_and_keep_the_rest(spark, odd_docs, no_docs):
    rng = random.Random(2)
    rows = [(i, made_up_prose(rng, rng.randint(20, 300)), "en", "web") for i in range(400)]
    rows += [(1000 + i, " ".join(f"{w}***%%%&&&" for w in made_up_prose(rng, 100).split()), "en", "web") for i in range(60)]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r["doc_id"] for r in judged.where("kept").collect()}
    assert kept == set(range(400))
    odd = quality_rules.judge(odd_docs.withColumn("kept", F.lit("theirs")).drop("lang")).collect()
    assert len(odd) == odd_docs.count()
    assert all(r["base_failed"] == (r["n_words"] < 10 or 5 * r["n_repeat_words"] > r["n_words"]) for r in odd)
    assert not any(r["kept"] and r["base_failed"] for r in odd)
    assert quality_rules.judge(no_docs).count() == 0


@needs_tokenizers
def test_token_counts_and_their_cache(spark, odd_docs, no_docs, tmp_path):
    from tokenizers import Tokenizer

    name, cache = f"{FOLDER}/byte_bpe_50k.json", str(tmp_path / "cache")
    library = Tokenizer.from_file(name)
    docs = odd_docs.unionByName(spark.createDataFrame([(999, "a<|endoftext|> b c  d\n e", None, None, 0)], odd_docs.schema))

    def counted(frame):
        return {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(frame, name, cache).collect()}

    want = {r["doc_id"]: (len((r["text"] or "").encode()), len(library.encode(r["text"] or "", add_special_tokens=False).ids))
            for r in docs.collect()}
    assert counted(odd_docs) == {k: v for k, v in want.items() if k != 999}
    stored = spark.read.parquet(cache).count()
    assert counted(docs.withColumn("n_tokens", F.lit("theirs"))) == want
    assert spark.read.parquet(cache).count() == stored + 1
    assert counted(no_docs) == {}


@needs_tokenizers
def test_piece_counts(odd_docs, tmp_path):
    from sentencepiece import SentencePieceProcessor

    name = f"{FOLDER}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=name)
    for r in token_counts.count_tokens(odd_docs, name, str(tmp_path / "cache")).collect():
        assert r["n_tokens"] == len(library.encode(r["text"] or ""))


@needs_tokenizers
def test_piece_codec(odd_docs, no_docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    model = piece_codec.load_model(f"{FOLDER}/piece_bpe_32k.model")
    coded = piece_codec.decode(piece_codec.encode(odd_docs.withColumn("piece_ids", F.lit("theirs")), model), model).collect()
    assert len(coded) == odd_docs.count()
    for r in coded:
        assert r["piece_ids"] == library.encode(r["text"] or "")
        assert r["decoded"] == (r["text"] or "")
    both = piece_codec.encode(odd_docs, model, decoded_col="lang").select("lang", "text").collect()
    assert all(r["lang"] == (r["text"] or "") for r in both)
    assert piece_codec.encode(no_docs, model).count() == 0


ENGLISH, GERMAN = "the and with hills rain which over light", "der und mit wolken regen welche noch licht"


def language_rows(rng, n):
    return [(i, " ".join(rng.choices((ENGLISH, GERMAN)[i % 2].split(), k=12)), ("en", "de")[i % 2]) for i in range(n)]


def test_languages(spark, odd_docs, no_docs):
    rng = random.Random(4)
    model = language_id.fit(spark.createDataFrame(language_rows(rng, 200), "doc_id long, text string, lang string").select("text", "lang"))
    new = [(1, "welches wolkenlicht", "de"), (2, "hilly lights and rains", "en"), *[(10 + i, t, x) for i, t, x in language_rows(rng, 50)]]
    found = language_id.identify(spark.createDataFrame(new, "doc_id long, text string, lang string"), model).collect()
    assert all(r["lang_pred"] == r["lang"] and 0.5 < r["score"] <= 1 for r in found)
    for r in language_id.identify(odd_docs.withColumn("score", F.lit("theirs")), model).collect():
        letters = any(map(str.isalpha, r["text"] or ""))
        assert (r["lang_pred"] != language_id.UNDETERMINED) == letters
        assert 0 <= r["score"] <= 1
    assert language_id.identify(no_docs, model).count() == 0
    untaught = language_id.fit(no_docs.select("text", "lang"))
    assert {r["lang_pred"] for r in language_id.identify(odd_docs, untaught).collect()} == {language_id.UNDETERMINED}


def test_quality_classifier(spark, odd_docs, no_docs):
    rng = random.Random(6)

    def rows(first, n):
        return [(first + i, made_up_prose(rng, 40) if i % 2 else " ".join(f"{w}$$$" for w in made_up_prose(rng, 40).split()), i % 2)
                for i in range(n)]

    schema = "doc_id long, text string, quality int"
    known, new = spark.createDataFrame(rows(0, 400), schema), spark.createDataFrame(rows(1000, 200), schema)
    model = quality_classifier.fit(known.drop("quality"), known.drop("text"))
    found = quality_classifier.score(new, model).collect()
    assert sum((r["score"] >= 0.5) == r["quality"] for r in found) > 190
    odd = quality_classifier.score(odd_docs.withColumn("score", F.lit("theirs")), model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    untaught = quality_classifier.fit(no_docs, known.drop("text"))
    assert {r["score"] for r in quality_classifier.score(odd_docs, untaught).collect()} == {0.5}


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    rng = random.Random(7)
    rows = [(i, made_up_prose(rng, rng.randint(0, 60)), rng.choice(["big"] * 8 + ["small", None]), "en", 0) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    weights = corpus_mix.cycled_weights(docs)
    assert {r["source"]: r["weight"] for r in weights.collect()} == {"big": 5.0, "small": 2.0, None: 1.0}
    plan = corpus_mix.plan_mix(docs, weights).collect()
    size = Counter()
    for _, text, source, *_ in rows:
        size[source] += len(text.split())
    total = sum(size.values())
    small, none = 3 * size["small"], total / 8
    capped = 2 * total / 8 > small
    taken = Counter()
    for r in plan:
        words = sum(d["words"] for d in r["draws"])
        taken[r["source"]] += words
        assert words <= 3 * r["size"] and r["source_size"] == size[r["source"]]
    target = {r["source"]: r["target"] for r in plan}
    assert sum(target.values()) == pytest.approx(total)
    if capped:
        assert target["small"] == small
    assert target[None] >= none or target[None] == 3 * size[None]
    assert all(abs(taken[s] - target[s]) <= 31 for s in target)  # half of the longest text
    assert all(d["words"] == r["size"] for r in plan for d in r["draws"])
    assert sorted(map(str, corpus_mix.plan_mix(docs.repartition(7), weights).collect())) == sorted(map(str, plan))

    named = docs.withColumns({"size": F.lit("theirs"), "draws": F.col("doc_id")})
    mixed = corpus_mix.mix(named, weights, levels=2)
    assert mixed.columns == named.columns
    texts, words = {i: text for i, text, *_ in rows}, Counter()
    for r in mixed.collect():
        assert (r["text"], r["size"], r["draws"]) == (texts[r["doc_id"]], "theirs", r["doc_id"])
        words[r["source"]] += len(r["text"].split())
    assert words == taken
    assert corpus_mix.mix(no_docs, corpus_mix.cycled_weights(no_docs)).count() == 0
    odd = corpus_mix.plan_mix(odd_docs.withColumn("size", F.lit("theirs")), corpus_mix.cycled_weights(odd_docs)).collect()
    assert {r["doc_id"]: r["size"] for r in odd} == {r["doc_id"]: len(WORD.findall(r["text"] or "")) for r in odd_docs.collect()}


def test_shards_share_every_quota(spark):
    quotas = spark.createDataFrame([("a", 700), ("b", 300), ("c", 24), ("d", 0)], "source string, quota long")
    found = corpus_mix.shard_quotas(quotas, 3, seed=5).collect()
    assert {s: sum(r["blocks"] for r in found if r["source"] == s) for s in "abcd"} == {"a": 700, "b": 300, "c": 24, "d": 0}
    assert all(sum(r["blocks"] for r in found if r["shard"] == k) == 128 for k in range(8))
    assert len({r["blocks"] for r in found if r["source"] == "b"}) > 1


def test_thousands_of_small_sources_share_the_shards(spark):
    rows = [(i, "one two three four", f"site{i % 3000}") for i in range(6000)] + [(6000 + i, "one two three four", "large") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = corpus_mix.cycled_weights(docs, (1.0,)).withColumn("weight", F.when(F.col("source") == "large", 10_000.0).otherwise(1.0))
    drawn = corpus_mix.plan_mix(docs, weights, levels=3, blocks_per_shard=16).select("source", F.explode("draws").alias("d")).collect()
    small = Counter(r["d"]["shard"] for r in drawn if r["source"] != "large")
    assert set(small) == set(range(8)) and max(small.values()) < 2 * min(small.values())
    quotas = spark.createDataFrame([(f"s{i}", i % 7) for i in range(1200)], "source string, quota long")
    found = corpus_mix.shard_quotas(quotas, 2, seed=5).groupBy("source").agg(F.sum("blocks").alias("n"), F.min("blocks").alias("least")).collect()
    assert all(r["n"] == int(r["source"][1:]) % 7 and r["least"] >= 0 for r in found) and len(found) == 1200


def test_stages_leave_columns_of_their_own_names_alone(spark):
    from talkshelf.llm import exact_dedup

    rows = [(1, "the hills", "en", 7, "x"), (2, "the hills", "en", 8, "y"), (3, "...", "en", 9, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score long, kept string")
    model = language_id.fit(docs)
    assert {tuple(r) for r in language_id.drop_unidentified(docs, model).collect()} == {rows[0], rows[1]}
    assert {tuple(r) for r in exact_dedup.drop_duplicates(docs).collect()} == {rows[0], rows[2]}


def test_numbers_are_no_letters_and_any_white_space_parts_words(spark):
    model = language_id.fit(spark.createDataFrame([("der\u00a0hund", "de"), ("the\u2003dog", "en")] * 20, "text string, lang string"))
    assert set(model.words) == {"der", "hund", "the", "dog"}
    docs = spark.createDataFrame([("½ ² 12",), ("Ⅷ",), ("the\u00a0dog",)], "text string")
    assert [r["lang_pred"] for r in language_id.identify(docs.coalesce(1), model).collect()] == ["und", "und", "en"]


def test_each_group_is_refitted_until_it_settles(spark):
    """A group's estimate does not depend on which other groups there are."""
    rng = random.Random(11)
    rows = [(i, made_up_prose(rng, rng.randint(10, 30 + 100 * (i % 5))), "en", f"s{i % 5}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    everyone = {r["doc_id"]: r["distance"] for r in quality_rules.judge(docs).where("source = 's4'").collect()}
    alone = {r["doc_id"]: r["distance"] for r in quality_rules.judge(docs.where("source = 's4'")).collect()}
    assert everyone == pytest.approx(alone)
