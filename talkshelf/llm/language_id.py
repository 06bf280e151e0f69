"""Language identification by word frequencies, backing off to character n-grams.

A word that the training texts hold scores its log frequency in each language.
An unseen word is judged by its character n-grams: the longest length of which
any n-gram is known counts, then shorter ones. A text gets the language with
the highest total.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.llm.words import WordSums, character_grams, text_batches
from talkshelf.sources.tables import read_table

UNDETERMINED = "und"
LONGEST_GRAM = 5
#: The white space at which Python splits words, for SQL functions.
SPACE = r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def log_rates(counts: np.ndarray) -> np.ndarray:
    """Log frequency of each row in each language, with a little added to every count."""
    return np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * len(counts)))


class LanguageModel:
    """Word and n-gram log frequencies per language; small enough to ship to every task.

    ``counts`` has a row per word and a column per language.
    """

    def __init__(self, languages: list[str], words: list[str], counts: np.ndarray) -> None:
        self.languages = languages
        self.words = dict(zip(words, range(len(words))))
        self.rates = log_rates(counts).astype(np.float32)
        self.grams = {}
        for n in range(LONGEST_GRAM, 0, -1):
            word, gram = character_grams(words, n)
            known, at = np.unique(gram, return_inverse=True)
            sums = [np.bincount(at, counts[word, i], len(known)) for i in range(len(languages))]
            self.grams[n] = known, log_rates(np.array(sums).T.reshape(len(known), len(languages))).astype(np.float32)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row per lower-case word with a score per language."""
        out = np.zeros((len(words), len(self.languages)))
        at = np.array([self.words.get(w, -1) for w in words], np.int64)
        out[at >= 0] = self.rates[at[at >= 0]]
        todo = np.flatnonzero(at < 0)
        for n, (known, rates) in self.grams.items():
            if not len(todo) or not len(known):
                break
            word, gram = character_grams([words[i] for i in todo], n)
            at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
            hit = known[at] == gram
            word, at = word[hit], at[hit]
            found = np.bincount(word, minlength=len(todo))
            some = found > 0
            for i in range(out.shape[1]):
                out[todo[some], i] = np.bincount(word, rates[at, i], len(todo))[some] / found[some]
            todo = todo[~some]
        return out

    def judge(self, texts: list[str | None], sums: WordSums) -> tuple[list[str], np.ndarray]:
        """The language and score of every text; ``sums`` adds up this model's word scores."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        words = [(t or "").lower().split() for t in texts]
        total = sums(words) / np.sqrt(np.maximum(1, list(map(len, words))))[:, None]
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        letters = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters)]
        return names, np.where(letters, score, 0.0)


def fit(labelled: DataFrame, documents_per_language: int = 500) -> LanguageModel:
    """Learns from ``labelled(text, lang)``; rows without text or lang teach nothing.

    About ``documents_per_language`` rows of every language, chosen by a hash of the
    text, are learned from, with all their words.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    rows = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(rows)
    shares = F.array(*[F.lit(math.ceil(documents_per_language * 1_000_000 / rows[lang])) for lang in languages])
    share = F.get(shares, F.array_position(F.array(*map(F.lit, languages)).cast("array<string>"), F.col("lang")).cast("int") - 1)
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share.cast("long"))
    words = sample.select("lang", F.explode(F.split(F.lower("text"), SPACE)).alias("word")).where("word != ''")
    counts = words.groupBy("word").agg(F.array(*[F.count_if(F.col("lang") == lang) for lang in languages]).cast("array<long>").alias("counts"))
    found = counts.orderBy("word").toArrow()
    table = found["counts"].combine_chunks().flatten().to_numpy().reshape(-1, max(1, len(languages))).astype(float)
    return LanguageModel(languages, found["word"].to_pylist(), table[:, : len(languages)])


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for each text.

    Texts that are null or hold no letter get ``und`` with score 0, as does
    every text when the model was fitted on no rows. Very long texts are
    judged whole.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        sums = WordSums(len(model.languages), model.word_scores)
        for column in columns:
            names, scores = [], []
            for texts in text_batches(column):
                found = model.judge(texts, sums)
                names.extend(found[0])
                scores.extend(found[1])
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return F.arrow_udf(run, "lang_pred string, score double")(text)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Adds the fields of :func:`language` to every row; columns named like them are replaced."""
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    found = docs.select(*others, language(F.col(text_col), model).alias("_language"))
    return found.select(*others, "_language.lang_pred", "_language.score")


def fold(id_col: str, folds: int):
    """A stable fold number for an id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def drop_unidentified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows whose text is in some language the model knows, as they are."""
    return docs.where(language(F.col(text_col), model)["lang_pred"] != UNDETERMINED)


def document_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; a quarter of the ids is held out from learning."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)))
    model = fit(docs.where("NOT held_out").select("text", "lang"))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
