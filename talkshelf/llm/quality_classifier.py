"""A text quality classifier on averaged word and character n-gram vectors.

Every word and character n-gram of a text is hashed to a row of an embedding
table; a text is the mean of its rows, and a softmax over a linear layer gives
the probability of each label. Vectors and layer are learned together by
stochastic gradient descent on a bounded sample of labelled texts. As the model
is linear after the mean, scoring needs one number per word.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.llm.language_id import fold
from talkshelf.llm.storage import stored
from talkshelf.llm.words import WordSums, character_grams, text_batches
from talkshelf.sources.tables import read_table

ROWS = 1 << 17
SHORTEST_GRAM, LONGEST_GRAM = 3, 4


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the word, ascending, and row of the embedding table of every feature: words and their n-grams."""
    whole = np.array([zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words], np.int64)
    word, row = [np.arange(len(words))], [whole % ROWS]
    for n in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
        at, gram = character_grams(words, n)
        word.append(at)
        row.append((gram % np.uint64(ROWS)).astype(np.int64))
    word, row = np.concatenate(word), np.concatenate(row)
    order = np.argsort(word, kind="stable")
    return word[order], row[order]


def feature_shares(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct features of every text and the share each has in it."""
    words = [(t or "").split() for t in texts]
    number = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(words)))}
    word, row = word_features(list(number))
    ends = np.searchsorted(word, np.arange(len(number) + 1))
    out = []
    for own in words:
        parts = [row[ends[i] : ends[i + 1]] for i in map(number.__getitem__, own)]
        rows, counts = np.unique(np.concatenate(parts) if parts else row[:0], return_counts=True)
        out.append((rows, (counts / max(1, counts.sum())).astype(np.float32)))
    return out


class QualityModel:
    """``weights``: what each hashed feature adds to the log odds of label 1; ``bias``: the rest."""

    def __init__(self, weights: np.ndarray, bias: float) -> None:
        self.weights, self.bias = weights, bias

    def word_odds(self, words: list[str]) -> np.ndarray:
        """For each word, what its features add up to and how many they are."""
        word, row = word_features(words)
        return np.stack((np.bincount(word, self.weights[row], len(words)), np.bincount(word, minlength=len(words))), axis=1)

    def score(self, texts: list[str | None], sums: WordSums) -> np.ndarray:
        """The probability of label 1 for every text; ``sums`` adds up this model's word odds."""
        total = sums([(t or "").split() for t in texts])
        odds = self.bias + total[:, 0] / np.maximum(1, total[:, 1])
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def train(texts: list[str], labels: list[int], dimensions: int = 8, epochs: int = 6, rate: float = 0.5,
          seed: int = 7) -> QualityModel:
    """Learns vectors and output layer; without rows every text scores one half."""
    rng = np.random.default_rng(seed)
    vectors = ((rng.random((ROWS, dimensions)) - 0.5) / dimensions).astype(np.float32)
    layer, bias = np.zeros((2, dimensions), np.float32), np.zeros(2, np.float32)
    bags = feature_shares(texts)
    steps, step = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            rows, share = bags[i]
            now = rate * (1 - step / steps)
            step += 1
            mean = share @ vectors[rows]
            logits = layer @ mean + bias
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[labels[i]] -= 1
            back = p @ layer
            layer -= now * np.outer(p, mean)
            bias -= now * 0.1 * p
            # Frequent rows move with their share of the text, scaled so that rare ones learn too.
            vectors[rows] -= now * np.outer(np.sqrt(share), back)
    return QualityModel(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
        max_documents: int = 3000) -> QualityModel:
    """Learns from the labelled documents, at most about ``max_documents``, chosen by a hash of the id."""
    labels = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    share = min(1.0, max_documents / max(1, labels.count()))
    chosen = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < math.ceil(share * 1_000_000)
    sample = stored(labels.where(chosen).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")), "labelled")
    rows = docs.join(sample, docs[id_col] == sample["_id"]).select("_id", "text", "_label").collect()
    rows.sort(key=lambda r: (r["_id"], r["text"] or "", r["_label"]))
    return train([r["text"] for r in rows], [r["_label"] for r in rows])


def score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Adds ``score``, the probability of label 1, to every row.

    Null texts count as empty; texts without words score the model's bias. A
    column of the input named ``score`` is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        sums = WordSums(2, model.word_odds)
        for batch in batches:
            scores = list(chain.from_iterable(model.score(texts, sums) for texts in text_batches(batch.column(at))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    schema = docs.select("*", F.lit(0.0).alias("score")).schema
    for field in schema.fields:
        field.nullable = True
    return docs.mapInArrow(run, schema)


def document_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)))
    labels = read_table(spark, source_dir, "labels").select("doc_id", "quality")
    model = fit(docs.where("NOT held_out"), labels.where(fold("doc_id", 5) != 0))
    scored = score(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
