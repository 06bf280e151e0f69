"""Token counts per document, through a cache keyed by content and tokenizer.

Counts are stored under the digest of the text and the digest of the tokenizer
file. A run joins its digests to the stored counts, encodes each missing text
once, appends the new counts, and answers from the cache.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.llm.storage import stored
from talkshelf.sources.storage import work_dir
from talkshelf.sources.tables import read_table

CACHE_SCHEMA = "digest string, n_tokens long, tokenizer string"


class _TextCounter:
    """Counts tokens with the ``tokenizers`` library.

    Byte-level tokenizers never join a space to the visible character before
    it, so their texts are cut there, and each distinct piece is encoded once;
    the first ``limit`` pieces are remembered. Texts that hold one of the tokenizer's special strings,
    and all texts of other tokenizers, are encoded whole.
    """

    CUT = re.compile(r"(?<=\S)(?= )")

    def __init__(self, content: bytes, limit: int = 300_000) -> None:
        import json

        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(content.decode())
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(content)
        before = spec.get("pre_tokenizer") or {}
        self.cuts = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                     and not before.get("add_prefix_space") and not spec.get("normalizer"))
        self.special = [t["content"] for t in spec.get("added_tokens") or []]
        self.seen: dict[str, int] = {}
        self.limit = limit

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        pieces = [self.CUT.split(t) if self.cuts and not any(s in t for s in self.special) else None for t in texts]
        new = list({p for found in pieces if found for p in found}.difference(self.seen))
        self.seen.update(zip(new, self._encode(new)))
        get = self.seen.__getitem__
        counts = [sum(map(get, found)) if found is not None else self._encode([t])[0] for t, found in zip(texts, pieces)]
        if len(self.seen) > self.limit:
            for piece in new:
                del self.seen[piece]
        return counts


class _PieceCounter:
    """Counts tokens with the ``sentencepiece`` library."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=content)

    def count(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.library.encode(texts, num_threads=1)]


@functools.lru_cache(maxsize=1)
def _counter(content: bytes, model_file: bool) -> _TextCounter | _PieceCounter:
    """One counter for all tasks of a worker, so that later ones know the frequent pieces."""
    return _PieceCounter(content) if model_file else _TextCounter(content)


def _counting(content: bytes, model_file: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = _counter(content, model_file)
        for batch in batches:
            counts, some, size = [], [], 0
            for text in batch.column(1):
                some.append(text.as_py())
                size += len(some[-1])
                if size > 1 << 20:
                    counts += counter.count(some)
                    some, size = [], 0
            counts += counter.count(some)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["digest", "n_tokens"])
    return run


def _cached(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer; runs that overlapped may have stored a text twice."""
    found = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return found.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text_col: str = "text") -> DataFrame:
    """Adds ``n_bytes`` (UTF-8) and ``n_tokens`` to every row, as the tokenizer's library gives them.

    ``tokenizer`` is a ``.json`` or ``.model`` file readable on the driver;
    ``cache`` is a folder of stored counts, made if it does not exist. No
    begin, end or padding tokens are added and nothing is truncated. Null
    texts count as empty. Columns of the input named like the added ones are
    replaced.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as f:
        content = f.read()
    version = hashlib.sha256(content).hexdigest()
    docs = docs.drop("n_bytes", "n_tokens", "_digest")
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = docs.withColumn("n_bytes", F.octet_length(text).cast("long")).withColumn("_digest", F.sha2(text, 256))

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    digests = marked.select(F.col("_digest").alias("digest")).distinct()
    misses = stored(digests.join(_cached(spark, cache, version), "digest", "left_anti"), "misses")
    if not misses.isEmpty():
        # Copies are folded inside each task before texts are shuffled.
        texts = docs.select(F.sha2(text, 256).alias("digest"), text.alias("text"))
        texts = texts.groupBy("digest").agg(F.first("text").alias("text")).join(misses, "digest", "left_semi")
        counts = texts.mapInArrow(_counting(content, tokenizer.endswith(".model")), "digest string, n_tokens long")
        counts.withColumn("tokenizer", F.lit(version)).write.mode("append").parquet(cache)
    counts = _cached(spark, cache, version)
    return marked.join(counts, marked["_digest"] == counts["digest"]).drop("_digest", "digest")


def document_tokens_job(spark: SparkSession, source_dir: str, tokenizer: str | None = None,
                        cache: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that
    ``TOKENIZER_DIR`` names, the cache to a new folder.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer, cache or work_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
