"""Ranks all documents for each query text, rarest terms first, with few accumulators.

A document's score for a query is a sum over the terms that both hold. An
accumulator holds the part of it that is known so far. For every query:

1. Its terms are taken from the rarest to the most common, in bands of similar
   frequency. While a query is *open*, every document with a term of the band
   gets an accumulator.
2. A query is closed once no new document could reach the best ``k``: the most
   that its remaining terms can add, each at its best document, is less than the
   ``k``-th highest accumulator. Accumulators that even so much would not lift
   to that height are given up as well.
3. What the remaining, common terms add is looked up for the survivors only.

The result is exact: the bounds are real maxima over the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from talkshelf.llm.storage import stored
from talkshelf.llm.words import text_bytes
from talkshelf.operators.ranking import top_per_group
from talkshelf.sources.tables import read_table

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: A band of terms is at most this many times as frequent as its rarest.
BAND = 16
#: The share of a score that a term adds, times its weight; shrinks with the length of the document.
IMPACT = "(1000000000 * tf) div (1000 * tf + 8 * (10 + (90 * n * {documents}) div {terms}))"


@F.arrow_udf(ArrayType(StructType().add("term", StringType()).add("tf", LongType())))
def term_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Every text's distinct terms and how often it has them; first, as an empty term, how many in all."""
    for texts in batches:
        found = []
        for data in text_bytes(texts):
            terms = data.tobytes().translate(TERM_BYTES).split()
            found.append({b"": len(terms)} | Counter(terms) if terms else {})
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        names = pa.array(list(chain.from_iterable(found)), pa.binary()).view(pa.string())
        counts = pa.array(list(chain.from_iterable(f.values() for f in found)), pa.int64())
        yield pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([names, counts], ["term", "tf"]))


def _query_terms(postings: DataFrame, wanted: DataFrame, documents: int, terms: int) -> DataFrame:
    """``item, term, weight, best, band`` of every query's terms that some document has.

    ``best`` is the most that the term adds to any document's score.
    """
    known = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.max("impact").alias("impact"))
    ratio = F.lit(float(2 * documents + 2)) / (2 * F.col("df") + 1)
    weight = F.floor(1000 * F.log(ratio)).cast("long")
    band = F.floor(F.log(F.col("df").cast("double")) / float(np.log(BAND))).cast("int")
    known = known.select("term", weight.alias("weight"), (weight * F.col("impact")).alias("best"), band.alias("band"))
    return stored(wanted.join(known, "term").where("weight > 0"), "query-terms")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents with a score above 0 for every item.

    A term counts once in an item, however often it stands there; items that
    share an id are one item, and a null id is an id. Every row of ``docs`` is a document of
    its own, also where ids repeat or are null; equal scores rank by ascending id, nulls last. Null texts hold no
    terms. Items without a term that some document has get no row. A very long text is
    counted in one go, which takes some ten times its size in memory.
    """
    wanted = items.select(F.col(item_id_col).alias("item"), F.explode(term_counts(F.coalesce(item_text_col, F.lit("")))).alias("t"))
    wanted = stored(wanted.select(F.struct("item").alias("item"), F.col("t.term").alias("name")).distinct(), "wanted")
    names = stored(wanted.select("name").union(items.sparkSession.range(1).select(F.lit(""))).distinct()
                   .withColumn("term", F.monotonically_increasing_id()), "names")

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       term_counts(F.coalesce(F.col(text_col), F.lit(""))).alias("terms"))
    rows = rows.where(F.size("terms") > 0).select("row", "id", F.get("terms", F.lit(0))["tf"].alias("n"), F.explode("terms").alias("t"))
    counted = stored(rows.select("row", "id", "n", F.col("t.term").alias("name"), F.col("t.tf").alias("tf")).join(names, "name")
                     .select("row", "id", "n", F.when(F.col("name") != "", F.col("term")).alias("term"), "tf"), "postings")
    documents, terms = counted.where("term IS NULL").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    postings = counted.where("term IS NOT NULL").select(
        "row", "id", "term", F.expr(IMPACT.format(documents=documents, terms=terms)).alias("impact"))
    wanted = _query_terms(postings, wanted.join(names, "name").select("item", "term"), documents, terms)

    key = ["item", "row", "id"]
    left = wanted.select("item").distinct()
    partial, survivors = None, None
    bands = [r["band"] for r in wanted.select("band").distinct().orderBy("band").collect()]
    for band in bands:
        # Open queries: every posting of this band counts.
        terms_now = wanted.where(F.col("band") == band).join(left, "item", "left_semi").select("item", "term", "weight")
        added = postings.join(terms_now, "term").select(*key, (F.col("weight") * F.col("impact")).alias("score"))
        both = added if partial is None else partial.select(*key, "score").unionByName(added)
        partial = stored(both.groupBy(*key).agg(F.sum("score").alias("score")), "accumulators")

        rest = wanted.groupBy("item").agg(F.sum(F.when(F.col("band") > band, F.col("best")).otherwise(0)).alias("rest"))
        height = top_per_group(partial, ["item"], [F.desc("score")], k).where(F.col("rank") == k).select("item", F.col("score").alias("height"))
        state = stored(left.join(rest, "item").join(height, "item", "left").select(
            "item", "rest", F.coalesce("height", F.lit(0)).alias("height")), "heights")
        closed = (F.col("height") > F.col("rest")) | (F.col("rest") == 0)
        done = partial.join(state.where(closed), "item").where(F.col("score") + F.col("rest") >= F.col("height"))
        done = stored(done.select(*key, "score", F.lit(band).alias("band")), "survivors")
        survivors = done if survivors is None else survivors.unionByName(done)
        left = state.where(~closed).select("item")
        partial = partial.join(left, "item", "left_semi")
        if left.isEmpty():
            break
    if survivors is None:
        survivors = postings.join(wanted, "term").select(*key, F.lit(0).cast("long").alias("score"), "band")

    # Closed queries: only their survivors' postings count.
    later = survivors.alias("s").join(wanted.alias("w"), (F.col("s.item") == F.col("w.item")) & (F.col("w.band") > F.col("s.band")))
    later = later.select("s.item", "s.row", "s.id", "w.term", "w.weight")
    found = later.join(postings.select("row", "term", "impact"), ["row", "term"])
    scores = survivors.select(*key, "score").unionByName(found.select(*key, (F.col("weight") * F.col("impact")).alias("score")))
    scores = scores.groupBy(*key).agg(F.sum("score").alias("score"))
    best = top_per_group(scores, ["item"], [F.desc("score"), F.asc_nulls_last("id"), F.asc("row")], k)
    return best.select(F.col("item.item").alias(item_id_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return rank_documents(docs, read_table(spark, source_dir, "benchmark").select("item_id", "text"))
