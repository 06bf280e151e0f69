"""Documents to training tokens, stage by stage.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.llm import corpus_mix, exact_dedup, language_id, near_dedup, piece_codec
from talkshelf.llm.storage import stored
from talkshelf.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents whose text is in no language."""
    return language_id.drop_unidentified(docs, language_id.fit(docs.select("text", "lang")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the first document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Draws documents until every source has its share; some are drawn again, some not at all."""
    return corpus_mix.mix(docs, corpus_mix.cycled_weights(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The piece ids of every document, checked by decoding them."""
    model = piece_codec.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = piece_codec.encode(docs, model, decoded_col="decoded")
    same = F.coalesce("text", F.lit("")) == F.col("decoded")
    return coded.select("doc_id", "lang", "source", F.size("piece_ids").alias("n_pieces"), same.alias("round_trip"), "piece_ids")


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
