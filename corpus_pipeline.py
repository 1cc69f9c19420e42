"""From raw documents to token pieces: the stages that prepare a training corpus, in order.

Each stage is a function of a session, the documents that the stage before it kept, and the folder of
tables.  All but the last return documents with unchanged columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import line_dedup, mixing, near_dedup, pieces, quality
from tillscope.llm.common import read_table, saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return quality.passing(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat an earlier line of the corpus; a document stays even without any line."""
    cleaned = line_dedup.unique_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-identical texts."""
    return near_dedup.distinct_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents from the sources at their target weights, some more than once, in shuffled shards."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's SentencePiece ids as ``ids``."""
    return pieces.encode(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
