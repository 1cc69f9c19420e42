"""The text operators applied to whole tables: each function takes a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import chat, exact_dedup, language, licenses, line_dedup, mixing, near_dedup, pieces, quality, tokens
from tillscope.llm.common import read_table, saved, word_count


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes the quality rules."""
    judged = quality.judge(read_table(spark, folder, "documents"))
    return judged.select(
        "row.doc_id", "row.lang", "row.source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text's SHA-256, its group of identical texts and the row that stays."""
    documents = read_table(spark, folder, "documents").withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return exact_dedup.exact_groups(documents, ["text_sha256"])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix at target weights takes from every document, next to its source's size and target."""
    sized = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = saved(sized, "document-sizes")
    mixed, sources = mixing.mix(sized)
    taken = mixed.groupBy("doc_id").agg(F.sum("size").alias("taken"))
    return (
        sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .join(taken, "doc_id", "left")
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from fitting."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    documents = read_table(spark, folder, "documents").withColumn("held_out", F.coalesce(fold == 2, F.lit(False)))
    trees = language.fit(documents.where("not held_out"))
    return language.predict(documents.select("doc_id", "held_out", "text"), trees).drop("text")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token files and list each one's place and checksum, read from the files."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    manifest = tokens.write_tokens(read_table(spark, folder, "documents"), tokenizer, end_id=2, special_names=True)
    return tokens.read_tokens(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding them gives the text back."""
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    encoded = pieces.encode_and_verify(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "restored")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near-identical texts and the one that stays."""
    return near_dedup.near_groups(read_table(spark, folder, "documents"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations, and describe what reading the output back gives: turns and trained text by digest."""
    read = chat.read_back(chat.format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def unique_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", F.length("text").alias("chars_before"))
    return line_dedup.unique_lines(documents).withColumn("chars_after", F.length("text"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a usual licence notice, with the licence and where it stands."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))
