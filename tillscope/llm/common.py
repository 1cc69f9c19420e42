"""Shared pieces of the text operators: what a word is, and how results are kept between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.session import scratch_path

#: Words are separated by these characters only, so accented letters and other blanks stay in words.
BLANKS = " \t\n\x0b\x0c\r"

#: Stands for a NULL document id where ids pass through pandas, which would turn them into inexact floats.
NO_ID = -(1 << 63)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on any single executor, and the planner knows
    the table's real size when it picks a join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Mark a narrow, saved table for a broadcast join if its count allows; a larger one joins by shuffle."""
    return F.broadcast(df) if df.count() <= most_rows else df


def without(text: Column, chars: str) -> Column:
    """``text`` less every one of ``chars``; plain replacements are many times faster than a pattern."""
    for char in chars:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def word_array(text: Column) -> Column:
    """The words of a text in order; none for NULL and blank texts."""
    text = F.coalesce(text, F.lit(""))
    for blank in BLANKS.strip(" "):
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for NULL."""
    return F.size(word_array(text)).cast("long")
