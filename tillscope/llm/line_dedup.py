"""Remove lines that repeat an earlier line of the corpus, exactly or but for one character."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.common import BLANKS, NO_ID, saved, small_side
from tillscope.llm.hashing import PIECE, deletions

KEYS = ["line_a", "line_b"]
HALVES = ["half_1", "half_2", "half_3", "half_4"]


def _worded(line: Column) -> Column:
    return F.length(F.btrim(line, F.lit(BLANKS))) > 0


def _halves(line: Column) -> list[Column]:
    """Coarse variants: lines one edit apart share the first or second half at one of two common lengths."""
    n, out = F.length(line), []
    for extra in (0, 1):
        middle = F.floor((n + extra) / 2).cast("int")
        out += [F.xxhash64(n + extra, F.lit(0), F.left(line, middle)), F.xxhash64(n + extra, F.lit(1), F.right(line, n + extra - middle))]
    return out


def _variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every line with one character left out, and the line itself, as hashes; ``gap`` is where, or -1."""

    def table(hashes: list[np.ndarray], places: list[dict]) -> pd.DataFrame:
        sizes = [len(h) for h in hashes]
        rows = np.repeat(np.arange(len(places)), sizes)
        fields = {k: np.array([place[k] for place in places], np.int64)[rows] for k in ("doc_id", "copy", "pos")}
        gaps = np.concatenate([np.append(np.arange(n - 1), -1) for n in sizes])
        return pd.DataFrame({"variant": np.concatenate(hashes).view(np.int64), "gap": gaps, **fields})

    for batch in batches:
        hashes, places, size = [], [], 0
        for place, line in zip(batch["place"], batch["line"]):
            hashes.append(deletions(line))
            places.append(place)
            size += len(line)
            if size > PIECE:
                yield table(hashes, places)
                hashes, places, size = [], [], 0
        if hashes:
            yield table(hashes, places)


def _near_repeats(firsts: DataFrame, lines: DataFrame) -> DataFrame:
    """The places of distinct lines that have an earlier line within one edit."""
    coarse = firsts.where("half_1 is not null").select("place", F.explode(F.array(*HALVES)).alias("half"))
    crowded = saved(coarse.groupBy("half").count().where("count > 1").select("half"), "shared-halves")
    likely = saved(coarse.join(small_side(crowded), "half", "left_semi").select("place").distinct(), "likely-lines")
    likely = saved(lines.select("place", "line").join(small_side(likely), "place", "left_semi").distinct(), "likely-texts")

    # Lines that leave the same rest at the same gap differ in that one character; a line that is the rest
    # itself differs from all of them by it. So the earliest of each kind is enough, and no pairs are listed.
    # The distinct lines that share a rest are bounded by its length and the alphabet.
    variants = likely.mapInPandas(_variants, "variant long, gap long, doc_id long, copy long, pos int")
    place, whole = F.struct("doc_id", "copy", "pos"), F.col("gap") < 0
    same_rest = Window.partitionBy("variant")
    earlier = F.when(whole, F.min(F.when(~whole, place)).over(same_rest)).otherwise(
        F.least(F.min(place).over(Window.partitionBy("variant", "gap")), F.min(F.when(whole, place)).over(same_rest))
    )
    pairs = variants.select(place.alias("place"), earlier.alias("earlier")).where("earlier < place").distinct()
    before = likely.select(F.col("place").alias("earlier"), F.col("line").alias("earlier_line"))
    return (
        pairs.join(likely, "place").join(before, "earlier")
        .where(F.levenshtein("line", "earlier_line", 1).between(0, 1)).select("place").distinct()
    )


def unique_lines(documents: DataFrame, min_chars: int = 20) -> DataFrame:
    """Keep only the earliest of all equal or nearly equal lines of the corpus.

    Lines end at ``\\n``.  A line is removed if an earlier one, by ``doc_id`` and then position, equals it
    or, for lines of ``min_chars`` characters or more, is at most one inserted, removed or changed
    character away.  Shorter lines must be equal, as one character there often is the content.

    Near lines are found among distinct lines by their deletion neighbourhood: each line's variants with
    one character left out are hashed and joined, and matches are verified by edit distance.  Lines that
    share neither half with any other can't match and skip this.

    Returns the input's rows and columns with ``text`` rebuilt.  Documents stay even if no line does; blank
    lines stay; NULL texts stay NULL.  NULL ids come first.  Rows with equal ``doc_id`` and text are one
    document and keep the same lines.
    """
    copy, known_id = F.xxhash64("text"), F.coalesce("doc_id", F.lit(NO_ID))
    lines = (
        documents.select(known_id.alias("doc_id"), copy.alias("copy"), F.posexplode(F.split("text", "\n")).alias("pos", "line")).where(_worded(F.col("line")))
        .select(F.struct("doc_id", "copy", "pos").alias("place"), "line")
    )
    long_enough = F.length("line") >= min_chars
    hashed = lines.select(
        "place", F.xxhash64("line").alias("line_a"), F.xxhash64(F.lit(1), "line").alias("line_b"),
        *(F.when(long_enough, half).alias(name) for name, half in zip(HALVES, _halves(F.col("line")))),
    )
    firsts = saved(hashed.groupBy(*KEYS).agg(F.min("place").alias("place"), *(F.min(h).alias(h) for h in HALVES)), "first-lines")
    near = saved(_near_repeats(firsts, lines), "near-lines")
    kept = (
        firsts.join(near, "place", "left_anti").groupBy(F.col("place.doc_id").alias("_id"), F.col("place.copy").alias("_copy"))
        .agg(F.collect_list("place.pos").alias("_kept"))
    )

    every = F.sequence(F.lit(0), F.size("_lines") - 1)
    blank = F.filter(every, lambda i: ~_worded(F.get("_lines", i)))
    stay = F.array_intersect(every, F.concat(blank, "_first"))
    rebuilt = F.array_join(F.transform(stay, lambda i: F.get("_lines", i)), "\n")
    return (
        documents.select("doc_id", "text", F.struct("*").alias("row"))
        .join(kept, (known_id == F.col("_id")) & (copy == F.col("_copy")), "left")
        .withColumn("_lines", F.split("text", "\n"))
        .withColumn("_first", F.coalesce("_kept", F.array().cast("array<int>")))
        .select(*((rebuilt if c == "text" else F.col("row")[c]).alias(c) for c in documents.columns))
    )
