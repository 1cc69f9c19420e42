"""Language identification by prediction by partial matching (PPM) over bytes.

Each language has a tree of byte contexts up to three bytes long with the counts of what followed them.
A byte costs the bits that the longest known context gives it; where the byte never followed that
context, the cost of escaping is added and the next shorter context is asked.  The language that codes a
text in the fewest bits is the prediction.  Counts are frozen after fitting, so the costs are looked up
in tables.  A language has costs of its own only for contexts that it has seen; elsewhere it points to those
of its next shorter context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
ORDER = 3
PIECE = 1 << 20


@dataclass
class ContextTrees:
    """The fitted languages: ``node_of`` maps three symbols to their longest known context, ``row_of`` maps
    that to the row of each language in ``bits``, which has a cost for every next symbol."""

    languages: list[str]
    symbol_of: np.ndarray  # byte -> symbol; bytes unseen in fitting share symbol 0
    node_of: np.ndarray  # (symbols ** 3)
    row_of: np.ndarray  # (languages, nodes)
    bits: np.ndarray  # (rows * symbols)

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language needs for the whole text, worked through in bounded pieces."""
        symbols, total = len(np.unique(self.symbol_of)), np.zeros(len(self.languages))
        data = np.frombuffer(b"\n" * ORDER + text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
        for start in range(ORDER, len(data), PIECE):
            s = self.symbol_of[data[start - ORDER : start + PIECE]]
            nodes = self.node_of[(s[:-3] * symbols + s[1:-2]) * symbols + s[2:-1]]
            for lang, rows in enumerate(self.row_of):
                total[lang] += self.bits[rows[nodes] * symbols + s[3:]].sum(dtype=np.float64)
        return total


def count_contexts(labelled: DataFrame) -> DataFrame:
    """Count every run of four bytes per language: ``lang``, ``gram`` (the bytes as one number), ``n``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                data = np.frombuffer("".join("\n" * ORDER + t for t in texts).encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.int64)
                grams, n = np.unique((data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

    counted = labelled.select("lang", "text").where("lang is not null and text is not null and text <> ''")
    return counted.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit(labelled: DataFrame, documents_per_language: int = 1000, least_context: int = 4) -> ContextTrees:
    """Fit the context trees on ``labelled`` (``text``, ``lang``).

    About ``documents_per_language`` distinct texts of each language are drawn whole by a hash of the text,
    each once however many copies it has, which bounds what is counted and sent to the driver.  Contexts seen fewer than ``least_context`` times in
    all languages together are left to shorter ones.  Rows without text or language are not used.
    """
    usable = labelled.where("lang is not null and text is not null and text <> ''")
    distinct = usable.select("lang", F.xxhash64("text").alias("hash")).distinct()
    rates = distinct.groupBy("lang").agg((F.lit(float(documents_per_language)) / F.count(F.lit(1))).alias("rate"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("rate") * (1 << 20)
    sample = usable.select("lang", "text").join(F.broadcast(rates), "lang").where(drawn).select("lang", "text").distinct()
    return build_trees(count_contexts(sample).toPandas(), least_context)


def build_trees(counts: pd.DataFrame, least_context: int = 4) -> ContextTrees:
    """Turn counts of four-byte runs into costs (escape method C, no exclusion)."""
    languages = sorted(counts["lang"].unique())
    gram, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
    seen = np.unique(gram & 255)
    symbol_of = np.zeros(256, dtype=np.int64)
    symbol_of[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    digits = [symbol_of[(gram >> shift) & 255] for shift in (24, 16, 8, 0)]
    lang = np.searchsorted(languages, counts["lang"].to_numpy(str)) if languages else np.zeros(0, dtype=np.int64)

    # Shortest contexts first: each order starts from the costs of the context one byte shorter.
    bits = np.full((1, size), np.log2(256.0))
    node_of = np.zeros(1, dtype=np.int64)  # by the last k symbols; 0 is the context without any
    row_of = np.zeros((len(languages), 1), dtype=np.int64)
    for order in range(ORDER + 1):
        context = np.zeros(len(gram), dtype=np.int64)
        for d in digits[ORDER - order : ORDER]:
            context = context * size + d
        known, inverse = np.unique(context, return_inverse=True)
        enough = np.bincount(inverse, weights=n, minlength=len(known)) >= (least_context if order else 0)
        place, known = np.cumsum(enough) - 1, known[enough]
        rows = row_of[:, node_of[known % size ** max(0, order - 1)]]
        tables = [bits]
        for i in range(len(languages)):
            seen_here = (lang == i) & enough[inverse]
            own, at = np.unique(place[inverse[seen_here]], return_inverse=True)
            table = np.zeros((len(own), size))
            np.add.at(table, (at, digits[ORDER][seen_here]), n[seen_here])
            total, kinds = table.sum(axis=1, keepdims=True), (table > 0).sum(axis=1, keepdims=True)
            with np.errstate(divide="ignore"):
                cost = np.where(table > 0, -np.log2(table / (total + kinds)), bits[rows[i, own]] - np.log2(kinds / (total + kinds)))
            rows[i, own] = sum(map(len, tables)) + np.arange(len(own))
            tables.append(cost)
        longer = np.tile(node_of, size) if order else node_of.copy()
        longer[known] = row_of.shape[1] + np.arange(len(known))
        node_of, row_of, bits = longer, np.concatenate([row_of, rows], axis=1), np.concatenate(tables)
    return ContextTrees(languages, symbol_of, node_of.astype(np.int32), row_of.astype(np.int32), bits.astype(np.float32).ravel())


def predict(documents: DataFrame, trees: ContextTrees) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents, from their whole ``text`` alone.

    ``score`` is the chance of the predicted language, from 0 to 1, if all were equally likely before.
    Texts without any letter, empty and NULL texts are ``und`` with score 0, and so is every text if no
    language was fitted.  Columns of these two names in the input are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        fitted, rows = shared.value, []
        for text in texts:
            if text is None or not fitted.languages:
                rows.append((UNDETERMINED, 0.0))
                continue
            bits = fitted.code_lengths(text)
            winner = int(bits.argmin())
            rows.append((fitted.languages[winner], float(1 / np.exp2(bits[winner] - bits).sum())))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return documents.withColumn("_best", best(lettered)).withColumns(
        {"lang_pred": F.col("_best.lang_pred"), "score": F.col("_best.score")}
    ).drop("_best")
