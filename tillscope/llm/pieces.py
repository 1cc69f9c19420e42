"""SentencePiece encoding and decoding: one pass of an Aho-Corasick automaton drives a Viterbi search."""

from __future__ import annotations

import re
import string
from array import array
from functools import cache, lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CACHED_WORDS = 200_000
CACHED_PAIRS = 200_000
UNIGRAM, BPE = 1, 2
NORMAL, USER_DEFINED, BYTE = 1, 4, 6


class PieceTable:
    """The pieces of a SentencePiece model file, which are all that decoding needs."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2

        self.model = model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        self.prefix = SPACE if model.normalizer_spec.add_dummy_prefix else ""
        self.byte_ids = [i for i, p in enumerate(model.pieces) if p.type == BYTE]
        self.surface = [p.piece.replace(SPACE, " ").encode() if p.type in (NORMAL, USER_DEFINED) else b"" for p in model.pieces]
        for value, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([value])

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


class PieceModel(PieceTable):
    """A SentencePiece model file, unigram or BPE, with byte fallback for characters it doesn't know.

    The automaton reports every piece that ends at a position, by following its output links, and the
    search keeps the best way to reach that position.  For a unigram model the best way has the highest
    sum of scores.  A BPE model's scores only order its merges, so there a piece may follow another one
    only where merging would have kept the two apart; exactly one way to each position is left, which is
    the result of merging.
    """

    def __init__(self, model_file: str):
        super().__init__(model_file)
        model = self.model
        self.merges = model.trainer_spec.model_type == BPE
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == 2)
        self.scores = {p.piece: p.score for p in model.pieces if p.type in (NORMAL, USER_DEFINED)}
        self.automaton = ahocorasick.Automaton()
        for i, p in enumerate(model.pieces):
            if p.piece in self.scores and (not self.merges or self.merged(p.piece) == [p.piece]):
                self.automaton.add_word(p.piece, (len(p.piece), i, p.score, p.piece))
        self.automaton.make_automaton()
        self.unknown_score = min(self.scores.values()) - 10
        self.apart = lru_cache(CACHED_PAIRS)(lambda left, right: self.merged(left + right) == [left, right])
        # No piece spans these places, so what lies between them is encoded once and remembered.
        whole = any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in self.scores)
        marks = re.escape("".join(sorted(self.marks())))
        apart = f"{SPACE}*[{marks}]+|" if marks else ""
        self.words = re.compile("(?s).+" if whole else f"\n|{apart}{SPACE}*[^{SPACE}\n{marks}]+|{SPACE}+")
        self.known: dict[str, bytes] = {}

    def marks(self) -> set[str]:
        """Punctuation and all that pieces join with it; none if that includes letters."""
        joined = {frozenset(pair) for piece in self.scores for pair in zip(piece, piece[1:]) if SPACE not in pair}
        marks = set(string.punctuation)
        while more := {char for pair in joined if pair & marks for char in pair - marks}:
            marks |= more
        return set() if any(map(str.isalpha, marks)) else marks

    def merged(self, text: str) -> list[str]:
        """Merge neighbours by score, best first, as BPE is defined; for short strings."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(parts[i] + parts[i + 1], -np.inf), -i) for i in range(len(parts) - 1))
            if score == -np.inf:
                break
            parts[-at : -at + 2] = [parts[-at] + parts[-at + 1]]
        return parts

    def search(self, word: str) -> list[int]:
        """The ids of one word."""
        size, merges, apart = len(word), self.merges, self.apart
        best = [0.0] + [None] * size  # the best score with which a position is reached
        pieces = [""] + [None] * size  # the last piece on that way; none for an unknown character
        steps = [-1] + [self.unknown] * size  # its id
        reached = 0
        for last, (length, i, score, piece) in self.automaton.iter(word):
            while reached < last:  # positions where no piece ends are reached by their last character alone
                reached += 1
                if best[reached] is None:
                    best[reached], pieces[reached] = best[reached - 1] + self.unknown_score, ""
            end, start = last + 1, last + 1 - length
            total = best[start] + score
            if best[end] is not None and (merges or total <= best[end]):
                continue
            if merges and pieces[start] and not apart(pieces[start], piece):
                continue
            best[end], pieces[end], steps[end] = total, piece, i

        ids, end = [], size
        while end:
            if pieces[end]:
                ids.append(steps[end])
                end -= len(pieces[end])
            else:
                end -= 1
                unknown = reversed(word[end].encode("utf-8", "replace"))
                ids.extend([self.byte_ids[b] for b in unknown] if self.byte_ids else [self.unknown])
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        if not text:
            return np.zeros(0, np.int32)
        words = self.words.findall(self.prefix + text.replace(" ", SPACE))
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        ids = list(map(known.get, words))
        if None in ids:
            for word in {w for w, found in zip(words, ids) if found is None}:
                known[word] = array("i", self.search(word)).tobytes()
            ids = map(known.__getitem__, words)
        return np.frombuffer(b"".join(ids), np.int32)


@cache
def load(model_file: str) -> PieceModel:
    """One model per file and Python worker."""
    return PieceModel(model_file)


@cache
def load_table(model_file: str) -> PieceTable:
    """One table per file and Python worker."""
    return PieceTable(model_file)


def _encoded(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    ids = [model.encode(text.as_py()) for text in texts]  # one text at a time leaves Arrow's memory
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(ids) if ids else np.zeros(0, np.int32))


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids`` (array of int), the pieces of each whole ``text``; none for empty and NULL texts."""

    @F.arrow_udf("array<int>")
    def to_ids(texts: pa.Array) -> pa.Array:
        return _encoded(load(model_file), texts)

    return documents.withColumn("ids", to_ids(F.coalesce("text", F.lit(""))))


def encode_and_verify(documents: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids`` as :func:`encode` does, and ``restored``, whether decoding them gives the text back.

    Both happen in one Python worker per task, which holds one model.
    """

    @F.arrow_udf("struct<ids: array<int>, restored: boolean>")
    def to_ids(texts: pa.Array) -> pa.Array:
        model = load(model_file)
        ids = _encoded(model, texts)
        values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
        restored = [model.decode(values[a:b]) == text.as_py() for a, b, text in zip(ends, ends[1:], texts)]
        return pa.StructArray.from_arrays([ids, pa.array(restored, pa.bool_())], ["ids", "restored"])

    encoded = documents.withColumn("_encoded", to_ids(F.coalesce("text", F.lit(""))))
    return encoded.withColumns({"ids": F.col("_encoded.ids"), "restored": F.col("_encoded.restored")}).drop("_encoded")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``; empty for no or NULL ids.

    Decoding gives the encoded text back, except that U+2581, which the model uses for spaces, comes back
    as a space.
    """

    @F.pandas_udf("string")
    def to_text(ids: pd.Series) -> pd.Series:
        table = load_table(model_file)
        return pd.Series([table.decode(i) for i in ids], dtype=object)

    return encoded.withColumn("decoded", to_text(F.coalesce("ids", F.array().cast("array<int>"))))
