"""Document fingerprints by winnowing: a few hashes per text that any long enough shared passage must share.

All runs of ``gram`` characters are hashed, and of every ``window`` neighbouring hashes the smallest is
kept, the rightmost one where several are equal.  Two texts that have ``gram + window - 1`` characters in a
row in common keep at least one common hash there; runs shorter than ``gram`` are never reported.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.hashing import BASE, INVERSE, mix, powers

GRAM, WINDOW = 20, 60
#: Windows worked through at once, which bounds the memory that a long text takes.
PIECE = 1 << 17
PLACES = np.uint64((1 << 20) - 1)

MARKS = "struct<hashes: array<long>, positions: array<long>>"


def gram_hashes(text: str, gram: int) -> np.ndarray:
    """One hash for every run of ``gram`` characters, from running sums over the text."""
    values = mix((np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * powers(len(values)))])
    return mix((sums[gram:] - sums[:-gram]) * powers(len(values), INVERSE)[: len(values) - gram + 1])


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes of a whole text and the character positions where their runs start, in order.

    A text shorter than ``gram`` is one run, and one with fewer runs than ``window`` is one window, so every
    text but an empty one has a hash.  NULL counts as empty.
    """
    if not text:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    gram = min(gram, len(text))
    window = min(window, len(text) - gram + 1)
    windows = len(text) - gram - window + 2
    hashes, positions, last = [], [], -1
    for start in range(0, windows, PIECE):
        found = gram_hashes(text[start : min(start + PIECE, windows) + window + gram - 2], gram)
        # The low bits fall from left to right, so that the smallest number is the rightmost smallest hash.
        least, width = (found & ~PLACES) | (PLACES - np.arange(len(found), dtype=np.uint64)), 1
        while width < window:
            step = min(width, window - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        kept = (PLACES - (least & PLACES)).astype(np.int64)
        kept = kept[np.diff(kept, prepend=last - start) > 0]
        if len(kept):
            hashes.append(found[kept])
            positions.append(kept + start)
            last = int(positions[-1][-1])
    return np.concatenate(hashes), np.concatenate(positions)


@lru_cache(maxsize=2)
def _remembered(text: str | None, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    return winnow(text, gram, window)


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """How much two fingerprints' hashes agree: 0 for nothing shared, 1 for the same hashes or none in both."""
    left, right = np.unique(left), np.unique(right)
    if not len(left) + len(right):
        return 1.0
    return 2 * len(np.intersect1d(left, right, assume_unique=True)) / (len(left) + len(right))


def _as_arrow(marks: Sequence[tuple[np.ndarray, np.ndarray]]) -> pa.StructArray:
    ends = np.cumsum([0, *(len(hashes) for hashes, _ in marks)]).astype(np.int32)
    columns = [np.concatenate([np.zeros(0, np.int64), *(m[i].view(np.int64) for m in marks)]) for i in (0, 1)]
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, c) for c in columns], ["hashes", "positions"])


def fingerprint(documents: DataFrame, text: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Add ``marks``, the kept hashes of each whole text and where they stand; no hashes for empty and NULL texts.

    A column called ``marks`` in the input is replaced.
    """

    @F.arrow_udf(MARKS)
    def to_marks(texts: pa.Array) -> pa.Array:
        return _as_arrow([winnow(t.as_py(), gram, window) for t in texts])

    return documents.withColumn("marks", to_marks(text))


def compare(
    documents: DataFrame, others: Sequence[str], text: str = "text", gram: int = GRAM, window: int = WINDOW
) -> DataFrame:
    """Fingerprint each row's ``text`` and the texts in the columns ``others``, and tell how alike they are.

    Adds ``marks`` (see :func:`fingerprint`) and, for each other column, ``<column>_marks`` and
    ``<column>_likeness`` from 0 to 1.  Columns of these names in the input are replaced.  A text that also
    occurred in the row before is not worked through again.
    """
    fields = ["marks " + MARKS, *(f"{c}_marks {MARKS}, {c}_likeness double" for c in others)]

    @F.arrow_udf(f"struct<{', '.join(fields)}>")
    def compared(own: pa.Array, *rest: pa.Array) -> pa.Array:
        rows = [[_remembered(t.as_py(), gram, window) for t in row] for row in zip(own, *rest)]
        marks = [row[0] for row in rows]
        columns, names = [_as_arrow(marks)], ["marks"]
        for i, name in enumerate(others):
            other = [row[i + 1] for row in rows]
            columns += [_as_arrow(other), pa.array([likeness(a[0], b[0]) for a, b in zip(marks, other)], pa.float64())]
            names += [f"{name}_marks", f"{name}_likeness"]
        return pa.StructArray.from_arrays(columns, names)

    added = documents.withColumn("_compared", compared(text, *others))
    names = ["marks", *(f"{c}_{what}" for c in others for what in ("marks", "likeness"))]
    return added.withColumns({n: F.col("_compared")[n] for n in names}).drop("_compared")
