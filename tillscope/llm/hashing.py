"""Vectorised hashes of words, word sequences and near-identical lines."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

PIECE = 1 << 20
#: Odd, so that it has an inverse among 64-bit numbers.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
LOWER = bytes(range(256)).lower()  # of single bytes, so A-Z only


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(size: int, base: int = BASE) -> np.ndarray:
    """``base`` to the power 0, 1, ... in 64-bit arithmetic; tables grow by doubling and are shared."""
    return _powers(1 << max(12, size.bit_length()), base)[:size]


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per blank-separated word; works in bounded pieces that end between words."""
    hashes, start = [], 0
    while start < len(data):
        end = start + PIECE
        while end < len(data) and not BLANK[data[end]]:
            end += 1
        part = np.frombuffer(data[start:end], np.uint8)
        start = end
        edges = np.flatnonzero(np.diff(BLANK[part], prepend=True, append=True))
        first, last = edges[::2], edges[1::2]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[part] * powers(len(part)))])
        hashes.append(mix((sums[last] - sums[first]) * powers(len(part), INVERSE)[first]))
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """The sorted, distinct hashes of all runs of ``size`` words, lower-casing A-Z only.

    A text with fewer words gives its whole sequence as one; a text without words gives none.
    """
    words = word_hashes((text or "").encode("utf-8", "replace").translate(LOWER))
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, np.uint64(size))
    for k, factor in enumerate(powers(size + 1)[1:]):
        total += words[k : len(words) - size + 1 + k] * factor
    return np.unique(mix(total))


def deletions(line: str) -> np.ndarray:
    """Hashes of the line with one character left out, for each character in turn, and last of the line itself."""
    values = mix(np.frombuffer(line.encode("utf-32-le", "replace"), "<u4").astype(np.uint64) + np.uint64(1))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * powers(len(values)))])
    without = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(INVERSE)
    lengths = np.full(len(values) + 1, np.uint64(max(0, len(values) - 1)))
    lengths[-1] = len(values)
    return mix(np.concatenate([without, sums[-1:]]) + lengths * np.uint64(BASE))
