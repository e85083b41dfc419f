"""Words of many texts at once, and 64-bit fingerprints of words and word windows.

A word is a run of characters other than the ASCII white space U+0020 and
U+0009 to U+000D. UTF-8 never uses those bytes inside another character, so
words are found in the raw bytes, for a whole record batch in a few array
operations. Equal words and windows always have equal fingerprints; different
ones share a fingerprint with probability about 2^-64.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
BLOCK = 1 << 18
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Words(NamedTuple):
    """``data`` holds the bytes of all texts; text i owns bytes ``text_at[i]:text_at[i+1]`` and words ``first[i]:first[i+1]``."""

    data: np.ndarray
    text_at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and each text's offset; a null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return held, at - at[0]


def split_words(texts: pa.Array, between: np.ndarray = IS_SPACE) -> Words:
    """The words of each text; ``between`` marks the bytes that separate words, ASCII white space by default."""
    data, at = text_bytes(texts)
    inside = ~between[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, at, start, end, np.searchsorted(start, at))


def _powers(base: int, n: int, known: dict[int, tuple[np.ndarray, np.ndarray]] = {}) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number modulo 2^64, and their inverses."""
    if base not in known or len(known[base][0]) < n:
        size = max(n, BLOCK) + 1
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, U)
            p[0] = 1
            both.append(np.cumprod(p, dtype=U))
        known[base] = (both[0], both[1])
    return known[base]


def _sums(values: np.ndarray, base: int) -> np.ndarray:
    """Prefix sums of values times the powers of ``base``."""
    out = np.zeros(len(values) + 1, U)
    np.cumsum(values * _powers(base, len(values))[0][: len(values)], out=out[1:])
    return out


def word_hashes(w: Words) -> np.ndarray:
    """A fingerprint of each word, from its bytes alone."""
    out, i = np.empty(len(w.start), U), 0
    while i < len(out):
        low = w.start[i]
        j = max(i + 1, int(np.searchsorted(w.end, low + BLOCK, "right")))
        sums = _sums(w.data[low : w.end[j - 1]].astype(U) + U(1), _BYTE_BASE)
        a, b = w.start[i:j] - low, w.end[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * _powers(_BYTE_BASE, len(sums))[1][a]
        i = j
    return mix(out)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint of each run of ``size`` consecutive words, over all texts in a row."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, U)
    out = np.empty(n, U)
    for i in range(0, n, BLOCK):
        m = min(BLOCK, n - i)
        sums = _sums(hashes[i : i + m + size - 1], _WORD_BASE)
        out[i : i + m] = (sums[size : size + m] - sums[:m]) * _powers(_WORD_BASE, m)[1][:m]
    return mix(out)


def span_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A fingerprint of each given run of words ``start[i]:end[i]``."""
    sums = _sums(hashes, _WORD_BASE)
    return mix((sums[end] - sums[start]) * _powers(_WORD_BASE, len(sums))[1][start])


def window_starts(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows that lie within one text, and the texts that own them."""
    count = np.maximum(np.diff(first) - size + 1, 0)
    owner = np.repeat(np.arange(len(count)), count)
    return np.arange(len(owner)) + np.repeat(first[:-1] - (np.cumsum(count) - count), count), owner
