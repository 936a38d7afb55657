"""Vectorised word splitting and hashing over batches of text.

All text operators of this package see a batch as one run of UTF-8 bytes.
Words are found and hashed with array operations on those bytes, so the cost
is a few array passes per byte and no Python work per word. Word and window
names are 64-bit hashes; equal texts always get equal names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Multiplier of the rolling hash; odd, so it can be inverted modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20_240_229).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes that separate words: white space only, or everything but letters and digits.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NOT_ALPHANUMERIC = np.ones(256, dtype=bool)
NOT_ALPHANUMERIC[ord("0") : ord("9") + 1] = False
NOT_ALPHANUMERIC[ord("A") : ord("Z") + 1] = False
NOT_ALPHANUMERIC[ord("a") : ord("z") + 1] = False
NOT_ALPHANUMERIC[0x80:] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)``, kept for the next batch."""
    kept = _POWERS.get(int(base), np.zeros(0, np.uint64))
    if len(kept) < n:
        kept = np.full(max(n, 2 * len(kept)), base, dtype=np.uint64)
        kept[0] = 1
        np.multiply.accumulate(kept, out=kept)
        _POWERS[int(base)] = kept
    return kept[:n]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the ``n + 1`` offsets of its rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


class Words:
    """The words of a batch of texts.

    ``start`` and ``end`` are byte positions in ``raw``, ``name`` the 64-bit
    hash of each word, and ``first[i]:first[i + 1]`` the words of text ``i``.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = SPACE, lower: bool = False):
        self.raw, self.at = utf8(texts)
        inside = ~separators[self.raw]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        bounds = self.at[:-1][self.at[:-1] < len(self.raw)]
        opens[bounds] = inside[bounds]
        closes = np.ones(len(self.raw), dtype=bool)
        closes[:-1] = ~inside[1:]
        closes[bounds[bounds > 0] - 1] = True
        closes &= inside
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.at)
        self.name = span_names(_LOWER[self.raw] if lower else self.raw, self.start, self.end)

    def __len__(self) -> int:
        return len(self.start)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text in the batch."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def span_names(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit names of the byte spans ``raw[start:end]``, from one prefix sum over all bytes."""
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[raw] * _powers(_BASE, len(raw)), out=sums[1:])
    back = _powers(_BASE_INVERSE, len(raw) + 1)
    return mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def window_names(names: np.ndarray, width: int) -> np.ndarray:
    """Names of all runs of ``width`` consecutive entries, in order (ignores text borders)."""
    count = len(names) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        total *= _BASE
        total += names[k : k + count]
    return mix(total)


def window_starts(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions at which a window of ``width`` words fits into its text, and the text of each."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[:-1][text] + within, text


def spans_cover(n: int, start: np.ndarray, width: np.ndarray | int) -> np.ndarray:
    """Which of ``n`` positions lie in at least one span ``[start, start + width)``."""
    edge = np.bincount(start, minlength=n + 1)[: n + 1] - np.bincount(start + width, minlength=n + 1)[: n + 1]
    return np.cumsum(edge)[:n] > 0
