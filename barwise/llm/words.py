"""Words of whole texts and their hashes, shared by the text operators.

A word is a run of characters other than the six ASCII white-space characters, which is what
``bytes.split`` yields. Hashes of words and of word windows come from prefix sums of one polynomial, so a
text costs a few NumPy passes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, functions as F

WORD = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_GAP = np.zeros(256, bool)
_GAP[[32, 9, 10, 11, 12, 13]] = True
_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


class Memo(dict):
    """Results of a function by argument, emptied when ``limit`` are held; long arguments are not kept."""

    def __init__(self, function: Callable, limit: int = 500_000, longest: int = 64):
        super().__init__()
        self.function, self.limit, self.longest = function, limit, longest

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2^64."""
    if len(_tables[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(max(n, 1 << 16), base, np.uint64)
            factors[0] = 1
            _tables[k] = np.cumprod(factors)
    return _tables[0][:n], _tables[1][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for every span; equal spans give equal hashes wherever they stand."""
    powers, inverses = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * powers[:-1], out=sums[1:])
    mixed = (sums[ends] - sums[starts]) * inverses[starts]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end."""
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = _GAP[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, block: int = 1 << 20) -> np.ndarray:
    """One hash per word, worked out in blocks that end at white space so that long texts need little memory."""
    starts, ends = word_bounds(data)
    values = np.frombuffer(data, np.uint8).astype(np.uint16) + 1
    hashes, first = [], 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + block, "right")))
        begin, end = starts[first], ends[last - 1]
        hashes.append(span_hashes(values[begin:end], starts[first:last] - begin, ends[first:last] - begin))
        first = last
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; none if there are fewer words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    starts = np.arange(n)
    return span_hashes(hashes, starts, starts + length)


def encoded(texts) -> Iterator[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    for text in texts:
        yield text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
