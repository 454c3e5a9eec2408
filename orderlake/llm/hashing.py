"""Hashes of words and of every run of a fixed number of words, in numpy."""

from __future__ import annotations

import numpy as np
import xxhash

from orderlake.llm.memory import remember

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_seen = _WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word; recent words are remembered, up to a quarter of a million or so."""
    remember(_seen)
    if len(_seen) > 250_000:
        _seen.clear()
    return np.fromiter(map(_seen.__getitem__, words), np.uint64, len(words))


def _power_table(length: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] < length:
        steps = np.empty((2, 2 * length), np.uint64)
        steps[0], steps[1] = _BASE, pow(_BASE, -1, 2**64)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of every run of ``size`` items, from running sums; empty if there are fewer items."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    powers = _power_table(len(hashes))
    sums = np.cumsum(hashes * powers[0, : len(hashes)], dtype=np.uint64)
    runs = sums[size - 1 :].copy()
    runs[1:] -= sums[:-size]
    runs *= powers[1, : len(runs)]
    runs ^= runs >> np.uint64(31)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    return runs ^ (runs >> np.uint64(29))


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbouring values."""
    count, span = len(values) - size + 1, 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:count], values[size - span : size - span + count])


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` items lie in a run of ``size`` items that begins at one of ``starts``."""
    edges = np.bincount(starts, minlength=length + 1) - np.bincount(starts + size, minlength=length + 1)
    return np.cumsum(edges[:length]) > 0
