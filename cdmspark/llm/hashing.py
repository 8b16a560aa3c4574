"""Hashes of word sequences as numpy arrays, for fingerprints and minimisers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh64_intdigest


def gram_hashes(words: Sequence[bytes | str], width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive words, in order."""
    if len(words) < width:
        return np.empty(0, np.uint64)
    return run_hashes(word_hashes(words), width)


def word_hashes(words: Sequence[bytes | str]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(own: np.ndarray, width: int) -> np.ndarray:
    """The same from the words' own hashes."""
    n = max(0, len(own) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += own[i:i + n]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def sliding_min(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` consecutive values, by doubling."""
    if len(values) < span:
        return values[:0]
    have = 1
    while have * 2 <= span:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    rest = span - have
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values
