"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases of a few code points, these into phrases of phrases, and so on up to
one phrase that covers the text. Deterministic coin tossing decides where phrases begin: it breaks
the symmetry of neighbouring names by looking at a few names to the left only. So wherever a
passage stands, its interior falls into the same phrases with the same names.

A fingerprint is the name of the topmost phrase, which tells texts apart, followed by a sketch of
the phrases below: the smallest of their hashes, by which two fingerprints estimate how many
phrases their texts share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 17   # code points that are parsed at once, but for longer texts
LONG_LEVEL = 3    # phrases from this level on (some 15 code points) come first in a sketch
ODD = np.uint64(0x9E3779B97F4A7C15)
OTHER_ODD = np.uint64(0xD6E8FEB86659FD93)

# Smallest of the colours 0, 1 and 2 that neither neighbour has, by left + 8 * right neighbour.
FREE_COLOUR = np.array([min({0, 1, 2} - {left, right}) for right in range(8) for left in range(8)],
                       np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(32))) * OTHER_ODD
    x = (x ^ (x >> np.uint64(29))) * ODD
    return x ^ (x >> np.uint64(32))


def coin_tosses(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A colour from 0 to 2 for each name, unlike its neighbours'. Each toss replaces a value by
    the place and value of the lowest bit in which it differs from its left neighbour; four tosses
    leave six values. ``first`` holds the places where texts begin."""
    value = names
    for _ in range(4):
        differs = value.copy()
        differs[1:] ^= value[:-1]
        differs[first] = 1
        low = np.bitwise_count((differs & -differs) - value.dtype.type(1))
        value = 2 * low + ((value >> low) & value.dtype.type(1)).astype(np.uint8)
    # Reduced to three colours; a text's first and last name have a neighbour of no colour (7).
    begins = np.zeros(len(names) + 1, bool)
    begins[first] = begins[-1] = True
    around = np.full(len(names) + 2, 7, np.uint8)
    for colour in (5, 4, 3):
        around[1:-1] = value
        at = np.flatnonzero(value == colour)
        left, right = around[at] | 7 * begins[at], around[at + 2] | 7 * begins[at + 1]
        value[at] = FREE_COLOUR[left + 8 * right]
    return value


def joined_runs(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal neighbours within a text become one name that tells their number."""
    new = np.ones(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    new[first] = True
    if new.all():
        return names, first
    at = np.flatnonzero(new)
    size = np.diff(at, append=len(names)).astype(np.uint64)
    names = names[at]
    names[size > 1] = mixed(names[size > 1] + ODD * size[size > 1])
    return names, np.searchsorted(at, first)


def phrase_names(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level up: names of the phrases, and the places where texts begin among them. A phrase
    starts where a text does and at each highest colour that has two names to its left and one to
    its right, so a level has at most half the names of the one below."""
    colour = coin_tosses(names, first)
    start = np.zeros(len(names), bool)
    start[1:-1] = (colour[1:-1] > colour[:-2]) & (colour[1:-1] > colour[2:])
    start[first - 1] = False
    start[np.minimum(first + 1, len(names) - 1)] = False
    start[-1] = False
    start[first] = True
    at = np.flatnonzero(start)
    size = np.diff(at, append=len(names))
    phrases = mixed(names[at])
    for i in range(1, size.max()):
        longer = np.flatnonzero(size > i)
        phrases[longer] = mixed(phrases[longer] * ODD + names[at[longer] + i])
    return phrases, np.searchsorted(at, first)


def parse(texts: list[str], size: int) -> list[bytes]:
    """Fingerprint of each text: eight bytes of the top phrase's name, then up to ``size`` hashes
    of four bytes. An empty text has an empty sketch."""
    length = np.array([len(t) for t in texts])
    out = [bytes(8)] * len(texts)
    own = np.flatnonzero(length)  # which text each parsed one is
    if not len(own):
        return out
    names = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    first = np.cumsum(length[own]) - length[own]
    top, found, level = np.zeros(len(texts), np.uint64), [], 0
    while len(own):
        level += 1
        names, first = phrase_names(*joined_runs(names, first))
        count = np.diff(first, append=len(names))
        # Two leading bits put long phrases before short ones, so only short texts show the latter.
        rank = np.uint64(max(0, LONG_LEVEL - level) << 30) | (names >> np.uint64(34))
        found.append((np.repeat(own, count).astype(np.uint64) << np.uint64(32)) | rank)
        done = count == 1
        top[own[done]] = names[first[done]]
        names = names[np.repeat(~done, count)]
        own, count = own[~done], count[~done]
        first = np.cumsum(count) - count
    hashes = np.sort(np.concatenate(found))
    hashes = hashes[np.diff(hashes, prepend=hashes[0] - np.uint64(1)) != 0]
    begin = np.searchsorted(hashes, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    sketch = hashes.astype(">u4")
    for i, name in enumerate(top.astype(">u8")):
        out[i] = name.tobytes() + sketch[begin[i]:min(begin[i + 1], begin[i] + size)].tobytes()
    return out


def blocks(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in order, a limited number of code points at a time."""
    block, held = [], 0
    for text in texts:
        if block and held + len(text) > BLOCK:
            yield block
            block, held = [], 0
        block.append(text)
        held += len(text)
    yield block


def fingerprint(text: Column, size: int = 64) -> Column:
    """Fingerprint of each whole text, as binary; equal texts have equal ones. Null counts as
    empty. ``size`` limits the hashes of the sketch, which estimates likeness within about
    ``1 / sqrt(size)``."""

    @F.pandas_udf("binary")
    def parsed(texts: pd.Series) -> pd.Series:
        return pd.Series([f for block in blocks(texts) for f in parse(block, size)], dtype=object)

    return parsed(F.coalesce(text, F.lit("")))


def shared_phrases(one: bytes, other: bytes) -> float:
    """Share of phrases that two texts have in common, by their fingerprints, from 0 to 1."""
    if one == other:
        return 1.0
    a, b = ({f[i:i + 4] for i in range(8, len(f), 4)} for f in (one, other))
    size = max(len(a), len(b))
    smallest = sorted(a | b)[:size]
    return sum(h in a and h in b for h in smallest) / size if size else 0.0


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common phrases of two fingerprints of one ``size``; 1 if they are equal,
    0 where one is null."""

    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([0.0 if x is None or y is None else shared_phrases(x, y)
                          for x, y in zip(a, b)], dtype=float)

    return compared(one, other)


def document_fingerprints(docs: DataFrame, size: int = 64, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs``, the fingerprint in hexadecimal digits.
    Repeated rows come out alike, rows without an id stay. Further columns are not read."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.lower(F.hex(fingerprint(F.col(text_col), size))).alias("fingerprint"))
