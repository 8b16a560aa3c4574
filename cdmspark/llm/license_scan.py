"""Finding license notices in documents, also with words changed, added or left out.

Templates and documents are read as sequences of lower-case words. An inverted index holds
fingerprints of the templates: hashes of runs of words, winnowed so that every long enough stretch of
a template keeps one. Where a document shares a fingerprint with a template, the two are aligned
within a band around that place, which tells how much of the template each span of words holds.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import text_blocks
from .hashing import gram_hashes, run_hashes, word_hashes

ADDED = 12  # words that a notice may hold besides those of a short template
_WORD = re.compile(r"[^\W_]+")

# Usual short notices and grant paragraphs, by SPDX identifier; one license may have several.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",),
    "GPL-2.0": (
        "licensed under the GNU General Public License, version 2.",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 2 of the License",
    ),
    "GPL-3.0": (
        "licensed under the GNU General Public License, version 3.",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "LGPL-2.1": (
        "under the terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation, either version 2.1 of the License",
    ),
    "LGPL-3.0": (
        "under the terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ),
    "AGPL-3.0": (
        "under the terms of the GNU Affero General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
}


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def unbridged(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans ``(matched, first, end)`` that don't hold two others side by side."""
    spans = sorted(spans, key=lambda s: s[1])
    starts = [first for _, first, _ in spans]
    nearest = list(accumulate((end for *_, end in reversed(spans)), min))[::-1] + [math.inf]

    def next_end(at: float) -> float:
        return nearest[bisect_left(starts, at)]

    return [s for s in spans if next_end(next_end(s[1])) > s[2]]


def winnowed(words: Sequence[str], run: int, window: int) -> dict[int, int]:
    """Hash and place of the smallest of each ``window`` successive runs of ``run`` words."""
    hashes = gram_hashes(words, run).tolist()
    kept = {}
    for at in range(max(1, len(hashes) - window + 1)):
        place = min(range(at, min(at + window, len(hashes))), key=lambda i: (hashes[i], -i))
        kept[hashes[place]] = place
    return kept


def bands_of(size: int, need: int, added: int) -> list[int]:
    """Words added before a word hold it back in the template, words left out bring it forward."""
    spans = [(max(0, i - added), min(size, i + size - need + 1)) for i in range(size + added)]
    return [(1 << high) - (1 << low) for low, high in spans]


class Template(NamedTuple):
    license: str
    size: int
    need: int  # words that a notice holds at least
    added: int  # words that it may hold besides
    places: dict[str, int]  # a bit for each place of a word
    bands: list[int]  # places that the word at each offset of a notice can stand for

    def spans(self, words: Sequence[str], start: int) -> list[tuple[int, int, int]]:
        """``(matched, first, end)`` of the shortest spans that hold enough of the template, for
        each end and number of matched words; ``words`` begin at ``start`` of their text. A span
        that takes its words from two notices is none."""
        masks = [self.places.get(w, 0) for w in words]
        known = list(accumulate(map(bool, masks), initial=0))
        every = (1 << self.size) - 1
        latest = {}
        for first, mask in enumerate(masks):
            stop = min(first + self.size + self.added, len(masks))
            if not mask or known[stop] - known[first] < self.need:
                continue
            row, matched = every, 0  # zero bits count the longest common subsequence
            for at in range(first, stop):
                if hit := row & masks[at] & self.bands[at - first]:
                    row = (row + hit | row - hit) & every
                    if self.size - row.bit_count() > matched:
                        matched += 1
                        if matched >= self.need:
                            latest[matched, at + 1] = first
        found = [(matched, start + first, start + end) for (matched, end), first in latest.items()]
        return unbridged(found) if 2 * self.need > self.size else found


class Scanner:
    def __init__(self, templates: Mapping[str, tuple[str, ...]], coverage: float, added: float):
        self.templates: list[Template] = []
        # For each length of runs: the templates and places of every fingerprint.
        self.index: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for name, text in ((name, t) for name, texts in templates.items() for t in texts):
            words, places = words_of(text), defaultdict(int)
            for i, word in enumerate(words):
                places[word] |= 1 << i
            need = max(1, math.ceil(coverage * len(words)))
            # However the words left out lie, a stretch of this length stays whole. It holds a full
            # window of runs, and so a fingerprint.
            whole = max(1, need // (len(words) - need + 1))
            run = min(whole, 1 + whole // 2)
            for fingerprint, place in winnowed(words, run, whole - run + 1).items():
                self.index[run][fingerprint].append((len(self.templates), place))
            most = max(ADDED, int(added * len(words)))
            self.templates.append(Template(name, len(words), need, most, dict(places),
                                           bands_of(len(words), need, most)))
        vocabulary = sorted({w for t in self.templates for w in t.places})
        self.known = {w: i + 1 for i, w in enumerate(vocabulary)}
        self.hashes = np.append(np.uint64(0), word_hashes(vocabulary))
        self.fingerprints = {run: np.array(sorted(found), np.uint64) for run, found in self.index.items()}
        self.index = {run: dict(found) for run, found in self.index.items()}

    def shared(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Templates that share a fingerprint with the words, and where they would begin."""
        known = np.fromiter(map(self.known.get, words, repeat(0)), np.int64, len(words))
        own = self.hashes[known]  # other words are in no template, so their hash does not matter
        for run, index in self.index.items():
            hashes, fingerprints = run_hashes(own, run), self.fingerprints[run]
            near = np.minimum(np.searchsorted(fingerprints, hashes), len(fingerprints) - 1)
            for at in np.flatnonzero(fingerprints[near] == hashes).tolist():
                for template, place in index[int(hashes[at])]:
                    yield template, at - place

    def candidates(self, words: list[str]) -> Iterator[tuple[Template, int, int]]:
        """Templates with the ranges of words that may hold them."""
        ranges: dict[int, list[list[int]]] = defaultdict(list)
        for i, begin in sorted(self.shared(words)):
            size, need, added = self.templates[i][1:4]
            start, end, own = max(0, begin - added), begin + 2 * size - need + added, ranges[i]
            if own and start <= own[-1][1]:
                own[-1][1] = end
            else:
                own.append([start, end])
        for i, own in ranges.items():
            for start, end in own:
                yield self.templates[i], start, end

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """``(license, coverage, start, end)`` of each notice, with character places; of notices
        that overlap, the best covered one, and of those the one with most words of its template
        less the words added."""
        words = words_of(text)
        found = [(matched / template.size, matched, template.license, first, end)
                 for template, start, stop in self.candidates(words)
                 for matched, first, end in template.spans(words[start:stop], start)]
        kept: list[tuple] = []
        for f in sorted(found, key=lambda f: (-f[0], f[4] - f[3] - 2 * f[1], f[3], f[2])):
            if all(f[4] <= k[3] or f[3] >= k[4] for k in kept):
                kept.append(f)
        if not kept:
            return []
        spans = [m.span() for m in _WORD.finditer(text)]
        if len(spans) != len(words):  # lower-casing has split a word of this text
            spans = [m.span() for m in _WORD.finditer(text.lower())]
        return [(name, covered, spans[first][0], spans[end - 1][1])
                for covered, _, name, first, end in sorted(kept, key=lambda k: k[3])]


def scan_licenses(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES,
                  coverage: float = 0.8, added: float = 1.0, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per notice found: ``(doc_id, license, coverage, start, end, notice)``.

    ``coverage`` is the share of the template's words found in order; a notice needs that much. It
    may hold ``added`` times as many other words besides, or 12 if that is more.
    ``start`` and ``end`` are character places in the text, ``notice`` what lies between. A null
    or empty text has no notices. Repeated rows are scanned one by one; further columns are not
    read. ``templates`` are held in every worker.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Scanner(templates, coverage, added))

    def scan(batches):
        for batch in batches:
            for part, texts in text_blocks(batch):
                found = [(i, *f, t[f[2]:f[3]]) for i, t in enumerate(texts)
                         for f in shared.value.scan(t)]
                if found:
                    at, *columns = zip(*found)
                    kinds = [pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(at)),
                         *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                        ["doc_id", "license", "coverage", "start", "end", "notice"])

    two = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = two.schema["doc_id"].dataType.simpleString()
    return two.mapInArrow(scan, f"doc_id {kind}, license string, coverage double, start long, "
                                "end long, notice string")
