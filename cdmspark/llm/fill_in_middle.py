"""Fill-in-the-middle training texts: a part of each document moves behind the rest, so that a
model learns to write what belongs between two given parts.

A text is a row of units (code points, or the matches of a pattern). Two ranks, drawn from a digest
of the document's id, say between which units it is cut. An indexable skip list finds the places:
each lane joins sixteen nodes of the one below and carries how many units and how many code points
they hold, so adding up widths on the way down gives the exact offset of any rank.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEP = 16  # nodes of one lane that a node of the next lane spans


@dataclass(frozen=True)
class Marks:
    """Texts that open the parts of an arranged document. A text that holds one stays plain."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        marks = (self.prefix, self.suffix, self.middle)
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                overlap = any(a.endswith(b[:n]) for n in range(1, len(b)))
                if not a or overlap or (i != j and b in a):
                    raise ValueError(f"an end of {a!r} could be read as a part of {b!r}")


class SkipList:
    """Units of a text with their lengths in code points, found by rank."""

    def __init__(self, lengths: np.ndarray):
        self.lanes = [(np.ones(len(lengths), np.int64), lengths)]
        while len(lengths) > STEP:
            starts = np.arange(0, len(lengths), STEP)
            units, lengths = (np.add.reduceat(widths, starts) for widths in self.lanes[-1])
            self.lanes.append((units, lengths))

    def offset(self, rank: int) -> int:
        """Code points before the unit of that rank, counted from 0."""
        node = units = chars = 0
        for unit_widths, char_widths in reversed(self.lanes):
            node *= STEP
            while node < len(unit_widths) and units + unit_widths[node] <= rank:
                units += unit_widths[node]
                chars += char_widths[node]
                node += 1
        return int(chars)


def unit_lengths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """Code points of each unit. What no match covers belongs to the unit before it, at the start
    of the text to the first; without a match the text is one unit."""
    if unit is None:
        return np.ones(len(text), np.int64)
    starts = [m.start() for m in unit.finditer(text) if m.group()]
    return np.diff([0, *starts[1:], len(text)]) if text else np.empty(0, np.int64)


def arrange(doc_id: str, text: str, unit: re.Pattern | None, marks: Marks, seed: int,
            arranged: int, suffix_first: int) -> tuple:
    """``(units, form, prefix_chars, middle_chars, output)`` of one document."""
    lengths = unit_lengths(text, unit)
    n = len(lengths)
    digest = sha256(f"{seed}:{doc_id}".encode()).digest()
    one, two, chosen, order = (int.from_bytes(digest[i:i + 4]) for i in (0, 4, 8, 12))
    held = any(m in text for m in (marks.prefix, marks.suffix, marks.middle))
    if not text or held or chosen % 100 >= arranged:
        return n, "plain", None, None, text
    units = SkipList(lengths)
    a, b = (units.offset(rank) for rank in sorted((one % (n + 1), two % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        parts = (marks.suffix, suffix, marks.prefix, prefix, marks.middle, middle)
        return n, "spm", a, b - a, "".join(parts)
    parts = (marks.prefix, prefix, marks.suffix, suffix, marks.middle, middle)
    return n, "psm", a, b - a, "".join(parts)


def fill_in_middle(docs: DataFrame, unit: str | None = None, marks: Marks = Marks(),
                   seed: int = 1, arranged: int = 90, suffix_first: int = 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for every row of ``docs``.

    ``arranged`` percent of the documents are cut, ``suffix_first`` percent of these start with
    their suffix (form ``spm``, else ``psm``); the others stay ``plain``, as do empty texts and ones
    that hold a mark. ``unit`` is a pattern whose matches are never cut; without it every code
    point is a unit, and ``n`` counts the units. A null text counts as empty, a missing id as an
    empty one. Rows that repeat an id are cut by the same draws, repeated rows come out alike.
    Further columns are not read.
    """
    pattern = re.compile(unit) if unit else None

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def arranged_text(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [arrange(i, t, pattern, marks, seed, arranged, suffix_first)
                for i, t in zip(ids, texts)]
        names = ["n", "form", "prefix_chars", "middle_chars", "output"]
        return pd.DataFrame(rows, columns=names).astype(
            {"prefix_chars": "Int64", "middle_chars": "Int64"})

    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    found = arranged_text(key, F.coalesce(F.col(text_col), F.lit("")))
    return (docs.select(F.col(id_col).alias("doc_id"), found.alias("found"))
            .select("doc_id", "found.*"))


def restored_text(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that an ``output`` of that ``form`` was made of."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), start, -1)

    middle = F.substring_index(output, marks.middle, -1)
    return (F.when(form == "psm", F.concat(between(marks.prefix, marks.suffix), middle,
                                           between(marks.suffix, marks.middle)))
            .when(form == "spm", F.concat(between(marks.prefix, marks.middle), middle,
                                          between(marks.suffix, marks.prefix)))
            .otherwise(output))
