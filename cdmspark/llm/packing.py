"""Packing documents into token sequences of one length with next to no padding.

Bounded-space online packing: every partition keeps a fixed number of open windows. A document
goes to the open window it fits best; when it fits none, the fullest window is topped up with the
document's head and emitted, and the rest of the document is placed again. When the partition
ends, the windows still open are merged into full ones. What is left then, less than one window,
is cut at powers of two, lengths that need no padding. Nothing is shuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .bpe import WordBpe, text_blocks

OPEN_WINDOWS = 32
Piece = tuple[object, int, np.ndarray, int]  # document, its ids before, ids, its number of ids


class LibraryBpe(WordBpe):
    """The same encoder, with words merged by the ``tokenizers`` library, which is faster."""

    def __init__(self, spec: str):
        super().__init__(spec)
        self.model = Tokenizer.from_str(spec).model

    def merge(self, word: str) -> list[int]:
        if not (word.isascii() and word.isalpha()):  # these letters are their own symbols
            word = "".join([self.symbols[b] for b in word.encode()])
        return [t.id for t in self.model.tokenize(word)]


@functools.lru_cache(maxsize=1)
def load(spec: str) -> LibraryBpe:
    return LibraryBpe(spec)


class Packer:
    """Packs pieces of documents into sequences of ``size`` ids, handing each on to ``emit``."""

    def __init__(self, size: int, emit: Callable[[list[Piece]], None], windows: int = OPEN_WINDOWS):
        self.size, self.emit, self.limit = size, emit, windows
        self.open: list[tuple[int, list[Piece]]] = []  # room left, pieces

    def add(self, doc: object, ids: np.ndarray) -> None:
        at, total = 0, len(ids)
        while at < total:
            rest = total - at
            if rest >= self.size:
                self.emit([(doc, at, ids[at:at + self.size], total)])
                at += self.size
                continue
            fits = [(room, i) for i, (room, _) in enumerate(self.open) if room >= rest]
            if fits:
                room, i = min(fits)
            elif len(self.open) < self.limit:
                room, i = self.size, len(self.open)
                self.open.append((room, []))
            else:
                room, i = min((room, i) for i, (room, _) in enumerate(self.open))
            take = min(room, rest)
            pieces = self.open[i][1]
            pieces.append((doc, at, ids[at:at + take], total))
            at += take
            if take == room:
                self.emit(pieces)
                self.open.pop(i)
            else:
                self.open[i] = (room - take, pieces)

    def finish(self) -> None:
        """Merge what is open into full sequences, and the last of it into powers of two."""
        left = sum(self.size - room for room, _ in self.open)
        full, pieces, room = [], [], min(self.size, 1 << max(left, 1).bit_length() - 1)
        for doc, start, ids, total in (p for _, window in sorted(self.open, key=lambda w: w[0])
                                       for p in window):
            at = 0
            while at < len(ids):
                take = min(room, len(ids) - at)
                pieces.append((doc, start + at, ids[at:at + take], total))
                at, room, left = at + take, room - take, left - take
                if not room:
                    full.append(pieces)
                    pieces, room = [], min(self.size, 1 << max(left, 1).bit_length() - 1)
        self.open = []
        for sequence in full:
            self.emit(sequence)


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids`` (packed little-endian 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` (the piece's place in its sequence).

    ``vocabulary`` is the text of the vocabulary file, ``size`` a power of two, and ``end_id``
    follows every document. A null or empty text is that id alone. Repeated rows and rows
    without an id are packed like any other; further columns are not read.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("size must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    two = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = two.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, rows, id_type = load(shared.value), [], None
        first, made = TaskContext.get().partitionId() << 33, 0

        def emit(pieces: list[Piece]) -> None:
            nonlocal made
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total,
                             first + made, offset))
                offset += len(ids)
            made += 1

        def drain() -> pa.RecordBatch:
            cols = list(zip(*rows)) or [()] * 7
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(cols, types)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        packer, end = Packer(size, emit), np.array([end_id], np.int32)
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for part, texts in text_blocks(batch):
                for doc, text in zip(part.column("doc_id").to_pylist(), texts):
                    packer.add(doc, np.concatenate([bpe.encode(text), end]))
                if len(rows) >= 1000:
                    yield drain()
        packer.finish()
        if rows:
            yield drain()

    return two.mapInArrow(pack, f"doc_id {kind}, start long, length long, ids binary, "
                                "doc_tokens long, sequence_id long, offset long")
