"""Removing passages that a document with a smaller id already holds.

A passage repeats when a window of ``window`` consecutive words does. Each window has a minimiser,
the smallest hash among its short word runs, so equal windows have equal minimisers. Consecutive
windows of a document that share one travel as one packed string to the minimiser's bucket, where
sorting brings equal windows together.

Two bitmaps of fixed size spare most of that traffic. One marks minimisers that occur in more
than one document; no other can repeat. The other marks those in very many places, as in
boilerplate or a line on every page of a book. Windows of these are counted by a 128-bit digest
each, which combines before the shuffle, so that no bucket grows with the most common passage. The
repeated digests then go to the windows rather than the windows to them; where they are too many for
that, the windows of a frequent one are dealt over several tasks. A chance hit in a bitmap sends a
window the longer or the other way and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ..operators.lineage import materialize
from ..operators.skew import spread_join
from .bpe import text_blocks
from .hashing import gram_hashes, sliding_min

MINIMISER_WORDS = 8
BITMAP_BITS = 1 << 27
DIGEST_ROWS = 1 << 14  # windows that leave a worker together
BROADCAST_ROWS = 500_000  # repeated digests that every executor can hold: about 50 MB
CHUNK_BITS = 1 << 15  # of one bitmap that Spark's bitmap functions make


def minimisers(words: list[bytes], window: int) -> np.ndarray:
    """The minimiser of each window of a document, as signed longs."""
    width = min(MINIMISER_WORDS, window)
    return sliding_min(gram_hashes(words, width), window - width + 1).view(np.int64)


def runs(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(first, end, value)`` of each run of equal neighbours."""
    if len(values):
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        yield from zip(cuts, cuts[1:], values[cuts[:-1]].tolist())


def bucket_load(values: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct minimisers of a document, and how much each adds to its bucket: one for every
    ``longest`` windows of a run, begun ones included."""
    cuts = np.flatnonzero(np.diff(values, prepend=~values[:1]))
    sizes = -(-np.diff(cuts, append=len(values)) // longest)
    own, at = np.unique(values[cuts], return_inverse=True)
    return own, np.bincount(at, sizes, len(own)).astype(np.int64)


def bitmap(values: DataFrame) -> np.ndarray:
    """Bits set at the lowest bits of each ``minimiser``: 16 MB, whatever the number of rows."""
    slot = F.col("minimiser").bitwiseAND(BITMAP_BITS - 1)
    chunks = (values.select(slot.alias("slot")).select(
        F.expr(f"slot div {CHUNK_BITS}").alias("chunk"), (F.col("slot") % CHUNK_BITS).alias("at"))
        .groupBy("chunk").agg(F.bitmap_construct_agg("at").alias("bits")))
    out = np.zeros((BITMAP_BITS // CHUNK_BITS, CHUNK_BITS // 8), np.uint8)
    for row in chunks.collect():
        out[row.chunk] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def marked(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    slot = values & (BITMAP_BITS - 1)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def spans(start: int, hits: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """Word ranges that the windows marked in ``hits`` cover; the first begins at ``start``."""
    for a, b, hit in runs(hits.astype(np.int8)):
        if hit:
            yield start + a, start + b - 1 + window


def window_texts(packed: bytes, window: int) -> list[bytes]:
    gaps = np.flatnonzero(np.frombuffer(packed, np.uint8) == 32)
    return [packed[a:b] for a, b in zip([0, *(gaps + 1).tolist()],
                                        [*gaps.tolist(), len(packed)][window - 1:])]


def repeats_in_bucket(rows: list[tuple[int, int, int, bytes]],
                      window: int) -> Iterator[tuple[int, int, int, int]]:
    """``(doc_id, text_id, from, to)`` of the repeated words among the packed strings
    ``(doc_id, text_id, start, packed)`` of one minimiser."""
    holder: dict[bytes, int] = {}
    for doc, _, _, packed in rows:
        holder[packed] = min(doc, holder.get(packed, doc))
    windows, first = [], {}
    for packed, doc in holder.items():
        texts = window_texts(packed, window)
        first[packed] = own = np.empty(len(texts), np.int64)
        windows += [(text, doc, at, own) for at, text in enumerate(texts)]
    # Sorted, equal windows stand together, that of the smallest document first.
    windows.sort(key=itemgetter(0, 1))
    for _, equal in groupby(windows, itemgetter(0)):
        _, least, at, own = next(equal)
        own[at] = least
        for _, _, at, own in equal:
            own[at] = least
    for doc, text_id, start, packed in rows:
        for a, b in spans(start, first[packed] < doc, window):
            yield doc, text_id, a, b


def repeated_passages(docs: DataFrame, window: int, crowd: int) -> DataFrame:
    """``(doc_id, text_id, from, to)``: word ranges to remove from ``(doc_id, text_id, text)``.
    A bucket gets ``crowd`` packed strings of usual length at most."""
    spark = docs.sparkSession
    longest = window - min(MINIMISER_WORDS, window) + 1  # windows that can share one word run

    def find_minimisers(batches):
        for batch in batches:
            for part, texts in text_blocks(batch):
                own, loads = zip(*[bucket_load(minimisers(t.encode().split(), window), longest)
                                   for t in texts])
                ids = np.repeat(part.column("doc_id").to_numpy(), [len(x) for x in own])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(own)), pa.array(ids), pa.array(np.concatenate(loads))],
                    ["minimiser", "doc_id", "load"])

    seen = docs.mapInArrow(find_minimisers, "minimiser long, doc_id long, load long")
    shared = materialize(seen.groupBy("minimiser").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most"),
        F.sum("load").alias("load")).where("least < most").select("minimiser", "load"))
    crowded = shared.where(F.col("load") > crowd)
    maps = spark.sparkContext.broadcast((bitmap(shared), bitmap(crowded)))

    def pack(batches):
        """Windows with a shared minimiser, consecutive ones together."""
        repeated, common = maps.value
        for batch in batches:
            for part, texts in text_blocks(batch):
                rows = []
                for doc, text_id, text in zip(part.column("doc_id").to_pylist(),
                                              part.column("text_id").to_pylist(), texts):
                    words = text.encode().split()
                    values = minimisers(words, window)
                    if not len(values):
                        continue
                    wanted = marked(repeated, values) & ~marked(common, values)
                    for a, b, value in runs(values):
                        if wanted[a]:
                            rows.append((value, doc, text_id, a, b" ".join(words[a:b + window - 1])))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [*[pa.int64()] * 4,
                                                                     pa.binary()])],
                        ["minimiser", "doc_id", "text_id", "start", "packed"])

    def compare(batches):
        """Rows arrive sorted by minimiser; those of one are compared with each other."""
        value, group, out = None, [], []
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if row[0] != value:
                    if len(group) > 1:
                        out += repeats_in_bucket(group, window)
                    value, group = row[0], []
                group.append(row[1:])
            if out:
                yield ranges(out)
                out = []
        if len(group) > 1 and (out := list(repeats_in_bucket(group, window))):
            yield ranges(out)

    def ranges(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                          ["doc_id", "text_id", "from", "to"])

    kinds = "doc_id long, text_id long, from long, to long"
    found = (docs.mapInArrow(pack, "minimiser long, doc_id long, text_id long, start long, "
                                   "packed binary")
             .repartition("minimiser").sortWithinPartitions("minimiser")
             .mapInArrow(compare, kinds))
    if crowded.isEmpty():
        return found

    def digest_windows(batches):
        """Windows with a very common minimiser, one row each."""
        _, common = maps.value
        rows = []
        for batch in batches:
            for part, texts in text_blocks(batch, rows=32):
                for doc, text_id, text in zip(part.column("doc_id").to_pylist(),
                                              part.column("text_id").to_pylist(), texts):
                    words = text.encode().split()
                    hits = np.flatnonzero(marked(common, minimisers(words, window)))
                    for at in range(0, len(hits), DIGEST_ROWS):
                        rows += [(xxh3_128_digest(b" ".join(words[i:i + window])), doc, text_id, i)
                                 for i in hits[at:at + DIGEST_ROWS].tolist()]
                        if len(rows) >= DIGEST_ROWS:
                            yield digests(rows)
                            rows = []
        if rows:
            yield digests(rows)

    def digests(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), [pa.binary(), *[pa.int64()] * 3])],
            ["digest", "doc_id", "text_id", "start"])

    single = docs.mapInArrow(digest_windows,
                             "digest binary, doc_id long, text_id long, start long")
    first = materialize(single.groupBy("digest").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
        .where("least < most").select("digest", "least"))
    again = (single.join(F.broadcast(first), "digest") if first.count() <= BROADCAST_ROWS
             else spread_join(single, first, "digest")).where(F.col("doc_id") > F.col("least"))
    return found.union(again.select("doc_id", "text_id", F.col("start").alias("from"),
                                    (F.col("start") + window).alias("to")))


def remove_repeated_passages(docs: DataFrame, window: int = 50, crowd: int = 4000,
                             id_col: str = "doc_id", text_col: str = "text",
                             carry: Sequence[str] = (), keep_layout: bool = False) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text, carried)`` for every row of ``docs``.

    Words are what white space (ASCII) separates. A word is removed when a window that covers it
    also starts in a document with a smaller id; all windows are judged on the input. The words
    that stay are joined by one space. A null text has no words. A row without an id neither
    loses words nor makes others lose them. Rows that repeat an id don't count against each
    other. Ids are integers. ``carried`` is a struct of the columns named in ``carry``; others are
    not read. With ``keep_layout``, a text that loses nothing keeps its white space.
    """
    text = F.col(text_col)
    own = [F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_id"),
           text.alias("text")]
    found = repeated_passages(docs.select(*own).where("doc_id is not null"), window, crowd)
    cuts = found.groupBy("doc_id", "text_id").agg(
        F.collect_set(F.struct("from", "to")).alias("cuts"))

    def cut(batches):
        for batch in batches:
            for part, texts in text_blocks(batch):
                sizes, removed, kept = [], [], []
                for text, cuts in zip(texts, part.column("cuts")):
                    words, own = text.encode().split(), cuts.is_valid
                    gone = np.zeros(len(words) + 1, np.int32)
                    if own:
                        np.add.at(gone, cuts.values.field("from").to_numpy(), 1)
                        np.subtract.at(gone, cuts.values.field("to").to_numpy(), 1)
                    stays = np.cumsum(gone[:-1]) == 0
                    sizes.append(len(words))
                    removed.append(len(words) - int(stays.sum()))
                    if keep_layout and not own:
                        kept.append(text)
                        continue
                    kept.append(b" ".join([w for w, s in zip(words, stays.tolist()) if s]
                                          if own else words).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()),
                     pa.array(removed, pa.int64()), pa.array(kept, pa.string()),
                     part.column("carried")],
                    ["doc_id", "n_words", "n_removed", "kept_text", "carried"])

    carried = F.struct(*carry) if carry else F.lit(0)
    whole = (docs.select(*own, carried.alias("carried")).join(cuts, ["doc_id", "text_id"], "left")
             .select("doc_id", "text", "cuts", "carried"))
    kind = whole.schema["carried"].dataType.simpleString()
    return whole.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string, "
                                 f"carried {kind}")
