"""Byte-pair encoding and decoding of whole documents with a published vocabulary file.

The file is a ``tokenizers`` JSON of the kind "BPE with word ends": text is NFC-normalised and
lower-cased, white space is dropped, a pattern splits the rest into words, and each word's bytes
are merged by rank. Tokenization never looks across white space, so each worker remembers the
ids of the white-space-separated pieces and of the words it has met, in stores of bounded size.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Control characters that Python's str.split() takes for white space and the vocabulary doesn't.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE_SPACE = re.compile("[^\\S\x1c-\x1f]+")
REMEMBERED = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: printable Latin-1 characters stand for
    themselves, the other bytes for the characters from U+0100 on, in order."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in own]
    return [chr(b) if b in own else chr(256 + other.index(b)) for b in range(256)]


class Remembered(dict):
    """What ``compute`` gives for each key, kept for up to ``REMEMBERED`` keys at a time."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(key) <= 64:
            self[key] = value
        return value


class WordBpe:
    """Encoder and decoder of one vocabulary file, given as the file's text."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.symbols = byte_symbols()
        self.inner = [vocab[c] for c in self.symbols]
        self.last = [vocab[c + model["end_of_word_suffix"]] for c in self.symbols]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.words = regex.compile(
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.strings = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for string, i in [*vocab.items(), *self.special.items()]:
            self.strings[i] = string
        self.by_word, self.by_piece = Remembered(self.word_ids), Remembered(self.piece_ids)

    def merge(self, word: str) -> list[int]:
        """Ids of one word: the applicable merge of lowest rank first, the leftmost on a tie.

        The symbols form a doubly linked list; a merge joins a symbol with its successor and
        queues the two pairs it makes. ``due`` holds the rank of the pair that starts at a symbol
        now, so an entry of the queue with another rank is stale and is skipped.
        """
        own = word.encode()
        symbol = [self.inner[b] for b in own[:-1]]
        symbol.append(self.last[own[-1]])
        n = len(symbol)
        rank_of = self.ranks.get
        due = [rank_of(pair, -1) for pair in zip(symbol, symbol[1:])]
        due.append(-1)
        queue = [rank * n + i for i, rank in enumerate(due) if rank >= 0]
        heapq.heapify(queue)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            if due[i] != rank:
                continue
            j = after[i]
            k = after[i] = after[j]
            new = symbol[i] = self.merged[rank]
            symbol[j] = due[j] = due[i] = -1
            if k < n:
                before[k] = i
                rank = due[i] = rank_of((new, symbol[k]), -1)
                if rank >= 0:
                    heapq.heappush(queue, rank * n + i)
            h = before[i]
            if h >= 0:
                rank = due[h] = rank_of((symbol[h], new), -1)
                if rank >= 0:
                    heapq.heappush(queue, rank * n + h)
        return [s for s in symbol if s >= 0]

    def word_ids(self, word: str) -> bytes:
        return array("i", self.merge(word)).tobytes()

    def piece_ids(self, text: str) -> bytes:
        """Packed ids of a piece without white space. One of letters alone is a single word."""
        if text.isascii():
            plain = text.lower()
        else:
            # Lower-casing works on single characters: a final capital sigma has no own form.
            plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if plain.isalpha():
            return self.word_ids(plain)
        return b"".join(map(self.by_word.__getitem__, self.words(plain)))

    def encode(self, text: str) -> np.ndarray:
        """Ids (int32) of a whole text; the vocabulary's special strings become their own ids."""
        if "<|" not in text and not _SEPARATORS.search(text):
            return np.frombuffer(b"".join(map(self.by_piece.__getitem__, text.split())), np.int32)
        packed = []
        for part in self.special_pattern.split(text):
            if part in self.special:
                packed.append(array("i", [self.special[part]]).tobytes())
            else:
                packed += map(self.by_piece.__getitem__, _WHITE_SPACE.split(part))
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary strings of ``ids``, joined by spaces as this kind of file asks."""
        return " ".join(map(self.strings.__getitem__, ids))


@functools.lru_cache(maxsize=1)
def load(spec: str) -> WordBpe:
    """One encoder per worker process."""
    return WordBpe(spec)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def text_blocks(batch: pa.RecordBatch, column: str = "text",
                rows: int = 256) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of a batch with their texts (null: empty), so few texts are decoded at once."""
    for at in range(0, batch.num_rows, rows):
        part = batch.slice(at, rows)
        yield part, [t or "" for t in part.column(column).to_pylist()]


def ids_array(encoded: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets),
                                    pa.array(np.concatenate([np.empty(0, np.int32), *encoded])))


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``(doc_id, ids array<int>)`` for every row and whole text; ``vocabulary`` is the text of
    the vocabulary file (a few megabytes, sent to each worker once).

    A null or empty text has no ids. Repeated rows and null ids are encoded like any other;
    further columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches):
        bpe = load(shared.value)
        for batch in batches:
            for part, texts in text_blocks(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), ids_array([bpe.encode(t) for t in texts])],
                    ["doc_id", "ids"])

    two = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = two.schema["doc_id"].dataType.simpleString()
    return two.mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` for rows of ``(doc_id, ids)``; no ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches):
        bpe = load(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = part.column("ids")
                ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()]).tolist()
                flat = ids.flatten().to_numpy().tolist()
                texts = [bpe.decode(flat[a:b]) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())],
                    ["doc_id", "ids", "decoded"])

    two = encoded.select("doc_id", "ids")
    kind = two.schema["doc_id"].dataType.simpleString()
    return two.mapInArrow(decode, f"doc_id {kind}, ids array<int>, decoded string")
