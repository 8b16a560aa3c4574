"""Near-duplicate documents by SimHash: one 64-bit fingerprint per document, documents linked
when few bits differ.

Equal fingerprints are one node. Each node's bits are cut into blocks; two fingerprints that
differ in at most ``distance`` bits agree in all but ``distance`` of the blocks, so they meet when
joined on every choice of that many blocks fewer, and the join checks the real distance. A block
value that very many fingerprints share would give a quadratic number of pairs. Those
fingerprints are linked through the points halfway between them instead, which is just as exact.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.lineage import materialize
from .bpe import text_blocks
from .components import connected_components

SEED = 42
BITS = 64


def simhash(text: str, width: int = 3) -> int:
    """Fingerprint of a text: a bit is set when over half the word shingles' hashes set it.

    Words are what white space (ASCII) separates, with A-Z in lower case. A text of fewer than
    ``width`` words is one shingle; one without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(width)]))
    n = len(words) - width + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", n)
    count = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 15):
        bits = np.unpackbits(hashes[at:at + (1 << 15)].view(np.uint8), bitorder="little")
        count += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * count > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, bits)`` for every row; ``bits`` holds the fingerprint as a signed long."""

    def compute(batches):
        for batch in batches:
            for part, texts in text_blocks(batch):
                bits = np.array([simhash(t, width) for t in texts], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits)],
                                                 ["doc_id", "bits"])

    two = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = two.schema["doc_id"].dataType.simpleString()
    return two.mapInArrow(compute, f"doc_id {kind}, bits long")


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def block_masks(blocks: int, distance: int) -> list[int]:
    """Masks of every choice of ``blocks - distance`` of the blocks that the bits are cut into."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    whole = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [signed(sum(kept)) for kept in combinations(whole, blocks - distance)]


def near(a: Column, b: Column, distance: int) -> Column:
    return F.bit_count(a.bitwiseXOR(b)) <= distance


def close_links(nodes: DataFrame, distance: int, blocks: int, crowd: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct ``bits`` at up to ``distance`` differing bits."""
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(m).alias("value"))
                     for i, m in enumerate(block_masks(blocks, distance))])
    keyed = nodes.select("bits", F.explode(keys).alias("k")).select("bits", "k.*")
    sizes = keyed.groupBy("choice", "value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = materialize(keyed.join(sizes, ["choice", "value"]))
    few = met.where(F.col("size") <= crowd)
    a, b = few.alias("a"), few.alias("b")
    pairs = a.join(b, (F.col("a.choice") == F.col("b.choice"))
                   & (F.col("a.value") == F.col("b.value")) & (F.col("a.bits") < F.col("b.bits"))
                   & near(F.col("a.bits"), F.col("b.bits"), distance))
    pairs = pairs.select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))
    many = met.where(F.col("size") > crowd).select("bits").distinct()
    return pairs.union(halfway_links(many, distance))


def halfway_links(nodes: DataFrame, distance: int) -> DataFrame:
    """The same connections from points within half the distance: two fingerprints that differ
    in two bits share a point one bit away from both, and no others share one. At most 65
    fingerprints lie around a point, so its list is short. An odd distance leaves single bits
    over, which are flipped on one side only."""
    half, odd = divmod(distance, 2)
    flips = [signed(sum(1 << b for b in c)) for n in range(half + 1)
             for c in combinations(range(BITS), n)]
    around = nodes.select("bits", F.explode(F.array(*[F.col("bits").bitwiseXOR(f) for f in flips]))
                          .alias("point"))
    if odd:
        further = F.array(*[F.col("point").bitwiseXOR(signed(f))
                            for f in [0, *[1 << b for b in range(BITS)]]])
        far = around.select(F.col("bits").alias("b"), F.explode(further).alias("point"))
        return (around.join(far, "point").where(F.col("bits") < F.col("b"))
                .select(F.col("bits").alias("a"), "b"))
    stars = around.groupBy("point").agg(F.collect_set("bits").alias("all")).where("size(all) > 1")
    return stars.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).distinct()


def simhash_duplicates(docs: DataFrame, width: int = 3, distance: int = 2, blocks: int = 5,
                       crowd: int = 500, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most ``distance`` differing
    bits. A null text counts as empty, and all texts without words share fingerprint zero. A row
    without an id gets the class of its fingerprint, which is null when no row of it has an id.
    Repeated rows are linked by their equal fingerprints. Further columns are not read.
    """
    marked = materialize(fingerprints(docs, width, id_col, text_col))
    nodes = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("first"),
                                                   F.count(F.lit(1)).alias("rows")))
    linked = connected_components(close_links(nodes, distance, blocks, crowd))
    named = (nodes.join(linked.withColumnRenamed("node", "bits"), "bits", "left")
             .select("bits", "first", "rows", F.coalesce("component", "bits").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = (named.join(smallest, "component")
               .where((F.col("rows") > 1) | ~F.col("first").eqNullSafe(F.col("component_id")))
               .select("bits", "component_id"))
    return marked.join(classes, "bits", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"))
