"""Near-duplicate vectors by cosine similarity.

Random hyperplanes hash every vector into a bucket of each of several tables; vectors that share a
bucket are compared exactly, in double precision, and a link counts in the first table whose bucket
both share. The number of planes follows the number of vectors, so buckets stay small, and the
number of tables follows from the planes and the wanted recall. Buckets that are crowded all the
same are cut into parts, and each pair of parts is a unit of work of bounded size.

Equal vectors are compared once. No pairs are stored: a unit of work returns each vector's number
of links and the smallest vector it is connected with there.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.lineage import materialize
from .components import connected_components

PART = 1000  # vectors of one part of a crowded bucket
SEED = 7
UNIT = ["dim", "number", "bucket", "one", "two"]


def hash_plan(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """Planes per table and tables, so that random vectors fill a bucket with about 32 and a pair
    at the threshold meets in some table with probability ``recall``."""
    planes = min(60, max(6, math.ceil(math.log2(max(rows, 1) / 32 + 1))))
    meets = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(1 - recall) / math.log(1 - meets))


def buckets(vectors: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """Bucket of each vector in each table. The planes' directions are normally distributed, so
    vectors with few non-zero components are split as evenly as others. Both sides are rounded to
    whole numbers, whose sums are exact: every task gets the same signs."""
    shape = tables * planes, vectors.shape[1]
    normal = np.rint(np.random.default_rng([SEED, shape[1]]).standard_normal(shape) * 1024)
    x = vectors.astype(float)
    x = np.rint(x / np.abs(x).max(axis=1, keepdims=True) * 2 ** 20)
    signs = (x @ normal.T > 0).reshape(len(vectors), tables, planes)
    return signs @ (1 << np.arange(planes, dtype=np.int64))


def usable(vector: Column) -> Column:
    """Neither null nor zero, with finite components only."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def compare(unit: pa.Table, threshold: float, planes: int, tables: int) -> pa.RecordBatch | None:
    """Links within one unit of work: ``node``, ``links`` and ``root`` for each linked vector."""
    number, one, two = (unit.column(c)[0].as_py() for c in ("number", "one", "two"))
    x = unit.column("vector").combine_chunks().flatten().to_numpy().reshape(unit.num_rows, -1)
    unscaled = x.astype(float)
    scaled = unscaled / np.abs(unscaled).max(axis=1, keepdims=True)
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
    close = np.triu(scaled @ scaled.T >= threshold, 1)
    if one != two:
        part = unit.column("part").to_numpy()
        close &= part[:, None] != part
    a, b = np.nonzero(close)
    if number and len(a):
        own = buckets(x, planes, tables)[:, :number]
        new = np.array([not (own[i] == own[j]).any() for i, j in zip(a, b)])
        a, b = a[new], b[new]
    if not len(a):
        return None
    size, node = unit.column("size").to_numpy(), unit.column("node").to_numpy()
    links = np.bincount(a, size[b], len(x)) + np.bincount(b, size[a], len(x))
    root, before = node.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
    linked = links > 0
    return pa.RecordBatch.from_arrays(
        [pa.array(node[linked]), pa.array(links[linked].astype(np.int64)), pa.array(root[linked])],
        ["node", "links", "root"])


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.999,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    ``n_links`` counts the other rows at a cosine of ``threshold`` or more, ``component_id`` is
    the smallest id that links lead to, and ``kept`` marks the row with that id. A vector that is
    null or zero or holds null or non-finite components links with nothing, nor do vectors of
    different lengths or rows without an id. Repeated rows link with each other. ``recall`` is
    the chance to find a pair just at the threshold; closer pairs have a better one. Further
    columns are not read.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<float>")
                          .alias("vector"))
    good = F.col("vec_id").isNotNull() & usable(F.col("vector"))
    nodes = materialize(rows.where(good).groupBy("vector").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("size"))
        .withColumn("node", F.monotonically_increasing_id()))
    planes, tables = hash_plan(nodes.count(), threshold, recall)

    def place(batches):
        for batch in batches:
            own = batch.column("vector")
            length = np.diff(own.offsets.to_numpy())
            for dim in np.unique(length).tolist():
                part = batch.filter(pa.array(length == dim))
                x = part.column("vector").flatten().to_numpy().reshape(part.num_rows, dim)
                found = pa.array(buckets(x, planes, tables).tolist(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), pa.array(np.full(len(x), dim, np.int32)), found],
                    ["node", "dim", "buckets"])

    placed = (nodes.select("node", "vector")
              .mapInArrow(place, "node long, dim int, buckets array<long>")
              .select("node", "dim", F.posexplode("buckets").alias("number", "bucket")))
    parts = (placed.groupBy("dim", "number", "bucket").agg(F.count(F.lit(1)).alias("rows"))
             .where("rows > 1").withColumn("parts", F.ceil(F.col("rows") / PART).cast("int")))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    units = (placed.join(parts, ["dim", "number", "bucket"]).withColumn("part", part)
             .withColumn("other", other)
             .select("node", "dim", "number", "bucket", "part", F.least("part", "other").alias("one"),
                     F.greatest("part", "other").alias("two")))

    def link(batches):
        """Rows arrive sorted by unit of work; the last unit of a batch may go on in the next."""
        rest = None
        for batch in batches:
            rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables(
                [rest, pa.Table.from_batches([batch])])
            keys = np.stack([rest.column(c).to_numpy().astype(np.int64) for c in UNIT])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
            for a, b in zip(cuts, cuts[1:]):
                if b - a > 1 and (found := compare(rest.slice(a, b - a), threshold, planes, tables)):
                    yield found
            rest = rest.slice(cuts[-1]) if rest.num_rows else None
        if rest and (found := compare(rest, threshold, planes, tables)):
            yield found

    found = materialize(units.join(nodes.select("node", "size", "vector"), "node")
                        .repartition(*UNIT).sortWithinPartitions(*UNIT)
                        .mapInArrow(link, "node long, links long, root long"))
    linked = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (nodes.join(links, "node", "left").join(linked, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = (named.where("size > 1 or links > 0").join(smallest, "component")
               .select("vector", "component_id",
                       (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    component = F.coalesce("component_id", "vec_id")
    told = rows.withColumn("vector", F.when(good, F.col("vector"))).join(classes, "vector", "left")
    return told.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                       component.alias("component_id"),
                       F.col("vec_id").eqNullSafe(component).alias("kept"))
