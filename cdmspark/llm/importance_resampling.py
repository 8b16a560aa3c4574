"""Choosing the documents of a corpus that resemble a target, by importance resampling.

Runs of words are hashed into a fixed number of buckets. How much more often the target uses a
bucket than the corpus does is the gain of its features; a document's weight is the sum of its
gains, looked up in one array. Noise drawn from the id makes the highest scores a random sample in
proportion to the weights (the Gumbel trick).

The lowest score that is drawn is found without sorting the corpus: a quantile sketch brackets it,
exact counts outside the bracket validate or widen it, and only the rows inside are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ids import assign_dense_ids
from ..operators.lineage import materialize

# Every ASCII byte but letters and digits separates words; A-Z become a-z.
FOLD = bytes(ord(" ") if b < 128 and not chr(b).isalnum() else ord(chr(b).lower()) if b < 128 else b
             for b in range(256))
MARGIN = 0.001  # first half-width of the bracket, as a share of all documents


def feature_buckets(text: str, longest_run: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of up to ``longest_run`` words."""
    words = text.encode().translate(FOLD).split()
    features = [np.fromiter(map(crc32, words), np.uint32, len(words))]
    for n in range(2, longest_run + 1):
        runs = map(b" ".join, zip(*(words[i:] for i in range(n))))
        features.append(np.fromiter(map(crc32, runs), np.uint32, max(0, len(words) - n + 1)))
    return len(words), np.concatenate(features) % buckets


def count_buckets(texts: DataFrame, longest_run: int, buckets: int) -> list[int]:
    """How many features of ``text`` fall into each bucket. The driver gets one sum for each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                _, found = feature_buckets(text.as_py(), longest_run, buckets)
                total += np.bincount(found, minlength=buckets)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], ["bucket", "n"])

    out = [0] * buckets
    for bucket, n in (texts.mapInArrow(count, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        out[bucket] = n
    return out


def bucket_gains(corpus: list[int], target: list[int], scale: int) -> np.ndarray:
    """Scaled logarithm of how much likelier each bucket is in the target, with one added to every
    count; rounded down, so that sums are exact and the same in any order."""
    s_all, t_all = float(sum(corpus) + len(corpus)), float(sum(target) + len(target))
    return np.array([math.floor(scale * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus, target)], np.int64)


def noise(doc_id: Column, seed: int, scale: int) -> Column:
    """Gumbel noise from a digest of the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-scale * F.log(-F.log((h + 0.5) / 2.0 ** 32)))


def bracket(scores: DataFrame, rows: int, draw: int) -> tuple[int, int, int]:
    """``(low, high, above)``: the lowest drawn score lies within ``low`` and ``high``, and
    ``above`` rows score more than ``high``. The sketch only proposes; exact counts decide."""
    margin = MARGIN
    while True:
        share = 1 - draw / rows
        low, high = scores.select(F.percentile_approx(
            "score", [max(0.0, share - margin), min(1.0, share + margin)], 10_000)).first()[0]
        if margin >= 1:
            low, high = scores.select(F.min("score"), F.max("score")).first()
        above, inside = scores.select(F.count_if(F.col("score") > high),
                                      F.count_if(F.col("score").between(low, high))).first()
        if above <= draw <= above + inside:
            return low, high, above
        margin *= 8


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest_run: int = 1,
             buckets: int = 10_000, least_words: int = 20, seed: int = 2024, scale: int = 1000,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs``.

    ``percent`` percent, rounded down, of the documents with at least ``least_words`` words are
    drawn towards the texts of ``target``. ``rank`` numbers the drawn ones from 1 by falling score,
    smaller ids first among equals, and is null for the others. A null text has no words, hence
    weight 0. Rows without an id share one draw of noise and come last among equals. Repeated rows
    count and are drawn one by one. An empty target or corpus counts as holding no features.
    Further columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    gains = bucket_gains(count_buckets(docs.select(text), longest_run, buckets),
                         count_buckets(target.select(text), longest_run, buckets), scale)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                words, found = feature_buckets(value.as_py(), longest_run, buckets)
                rows.append((words, len(found), int(gains[found].sum())))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)],
                ["doc_id", "words", "n_features", "weight"])

    own = docs.select(F.col(id_col).alias("doc_id"), text)
    kind = own.schema["doc_id"].dataType.simpleString()
    weighed = own.mapInArrow(
        weigh, f"doc_id {kind}, words long, n_features long, weight long")
    scores = materialize(weighed.withColumn(
        "score", F.col("weight") + noise(F.col("doc_id"), seed, scale)))
    enough = scores.where(F.col("words") >= least_words)
    rows = enough.count()
    draw = percent * rows // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    if not draw:
        return scores.select(*columns, undrawn)
    low, high, above = bracket(enough, rows, draw)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    first = assign_dense_ids(enough.where(F.col("score") > high), order, "rank")
    inside = assign_dense_ids(enough.where(F.col("score").between(low, high)), order, "rank")
    rank = F.col("rank") + above
    inside = inside.withColumn("rank", F.when(rank <= draw, rank))
    others = scores.where((F.col("words") < least_words) | (F.col("score") < low))
    return (first.select(*columns, "rank").unionByName(inside.select(*columns, "rank"))
            .unionByName(others.select(*columns, undrawn)))
