"""Quality scores from gradient-boosted trees over document statistics.

The trees are grown on histograms of binned statistics of a bounded sample of labelled documents.
Each tree is kept as flat arrays of a complete binary tree, so a batch of documents walks it level
by level in numpy.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bpe import text_blocks
from .toxicity import sample_labelled

BINS = 64
SYMBOLS = b"#$%&*|!?<>{}[]=~^_@/\\+"
_DROP_OTHERS = bytes(b for b in range(256) if b not in SYMBOLS)


def statistics(text: str) -> list[float]:
    """Length, casing, symbol and repetition measures of one text; zeros for an empty one."""
    data = text.encode()
    words = data.split()
    if not words:
        return [0.0] * 19
    n, size = len(words), len(data)
    counts = Counter(words)
    lines = [x for x in data.split(b"\n") if x.strip()]
    symbols = data.translate(None, _DROP_OTHERS)
    upper = sum(map(bytes.isupper, words))
    common = counts.most_common(3)
    pairs = len(set(zip(words, words[1:])))
    return [
        np.log1p(n), size / n, len(counts) / n, common[0][1] / n, sum(c for _, c in common) / n,
        pairs / max(1, n - 1), len(lines) / n, len(set(lines)) / len(lines),
        len(symbols) / size, data.count(b"!") / n, data.count(b"|") / n,
        (len(symbols) - data.count(b"!") - data.count(b"|")) / n, upper / n,
        sum(map(bytes.isdigit, words)) / n, data.count(b".") / n, data.count(b",") / n,
        max(map(len, words)), sum(x.rstrip().endswith((b".", b"!", b"?")) for x in lines) / len(lines),
        max(map(len, lines)) / size,
    ]


@dataclass
class Trees:
    """``cuts`` (statistics by bins) and, for each tree, the statistic, the bin above which to
    turn right and the value of every node; node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    cuts: np.ndarray
    feature: np.ndarray
    split: np.ndarray
    value: np.ndarray
    start: float

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, i]) for i, c in enumerate(self.cuts)], axis=1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        bins, rows = self.binned(x), np.arange(len(x))
        total = np.full(len(x), self.start)
        depth = (self.feature.shape[1] + 1).bit_length() - 1
        for feature, split, value in zip(self.feature, self.split, self.value):
            node = np.zeros(len(x), int)
            for _ in range(depth):
                node = 2 * node + 1 + (bins[rows, feature[node]] > split[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              penalty: float = 1.0, least: float = 1.0) -> Trees:
    """Boosting with logistic loss; a split needs ``least`` of second derivative on both sides."""
    inner, nodes = 2 ** depth - 1, 2 ** (depth + 1) - 1
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    share = np.clip(y.mean(), 0.01, 0.99)
    model = Trees(cuts, np.zeros((trees, inner), int), np.full((trees, inner), BINS),
                  np.zeros((trees, nodes)), float(np.log(share / (1 - share))))
    bins, total = model.binned(x), np.full(len(x), model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(x), int)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            for f in range(x.shape[1]):
                slot = (node - first) * BINS + bins[:, f]
                g, h = (np.bincount(slot, w, width * BINS).reshape(width, BINS).cumsum(axis=1)
                        for w in (slope, bend))
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = (g ** 2 / (h + penalty) + (g_all - g) ** 2 / (h_all - h + penalty)
                        - g_all ** 2 / (h_all + penalty))
                gain[(h < least) | (h_all - h < least)] = 0
                at = gain.argmax(axis=1)
                top = gain[np.arange(width), at]
                for k in np.flatnonzero(top > best):
                    best[k] = top[k]
                    model.feature[t, first + k], model.split[t, first + k] = f, at[k]
            node = 2 * node + 1 + (bins[np.arange(len(x)), model.feature[t, node]]
                                   > model.split[t, node])
        g, h = (np.bincount(node, w, nodes) for w in (slope, bend))
        model.value[t] = rate * g / (h + penalty)
        total += model.value[t, node]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Fit on ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) cover.

    At most ``max_rows`` labelled documents are used; the driver holds only their statistics.
    Without labelled documents every score is one half.
    """

    def measure(batches):
        for batch in batches:
            for part, texts in text_blocks(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([statistics(t) for t in texts], pa.list_(pa.float64())),
                     part.column("label")], ["statistics", "label"])

    rows = (sample_labelled(docs, labels, "quality", max_rows)
            .mapInArrow(measure, "statistics array<double>, label int").collect())
    if not rows:
        return fit_trees(np.array([statistics("")] * 2), np.array([0.0, 1.0]), trees=1)
    return fit_trees(np.array([r.statistics for r in rows]), np.array([r.label for r in rows], float))


def quality_score(model: Trees, text: Column) -> Column:
    """Score from 0 to 1 of each text, higher for better ones; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series(dtype=float)
        return pd.Series(model.predict(np.array([statistics(t or "") for t in texts])))

    return score(text)
