import numpy as np
import pytest

from cdmspark.llm import embedding_dedup
from cdmspark.llm.embedding_dedup import near_duplicate_vectors

from .helpers import components

KIND = "vec_id long, embedding array<float>, label int"


def vectors():
    r = np.random.default_rng(4)
    x = r.normal(size=(60, 16))
    near = x[:20] + r.normal(size=(20, 16)) * r.uniform(0, 0.4, (20, 1))
    crowd = x[0] + r.normal(size=(40, 16)) * 0.1
    rows = [v.astype(np.float32).tolist() for v in [*x, *near, *crowd, *x[:5], 3 * x[6]]]
    return [*rows, None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16,
            [float("inf")] * 16, [1.0, 2.0], [1.0, 2.0], [-0.0, 1.0], [0.0, 1.0]]


def plain(rows):
    ok = {i: np.array(v, float) for i, v in enumerate(rows)
          if v and None not in v and np.isfinite(v).all() and np.any(v)}
    links = [(a, b) for a in ok for b in ok if a < b and len(ok[a]) == len(ok[b])
             and ok[a] @ ok[b] / np.linalg.norm(ok[a]) / np.linalg.norm(ok[b]) >= 0.95]
    own = components(range(len(rows)), links)
    return [(i, sum(i in x for x in links), own[i], own[i] == i) for i in range(len(rows))]


@pytest.mark.parametrize("part", [7, 1000])
def test_equals_comparing_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(embedding_dedup, "PART", part)
    rows = vectors()
    found = near_duplicate_vectors(
        spark.createDataFrame([(i, v, None) for i, v in enumerate(rows)], KIND), recall=1 - 1e-9)
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_empty_table_and_missing_ids(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], KIND)).isEmpty()
    rows = [(None, [1.0, 2.0], 1), (3, [1.0, 2.0], 1), (3, [1.0, 2.0], 1)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, KIND)).collect()
    assert sorted((repr(x.vec_id), x.n_links) for x in found) == [("3", 1), ("3", 1), ("None", 0)]


@pytest.mark.parametrize("filled", [2, 3, 64])
def test_default_settings_find_pairs_at_the_threshold(spark, filled):
    """Pairs at a cosine of 0.951 with few or many non-zero components."""
    r, pairs = np.random.default_rng(filled), 3000
    one, turn = np.zeros((2, pairs, 64))
    for i in range(pairs):
        at = r.choice(64, filled, replace=False)
        one[i, at], turn[i, at] = r.normal(size=(2, filled))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    turn -= (turn * one).sum(axis=1, keepdims=True) * one
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    other = 0.951 * one + np.sqrt(1 - 0.951 ** 2) * turn
    rows = [(i, v.tolist(), None) for i, v in enumerate(np.concatenate([one, other]))]
    found = {x.vec_id: x.component_id
             for x in near_duplicate_vectors(spark.createDataFrame(rows, KIND)).collect()}
    assert sum(found[i] == found[i + pairs] for i in range(pairs)) >= 0.99 * pairs
