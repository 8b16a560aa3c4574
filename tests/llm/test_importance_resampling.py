import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from cdmspark.llm import importance_resampling
from cdmspark.llm.importance_resampling import resample

from .helpers import DOCUMENTS, ODD_TEXTS, documents, random_texts

BUCKETS = 97


def features(text, longest):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    runs = [words[i:i + n] for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(b" ".join(r)) % BUCKETS for r in runs]


def plain(texts, target, longest, percent):
    """Every score and rank, by sorting all documents."""
    own = [features(t, longest) for t in texts]
    s, t = Counter(b for _, f in own for b in f), Counter(b for x in target for b in features(x, longest)[1])
    s_all, t_all = s.total() + BUCKETS, t.total() + BUCKETS
    gain = [math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in range(BUCKETS)]
    rows = []
    for i, (_, found) in enumerate(own):
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append((i, len(found), weight, weight + noise))
    order = sorted((-rows[i][3], i) for i, (words, _) in enumerate(own) if words >= 20)
    rank = {i: n + 1 for n, (_, i) in enumerate(order[:percent * len(order) // 100])}
    return [(*r, rank.get(r[0])) for r in rows]


@pytest.mark.parametrize(("longest", "percent", "margin"), [(1, 10, 0.001), (3, 37, 1e-9), (1, 100, 0.3)])
def test_equals_sorting_all_documents(spark, monkeypatch, longest, percent, margin):
    monkeypatch.setattr(importance_resampling, "MARGIN", margin)
    texts = [*ODD_TEXTS, *random_texts(400)] + ["same " * 30] * 200
    target = ["w1 w2 w3 same", None, "w4-W5"]
    found = resample(documents(spark, texts), documents(spark, target), percent, longest, BUCKETS)
    assert sorted(map(tuple, found.collect())) == plain(texts, target, longest, percent)


def test_odd_rows(spark):
    none = documents(spark, [])
    assert resample(none, none).isEmpty()
    rows = [(None, "word " * 20, "x", None, None)] * 3 + [(1, "word " * 20, None, None, None)] * 7
    found = resample(spark.createDataFrame(rows, DOCUMENTS), none, percent=50).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3, 4, 5]
    assert resample(documents(spark, ["too short"]), none).first().rank is None
