import random

import pandas as pd
from pyspark.sql import functions as F

from cdmspark.llm.fingerprints import (blocks, document_fingerprints, fingerprint, likeness, parse,
                                       phrase_names, shared_phrases)

from .helpers import DOCUMENTS, ODD_TEXTS, documents


def prose(words, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 9))) for _ in range(words))


def test_equal_texts_alone_have_equal_fingerprints(spark):
    texts = [*ODD_TEXTS, "a", "aa", "aaa", "ab", "ba", "aab", "abab", "x" * 70_000, "x" * 70_001,
             prose(300, 1), prose(300, 1)[:-1], *[prose(8, i) for i in range(200)]]
    rows = documents(spark, texts * 2).repartition(5)
    found = {}
    for r in document_fingerprints(rows).collect():
        found.setdefault(texts[r.doc_id % len(texts)] or "", set()).add(r.fingerprint)
    assert all(len(f) == 1 for f in found.values())
    assert len(set.union(*found.values())) == len(found)


def test_a_fingerprint_does_not_depend_on_its_neighbours():
    texts = [prose(n, n) for n in (0, 1, 2, 3, 50, 4, 400)] + ["", "é", "漢字😀"]
    assert parse(texts, 64) == [parse([t], 64)[0] for t in texts]
    assert [t for b in blocks(pd.Series(texts * 99)) for t in b] == texts * 99


def test_a_passage_has_the_same_phrases_at_any_offset():
    passage = prose(200, 1)
    for before in (0, 1, 2, 3, 17, 250):
        one, other = parse([passage, prose(before, 2) + passage], 1 << 20)
        a, b = ({f[i:i + 4] for i in range(8, len(f), 4)} for f in (one, other))
        assert len(a - b) < 0.06 * len(a)


def test_likeness_follows_the_shared_part(spark):
    rows = []
    for i in range(40):
        one, other = prose(400, i), prose(400, i + 1000)
        rows.append((one, one[:-5] + other[:5], one[:len(one) // 2] + other[:len(other) // 2], other))
    own = [fingerprint(F.col(c)) for c in "abcd"]
    found = spark.createDataFrame(rows, list("abcd")).select(
        *[F.avg(likeness(own[0], f)) for f in own]).first()
    assert found[0] == 1 and found[1] > 0.9 and 0.25 < found[2] < 0.42 and found[3] < 0.02


def test_phrases_shrink_every_level():
    import numpy as np
    for names in ([1], [1, 2], [2, 1, 2], list(range(100)), [5, 9] * 50):
        found, first = phrase_names(np.array(names, np.uint64), np.array([0]))
        assert len(found) <= max(1, len(names) // 2) and first.tolist() == [0]


def test_odd_rows(spark):
    assert document_fingerprints(documents(spark, [])).isEmpty()
    rows = [(None, None, "x", None, None), (1, "", None, None, None), (1, "", None, None, None)]
    found = document_fingerprints(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert len({r.fingerprint for r in found}) == 1 and len(found) == 3
    assert shared_phrases(bytes(8), parse(["text"], 64)[0]) == 0
