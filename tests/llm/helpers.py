"""Small inputs shared by the tests: documents with odd rows, and plain Python comparisons."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# All texts are made up for the tests.
ODD_TEXTS = [None, "", " \t\n", "One", "one", "É one", "é one", "a b", "<|endoftext|>x",
             "long " * 5000, "ΑΣ don't 42½ 漢字😀", "x\x1cy z"]


def documents(spark, texts, first=0):
    """Documents with ids from ``first`` on; the other columns hold nulls."""
    rows = [(first + i, t, None, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def random_texts(n, words=60, vocabulary=30, seed=1):
    r = random.Random(seed)
    return [" ".join(r.choices([f"w{i}" for i in range(vocabulary)], k=r.randint(0, words)))
            for _ in range(n)]


def components(nodes, links):
    """Smallest reachable node of each node, by repeated passes over the links."""
    own = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(own[a], own[b])
            if own[a] != low or own[b] != low:
                own[a] = own[b] = low
                changed = True
    return own
