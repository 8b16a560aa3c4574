import random

import pytest

from cdmspark.llm import substring_dedup
from cdmspark.llm.substring_dedup import remove_repeated_passages

from .helpers import ODD_TEXTS, documents, random_texts


def plain(texts, window):
    words = {i: (t or "").encode().split() for i, t in enumerate(texts)}
    first = {}
    for i, own in words.items():
        for at in range(len(own) - window + 1):
            first.setdefault(tuple(own[at:at + window]), i)
    out = []
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - window + 1):
            if first[tuple(own[at:at + window])] < i:
                gone.update(range(at, at + window))
        kept = b" ".join(w for at, w in enumerate(own) if at not in gone).decode()
        out.append((i, len(own), len(gone), kept))
    return out


@pytest.mark.parametrize("window", [5, 12])
@pytest.mark.parametrize("crowd", [0, 3, 4000])
def test_equals_plain_search(spark, window, crowd):
    r = random.Random(11)
    texts = [*ODD_TEXTS, *random_texts(40, vocabulary=1000)]
    passage = random_texts(1, words=40, vocabulary=1000, seed=2)[0] + " " + " ".join("abcdefghijklmnop")
    for _ in range(40):  # one passage in other words, whole copies, repeats within a document
        a, b = r.choice(texts[12:]), r.choice(texts[12:])
        texts.append(r.choice([f"{a} {passage} {b}", a, f"{a} {a}", f"{passage}\n{a}"]))
    found = remove_repeated_passages(documents(spark, texts).repartition(4), window, crowd)
    want = plain(texts, window)
    assert sum(x[2] for x in want) > 300
    assert sorted(tuple(x)[:4] for x in found.collect()) == want


def test_a_line_on_every_page_of_few_long_texts_fills_no_bucket(spark, monkeypatch):
    compare = substring_dedup.repeats_in_bucket

    def bounded(rows, window):
        if sum(len(packed.split()) - window + 1 for *_, packed in rows) > 20 * (window - 7):
            raise ValueError("more windows than 20 packed strings can hold")
        return compare(rows, window)

    monkeypatch.setattr(substring_dedup, "repeats_in_bucket", bounded)
    line = "the same line stands at the foot of each page"
    pages = [f"{a} {line}" for a in random_texts(300, words=40, vocabulary=5000, seed=3)]
    texts = [" ".join(pages[:200]), " ".join(pages[150:]), "over and out " * 400, "over and out " * 300]
    found = remove_repeated_passages(documents(spark, texts), 12, crowd=20)
    assert sorted(tuple(x)[:4] for x in found.collect()) == plain(texts, 12)


def test_common_windows_too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BROADCAST_ROWS", 0)
    common = random_texts(1, words=30, vocabulary=1000, seed=4)[0]
    texts = [f"{a} {common}" for a in random_texts(30, words=20, vocabulary=5000, seed=5)]
    found = remove_repeated_passages(documents(spark, texts), 12, crowd=3)
    assert sorted(tuple(x)[:4] for x in found.collect()) == plain(texts, 12)


def test_missing_and_repeated_ids(spark):
    text = " ".join(map(str, range(10)))
    rows = [(None, text), (1, text), (1, text), (2, text), (2, "short"), (None, None)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 5)
    assert sorted((repr(x.doc_id), x.n_words, x.n_removed) for x in found.collect()) == [
        ("1", 10, 0), ("1", 10, 0), ("2", 1, 0), ("2", 10, 10), ("None", 0, 0), ("None", 10, 0)]
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
