import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cdmspark.llm.fill_in_middle import Marks, SkipList, fill_in_middle, restored_text, unit_lengths

from .helpers import DOCUMENTS, ODD_TEXTS, documents, random_texts


def plain(doc_id, text):
    """The arranged text, cut with slices."""
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, chosen, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    a, b = sorted((one % (n + 1), two % (n + 1)))
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= 90:
        return (doc_id, n, "plain", None, None, text)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < 20:
        return (doc_id, n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (doc_id, n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_equals_slicing_and_restores_the_text(spark):
    texts = [*ODD_TEXTS, "has <S> inside", "< P> <S <P", "<", *random_texts(200)]
    found = fill_in_middle(documents(spark, texts))
    assert sorted(map(tuple, found.collect())) == [plain(i, t or "") for i, t in enumerate(texts)]
    back = found.select("doc_id", restored_text(F.col("output"), F.col("form")))
    assert dict(map(tuple, back.collect())) == {i: t or "" for i, t in enumerate(texts)}


def test_cuts_lie_between_units(spark):
    texts = random_texts(50)
    found = fill_in_middle(documents(spark, texts), unit=r"\w+\s*", arranged=100)
    for r in found.where("form <> 'plain'").collect():
        text = texts[r.doc_id]
        assert r.n == len(text.split())
        for cut in (r.prefix_chars, r.prefix_chars + r.middle_chars):
            assert cut in (0, len(text)) or text[cut - 1] == " "


@pytest.mark.parametrize("units", [0, 1, 16, 17, 5000])
def test_every_rank_is_found(units):
    lengths = unit_lengths(" ".join("x" * (i % 7 + 1) for i in range(units)), re.compile("x+"))
    found = SkipList(lengths)
    assert [found.offset(i) for i in range(units + 1)] == [0, *lengths.cumsum().tolist()]


def test_odd_rows(spark):
    assert fill_in_middle(documents(spark, [])).isEmpty()
    rows = [(None, "no id", "x", None, None)] * 2 + [(1, "one", None, None, None)] * 2
    found = fill_in_middle(spark.createDataFrame(rows, DOCUMENTS).withColumn("form", F.lit(1)))
    assert found.count() == 4 and found.distinct().count() == 2


def test_marks_that_could_be_misread():
    for marks in [("<P>", "<P>", "<M>x<P>"), ("ab", "ba", "c"), ("", "a", "b")]:
        with pytest.raises(ValueError):
            Marks(*marks)
