import hashlib
import re

import pytest
from pyspark.sql import functions as F

from cdmspark.llm.exact_dedup import exact_duplicates

from .helpers import ODD_TEXTS, documents


def plain(rows, keep):
    lower = {i: re.sub("[A-Z]", lambda c: c[0].lower(), t or "") for i, t in rows}
    out = []
    for i, text in lower.items():
        group = [j for j, t in lower.items() if t == text]
        best = {"smallest": min, "largest": max}[keep](group)
        out.append((i, best, len(group), i == best, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("digest", [None, lambda text: F.length(text) % 3])
def test_equals_plain_grouping_even_when_digests_collide(spark, keep, digest):
    texts = [*ODD_TEXTS, *["Same text"] * 50, "same TEXT", "other text", "ONE", "É ONE"]
    more = {"digest": digest} if digest else {}
    found = exact_duplicates(documents(spark, texts).withColumn("keep_id", F.lit("clash")), keep, **more)
    assert sorted(map(tuple, found.collect())) == plain(list(enumerate(texts)), keep)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a"), (1, "A"), (1, "a"), (None, "b"), (None, "b")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((repr(r.doc_id), repr(r.keep_id), r.group_size, r.kept) for r in found.collect())
    assert got == [("1", "1", 3, True)] * 2 + [("None", "1", 3, False)] + [("None", "None", 2, True)] * 2
    assert exact_duplicates(documents(spark, [])).isEmpty()
