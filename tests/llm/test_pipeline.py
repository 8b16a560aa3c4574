from corpus_pipeline import (STAGES, cut_repeated_passages, drop_exact_copies, drop_near_copies, run,
                             without)

from ..conftest import ODD, SMALL
from .helpers import ODD_TEXTS, documents, random_texts


def test_stages_keep_columns_and_drop_what_they_should(spark):
    passage = random_texts(1, words=200, vocabulary=900, seed=8)[0] + " ".join(map(str, range(60)))
    texts = [*ODD_TEXTS, "You idiot, you pathetic moron, stupid scum", "one TWO", "One two",
             f"start of one {passage}", f"{passage} end of another " + "b c d " * 40]
    docs = documents(spark, texts)
    toxic = len(ODD_TEXTS)
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, SMALL)
        assert kept.schema.names == docs.schema.names, name
        assert stage(spark, docs.limit(0), SMALL).isEmpty(), name
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    rows = {r.doc_id: r.text for r in docs.collect()}
    assert toxic not in rows and toxic + 2 not in rows and toxic + 1 in rows
    assert rows[toxic + 3] == texts[toxic + 3]
    assert rows[toxic + 4].startswith("end of another")
    assert rows[ODD_TEXTS.index("x\x1cy z")] == "x\x1cy z"


def test_rows_without_id_stay(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "b"), (2, "c")], "doc_id long, text string")
    assert without(docs, docs.where("doc_id = 1 or doc_id is null")).count() == 2
    assert cut_repeated_passages(spark, docs, "").count() == 3


def test_an_id_of_a_copy_does_not_take_other_texts_along(spark):
    x, y = random_texts(40, words=300, vocabulary=900, seed=4)[:2]
    docs = spark.createDataFrame([(3, x), (5, x), (5, y)], "doc_id long, text string")
    for stage in (drop_exact_copies, drop_near_copies):
        assert sorted(map(tuple, stage(spark, docs, "").collect())) == [(3, x), (5, y)]


def test_copies_go_when_ids_repeat_or_are_missing(spark):
    x, y, z = random_texts(40, words=300, vocabulary=900, seed=6)[:3]
    rows = [(1, x), (1, x), (None, y), (None, y), (None, z), (7, z), (7, z)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for stage in (drop_exact_copies, drop_near_copies):
        found = [tuple(r) for r in stage(spark, docs, "").collect()]
        assert len(found) == 3 and set(found) == {(1, x), (None, y), (7, z)}
    passage = " ".join(map(str, range(60)))
    for doc in (1, None):
        docs = spark.createDataFrame([(doc, f"{passage} a"), (doc, f"{passage} b")],
                                     "doc_id long, text string")
        kept = sorted(len(r.text.split()) for r in cut_repeated_passages(spark, docs, "").collect())
        assert kept == [1, 61]


def test_columns_named_like_a_row_key_are_kept(spark):
    x, y = random_texts(2, words=300, vocabulary=900, seed=9)
    rows = [(1, x, "a", 7), (2, x, "b", 8), (3, y, "c", None), (3, y, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string, Row_Key_ int")
    for stage in (drop_exact_copies, drop_near_copies, cut_repeated_passages):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert {tuple(r)[2:] for r in kept.where("text <> ''").collect()} == {("a", 7), ("c", None)}


def test_whole_run(spark):
    for root in (SMALL, ODD):
        pieces = run(spark, root)
        assert pieces.count() > 0
        assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()
