"""Cleaning a corpus of documents for language-model training, from raw texts to packed tokens.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and returns the documents
that stay, with their columns; the last returns the packed pieces. ``sf_dir`` holds the tables
``documents`` and ``labels``.

Every stage decides row by row. A null text counts as empty, and an empty text stays as long as it is
no copy of another. Of copies, repeated rows included, the row with the smallest id stays; rows without
an id come last. Further columns are carried along, whatever their names. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmspark.llm.exact_dedup import exact_duplicates
from cdmspark.llm.jobs import table, word_vocabulary
from cdmspark.llm.packing import pack_documents
from cdmspark.llm.simhash_dedup import simhash_duplicates
from cdmspark.llm.substring_dedup import remove_repeated_passages
from cdmspark.llm.toxicity import fit_toxicity, toxicity_score
from cdmspark.operators.lineage import materialize

TOXIC = 0.3


def free_name(docs: DataFrame) -> str:
    """A name that no column of ``docs`` has."""
    taken, name = {c.lower() for c in docs.columns}, "row_key"
    while name in taken:
        name += "_"
    return name


def keyed(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with a column ``key`` that no two rows share. It follows the order of ids, with rows
    that have none last, and is the id itself when every row has its own. Otherwise the rows are
    written with their keys, which would not stay the same if computed again."""
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    if ids.where("rows > 1 or doc_id is null").isEmpty():
        return docs.withColumn(key, F.col("doc_id"))
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), F.col(key)]
    number = F.monotonically_increasing_id()
    return materialize(docs.withColumn(key, number).repartitionByRange(*order)
                       .sortWithinPartitions(*order).withColumn(key, number))


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the keys in ``dropped``; rows without a key always stay."""
    return docs.join(dropped.select(key).distinct(), key, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the threshold."""
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(model, F.col("text")) < TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each text, that with the smallest id."""
    key = free_name(docs)
    rows = keyed(docs, key)
    copies = exact_duplicates(rows, id_col=key).where(~F.col("kept"))
    return without(rows, copies.select(F.col("doc_id").alias(key)), key).drop(key)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the smallest id of each group of near copies."""
    key = free_name(docs)
    rows = keyed(docs, key)
    copies = simhash_duplicates(rows, id_col=key).where("doc_id <> component_id")
    return without(rows, copies.select(F.col("doc_id").alias(key)), key).drop(key)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that earlier ones hold; ``n_chars`` follows the text."""
    others, key = [c for c in docs.columns if c != "text"], free_name(docs)
    found = remove_repeated_passages(keyed(docs, key), id_col=key, carry=others, keep_layout=True)
    text = F.col("kept_text")
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return found.select([new.get(c, F.col("carried").getField(c)).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 2048 tokens."""
    return pack_documents(docs, word_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder before the next."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
