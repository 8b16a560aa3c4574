"""Jobs of the training-data operators: one function per published result, ``job(spark, root)``.

``root`` holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as
``<name>.parquet``. The
vocabulary files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import embedding_dedup
from .bpe import decode_documents, encode_documents, read_vocabulary
from .exact_dedup import exact_duplicates
from .fill_in_middle import fill_in_middle, restored_text
from .importance_resampling import resample
from .license_scan import scan_licenses
from .packing import pack_documents
from .quality import fit_quality, quality_score
from .simhash_dedup import simhash_duplicates
from .substring_dedup import remove_repeated_passages
from .toxicity import fit_toxicity, toxicity_score
from .url_filter import Rule, judge_urls

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def word_vocabulary() -> str:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text they decode to."""
    vocabulary = word_vocabulary()
    encoded = encode_documents(table(spark, root, "documents"), vocabulary)
    return decode_documents(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    pieces = pack_documents(table(spark, root, "documents"), word_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path and verdict under the crawl's allow and block list."""
    return judge_urls(table(spark, root, "pages"), URL_RULES)


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays in its place: the newest, with the largest id."""
    return exact_duplicates(table(spark, root, "documents"), keep="largest")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near copies."""
    return simhash_duplicates(table(spark, root, "documents"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat an earlier one's passages, and what stays."""
    found = remove_repeated_passages(table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed",
                        F.sha2("kept_text", 256).alias("kept_sha256"))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def scored(docs: DataFrame, out: Column, score: Column, threshold: float = 0.3) -> DataFrame:
    return docs.select("doc_id", out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; a quarter of the labelled documents is kept from training."""
    docs, out = table(spark, root, "documents"), held_out(4, 2)
    model = fit_toxicity(docs, table(spark, root, "labels").where(~out))
    return scored(docs, out, toxicity_score(model, F.col("text")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality; a fifth of the labelled documents is kept from training."""
    docs, out = table(spark, root, "documents"), held_out(5, 0)
    model = fit_quality(docs, table(spark, root, "labels").where(~out))
    return scored(docs, out, quality_score(model, F.col("text")))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its number of near copies and its group."""
    return embedding_dedup.near_duplicate_vectors(table(spark, root, "embeddings"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice in the documents, with its place."""
    return scan_licenses(table(spark, root, "documents"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight towards the benchmark's texts; a tenth of the documents is drawn."""
    return resample(table(spark, root, "documents"), table(spark, root, "benchmark"))


def middles_moved_back(spark: SparkSession, root: str) -> DataFrame:
    """Where every document is cut to move its middle behind the rest, with digests of the
    arranged text and of the text restored from it."""
    found = fill_in_middle(table(spark, root, "documents"))
    restored = restored_text(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored, 256).alias("restored_sha256"))
