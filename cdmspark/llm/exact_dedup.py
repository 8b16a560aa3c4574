"""Exact duplicates of documents: texts that are the same but for the case of A-Z.

Built from DataFrame functions alone. Documents are grouped by a 128-bit digest and by the text
itself, so equal digests count as duplicates only when the bytes agree. Both groupings combine
rows before the shuffle, so a text that a third of all rows share never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.lineage import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalized(text: Column) -> Column:
    """A-Z in lower case, other characters as they are; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def exact_duplicates(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id",
                     text_col: str = "text",
                     digest: Callable[[Column], Column] = lambda text: F.unhex(F.md5(text)),
                     ) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per row of ``docs``.

    Of equal texts the row with the ``smallest`` or ``largest`` id stays. A null text counts as
    empty. A row without an id stays only when its whole group has none (``keep_id`` is null
    then). Rows that repeat an id and a text share one fate. ``text_sha256`` is of the
    normalised text. Further columns are not read.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    keyed = (docs.select(F.col(id_col).alias("doc_id"), normalized(F.col(text_col)).alias("_text"))
             .withColumn("_digest", digest(F.col("_text"))))
    texts = (keyed.groupBy("_digest", "_text")
             .agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    groups = materialize(
        texts.groupBy("_digest").agg(best("keep_id").alias("keep_id"),
                                     F.sum("group_size").alias("group_size"),
                                     F.count(F.lit(1)).alias("_texts"))
        .where(F.col("group_size") > 1))
    sha = F.sha2("_text", 256).alias("text_sha256")
    found = keyed.select("doc_id", "_digest", sha).join(groups, "_digest", "left")
    if not groups.where(F.col("_texts") > 1).isEmpty():  # different texts with one digest
        shared = groups.where(F.col("_texts") > 1).select("_digest")
        apart = (keyed.join(shared, "_digest", "left_semi").join(texts, ["_digest", "_text"])
                 .select("doc_id", sha, "keep_id", "group_size"))
        found = (found.where(F.coalesce(F.col("_texts"), F.lit(1)) == 1)
                 .select("doc_id", "text_sha256", "keep_id", "group_size").unionByName(apart))
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
