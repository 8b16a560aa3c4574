"""Concept names beside concept ids, for readers who have no vocabulary at hand."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_CONCEPT = "No matching concept"


def concept_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.endswith("concept_id")]


def used_concepts(tables: Iterable[DataFrame], concepts: DataFrame) -> DataFrame:
    """``(concept_id, concept_name)`` of the concepts that occur in ``tables``: a small part of a
    vocabulary, which Spark can broadcast when it knows the size."""
    ids = [t.select(F.explode(F.array(*[F.col(c).cast("long") for c in concept_columns(t)]))
                    .alias("concept_id")).distinct() for t in tables if concept_columns(t)]
    named = concepts.where("concept_id <> 0").groupBy("concept_id").agg(
        F.min("concept_name").alias("concept_name"))
    return named.join(reduce(DataFrame.union, ids), "concept_id", "left_semi")


def with_concept_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """``df`` with a column ``<column>_name`` after each concept id column."""
    columns = []
    for c in df.columns:
        columns.append(F.col(c))
        if c.endswith("concept_id"):
            name = f"{c}_name"
            n = names.select(F.col("concept_id").alias("_id"), F.col("concept_name").alias(name))
            df = df.join(n, F.col(c) == F.col("_id"), "left").drop("_id")
            columns.append(F.coalesce(name, F.lit(NO_CONCEPT)).alias(name))
    return df.select(*columns)
