"""Duplicate removal: exact repeats, and "first row per business key" under a declared order.

The first row per key is found with one aggregation (the minimum of an ordering struct), not a
window, so the rows of a key are never sorted or held together. They are dealt out by the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import col_of


# Ordering terms. Each returns columns whose ascending struct order gives the wanted order.
def asc(c: Column | str, nulls_last: bool = True) -> list[Column]:
    c = col_of(c)
    return [c.isNull() if nulls_last else c.isNotNull(), c]


def desc_number(c: Column | str, nulls_last: bool = True) -> list[Column]:
    c = col_of(c)
    return [c.isNull() if nulls_last else c.isNotNull(), -c]


def desc_time(c: Column | str, nulls_last: bool = True) -> list[Column]:
    c = col_of(c)
    return [c.isNull() if nulls_last else c.isNotNull(), -F.unix_micros(c.cast("timestamp"))]


def first_true(cond: Column) -> list[Column]:
    """Rows where ``cond`` holds come first (null counts as false)."""
    return [~F.coalesce(cond, F.lit(False))]


def dedupe_rows(df: DataFrame, count_col: str | None = None) -> DataFrame:
    """Every distinct row once; nulls equal nulls. Optionally count the copies."""
    if count_col is None:
        return df.distinct()
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  count_col: str | None = None) -> DataFrame:
    """One row per ``keys`` (nulls equal nulls): the first under ``order``.

    The remaining columns follow the ordering as a last tiebreak, so the chosen row is the same on
    every run whatever the partitioning. Rows are dealt out by all of ``keys``: after a join on one
    of them (the patient), Spark would otherwise keep all of a patient's rows in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    terms = [c.alias(f"_order{i}") for i, c in enumerate(order)]
    for i, c in enumerate(rest):
        terms += [F.col(c).isNull().alias(f"_null{i}"), F.col(c)]
    best = F.min(F.struct(*terms))
    df = df.repartition(*keys)
    aggs = [best.alias("_best")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_best.{c}").alias(c) for c in rest]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)
