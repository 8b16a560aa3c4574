"""Joins in which one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_ROWS = 200_000  # rows of one key that a task takes


def spread_join(many: DataFrame, few: DataFrame, key: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Inner join on ``key`` that deals the rows of a frequent key over several tasks.

    A key with more than ``task_rows`` rows in ``many`` is cut into parts; its rows in ``few`` are
    repeated for each of them. Other keys are joined as they are. The list of frequent keys has at
    most one row for ``task_rows`` rows of ``many``, whose rows must come in a repeatable order, as
    from files.
    """
    frequent = (many.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
                .where(F.col("_rows") > task_rows)
                .select(key, F.ceil(F.col("_rows") / task_rows).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    cut = (many.withColumn("_row", F.monotonically_increasing_id()).join(frequent, key, "left")
           .withColumn("_part", F.pmod("_row", parts)).drop("_row", "_parts"))
    repeated = (few.join(frequent, key, "left")
                .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
                .drop("_parts"))
    return cut.join(repeated, [key, "_part"]).drop("_part")
