"""Dense surrogate ids and "previous row" links that scale past one partition.

A ``row_number()`` over an unpartitioned window moves every row into one task. Instead the rows
are range-partitioned on the sort order, numbered inside each range, and shifted by the row
count of all earlier ranges (one number per partition, bounded by the partition count, not by the
data). When the order is total the ids are a pure function of the
data: repartitioning or re-running gives the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .lineage import materialize

_PART = "_id_part"
_POS = "_id_pos"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _in_ranges(df: DataFrame, order: Sequence[Column | str], num_partitions: int | None
               ) -> DataFrame:
    """Rows dealt out by ranges of ``order`` and sorted, with the number of their range.

    They are materialized, so that all who read them see one partitioning: the bounds of the ranges
    come from sampling. So is ``df``, which sampling would otherwise compute once or twice more.
    """
    n = _partitions(df, num_partitions)
    return materialize(materialize(df).repartitionByRange(n, *order).sortWithinPartitions(*order)
                       .withColumn(_PART, F.spark_partition_id())
                       .withColumn(_POS, F.monotonically_increasing_id()
                                   - F.shiftleft(F.col(_PART).cast("long"), 33)))


def _offset(ranges: DataFrame, amount: Column) -> Column:
    """What all ranges before a row's own add up to. They are summed once, for all who read the rows."""
    sums = dict(ranges.groupBy(_PART).agg(F.sum(amount)).collect())
    before = accumulate((sums.get(part) or 0 for part in range(max(sums, default=0))), initial=0)
    return F.lit(list(before)).cast("array<bigint>")[F.col(_PART)]


def assign_dense_ids(df: DataFrame, order: Sequence[Column | str], id_col: str,
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..n following ``order`` (ascending, nulls first unless stated)."""
    tagged = _in_ranges(df, order, num_partitions)
    return (tagged.withColumn(id_col, _offset(tagged, F.lit(1)) + F.col(_POS) + 1)
            .drop(_PART, _POS))


def running_total(df: DataFrame, order: Sequence[Column | str], amount: str, out_col: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``amount`` over all rows before this one in ``order``."""
    tagged = _in_ranges(df, order, num_partitions)
    before = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.withColumn(out_col, F.coalesce(F.sum(amount).over(before), F.lit(0))
                              + _offset(tagged, F.col(amount)))
            .drop(_PART, _POS))


def link_previous(df: DataFrame, id_col: str, group_col: str,
                  carry: dict[str, str]) -> DataFrame:
    """Attach columns of the row whose id is one less, when it has the same ``group_col``.

    With ids dense over an order that starts with ``group_col``, that row is the previous row
    of the group, so a per-group window (one task for a hot group) is not needed: this is an
    equi-join on the id, which spreads evenly. ``carry`` maps new column -> source column.
    """
    prev = df.select(
        (F.col(id_col) + 1).alias(id_col),
        F.col(group_col).alias("_prev_group"),
        *[F.col(src).alias(f"_prev_{name}") for name, src in carry.items()],
    )
    out = df.join(prev, id_col, "left")
    same = F.col("_prev_group").eqNullSafe(F.col(group_col))
    for name in carry:
        out = out.withColumn(name, F.when(same, F.col(f"_prev_{name}")))
    return out.drop("_prev_group", *[f"_prev_{name}" for name in carry])


def position_in_group(df: DataFrame, id_col: str, group_col: str, out_col: str) -> DataFrame:
    """1-based position of each row inside its group, from dense ids ordered by group first."""
    first = df.groupBy(group_col).agg(F.min(id_col).alias("_first_id"))
    return (df.join(first, df[group_col].eqNullSafe(first[group_col]))
            .drop(first[group_col])
            .withColumn(out_col, (F.col(id_col) - F.col("_first_id") + 1).cast("int"))
            .drop("_first_id"))
