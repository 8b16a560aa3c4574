"""Point-in-interval joins: give each point (a stay start, an order date) the interval that
contains it (a visit, a stay), preferring the latest- or earliest-starting one.

Intervals of one entity may overlap in any number. So they are first cut into segments that do
not: each stretch of time belongs to the interval preferred there. A point then lies in one segment
at most, and a plain join attaches it, without gathering candidates or joining results back.

Intervals are expanded over the calendar months they cover, and the month is part of the join key,
so the rows of an entity with many admissions spread over many keys. No interval is expanded beyond
the month of the latest point, however late it ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import wall_micros


@dataclass(frozen=True)
class KeyPair:
    """A point column matched to an interval column; ``null_safe`` lets null equal null."""

    point: str
    interval: str
    null_safe: bool = False


def month_index(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def winners(rows: Iterable[tuple], latest: bool) -> Iterator[tuple]:
    """Segments ``(group, start, end, item)`` that do not overlap, from intervals of the same form
    sorted by group and start. Where intervals overlap, the last of them holds the segment, or the
    first. Only the intervals that are open at the current time are kept."""
    active: list[tuple] = []
    group, at = None, 0
    for number, (own, start, end, item) in enumerate(chain(rows, [(None, math.inf, 0, None)])):
        limit = start if own == group else math.inf
        while active and at < limit:
            _, stop, held = active[0]
            if stop <= at:
                heappop(active)
                continue
            yield group, at, min(stop, limit), held
            at = min(stop, limit)
        if own != group:
            group, active = own, []
        at = start
        heappush(active, (-number if latest else number, end, item))


def disjoint_segments(intervals: DataFrame, keys: Sequence[str], start: str, end: str,
                      payload: Sequence[str], last_month: Column, prefer: str,
                      tiebreak: Sequence[str]) -> DataFrame:
    """``keys``, ``_seg_month``, ``_seg_from`` and ``_seg_to`` (microseconds, the latter excluded) and
    ``payload`` of the preferred interval for each stretch of time up to ``last_month``."""
    s, e = F.col(start), F.col(end)
    month = F.col("_seg_month")

    def opens(b: Column) -> Column:
        first_day = F.make_date(F.floor(b / 12).cast("int"), (b % 12 + 1).cast("int"), F.lit(1))
        return F.unix_date(first_day) * F.lit(86_400_000_000).cast("long")

    last = F.least(month_index(e), last_month)
    order = [F.col(c) for c in dict.fromkeys([start, *tiebreak, *payload])]
    rows = (intervals.where((month_index(s) <= last_month) & (e.isNull() | (e >= s)))
            .withColumn("_seg_month", F.explode(F.sequence(month_index(s), last)))
            .withColumn("_seg_from", F.greatest(wall_micros(s), opens(month)))
            .withColumn("_seg_to", F.least(wall_micros(e) + 1, opens(month + 1)))
            .repartition(*keys, "_seg_month").sortWithinPartitions(*keys, "_seg_month", *order))
    columns = [*keys, "_seg_month", "_seg_from", "_seg_to", *payload]
    groups = len(keys) + 1

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: list[pa.DataType] = []

        def read() -> Iterator[tuple]:
            for batch in batches:
                kinds[:] = batch.schema.types
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    yield row[:groups], row[groups], row[groups + 1], row[groups + 2:]

        found = winners(read(), prefer == "latest")
        while part := list(islice(found, 10_000)):
            values = zip(*((*group, a, b, *item) for group, a, b, item in part))
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, kind) for v, kind in zip(values, kinds)], columns)

    rows = rows.select(*dict.fromkeys(columns))
    return rows.mapInArrow(sweep, rows.schema)


def attach_containing_interval(points: DataFrame, intervals: DataFrame, *, point_time: str,
                               keys: Sequence[KeyPair], start: str, end: str,
                               payload: Sequence[str], prefer: str = "latest",
                               tiebreak: Sequence[str] = (), latest: Column | None = None,
                               how: str = "left") -> DataFrame:
    """``points`` with the ``payload`` columns of the interval that contains ``point_time``.

    An interval contains the point when ``start <= point_time <= end``; a null end is open.
    ``prefer`` is ``latest`` (greatest start, then greatest tiebreak) or ``earliest`` (least
    start, then least tiebreak). No row multiplies; unmatched ones have nulls, or drop when ``how``
    is ``inner``. ``latest`` is a time that no point exceeds; by default it is read from the points,
    which are then computed twice.
    """
    if latest is None:
        latest = points.select(F.max(point_time)).scalar()
    ren = {c: f"_iv_{c}" for c in dict.fromkeys([*[k.interval for k in keys], start, end,
                                                 *payload, *tiebreak])}
    own = list(dict.fromkeys(ren[k.interval] for k in keys))
    iv = intervals.select(*[F.col(c).alias(a) for c, a in ren.items()])
    iv = iv.where(F.col(ren[start]).isNotNull())
    segments = disjoint_segments(
        iv, own, ren[start], ren[end], [ren[c] for c in payload if ren[c] not in own],
        month_index(latest), prefer, [ren[c] for c in tiebreak])
    at = points.select("*", month_index(F.col(point_time)).alias("_pt_month"),
                       wall_micros(point_time).alias("_pt_micros"))
    cond = ((F.col("_pt_month") == F.col("_seg_month")) & (F.col("_seg_from") <= F.col("_pt_micros"))
            & (F.col("_pt_micros") < F.col("_seg_to")))
    for k in keys:
        pc, ic = at[k.point], segments[ren[k.interval]]
        cond = cond & (pc.eqNullSafe(ic) if k.null_safe else (pc == ic))
    return at.join(segments, cond, how).select(
        *[at[c] for c in points.columns], *[segments[ren[c]].alias(c) for c in payload])


def attach_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "left") -> DataFrame:
    """Join on same-named columns with null equal to null, keeping one copy of each key."""
    cond = None
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                       for c in right.columns])
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
