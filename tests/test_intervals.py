"""Points in overlapping intervals, against comparing every point with every interval."""

import datetime as dt
import random

import pytest

from cdmspark.operators.intervals import KeyPair, attach_containing_interval, winners


@pytest.mark.parametrize("latest", [True, False])
def test_segments_do_not_overlap_and_hold_the_preferred_interval(latest):
    r = random.Random(3)
    rows = []
    for group in range(60):
        starts = sorted(r.randrange(30) for _ in range(r.randrange(12)))
        rows += [((group,), a, a + r.randrange(1, 20), i) for i, a in enumerate(starts)]
    found = list(winners(iter(rows), latest))
    assert len(found) <= 2 * len(rows)
    for group in range(60):
        own = [x for x in rows if x[0] == (group,)]
        for t in range(60):
            want = [i for _, a, b, i in own if a <= t < b]
            got = [i for g, a, b, i in found if g == (group,) and a <= t < b]
            assert got == ([max(want) if latest else min(want)] if want else [])


@pytest.mark.parametrize("prefer", ["latest", "earliest"])
def test_every_point_stays_and_takes_one_interval(spark, prefer):
    """Random stays of five wards, some open, some unnamed, over two years."""
    r = random.Random(5)
    first = dt.datetime(2020, 1, 1)

    def time(days):
        return first + dt.timedelta(days=r.randrange(days), microseconds=r.randrange(3))

    wards = ["a", "b", None, "d", "e"]
    stays = []
    for i in range(200):
        start = time(600)
        end = None if r.random() < 0.1 else start + dt.timedelta(days=r.randrange(-1, 90))
        stays.append((r.choice(wards), start, end, i))
    points = [(r.choice(wards), None if r.random() < 0.05 else time(700), i) for i in range(400)]
    points += points[:20]
    found = attach_containing_interval(
        spark.createDataFrame(points, "ward string, at timestamp_ntz, n int"),
        spark.createDataFrame(stays, "ward string, s timestamp_ntz, e timestamp_ntz, stay int"),
        point_time="at", keys=[KeyPair("ward", "ward", null_safe=True)], start="s", end="e",
        payload=["stay"], prefer=prefer, tiebreak=["stay"])
    want = []
    for ward, at, n in points:
        fits = [(s, i) for w, s, e, i in stays
                if w == ward and at is not None and s <= at and (e is None or at <= e)]
        best = (max(fits) if prefer == "latest" else min(fits))[1] if fits else None
        want.append((ward, at, n, best))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_no_intervals_or_points(spark):
    points = spark.createDataFrame([("a", dt.datetime(2020, 1, 1))], "k string, at timestamp_ntz")
    stays = spark.createDataFrame([], "k string, s timestamp_ntz, e timestamp_ntz, stay int")
    how = dict(point_time="at", keys=[KeyPair("k", "k")], start="s", end="e", payload=["stay"])
    assert attach_containing_interval(points, stays, **how).first().stay is None
    assert attach_containing_interval(points.where("false"), stays, **how).isEmpty()
