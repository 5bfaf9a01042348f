"""Aftershocks against comparing all pairs, at the poles and across the 180th meridian too."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from varda.operators.nearby import follow_nearby
from varda.plans import quakes


def _distance(a, b):
    """By the angle between two vectors, another formula than the library's."""
    (la, oa), (lb, ob) = ((math.radians(p[2]), math.radians(p[3])) for p in (a, b))
    u, v = ((math.cos(x) * math.cos(y), math.cos(x) * math.sin(y), math.sin(x)) for x, y in ((la, oa), (lb, ob)))
    return 6371 * math.atan2(math.dist((0, 0, 0), (u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0])), sum(map(math.prod, zip(u, v))))


def _events(n, seed=1):
    rng, start = random.Random(seed), dt.datetime(2026, 1, 1)
    centres = [(0, 179.9), (89.5, 10), (-89.9, -170), (50, 0), (0, 0)]
    rows = []
    for i in range(n):
        latitude, longitude = rng.choice(centres)
        latitude = max(-90.0, min(90.0, latitude + rng.uniform(-3, 3)))
        longitude = (longitude + rng.uniform(-3, 3) * (30 if abs(latitude) > 80 else 1) + 180) % 360 - 180
        mag = rng.choice([None, 2.0, 4.9, 5.0, 5.0, 6.5])
        rows.append((f"e{i}", start + dt.timedelta(hours=rng.randint(0, 2000)), latitude, longitude, mag))
    return rows


SCHEMA = "id string, time timestamp, latitude double, longitude double, mag double"


@pytest.mark.parametrize("radius, days", [(200, 30), (25, 3), (9000, 30), (30000, 90)])
def test_aftershocks_equal_comparing_all_pairs(spark, radius, days):
    events = _events(250)
    expected = {}
    for main in events:
        if main[4] is not None and main[4] >= 5:
            later = [e[4] for e in events if dt.timedelta(0) < e[1] - main[1] <= dt.timedelta(days=days)
                     and e[4] is not None and e[4] < main[4] and _distance(main, e) <= radius]
            expected[main[0]] = (len(later), max(later, default=None))
    found = quakes.aftershocks(spark.createDataFrame(events, SCHEMA), radius_km=radius, days=days).collect()
    assert {r.id: (r.aftershocks, r.largest_mag) for r in found} == expected


def test_limits_are_inclusive_and_no_cross_join_is_planned(spark):
    start = dt.datetime(2026, 1, 1)
    events = [("main", start, 10.0, 179.99, 6.0), ("same time", start, 10.0, 179.99, 5.5)]
    events += [("last moment", start + dt.timedelta(days=30), 10.0, -179.99, 4.0)]
    events += [("too late", start + dt.timedelta(days=30, microseconds=1), 10.0, 179.99, 4.0)]
    frame = spark.createDataFrame(events, SCHEMA)
    pairs = follow_nearby(frame.where("mag = 6"), frame, 200, 30 * 24 * 3600)
    assert [r.id for r in pairs.select("event.id").collect()] == ["last moment"]
    plan = pairs._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert quakes.aftershocks(frame.limit(0)).count() == 0
