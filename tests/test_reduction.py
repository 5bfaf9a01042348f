"""Callers' own reductions and running sums against plain loops, with one key that holds most rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from varda.operators import reduction
from varda.operators.reduction import Reduction, reduce_groups
from varda.operators.running import sum_before
from varda.plans import quakes, sensors


def test_own_reduction_equals_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(reduction, "HELD_GROUPS", 3)
    monkeypatch.setattr(reduction, "MERGED_AT_ONCE", 2)
    rng = random.Random(3)
    rows = [(rng.choice(["hot"] * 6 + ["a", "b", "c", "d", "e", None]), rng.randint(1, 2), rng.randint(0, 99)) for _ in range(2000)]
    longest_gap = Reduction(  # between neighbouring distinct values, which no built-in aggregate has
        start=lambda own: set(own["value"].tolist()),
        merge=lambda a, b: a | b,
        finish=lambda seen: (len(seen), max((b - a for a, b in zip(sorted(seen), sorted(seen)[1:])), default=None)),
        schema="seen long, gap long",
    )
    groups = defaultdict(set)
    for name, kind, value in rows:
        groups[name, kind].add(value)
    expected = {key: longest_gap.finish(seen) for key, seen in groups.items()}
    frame = spark.createDataFrame(rows, "name string, kind int, value long").repartition(7)
    found = reduce_groups(frame, ["name", "kind"], ["value"], longest_gap)
    assert {(r.name, r.kind): (r.seen, r.gap) for r in found.collect()} == expected
    assert reduce_groups(frame.limit(0), ["name"], ["value"], longest_gap).count() == 0


def test_completeness_of_hand_made_catalogues(spark):
    rows = [("x", 0.3), ("x", 0.39), ("x", 0.4), ("x", 0.45), ("x", 1.0), ("y", -0.05), ("z", 2.0), ("z", None), (None, 1.0)]
    found = quakes.network_completeness(spark.createDataFrame(rows, "net string, mag double"), min_events=1).collect()
    found = {r.net: r[1:] for r in found}
    assert found["x"][:3] == (5, 0.3, 5)  # both steps hold two events; the lower one counts
    assert abs(found["x"][3] - 0.4342944819 / (2.54 / 5 - 0.3)) < 1e-8
    assert found["y"][:3] == (1, -0.1, 1) and found["z"] == (1, 2.0, 1, None) and found[None][:1] == (1,)


def test_sums_before_each_row_equal_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), at, rng.randint(1, 9)) for at in range(500)]
    sums, expected = defaultdict(int), {}
    for key, at, value in rows:
        expected[at] = sums[key]
        sums[key] += value
    frame = spark.createDataFrame(rows, "key string, at long, value long").where("key is not null")
    found = {r.at: r.before for r in sum_before(frame, "key", [F.col("at")], "value", "before").collect()}
    assert found == {at: expected[at] for key, at, _ in rows if key is not None}


def test_temperature_anomalies_equal_a_plain_loop(spark):
    rng, start = random.Random(7), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(600):
        sensor = rng.choice(["hot", "hot", "hot", "still"])
        cents = 2000 if sensor == "still" and rng.random() < 0.97 else rng.choice([1990, 2000, 2010, 2020, 9000 if i % 40 == 0 else 2000])
        rows.append((f"r{i}", sensor, "here", start + dt.timedelta(hours=rng.randint(0, 24 * 12)), cents))
    expected = {}
    for name, sensor, _, at, cents in rows:
        base = [c for _, s, _, t, c in rows if s == sensor and dt.timedelta(0) < at - t <= dt.timedelta(days=2)]
        if len(base) >= 5 and abs(cents - statistics.fmean(base)) > 3 * statistics.stdev(base):
            expected[name] = (len(base), statistics.fmean(base) / 100, statistics.stdev(base) / 100)
    frame = spark.createDataFrame(rows, "reading_id string, sensor_id string, site string, recorded_at timestamp, cents int")
    fact = frame.withColumn("temperature_c", (F.col("cents") / 100).cast("decimal(6,2)"))
    found = sensors.temperature_anomalies(fact, days=2, min_readings=5, limit=3).collect()
    found = {r.reading_id: (r.baseline_readings, r.baseline_mean, r.baseline_std) for r in found}
    assert found.keys() == expected.keys() and any(v[2] == 0 for v in found.values())
    for name, values in expected.items():
        assert all(abs(a - b) < 1e-9 for a, b in zip(values, found[name]))
