"""Ordered counter changes split over many tasks equal one sequential replay."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from varda.operators.counters import accept_counter_changes, counters_after, decide_steps


def replay(rows):
    """Sequential reading of the rule, per key in (time, id) order."""
    state, out = {}, {}
    for key, change_id, at, delta, start in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        if key not in state:
            state[key] = 0 if start is None else start
        proposed = state[key] + (0 if delta is None else delta)
        ok = proposed >= 0
        if ok:
            state[key] = proposed
        out[change_id] = ok
    return out


def random_changes(seed: int, hot_rows: int):
    # Made-up change requests: one hot key, a few small keys, nulls and a negative start.
    rng = random.Random(seed)
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    change_id = 0
    keys = [("HOT", 3, hot_rows), ("NEG", -4, 40), ("NULL", None, 30)] + [(f"K{i}", rng.randint(0, 5), 5) for i in range(20)]
    for key, start, n in keys:
        for _ in range(n):
            change_id += 1
            delta = rng.choice([None, -3, -2, -1, -1, -1, 0, 1, 2, 5, 9])
            at = t0 + dt.timedelta(minutes=rng.randint(0, 100_000))
            rows.append((key, change_id, at, delta, start))
    return rows


@pytest.mark.parametrize("tried", [64, 0])
def test_split_walk_equals_sequential_replay(spark, tried):
    rows = random_changes(7, 3000)
    df = spark.createDataFrame(rows, "sku string, change_id long, at timestamp, delta int, start int")
    decided = accept_counter_changes(
        df, key="sku", change_id="change_id", order=["at"], delta="delta", start="start", partitions=7, tried_starts=tried
    )
    got = {r["change_id"]: r["accepted"] for r in decided.collect()}
    assert got == replay(rows)


@pytest.mark.parametrize("stock", [0, 700, 4900, 6000])
def test_one_deep_change_leaves_a_hot_key_spread_over_tasks(spark, stock):
    # Made-up change requests: one takes 5,000 units of a product that others change by a few.
    rng = random.Random(stock)
    t0 = dt.datetime(2026, 1, 1)
    rows = [("HOT", i, t0 + dt.timedelta(minutes=i), rng.choice([-3, -2, 1, 3]), stock) for i in range(3000)]
    rows[1700] = ("HOT", 1700, rows[1700][2], -5000, stock)
    df = spark.createDataFrame(rows, "sku string, change_id long, at timestamp, delta int, start int")
    decided = accept_counter_changes(
        df, key="sku", change_id="change_id", order=["at"], delta="delta", start="start", partitions=7
    )
    got = decided.withColumn("task", F.spark_partition_id()).collect()
    assert {r["change_id"]: r["accepted"] for r in got} == replay(rows)
    assert len({r["task"] for r in got}) == 7


def test_several_starts_at_once_match_single_walks():
    steps = np.random.default_rng(3).choice([-3, -1, -1, 0, 2, 4], size=200).astype(np.int64)
    starts = [-5, *range(300)]
    assert counters_after(steps, starts).tolist() == [decide_steps(start, steps)[1] for start in starts]


def test_no_changes_give_no_decisions(spark):
    df = spark.createDataFrame([], "sku string, change_id long, at timestamp, delta int, start int")
    assert accept_counter_changes(df, "sku", "change_id", ["at"], "delta", "start").count() == 0
