"""Earthquake layers: day replacement, plain appends, Berlin event days, text round trip."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from varda.plans import quakes
from varda.sinks.warehouse import Warehouse
from varda.sources.tables import read_table


def feed(spark, rows):
    # Made-up feed rows: (id, UTC time, magnitude, load_date).
    base = spark.createDataFrame(rows, "id string, time timestamp, mag double, load_date date")
    extra = [F.lit(None).cast(t).alias(n) for n, t in quakes.FEED_FIELDS if n not in ("id", "time", "mag")]
    return base.select("*", *extra).withColumn("updated", F.col("time"))


def test_berlin_event_days(spark):
    d = dt.date(2026, 3, 20)
    rows = [
        ("a", dt.datetime(2026, 3, 20, 8, 0), 2.0, d),
        ("b", dt.datetime(2026, 3, 20, 12, 0), None, d),
        ("c", dt.datetime(2026, 3, 20, 23, 30), 4.0, d),
    ]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    got = {r["date"]: (r["count"], r["avg"]) for r in quakes.run_quake_marts(feed(spark, rows), wh).collect()}
    assert got == {dt.date(2026, 3, 20): (2, 2.0), dt.date(2026, 3, 21): (1, 4.0)}


def test_replace_keeps_counts_and_append_doubles_them(spark):
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    rows = [("a", dt.datetime(2026, 1, 1, 6), 1.0, d1), ("b", dt.datetime(2026, 1, 2, 6), 1.0, d2)]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    raw = quakes.land_raw_days(feed(spark, rows), wh)
    quakes.load_ods(raw, wh, "replace")
    quakes.load_ods(quakes.read_raw_days(wh, d1, d1), wh, "replace")
    assert quakes.read_ods(wh).count() == 2
    quakes.load_ods(quakes.read_raw_days(wh, d1, d1), wh, "append")
    counts = {r["date"]: r["count"] for r in quakes.daily_event_stats(quakes.read_ods(wh)).collect()}
    assert counts == {d1: 2, d2: 1}


def test_rerunning_a_day_replaces_only_that_partition(spark):
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    quakes.land_raw_days(feed(spark, [("a", dt.datetime(2026, 1, 1, 6), 1.0, d1), ("b", dt.datetime(2026, 1, 2, 6), 1.0, d2)]), wh)
    quakes.land_raw_days(feed(spark, [("c", dt.datetime(2026, 1, 1, 7), 3.0, d1)]), wh, d1, d1)
    ids = sorted(r["id"] for r in quakes.read_raw_days(wh).collect())
    assert ids == ["b", "c"]


def test_mart_refresh_keeps_days_without_new_rows(spark):
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    quakes.run_quake_marts(feed(spark, [("a", dt.datetime(2026, 1, 1, 6), 1.0, d1)]), wh)
    got = quakes.run_quake_marts(feed(spark, [("b", dt.datetime(2026, 1, 2, 6), 5.0, d2)]), wh, d2, d2)
    assert [(r["date"], r["count"]) for r in got.collect()] == [(d2, 1)]
    assert {r["date"] for r in quakes.read_marts(wh).collect()} == {d1, d2}


def test_mart_refresh_opens_only_load_days_that_hold_the_event_day(spark):
    days = [dt.date(2026, 1, day) for day in (1, 2, 3)]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    rows = [(f"e{i}", dt.datetime(2026, 1, i + 1, 6), float(i), day) for i, day in enumerate(days)]
    rows.append(("late", dt.datetime(2026, 1, 1, 7), 4.0, days[1]))
    quakes.run_quake_marts(feed(spark, rows), wh)
    folder = f"{wh.path(quakes.ODS_NS, quakes.ODS_TABLE)}/load_date=2026-01-03"
    with open(f"{folder}/part-damaged.parquet", "w") as file:  # whoever opens this load day fails
        file.write("not a parquet file")
    stats = quakes.daily_event_stats(quakes.read_ods_of_event_days(wh, days[0], days[0]), days[0], days[0])
    assert [(r.date, r["count"], r.avg) for r in stats.collect()] == [(days[0], 2, 2.0)]
    with pytest.raises(Exception, match="part-damaged"):
        quakes.daily_event_stats(quakes.read_ods_of_event_days(wh, days[2]), days[2]).collect()


def test_ods_time_text_is_berlin_local_and_casts_back(spark):
    instants = [dt.datetime(2026, 1, 1, 23, 30, 0, 123456), dt.datetime(2026, 7, 1, 22, 15)]
    df = feed(spark, [(str(i), t, 1.0, t.date()) for i, t in enumerate(instants)])
    text = quakes.to_ods_rows(quakes.conform_feed(df)).select("time", F.col("time").cast("timestamp").alias("back"))
    rows = sorted(text.collect(), key=lambda r: r["back"])
    assert rows[0]["time"] == "2026-01-02 00:30:00.123456+01:00"
    assert rows[1]["time"] == "2026-07-02 00:15:00.000000+02:00"
    assert [r["back"] for r in rows] == instants


def test_catch_up_fetches_each_day_of_the_range(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = ",".join(n for n, _ in quakes.FEED_FIELDS)
    blank = "," * (len(quakes.FEED_FIELDS) - 1)
    names = [n for n, _ in quakes.FEED_FIELDS]

    def line(event_id, time, mag):
        # Made-up feed line: only time, mag, id and updated are filled.
        cells = blank.split(",")
        cells[names.index("time")] = time
        cells[names.index("updated")] = time
        cells[names.index("mag")] = mag
        cells[names.index("id")] = event_id
        return ",".join(cells)

    with open(os.path.join(folder, "feed_2026-03-20.csv"), "w") as f:
        f.write(header + "\n" + line("a", "2026-03-20T08:00:00Z", "2.0") + "\n" + line("c", "2026-03-20T23:30:00Z", "4.0") + "\n")
    with open(os.path.join(folder, "feed_2026-03-21.csv"), "w") as f:
        f.write(header + "\n")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    got = quakes.catch_up_from_feed(spark, f"file://{folder}/feed_{{start}}.csv", "2026-03-20", "2026-03-21", wh)
    assert {r["date"]: (r["count"], r["avg"]) for r in got.collect()} == {
        dt.date(2026, 3, 20): (1, 2.0),
        dt.date(2026, 3, 21): (1, 4.0),
    }
    assert quakes.read_raw_days(wh).count() == 2


def test_rerun_of_a_day_that_lost_its_rows_clears_it(spark, sf_dir):
    feed = read_table(spark, sf_dir, "quake_feed").where("load_date between '2026-02-01' and '2026-02-04'")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    quakes.run_quake_marts(feed, wh, "2026-02-01", "2026-02-04")
    quakes.run_quake_marts(feed.where("load_date != '2026-02-02'"), wh, "2026-02-02", "2026-02-03")
    expected = feed.where("load_date != '2026-02-02'").count()
    assert quakes.read_raw_days(wh).count() == quakes.read_ods(wh).count() == expected


def test_append_mode_numbers_the_copies_of_the_reloaded_day(spark, sf_dir):
    feed = read_table(spark, sf_dir, "quake_feed")
    first_day = feed.agg(F.min("load_date")).first()[0]
    got = quakes.quake_ods_append_load(spark, sf_dir)
    copies = {(r["load_date"], r["copy"]): r["n"] for r in got.groupBy("load_date", "copy").agg(F.count(F.lit(1)).alias("n")).collect()}
    day_rows = feed.where(F.col("load_date") == first_day).count()
    assert copies[(first_day, 1)] == copies[(first_day, 2)] == day_rows
    assert all(copy == 1 for (day, copy) in copies if day != first_day)
    assert got.count() == feed.count() + day_rows
