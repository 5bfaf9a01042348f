"""Sensor cleaning, loading, rounding and audit rules on small hand-built drops."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, spark_rows
from varda.operators.quality import MissingColumnsError
from varda.plans import sensors
from varda.sinks.warehouse import Warehouse
from varda.sources.tables import read_table

COLUMNS = [
    "file_name",
    "line_no",
    "reading_id",
    "sensor_id",
    "site",
    "temperature_c",
    "humidity_pct",
    "battery_v",
    "status",
    "recorded_at",
]


def lines(spark, rows):
    # Made-up drop lines for the tests.
    return spark.createDataFrame(rows, ",".join(f"{c} {'int' if c == 'line_no' else 'string'}" for c in COLUMNS))


def row(file, n, rid, sensor="S-1", site="Lab", t="20.0", h="40.0", status="ok", ts="2026-02-12T09:00:00Z"):
    return (file, n, rid, sensor, site, t, h, "3.5", status, ts)


def collect_by_id(df):
    return {r["reading_id"]: r for r in df.collect()}


def test_invalid_last_copy_removes_valid_earlier_one(spark):
    df = lines(spark, [row("a.csv", 2, "R1"), row("a.csv", 3, "R1", t="n/a"), row("a.csv", 4, "R2")])
    assert set(collect_by_id(sensors.clean_readings(df))) == {"R2"}


def test_ids_differing_in_surrounding_whitespace_are_one_reading(spark):
    df = lines(spark, [row("a.csv", 2, " R1"), row("a.csv", 3, "R1\t", t="21.5"), row("a.csv", 4, " R1 ", t="22.5")])
    got = collect_by_id(sensors.clean_readings(df))
    assert list(got) == ["R1"] and got["R1"]["temperature_c"] == 22.5


def test_status_site_and_sensor_rules(spark):
    df = lines(
        spark,
        [
            row("a.csv", 2, "R1", status=None),
            row("a.csv", 3, "R2", status="   "),
            row("a.csv", 4, "R3", status=" OK "),
            row("a.csv", 5, "R4", site="  "),
            row("a.csv", 6, "R5", sensor=" \t"),
        ],
    )
    got = collect_by_id(sensors.clean_readings(df))
    assert got["R1"]["status"] == "ok"
    assert got["R2"]["status"] == ""
    assert got["R3"]["status"] == "ok"
    assert got["R4"]["site"] == ""
    assert "R5" not in got


@pytest.mark.parametrize(
    "text, expected",
    [
        ("21.5", 21.5),
        (" -3 ", -3.0),
        ("+4.", 4.0),
        (".5", 0.5),
        ("2.5e1", 25.0),
        ("NaN", None),
        ("inf", None),
        ("45,2", None),
        ("7d", None),
        ("", None),
        ("1e999", None),
    ],
)
def test_number_parsing(spark, text, expected):
    df = lines(spark, [row("a.csv", 2, "R1", t=text)])
    got = sensors.parse_lines(df).select("temperature_c").first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-02-12T09:12:30Z", dt.datetime(2026, 2, 12, 9, 12, 30)),
        ("2026-02-12 09:12:30", dt.datetime(2026, 2, 12, 9, 12, 30)),
        ("2026-02-12T09:12:30.987Z", dt.datetime(2026, 2, 12, 9, 12, 30)),
        ("2026-02-12T09:12:30+01:00", dt.datetime(2026, 2, 12, 8, 12, 30)),
        ("2026-02-12T00:30:00-02:30", dt.datetime(2026, 2, 12, 3, 0, 0)),
        ("2026-02-30T09:00:00Z", None),
        ("yesterday", None),
        (None, None),
    ],
)
def test_timestamp_parsing(spark, text, expected):
    df = lines(spark, [row("a.csv", 2, "R1", ts=text)])
    got = sensors.parse_lines(df).select(F.date_format("recorded_at", "yyyy-MM-dd HH:mm:ss")).first()[0]
    assert got == (None if expected is None else expected.strftime("%Y-%m-%d %H:%M:%S"))


def test_missing_required_columns_are_all_named(spark):
    df = lines(spark, [row("a.csv", 2, "R1")]).drop("site", "status")
    with pytest.raises(MissingColumnsError, match="site, status"):
        sensors.clean_readings(df)


def test_extra_and_missing_optional_columns_are_fine(spark):
    df = lines(spark, [row("a.csv", 2, "R1")]).drop("battery_v").withColumn("extra", F.lit(1))
    assert sensors.clean_readings(df).count() == 1


def test_daily_means_round_half_even_but_mart_rounds_half_up(spark):
    df = lines(spark, [row("a.csv", 2, "R1", t="0.12", h="0.12"), row("a.csv", 3, "R2", t="0.13", h="0.13")])
    per_file = sensors.clean_per_file(df)
    daily = sensors.latest_daily_stats(per_file).first()
    assert daily["avg_temperature_c"] == Decimal("0.12")
    fact = sensors.to_fact_rows(sensors.latest_readings(per_file))
    mart = sensors.site_daily_stats(fact).first()
    assert mart["avg_temperature_c"] == Decimal("0.13")


def test_later_file_replaces_a_whole_day_and_the_reading_values(spark):
    df = lines(
        spark,
        [
            row("f1.csv", 2, "R1", t="10.0"),
            row("f1.csv", 3, "R2", t="20.0"),
            row("f2.csv", 2, "R1", t="30.0"),
            row("f3.csv", 2, "R3", t="bad"),
        ],
    )
    per_file = sensors.clean_per_file(df)
    facts = collect_by_id(sensors.latest_readings(per_file))
    assert facts["R1"]["temperature_c"] == 30.0 and facts["R2"]["temperature_c"] == 20.0
    daily = sensors.latest_daily_stats(per_file).collect()
    assert len(daily) == 1 and daily[0]["readings_count"] == 1
    assert daily[0]["avg_temperature_c"] == Decimal("30.00")


def test_batch_counts_clean_each_file_alone(spark):
    df = lines(
        spark,
        [
            row("f1.csv", 2, "R1"),
            row("f1.csv", 2, "R1"),
            row("f1.csv", 3, None),
            row("f2.csv", 2, "R1", t="x"),
        ],
    )
    got = {r["file_name"]: (r["input_rows"], r["valid_rows"]) for r in sensors.batch_row_counts(df).collect()}
    assert got == {"f1.csv": (3, 1), "f2.csv": (1, 0)}


def test_audit_bounds_pass_and_outside_values_fail(spark):
    df = lines(
        spark,
        [row("a.csv", 2, "R1", t="-40"), row("a.csv", 3, "R2", t="85"), row("a.csv", 4, "R3", t="85.01")],
    )
    fact = sensors.to_fact_rows(sensors.latest_readings(sensors.clean_per_file(df)))
    audit = {r["check_name"]: (r["metric_value"], r["status"]) for r in sensors.quality_audit_rows(fact, F.current_timestamp()).collect()}
    assert audit == {
        "duplicate_reading_ids": (0, "pass"),
        "invalid_temperature_range": (1, "fail"),
        "null_key_fields": (0, "pass"),
    }


def test_second_load_changes_only_the_audit(spark):
    df = lines(
        spark,
        [row("f1.csv", 2, "R1"), row("f1.csv", 3, "R2", site="Hall", t="22.5"), row("f2.csv", 2, "R1", t="24.0")],
    )
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    tables = sensors.run_sensor_load(df, wh)

    def snapshot():
        return {
            name: sorted(map(tuple, tables.read(t).collect()), key=str)
            for name, t in (("fact", tables.FACT), ("daily", tables.DAILY), ("mart", tables.MART))
        }

    first = snapshot()
    sensors.run_sensor_load(df, wh)
    assert snapshot() == first
    assert tables.read(tables.AUDIT).count() == 6
    assert {r["file_name"]: r["valid_rows"] for r in tables.read(tables.BATCHES).collect()} == {"f1.csv": 2, "f2.csv": 1}


def test_upsert_moves_a_reading_to_another_day_without_leaving_a_copy(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = lines(spark, [row("f1.csv", 2, "R1", ts="2026-02-12T09:00:00Z")])
    second = lines(spark, [row("f2.csv", 2, "R1", ts="2026-02-13T09:00:00Z")])
    tables = sensors.run_sensor_load(first, wh)
    sensors.run_sensor_load(second, wh)
    facts = tables.read(tables.FACT).collect()
    assert len(facts) == 1 and facts[0]["recorded_at"].day == 13


def test_incremental_load_rewrites_only_touched_days(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, root)
    first = lines(
        spark,
        [row("f1.csv", 2, "R1", ts="2026-02-12T09:00:00Z"), row("f1.csv", 3, "R2", ts="2026-02-13T09:00:00Z")],
    )
    tables = sensors.run_sensor_load(first, wh)
    fact_dir = wh.path(sensors.NAMESPACE, tables.FACT[0])

    def files(day):
        return sorted(glob.glob(os.path.join(fact_dir, f"reading_date={day}", "*.parquet")))

    day12 = files("2026-02-12")
    second = lines(spark, [row("f2.csv", 2, "R3", t="30.0", ts="2026-02-13T10:00:00Z")])
    sensors.run_sensor_load(second, wh)
    assert files("2026-02-12") == day12
    got = {r["reading_id"] for r in tables.read(tables.FACT).collect()}
    assert got == {"R1", "R2", "R3"}


def test_incremental_mart_refresh_equals_a_full_rebuild(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = lines(
        spark,
        [
            row("f1.csv", 2, "R1", site="A", t="10.0", ts="2026-02-12T09:00:00Z"),
            row("f1.csv", 3, "R2", site="B", t="20.0", ts="2026-02-13T09:00:00Z"),
            row("f1.csv", 4, "R3", site="A", t="30.0", ts="2026-02-14T09:00:00Z"),
        ],
    )
    second = lines(
        spark,
        [
            row("f2.csv", 2, "R2", site="B", t="25.0", ts="2026-02-15T09:00:00Z"),
            row("f2.csv", 3, "R4", site="A", t="12.0", ts="2026-02-12T10:00:00Z"),
        ],
    )
    tables = sensors.run_sensor_load(first, wh)
    sensors.run_sensor_load(second, wh)
    incremental = sorted(map(tuple, tables.read(tables.MART).collect()), key=str)
    full = sorted(map(tuple, sensors.site_daily_stats(tables.read(tables.FACT)).collect()), key=str)
    # The 13th lost its only reading; like a full rebuild, the upsert keeps its old row.
    stale = [r for r in incremental if r[0] == dt.date(2026, 2, 13)]
    assert sorted(incremental, key=str) == sorted(full + stale, key=str)


def test_mart_takes_in_days_of_a_load_that_ended_halfway(spark, sf_dir):
    lines = read_table(spark, sf_dir, "sensor_readings_raw")
    hours = [lines.where(F.col("file_name").startswith(f"readings_202602{day}_09")) for day in (12, 13, 14)]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    sensors.run_sensor_load(hours[0], wh)
    sensors.SensorWarehouse(wh).load_facts(sensors.clean_per_file(hours[1]))  # ends before the mart refresh
    tables = sensors.run_sensor_load(hours[2], wh)
    expected = sensors.site_daily_stats(tables.read(tables.FACT))
    assert_same_rows(spark_rows(tables.read(tables.MART)), spark_rows(expected), "mart")


def test_mean_that_does_not_fit_fails_the_load(spark):
    # Made-up lines; the second temperature has no place in the exact sum.
    rows = [("f.csv", i, f"R-{i}", "S", "Lab", t, "40", "3", "ok", "2026-02-12T09:00:00Z") for i, t in enumerate(["20", "1e30"])]
    names = ["file_name", "line_no", "reading_id", "sensor_id", "site", "temperature_c", "humidity_pct", "battery_v", "status", "recorded_at"]
    per_file = sensors.clean_per_file(spark.createDataFrame(rows, names))
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE|CAST_OVERFLOW"):
        sensors.batch_daily_stats(per_file).collect()


def test_outages_lie_between_distant_readings_and_at_the_end(spark):
    # Made-up readings: one gap of exactly a day, a longer one, and a sensor that never came back.
    at = lambda day, hour: dt.datetime(2026, 2, day, hour)
    rows = [("a", at(1, 9)), ("a", at(2, 9)), ("a", at(2, 9)), ("a", at(5, 10)), ("b", at(1, 0)), ("b", at(1, 23))]
    found = sensors.outages(spark.createDataFrame(rows, "sensor_id string, recorded_at timestamp"), 86_400)
    assert sorted((r["sensor_id"], r["last_seen"], r["next_seen"], r["silent_seconds"]) for r in found.collect()) == [
        ("a", at(2, 9), at(5, 10), 73 * 3600),
        ("b", at(1, 23), None, 83 * 3600),
    ]


def test_cleaning_parses_each_time_once(spark):
    # Made-up lines: every form of time, and one that is none.
    times = ["2026-01-02T03:04:05Z", "2026-01-02 03:04:05", "2026-01-02T03:04:05.123456", "2026-01-02T05:04:05.5+02:00", "2026-01-01 22:04:05-05:00"]
    rows = [("f", i, f"r{i}", "s", "a", "1.5", "2", "ok", at) for i, at in enumerate([*times, "2026-01-02T03:04:05+2:00"])]
    columns = "file_name string, line_no int, reading_id string, sensor_id string, site string, temperature_c string"
    lines = spark.createDataFrame(rows, f"{columns}, humidity_pct string, status string, recorded_at string")
    clean = sensors.clean_readings(lines)
    assert [r[0] for r in clean.selectExpr("unix_timestamp(recorded_at)").collect()] == [1767323045] * 5
    assert clean._jdf.queryExecution().optimizedPlan().toString().count("gettimestamp(") == 1


def test_load_report_counts_cleaned_rows_without_parsing_again(spark, monkeypatch):
    files = lines(
        spark,
        [
            row("a.csv", 2, "r1"),
            row("a.csv", 3, "r1", t="n/a"),
            row("b.csv", 2, " r1 "),
            row("b.csv", 3, "r2"),
            row("b.csv", 4, None),
        ],
    )
    expected = {tuple(r) for r in sensors.batch_row_counts(files).collect()}
    monkeypatch.setattr(sensors, "parse_lines", lambda *a, **k: pytest.fail("lines are parsed twice"))
    tables = sensors.run_sensor_load(files, Warehouse(spark, tempfile.mkdtemp()))
    assert {tuple(r) for r in tables.read(tables.BATCHES).collect()} == expected == {("a.csv", 2, 0), ("b.csv", 3, 2)}


def test_fact_load_copies_incoming_rows_once(spark, monkeypatch):
    staged = []
    stage_folder = Warehouse.stage_folder

    def counted(self, rows, label):
        frame, folder = stage_folder(self, rows, label)
        if "temperature_c" in frame.columns:
            staged.append(frame.count())
        return frame, folder

    monkeypatch.setattr(Warehouse, "stage_folder", counted)
    tables = sensors.SensorWarehouse(Warehouse(spark, tempfile.mkdtemp()))
    tables.load_facts(sensors.clean_per_file(lines(spark, [row("a.csv", n, f"r{n}") for n in range(2, 7)])))
    assert sum(staged) == 5
    tables.load_facts(sensors.clean_per_file(lines(spark, [row("b.csv", 2, "r2", t="21.0")])))
    assert sum(staged) == 5 + 1 + 4
    assert tables.read(tables.FACT).count() == 5


def test_anomaly_baselines_are_summed_in_whole_numbers(spark):
    fact = sensors.to_fact_rows(sensors.clean_per_file(lines(spark, [row("a.csv", 2, "r1")])))
    plan = sensors.temperature_anomalies(fact)._jdf.queryExecution().optimizedPlan().toString()
    windows = [part for part in plan.splitlines() if "Window [" in part]
    assert windows and not any("decimal" in part for part in windows)


def test_anomaly_baseline_of_extreme_temperatures(spark):
    values = [(9999.99, -9999.99)[n % 2] for n in range(20)] + [0.0]
    rows = [row("a.csv", n + 2, f"r{n}", t=str(t), ts=f"2026-02-12T09:00:{n:02}Z") for n, t in enumerate(values)]
    fact = sensors.to_fact_rows(sensors.clean_per_file(lines(spark, rows)))
    (found,) = sensors.temperature_anomalies(fact, limit=-1).where("reading_id = 'r20'").collect()
    assert (found.baseline_readings, found.baseline_mean) == (20, 0)
    assert found.baseline_std == pytest.approx(9999.99 * (20 / 19) ** 0.5, rel=1e-12)
