"""The weather stream equals its batch form across restarts and micro-batch sizes."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

import pytest

from tests.support import assert_same_rows, duck_connection, duck_rows, spark_rows
from varda.sources.tables import read_table
from varda.streaming import weather


def _deliver_in_files(spark, base_dir: str, pieces: int) -> str:
    """Write the delivered topic as several files so the stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/topic"
    read_table(spark, base_dir, "weather_messages").repartition(pieces).write.parquet(folder)
    return folder


def test_stream_with_restarts_equals_batch(spark, sf_dir):
    topic = _deliver_in_files(spark, sf_dir, 6)
    output = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(3):
        # Each run processes at most two new files, then stops; the next resumes.
        stream = weather.delivered_messages(spark, topic, max_files_per_trigger=2)
        query = weather.start_conversion(stream, output, quarantine=True, available_now=False)
        query.processAllAvailable()
        query.stop()
    stream = weather.delivered_messages(spark, topic, max_files_per_trigger=1)
    weather.run_until_caught_up(weather.start_conversion(stream, output, quarantine=True))
    good, bad = weather.convert_batch(read_table(spark, sf_dir, "weather_messages"))
    published = weather.read_published(spark, output)
    assert_same_rows(spark_rows(published), spark_rows(good.select(*published.columns)), "published")
    assert_same_rows(spark_rows(weather.read_quarantine(spark, output)), spark_rows(bad), "quarantine")
    total = read_table(spark, sf_dir, "weather_messages").select("partition", "offset").distinct().count()
    assert published.count() + weather.read_quarantine(spark, output).count() == total


def test_default_mode_fails_on_a_bad_message(spark, sf_dir):
    output = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = weather.delivered_messages(spark, sf_dir, file_pattern="weather_messages.parquet")
    with pytest.raises(Exception, match="bad weather message"):
        weather.run_until_caught_up(weather.start_conversion(stream, output))


def test_reference_conversions(spark):
    # Made-up messages with known conversions.
    rows = [
        ("t", 0, 0, "k", '{"current":{"temperature_2m":0}}', None),
        ("t", 0, 1, "k", '{"current":{"temperature_2m":21.6}}', None),
        ("t", 0, 2, "k", '{"current":{"temperature_2m":-40}}', None),
        ("t", 0, 3, "k", '{"current":{"temperature_2m":"21.6"}}', None),
        ("t", 0, 4, "k", '{"current":{}}', None),
        ("t", 0, 5, "k", '{"hourly":{}}', None),
        ("t", 0, 6, "k", '{"current":{"temperature_2m":2', None),
        ("t", 0, 6, "k", '{"current":{"temperature_2m":2', None),
    ]
    df = spark.createDataFrame(rows, weather.MESSAGE_SCHEMA)
    good, bad = weather.convert_batch(df)
    temps = {r["offset"]: (r["celsius"], r["fahrenheit"], r["kelvin"]) for r in good.collect()}
    assert temps == {0: (0.0, 32.0, 273.15), 1: (21.6, 70.88, 294.75), 2: (-40.0, -40.0, 233.15)}
    reasons = {r["offset"]: r["reason"] for r in bad.collect()}
    assert reasons == {3: "bad_temperature_type", 4: "missing_temperature", 5: "missing_current", 6: "malformed_json"}


def test_text_after_the_object_and_infinite_numbers_are_bad(spark):
    # Made-up messages.
    values = ['{"current":{"temperature_2m":1}} junk', '{"current":{"temperature_2m":1}},{}', '{"current":{"temperature_2m":1e400}}']
    rows = [("t", 0, i, "k", value, None) for i, value in enumerate(values)]
    good, bad = weather.convert_batch(spark.createDataFrame(rows, weather.MESSAGE_SCHEMA))
    assert good.count() == 0
    assert [r["reason"] for r in bad.orderBy("offset").collect()] == ["malformed_json"] * 2 + ["bad_temperature_type"]


def test_text_that_closes_the_bracket_is_malformed(spark):
    # Made-up messages that end the list in which texts are parsed.
    good = '{"current":{"temperature_2m":5}}'
    values = [good, good + "] junk", good + "]", good + ', "x"]', "[" + good + "]", "", good + "\n "]
    rows = [("t", 0, i, "k", value, None) for i, value in enumerate(values)]
    converted, bad = weather.convert_batch(spark.createDataFrame(rows, weather.MESSAGE_SCHEMA))
    assert sorted(r["offset"] for r in converted.collect()) == [0, 6]
    assert {r["reason"] for r in bad.collect()} == {"malformed_json"} and bad.count() == 5


@pytest.mark.parametrize("files_at_once", [1, 4])
def test_hourly_figures_do_not_depend_on_batches_or_restarts(spark, sf_dir, files_at_once):
    topic, output = _deliver_in_files(spark, sf_dir, 5), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    query = weather.start_hourly(weather.delivered_messages(spark, topic, max_files_per_trigger=1), output, available_now=False)
    while not query.lastProgress or query.lastProgress["batchId"] < 1:
        time.sleep(0.2)
    query.stop()
    stream = weather.delivered_messages(spark, topic, max_files_per_trigger=files_at_once)
    weather.run_until_caught_up(weather.start_hourly(stream, output))
    found = weather.read_hourly(spark, output)
    assert_same_rows(spark_rows(found), duck_rows(duck_connection(sf_dir), weather.STATION_HOURLY_SQL)[1])


def test_hourly_figures_of_known_messages(spark):
    # Made-up messages: late, repeated, without a valid time, and too large for a decimal.
    body = '{"current":{"time":%s,"temperature_2m":%s}}'
    values = [('"2026-01-31T23:48"', 1.5), ('"2026-01-31T23:00"', 2.5), ('"2026-01-31T23:59"', 3.5), ('"2026-02-30T10:00"', 9)]
    values += [('"2026-01-31 23:48"', 9), ("5", 9), ('"2026-02-01T00:00"', "1e300"), ('"2026-02-01T00:00"', -4)]
    rows = [("t", 0, i, None, body % value, None) for i, value in enumerate(values)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in (rows[1:], rows[:3]):  # the second delivery repeats two messages and brings a late one
        spark.createDataFrame(part, weather.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
        weather.run_until_caught_up(weather.start_hourly(weather.delivered_messages(spark, f"{folder}/topic"), f"{folder}/out"))
    found = sorted(spark_rows(weather.read_hourly(spark, f"{folder}/out")), key=str)
    assert [row[2] for row in found] == [3, 2] and {row[0] for row in found} == {None}
    assert found[0][3:] == [2.5, 1.5, 3.5] and found[1][3:] == [5e299, -4.0, 1e300]


def test_tail_starts_once_at_the_end_and_misses_nothing(spark):
    # Made-up messages; those of minute 0 are there before the reader starts.
    def deliver(rows):
        stamped = [(t, p, o, "k", v, dt.datetime(2026, 3, 1, 0, minute)) for t, p, o, v, minute in rows]
        spark.createDataFrame(stamped, weather.MESSAGE_SCHEMA).repartition(3).write.mode("append").parquet(f"{folder}/topic")

    def run(files_at_once):
        stream = weather.delivered_messages(spark, f"{folder}/topic", max_files_per_trigger=files_at_once)
        there = spark.read.schema(weather.MESSAGE_SCHEMA).parquet(f"{folder}/topic")
        start = dt.datetime(2026, 3, 1, 0, 1, tzinfo=dt.timezone.utc)
        weather.run_until_caught_up(weather.start_tail(stream, there, f"{folder}/out", start))
        received = weather.read_received(spark, f"{folder}/out").select("topic", "partition", "offset", "value").collect()
        return sorted(map(tuple, received), key=str)

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    deliver([("t", 0, 5, "old", 0), ("t", 0, 7, "old", 0), ("u", 0, 1, "old", 0), ("t", 0, 6, "late", 5)])
    assert run(1) == []
    deliver([("t", 0, 8, None, 2), ("t", 0, 8, None, 2), ("t", 1, 0, "new partition", 2), ("u", 0, 1, "old", 0)])
    first = [("t", 0, 8, None), ("t", 1, 0, "new partition")]
    assert run(1) == first
    deliver([("t", 0, 9, "stamped early", 0), ("u", 0, 2, "{", 3)])
    assert run(10) == [*first[:1], ("t", 0, 9, "stamped early"), first[1], ("u", 0, 2, "{")]


def test_tail_equals_its_reference(spark, sf_dir):
    found = weather.weather_latest_tail(spark, sf_dir)
    assert_same_rows(spark_rows(found), duck_rows(duck_connection(sf_dir), weather.LATEST_TAIL_SQL)[1])


def test_late_messages_lengthen_split_and_join_frost_spells(spark):
    # Made-up messages, delivered in two portions with a restart in between.
    def run(readings, first_offset):
        body = '{"current":{"time":"2026-01-%s","temperature_2m":%s}}'
        rows = [("t", 0, first_offset + i, "k", body % reading, None) for i, reading in enumerate(readings)]
        spark.createDataFrame(rows, weather.MESSAGE_SCHEMA).write.mode("append").parquet(f"{folder}/topic")
        stream = weather.delivered_messages(spark, f"{folder}/topic", max_files_per_trigger=1)
        weather.run_until_caught_up(weather.start_observations(stream, f"{folder}/out"))
        found = weather.read_frost_spells(spark, f"{folder}/out").orderBy("started_at")
        return [tuple(t and t[8:16] for t in row[1:4]) + tuple(row[4:]) for row in spark_rows(found)]

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = [("01T10:00", -1), ("02T10:00", -3), ("03T10:00", 0), ("04T10:00", -2), ("04T11:00", -5)]
    assert run(first, 0) == [("01T10:00", "02T10:00", "03T10:00", 2, -3), ("04T10:00", "04T11:00", None, 2, -5)]
    late = [("01T12:00", 4), ("03T10:00", -1), ("05T00:00", 1)]  # splits the first spell, joins the rest
    assert run(late, 5) == [("01T10:00", "01T10:00", "01T12:00", 1, -1), ("02T10:00", "04T11:00", "05T00:00", 4, -5)]


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_topic_is_read_from_one_file_or_a_folder_of_files(spark, layout):
    # Made-up messages.
    body = '{"current":{"time":"2026-01-31T23:4%d","temperature_2m":%d}}'
    rows = [("t", 0, i, "k", body % (i, i), dt.datetime(2026, 3, 2)) for i in range(4)]
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = f"{base}/weather_messages.parquet"
    messages = spark.createDataFrame(rows, weather.MESSAGE_SCHEMA)
    if layout == "file":
        messages.toPandas().to_parquet(table, coerce_timestamps="us")
    else:
        messages.repartition(2).write.parquet(table)
    assert [r[2:] for r in spark_rows(weather.weather_station_hourly(spark, base))] == [[4, 1.5, 0.0, 3.0]]
    assert weather.weather_latest_tail(spark, base).count() == 4
