"""Earthquake feed: raw daily landing -> all-text operational table -> daily marts.

* Raw layer: each fetched day's rows unchanged, partitioned by ``load_date``; rerunning a
  day replaces only that day's partition (dynamic partition overwrite).
* Operational (ODS) table: the 22 feed columns as text with snake_case names, times as
  Europe/Berlin local date-time with offset; also partitioned by ``load_date`` so a
  reload replaces the day, or, in the plain-append mode, adds a second copy.
* Marts: rows and mean magnitude per Europe/Berlin event day, computed in one
  aggregation, staged, then published to a count mart and a mean mart by replacing
  only the days present in the staging result.

A catch-up over many days is one job over a date range, not one job per day.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_FLOOR, Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varda.functions.dates import local_datetime_text
from varda.operators.nearby import follow_nearby
from varda.operators.reduction import Reduction, reduce_groups
from varda.session import materialize, run_directory
from varda.sinks.warehouse import Warehouse
from varda.sources.quake_api import fetch_daily_csv
from varda.sources.tables import read_table

FEED_TABLE = "quake_feed"
EVENT_TZ = "Europe/Berlin"

FEED_FIELDS = [
    ("time", T.TimestampType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("depth", T.DoubleType()),
    ("mag", T.DoubleType()),
    ("magType", T.StringType()),
    ("nst", T.IntegerType()),
    ("gap", T.DoubleType()),
    ("dmin", T.DoubleType()),
    ("rms", T.DoubleType()),
    ("net", T.StringType()),
    ("id", T.StringType()),
    ("updated", T.TimestampType()),
    ("place", T.StringType()),
    ("type", T.StringType()),
    ("horizontalError", T.DoubleType()),
    ("depthError", T.DoubleType()),
    ("magError", T.DoubleType()),
    ("magNst", T.IntegerType()),
    ("status", T.StringType()),
    ("locationSource", T.StringType()),
    ("magSource", T.StringType()),
]
FEED_SCHEMA = T.StructType([T.StructField(n, t) for n, t in FEED_FIELDS])
RAW_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("load_date", T.DateType())])

# Feed names renamed to snake_case in the operational table; the other 15 keep theirs.
ODS_RENAMES = {
    "magType": "mag_type",
    "horizontalError": "horizontal_error",
    "depthError": "depth_error",
    "magError": "mag_error",
    "magNst": "mag_nst",
    "locationSource": "location_source",
    "magSource": "mag_source",
}
ODS_TEXT_COLUMNS = [ODS_RENAMES.get(n, n) for n, _ in FEED_FIELDS]
ODS_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ODS_TEXT_COLUMNS]
    + [T.StructField("load_seq", T.LongType()), T.StructField("load_date", T.DateType())]
)
# One row per load into the text table: its number, mode and time.
LOAD_LOG = "earthquake_loads"
LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_seq", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
# For each load of a load day, the first and last event day among its rows.
EVENT_DAYS = "earthquake_event_days"
EVENT_DAYS_SCHEMA = T.StructType([T.StructField(name, T.DateType()) for name in ("load_date", "first_day", "last_day")])
COUNT_MART_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("count", T.LongType())])
AVG_MART_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("avg", T.DoubleType())])
STAGE_SCHEMA = T.StructType([*COUNT_MART_SCHEMA.fields, T.StructField("avg", T.DoubleType())])

RAW_NS, ODS_NS, MART_NS = "raw", "ods", "marts"
RAW_TABLE, ODS_TABLE = "earthquake", "earthquake"
COUNT_MART, AVG_MART = "fct_count_earthquake", "fct_avg_earthquake"


def _as_date(value: date | str | None) -> Column | None:
    return None if value is None else F.lit(str(value)).cast("date")


def _in_range(c: Column, start: date | str | None, end: date | str | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= _as_date(start))
    if end is not None:
        cond = cond & (c <= _as_date(end))
    return cond


def conform_feed(feed: DataFrame) -> DataFrame:
    """The feed in its declared column order and types, plus ``load_date``."""
    return feed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


# ---------------------------------------------------------------- raw layer


def land_raw_days(feed: DataFrame, warehouse: Warehouse, start=None, end=None) -> DataFrame:
    """Write each load day in [start, end] to its own partition; other days are untouched.

    With both bounds given, a landed day of the range for which nothing was fetched now
    loses its old rows. Without them, only the fetched days are replaced.
    """
    days = conform_feed(feed).where(_in_range(F.col("load_date"), start, end))
    emptied = _days_without_rows(read_raw_days(warehouse, start, end), days) if start and end else None
    warehouse.replace_partitions(RAW_NS, RAW_TABLE, days, ["load_date"])
    if emptied:
        warehouse.clear_partitions(RAW_NS, RAW_TABLE, RAW_SCHEMA, "load_date", emptied)
    return read_raw_days(warehouse, start, end)


def _days_without_rows(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Stored load days that the new fetch has no rows for."""
    return materialize(stored.select("load_date").distinct().join(fetched.select("load_date"), "load_date", "left_anti"))


def read_raw_days(warehouse: Warehouse, start=None, end=None) -> DataFrame:
    """Raw rows of load days in [start, end]; the day filter prunes partitions."""
    warehouse.create_if_absent(RAW_NS, RAW_TABLE, RAW_SCHEMA, ["load_date"])
    raw = warehouse.read(RAW_NS, RAW_TABLE, RAW_SCHEMA)
    return raw.where(_in_range(F.col("load_date"), start, end))


# ---------------------------------------------------------------- operational table


def to_ods_rows(raw: DataFrame, tz: str = EVENT_TZ) -> DataFrame:
    """Every value as text; instants as local date-time with offset in ``tz``."""
    cols = []
    for name, dtype in FEED_FIELDS:
        src = F.col(name)
        text = local_datetime_text(src, tz) if isinstance(dtype, T.TimestampType) else src.cast("string")
        cols.append(text.alias(ODS_RENAMES.get(name, name)))
    return raw.select(*cols, F.col("load_date"))


def _next_load_seq(warehouse: Warehouse) -> int:
    """One more than the last recorded load; read from the small load log, not the table."""
    warehouse.create_if_absent(ODS_NS, LOAD_LOG, LOAD_LOG_SCHEMA)
    latest = warehouse.read(ODS_NS, LOAD_LOG, LOAD_LOG_SCHEMA).agg(F.max("load_seq")).first()[0]
    return (latest or 0) + 1


def load_ods(
    raw_days: DataFrame, warehouse: Warehouse, mode: str = "replace", tz: str = EVENT_TZ, start=None, end=None
) -> int:
    """Load raw rows into the text table; returns the load's sequence number.

    ``replace`` first removes the earlier rows of each reloaded load day, and with ``start``
    and ``end`` those of days of this range that hold no raw rows any more; ``append`` is the
    plain insert, so reloading a day stores its rows twice.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown load mode: {mode}")
    warehouse.create_if_absent(ODS_NS, ODS_TABLE, ODS_SCHEMA, ["load_date"])
    seq = _next_load_seq(warehouse)
    rows = to_ods_rows(raw_days, tz).withColumn("load_seq", F.lit(seq).cast("long"))
    rows = rows.select(*ODS_SCHEMA.fieldNames())
    _note_event_days(rows, warehouse)
    if mode == "replace":
        stored = read_ods(warehouse).where(_in_range(F.col("load_date"), start, end))
        emptied = _days_without_rows(stored, rows) if start and end else None
        warehouse.replace_partitions(ODS_NS, ODS_TABLE, rows, ["load_date"])
        if emptied:
            warehouse.clear_partitions(ODS_NS, ODS_TABLE, ODS_SCHEMA, "load_date", emptied)
    else:
        warehouse.append(ODS_NS, ODS_TABLE, rows, ["load_date"])
    entry = warehouse.spark.range(1).select(
        F.lit(seq).cast("long").alias("load_seq"), F.lit(mode).alias("mode"), F.current_timestamp().alias("loaded_at")
    )
    warehouse.append(ODS_NS, LOAD_LOG, entry)
    return seq


def _note_event_days(rows: DataFrame, warehouse: Warehouse) -> None:
    """Note which event days the load days hold, before their rows are written.

    Notes are only added, so they cover what is stored even if a load breaks off.
    """
    warehouse.create_if_absent(ODS_NS, EVENT_DAYS, EVENT_DAYS_SCHEMA)
    day = event_day_of_text(F.col("time"))
    days = rows.groupBy("load_date").agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    warehouse.append(ODS_NS, EVENT_DAYS, days.coalesce(1))


def read_ods_of_event_days(warehouse: Warehouse, start=None, end=None) -> DataFrame:
    """The text table without the load days that are known to hold no event of [start, end].

    The skipped load days are listed in the query, one date each, so their files stay closed.
    """
    ods = read_ods(warehouse)
    if (start is None and end is None) or not warehouse.exists(ODS_NS, EVENT_DAYS):
        return ods
    noted = warehouse.read(ODS_NS, EVENT_DAYS, EVENT_DAYS_SCHEMA).groupBy("load_date")
    noted = noted.agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    outside = F.lit(False)
    if start is not None:
        outside = outside | (F.col("last_day") < _as_date(start))
    if end is not None:
        outside = outside | (F.col("first_day") > _as_date(end))
    skipped = [row.load_date for row in noted.where(outside).select("load_date").collect()]
    return ods.where(~F.col("load_date").isin(skipped)) if skipped else ods


def read_ods(warehouse: Warehouse) -> DataFrame:
    """The text table (created empty if absent)."""
    warehouse.create_if_absent(ODS_NS, ODS_TABLE, ODS_SCHEMA, ["load_date"])
    return warehouse.read(ODS_NS, ODS_TABLE, ODS_SCHEMA)


# ---------------------------------------------------------------- marts


def event_day_of_text(time_text: Column) -> Column:
    """The calendar date written in the first ten characters of the local time text."""
    return F.substring(time_text, 1, 10).cast("date")


def daily_event_stats(ods: DataFrame, start=None, end=None) -> DataFrame:
    """Per event day in [start, end]: all rows counted, mean of non-null magnitudes."""
    days = ods.select(event_day_of_text(F.col("time")).alias("date"), F.col("mag").cast("double").alias("mag"))
    return (
        days.where(F.col("date").isNotNull() & _in_range(F.col("date"), start, end))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("count"), F.avg("mag").alias("avg"))
    )


def refresh_marts(ods: DataFrame, warehouse: Warehouse, start=None, end=None) -> None:
    """Stage the day aggregates once, then replace those days in both marts."""
    stats = daily_event_stats(ods, start, end)
    staged, folder = warehouse.stage_folder(stats, "quake_daily_stats")
    warehouse.upsert(MART_NS, COUNT_MART, COUNT_MART_SCHEMA, staged.select("date", "count"), ["date"])
    warehouse.upsert(MART_NS, AVG_MART, AVG_MART_SCHEMA, staged.select("date", "avg"), ["date"])
    warehouse.discard(folder)


def read_marts(warehouse: Warehouse) -> DataFrame:
    """Both marts joined by day."""
    counts = warehouse.read(MART_NS, COUNT_MART, COUNT_MART_SCHEMA)
    means = warehouse.read(MART_NS, AVG_MART, AVG_MART_SCHEMA)
    return counts.join(means, "date", "full_outer").select("date", "count", "avg")


def run_quake_marts(feed: DataFrame, warehouse: Warehouse, start=None, end=None) -> DataFrame:
    """Land load days, load them into the text table, refresh both marts for the range."""
    raw = land_raw_days(feed, warehouse, start, end)
    load_ods(raw, warehouse, "replace", start=start, end=end)
    refresh_marts(read_ods_of_event_days(warehouse, start, end), warehouse, start, end)
    return read_marts(warehouse).where(_in_range(F.col("date"), start, end))


def catch_up_from_feed(
    spark: SparkSession, url_template: str, start: date | str, end: date | str, warehouse: Warehouse
) -> DataFrame:
    """Fetch every day of [start, end] from the feed service, then land, load and refresh.

    One job covers the whole range; the per-day requests run in parallel tasks.
    """
    fetched = fetch_daily_csv(spark, url_template, start, end, FEED_SCHEMA)
    return run_quake_marts(fetched, warehouse, start, end)


def latest_event_versions(feed: DataFrame) -> DataFrame:
    """One row per event id: greatest ``updated``, then greatest ``load_date``.

    Remaining ties (rows that differ but share both) are broken by the other columns
    in feed order, non-null and larger values first, so every run keeps the same row.
    """
    tiebreak = [F.col(n).desc_nulls_last() for n, _ in FEED_FIELDS if n not in ("id", "updated")]
    window = Window.partitionBy("id").orderBy(F.col("updated").desc(), F.col("load_date").desc(), *tiebreak)
    latest = conform_feed(feed).withColumn("_pick", F.row_number().over(window)).where("_pick = 1").drop("_pick")
    return latest.select(
        "id", *[n for n, _ in FEED_FIELDS if n != "id"], "load_date"
    )


def aftershocks(events: DataFrame, min_mag: float = 5.0, radius_km: float = 200, days: int = 30) -> DataFrame:
    """Count the weaker events near each strong one in the days after it, and find the largest.

    ``events`` has one row for each ``id``. Returns a row for each event of at least
    ``min_mag``, with 0 aftershocks and a null ``largest_mag`` where none followed. Events
    without a magnitude count nowhere.
    """
    events = events.select("id", "time", "latitude", "longitude", "mag").where("mag is not null")
    strong = events.where(F.col("mag") >= min_mag)
    pairs = follow_nearby(strong, events, radius_km, days * 24 * 3600).where("event.mag < first.mag")
    found = pairs.groupBy("first.id").agg(F.count("*").alias("aftershocks"), F.max("event.mag").alias("largest_mag"))
    return strong.join(found, "id", "left").select(
        "id", "time", "mag", F.coalesce("aftershocks", F.lit(0)).alias("aftershocks"), "largest_mag"
    )


def magnitude_completeness(min_events: int = 50) -> Reduction:
    """From which magnitude on a catalogue is complete, and its b-value above that.

    The state counts events and adds up magnitudes for each tenth of a magnitude. The fullest
    step (the lowest of several) is where the catalogue becomes complete, because weaker events
    are more frequent but not all noticed. The b-value tells how fast stronger events become rarer;
    it is null for fewer than ``min_events`` events, or if all have the step's own magnitude.
    """

    def start(rows: pd.DataFrame) -> tuple[Counter, Counter]:
        events, totals = Counter(), Counter()
        for mag, n in rows["mag"].value_counts().items():
            step = int((Decimal(repr(float(mag))) * 10).to_integral_value(ROUND_FLOOR))
            events[step] += n
            totals[step] += Decimal(repr(float(mag))) * n
        return events, totals

    def merge(a: tuple[Counter, Counter], b: tuple[Counter, Counter]) -> tuple[Counter, Counter]:
        for counts, more in zip(a, b):
            for step, value in more.items():
                counts[step] += value
        return a

    def finish(state: tuple[Counter, Counter]) -> tuple[int, float, int, float | None]:
        events, totals = state
        complete = min(events, key=lambda step: (-events[step], step))
        n = sum(count for step, count in events.items() if step >= complete)
        total = sum(value for step, value in totals.items() if step >= complete)
        above = total / n - Decimal(complete) / 10
        b_value = math.log10(math.e) / float(above) if n >= min_events and above else None
        return sum(events.values()), complete / 10, n, b_value

    return Reduction(start, merge, finish, "events long, completeness_mag double, complete_events long, b_value double")


def network_completeness(events: DataFrame, min_events: int = 50) -> DataFrame:
    """Per seismic network: events, magnitude of completeness, events from there on, b-value.

    ``events`` has one row for each event, with ``net`` and ``mag``. Events without a finite
    magnitude count nowhere.
    """
    measured = events.where("mag is not null and not isnan(mag) and abs(mag) < double('infinity')")
    return reduce_groups(measured, ["net"], ["mag"], magnitude_completeness(min_events))


# ---------------------------------------------------------------- jobs over a base folder


def _fresh(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, run_directory(spark, label))


def quake_aftershocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aftershocks of every strong earthquake, over the newest version of each event."""
    latest = latest_event_versions(read_table(spark, base_dir, FEED_TABLE))
    return aftershocks(latest.where("type = 'earthquake'"))


def quake_network_completeness(spark: SparkSession, base_dir: str, min_events: int = 50) -> DataFrame:
    """Completeness and b-value of every network's earthquakes, over the newest version of each event."""
    latest = latest_event_versions(read_table(spark, base_dir, FEED_TABLE))
    return network_completeness(latest.where("type = 'earthquake'"), min_events)


def quake_raw_landing(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Land every load day of the feed in the raw layer; returns the layer for the range."""
    return land_raw_days(read_table(spark, base_dir, FEED_TABLE), _fresh(spark, "quake-raw"), start, end)


def quake_ods_load(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Land and load every load day into the text table (replace mode); returns the table."""
    wh = _fresh(spark, "quake-ods")
    raw = land_raw_days(read_table(spark, base_dir, FEED_TABLE), wh, start, end)
    load_ods(raw, wh, "replace")
    return read_ods(wh).drop("load_seq")


def quake_ods_append_load(spark: SparkSession, base_dir: str, start=None, end=None, again=None) -> DataFrame:
    """Plain appends: every day once, then day ``again`` (default: the first day) twice."""
    wh = _fresh(spark, "quake-ods-append")
    raw = land_raw_days(read_table(spark, base_dir, FEED_TABLE), wh, start, end)
    load_ods(raw, wh, "append")
    if again is None:
        again = start if start is not None else raw.agg(F.min("load_date")).first()[0]
    if again is not None:
        load_ods(read_raw_days(wh, again, again), wh, "append")
    first = read_ods(wh).groupBy("load_date").agg(F.min("load_seq").alias("_first"))
    return (
        read_ods(wh)
        .join(first, "load_date")
        .select(
            "id",
            "time",
            "mag",
            "load_date",
            (F.col("load_seq") - F.col("_first") + 1).cast("int").alias("copy"),
        )
    )


def _ods_after_full_load(spark: SparkSession, base_dir: str, label: str) -> tuple[Warehouse, DataFrame]:
    wh = _fresh(spark, label)
    raw = land_raw_days(read_table(spark, base_dir, FEED_TABLE), wh)
    load_ods(raw, wh, "replace")
    return wh, read_ods(wh)


def quake_daily_count(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Rows per Europe/Berlin event day after a full load; returns the count mart."""
    wh, ods = _ods_after_full_load(spark, base_dir, "quake-count")
    refresh_marts(ods, wh, start, end)
    return wh.read(MART_NS, COUNT_MART, COUNT_MART_SCHEMA).where(_in_range(F.col("date"), start, end))


def quake_daily_avg_magnitude(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Mean magnitude per Europe/Berlin event day after a full load; returns the mean mart."""
    wh, ods = _ods_after_full_load(spark, base_dir, "quake-avg")
    refresh_marts(ods, wh, start, end)
    return wh.read(MART_NS, AVG_MART, AVG_MART_SCHEMA).where(_in_range(F.col("date"), start, end))


def quake_daily_marts_rerun(spark: SparkSession, base_dir: str, start: str = "2026-02-15") -> DataFrame:
    """Run the job for the days before ``start``, then twice for the later ones; returns both marts."""
    feed, wh = read_table(spark, base_dir, FEED_TABLE), _fresh(spark, "quake-marts-rerun")
    first, last = feed.agg(F.min("load_date"), F.max("load_date")).first()
    split = date.fromisoformat(start)
    for low, high in ((first, split - timedelta(days=1)), (split, last), (split, last)):
        if first and low <= high:
            run_quake_marts(feed, wh, low, high)
    for mart, schema in ((COUNT_MART, COUNT_MART_SCHEMA), (AVG_MART, AVG_MART_SCHEMA)):
        wh.create_if_absent(MART_NS, mart, schema)
    return read_marts(wh)


def quake_daily_marts(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """The earthquake job end to end for a day range; returns both marts joined."""
    return run_quake_marts(read_table(spark, base_dir, FEED_TABLE), _fresh(spark, "quake-marts"), start, end)


def quake_latest_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest version of every event across all fetched days."""
    return latest_event_versions(read_table(spark, base_dir, FEED_TABLE))


# ---------------------------------------------------------------- DuckDB reference SQL
# Reference SQL over quake_feed, used by the tests to check the Spark jobs.

_FEED_COLUMN_LIST = ", ".join(f'"{n}"' for n, _ in FEED_FIELDS)

RAW_LANDING_SQL = f"SELECT {_FEED_COLUMN_LIST}, load_date FROM quake_feed"

DAILY_COUNT_SQL = """
SELECT CAST(time AT TIME ZONE 'Europe/Berlin' AS DATE) AS date, count(*) AS count
FROM quake_feed GROUP BY 1
"""

DAILY_AVG_MAGNITUDE_SQL = """
SELECT CAST(time AT TIME ZONE 'Europe/Berlin' AS DATE) AS date, avg(mag) AS avg
FROM quake_feed GROUP BY 1
"""

DAILY_MARTS_SQL = """
SELECT CAST(time AT TIME ZONE 'Europe/Berlin' AS DATE) AS date, count(*) AS count, avg(mag) AS avg
FROM quake_feed GROUP BY 1
"""

LATEST_EVENTS_SQL = f"""
SELECT id, {", ".join(f'"{n}"' for n, _ in FEED_FIELDS if n != "id")}, load_date FROM quake_feed
QUALIFY row_number() OVER (
  PARTITION BY id ORDER BY updated DESC, load_date DESC,
  {", ".join(f'"{n}" DESC NULLS LAST' for n, _ in FEED_FIELDS if n not in ("id", "updated"))}) = 1
"""

AFTERSHOCKS_SQL = f"""
WITH e AS (SELECT * FROM ({LATEST_EVENTS_SQL}) WHERE type = 'earthquake' AND mag IS NOT NULL)
SELECT m.id, m.time, m.mag, count(a.id) AS aftershocks, max(a.mag) AS largest_mag
FROM e m LEFT JOIN e a ON m.time < a.time AND a.time <= m.time + INTERVAL 720 HOUR AND a.mag < m.mag
  AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - m.latitude) / 2), 2)
    + cos(radians(m.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - m.longitude) / 2), 2)))) <= 200
WHERE m.mag >= 5 GROUP BY ALL
"""

NETWORK_COMPLETENESS_SQL = f"""
WITH e AS (
  SELECT net, mag, CAST(floor(CAST(CAST(mag AS VARCHAR) AS DECIMAL(18, 9)) * 10) AS INTEGER) AS step
  FROM ({LATEST_EVENTS_SQL}) WHERE type = 'earthquake' AND mag IS NOT NULL AND NOT isnan(mag)
), steps AS (SELECT net, step, count(*) AS n FROM e GROUP BY ALL),
fullest AS (SELECT net, step AS low FROM steps QUALIFY row_number() OVER (PARTITION BY net ORDER BY n DESC, step) = 1)
SELECT e.net, count(*) AS events, any_value(low) / 10 AS completeness_mag, count(*) FILTER (step >= low) AS complete_events,
  CASE WHEN count(*) FILTER (step >= low) >= 50 AND max(mag) FILTER (step >= low) > any_value(low) / 10
    THEN log10(exp(1)) / (avg(mag) FILTER (step >= low) - any_value(low) / 10) END AS b_value
FROM e JOIN fullest f ON e.net IS NOT DISTINCT FROM f.net GROUP BY e.net
"""
