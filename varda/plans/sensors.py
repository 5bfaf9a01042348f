"""Sensor drops: raw CSV lines -> clean readings -> keyed fact table -> daily stats,
quality audit and a per-day, per-site mart.

The raw table holds every line of every hourly drop file as text, in input order
(``file_name``, then ``line_no``). The hourly job loads files one after another with
upserts; the result of that sequence is computed here in one pass: a reading's final
values are those of the latest file in which it survived cleaning, and a day's daily
figures are those of the latest file with clean readings on that day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varda.functions.dates import utc_day
from varda.functions.parse import parse_finite_number, parse_iso_instant_seconds
from varda.functions.text import strip_unicode
from varda.operators.dedup import keep_last
from varda.operators.quality import any_null, audit_rows, fail_if, out_of_range, require_columns
from varda.session import run_directory
from varda.sinks.warehouse import Warehouse
from varda.sources.tables import read_table

RAW_TABLE = "sensor_readings_raw"
INPUT_ORDER = ("file_name", "line_no")
# Columns every drop file must carry; battery_v is optional.
REQUIRED_COLUMNS = (
    "reading_id",
    "sensor_id",
    "site",
    "temperature_c",
    "humidity_pct",
    "status",
    "recorded_at",
)
NOT_NULL_COLUMNS = ("reading_id", "sensor_id", "site", "temperature_c", "humidity_pct", "recorded_at")
NAMESPACE = "sensors"

FACT_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.StringType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("temperature_c", T.DecimalType(6, 2)),
        T.StructField("humidity_pct", T.DecimalType(6, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)
# The stored fact table also carries its partition column, the UTC day of recorded_at.
FACT_STORED_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("reading_date", T.DateType())])
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("reading_date", T.DateType()),
        T.StructField("readings_count", T.LongType()),
        T.StructField("avg_temperature_c", T.DecimalType(8, 2)),
        T.StructField("avg_humidity_pct", T.DecimalType(8, 2)),
        T.StructField("alerts_count", T.LongType()),
    ]
)
MART_SCHEMA = T.StructType(
    [
        T.StructField("reading_date", T.DateType()),
        T.StructField("site", T.StringType()),
        T.StructField("readings_count", T.LongType()),
        T.StructField("avg_temperature_c", T.DecimalType(8, 2)),
        T.StructField("avg_humidity_pct", T.DecimalType(8, 2)),
        T.StructField("alerts_count", T.LongType()),
    ]
)
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("check_ts", T.TimestampType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("metric_value", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
BATCH_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("input_rows", T.LongType()),
        T.StructField("valid_rows", T.LongType()),
    ]
)
DEFAULT_CHECK_TS = datetime(2026, 4, 1, tzinfo=timezone.utc)

# Exact decimal used to average parsed readings before rounding to two places.
_EXACT = T.DecimalType(38, 12)


# ---------------------------------------------------------------- cleaning


def parse_lines(lines: DataFrame, order: Sequence[str] = INPUT_ORDER) -> DataFrame:
    """Check required columns, then tidy and type every field; junk becomes null."""
    require_columns(lines, [*REQUIRED_COLUMNS, *order])
    return parse_fields(lines.withColumn("reading_id", strip_unicode("reading_id")), order)


def parse_fields(lines: DataFrame, order: Sequence[str] = INPUT_ORDER) -> DataFrame:
    """Type every field of lines whose reading id is already stripped."""
    return lines.select(
        *order,
        "reading_id",
        strip_unicode("sensor_id").alias("sensor_id"),
        strip_unicode("site").alias("site"),
        parse_finite_number("temperature_c").alias("temperature_c"),
        parse_finite_number("humidity_pct").alias("humidity_pct"),
        F.lower(strip_unicode(F.coalesce(F.col("status"), F.lit("ok")))).alias("status"),
        parse_iso_instant_seconds("recorded_at").alias("recorded_at"),
    )


def is_valid_reading() -> Column:
    """All required values present, and non-empty reading and sensor ids."""
    present = ~any_null(NOT_NULL_COLUMNS)
    return present & (F.col("reading_id") != "") & (F.col("sensor_id") != "")


def keyed_lines(lines: DataFrame, order: Sequence[str] = INPUT_ORDER) -> DataFrame:
    """Lines with a stripped, non-empty reading id.

    Lines without an id can never survive cleaning and never shadow another id.
    """
    require_columns(lines, [*REQUIRED_COLUMNS, *order])
    keyed = lines.withColumn("reading_id", strip_unicode("reading_id"))
    return keyed.where(F.col("reading_id").isNotNull() & (F.col("reading_id") != ""))


def clean_readings(lines: DataFrame, batch: Sequence[str] = (), order: Sequence[str] = INPUT_ORDER) -> DataFrame:
    """Valid, deduplicated readings: the last line per reading id wins, then validation.

    Deduplication comes first, so an invalid last copy also removes a valid earlier one.
    With ``batch`` columns, each batch (for example each file) is cleaned on its own. Tasks
    forward the last line they hold of each id, and only the lines that win are parsed.
    """
    last = keep_last(keyed_lines(lines, order), [*batch, "reading_id"], order)
    # Valid rows come from a list of one or none: a filter would parse every field again.
    return parse_fields(last, order).select(F.inline(F.when(is_valid_reading(), F.array(F.struct("*")))))


def clean_per_file(lines: DataFrame) -> DataFrame:
    """Each drop file cleaned alone."""
    return clean_readings(lines, batch=["file_name"], order=INPUT_ORDER)


def latest_readings(per_file: DataFrame) -> DataFrame:
    """Per reading id, the values from the latest file in which it survived cleaning."""
    return keep_last(per_file, ["reading_id"], ["file_name"])


def to_fact_rows(readings: DataFrame) -> DataFrame:
    """Typed fact rows; a null mandatory value rejects the whole load."""
    bad = any_null(FACT_SCHEMA.fieldNames())
    typed = readings.select(
        "reading_id",
        "sensor_id",
        "site",
        F.col("temperature_c").cast(T.DecimalType(6, 2)).alias("temperature_c"),
        F.col("humidity_pct").cast(T.DecimalType(6, 2)).alias("humidity_pct"),
        "status",
        "recorded_at",
    )
    return typed.select(
        *[fail_if(bad, "sensor fact load rejected: a mandatory column is null", F.col(c)).alias(c) for c in typed.columns]
    )


# ---------------------------------------------------------------- aggregates


def _exact_mean(c: str) -> Column:
    """Mean of an exact sum; a value that does not fit fails the load."""
    return F.sum(F.col(c).cast(_EXACT)) / F.count(F.col(c))


def batch_daily_stats(per_file: DataFrame) -> DataFrame:
    """Per file and UTC day: count, means rounded half to even, alerts (status not 'ok')."""
    return per_file.groupBy("file_name", utc_day("recorded_at").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("readings_count"),
        F.bround(_exact_mean("temperature_c"), 2).cast(T.DecimalType(8, 2)).alias("avg_temperature_c"),
        F.bround(_exact_mean("humidity_pct"), 2).cast(T.DecimalType(8, 2)).alias("avg_humidity_pct"),
        F.count_if(F.col("status") != "ok").alias("alerts_count"),
    )


def latest_daily_stats(per_file: DataFrame) -> DataFrame:
    """Daily figures as left by loading files in order: the latest file per day wins."""
    latest = keep_last(batch_daily_stats(per_file), ["reading_date"], ["file_name"])
    return latest.select(*DAILY_SCHEMA.fieldNames())


def site_daily_stats(fact: DataFrame) -> DataFrame:
    """Per UTC day and site of the fact table: count, means rounded half up, alerts."""
    return fact.groupBy(utc_day("recorded_at").alias("reading_date"), "site").agg(
        F.count(F.lit(1)).alias("readings_count"),
        F.round(F.sum("temperature_c") / F.count("temperature_c"), 2)
        .cast(T.DecimalType(8, 2))
        .alias("avg_temperature_c"),
        F.round(F.sum("humidity_pct") / F.count("humidity_pct"), 2).cast(T.DecimalType(8, 2)).alias("avg_humidity_pct"),
        F.count_if(F.col("status") != "ok").alias("alerts_count"),
    )


def batch_report(lines: DataFrame, per_file: DataFrame) -> DataFrame:
    """Input lines and valid readings per file, from readings that are already cleaned per file."""
    read = lines.select("file_name", F.lit(1).alias("input"), F.lit(0).alias("valid"))
    cleaned = per_file.select("file_name", F.lit(0).alias("input"), F.lit(1).alias("valid"))
    return read.unionAll(cleaned).groupBy("file_name").agg(
        F.sum("input").alias("input_rows"), F.sum("valid").alias("valid_rows")
    )


def batch_row_counts(lines: DataFrame) -> DataFrame:
    """Input lines and valid readings per file, each file cleaned alone.

    One aggregation per (file, id) keeps only whether its last line is valid, so no
    row values travel through the shuffle.
    """
    parsed = parse_lines(lines)
    valid = is_valid_reading()
    per_id = parsed.groupBy("file_name", "reading_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by(valid, F.col("line_no")).alias("last_valid"),
    )
    return per_id.groupBy("file_name").agg(
        F.sum("n").cast("long").alias("input_rows"),
        F.count_if(F.col("last_valid")).alias("valid_rows"),
    )


def raw_duplicate_ids(lines: DataFrame) -> DataFrame:
    """Stripped reading ids found on two or more lines, with lines and distinct files."""
    ids = lines.select(strip_unicode("reading_id").alias("reading_id"), "file_name").where(
        F.col("reading_id").isNotNull() & (F.col("reading_id") != "")
    )
    return (
        ids.groupBy("reading_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.count_distinct("file_name").alias("distinct_files"))
        .where("line_count >= 2")
    )


def outages(fact: DataFrame, min_gap_seconds: int) -> DataFrame:
    """(sensor_id, last_seen, next_seen, silent_seconds) of each silence longer than the gap.

    A sensor silent up to the table's newest reading has a null ``next_seen``. Two readings
    in one slot as wide as the gap cannot have an outage between them, so only the first and
    last reading of each slot are compared, however often a sensor sends.
    """
    slot = F.floor(F.unix_timestamp("recorded_at") / min_gap_seconds)
    slots = fact.groupBy("sensor_id", slot.alias("slot")).agg(
        F.min("recorded_at").alias("first_seen"), F.max("recorded_at").alias("last_seen")
    )
    following = F.lead("first_seen").over(Window.partitionBy("sensor_id").orderBy("slot"))
    newest = F.lit(fact.agg(F.max("recorded_at")).first()[0]).cast("timestamp")
    silences = slots.withColumn("next_seen", following)
    silent = F.unix_timestamp(F.coalesce("next_seen", newest)) - F.unix_timestamp("last_seen")
    return silences.select("sensor_id", "last_seen", "next_seen", silent.alias("silent_seconds")).where(
        F.col("silent_seconds") > min_gap_seconds
    )


def temperature_anomalies(fact: DataFrame, days: int = 7, min_readings: int = 20, limit: float = 4) -> DataFrame:
    """Readings far from what the same sensor measured in the ``days`` before.

    The baseline of a reading is every earlier reading of its sensor, at most ``days`` old. A
    reading is returned if its baseline has ``min_readings`` and its temperature differs from
    their mean by more than ``limit`` sample standard deviations.

    A reading adds to running sums when it is made, and is taken off them when it gets too old, so
    each row is visited once however many readings a baseline has. Sums are kept for one period of
    ``days`` at a time, which takes in the readings of the period before; a busy sensor is spread
    over its periods. Temperatures are summed in whole cents, so equal ones deviate by exactly 0.
    """
    width = days * 24 * 3600 * 1_000_000
    cents = (F.col("temperature_c") * 100).cast("decimal(18,0)").cast("long")
    at = F.unix_micros("recorded_at")
    period = (at - F.pmod(at, F.lit(width))).alias("period")
    whole = F.struct("reading_id", "sensor_id", "site", "recorded_at", "temperature_c").alias("reading")
    rows = fact.select("sensor_id", whole, at.alias("at"), period, cents.alias("cents"))
    none = F.lit(None).cast(rows.schema["reading"].dataType)
    later = (F.col("period") + width).alias("period")
    # Entries count at later instants only, so a reading that is just ``days`` old still takes part.
    entries = F.array(
        F.struct("reading", "period", "at", F.lit(1).alias("n")),
        F.struct(none.alias("reading"), later, "at", F.lit(1).alias("n")),
        F.struct(none.alias("reading"), later, (F.col("at") + width).alias("at"), F.lit(-1).alias("n")),
    )
    rows = rows.select("sensor_id", "cents", F.explode(entries).alias("entry")).select("sensor_id", "cents", "entry.*")
    # Squares are summed in two parts, as one sum could outgrow a long.
    square = F.col("cents") * F.col("cents")
    before = Window.partitionBy("sensor_id", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    sums = rows.select(
        "reading",
        "cents",
        F.sum("n").over(before).alias("n"),
        F.sum(F.col("cents") * F.col("n")).over(before).alias("total"),
        F.sum(F.floor(square / 1_000_000) * F.col("n")).over(before).alias("millions"),
        F.sum(square % 1_000_000 * F.col("n")).over(before).alias("rest"),
    ).where((F.col("reading").isNotNull()) & (F.col("n") >= max(min_readings, 2)))
    n, total = F.col("n").cast("decimal(18,0)"), F.col("total").cast("decimal(19,0)")
    squares = F.col("millions").cast("decimal(19,0)") * 1_000_000 + F.col("rest")
    spread = (n * squares.cast("decimal(20,0)") - total * total).cast("double")
    compared = sums.select(
        "reading.*",
        F.col("n").alias("baseline_readings"),
        (F.col("total").cast("double") / F.col("n") / 100).alias("baseline_mean"),
        (F.sqrt(spread / F.col("n") / (F.col("n") - 1)) / 100).alias("baseline_std"),
        # In whole cents: equal temperatures differ by exactly 0.
        (F.abs((n * F.col("cents") - total).cast("double")) / F.col("n") / 100).alias("_distance"),
    )
    return compared.where(F.col("_distance") > limit * F.col("baseline_std")).drop("_distance")


def quality_audit_rows(fact: DataFrame, check_ts: Column) -> DataFrame:
    """Three checks: repeated reading ids (keys), temperatures outside [-40, 85], null keys."""
    duplicates = (
        fact.groupBy("reading_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .agg(F.count(F.lit(1)).alias("duplicate_reading_ids"))
    )
    scan = fact.agg(
        F.count_if(out_of_range(F.col("temperature_c"), -40, 85)).alias("invalid_temperature_range"),
        F.count_if(any_null(["reading_id", "sensor_id", "recorded_at"])).alias("null_key_fields"),
    )
    return audit_rows(duplicates, check_ts).unionByName(audit_rows(scan, check_ts))


# ---------------------------------------------------------------- loads


class SensorWarehouse:
    """The sensor tables: facts, daily stats, audit, site mart and per-file report."""

    FACT = ("sensor_readings_fact", FACT_SCHEMA)
    DAILY = ("daily_sensor_stats", DAILY_SCHEMA)
    AUDIT = ("sensor_quality_audit", AUDIT_SCHEMA)
    MART = ("site_daily_sensor_stats", MART_SCHEMA)
    BATCHES = ("sensor_batch_report", BATCH_SCHEMA)
    #: Days whose facts changed since the site mart last took them in.
    STALE = ("site_mart_stale_days", T.StructType([T.StructField("reading_date", T.DateType())]))

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse

    def create_tables(self) -> None:
        """Create every sensor table with its declared types if absent."""
        self.wh.create_if_absent(NAMESPACE, self.FACT[0], FACT_STORED_SCHEMA, ["reading_date"])
        for name, schema in (self.DAILY, self.AUDIT, self.MART, self.BATCHES, self.STALE):
            self.wh.create_if_absent(NAMESPACE, name, schema)

    def read(self, table: tuple[str, T.StructType]) -> DataFrame:
        """Read one of the tables with its declared columns."""
        if table is self.FACT:
            return self.wh.read(NAMESPACE, table[0], FACT_STORED_SCHEMA).select(*FACT_SCHEMA.fieldNames())
        return self.wh.read(NAMESPACE, table[0], table[1])

    def load_facts(self, per_file: DataFrame) -> None:
        """Upsert by reading id into the fact table, partitioned by UTC reading day.

        The days whose facts change are noted first, so that the next mart refresh takes
        them in even if this run ends before its own.
        """
        facts = to_fact_rows(latest_readings(per_file))
        self.wh.upsert_partitioned(
            NAMESPACE,
            self.FACT[0],
            FACT_SCHEMA,
            facts,
            ["reading_id"],
            "reading_date",
            utc_day("recorded_at"),
            before_change=lambda days: self.wh.append(NAMESPACE, self.STALE[0], days),
        )

    def load_daily_stats(self, per_file: DataFrame) -> None:
        """Upsert the daily figures by day, the latest file per day winning."""
        self.wh.upsert(NAMESPACE, self.DAILY[0], DAILY_SCHEMA, latest_daily_stats(per_file), ["reading_date"])

    def report_batches(self, lines: DataFrame, per_file: DataFrame) -> None:
        """Upsert the per-file input and valid row counts."""
        self.wh.upsert(NAMESPACE, self.BATCHES[0], BATCH_SCHEMA, batch_report(lines, per_file), ["file_name"])

    def audit(self, check_ts: datetime) -> DataFrame:
        """Append this run's three audit rows; returns them."""
        self.wh.create_if_absent(NAMESPACE, self.AUDIT[0], AUDIT_SCHEMA)
        rows = quality_audit_rows(self.read(self.FACT), F.lit(check_ts).cast("timestamp"))
        staged = self.wh.stage(rows, "sensor_audit")
        self.wh.append(NAMESPACE, self.AUDIT[0], staged)
        return staged

    def rebuild_mart(self, stale_only: bool = False) -> None:
        """Recompute the site mart from the fact table and upsert it by (day, site).

        With ``stale_only``, only the partitions of days whose facts changed since the last
        refresh are read; the other days' groups cannot have changed.
        """
        fact = self.wh.read(NAMESPACE, self.FACT[0], FACT_STORED_SCHEMA)
        if stale_only:
            fact = fact.join(self.read(self.STALE).distinct(), "reading_date", "left_semi")
        mart = site_daily_stats(fact.select(*FACT_SCHEMA.fieldNames()))
        self.wh.upsert(NAMESPACE, self.MART[0], MART_SCHEMA, mart, ["reading_date", "site"])
        self.wh.create_if_absent(NAMESPACE, *self.STALE)
        self.wh.overwrite(NAMESPACE, self.STALE[0], self.read(self.STALE).limit(0))


def run_sensor_load(lines: DataFrame, warehouse: Warehouse, check_ts: datetime = DEFAULT_CHECK_TS) -> SensorWarehouse:
    """The hourly job over any number of drop files: facts, daily stats, audit, mart.

    Loading the same files again leaves facts, daily stats and mart unchanged and only
    adds audit rows.
    """
    require_columns(lines, [*REQUIRED_COLUMNS, *INPUT_ORDER])
    tables = SensorWarehouse(warehouse)
    mart_existed = warehouse.exists(NAMESPACE, tables.MART[0])
    tables.create_tables()
    per_file, folder = warehouse.stage_folder(clean_per_file(lines), "sensor_clean_per_file")
    tables.load_facts(per_file)
    tables.load_daily_stats(per_file)
    tables.report_batches(lines, per_file)
    warehouse.discard(folder)
    tables.audit(check_ts)
    tables.rebuild_mart(stale_only=mart_existed)
    return tables


# ---------------------------------------------------------------- jobs over a base folder


def sensor_clean_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole raw table as one batch, cleaned."""
    return clean_readings(read_table(spark, base_dir, RAW_TABLE)).select(
        "reading_id", "sensor_id", "site", "temperature_c", "humidity_pct", "status", "recorded_at"
    )


def sensor_batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Input lines and valid readings per drop file."""
    return batch_row_counts(read_table(spark, base_dir, RAW_TABLE))


def sensor_raw_duplicate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading ids found on two or more raw lines."""
    return raw_duplicate_ids(read_table(spark, base_dir, RAW_TABLE))


def _fresh_tables(spark: SparkSession, label: str) -> tuple[Warehouse, SensorWarehouse]:
    """Tables in a new run folder; each is created with its declared types on first write."""
    wh = Warehouse(spark, run_directory(spark, label))
    return wh, SensorWarehouse(wh)


def sensor_fact_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every drop file into an empty fact table; returns the fact table."""
    lines = require_columns(read_table(spark, base_dir, RAW_TABLE), [*REQUIRED_COLUMNS, *INPUT_ORDER])
    wh, tables = _fresh_tables(spark, "sensor-facts")
    tables.load_facts(clean_per_file(lines))
    return tables.read(tables.FACT)


def sensor_fact_incremental_load(spark: SparkSession, base_dir: str, cutoff: str = "readings_20260215") -> DataFrame:
    """Load the files from ``cutoff`` on, then catch up on the older ones; returns the fact table.

    The last load wins: a reading of both loads keeps the values of the older file.
    """
    lines = require_columns(read_table(spark, base_dir, RAW_TABLE), [*REQUIRED_COLUMNS, *INPUT_ORDER])
    wh, tables = _fresh_tables(spark, "sensor-facts-incremental")
    for files in (F.col("file_name") >= cutoff, F.col("file_name") < cutoff):
        tables.load_facts(clean_per_file(lines.where(files)))
    return tables.read(tables.FACT)


def sensor_outages(spark: SparkSession, base_dir: str, min_gap_seconds: int = 86_400) -> DataFrame:
    """Gaps of more than ``min_gap_seconds`` between a sensor's readings, over a full fact load."""
    return outages(sensor_fact_load(spark, base_dir), min_gap_seconds)


def sensor_temperature_anomalies(
    spark: SparkSession, base_dir: str, days: int = 7, min_readings: int = 20, limit: float = 4
) -> DataFrame:
    """Readings that stray from their sensor's last ``days``, over a full fact load."""
    return temperature_anomalies(sensor_fact_load(spark, base_dir), days, min_readings, limit)


def sensor_daily_stats_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily stats after loading every drop file in order; returns the daily table."""
    lines = require_columns(read_table(spark, base_dir, RAW_TABLE), [*REQUIRED_COLUMNS, *INPUT_ORDER])
    wh, tables = _fresh_tables(spark, "sensor-daily")
    tables.load_daily_stats(clean_per_file(lines))
    return tables.read(tables.DAILY)


def site_daily_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The site mart rebuilt from the fact table of a full load."""
    lines = require_columns(read_table(spark, base_dir, RAW_TABLE), [*REQUIRED_COLUMNS, *INPUT_ORDER])
    wh, tables = _fresh_tables(spark, "sensor-mart")
    tables.load_facts(clean_per_file(lines))
    tables.rebuild_mart()
    return tables.read(tables.MART)


def sensor_quality_audit(spark: SparkSession, base_dir: str, check_ts: datetime = DEFAULT_CHECK_TS) -> DataFrame:
    """Audit rows of one run over the fact table of a full load."""
    lines = require_columns(read_table(spark, base_dir, RAW_TABLE), [*REQUIRED_COLUMNS, *INPUT_ORDER])
    wh, tables = _fresh_tables(spark, "sensor-audit")
    tables.load_facts(clean_per_file(lines))
    return tables.audit(check_ts)


def sensor_warehouse_load(spark: SparkSession, base_dir: str, check_ts: datetime = DEFAULT_CHECK_TS) -> DataFrame:
    """The end-to-end job into empty tables; returns the site mart."""
    wh = Warehouse(spark, run_directory(spark, "sensor-warehouse"))
    tables = run_sensor_load(read_table(spark, base_dir, RAW_TABLE), wh, check_ts)
    return tables.read(tables.MART)


# ---------------------------------------------------------------- DuckDB reference SQL
# Reference SQL over the raw table, used by the tests to check the Spark jobs. Parsed
# values are exact to the cent here because the raw readings carry at most two decimals.

_WHITESPACE_CLASS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

PARSED_LINES_SQL = rf"""
WITH s AS (
  SELECT file_name, line_no,
    regexp_replace(reading_id, '^{_WHITESPACE_CLASS}+|{_WHITESPACE_CLASS}+$', '', 'g') AS reading_id,
    regexp_replace(sensor_id, '^{_WHITESPACE_CLASS}+|{_WHITESPACE_CLASS}+$', '', 'g') AS sensor_id,
    regexp_replace(site, '^{_WHITESPACE_CLASS}+|{_WHITESPACE_CLASS}+$', '', 'g') AS site,
    regexp_replace(temperature_c, '^{_WHITESPACE_CLASS}+|{_WHITESPACE_CLASS}+$', '', 'g') AS t_txt,
    regexp_replace(humidity_pct, '^{_WHITESPACE_CLASS}+|{_WHITESPACE_CLASS}+$', '', 'g') AS h_txt,
    lower(regexp_replace(coalesce(status, 'ok'), '^{_WHITESPACE_CLASS}+|{_WHITESPACE_CLASS}+$', '', 'g')) AS status,
    recorded_at AS ts_txt
  FROM sensor_readings_raw
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(t_txt AS DOUBLE)) THEN TRY_CAST(t_txt AS DOUBLE) END AS temperature_c,
    CASE WHEN regexp_full_match(h_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(h_txt AS DOUBLE)) THEN TRY_CAST(h_txt AS DOUBLE) END AS humidity_pct,
    CASE WHEN regexp_full_match(ts_txt,
        '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?')
      THEN regexp_extract(ts_txt, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', 1) END AS off_txt
  FROM s
), lines AS (
  SELECT file_name, line_no, reading_id, sensor_id, site, temperature_c, humidity_pct, status,
    timezone('UTC',
      try_strptime(substr(ts_txt, 1, 10) || ' ' || substr(ts_txt, 12, 8), '%Y-%m-%d %H:%M:%S')
      - to_minutes(CASE WHEN off_txt IN ('', 'Z') THEN 0
          ELSE (CASE WHEN substr(off_txt, 1, 1) = '-' THEN -1 ELSE 1 END)
               * (CAST(substr(off_txt, 2, 2) AS INT) * 60 + CAST(substr(off_txt, 5, 2) AS INT)) END)
    ) AS recorded_at,
    off_txt IS NOT NULL AS ts_ok
  FROM p
), parsed AS (
  SELECT file_name, line_no, reading_id, sensor_id, site, temperature_c, humidity_pct, status,
    CASE WHEN ts_ok THEN recorded_at END AS recorded_at,
    (reading_id IS NOT NULL AND sensor_id IS NOT NULL AND site IS NOT NULL AND temperature_c IS NOT NULL
     AND humidity_pct IS NOT NULL AND ts_ok AND recorded_at IS NOT NULL
     AND reading_id <> '' AND sensor_id <> '') AS valid
  FROM lines
)"""

CLEAN_READINGS_SQL = (
    PARSED_LINES_SQL
    + """
SELECT reading_id, sensor_id, site, temperature_c, humidity_pct, status, recorded_at
FROM parsed WHERE reading_id IS NOT NULL AND reading_id <> ''
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY file_name DESC, line_no DESC) = 1 AND valid
"""
)

_PER_FILE_CLEAN_SQL = """, per_file AS (
  SELECT * FROM parsed WHERE reading_id IS NOT NULL AND reading_id <> ''
  QUALIFY row_number() OVER (PARTITION BY file_name, reading_id ORDER BY line_no DESC) = 1 AND valid
)"""

FACT_LOAD_SQL = (
    PARSED_LINES_SQL
    + _PER_FILE_CLEAN_SQL
    + """, fact AS (
  SELECT reading_id, sensor_id, site, CAST(temperature_c AS DECIMAL(6,2)) AS temperature_c,
    CAST(humidity_pct AS DECIMAL(6,2)) AS humidity_pct, status, recorded_at
  FROM per_file QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY file_name DESC) = 1
)
SELECT * FROM fact
"""
)


def _rounded_mean_cents(value: str, half_even: bool) -> str:
    """SQL for the mean of a two-decimal column, rounded to cents exactly."""
    total = f"sum(CAST(round({value} * 100) AS HUGEINT))"
    n = f"count({value})"
    q = f"(abs({total}) // {n})"
    r = f"(abs({total}) - {q} * {n})"
    tie = f"CAST({q} % 2 AS HUGEINT)" if half_even else "1"
    up = f"(CASE WHEN 2 * {r} > {n} THEN 1 WHEN 2 * {r} = {n} THEN {tie} ELSE 0 END)"
    return f"CAST(sign({total}) * ({q} + {up}) / 100.0 AS DECIMAL(8,2))"


DAILY_STATS_LOAD_SQL = (
    PARSED_LINES_SQL
    + _PER_FILE_CLEAN_SQL
    + f""", per_day AS (
  SELECT file_name, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS reading_date,
    count(*) AS readings_count,
    {_rounded_mean_cents('temperature_c', True)} AS avg_temperature_c,
    {_rounded_mean_cents('humidity_pct', True)} AS avg_humidity_pct,
    count(*) FILTER (WHERE status <> 'ok') AS alerts_count
  FROM per_file GROUP BY 1, 2
)
SELECT reading_date, readings_count, avg_temperature_c, avg_humidity_pct, alerts_count FROM per_day
QUALIFY row_number() OVER (PARTITION BY reading_date ORDER BY file_name DESC) = 1
"""
)

SITE_DAILY_MART_SQL = (
    FACT_LOAD_SQL.replace("\nSELECT * FROM fact\n", "")
    + f"""
SELECT CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS reading_date, site, count(*) AS readings_count,
  {_rounded_mean_cents('temperature_c', False)} AS avg_temperature_c,
  {_rounded_mean_cents('humidity_pct', False)} AS avg_humidity_pct,
  count(*) FILTER (WHERE status <> 'ok') AS alerts_count
FROM fact GROUP BY 1, 2
"""
)

QUALITY_AUDIT_SQL = (
    FACT_LOAD_SQL.replace("\nSELECT * FROM fact\n", "")
    + """
SELECT TIMESTAMPTZ '2026-04-01 00:00:00+00' AS check_ts, check_name, metric_value,
  CASE WHEN metric_value = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
  SELECT 'duplicate_reading_ids' AS check_name,
    (SELECT count(*) FROM (SELECT reading_id FROM fact GROUP BY 1 HAVING count(*) > 1)) AS metric_value
  UNION ALL SELECT 'invalid_temperature_range', count(*) FILTER (WHERE temperature_c < -40 OR temperature_c > 85) FROM fact
  UNION ALL SELECT 'null_key_fields',
    count(*) FILTER (WHERE reading_id IS NULL OR sensor_id IS NULL OR recorded_at IS NULL) FROM fact
)
"""
)

BATCH_COUNTS_SQL = (
    PARSED_LINES_SQL
    + """, last_lines AS (
  SELECT file_name, valid FROM parsed
  QUALIFY row_number() OVER (PARTITION BY file_name, reading_id ORDER BY line_no DESC) = 1
)
SELECT f.file_name, f.input_rows, coalesce(v.valid_rows, 0) AS valid_rows
FROM (SELECT file_name, count(*) AS input_rows FROM sensor_readings_raw GROUP BY 1) f
LEFT JOIN (SELECT file_name, count(*) FILTER (WHERE valid) AS valid_rows FROM last_lines GROUP BY 1) v USING (file_name)
"""
)

RAW_DUPLICATE_IDS_SQL = (
    PARSED_LINES_SQL
    + """
SELECT reading_id, count(*) AS line_count, count(DISTINCT file_name) AS distinct_files
FROM parsed WHERE reading_id IS NOT NULL AND reading_id <> ''
GROUP BY 1 HAVING count(*) >= 2
"""
)

TEMPERATURE_ANOMALIES_SQL = f"""
WITH f AS ({FACT_LOAD_SQL}), b AS (
  SELECT a.reading_id, any_value(a.sensor_id) AS sensor_id, any_value(a.site) AS site,
    any_value(a.recorded_at) AS recorded_at, any_value(a.temperature_c) AS temperature_c,
    count(*) AS baseline_readings, avg(b.temperature_c) AS baseline_mean,
    CASE WHEN min(b.temperature_c) = max(b.temperature_c) THEN 0 ELSE stddev_samp(b.temperature_c) END AS baseline_std,
    min(b.temperature_c) AS low, max(b.temperature_c) AS high
  FROM f a JOIN f b ON a.sensor_id = b.sensor_id AND b.recorded_at < a.recorded_at
    AND b.recorded_at >= a.recorded_at - INTERVAL 168 HOUR
  GROUP BY a.reading_id
)
SELECT * EXCLUDE (low, high) FROM b
WHERE baseline_readings >= 20
  AND CASE WHEN low = high THEN temperature_c <> low ELSE abs(temperature_c - baseline_mean) > 4 * baseline_std END
"""
