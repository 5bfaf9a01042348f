"""Weather stream: messages with a JSON body -> Celsius, Fahrenheit and Kelvin per key.

The same column logic serves batch and stream (``classify_messages``). Message bodies
are parsed once into Spark's VARIANT type, which keeps JSON types, so a temperature
written as a string is told apart from a number, and a JSON null from a missing field.

The conversion reads the ``weather_data`` topic (Kafka) or a folder where the topic is
delivered as Parquet files, and drops redelivered messages by (partition, offset). One stream
writes good and quarantined rows to two partitions of one file sink, so each message is parsed
and remembered once, and both outputs advance together. A stopped job resumes from saved
progress with no duplicates or gaps, and one without saved progress starts at the earliest
offset.

Two more jobs read the same topic: hourly figures per station, which late messages still
change, and a reader that starts at the latest offset.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from varda.functions.parse import evaluated_once, json_object
from varda.functions.units import fahrenheit, kelvin
from varda.session import run_directory
from varda.sinks.warehouse import Warehouse
from varda.sources.tables import read_table, table_path

SOURCE_TOPIC = "weather_data"
SINK_TOPIC = "weather_conversion"
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
MESSAGE_ID = ("partition", "offset")
CONVERTED, QUARANTINED = "converted", "quarantined"
OUTCOME_SCHEMA = (
    "partition int, offset long, key string, value string, celsius double, fahrenheit double, kelvin double, "
    "reason string, outcome string"
)
#: Observation times are UTC, to the minute.
OBSERVATION_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"
HOURS_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("readings", T.LongType()),
        T.StructField("exact_sum", T.DecimalType(38, 12)),
        T.StructField("large_sum", T.DoubleType()),
        T.StructField("min_celsius", T.DoubleType()),
        T.StructField("max_celsius", T.DoubleType()),
        T.StructField("batch", T.LongType()),
    ]
)
OFFSETS_SCHEMA = "topic string, partition int, first_offset long"
_NUMERIC_KINDS = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _is_number(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMERIC_KINDS), F.lit(False))


def _is_finite(c: Column) -> Column:
    return F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Adds ``celsius`` and ``reason`` (null for a good message).

    Reasons, first match wins: malformed_json (null or not a JSON object),
    missing_current, missing_temperature (absent or JSON null), bad_temperature_type.
    """

    def outcome(body: Column) -> Column:
        current = F.try_variant_get(body, "$.current", "variant")
        temperature = F.try_variant_get(body, "$.current.temperature_2m", "variant")
        celsius = F.try_variant_get(temperature, "$", "double")
        reason = (
            F.when(body.isNull(), F.lit("malformed_json"))
            .when(current.isNull() | ~_is_object(current), F.lit("missing_current"))
            .when(temperature.isNull() | F.is_variant_null(temperature), F.lit("missing_temperature"))
            .when(~_is_number(temperature) | ~_is_finite(celsius), F.lit("bad_temperature_type"))
        )
        return F.struct(reason.alias("reason"), celsius.alias("celsius"))

    parsed = messages.withColumn("_outcome", evaluated_once(json_object(F.col("value")), outcome))
    reason, celsius = F.col("_outcome.reason"), F.col("_outcome.celsius")
    return parsed.withColumns({"reason": reason, "celsius": F.when(reason.isNull(), celsius)}).drop("_outcome")


def converted(classified: DataFrame, fail_on_bad: bool = False) -> DataFrame:
    """Good messages with the three temperatures and the published JSON value."""
    if fail_on_bad:
        # No filter here: every row must pass the check, so a bad one stops the job.
        good = classified.withColumn(
            "celsius",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("bad weather message: "), F.col("reason"))),
            ).otherwise(F.col("celsius")),
        )
    else:
        good = classified.where(F.col("reason").isNull())
    c = F.col("celsius")
    return good.select(
        "partition",
        "offset",
        "key",
        c.alias("celsius"),
        fahrenheit(c).alias("fahrenheit"),
        kelvin(c).alias("kelvin"),
    ).withColumn("value", F.to_json(F.struct("celsius", "fahrenheit", "kelvin")))


def quarantined(classified: DataFrame) -> DataFrame:
    """Bad messages with their reason."""
    return classified.where(F.col("reason").isNotNull()).select("partition", "offset", "key", "value", "reason")


def convert_batch(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Batch form of the stream: (good, bad) over distinct (partition, offset)."""
    classified = classify_messages(messages.dropDuplicates(list(MESSAGE_ID)))
    return converted(classified), quarantined(classified)


# ---------------------------------------------------------------- sources


def kafka_messages(
    spark: SparkSession, bootstrap_servers: str, topic: str = SOURCE_TOPIC, starting_offsets: str = "earliest"
) -> DataFrame:
    """The topic as a stream of (topic, partition, offset, key, value, timestamp) text rows.

    A new reader starts at ``starting_offsets``: ``earliest``, or ``latest`` for what arrives
    from now on. A restarted one goes on from its checkpoint.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def delivered_messages(
    spark: SparkSession, folder: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Messages delivered as Parquet files into a folder, read as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


# ---------------------------------------------------------------- the job


def drop_redeliveries(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset).

    The stream keeps every message id in its state, which is exact for any replay order.
    """
    return messages.select(*MESSAGE_SCHEMA.fieldNames()).dropDuplicates(list(MESSAGE_ID))


def start_conversion(
    messages: DataFrame,
    output_dir: str,
    quarantine: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the conversion.

    ``output_dir`` holds the rows, in one partition for each outcome, and the checkpoint;
    restarting with the same folder resumes where it stopped. By default a bad message fails
    the job; with ``quarantine``, it is set aside with its reason.
    """
    classified = classify_messages(drop_redeliveries(messages))
    if not quarantine:
        error = F.raise_error(F.concat(F.lit("bad weather message: "), F.col("reason")))
        classified = classified.withColumn("reason", F.when(F.col("reason").isNotNull(), error))
    good, c = F.col("reason").isNull(), F.col("celsius")
    rows = classified.withColumns({"fahrenheit": fahrenheit(c), "kelvin": kelvin(c)}).select(
        "partition",
        "offset",
        "key",
        F.when(good, F.to_json(F.struct("celsius", "fahrenheit", "kelvin"))).otherwise(F.col("value")).alias("value"),
        "celsius",
        "fahrenheit",
        "kelvin",
        "reason",
        F.when(good, CONVERTED).otherwise(QUARANTINED).alias("outcome"),
    )
    return _file_sink(rows, f"{output_dir}/{SINK_TOPIC}", f"{output_dir}/_checkpoint", available_now, "outcome")


def publish_to_kafka(
    messages: DataFrame, bootstrap_servers: str, checkpoint: str, topic: str = SINK_TOPIC, quarantine: bool = False
):
    """Publish converted messages to a Kafka topic as (key, JSON value); returns the query."""
    good = converted(classify_messages(drop_redeliveries(messages)), fail_on_bad=not quarantine)
    return (
        good.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def _file_sink(
    rows: DataFrame, path: str, checkpoint: str, available_now: bool, *partition_by: str
) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option("path", path).outputMode("append")
    return _start(writer.partitionBy(*partition_by) if partition_by else writer, checkpoint, available_now)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for the query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _outcome(spark: SparkSession, output_dir: str, outcome: str) -> DataFrame:
    rows = spark.read.schema(OUTCOME_SCHEMA).parquet(f"{output_dir}/{SINK_TOPIC}")
    return rows.where(F.col("outcome") == outcome)


def read_published(spark: SparkSession, output_dir: str) -> DataFrame:
    """The published conversions read back; ``value`` is the JSON text that subscribers get."""
    return _outcome(spark, output_dir, CONVERTED).select(
        "partition", "offset", "key", "celsius", "fahrenheit", "kelvin", "value"
    )


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """The quarantined messages read back."""
    return _outcome(spark, output_dir, QUARANTINED).select("partition", "offset", "key", "value", "reason")


# ---------------------------------------------------------------- hourly figures per station


def timed_readings(messages: DataFrame) -> DataFrame:
    """(station, observed_at, celsius) of each good message.

    Messages without an observation time of the form ``2026-01-31T23:48`` are left out.
    """

    def observed(time: Column) -> Column:
        text = F.when(F.schema_of_variant(time) == "STRING", F.try_variant_get(time, "$", "string"))
        minute = F.when(text.rlike(OBSERVATION_PATTERN), F.concat(text, F.lit("Z")))
        return F.try_to_timestamp(minute, F.lit("yyyy-MM-dd'T'HH:mmXXX"))

    time = F.try_variant_get(json_object(F.col("value")), "$.current.time", "variant")
    reading = F.struct(evaluated_once(time, observed).alias("observed_at"), "celsius", "reason")
    # Filtered as a list of one: a filter on the rows would parse each message again.
    good = F.filter(F.array(reading), lambda r: r["reason"].isNull() & r["observed_at"].isNotNull())
    return classify_messages(messages).select(F.col("key").alias("station"), F.inline(good)).drop("reason")


def hourly_readings(messages: DataFrame) -> DataFrame:
    """Count, sum, lowest and highest temperature of each station and hour of observation.

    Temperatures are added as decimals, so the order of arrival leaves no trace; those too
    large for that are added as doubles.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_timestamp("observed_at") / 3600) * 3600)
    exact = F.col("celsius").try_cast("decimal(28,12)")
    return timed_readings(messages).groupBy("station", hour.alias("hour_start")).agg(
        F.count("*").alias("readings"),
        F.sum(exact).alias("exact_sum"),
        F.sum(F.when(exact.isNull(), F.col("celsius"))).alias("large_sum"),
        F.min("celsius").alias("min_celsius"),
        F.max("celsius").alias("max_celsius"),
    )


def start_hourly(messages: DataFrame, output_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the hourly figures up to date; returns the query.

    The figures of all hours stay in the stream's state, without a watermark, so a message
    counts however late it comes. Each batch stores the hours it changed in a folder of its own
    number, which a repeated batch replaces.
    """
    unique = messages.select(*MESSAGE_SCHEMA.fieldNames()).dropDuplicates(["topic", *MESSAGE_ID])

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{output_dir}/hours/batch={batch}")

    writer = hourly_readings(unique).writeStream.outputMode("update").foreachBatch(store)
    return _start(writer, f"{output_dir}/_checkpoint", available_now)


def read_hourly(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest figures of each station and hour."""
    stored = spark.read.schema(HOURS_SCHEMA).parquet(f"{output_dir}/hours")
    figures = [name for name in HOURS_SCHEMA.fieldNames() if name not in ("station", "hour_start", "batch")]
    newest = stored.groupBy("station", "hour_start").agg(F.max_by(F.struct(*figures), "batch").alias("f")).select("station", "hour_start", "f.*")
    total = F.coalesce(F.col("exact_sum").cast("double"), F.lit(0.0)) + F.coalesce("large_sum", F.lit(0.0))
    return newest.select(
        "station", "hour_start", "readings", (total / F.col("readings")).alias("mean_celsius"), "min_celsius", "max_celsius"
    )


# ---------------------------------------------------------------- spells of frost


def start_observations(messages: DataFrame, output_dir: str, available_now: bool = True) -> StreamingQuery:
    """Store each station's temperatures by observation time; returns the query.

    What is read from them takes the lowest temperature of an instant, so repeated deliveries
    change nothing and the stream needs no state.
    """
    return _file_sink(timed_readings(messages), f"{output_dir}/observations", f"{output_dir}/_checkpoint", available_now)


def _joined_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Join neighbouring runs that are both frost, or both not, among those with the same keys."""
    order = Window.partitionBy(*keys).orderBy("started_at")
    turn = F.coalesce(F.col("frost") != F.lag("frost").over(order), F.lit(True)).cast("int")
    numbered = runs.withColumn("_turn", turn).withColumn("_run", F.sum("_turn").over(order))
    return numbered.groupBy(*keys, "_run").agg(
        F.first("frost").alias("frost"),
        F.min("started_at").alias("started_at"),
        F.max("last_at").alias("last_at"),
        F.sum("observations").alias("observations"),
        F.min("min_celsius").alias("min_celsius"),
    ).drop("_run")


def read_frost_spells(spark: SparkSession, output_dir: str, limit: float = 0) -> DataFrame:
    """Each station's unbroken runs of observations below ``limit``, and when the next one ended it.

    A spell that goes on has a null ``ended_at``. Runs are found within each day first, and only
    these runs meet per station, so a busy station is spread over its days.
    """
    stored = spark.read.schema("station string, observed_at timestamp, celsius double").parquet(f"{output_dir}/observations")
    observed = stored.groupBy("station", "observed_at").agg(F.min("celsius").alias("min_celsius"))
    single = observed.select(
        "station",
        F.floor(F.unix_timestamp("observed_at") / 86_400).alias("day"),
        (F.col("min_celsius") < limit).alias("frost"),
        F.col("observed_at").alias("started_at"),
        F.col("observed_at").alias("last_at"),
        F.lit(1).cast("bigint").alias("observations"),
        "min_celsius",
    )
    runs = _joined_runs(_joined_runs(single, "station", "day").drop("day"), "station")
    following = F.lead("started_at").over(Window.partitionBy("station").orderBy("started_at"))
    return runs.withColumn("ended_at", following).where("frost").select(
        "station", "started_at", F.col("last_at").alias("last_frost_at"), "ended_at", "observations", "min_celsius"
    )


# ---------------------------------------------------------------- a reader that starts at the end


def first_offsets(delivered: DataFrame, started_at: datetime) -> DataFrame:
    """Where a reader begins that starts at the latest offset: after what was there before ``started_at``."""
    there = delivered.where(F.col("timestamp") < F.lit(started_at))
    return there.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("first_offset"))


def start_tail(
    messages: DataFrame, delivered: DataFrame, output_dir: str, started_at: datetime, available_now: bool = True
) -> StreamingQuery:
    """Copy what arrives in the topic after a new reader has started; returns the query.

    ``delivered`` is what the topic holds now, as a batch. The first start notes the first
    offset of each partition beside the checkpoint. Later starts read these and go on from
    their progress, so nothing that came in between is missed or repeated. Partitions without
    earlier messages are read from their beginning.
    """
    warehouse = Warehouse(delivered.sparkSession, output_dir)
    if not warehouse.exists("_first_offsets", "_SUCCESS"):  # absent too where a first start broke off
        writer = first_offsets(delivered, started_at).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{output_dir}/_first_offsets")
    begins = delivered.sparkSession.read.schema(OFFSETS_SCHEMA).parquet(f"{output_dir}/_first_offsets")
    names = MESSAGE_SCHEMA.fieldNames()
    new = messages.join(F.broadcast(begins), ["topic", "partition"], "left")  # a row for each partition of the topic
    new = new.where("first_offset is null or offset >= first_offset").select(*names)
    return _file_sink(new.dropDuplicates(["topic", *MESSAGE_ID]), f"{output_dir}/received", f"{output_dir}/_checkpoint", available_now)


def read_received(spark: SparkSession, output_dir: str) -> DataFrame:
    """What the reader has received."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{output_dir}/received")


# ---------------------------------------------------------------- jobs over a base folder


def _run_over_table(spark: SparkSession, base_dir: str) -> str:
    output = run_directory(spark, "weather-stream")
    run_until_caught_up(start_conversion(_topic(spark, base_dir), output, quarantine=True))
    return output


def weather_stream_convert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivered topic streamed from the earliest offset in quarantine mode; published rows."""
    return read_published(spark, _run_over_table(spark, base_dir)).drop("value")


def weather_bad_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivered topic streamed in quarantine mode; quarantined rows."""
    return read_quarantine(spark, _run_over_table(spark, base_dir))


def _topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivered topic as a stream, whether it is stored as one file or as a folder of files."""
    # A stream takes a single file only if a pattern finds it; the braces make the path a pattern.
    return delivered_messages(spark, table_path(base_dir, "{weather_messages}"))


def weather_station_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean, lowest and highest temperature per station over the delivered topic."""
    output = run_directory(spark, "weather-hourly")
    run_until_caught_up(start_hourly(_topic(spark, base_dir), output))
    return read_hourly(spark, output)


def weather_frost_spells(spark: SparkSession, base_dir: str, limit: float = 0) -> DataFrame:
    """Every station's spells of frost over the delivered topic."""
    output = run_directory(spark, "weather-frost")
    run_until_caught_up(start_observations(_topic(spark, base_dir), output))
    return read_frost_spells(spark, output, limit)


def weather_latest_tail(
    spark: SparkSession, base_dir: str, started_at: datetime = datetime(2026, 3, 1, tzinfo=timezone.utc)
) -> DataFrame:
    """What a reader receives that starts at the latest offset at ``started_at``."""
    output = run_directory(spark, "weather-tail")
    delivered = read_table(spark, base_dir, "weather_messages")
    run_until_caught_up(start_tail(_topic(spark, base_dir), delivered, output, started_at))
    return read_received(spark, output)


# ---------------------------------------------------------------- DuckDB reference SQL
# Reference SQL over weather_messages (batch form of the stream), used by the tests.

_CLASSIFIED_SQL = """
WITH m AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", key, value FROM weather_messages
), typed AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value) END AS body_type,
    CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value, '$.current') END AS current_type,
    CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value, '$.current.temperature_2m') END AS temp_type
  FROM m
), c AS (
  SELECT *, CASE
      WHEN body_type IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
      WHEN current_type IS DISTINCT FROM 'OBJECT' THEN 'missing_current'
      WHEN temp_type IS NULL OR temp_type = 'NULL' THEN 'missing_temperature'
      WHEN temp_type NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'bad_temperature_type'
    END AS reason
  FROM typed
)"""

CONVERTED_SQL = (
    _CLASSIFIED_SQL
    + """, good AS (
  SELECT "partition", "offset", key, CAST(json_extract(value, '$.current.temperature_2m') AS DOUBLE) AS celsius
  FROM c WHERE reason IS NULL
)
SELECT "partition", "offset", key, celsius, round(celsius * 9 / 5 + 32, 2) AS fahrenheit,
  round(celsius + 273.15, 2) AS kelvin
FROM good
"""
)

QUARANTINED_SQL = _CLASSIFIED_SQL + """
SELECT "partition", "offset", key, value, reason FROM c WHERE reason IS NOT NULL
"""

_TIMED_SQL = _CLASSIFIED_SQL.replace("DISTINCT ON (", "DISTINCT ON (topic, ") + """, o AS (
  SELECT key AS station, CAST(json_extract(value, '$.current.temperature_2m') AS DOUBLE) AS celsius,
    CASE WHEN json_type(value, '$.current.time') = 'VARCHAR' THEN json_extract_string(value, '$.current.time') END AS t
  FROM c WHERE reason IS NULL
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
    THEN try_strptime(t, '%Y-%m-%dT%H:%M') END AS observed
  FROM o
)"""

STATION_HOURLY_SQL = _TIMED_SQL + """
SELECT station, date_trunc('hour', observed) AS hour_start, count(*) AS readings, avg(celsius) AS mean_celsius,
  min(celsius) AS min_celsius, max(celsius) AS max_celsius
FROM timed WHERE observed IS NOT NULL GROUP BY ALL
"""

LATEST_TAIL_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value, "timestamp"
FROM weather_messages m
WHERE "offset" > coalesce((
  SELECT max(e."offset") FROM weather_messages e
  WHERE e.topic = m.topic AND e."partition" = m."partition" AND e."timestamp" < TIMESTAMPTZ '2026-03-01 00:00:00+00'), -1)
"""

FROST_SPELLS_SQL = _TIMED_SQL + """, single AS (
  SELECT station, observed, min(celsius) AS celsius FROM timed WHERE observed IS NOT NULL GROUP BY ALL
), placed AS (
  SELECT *, lead(observed) OVER w AS following, row_number() OVER w
    - row_number() OVER (PARTITION BY station, celsius < 0 ORDER BY observed) AS spell
  FROM single WINDOW w AS (PARTITION BY station ORDER BY observed)
)
SELECT station, min(observed) AS started_at, max(observed) AS last_frost_at,
  CASE WHEN bool_and(following IS NOT NULL) THEN max(following) END AS ended_at,
  count(*) AS observations, min(celsius) AS min_celsius
FROM placed WHERE celsius < 0 GROUP BY station, spell
"""
