"""Fetch a daily CSV feed over HTTP for every day of a date range.

The days are generated by Spark (``sequence`` over the range) and spread over tasks,
so a catch-up of many days runs its requests in parallel, one request per day. Each
response is read as text and converted to the declared feed schema, so every day yields
the same columns and types. Empty fields are null; a number or time that does not parse
fails the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fetch_daily_csv(
    spark: SparkSession,
    url_template: str,
    start: date | str,
    end: date | str,
    schema: T.StructType,
    partitions: int | None = None,
) -> DataFrame:
    """Rows of every day in [start, end] plus ``load_date``, typed as ``schema``.

    ``url_template`` is formatted with ``start`` and ``end`` (ISO dates; ``end`` is the
    next day). A failed request fails the job, naming the URL.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("load_date")
    )
    spread = days.repartition(partitions, "load_date") if partitions else days.repartition("load_date")
    out_schema = T.StructType([*schema.fields, T.StructField("load_date", T.DateType())])
    names = [f.name for f in schema.fields]
    kinds = {f.name: f.dataType for f in schema.fields}

    def coerce(frame: pd.DataFrame, day: date) -> pd.DataFrame:
        out = pd.DataFrame(index=frame.index)
        for name in names:
            values = frame[name] if name in frame.columns else pd.Series("", index=frame.index)
            values = values.astype(object).where(values != "", None)
            kind = kinds[name]
            if isinstance(kind, T.TimestampType):
                out[name] = pd.to_datetime(values, utc=True, format="ISO8601")
            elif isinstance(kind, (T.IntegerType, T.LongType)):
                out[name] = pd.to_numeric(values).astype("Int64")
            elif isinstance(kind, (T.DoubleType, T.FloatType)):
                out[name] = pd.to_numeric(values).astype("float64")
            else:
                out[name] = values
        out["load_date"] = day
        return out

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for day in batch["load_date"]:
                day = pd.Timestamp(day).date()
                url = url_template.format(start=day.isoformat(), end=(day + timedelta(days=1)).isoformat())
                try:
                    frame = pd.read_csv(url, dtype=str, keep_default_na=False)
                except Exception as err:
                    raise RuntimeError(f"feed request failed: {url}") from err
                yield coerce(frame, day)

    return spread.mapInPandas(fetch, out_schema)
