"""Calendar days and local date-time text of instants, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def local_day(ts: Column | str, tz: str) -> Column:
    """Calendar date of an instant in the named time zone."""
    return utc_day(F.from_utc_timestamp(_col(ts), tz))


def truncate_seconds(ts: Column | str) -> Column:
    """Drop the fraction of a second (towards the past)."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)))


def local_datetime_text(ts: Column | str, tz: str) -> Column:
    """'YYYY-MM-DD HH:MM:SS.ffffff+HH:MM' in the named zone; casting it back gives the instant."""
    instant = _col(ts)
    local_micros = F.unix_micros(F.from_utc_timestamp(instant, tz))
    day = F.floor(local_micros / F.lit(_MICROS_PER_DAY))
    of_day = local_micros - day * F.lit(_MICROS_PER_DAY)
    seconds = F.floor(of_day / F.lit(1_000_000))
    micros = of_day - seconds * F.lit(1_000_000)
    offset_minutes = ((local_micros - F.unix_micros(instant)) / F.lit(60_000_000)).cast("long")
    sign = F.when(offset_minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    abs_offset = F.abs(offset_minutes)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("long").cast("string"), 2, "0")

    return F.when(
        instant.isNotNull(),
        F.concat(
            F.date_from_unix_date(day.cast("int")).cast("string"),
            F.lit(" "),
            two(F.floor(seconds / 3600)),
            F.lit(":"),
            two(F.floor(seconds / 60) % 60),
            F.lit(":"),
            two(seconds % 60),
            F.lit("."),
            F.lpad(micros.cast("long").cast("string"), 6, "0"),
            sign,
            two(F.floor(abs_offset / 60)),
            F.lit(":"),
            two(abs_offset % 60),
        ),
    )
