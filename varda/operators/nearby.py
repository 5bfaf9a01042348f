"""Joins events that lie near each other on the globe and follow each other in time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(latitude_1: Column, longitude_1: Column, latitude_2: Column, longitude_2: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    half_latitude = F.sin(F.radians(latitude_2 - latitude_1) / 2)
    half_longitude = F.sin(F.radians(longitude_2 - longitude_1) / 2)
    share = half_latitude * half_latitude
    share += F.cos(F.radians(latitude_1)) * F.cos(F.radians(latitude_2)) * half_longitude * half_longitude
    return F.asin(F.sqrt(F.least(share, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def _cells(radius_km: float) -> list[Column]:
    """The cube that a place lies in, in a grid through the globe.

    Places within the radius lie in the same or in neighbouring cubes. Cubes know neither poles
    nor a date line, so no place needs another rule than the rest.
    """
    straight = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)  # through the globe, in radii
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)
    return [F.floor(axis / max(straight * 1.000001, 1e-6)) for axis in axes]


def follow_nearby(firsts: DataFrame, events: DataFrame, radius_km: float, seconds: int) -> DataFrame:
    """Pairs of a first event and one that comes after it, near it and soon enough.

    Both tables have ``time``, ``latitude`` and ``longitude``. Returns ``first`` and ``event``,
    the two rows as structs. Later means strictly later, by at most ``seconds``; the distance is
    at most ``radius_km``. Rows without a place or time have no pairs. Each first event is sent
    to the cells around its own, 27 in space and 2 in time, and meets only the events there.
    """
    names = ["_x", "_y", "_z", "_t"]
    period = F.floor(F.unix_micros("time") / (seconds * 1_000_000))

    def placed(rows: DataFrame, label: str) -> DataFrame:
        whole = F.struct(*rows.columns).alias(label)
        return rows.select(whole, *(c.alias(n) for c, n in zip([*_cells(radius_km), period], names)))

    around = placed(firsts, "first")
    for name in names[:3]:
        around = around.withColumn(name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1)))
    around = around.withColumn("_t", F.explode(F.array(F.col("_t"), F.col("_t") + 1)))
    first, event = (lambda name: F.col(f"first.{name}")), (lambda name: F.col(f"event.{name}"))
    gap = F.unix_micros(event("time")) - F.unix_micros(first("time"))
    distance = distance_km(first("latitude"), first("longitude"), event("latitude"), event("longitude"))
    near = around.join(placed(events, "event"), names).where((gap > 0) & (gap <= seconds * 1_000_000))
    return near.where(distance <= radius_km).select("first", "event")
