"""Temperature unit conversion, shared by the batch and the streaming job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fahrenheit(celsius: Column, places: int = 2) -> Column:
    """Celsius * 9 / 5 + 32, rounded to ``places`` decimals."""
    return F.round(celsius * F.lit(9.0) / F.lit(5.0) + F.lit(32.0), places)


def kelvin(celsius: Column, places: int = 2) -> Column:
    """Celsius + 273.15, rounded to ``places`` decimals."""
    return F.round(celsius + F.lit(273.15), places)
