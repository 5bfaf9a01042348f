"""Banding a number into labelled ranges, lower bound inclusive for the next band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(value: Column, upper_bounds: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Label of the first band whose exclusive upper bound exceeds ``value``.

    A value equal to a bound falls into the higher band. Null falls through every
    comparison and gets ``otherwise``, like the last band.
    """
    expr = None
    for bound, label in upper_bounds:
        expr = (F.when if expr is None else expr.when)(value < F.lit(bound), F.lit(label))
    return F.lit(otherwise) if expr is None else expr.otherwise(F.lit(otherwise))
