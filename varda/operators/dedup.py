"""Keep one row per key by an explicit order.

``row_number() == 1`` over a key window lets Spark insert a window group limit before
the shuffle, so each map task forwards at most one row per key it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[Column | str], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        column = F.col(c) if isinstance(c, str) else c
        out.append(column.desc() if descending else column.asc())
    return out


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Row with the greatest ``order`` per key (the last one in input order)."""
    window = Window.partitionBy(*keys).orderBy(*_order(order, descending=True))
    return df.withColumn("_pick", F.row_number().over(window)).where("_pick = 1").drop("_pick")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Row with the smallest ``order`` per key."""
    window = Window.partitionBy(*keys).orderBy(*_order(order, descending=False))
    return df.withColumn("_pick", F.row_number().over(window)).where("_pick = 1").drop("_pick")
