"""Rows by their position in id order, found through counts of rows per range of ids.

To know which row is the millionth, it is enough to know how many rows each range of ids holds.
The counts are a small table. It can be stored and used until the table changes. A lookup then
opens only the ranges that hold the wanted positions, and sorts only their ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varda.operators.ranking import with_row_number

#: The most ranges that ids are counted in.
RANGES = 4096


def range_counts(df: DataFrame, id_col: str, ranges: int = RANGES) -> DataFrame:
    """(first_id, last_id, rows) of at most ``ranges`` ranges of ids, from one count without a sort.

    Rows without an id have a range of their own, which comes first.
    """
    row_id = F.col(id_col)
    low, high = df.agg(F.min(id_col), F.max(id_col)).first()
    low, high = float(low or 0), float(high or 0)
    share = F.least(F.floor((row_id.cast("double") - low) / max(high - low, 1.0) * ranges), F.lit(ranges - 1))
    counted = df.groupBy(F.when(row_id.isNotNull(), share).alias("_range")).agg(
        F.min(id_col).alias("first_id"), F.max(id_col).alias("last_id"), F.count(F.lit(1)).alias("rows")
    )
    return counted.drop("_range")


def open_ranges(
    df: DataFrame, id_col: str, counts: DataFrame, spans: Sequence[tuple[int, int]]
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """The ids of the ranges that hold the spans, and the spans as places among these ids.

    ``spans`` are pairs of first and last position, from 0. Positions past the end are left out.
    """
    ranges, before = [], 0
    for first_id, last_id, rows in sorted(counts.collect(), key=lambda r: (r[0] is not None, r[0] or 0)):
        if first_id is not None:
            ranges.append((first_id, last_id, before, before + rows))
        before += rows
    held = [[at for at, (_, _, start, end) in enumerate(ranges) if start <= last and first < end] for first, last in spans]
    places, opened = {}, 0
    for at in sorted({at for ats in held for at in ats}):
        places[at] = opened
        opened += ranges[at][3] - ranges[at][2]
    moved, filters = [], [F.lit(False)]
    for (first, last), ats in zip(spans, held):
        if ats and first <= last:
            shift = ranges[ats[0]][2] - places[ats[0]]  # the same in all of them, as they are neighbours
            moved.append((max(first, ranges[ats[0]][2]) - shift, min(last, ranges[ats[-1]][3] - 1) - shift))
            filters.append(F.col(id_col).between(ranges[ats[0]][0], ranges[ats[-1]][1]))
    return df.select(id_col).where(reduce(or_, filters)), moved


def ids_at(
    df: DataFrame, id_col: str, spans: Sequence[tuple[int, int]], counts: DataFrame | None = None
) -> DataFrame:
    """The ids at the positions of any of the spans; ``counts`` as ``range_counts`` returned them."""
    rows, places = open_ranges(df, id_col, range_counts(df, id_col) if counts is None else counts, spans)
    if not places:
        return rows.limit(0)
    numbered = with_row_number(rows, [F.col(id_col).asc()], name="_place", start=0, kind="bigint")
    return numbered.where(reduce(or_, [F.col("_place").between(*place) for place in places])).select(id_col)
