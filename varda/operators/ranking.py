"""Global row numbers in a total order without gathering rows into one task.

A window with an ORDER BY but no PARTITION BY runs in a single task. Instead the rows
are range-partitioned and sorted by the order, each row records its partition and its
place inside it, and a table with one row per partition (a few hundred at most) turns
partition sizes into offsets. The numbered rows are checkpointed first, so both uses of
them see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varda.session import materialize


def with_row_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "rank",
    start: int = 1,
    partitions: int | None = None,
    kind: str = "int",
) -> DataFrame:
    """Add ``name``: ``start`` for the first row in ``order``, then +1 per row.

    ``order`` should be a total order (end with a unique column) for a stable result.
    ``kind`` is the type of the numbers; ``bigint`` holds more than two billion.
    """
    ordered = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    placed = (
        ordered.sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    placed = materialize(placed)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_seq") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        placed.join(offsets, "_part")
        .withColumn(name, (F.col("_offset") + local + F.lit(start)).cast(kind))
        .drop("_part", "_seq", "_offset")
    )
