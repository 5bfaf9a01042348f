"""Running sums per key, with no key bound to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varda.session import materialize


def sum_before(df: DataFrame, key: str, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same key that come earlier.

    ``order`` should be a total order within the key. Rows are range-partitioned by key and
    order, so a key with very many rows is spread over tasks: each sums its own stretch, and
    the sums of the stretches before it are added. The first row of a key has 0.
    """
    placed = materialize(df.repartitionByRange(F.col(key), *order).withColumn("_part", F.spark_partition_id()))
    within = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = placed.groupBy(key, "_part").agg(F.sum(value).alias("_sum"))
    stretches = stretches.select(key, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    own = placed.withColumn("_own", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return own.join(stretches, [key, "_part"]).withColumn(name, F.col("_before") + F.col("_own")).drop(
        "_part", "_own", "_before"
    )
