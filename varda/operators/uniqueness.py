"""Unique-index rules applied at load time.

Among rows sharing a non-null value, the row with the smallest primary id is kept and
every other row is rejected. The smallest id per value comes from a hash aggregation
(combined map-side) that is joined back on the value; a value held by a large share of
rows is split by adaptive skew-join handling instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_rejections(df: DataFrame, collection: str, column: str, id_col: str) -> DataFrame:
    """(collection, constraint, row_id, value) for each row that breaks ``column``'s index."""
    values = df.select(F.col(id_col).cast("string").alias("row_id"), F.col(column).cast("string").alias("value")).where(
        F.col("value").isNotNull()
    )
    if column == id_col:
        # Repeats of the primary id itself: every copy after the first is rejected.
        repeats = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        rejected = repeats.select(
            F.col("value").alias("row_id"), "value", F.explode(F.sequence(F.lit(2), F.col("n").cast("int")))
        ).drop("col")
    else:
        keep = values.groupBy("value").agg(F.min("row_id").alias("_keep"))
        rejected = values.join(keep, "value").where(F.col("row_id") != F.col("_keep")).drop("_keep")
    return rejected.select(
        F.lit(collection).alias("collection"), F.lit(column).alias("constraint"), "row_id", "value"
    )
