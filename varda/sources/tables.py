"""Read input tables stored as one Parquet dataset per name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet dataset of one input table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A lazily scanned table; filters and column choices reach the Parquet reader."""
    return spark.read.parquet(table_path(base_dir, name))
