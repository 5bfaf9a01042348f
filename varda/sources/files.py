"""Readers for raw files: headed CSV drops kept as text, and JSON documents.

CSV drops are read with every field as text (no type inference), so junk values reach
the cleaning step instead of failing the read. Each file is read whole by one task
(``multiLine`` makes CSV files unsplittable), so ``line_no`` increases with the line's
position in its file; together with ``file_name`` it gives the input order that
keep-last deduplication needs. Columns are matched by name: files may hold them in any order. A
missing path fails the read.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files of each distinct header line."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"), "value"
    )
    headers = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header")
    return {row["header"]: [unquote(file) for file in row["files"]] for row in groups.collect()}


def read_csv_drops(spark: SparkSession, path: str, required: Sequence[str] = ()) -> DataFrame:
    """Headed CSV files as text columns plus ``file_name`` and an in-file ``line_no``.

    A column that only some files have is null in the others. A file without one of the
    ``required`` columns fails the read, with the names of all its missing ones.
    """
    groups = _files_by_header(spark, path)
    for header, files in groups.items():
        missing = [name for name in required if name not in next(csv.reader([header]))]
        if missing:
            raise ValueError(f"{files[0]}: missing columns: {', '.join(missing)}")
    sources = [path] if len(groups) < 2 else groups.values()
    frames = [_read_headed(spark, source) for source in sources]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _read_headed(spark: SparkSession, source: str | list[str]) -> DataFrame:
    """Files that share one header."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(source)
    )
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        *[F.col(f"`{c}`") for c in raw.columns],
    )


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON documents (one per line) read with a declared nested schema."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
