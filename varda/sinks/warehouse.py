"""Typed Parquet tables under one root folder, with the write modes the jobs need.

Every table has a declared schema and is always read with it, so an empty table reads
back with the right columns. Parquet files cannot be updated in place, so a keyed upsert
computes the new table, stages it under the run's folder and then overwrites the table
from the staged copy. Partitioned tables are replaced partition by partition with
Spark's dynamic partition overwrite, which leaves partitions without new rows untouched;
a keyed upsert into a partitioned table rewrites only the partitions it touches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType


class Warehouse:
    """Tables at ``<root>/<namespace>/<table>``, staging at ``<root>/_staging``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: set[str] = set()

    def path(self, namespace: str, table: str) -> str:
        """Folder of a table."""
        return f"{self.root}/{namespace}/{table}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hpath

    def exists(self, namespace: str, table: str) -> bool:
        """Whether the table's folder exists."""
        fs, hpath = self._fs_path(self.path(namespace, table))
        return bool(fs.exists(hpath))

    def create_if_absent(
        self,
        namespace: str,
        table: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create an empty typed table unless one already exists."""
        if self.exists(namespace, table):
            return
        empty = self.spark.createDataFrame([], schema)
        writer = empty.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(namespace, table))

    def read(self, namespace: str, table: str, schema: StructType) -> DataFrame:
        """The table with its declared columns and types."""
        frame = self.spark.read.schema(schema).parquet(self.path(namespace, table))
        return frame.select(*schema.fieldNames())

    def append(self, namespace: str, table: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Add rows without touching existing ones."""
        writer = _by_partition(rows, partition_by).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(namespace, table))

    def replace_partitions(
        self, namespace: str, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite exactly the partitions present in ``rows``; others keep their files."""
        (
            _by_partition(rows, partition_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(namespace, table))
        )

    def clear_partitions(
        self, namespace: str, table: str, schema: StructType, partition_col: str, values: DataFrame
    ) -> None:
        """Leave the partitions of the listed values without rows; others keep their files.

        Each is overwritten by an empty file. ``values`` has one column and a row for each
        partition that lost all its rows, such as a day without data.
        """
        rest = [field for field in schema.fields if field.name != partition_col]
        empty = self.spark.createDataFrame([], StructType(rest))
        for (value,) in values.toLocalIterator():
            empty.write.mode("overwrite").parquet(f"{self.path(namespace, table)}/{partition_col}={value}")

    def overwrite(
        self,
        namespace: str,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace the whole table; rows may be computed from the table itself.

        The new content is first written to a staging folder of this run, which cuts
        the lineage to the old files, then copied over the table; the staging folder is
        removed afterwards.
        """
        staged, folder = self.stage_folder(rows, f"{namespace}.{table}")
        writer = _by_partition(staged, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(namespace, table))
        self.discard(folder)

    def stage(self, rows: DataFrame, label: str) -> DataFrame:
        """Write rows to a fresh staging folder and read them back."""
        return self.stage_folder(rows, label)[0]

    def stage_folder(self, rows: DataFrame, label: str) -> tuple[DataFrame, str]:
        """Like ``stage``, also returning the folder for a later ``discard``."""
        folder = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(folder)
        self._staged.add(folder)
        return self.spark.read.schema(rows.schema).parquet(folder), folder

    def discard(self, folder: str) -> None:
        """Remove a staging folder this warehouse object created; any other path is refused."""
        if folder not in self._staged:
            raise ValueError(f"not a staging folder of this run: {folder}")
        fs, hpath = self._fs_path(folder)
        fs.delete(hpath, True)
        self._staged.discard(folder)

    def upsert(
        self,
        namespace: str,
        table: str,
        schema: StructType,
        source: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Insert new keys and overwrite every other column of existing keys; delete nothing.

        ``source`` must hold at most one row per key.
        """
        self.create_if_absent(namespace, table, schema, partition_by)
        target = self.read(namespace, table, schema)
        incoming = source.select(*schema.fieldNames())
        merged = upsert_frames(target, incoming, keys)
        self.overwrite(namespace, table, merged, partition_by)

    def upsert_partitioned(
        self,
        namespace: str,
        table: str,
        schema: StructType,
        source: DataFrame,
        keys: Sequence[str],
        partition_col: str,
        partition_value: Column,
        before_change: Callable[[DataFrame], None] = lambda touched: None,
    ) -> None:
        """Keyed upsert into a table partitioned by a value derived from each row.

        Only touched partitions are rewritten: those the incoming rows fall into and
        those holding the old versions of incoming keys (a changed row may move to
        another partition). A touched partition that loses its last row is cleared.
        ``source`` must hold at most one row per key. ``before_change`` gets the touched
        partition values, one per row, before the table changes, so that a caller can
        note what later steps have to refresh even if this run ends halfway.
        """
        kind = source.select(partition_value.alias("_p")).schema["_p"].dataType
        stored = StructType([*schema.fields, StructField(partition_col, kind)])
        self.create_if_absent(namespace, table, stored, [partition_col])
        target = self.read(namespace, table, stored)
        incoming, incoming_folder = self.stage_folder(
            source.select(*schema.fieldNames()).withColumn(partition_col, partition_value), f"{table}_incoming"
        )
        # An inner join may broadcast either side, so a small table costs no shuffle of the incoming keys.
        old_versions, old_folder = self.stage_folder(
            target.select(*keys, partition_col).join(incoming.select(*keys), list(keys)), f"{table}_old_versions"
        )
        touched, touched_folder = self.stage_folder(
            incoming.select(partition_col).union(old_versions.select(partition_col)).distinct(), f"{table}_touched"
        )
        before_change(touched)
        # Only rows of the table itself need a copy before it changes; incoming rows have theirs.
        kept, kept_folder = self.stage_folder(
            target.join(touched, partition_col, "left_semi").join(old_versions, list(keys), "left_anti"), f"{table}_kept"
        )
        rewritten = kept.unionByName(incoming)
        emptied = touched.join(rewritten.select(partition_col).distinct(), partition_col, "left_anti")
        self.replace_partitions(namespace, table, rewritten, [partition_col])
        self.clear_partitions(namespace, table, stored, partition_col, emptied)
        for folder in (kept_folder, touched_folder, old_folder, incoming_folder):
            self.discard(folder)


def _by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    The rebalance hint hash-partitions by the partition columns, so each output partition
    is written by few tasks into few files, while adaptive execution splits a partition
    that is too large and merges small ones.
    """
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def upsert_frames(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is absent from source, plus every source row."""
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source)
