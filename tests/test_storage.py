"""Storage rules: runs go under the configured shared folder, and only this run's
staging folders are ever removed."""

from __future__ import annotations

import os
import tempfile

import pytest

from varda.session import run_directory, storage_root
from varda.sinks.warehouse import Warehouse


def test_runs_go_under_the_configured_checkpoint_folder(spark):
    root = storage_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = run_directory(spark, "job"), run_directory(spark, "job")
    assert first.startswith(f"{root}/runs/job-") and first != second


def test_staging_is_removed_after_use_and_foreign_paths_are_refused(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, root)
    staged, folder = wh.stage_folder(spark.range(5), "numbers")
    assert staged.count() == 5 and os.path.isdir(folder)
    wh.discard(folder)
    assert not os.path.exists(folder)
    outsider = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(ValueError, match="not a staging folder"):
        wh.discard(outsider)
    assert os.path.isdir(outsider)


def test_overwrite_reads_and_replaces_the_same_table(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    wh.overwrite("ns", "t", spark.range(10))
    current = spark.read.parquet(wh.path("ns", "t"))
    wh.overwrite("ns", "t", current.where("id % 2 = 0"))
    assert sorted(r["id"] for r in spark.read.parquet(wh.path("ns", "t")).collect()) == [0, 2, 4, 6, 8]
    assert not os.listdir(os.path.join(wh.root, "_staging"))
