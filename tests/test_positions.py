"""Rows by position against a sorted list, and how much of the table a lookup opens."""

from __future__ import annotations

import random

import pytest

from varda.operators.positions import ids_at, open_ranges, range_counts
from varda.plans import patients


@pytest.fixture(scope="module")
def ids():
    rng = random.Random(11)
    crowded = [10**9 + i for i in range(700)]  # most ids in one range
    return sorted({*crowded, *(rng.randint(-(10**12), 10**12) for _ in range(300)), 2**62})


@pytest.mark.parametrize("spans", [[(0, 0)], [(5, 5), (990, 990), (400, 400)], [(100, 800)], [(995, 5000)], [(5000, 6000)], [(9, 3)], []])
def test_positions_equal_a_sorted_list(spark, ids, spans):
    frame = spark.createDataFrame([(i,) for i in ids], "row_id long").repartition(5)
    expected = {i for first, last in spans for i in ids[first : last + 1]}
    found = [r.row_id for r in ids_at(frame, "row_id", spans, range_counts(frame, "row_id", 50)).collect()]
    assert sorted(found) == sorted(expected)


def test_a_lookup_opens_only_its_range(spark, ids, tmp_path):
    even = spark.range(0, 100_000, 1, 4).toDF("row_id")
    counts = range_counts(even, "row_id", 100)
    counts.write.parquet(str(tmp_path / "counts"))
    stored = spark.read.parquet(str(tmp_path / "counts"))
    opened, places = open_ranges(even, "row_id", stored, [(50_500, 50_500)])
    assert opened.count() <= 1001 and len(places) == 1
    assert [r.row_id for r in ids_at(even, "row_id", [(50_500, 50_500)], stored).collect()] == [50_500]


def test_cells_slices_and_updates_by_label(spark):
    rows = spark.createDataFrame([(30, "c", 3), (10, "a", 1), (20, "b", 2), (40, "d", None)], "row_id long, name string, size int")
    assert [tuple(r) for r in patients.cell(rows, 2, "name").collect()] == [(30, "c")]
    assert patients.cell(rows, 4, "name").count() == 0
    assert sorted(r.row_id for r in patients.label_slice(rows, 1, 2, "name", "size").collect()) == [20, 30]
    assert sorted(r.row_id for r in patients.position_slice(rows, 1, 2, 0, 2).collect()) == [20]
    changed = {r.row_id: r["size"] for r in patients.update_cell(rows, 3, "size", 9).collect()}
    assert changed == {10: 1, 20: 2, 30: 3, 40: 9}
    assert patients.update_cell(rows.limit(0), 0, "size", 9).count() == 0
