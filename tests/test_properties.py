"""Properties on random inputs: cleaning equals a plain-Python reading of the rules and
row numbers equal a sort, whatever the partitioning; upserts are idempotent; a document
load splits its input into loaded plus rejected."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from varda.operators.ranking import with_row_number
from varda.plans import sensors, shop
from varda.sinks.warehouse import Warehouse, upsert_frames
from varda.sources.tables import read_table

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")
STAMP = re.compile(
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\Z"
)


def _number(text):
    if text is None:
        return None
    text = text.strip()
    if not NUMBER.match(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def _stamp(text):
    if text is None:
        return None
    m = STAMP.match(text)
    if not m:
        return None
    try:
        local = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}")
    except ValueError:
        return None
    offset = m.group(4)
    if offset and offset != "Z":
        sign = -1 if offset[0] == "-" else 1
        local -= sign * dt.timedelta(hours=int(offset[1:3]), minutes=int(offset[4:6]))
    return local


def expected_clean(rows):
    """The cleaning rules read literally, one line at a time in input order."""
    last = {}
    for file_name, line_no, rid, sensor, site, t, h, status, ts in sorted(rows, key=lambda r: (r[0], r[1])):
        key = rid.strip() if rid is not None else None
        if key is None or key == "":
            continue
        last[key] = (
            key,
            sensor.strip() if sensor is not None else None,
            site.strip() if site is not None else None,
            _number(t),
            _number(h),
            (status if status is not None else "ok").strip().lower(),
            _stamp(ts),
        )
    return sorted(
        (v for v in last.values() if None not in (v[1], v[2], v[3], v[4], v[6]) and v[1] != ""),
        key=lambda v: v[0],
    )


texts = st.one_of(st.none(), st.sampled_from(["21.5", " 7 ", "-3.25", "n/a", "45,2", "NaN", "", "1e3", "7d"]))
ids = st.builds(lambda pad, n: pad + f"R{n}" + pad, st.sampled_from(["", " ", "\t", " "]), st.integers(0, 5))
line = st.tuples(
    st.sampled_from(["a.csv", "b.csv"]),
    st.integers(2, 40),
    st.one_of(st.none(), ids),
    st.sampled_from(["S-1", " S-2 ", "", None]),
    st.sampled_from(["Lab", " ", None]),
    texts,
    texts,
    st.sampled_from([None, "ok", " OK ", "warning", "  "]),
    st.sampled_from(
        [
            "2026-02-12T09:12:30Z",
            "2026-02-12 23:59:59",
            "2026-02-12T09:12:30.5+01:00",
            "2026-02-30T09:00:00Z",
            "junk",
            None,
        ]
    ),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(line, min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1])), parts=st.integers(1, 4))
def test_cleaning_matches_the_rules_on_random_lines(spark, rows, parts):
    schema = (
        "file_name string, line_no int, reading_id string, sensor_id string, site string, "
        "temperature_c string, humidity_pct string, status string, recorded_at string"
    )
    # Made-up drop lines, generated for the test.
    df = spark.createDataFrame(rows, schema).repartition(parts)
    got = sorted(
        (
            (r[0], r[1], r[2], r[3], r[4], r[5], r[6])
            for r in sensors.clean_readings(df)
            .select("reading_id", "sensor_id", "site", "temperature_c", "humidity_pct", "status", "recorded_at")
            .collect()
        ),
        key=lambda v: v[0],
    )
    assert got == expected_clean(rows)


def test_document_load_splits_every_collection(spark, data_root):
    base = os.path.join(data_root, "odd")
    frames = {name: read_table(spark, base, name) for name in shop.COLLECTIONS}
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    counts = {r["collection"]: r for r in shop.load_documents(frames, wh).collect()}
    for name, df in frames.items():
        row = counts[name]
        assert row["input_rows"] == df.count() == row["loaded_rows"] + row["rejected_rows"]
    again = {r["collection"]: r for r in shop.load_documents(frames, wh, reset=False).collect()}
    assert all(again[n]["loaded_rows"] == 0 for n in frames)
    stored = spark.read.parquet(wh.path(shop.NAMESPACE, shop.CUSTOMERS)).count()
    assert stored == counts[shop.CUSTOMERS]["loaded_rows"]


def test_of_two_copies_of_a_document_one_is_loaded(spark, sf_dir):
    product = shop.split_valid(read_table(spark, sf_dir, shop.PRODUCTS), shop.PRODUCTS)[0].limit(1)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    report = shop.load_documents({shop.PRODUCTS: product.union(product)}, wh).first()
    assert (report["loaded_rows"], report["rejected_rows"]) == (1, 1)


def test_strict_load_fails_on_a_rejected_document_before_writing(spark, data_root):
    base = os.path.join(data_root, "odd")
    frames = {name: read_table(spark, base, name) for name in shop.COLLECTIONS}
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, root)
    with pytest.raises(ValueError, match="rejected"):
        shop.load_documents(frames, wh, strict=True)
    assert not wh.exists(shop.NAMESPACE, shop.CUSTOMERS)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(st.tuples(st.integers(-3, 3), st.integers(0, 10_000)), min_size=1, max_size=60, unique_by=lambda v: v[1]),
    parts=st.integers(1, 6),
)
def test_row_numbers_do_not_depend_on_partitioning(spark, values, parts):
    df = spark.createDataFrame(values, "a int, b int").repartition(parts)
    ours = {r["b"]: r["rank"] for r in with_row_number(df, [F.col("a").desc(), F.col("b").asc()], partitions=parts).collect()}
    expected = sorted(values, key=lambda v: (-v[0], v[1]))
    assert ours == {b: i + 1 for i, (_, b) in enumerate(expected)}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    old=st.dictionaries(st.integers(0, 20), st.integers(0, 9), max_size=15),
    new=st.dictionaries(st.integers(0, 20), st.integers(10, 19), max_size=15),
)
def test_keyed_upsert_is_idempotent_and_keeps_unmatched_rows(spark, old, new):
    target = spark.createDataFrame(list(old.items()) or [], "k int, v int")
    source = spark.createDataFrame(list(new.items()) or [], "k int, v int")
    once = upsert_frames(target, source, ["k"])
    twice = upsert_frames(once, source, ["k"])
    expected = {**old, **new}
    assert {r["k"]: r["v"] for r in once.collect()} == expected
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
