"""CSV drop files and JSON documents as inputs."""

from __future__ import annotations

import os
import tempfile

import pytest

from varda.plans import sensors, shop
from varda.sources.files import read_csv_drops, read_documents
from varda.sources.tables import read_table

HEADER = "reading_id,sensor_id,site,temperature_c,humidity_pct,battery_v,status,recorded_at\n"


def test_csv_drops_keep_line_order_and_clean(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up drop files: a duplicate id whose last copy wins, and a junk temperature.
    with open(os.path.join(folder, "readings_20260212_09.csv"), "w") as f:
        f.write(HEADER)
        f.write("R-1,S-1,Lab,21.6,45.1,3.5,ok,2026-02-12T09:12:00Z\n")
        f.write("R-2,S-2,Lab,24.3,41.8,3.5,ok,2026-02-12 09:12:30\n")
        f.write("R-1,S-1,Lab,22.0,44.0,3.5, OK ,2026-02-12T09:13:00Z\n")
        f.write("R-3,S-3,Hall,n/a,40.0,3.5,warning,2026-02-12T09:14:00Z\n")
    with open(os.path.join(folder, "readings_20260212_10.csv"), "w") as f:
        f.write(HEADER)
    lines = read_csv_drops(spark, folder)
    got = {r["reading_id"]: r for r in sensors.clean_readings(lines).collect()}
    assert set(got) == {"R-1", "R-2"}
    assert got["R-1"]["temperature_c"] == 22.0 and got["R-1"]["status"] == "ok"
    counts = {r["file_name"]: (r["input_rows"], r["valid_rows"]) for r in sensors.batch_row_counts(lines).collect()}
    assert counts == {"readings_20260212_09.csv": (4, 2)}


def test_missing_drop_folder_fails(spark):
    with pytest.raises(Exception):
        read_csv_drops(spark, "/tmp/does-not-exist-" + os.urandom(4).hex()).count()


def test_json_documents_round_trip_through_validation(spark, sf_dir):
    customers = read_table(spark, sf_dir, shop.CUSTOMERS)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/customers"
    customers.write.json(folder)
    loaded = read_documents(spark, folder, customers.schema)
    assert loaded.count() == customers.count()
    before = shop.validate_collection(customers, shop.CUSTOMERS).where("valid").count()
    after = shop.validate_collection(loaded, shop.CUSTOMERS).where("valid").count()
    assert before == after


def test_csv_columns_are_matched_by_name(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up drop files with their columns in different orders.
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("id,temperature,humidity\n1,20,50\n")
    with open(os.path.join(folder, "b c.csv"), "w") as f:
        f.write("humidity,id,temperature\n51,2,21\n")
    rows = read_csv_drops(spark, folder, ["id"]).select("id", "temperature", "humidity").collect()
    assert sorted(map(tuple, rows)) == [("1", "20", "50"), ("2", "21", "51")]
    with open(os.path.join(folder, "d.csv"), "w") as f:
        f.write("id\n3\n")
    with pytest.raises(ValueError, match="d.csv: missing columns: temperature, humidity"):
        read_csv_drops(spark, folder, ["id", "temperature", "humidity"])
