"""Physical plans: no Python row functions, no single-task windows, pruning reaches the scan."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from varda.plans import patients, quakes, sensors, shop
from varda.sinks.warehouse import Warehouse
from varda.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs(spark, base):
    orders = read_table(spark, base, "shop_orders")
    customers = read_table(spark, base, "shop_customers")
    products = read_table(spark, base, "products")
    raw = read_table(spark, base, "sensor_readings_raw")
    people = read_table(spark, base, "patients")
    return {
        "clean": sensors.clean_readings(raw),
        "batch_counts": sensors.batch_row_counts(raw),
        "latest_events": quakes.latest_event_versions(read_table(spark, base, "quake_feed")),
        "customer_revenue": shop.revenue_by_customer(orders),
        "order_lookup": shop.orders_per_customer(customers, orders),
        "validate_orders": shop.validate_collection(orders, shop.ORDERS),
        "unique": shop.unique_key_rejections(customers, products, orders, read_table(spark, base, "cart_sessions")),
        "postings": shop.product_postings(products),
        "group_stats": patients.group_stats(people),
    }


@pytest.mark.parametrize(
    "name",
    [
        "clean",
        "batch_counts",
        "latest_events",
        "customer_revenue",
        "order_lookup",
        "validate_orders",
        "unique",
        "postings",
        "group_stats",
    ],
)
def test_no_python_and_no_single_partition_exchange(spark, sf_dir, name):
    plan = plan_text(_jobs(spark, sf_dir)[name])
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan, f"{name} runs Python: {python_node}"
    assert "SinglePartition" not in plan, f"{name} gathers rows into one task"


def test_keep_last_is_limited_before_the_shuffle(spark, sf_dir):
    plan = plan_text(sensors.clean_readings(read_table(spark, sf_dir, "sensor_readings_raw")))
    assert "WindowGroupLimit" in plan
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_ranked_results_are_range_partitioned(spark, sf_dir):
    ranked = shop.rank_customers(read_table(spark, sf_dir, "shop_orders"), read_table(spark, sf_dir, "shop_customers"))
    plan = plan_text(ranked)
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_projection_and_filters_reach_the_scan(spark, sf_dir):
    found = shop.products_tagged(read_table(spark, sf_dir, "products"), "streaming")
    plan = plan_text(found)
    assert "ReadSchema: struct<sku:string,name:string,tags:array<string>>" in plan
    assert "array_contains(tags" in plan
    paid = read_table(spark, sf_dir, "shop_orders").where(F.col("status").isin(*shop.OPEN_STATUSES)).select("order_id")
    text = plan_text(paid)
    assert "PushedFilters: [In(status, [packed,paid,shipped])]" in text
    assert "ReadSchema: struct<order_id:string,status:string>" in text


def test_day_filter_prunes_raw_partitions(spark):
    # Made-up feed rows on three load days.
    rows = [(str(i), dt.datetime(2026, 1, 1 + i, 6), 1.0, dt.date(2026, 1, 1 + i)) for i in range(3)]
    base = spark.createDataFrame(rows, "id string, time timestamp, mag double, load_date date")
    extra = [F.lit(None).cast(t).alias(n) for n, t in quakes.FEED_FIELDS if n not in ("id", "time", "mag")]
    feed = base.select("*", *extra).withColumn("updated", F.col("time"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    quakes.land_raw_days(feed, wh)
    one_day = quakes.read_raw_days(wh, dt.date(2026, 1, 2), dt.date(2026, 1, 2))
    plan = plan_text(one_day)
    assert "PartitionFilters: [isnotnull(load_date" in plan
    assert one_day.count() == 1
