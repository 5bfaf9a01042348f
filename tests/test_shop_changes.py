"""Ordered document updates checked against a plain sequential replay of the changes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from varda.operators import search
from varda.operators.search import relevance
from varda.plans import shop
from varda.sinks.warehouse import Warehouse
from varda.sources.tables import read_table


def _utc(value) -> pd.Timestamp:
    stamp = pd.Timestamp(value)
    return stamp.tz_convert("UTC") if stamp.tzinfo else stamp.tz_localize("UTC")


def replay_product_changes(products: pd.DataFrame, updates: pd.DataFrame) -> dict:
    """Apply each change one at a time, exactly as the rules state."""
    state = {}
    for p in products.itertuples(index=False):
        inv = p.inventory or {}
        stock = inv.get("in_stock")
        state[p.sku] = {
            "in_stock": None if stock is None or pd.isna(stock) else int(stock),
            "last": p.last_demo_purchase_at if not pd.isna(p.last_demo_purchase_at) else None,
            "tags": list(p.tags) if p.tags is not None else [],
        }
    ordered = updates.sort_values(["requested_at", "update_id"])
    for u in ordered.itertuples(index=False):
        doc = state.get(u.sku)
        if doc is None:
            continue
        delta = None if pd.isna(u.stock_delta) else int(u.stock_delta)
        current = doc["in_stock"] or 0
        if current + (delta or 0) < 0:
            continue
        if delta is not None:
            doc["in_stock"] = current + delta
        if not pd.isna(u.set_last_purchase_at):
            doc["last"] = u.set_last_purchase_at
        if u.add_tag is not None and u.add_tag not in doc["tags"]:
            doc["tags"].append(u.add_tag)
    return state


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_changes_match_a_sequential_replay(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    products = read_table(spark, base, shop.PRODUCTS)
    updates = read_table(spark, base, shop.PRODUCT_UPDATES)
    updated, rejected = shop.apply_product_changes(products, updates)
    expected = replay_product_changes(products.toPandas(), updates.toPandas())
    got = {r["sku"]: r for r in updated.collect()}
    assert set(got) == set(expected)
    for sku, doc in expected.items():
        row = got[sku]
        assert row["inventory"]["in_stock"] == doc["in_stock"], sku
        assert list(row["tags"] or []) == doc["tags"], sku
        want = doc["last"]
        have = row["last_demo_purchase_at"]
        if want is None:
            assert have is None, sku
        else:
            assert _utc(have) == _utc(want), sku
    assert all(r["reason"] == "stock_below_zero" for r in rejected.collect())


def test_rejected_change_leaves_the_product_whole(spark):
    # Made-up products and change requests for the test.
    products = spark.createDataFrame(
        [("SKU-1", {"in_stock": 1, "reorder_level": 0, "warehouse": "W"}, ["a", "a"], None)],
        "sku string, inventory struct<in_stock:int,reorder_level:int,warehouse:string>, tags array<string>, "
        "last_demo_purchase_at timestamp",
    )
    t0 = dt.datetime(2026, 1, 1)
    updates = spark.createDataFrame(
        [
            (1, "SKU-1", -2, t0, "x", t0),
            (2, "SKU-1", -1, None, "a", t0 + dt.timedelta(hours=1)),
            (3, "SKU-1", None, t0, "b", t0 + dt.timedelta(hours=2)),
            (4, "SKU-9", -1, None, "z", t0),
        ],
        "update_id long, sku string, stock_delta int, set_last_purchase_at timestamp, add_tag string, "
        "requested_at timestamp",
    )
    updated, rejected = shop.apply_product_changes(products, updates)
    row = updated.first()
    assert row["inventory"]["in_stock"] == 0
    assert row["tags"] == ["a", "a", "b"]
    assert row["last_demo_purchase_at"] == t0
    assert [r["update_id"] for r in rejected.collect()] == [1]


def test_order_status_history_and_invalid_statuses(spark):
    t0 = dt.datetime(2026, 1, 1)
    orders = spark.createDataFrame(
        [("O-1", "created", [("created", t0, None)]), ("O-2", "paid", None)],
        "order_id string, status string, status_history array<struct<status:string,at:timestamp,note:string>>",
    )
    changes = spark.createDataFrame(
        [
            (2, "O-1", "shipped", t0 + dt.timedelta(days=2), "late"),
            (1, "O-1", "paid", t0 + dt.timedelta(days=1), None),
            (3, "O-1", "lost", t0 + dt.timedelta(days=3), None),
            (4, "O-2", "packed", t0, "n"),
            (5, "O-9", "paid", t0, None),
        ],
        "change_id long, order_id string, new_status string, at timestamp, note string",
    )
    got = {r["order_id"]: r for r in shop.apply_order_status_changes(orders, changes).collect()}
    assert got["O-1"]["status"] == "shipped"
    assert [h["status"] for h in got["O-1"]["status_history"]] == ["created", "paid", "shipped"]
    assert got["O-2"]["status"] == "packed" and len(got["O-2"]["status_history"]) == 1


def test_cart_upserts_and_match_counts(spark):
    t0 = dt.datetime(2026, 1, 1)
    schema = "session_id string, customer_id string, items array<struct<sku:string,quantity:int>>, last_seen_at timestamp, expires_at timestamp"
    carts = spark.createDataFrame([("c1", "A", [], t0, None), ("c2", None, [], t0, t0)], schema)
    upserts = spark.createDataFrame(
        [
            (1, "c1", None, [("S", 1)], t0 + dt.timedelta(hours=1), None),
            (2, "n1", "B", [], t0 + dt.timedelta(hours=2), t0),
            (3, "n1", "C", [], t0 + dt.timedelta(hours=3), None),
        ],
        "upsert_id long, " + schema,
    )
    got = {r["session_id"]: r for r in shop.apply_cart_upserts(carts, upserts).collect()}
    assert set(got) == {"c1", "c2", "n1"}
    assert got["c1"]["customer_id"] is None and got["n1"]["customer_id"] == "C"
    empty_products = spark.createDataFrame([], "sku string")
    empty_updates = spark.createDataFrame([], "sku string")
    empty_orders = spark.createDataFrame([], "order_id string")
    counts = {
        r["change_set"]: (r["matched_count"], r["upserted_count"])
        for r in shop.change_match_counts_of(empty_products, empty_updates, empty_orders, empty_orders, carts, upserts).collect()
    }
    assert counts["cart_upserts"] == (2, 1)


def test_order_validation_reports_each_kind_once(spark):
    orders = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "shop_orders.parquet")).limit(1)
    # Made-up broken order: unknown status and no items.
    broken = orders.withColumn("status", F.lit("unknown")).withColumn(
        "items", F.array().cast(orders.schema["items"].dataType)
    )
    got = shop.validate_collection(broken, shop.ORDERS).first()
    assert not got["valid"]
    assert got["violations"] == ["enum:status", "minItems:items"]


def test_json_documents_are_checked_for_types_before_conversion(spark, sf_dir):
    from varda.operators.validation import validate_json

    schema = read_table(spark, sf_dir, shop.PRODUCTS).schema
    # Made-up product documents: a valid one, a price written as text, a tag array
    # given as a string, a broken document, and a stock given as text inside an object.
    docs = [
        '{"sku":"S1","name":"n","category":"c","brand":"b","price_eur":5,"tags":["x"],"active":true,'
        '"created_at":"2026-01-01T00:00:00Z","inventory":{"in_stock":1,"reorder_level":0,"warehouse":"W"}}',
        '{"sku":"S2","name":"n","category":"c","brand":"b","price_eur":"5","tags":["x"],"active":true,'
        '"created_at":"2026-01-01T00:00:00Z","inventory":{"in_stock":1,"reorder_level":0,"warehouse":"W"}}',
        '{"sku":"S3","name":"n","category":"c","brand":"b","price_eur":5,"tags":"x","active":true,'
        '"created_at":"2026-01-01T00:00:00Z","inventory":{"in_stock":1,"reorder_level":0,"warehouse":"W"}}',
        '{"sku":"S4","name":',
        '{"sku":"S5","name":"n","category":"c","brand":"b","price_eur":5,"tags":[],"active":true,'
        '"created_at":"2026-01-01T00:00:00Z","inventory":{"in_stock":"1","reorder_level":0,"warehouse":"W"}}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "value string")
    got = {r["document"]["sku"]: r["violations"] for r in validate_json(df, "value", schema, shop.PRODUCT_RULES).collect()}
    assert got["S1"] == []
    assert got["S2"] == ["type:price_eur"]
    assert got["S3"] == ["type:tags"]
    assert got["S5"] == ["type:inventory.in_stock"]
    assert ["malformed_json"] in got.values()


def test_json_values_are_never_converted_to_fit(spark):
    from varda.operators.validation import DocumentRules, validate_json

    schema = spark.createDataFrame([], "i int, l bigint, d double, t array<string>, n array<int>, o array<struct<a:int>>").schema
    # Made-up documents: the field that breaks its type, or none.
    docs = {
        '{"i":2147483647,"l":3000000000,"d":3000000000,"t":["x",null],"n":[1,null],"o":[{"a":1},null]}': [],
        '{"i":3000000000}': ["type:i"],
        '{"i":1.5}': ["type:i"],
        '{"i":-2147483649,"l":10000000000000000000}': ["type:i", "type:l"],
        '{"t":["x",7]}': ["type:t"],
        '{"n":[1,"2"]}': ["type:n"],
        '{"n":[1,3000000000]}': ["type:n"],
        '{"o":[{"a":1},5]}': ["type:o"],
        '{"o":[{"a":"1"}]}': ["type:o.a"],
        '{"i":1}] junk': ["malformed_json"],
    }
    lines = spark.createDataFrame([(text,) for text in docs], "line string")
    found = {r.line: r.violations for r in validate_json(lines, "line", schema, DocumentRules()).collect()}
    assert found == docs


def test_repeated_loads_report_each_document_once(spark, sf_dir):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    customers = {shop.CUSTOMERS: read_table(spark, sf_dir, shop.CUSTOMERS).orderBy("customer_id").limit(40)}
    for _ in range(3):
        outcomes = shop.load_outcomes(customers, warehouse).collect()
        assert len(outcomes) == 40
    assert {r.outcome for r in outcomes} <= {"duplicate", "invalid"}


def test_json_order_items_are_type_checked_per_element(spark, sf_dir):
    from varda.operators.validation import validate_json

    schema = read_table(spark, sf_dir, shop.ORDERS).schema
    # Made-up order whose second item carries its quantity as text.
    doc = (
        '{"order_id":"O1","customer_id":"C1","status":"paid","ordered_at":"2026-01-01T00:00:00Z",'
        '"shipping_address":{"city":"X","country":"DE"},'
        '"totals":{"subtotal_eur":3,"shipping_eur":0,"tax_eur":0,"grand_total_eur":3},'
        '"items":[{"sku":"A","name":"a","category":"c","quantity":1,"unit_price_eur":1},'
        '{"sku":"B","name":"b","category":"c","quantity":"2","unit_price_eur":1}]}'
    )
    df = spark.createDataFrame([(doc,)], "value string")
    got = validate_json(df, "value", schema, shop.ORDER_RULES).first()
    assert got["violations"] == ["type:items.quantity"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejected_product_changes_are_the_replay_rejections(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    products = read_table(spark, base, shop.PRODUCTS).toPandas()
    updates = read_table(spark, base, shop.PRODUCT_UPDATES).toPandas()
    stock = {}
    for p in products.itertuples(index=False):
        value = (p.inventory or {}).get("in_stock")
        stock[p.sku] = 0 if value is None or pd.isna(value) else int(value)
    expected = set()
    for u in updates.sort_values(["requested_at", "update_id"]).itertuples(index=False):
        if u.sku not in stock:
            continue
        proposed = stock[u.sku] + (0 if pd.isna(u.stock_delta) else int(u.stock_delta))
        if proposed < 0:
            expected.add(int(u.update_id))
        else:
            stock[u.sku] = proposed
    got = {r["update_id"] for r in shop.product_change_rejections(spark, base).collect()}
    assert got == expected


def test_expiry_rerun_removes_nothing_more_and_keeps_open_carts(spark, sf_dir):
    carts = read_table(spark, sf_dir, shop.CARTS)
    once = shop.unexpired(carts, shop.DEFAULT_EXPIRY_AS_OF)
    twice = shop.unexpired(once, shop.DEFAULT_EXPIRY_AS_OF)
    assert once.count() == twice.count()
    never = carts.where(F.col("expires_at").isNull()).count()
    assert once.where(F.col("expires_at").isNull()).count() == never
    cutoff = dt.datetime(2026, 2, 15)
    assert all(r["expires_at"] is None or r["expires_at"] > cutoff for r in once.collect())


def test_second_load_reports_what_became_of_each_document(spark, sf_dir):
    outcomes = shop.shop_documents_second_load(spark, sf_dir)
    got = {(r.collection, r.document_id): r.outcome for r in outcomes.collect()}
    cutoffs = {shop.CUSTOMERS: "created_at < '2025-07-01'", shop.PRODUCTS: "created_at < '2025-07-01'"}
    cutoffs |= {shop.ORDERS: "ordered_at < '2026-02-15'", shop.CARTS: "last_seen_at < '2026-02-15'"}
    expected = {}
    for name, earlier in cutoffs.items():
        docs = read_table(spark, sf_dir, name)
        id_col = docs.columns[0]
        valid = {r[0] for r in shop.validate_collection(docs, name).where("valid").collect()}
        email = "email" if name == shop.CUSTOMERS else "CAST(NULL AS STRING)"
        rows = sorted(docs.selectExpr(id_col, email, f"coalesce({earlier}, false)").collect())
        first, stored, emails = {}, set(), set()
        for doc_id, mail, _ in rows:
            if doc_id in valid and mail is not None:
                first.setdefault(mail, doc_id)
        taken = {}
        for doc_id, mail, early in rows:
            if doc_id in valid and early and (mail is None or taken.setdefault(mail, doc_id) == doc_id):
                stored.add(doc_id)
                emails.add(mail)
        for doc_id, mail, _ in rows:
            clash = doc_id in stored or (mail is not None and (mail in emails or first.get(mail) != doc_id))
            expected[name, doc_id] = "invalid" if doc_id not in valid else "duplicate" if clash else "loaded"
    assert got == expected


def test_search_plan_moves_nothing_before_ranking(spark, sf_dir, capsys):
    read_table(spark, sf_dir, shop.PRODUCTS).select(
        relevance([F.col("name"), F.col("description")], "wireless camera")
    ).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_index_search_opens_only_the_partitions_of_its_terms(spark, sf_dir):
    products, wh = read_table(spark, sf_dir, shop.PRODUCTS), Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    shop.index_products(products, wh)
    folder, query = wh.path(shop.NAMESPACE, shop.PRODUCT_INDEX), "Wireless, camera wireless größe!"
    terms = spark.createDataFrame([("wireless",), ("camera",), ("größe",)], "term string")
    needed = {f"bucket={r.b}" for r in terms.select(search._bucket(F.col("term")).alias("b")).collect()}
    for name in os.listdir(folder):
        if name.startswith("bucket=") and name not in needed:
            with open(f"{folder}/{name}/part-damaged.parquet", "w") as file:  # whoever opens this partition fails
                file.write("not a parquet file")
    found = shop.search_indexed_products(products, wh, query).collect()
    assert found == shop.search_products(products, query).collect() and found
    assert shop.search_indexed_products(products, wh, " ,").count() == 0
