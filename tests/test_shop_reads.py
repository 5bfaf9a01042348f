"""Shop and patient reads on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from varda.operators.validation import DocumentRules, validate_json
from varda.plans import patients, shop

UTC = dt.timezone.utc
DAY = dt.datetime(2026, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def orders(spark):
    def order(name, customer, status, total, items, hours=()):
        history = [(s, DAY + dt.timedelta(hours=h)) for s, h in hours]
        return name, customer, DAY, status, [(s, c, q, p) for s, c, q, p in items], (total,), history

    rows = [
        order("o1", "c1", "paid", 30, [("a", "x", 2, 5), ("b", "y", 1, 20)], [("created", 0), ("paid", 2)]),
        order("o2", "c1", "delivered", 10, [("a", "x", 1, 10)], [("created", 0), ("paid", 4), ("delivered", 5)]),
        order("o3", "c2", "shipped", 40, [("b", "y", 1, 20), ("a", "x", 1, 5), ("a", "x", 1, 5)], [("created", 0), ("paid", 9)]),
        order("o4", "nobody", "paid", 99, [], []),
    ]
    return spark.createDataFrame(
        rows,
        "order_id string, customer_id string, ordered_at timestamp, status string,"
        "items array<struct<sku:string,category:string,quantity:int,unit_price_eur:int>>,"
        "totals struct<grand_total_eur:int>, status_history array<struct<status:string,at:timestamp>>",
    )


@pytest.fixture(scope="module")
def customers(spark):
    rows = [("c1", "one@example.org", "gold"), ("c2", None, "silver")]
    return spark.createDataFrame(rows, "customer_id string, email string, loyalty_tier string")


@pytest.fixture(scope="module")
def products(spark):
    rows = [("a", "Red lamp", "a lamp", ["light"], 5, True), ("b", "Chair", "for a desk", ["red", "lamp"], 20, None)]
    return spark.createDataFrame(
        rows, "sku string, name string, description string, tags array<string>, price_eur int, active boolean"
    )


@pytest.fixture(scope="module")
def carts(spark):
    rows = [
        ("same moment", "c1", [("a", 1)], DAY),  # ordered at that very time
        ("a week before", "c1", [("b", 2), ("z", 1)], DAY - dt.timedelta(days=7)),
        ("too early", "c1", [("b", 2), ("b", 1), ("z", 1), (None, 4)], DAY - dt.timedelta(days=7, seconds=1)),
        ("afterwards", "c1", [("a", None)], DAY + dt.timedelta(seconds=1)),
        ("no email", "c2", [("z", 1)], DAY),
        ("no product", "c1", [(None, 1)], DAY),
        ("not due", "c1", [("z", 1)], DAY + dt.timedelta(days=24)),
        ("anonymous", None, [("z", 1)], DAY),
    ]
    return spark.createDataFrame(
        rows, "session_id string, customer_id string, items array<struct<sku:string,quantity:int>>, last_seen_at timestamp"
    )


def test_revenue_and_open_orders(orders, customers):
    assert [tuple(r) for r in shop.revenue_by_category(orders).orderBy("rank").collect()] == [("y", 2, 40, 1), ("x", 5, 30, 2)]
    found = shop.open_orders_with_email(orders, customers).orderBy("rank").collect()
    assert [(r.order_id, r.email, r["rank"]) for r in found] == [("o3", None, 1), ("o1", "one@example.org", 2)]


def test_collection_counts(orders, customers, products, carts):
    found = {tuple(r) for r in shop.count_collections(customers, products, orders, carts).collect()}
    assert found == {("shop_customers", 2, 1), ("products", 2, 1), ("shop_orders", 4, 2), ("cart_sessions", 8, 7)}


def test_text_search_ranks_by_share_of_words(products):
    found = shop.search_products(products, "LAMP, blue").orderBy("rank").collect()
    # Half of the name and half of the description, against half of the tags.
    assert [(r.sku, float(r.score)) for r in found] == [("a", 1.0), ("b", 0.5)]


def test_masked_selection_and_column_profile(spark):
    rows = [(7, dt.date(1990, 1, 1), "none"), (8, dt.date(2001, 1, 1), None), (9, dt.date(2000, 1, 1), "dust")]
    register = spark.createDataFrame(rows, "row_id long, geburtsdatum date, allergien string")
    found = patients.masked_selection(register, [1, 2, 50], dt.date(2026, 12, 31), 25, ["allergien"])
    assert [tuple(r) for r in found.collect()] == [(9, "dust")]  # the other one is 25
    assert [tuple(r) for r in patients.column_profile(register).orderBy("position").collect()] == [
        (0, "geburtsdatum", "date", 3, 3),
        (1, "allergien", "string", 2, 3),
    ]


def test_raw_documents_are_parsed_once_however_many_fields_are_checked(spark):
    # Made-up document.
    lines = spark.createDataFrame([("o1", '{"order_id":"o1","status":5,"items":[{"sku":7},{"sku":"a"}]}')], "id string, line string")
    schema = spark.createDataFrame([], "order_id string, status string, items array<struct<sku:string>>").schema
    checked = validate_json(lines.repartition(1), "line", schema, DocumentRules())
    assert checked.first().violations == ["type:items.sku", "type:status"]
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
