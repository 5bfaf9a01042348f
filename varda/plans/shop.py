"""Shop documents: customers, products, orders and carts with nested fields.

Reads (finds, unwinds, lookups, grouped revenue, rankings), updates applied from change
tables (stock, tags, purchase time, order status history, cart upserts), retention of
expired carts, schema validation, unique-index checks, a validated bulk load and a text
search over products.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varda.functions.text import full_name
from varda.operators.mutations import accept_stock_changes, add_to_set_in_order, append_history, latest_change
from varda.operators.ranking import with_row_number
from varda.operators.search import postings, relevance, search_index, write_index
from varda.operators.uniqueness import unique_rejections
from varda.operators.validation import DocumentRules, validate, validate_json, violations
from varda.session import materialize, run_directory
from varda.sinks.warehouse import Warehouse
from varda.sources.tables import read_table

CUSTOMERS, PRODUCTS, ORDERS, CARTS = "shop_customers", "products", "shop_orders", "cart_sessions"
PRODUCT_UPDATES, ORDER_STATUS_CHANGES, CART_UPSERTS = "product_updates", "order_status_changes", "cart_upserts"
NAMESPACE = "shop"
PRODUCT_INDEX = "product_terms"

# Allowed values of the collections' enumerated fields.
LOYALTY_TIERS = ("bronze", "silver", "gold", "platinum")
ORDER_STATUSES = ("created", "paid", "packed", "shipped", "delivered", "cancelled")
OPEN_STATUSES = ("paid", "packed", "shipped")

# Schema rules of each collection: required paths, allowed values, minimums and
# per-item rules of order lines. Carts have no schema rules.
CUSTOMER_RULES = DocumentRules(
    required=(
        "customer_id",
        "email",
        "loyalty_tier",
        "created_at",
        "name.first",
        "name.last",
        "address.city",
        "address.country",
    ),
    enums={"loyalty_tier": LOYALTY_TIERS},
)
PRODUCT_RULES = DocumentRules(
    required=(
        "sku",
        "name",
        "category",
        "price_eur",
        "active",
        "created_at",
        "inventory.in_stock",
        "inventory.reorder_level",
        "inventory.warehouse",
    ),
    minimums={"price_eur": 1, "inventory.in_stock": 0, "inventory.reorder_level": 0},
)
ORDER_RULES = DocumentRules(
    required=(
        "order_id",
        "customer_id",
        "status",
        "items",
        "totals",
        "shipping_address",
        "ordered_at",
        "totals.subtotal_eur",
        "totals.shipping_eur",
        "totals.tax_eur",
        "totals.grand_total_eur",
        "shipping_address.city",
        "shipping_address.country",
    ),
    enums={"status": ORDER_STATUSES},
    minimums={
        "totals.subtotal_eur": 0,
        "totals.shipping_eur": 0,
        "totals.tax_eur": 0,
        "totals.grand_total_eur": 0,
    },
    min_items={"items": 1},
    element_required={"items": ("sku", "name", "category", "quantity", "unit_price_eur")},
    element_minimums={"items": {"quantity": 1, "unit_price_eur": 1}},
)
CART_RULES = DocumentRules()

# collection -> (primary id, rules, unique columns)
COLLECTIONS = {
    CUSTOMERS: ("customer_id", CUSTOMER_RULES, ("customer_id", "email")),
    PRODUCTS: ("sku", PRODUCT_RULES, ("sku",)),
    ORDERS: ("order_id", ORDER_RULES, ("order_id",)),
    CARTS: ("session_id", CART_RULES, ("session_id",)),
}

DEFAULT_EXPIRY_AS_OF = datetime(2026, 2, 15, tzinfo=timezone.utc)


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


# ---------------------------------------------------------------- finds and unwinds


def customers_in_city(customers: DataFrame, city: str, tiers: Sequence[str]) -> DataFrame:
    """Customers of a city whose tier is listed; exact, case-sensitive matches."""
    found = customers.where((F.col("address.city") == F.lit(city)) & F.col("loyalty_tier").isin(*tiers))
    return found.select("customer_id", "email", "loyalty_tier").orderBy("customer_id")


def products_tagged(products: DataFrame, tag: str) -> DataFrame:
    """Products whose tag array holds ``tag`` (one row even when listed twice)."""
    return products.where(F.array_contains("tags", tag)).select("sku", "name").orderBy("sku")


def product_by_sku(products: DataFrame, sku: str) -> DataFrame:
    """One product's stock and tags by exact sku."""
    return products.where(F.col("sku") == F.lit(sku)).select(
        "sku", F.col("inventory.in_stock").alias("in_stock"), "tags"
    )


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per item of every order; orders without items give none."""
    lines = orders.select(
        "order_id", "customer_id", "status", "ordered_at", F.posexplode("items").alias("pos", "item")
    )
    return lines.select(
        "order_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "customer_id",
        "status",
        "ordered_at",
        F.col("item.sku").alias("sku"),
        F.col("item.category").alias("category"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.unit_price_eur").alias("unit_price_eur"),
        (F.col("item.quantity").cast("long") * F.col("item.unit_price_eur").cast("long")).alias("line_amount_eur"),
    )


# ---------------------------------------------------------------- grouped revenue and rankings


def revenue_by_category(orders: DataFrame) -> DataFrame:
    """Units and revenue per item category over every order line, ranked by revenue."""
    grouped = order_lines(orders).groupBy("category").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("line_amount_eur"), F.lit(0)).cast("long").alias("revenue_eur"),
    )
    return with_row_number(grouped, [F.col("revenue_eur").desc(), F.col("category").asc_nulls_last()])


def revenue_by_customer(orders: DataFrame) -> DataFrame:
    """Sum of grand totals and order count per customer id, any status."""
    return orders.groupBy("customer_id").agg(
        F.coalesce(F.sum("totals.grand_total_eur"), F.lit(0)).cast("long").alias("total_eur"),
        F.count(F.lit(1)).alias("orders_count"),
    )


def rank_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers with a document, by revenue; aggregated before the join."""
    revenue = revenue_by_customer(orders)
    people = customers.select(
        "customer_id", full_name("name.first", "name.last").alias("full_name"), "email"
    )
    joined = revenue.join(people, "customer_id").select(
        "customer_id", "full_name", "email", "total_eur", "orders_count"
    )
    return with_row_number(joined, [F.col("total_eur").desc(), F.col("customer_id").asc()])


def open_orders_with_email(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Paid, packed or shipped orders of known customers, largest grand total first."""
    open_ = orders.where(F.col("status").isin(*OPEN_STATUSES)).select(
        "order_id", "customer_id", "status", F.col("totals.grand_total_eur").alias("grand_total_eur")
    )
    joined = open_.join(customers.select("customer_id", "email"), "customer_id").select(
        "order_id", "customer_id", "status", "grand_total_eur", "email"
    )
    return with_row_number(joined, [F.col("grand_total_eur").desc_nulls_last(), F.col("order_id").asc()])


def orders_per_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer with the sorted array of their orders (empty when none).

    Orders of unknown customers are dropped before any array is built.
    """
    known = orders.join(customers.select("customer_id"), "customer_id", "left_semi")
    summaries = known.select(
        "customer_id",
        F.struct("order_id", "status", F.col("totals.grand_total_eur").alias("grand_total_eur")).alias("o"),
    )
    nested = summaries.groupBy("customer_id").agg(F.array_sort(F.collect_list("o")).alias("orders"))
    joined = customers.select("customer_id").join(nested, "customer_id", "left")
    empty = F.array().cast(nested.schema["orders"].dataType)
    return joined.select("customer_id", F.coalesce(F.col("orders"), empty).alias("orders"))


def count_collections(customers: DataFrame, products: DataFrame, orders: DataFrame, carts: DataFrame) -> DataFrame:
    """Row count and a default-filter count per collection."""
    parts = [
        (CUSTOMERS, customers, F.col("loyalty_tier") == "gold"),
        (PRODUCTS, products, F.col("active")),
        (ORDERS, orders, F.col("status") == "paid"),
        (CARTS, carts, F.col("customer_id").isNotNull()),
    ]
    out = None
    for name, df, predicate in parts:
        counted = df.agg(
            F.count(F.lit(1)).alias("row_count"), F.count_if(F.coalesce(predicate, F.lit(False))).alias("filtered_count")
        ).select(F.lit(name).alias("collection"), "row_count", "filtered_count")
        out = counted if out is None else out.unionByName(counted)
    return out


# ---------------------------------------------------------------- updates from change tables


def apply_product_changes(products: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Products after all changes, and the rejected changes with their reason.

    Changes apply in (requested_at, update_id) order; unknown skus are ignored. A
    change adds its stock delta, sets the purchase time and adds its tag unless present;
    if the stock would go below zero, the whole change is rejected.
    """
    stock = products.select("sku", F.col("inventory.in_stock").alias("start_stock"))
    known = updates.join(stock, "sku").select(
        "update_id", "sku", "stock_delta", "set_last_purchase_at", "add_tag", "requested_at", "start_stock"
    )
    decided = materialize(
        accept_stock_changes(
            known, key="sku", change_id="update_id", order=["requested_at"], delta="stock_delta", start="start_stock"
        )
    )
    accepted = decided.where("accepted")
    rejected = decided.where(~F.col("accepted")).select(
        "update_id", "sku", "stock_delta", "set_last_purchase_at", "add_tag", "requested_at",
        F.lit("stock_below_zero").alias("reason"),
    )

    order = ["requested_at", "update_id"]
    per_sku = accepted.groupBy("sku").agg(
        F.sum("stock_delta").alias("_delta"),
        F.max_by(
            "set_last_purchase_at",
            F.when(F.col("set_last_purchase_at").isNotNull(), F.struct(*[F.col(c) for c in order])),
        ).alias("_purchase"),
    )
    tags = add_to_set_in_order(accepted, "sku", "add_tag", order, products, "tags")
    updated = (
        products.join(per_sku, "sku", "left")
        .join(tags, "sku", "left")
        .withColumn(
            "inventory",
            F.col("inventory").withField(
                "in_stock",
                F.when(F.col("_delta").isNull(), F.col("inventory.in_stock")).otherwise(
                    (F.coalesce(F.col("inventory.in_stock"), F.lit(0)) + F.col("_delta")).cast("int")
                ),
            ),
        )
        .withColumn("last_demo_purchase_at", F.coalesce(F.col("_purchase"), F.col("last_demo_purchase_at")))
        .withColumn(
            "tags",
            F.when(F.col("added").isNull(), F.col("tags")).otherwise(
                F.concat(F.coalesce(F.col("tags"), F.array().cast("array<string>")), F.col("added"))
            ),
        )
        .select(*products.columns)
    )
    return updated, rejected


def apply_order_status_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders after valid status events: new status and a pushed history entry each."""
    valid = changes.where(F.col("new_status").isin(*ORDER_STATUSES)).join(
        orders.select("order_id"), "order_id", "left_semi"
    )
    entry = F.struct(F.col("new_status").alias("status"), F.col("at"), F.col("note"))
    pushed = append_history(valid, "order_id", ["at", "change_id"], entry)
    history_type = orders.schema["status_history"].dataType
    return (
        orders.join(pushed, "order_id", "left")
        .withColumn(
            "status_history",
            F.when(F.col("entries").isNull(), F.col("status_history")).otherwise(
                F.concat(F.coalesce(F.col("status_history"), F.array().cast(history_type)), F.col("entries"))
            ),
        )
        .withColumn("status", F.coalesce(F.col("last.status"), F.col("status")))
        .select(*orders.columns)
    )


CART_FIELDS = ("session_id", "customer_id", "items", "last_seen_at", "expires_at")


def apply_cart_upserts(carts: DataFrame, upserts: DataFrame) -> DataFrame:
    """Carts after upserts by session: the last upsert's fields win, new sessions insert."""
    last = latest_change(upserts, "session_id", ["last_seen_at", "upsert_id"]).select(*CART_FIELDS)
    kept = carts.select(*CART_FIELDS).join(last.select("session_id"), "session_id", "left_anti")
    return kept.unionByName(last)


def change_match_counts_of(
    products: DataFrame,
    updates: DataFrame,
    orders: DataFrame,
    changes: DataFrame,
    carts: DataFrame,
    upserts: DataFrame,
) -> DataFrame:
    """Changes that found their document, and upserts that inserted one, per change set."""
    product_hits = updates.join(products.select("sku"), "sku", "left_semi").agg(
        F.count(F.lit(1)).alias("matched_count")
    ).select(F.lit(PRODUCT_UPDATES).alias("change_set"), "matched_count", F.lit(0).cast("long").alias("upserted_count"))
    order_hits = changes.join(orders.select("order_id"), "order_id", "left_semi").agg(
        F.count(F.lit(1)).alias("matched_count")
    ).select(
        F.lit(ORDER_STATUS_CHANGES).alias("change_set"), "matched_count", F.lit(0).cast("long").alias("upserted_count")
    )
    per_session = upserts.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    existing = carts.select("session_id").distinct().withColumn("_exists", F.lit(True))
    flagged = per_session.join(existing, "session_id", "left")
    is_new = F.col("_exists").isNull()
    cart_hits = flagged.agg(
        F.coalesce(F.sum(F.when(is_new, F.col("n") - 1).otherwise(F.col("n"))), F.lit(0)).cast("long").alias(
            "matched_count"
        ),
        F.count_if(is_new).alias("upserted_count"),
    ).select(F.lit(CART_UPSERTS).alias("change_set"), "matched_count", "upserted_count")
    return product_hits.unionByName(order_hits).unionByName(cart_hits)


def unexpired(carts: DataFrame, as_of: datetime) -> DataFrame:
    """Carts without expiry or expiring after ``as_of``."""
    limit = F.lit(as_of).cast("timestamp")
    return carts.where(F.col("expires_at").isNull() | (F.col("expires_at") > limit))


# ---------------------------------------------------------------- validation and loading


def validate_collection(df: DataFrame, collection: str) -> DataFrame:
    """(id, valid, violations) for every document of a collection."""
    id_col, rules, _ = COLLECTIONS[collection]
    return validate(df, rules, id_col)


def unique_key_rejections(customers: DataFrame, products: DataFrame, orders: DataFrame, carts: DataFrame) -> DataFrame:
    """Rows that break a unique rule, per collection and rule."""
    frames = {CUSTOMERS: customers, PRODUCTS: products, ORDERS: orders, CARTS: carts}
    out = None
    for name, df in frames.items():
        id_col, _, unique_cols = COLLECTIONS[name]
        for column in unique_cols:
            part = unique_rejections(df, name, column, id_col)
            out = part if out is None else out.unionByName(part)
    return out


def split_valid(df: DataFrame, collection: str, stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(loaded, rejected): schema rules first, then unique rules among the valid rows.

    Of several valid copies of one id, one is loaded. Values that a ``stored`` document
    already holds are taken. Rejected rows keep every field and gain ``violations`` with the
    reasons.
    """
    id_col, rules, unique_cols = COLLECTIONS[collection]
    checked = df.withColumn("violations", violations(rules))
    copies = Window.partitionBy(id_col).orderBy(F.xxhash64(*df.columns))
    valid = checked.where(F.size("violations") == 0).withColumn("_copy", F.row_number().over(copies))
    clashes = valid.select(id_col, F.lit(f"unique:{id_col}").alias("reason")).limit(0)
    for column in unique_cols:
        reason = F.lit(f"unique:{column}").alias("reason")
        if column != id_col:
            shared = unique_rejections(valid, collection, column, id_col)
            clashes = clashes.unionByName(shared.select(F.col("row_id").alias(id_col), reason))
        if stored is not None:
            taken = valid.join(stored.select(column), column, "left_semi")
            clashes = clashes.unionByName(taken.select(id_col, reason))
    reasons = clashes.groupBy(id_col).agg(F.collect_set("reason").alias("_clashes"))
    none = F.array().cast("array<string>")
    repeated = F.when(F.col("_copy") > 1, F.array(F.lit(f"unique:{id_col}"))).otherwise(none)
    found = F.array_sort(F.array_union(F.coalesce("_clashes", none), repeated))
    marked = valid.join(reasons, id_col, "left").withColumn("_unique", F.when(F.size(found) > 0, found))
    marked = marked.drop("_clashes", "_copy")
    loaded = marked.where(F.col("_unique").isNull()).drop("_unique", "violations")
    clashing = marked.where(F.col("_unique").isNotNull()).withColumn("violations", F.col("_unique")).drop("_unique")
    rejected = checked.where(F.size("violations") > 0).unionByName(clashing)
    return loaded, rejected


def load_documents(
    frames: dict[str, DataFrame], warehouse: Warehouse, reset: bool = True, strict: bool = False, aside: str = "rejected"
) -> DataFrame:
    """Load collections keeping only valid, unique documents; returns this load's counts.

    Loaded documents keep their nested schema; rejected ones go to
    ``<name>_<aside>`` with their violations. ``reset`` replaces earlier contents; otherwise rows are
    appended, and the unique rules also hold against the documents loaded before.
    ``strict`` fails on the first rejected document before anything is written.
    The report has one row per collection (a handful of numbers built on the driver).
    """
    stored = {
        name: warehouse.read(NAMESPACE, name, df.schema)
        for name, df in frames.items()
        if not reset and warehouse.exists(NAMESPACE, name)
    }
    splits = {name: split_valid(df, name, stored.get(name)) for name, df in frames.items()}
    if strict:
        for name, (_, rejected) in splits.items():
            first = rejected.select(COLLECTIONS[name][0], "violations").first()
            if first is not None:
                raise ValueError(f"{name}: document {first[0]} rejected: {', '.join(first[1])}")
    mode = "overwrite" if reset else "append"
    report = []
    for name, (loaded, rejected) in splits.items():
        # Each side is staged once, counted from the staged files and then published,
        # so the validation and unique checks run once per collection.
        written = {}
        for label, rows, table in (("loaded", loaded, name), ("rejected", rejected, f"{name}_{aside}")):
            staged, folder = warehouse.stage_folder(rows, f"{name}_{label}")
            written[label] = staged.count()
            staged.write.mode(mode).parquet(warehouse.path(NAMESPACE, table))
            warehouse.discard(folder)
        report.append((name, frames[name].count(), written["loaded"], written["rejected"]))
    return warehouse.spark.createDataFrame(
        report, "collection string, input_rows bigint, loaded_rows bigint, rejected_rows bigint"
    )


def nightly_run(
    frames: dict[str, DataFrame],
    product_updates: DataFrame,
    status_changes: DataFrame,
    cart_upserts: DataFrame,
    warehouse: Warehouse,
    as_of: datetime = DEFAULT_EXPIRY_AS_OF,
) -> DataFrame:
    """Load the collections, apply pending changes, remove expired carts; returns the open orders.

    Starts from empty collections, so a repeated run stores the same again. Documents that break
    a rule are set aside, and changes to them count as changes to unknown documents.
    """
    load_documents(frames, warehouse)

    def stored(name: str) -> DataFrame:
        return warehouse.read(NAMESPACE, name, frames[name].schema)

    products, rejected = apply_product_changes(stored(PRODUCTS), product_updates)
    warehouse.overwrite(NAMESPACE, "product_changes_rejected", rejected)
    warehouse.overwrite(NAMESPACE, PRODUCTS, products)
    warehouse.overwrite(NAMESPACE, ORDERS, apply_order_status_changes(stored(ORDERS), status_changes))
    warehouse.overwrite(NAMESPACE, CARTS, apply_cart_upserts(stored(CARTS), cart_upserts))
    warehouse.overwrite(NAMESPACE, CARTS, unexpired(stored(CARTS), as_of))
    return open_orders_with_email(stored(ORDERS), stored(CUSTOMERS))


def _searched_fields() -> dict[str, Column]:
    """Name, description and tags (as one field) of a product."""
    return {"name": F.col("name"), "description": F.col("description"), "tags": F.concat_ws(" ", F.col("tags"))}


def product_postings(products: DataFrame) -> DataFrame:
    """Postings over product name, description and tags."""
    return postings(products, "sku", _searched_fields())


def search_products(products: DataFrame, query: str) -> DataFrame:
    """Products holding any query term, scored and ranked."""
    scored = products.select("sku", "name", relevance(list(_searched_fields().values()), query).alias("exact"))
    return _ranked_hits(scored.where("exact > 0"))


def _ranked_hits(hits: DataFrame) -> DataFrame:
    ranked = with_row_number(hits, [F.col("exact").desc(), F.col("sku").asc()])
    return ranked.select("sku", "name", F.col("exact").cast("double").alias("score"), "rank")


def index_products(products: DataFrame, warehouse: Warehouse) -> None:
    """Store the text index of the products, for many searches."""
    write_index(product_postings(products), warehouse, NAMESPACE, PRODUCT_INDEX)


def search_indexed_products(products: DataFrame, warehouse: Warehouse, query: str) -> DataFrame:
    """Like ``search_products``, from the stored index: no product text is read."""
    hits = search_index(warehouse, NAMESPACE, PRODUCT_INDEX, "sku", query)
    return _ranked_hits(products.select("sku", "name").join(hits, "sku"))


def import_json_lines(lines: DataFrame, collection: str, schema: StructType, warehouse: Warehouse) -> DataFrame:
    """Import raw JSON documents, ``line`` beside its ``document_id``; returns each line's violations.

    Valid documents are appended to the collection with the types of ``schema``. Other lines
    go unchanged to ``<collection>_lines_rejected``, with their violations.
    """
    checked = materialize(validate_json(lines.select("document_id", "line"), "line", schema, COLLECTIONS[collection][1]))
    valid = F.size("violations") == 0
    imported = checked.where(valid).select("document.*")
    imported.write.mode("append").parquet(warehouse.path(NAMESPACE, collection))
    rejected = checked.where(~valid).select("document_id", "line", "violations")
    rejected.write.mode("append").parquet(warehouse.path(NAMESPACE, f"{collection}_lines_rejected"))
    return checked.select(F.lit(collection).alias("collection"), "document_id", valid.alias("valid"), "violations")


# ---------------------------------------------------------------- jobs over a base folder


def premium_customers_in_city(
    spark: SparkSession, base_dir: str, city: str = "Eldmark", tiers: Sequence[str] = ("gold", "platinum")
) -> DataFrame:
    """Customers of ``city`` whose tier is in ``tiers``."""
    return customers_in_city(read_table(spark, base_dir, CUSTOMERS), city, tiers)


def products_with_tag(spark: SparkSession, base_dir: str, tag: str = "streaming") -> DataFrame:
    """Products whose tags hold ``tag``."""
    return products_tagged(read_table(spark, base_dir, PRODUCTS), tag)


def product_point_lookup(spark: SparkSession, base_dir: str, sku: str = "SKU-00-000001") -> DataFrame:
    """One product by sku with stock and tags."""
    return product_by_sku(read_table(spark, base_dir, PRODUCTS), sku)


def order_lines_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per ordered item with its line amount."""
    return order_lines(read_table(spark, base_dir, ORDERS))


def category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and revenue per item category, ranked by revenue."""
    return revenue_by_category(read_table(spark, base_dir, ORDERS))


def customer_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grand-total sum and order count per customer id."""
    return revenue_by_customer(read_table(spark, base_dir, ORDERS))


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with a document, ranked by revenue, with name and email."""
    orders, customers = _tables(spark, base_dir, ORDERS, CUSTOMERS)
    return rank_customers(orders, customers)


def open_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid, packed or shipped orders of known customers, ranked by grand total."""
    orders, customers = _tables(spark, base_dir, ORDERS, CUSTOMERS)
    return open_orders_with_email(orders, customers)


def customer_order_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer with the sorted array of their orders."""
    customers, orders = _tables(spark, base_dir, CUSTOMERS, ORDERS)
    return orders_per_customer(customers, orders)


def collection_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and default-filter count per collection."""
    return count_collections(*_tables(spark, base_dir, CUSTOMERS, PRODUCTS, ORDERS, CARTS))


def product_change_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply product changes; writes the updated products and the rejected changes."""
    products, updates = _tables(spark, base_dir, PRODUCTS, PRODUCT_UPDATES)
    wh = Warehouse(spark, run_directory(spark, "shop-products"))
    updated, rejected = apply_product_changes(products, updates)
    wh.overwrite(NAMESPACE, PRODUCTS, updated)
    wh.overwrite(NAMESPACE, "product_changes_rejected", rejected)
    stored = spark.read.parquet(wh.path(NAMESPACE, PRODUCTS))
    return stored.select(
        "sku", F.col("inventory.in_stock").alias("in_stock"), "last_demo_purchase_at", "tags"
    )


def product_change_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product changes rejected because they would take stock below zero, with the reason."""
    products, updates = _tables(spark, base_dir, PRODUCTS, PRODUCT_UPDATES)
    _, rejected = apply_product_changes(products, updates)
    return rejected.select("update_id", "sku", "stock_delta", "requested_at", "reason")


def skipped_status_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Status events that change nothing: 'invalid_status' first, else 'unknown_order'."""
    known = orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    flagged = changes.join(known, "order_id", "left")
    reason = F.when(~F.col("new_status").isin(*ORDER_STATUSES), F.lit("invalid_status")).when(
        F.col("_known").isNull(), F.lit("unknown_order")
    )
    return flagged.select("change_id", "order_id", "new_status", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def order_status_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order status events skipped because the status is not allowed or the order is unknown."""
    orders, changes = _tables(spark, base_dir, ORDERS, ORDER_STATUS_CHANGES)
    return skipped_status_changes(orders, changes)


def shop_documents_rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document a validated load sets aside, with its collection, id and reasons."""
    frames = dict(zip(COLLECTIONS, _tables(spark, base_dir, *COLLECTIONS)))
    out = None
    for name, df in frames.items():
        id_col = COLLECTIONS[name][0]
        _, rejected = split_valid(df, name)
        part = rejected.select(
            F.lit(name).alias("collection"), F.col(id_col).cast("string").alias("document_id"), "violations"
        )
        out = part if out is None else out.unionByName(part)
    return out


def order_status_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply status events; writes and returns the updated orders."""
    orders, changes = _tables(spark, base_dir, ORDERS, ORDER_STATUS_CHANGES)
    wh = Warehouse(spark, run_directory(spark, "shop-orders"))
    wh.overwrite(NAMESPACE, ORDERS, apply_order_status_changes(orders, changes))
    return spark.read.parquet(wh.path(NAMESPACE, ORDERS)).select("order_id", "status", "status_history")


def cart_upsert_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply cart upserts; writes and returns the carts."""
    carts, upserts = _tables(spark, base_dir, CARTS, CART_UPSERTS)
    wh = Warehouse(spark, run_directory(spark, "shop-carts"))
    wh.overwrite(NAMESPACE, CARTS, apply_cart_upserts(carts, upserts))
    return spark.read.parquet(wh.path(NAMESPACE, CARTS)).select(*CART_FIELDS)


def change_match_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched and inserted counts per change set."""
    return change_match_counts_of(
        *_tables(spark, base_dir, PRODUCTS, PRODUCT_UPDATES, ORDERS, ORDER_STATUS_CHANGES, CARTS, CART_UPSERTS)
    )


def expire_carts(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_EXPIRY_AS_OF) -> DataFrame:
    """Retention over a copy of the carts table: expired carts are removed in place."""
    wh = Warehouse(spark, run_directory(spark, "shop-expiry"))
    wh.overwrite(NAMESPACE, CARTS, read_table(spark, base_dir, CARTS))
    current = spark.read.parquet(wh.path(NAMESPACE, CARTS))
    wh.overwrite(NAMESPACE, CARTS, unexpired(current, as_of))
    return spark.read.parquet(wh.path(NAMESPACE, CARTS)).select("session_id", "expires_at")


def validate_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema violations of every customer document."""
    return validate_collection(read_table(spark, base_dir, CUSTOMERS), CUSTOMERS)


def validate_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema violations of every product document."""
    return validate_collection(read_table(spark, base_dir, PRODUCTS), PRODUCTS)


def validate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema violations of every order document, item rules included."""
    return validate_collection(read_table(spark, base_dir, ORDERS), ORDERS)


def enforce_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that would break a unique index."""
    return unique_key_rejections(*_tables(spark, base_dir, CUSTOMERS, PRODUCTS, ORDERS, CARTS))


def load_outcomes(frames: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Add documents to collections that may hold some already; returns what became of each.

    A document is ``loaded``, ``invalid`` (it breaks a schema rule) or a ``duplicate`` (a stored
    document, or one loaded now, has one of its unique values).
    """
    aside = f"rejected_{uuid.uuid4().hex[:12]}"  # apart from what earlier loads set aside
    load_documents(frames, warehouse, reset=False, aside=aside)
    out = None
    for name, df in frames.items():
        id_col = COLLECTIONS[name][0]
        rejected = warehouse.spark.read.parquet(warehouse.path(NAMESPACE, f"{name}_{aside}"))
        duplicate = F.exists("violations", lambda reason: reason.startswith("unique:"))
        reasons = rejected.select(id_col, F.when(duplicate, "duplicate").otherwise("invalid").alias("reason"))
        part = df.select(id_col).join(reasons, id_col, "left").select(
            F.lit(name).alias("collection"),
            F.col(id_col).alias("document_id"),
            F.coalesce("reason", F.lit("loaded")).alias("outcome"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def shop_documents_second_load(
    spark: SparkSession,
    base_dir: str,
    master_cutoff: datetime = datetime(2025, 7, 1, tzinfo=timezone.utc),
    activity_cutoff: datetime = datetime(2026, 2, 15, tzinfo=timezone.utc),
) -> DataFrame:
    """Load documents dated before the cutoffs, then all; returns the second load's outcomes."""
    frames = dict(zip(COLLECTIONS, _tables(spark, base_dir, *COLLECTIONS)))
    dates = {CUSTOMERS: "created_at", PRODUCTS: "created_at", ORDERS: "ordered_at", CARTS: "last_seen_at"}
    cutoffs = {CUSTOMERS: master_cutoff, PRODUCTS: master_cutoff, ORDERS: activity_cutoff, CARTS: activity_cutoff}
    earlier = {name: df.where(F.col(dates[name]) < F.lit(cutoffs[name])) for name, df in frames.items()}
    wh = Warehouse(spark, run_directory(spark, "shop-second-load"))
    load_documents(earlier, wh)
    return load_outcomes(frames, wh)


def shop_documents_load(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Validated load of the four collections into empty tables; returns the counts."""
    frames = dict(zip((CUSTOMERS, PRODUCTS, ORDERS, CARTS), _tables(spark, base_dir, CUSTOMERS, PRODUCTS, ORDERS, CARTS)))
    wh = Warehouse(spark, run_directory(spark, "shop-load"))
    return load_documents(frames, wh, reset=True, strict=strict)


def shop_nightly_run(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_EXPIRY_AS_OF) -> DataFrame:
    """The nightly shop job from raw documents and change tables; returns the orders still open."""
    frames = dict(zip(COLLECTIONS, _tables(spark, base_dir, *COLLECTIONS)))
    changes = _tables(spark, base_dir, PRODUCT_UPDATES, ORDER_STATUS_CHANGES, CART_UPSERTS)
    return nightly_run(frames, *changes, Warehouse(spark, run_directory(spark, "shop-nightly")), as_of)


def product_text_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product postings table."""
    return product_postings(read_table(spark, base_dir, PRODUCTS))


def product_text_search(spark: SparkSession, base_dir: str, query: str = "wireless camera") -> DataFrame:
    """Products matching any term of ``query``, best first."""
    return search_products(read_table(spark, base_dir, PRODUCTS), query)


def product_index_search(spark: SparkSession, base_dir: str, query: str = "wireless camera") -> DataFrame:
    """Index all products by term, then answer a query from the index alone."""
    products, wh = read_table(spark, base_dir, PRODUCTS), Warehouse(spark, run_directory(spark, "product-index"))
    index_products(products, wh)
    return search_indexed_products(products, wh, query)


# ---------------------------------------------------------------- DuckDB reference SQL
# Reference SQL over the shop tables, used by the tests to check the Spark jobs.

PREMIUM_CUSTOMERS_IN_CITY_SQL = """
SELECT customer_id, email, loyalty_tier FROM shop_customers
WHERE address.city = 'Eldmark' AND loyalty_tier IN ('gold', 'platinum')
"""

PRODUCTS_WITH_TAG_SQL = "SELECT sku, name FROM products WHERE list_contains(tags, 'streaming')"

PRODUCT_POINT_LOOKUP_SQL = """
SELECT sku, inventory.in_stock AS in_stock, tags FROM products WHERE sku = 'SKU-00-000001'
"""

_ORDER_LINES_CTE = """
WITH exploded AS (
  SELECT order_id, customer_id, status, ordered_at,
    generate_subscripts(items, 1) AS line_no, unnest(items) AS item
  FROM shop_orders
), lines AS (
  SELECT order_id, CAST(line_no AS INTEGER) AS line_no, customer_id, status, ordered_at,
    item.sku AS sku, item.category AS category, item.quantity AS quantity,
    item.unit_price_eur AS unit_price_eur,
    CAST(item.quantity AS BIGINT) * CAST(item.unit_price_eur AS BIGINT) AS line_amount_eur
  FROM exploded
)"""

ORDER_LINES_SQL = _ORDER_LINES_CTE + "\nSELECT * FROM lines\n"

CATEGORY_REVENUE_SQL = (
    _ORDER_LINES_CTE
    + """, grouped AS (
  SELECT category, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    CAST(coalesce(sum(line_amount_eur), 0) AS BIGINT) AS revenue_eur
  FROM lines GROUP BY category
)
SELECT category, units, revenue_eur,
  CAST(row_number() OVER (ORDER BY revenue_eur DESC, category ASC NULLS LAST) AS INTEGER) AS rank
FROM grouped
"""
)

CUSTOMER_REVENUE_SQL = """
SELECT customer_id, CAST(coalesce(sum(totals.grand_total_eur), 0) AS BIGINT) AS total_eur, count(*) AS orders_count
FROM shop_orders GROUP BY customer_id
"""

TOP_CUSTOMERS_SQL = f"""
WITH revenue AS ({CUSTOMER_REVENUE_SQL}), joined AS (
  SELECT r.customer_id, c.name.first || ' ' || c.name.last AS full_name, c.email, r.total_eur, r.orders_count
  FROM revenue r JOIN shop_customers c ON r.customer_id = c.customer_id
)
SELECT *, CAST(row_number() OVER (ORDER BY total_eur DESC, customer_id) AS INTEGER) AS rank FROM joined
"""

OPEN_ORDERS_SQL = """
WITH joined AS (
  SELECT o.order_id, o.customer_id, o.status, o.totals.grand_total_eur AS grand_total_eur, c.email
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE o.status IN ('paid', 'packed', 'shipped')
)
SELECT *, CAST(row_number() OVER (ORDER BY grand_total_eur DESC NULLS LAST, order_id) AS INTEGER) AS rank
FROM joined
"""

CUSTOMER_ORDER_LOOKUP_SQL = """
SELECT c.customer_id,
  coalesce(list({'order_id': o.order_id, 'status': o.status, 'grand_total_eur': o.totals.grand_total_eur}
                ORDER BY o.order_id) FILTER (WHERE o.order_id IS NOT NULL), []) AS orders
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id
"""

COLLECTION_COUNTS_SQL = """
SELECT 'shop_customers' AS collection, count(*) AS row_count,
  count(*) FILTER (WHERE loyalty_tier = 'gold') AS filtered_count FROM shop_customers
UNION ALL SELECT 'products', count(*), count(*) FILTER (WHERE active) FROM products
UNION ALL SELECT 'shop_orders', count(*), count(*) FILTER (WHERE status = 'paid') FROM shop_orders
UNION ALL SELECT 'cart_sessions', count(*), count(*) FILTER (WHERE customer_id IS NOT NULL) FROM cart_sessions
"""

ORDER_STATUS_APPLY_SQL = """
WITH valid AS (
  SELECT c.* FROM order_status_changes c
  WHERE c.new_status IN ('created', 'paid', 'packed', 'shipped', 'delivered', 'cancelled')
    AND c.order_id IN (SELECT order_id FROM shop_orders)
), pushed AS (
  SELECT order_id, list({'status': new_status, 'at': "at", 'note': note} ORDER BY "at", change_id) AS entries
  FROM valid GROUP BY order_id
)
SELECT o.order_id,
  CASE WHEN p.entries IS NULL THEN o.status ELSE p.entries[-1].status END AS status,
  CASE WHEN p.entries IS NULL THEN o.status_history
       ELSE list_concat(coalesce(o.status_history, []), p.entries) END AS status_history
FROM shop_orders o LEFT JOIN pushed p USING (order_id)
"""

CART_UPSERT_APPLY_SQL = """
WITH last AS (
  SELECT session_id, customer_id, items, last_seen_at, expires_at FROM cart_upserts
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY last_seen_at DESC, upsert_id DESC) = 1
)
SELECT session_id, customer_id, items, last_seen_at, expires_at FROM cart_sessions
WHERE session_id NOT IN (SELECT session_id FROM last)
UNION ALL SELECT * FROM last
"""

CHANGE_MATCH_COUNTS_SQL = """
SELECT 'product_updates' AS change_set, count(*) AS matched_count, CAST(0 AS BIGINT) AS upserted_count
FROM product_updates WHERE sku IN (SELECT sku FROM products)
UNION ALL
SELECT 'order_status_changes', count(*), 0 FROM order_status_changes WHERE order_id IN (SELECT order_id FROM shop_orders)
UNION ALL
SELECT 'cart_upserts',
  CAST(coalesce(sum(CASE WHEN known THEN n ELSE n - 1 END), 0) AS BIGINT),
  count(*) FILTER (WHERE NOT known)
FROM (
  SELECT session_id, count(*) AS n, session_id IN (SELECT session_id FROM cart_sessions) AS known
  FROM cart_upserts GROUP BY session_id
)
"""

EXPIRE_CARTS_SQL = """
SELECT session_id, expires_at FROM cart_sessions
WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-02-15 00:00:00+00'
"""


def _violations_sql(rules: DocumentRules) -> str:
    """A DuckDB list expression with the sorted, distinct violations of one document."""
    items = []

    def flag(cond: str, msg: str) -> None:
        items.append(f"CASE WHEN coalesce({cond}, false) THEN '{msg}' END")

    for path in rules.required:
        flag(f"{path} IS NULL", f"required:{path}")
    for path, allowed in rules.enums.items():
        values = ", ".join(f"'{v}'" for v in allowed)
        flag(f"{path} IS NOT NULL AND {path} NOT IN ({values})", f"enum:{path}")
    for path, low in rules.minimums.items():
        flag(f"{path} IS NOT NULL AND {path} < {low}", f"minimum:{path}")
    for path, n in rules.min_items.items():
        flag(f"{path} IS NOT NULL AND len({path}) < {n}", f"minItems:{path}")
    for array, fields in rules.element_required.items():
        for name in fields:
            flag(f"len(list_filter({array}, lambda x: x.{name} IS NULL)) > 0", f"required:{array}.{name}")
    for array, lows in rules.element_minimums.items():
        for name, low in lows.items():
            flag(f"len(list_filter({array}, lambda x: x.{name} IS NOT NULL AND x.{name} < {low})) > 0", f"minimum:{array}.{name}")
    listed = "[" + ", ".join(items) + "]"
    return f"list_sort(list_distinct(list_filter({listed}, lambda v: v IS NOT NULL)))"


def _validate_sql(table: str, id_col: str, rules: DocumentRules) -> str:
    return f"""
SELECT {id_col}, len(violations) = 0 AS valid, violations
FROM (SELECT {id_col}, {_violations_sql(rules)} AS violations FROM {table})
"""


VALIDATE_CUSTOMERS_SQL = _validate_sql(CUSTOMERS, "customer_id", CUSTOMER_RULES)
VALIDATE_PRODUCTS_SQL = _validate_sql(PRODUCTS, "sku", PRODUCT_RULES)
VALIDATE_ORDERS_SQL = _validate_sql(ORDERS, "order_id", ORDER_RULES)


def _unique_sql(table: str, column: str, id_col: str) -> str:
    return f"""
SELECT '{table}' AS collection, '{column}' AS "constraint", CAST({id_col} AS VARCHAR) AS row_id,
  CAST({column} AS VARCHAR) AS value
FROM {table} WHERE {column} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {column} ORDER BY {id_col}) > 1"""


ENFORCE_UNIQUE_KEYS_SQL = "\nUNION ALL".join(
    _unique_sql(name, column, id_col)
    for name, (id_col, _, unique_cols) in COLLECTIONS.items()
    for column in unique_cols
)


def _loaded_sql(table: str) -> str:
    """Documents of one collection that a load into empty collections keeps."""
    id_col, rules, unique_cols = COLLECTIONS[table]
    firsts = " AND ".join(
        f"({c} IS NULL OR row_number() OVER (PARTITION BY {c} ORDER BY {id_col}) = 1)" for c in unique_cols
    )
    return f"""
SELECT * EXCLUDE (kept, violations) FROM (
  SELECT *, {firsts} AS kept
  FROM (SELECT *, {_violations_sql(rules)} AS violations FROM {table}) WHERE len(violations) = 0
) WHERE kept"""


def _loaded_count_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS collection, (SELECT count(*) FROM {table}) AS input_rows, count(*) AS loaded_rows,
  (SELECT count(*) FROM {table}) - count(*) AS rejected_rows
FROM ({_loaded_sql(table)})"""


SHOP_DOCUMENTS_LOAD_SQL = "\nUNION ALL".join(_loaded_count_sql(name) for name in COLLECTIONS)

_TOKENS_SQL = r"list_transform(regexp_extract_all({0}, '[\pL\p{{Nd}}]+'), lambda t: lower(t))"

PRODUCT_TEXT_POSTINGS_SQL = f"""
WITH fields AS (
  SELECT sku, 'name' AS field, {_TOKENS_SQL.format('name')} AS toks FROM products
  UNION ALL SELECT sku, 'description', {_TOKENS_SQL.format('description')} FROM products
  UNION ALL SELECT sku, 'tags', {_TOKENS_SQL.format("array_to_string(tags, ' ')")} FROM products
), words AS (
  SELECT sku, field, CAST(len(toks) AS BIGINT) AS field_tokens, unnest(toks) AS term FROM fields
)
SELECT sku, field, term, count(*) AS term_count, field_tokens FROM words GROUP BY sku, field, term, field_tokens
"""

PRODUCT_TEXT_SEARCH_SQL = f"""
WITH postings AS ({PRODUCT_TEXT_POSTINGS_SQL}), scored AS (
  -- each share rounded half up to 20 places, summed exactly in 128-bit integers, rounded to 18
  SELECT sku,
    (sum((2 * CAST(term_count AS HUGEINT) * CAST('100000000000000000000' AS HUGEINT) + field_tokens)
        // (2 * field_tokens))::HUGEINT + 50) // 100 AS exact
  FROM postings WHERE term IN ('wireless', 'camera') GROUP BY sku
)
SELECT s.sku, p.name, CAST(s.exact AS DOUBLE) / 1e18 AS score,
  CAST(row_number() OVER (ORDER BY s.exact DESC, s.sku) AS INTEGER) AS rank
FROM scored s JOIN products p USING (sku)
"""


def _rejected_sql(table: str) -> str:
    """Documents of one collection that break a schema rule, or a unique rule among the valid."""
    id_col, rules, unique_cols = COLLECTIONS[table]
    clashes = ", ".join(
        f"CASE WHEN {c} IS NOT NULL AND row_number() OVER (PARTITION BY {c} ORDER BY {id_col}) > 1 "
        f"THEN 'unique:{c}' END"
        for c in unique_cols
    )
    return f"""
SELECT * FROM (
  WITH checked AS (SELECT *, {_violations_sql(rules)} AS violations FROM {table}),
  valid AS (
    SELECT *, list_filter([{clashes}], lambda v: v IS NOT NULL) AS clash FROM checked WHERE len(violations) = 0
  )
  SELECT '{table}' AS collection, CAST({id_col} AS VARCHAR) AS document_id, violations
  FROM checked WHERE len(violations) > 0
  UNION ALL
  SELECT '{table}', CAST({id_col} AS VARCHAR), list_sort(clash) FROM valid WHERE len(clash) > 0
)"""


SHOP_DOCUMENTS_REJECTED_SQL = "\nUNION ALL".join(_rejected_sql(name) for name in COLLECTIONS)

ORDER_STATUS_REJECTIONS_SQL = """
SELECT change_id, order_id, new_status,
  CASE WHEN new_status NOT IN ('created', 'paid', 'packed', 'shipped', 'delivered', 'cancelled') THEN 'invalid_status'
       ELSE 'unknown_order' END AS reason
FROM order_status_changes
WHERE new_status NOT IN ('created', 'paid', 'packed', 'shipped', 'delivered', 'cancelled')
   OR order_id NOT IN (SELECT order_id FROM shop_orders)
"""

# Product changes walked one at a time per sku by a recursive query.
_PRODUCT_WALK_CTE = """
WITH RECURSIVE ordered AS (
  SELECT u.update_id, u.sku, u.stock_delta, u.set_last_purchase_at, u.add_tag, u.requested_at,
    coalesce(p.inventory.in_stock, 0) AS start_stock,
    row_number() OVER (PARTITION BY u.sku ORDER BY u.requested_at, u.update_id) AS rn
  FROM product_updates u JOIN products p ON u.sku = p.sku
), walk AS (
  SELECT sku, CAST(0 AS BIGINT) AS rn, CAST(any_value(start_stock) AS BIGINT) AS stock,
    CAST(NULL AS BIGINT) AS update_id, CAST(NULL AS BOOLEAN) AS accepted
  FROM ordered GROUP BY sku
  UNION ALL
  SELECT o.sku, o.rn,
    CASE WHEN w.stock + coalesce(o.stock_delta, 0) >= 0 THEN w.stock + coalesce(o.stock_delta, 0) ELSE w.stock END,
    o.update_id, w.stock + coalesce(o.stock_delta, 0) >= 0
  FROM walk w JOIN ordered o ON o.sku = w.sku AND o.rn = w.rn + 1
), decided AS (
  SELECT o.*, w.accepted FROM ordered o JOIN walk w ON w.update_id = o.update_id
)"""

PRODUCT_CHANGE_REJECTIONS_SQL = (
    _PRODUCT_WALK_CTE
    + """
SELECT update_id, sku, stock_delta, requested_at, 'stock_below_zero' AS reason FROM decided WHERE NOT accepted
"""
)

PRODUCT_CHANGE_APPLY_SQL = (
    _PRODUCT_WALK_CTE
    + """, per_sku AS (
  SELECT sku, sum(stock_delta) FILTER (WHERE accepted) AS delta,
    arg_max(set_last_purchase_at, (requested_at, update_id)) FILTER (WHERE accepted AND set_last_purchase_at IS NOT NULL)
      AS purchase
  FROM decided GROUP BY sku
), first_tags AS (
  SELECT d.sku, d.add_tag, d.requested_at, d.update_id FROM decided d JOIN products p ON p.sku = d.sku
  WHERE d.accepted AND d.add_tag IS NOT NULL AND NOT list_contains(p.tags, d.add_tag)
  QUALIFY row_number() OVER (PARTITION BY d.sku, d.add_tag ORDER BY d.requested_at, d.update_id) = 1
), added AS (
  SELECT sku, list(add_tag ORDER BY requested_at, update_id) AS tags FROM first_tags GROUP BY sku
)
SELECT p.sku,
  CASE WHEN s.delta IS NULL THEN p.inventory.in_stock
       ELSE CAST(coalesce(p.inventory.in_stock, 0) + s.delta AS INTEGER) END AS in_stock,
  coalesce(s.purchase, p.last_demo_purchase_at) AS last_demo_purchase_at,
  CASE WHEN a.tags IS NULL THEN p.tags ELSE list_concat(coalesce(p.tags, []), a.tags) END AS tags
FROM products p LEFT JOIN per_sku s ON s.sku = p.sku LEFT JOIN added a ON a.sku = p.sku
"""
)

NIGHTLY_RUN_SQL = f"""
WITH loaded_orders AS ({_loaded_sql(ORDERS)}), loaded_customers AS ({_loaded_sql(CUSTOMERS)}),
changed AS ({ORDER_STATUS_APPLY_SQL.replace("shop_orders", "loaded_orders")}),
joined AS (
  SELECT o.order_id, o.customer_id, s.status, o.totals.grand_total_eur AS grand_total_eur, c.email
  FROM loaded_orders o JOIN changed s USING (order_id) JOIN loaded_customers c ON o.customer_id = c.customer_id
  WHERE s.status IN ('paid', 'packed', 'shipped')
)
SELECT *, CAST(row_number() OVER (ORDER BY grand_total_eur DESC NULLS LAST, order_id) AS INTEGER) AS rank
FROM joined
"""
