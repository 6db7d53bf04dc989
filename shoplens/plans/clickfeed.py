"""Loading the raw click feed into the stored shop tables and everything built from them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import iso_text
from shoplens.operators import journeys, orders
from shoplens.plans.activity import PRODUCT_DAILY_METRICS_SQL
from shoplens.plans.jobs import load_documents, load_keyed_store, store_for
from shoplens.plans.journeys import ASSEMBLE_SESSIONS_SQL, BUILD_CARTS_SQL, CHECKOUT_SESSIONS_SQL
from shoplens.plans.sqlparts import ts
from shoplens.schemas import EXPORT_TABLES
from shoplens.session import checkpoint_root
from shoplens.sources import store
from shoplens.sources.tables import ShopTables, conform


def visit_records(assembled: DataFrame, carts: DataFrame, classified: DataFrame, attributes: DataFrame) -> DataFrame:
    """Assembled visits in the form of the ``sessions`` table, with their carts and outcomes."""
    baskets = carts.groupBy("session_id").agg(
        F.map_from_entries(F.collect_list(F.struct("product_id", F.struct("quantity", "price")))).alias("cart_contents")
    )
    systems = attributes.select("session_id", "os", "browser")
    joined = assembled.join(baskets, "session_id", "left").join(classified.select("session_id", "conversion_status"), "session_id", "left")
    rows = joined.join(systems, "session_id", "left").select(
        "session_id", "user_id", iso_text("start_time").alias("start_time"), iso_text("end_time").alias("end_time"), "duration_seconds",
        F.struct("city", "state", "country", "ip_address").alias("geo_data"),
        F.struct(F.col("device_type").alias("type"), "os", "browser").alias("device_profile"),
        "viewed_products",
        F.transform("page_views", lambda view: view.withField("timestamp", iso_text(view["timestamp"]))).alias("page_views"),
        F.coalesce("cart_contents", F.create_map().cast("map<string, struct<quantity: bigint, price: decimal(18,2)>>")).alias("cart_contents"),
        "conversion_status", "referrer",
    )
    return conform(rows, "sessions", nested=True)


def load_click_feed(spark: SparkSession, feed_dir: str, shop_dir: str, out_dir: str) -> dict[str, int]:
    """Adds the feed's new visits and orders to the tables of ``shop_dir``; returns how many there were of each.

    Under ``out_dir`` it stores ``tables`` (the five datasets, stock reduced by the new orders), ``documents`` and ``keyed`` (the
    visit index and product counters). ``shop_dir`` may be ``<out_dir>/tables`` itself. A visit or order that the tables
    already hold is not added again, and what depends on the tables is built from them, so a run that failed can be repeated.
    """
    feed, shop = ShopTables(spark, feed_dir), ShopTables(spark, shop_dir)
    tables = {name: conform(shop[name], name, nested=True) for name in EXPORT_TABLES}
    checkpoint_root(spark)

    carts = orders.build_carts(feed.cart_adds, tables["products"]).checkpoint()
    assembled = journeys.assemble_sessions(feed.page_views, tables["users"], feed.visit_attributes).checkpoint()
    classified = orders.classify_sessions(feed.page_views, carts, feed.visit_attributes).checkpoint()
    new_visits = assembled.join(tables["sessions"].select("session_id"), "session_id", "left_anti")
    visits = visit_records(new_visits, carts, classified, feed.visit_attributes).checkpoint()
    paid = orders.checkout_sessions(classified, assembled, carts, feed.visit_attributes)
    known = tables["shop_orders"].select("session_id")
    bought = conform(paid.join(known, "session_id", "left_anti"), "shop_orders", nested=True).checkpoint()

    units = bought.select(F.explode("items").alias("item")).groupBy(F.col("item.product_id").alias("product_id")).agg(F.sum("item.quantity").alias("units"))
    left = F.greatest(F.col("current_stock") - F.col("units"), F.lit(0))
    stock = F.when(F.col("units").isNull() | F.col("current_stock").isNull(), F.col("current_stock")).otherwise(left)
    products = tables["products"].join(units, "product_id", "left").withColumn("current_stock", stock).select(*tables["products"].columns)
    target = os.path.join(out_dir, "tables")
    store.commit_tables(target, tables | {
        "products": products, "sessions": tables["sessions"].unionByName(visits), "shop_orders": tables["shop_orders"].unionByName(bought),
    })
    load_documents(spark, target, os.path.join(out_dir, "documents"))
    load_keyed_store(spark, target, os.path.join(out_dir, "keyed"))
    return {"visits": visits.count(), "orders": bought.count()}


def click_feed_load_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads the click feed of ``data_dir`` into copies of its shop tables; returns the stored daily product counters."""
    target = store_for(spark, "click_feed_load_job", data_dir, out_dir)
    load_click_feed(spark, data_dir, data_dir, target)
    return store.read_committed(spark, os.path.join(target, "keyed"), "product_daily_metrics")


CLICK_FEED_LOAD_JOB_SQL = f"""
WITH new_visits AS (SELECT * FROM ({ASSEMBLE_SESSIONS_SQL}) WHERE session_id NOT IN (SELECT session_id FROM sessions)),
new_lines AS (
  SELECT timestamp, unnest(items) AS it FROM ({CHECKOUT_SESSIONS_SQL})
  WHERE session_id NOT IN (SELECT session_id FROM shop_orders WHERE session_id IS NOT NULL)),
counters AS (
  SELECT product_id, date_key, views, cart_adds, purchases, revenue FROM ({PRODUCT_DAILY_METRICS_SQL})
  UNION ALL SELECT unnest(viewed_products), strftime(start_time, '%Y%m%d'), 1, 0, 0, 0 FROM new_visits
  UNION ALL SELECT product_id, strftime(start_time, '%Y%m%d'), 0, 1, 0, 0 FROM ({BUILD_CARTS_SQL}) JOIN new_visits USING (session_id)
  UNION ALL SELECT it.product_id, strftime({ts('timestamp')}, '%Y%m%d'), 0, 0, it.quantity, it.subtotal FROM new_lines)
SELECT product_id || '_' || date_key AS row_key, product_id, date_key, CAST(sum(views) AS BIGINT) AS views, CAST(sum(cart_adds) AS BIGINT) AS cart_adds,
       CAST(sum(purchases) AS BIGINT) AS purchases, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM counters WHERE date_key IS NOT NULL GROUP BY product_id, date_key
"""
