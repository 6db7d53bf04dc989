"""Loading the click feed into stored tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplens.plans.clickfeed import load_click_feed
from shoplens.sources import store
from shoplens.sources.tables import ShopTables


def test_second_load_adds_nothing_and_dependent_tables_follow(spark, odd, scratch):
    first = load_click_feed(spark, odd, odd, scratch)
    assert first["visits"] > 0 and first["orders"] > 0
    before, tables = ShopTables(spark, odd), ShopTables(spark, os.path.join(scratch, "tables"))
    assert tables.sessions.count() == before.sessions.count() + first["visits"]
    assert tables.shop_orders.count() == before.shop_orders.count() + first["orders"]

    old, new = ({r["product_id"]: r["current_stock"] for r in t.products.collect()} for t in (before, tables))
    lines = tables.shop_orders.join(before.shop_orders.select("transaction_id"), "transaction_id", "left_anti").select(F.explode("items").alias("i"))
    sold = {r["p"]: r["n"] for r in lines.groupBy(F.col("i.product_id").alias("p")).agg(F.sum("i.quantity").alias("n")).collect()}
    assert new == {p: n if n is None or p not in sold else max(n - sold[p], 0) for p, n in old.items()}

    users = store.read_committed(spark, os.path.join(scratch, "documents"), "users")
    counted = users.agg(F.sum("purchase_summary.order_count")).first()[0]
    assert counted == tables.shop_orders.join(users.select("user_id"), "user_id", "left_semi").count()
    counters = os.path.join(scratch, "keyed")
    once = sorted(store.read_committed(spark, counters, "product_daily_metrics").collect())
    assert load_click_feed(spark, odd, os.path.join(scratch, "tables"), scratch) == {"visits": 0, "orders": 0}
    assert sorted(store.read_committed(spark, counters, "product_daily_metrics").collect()) == once
