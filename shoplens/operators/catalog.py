"""Catalogue rules: current prices from unordered histories, price validity
intervals, the price in effect at purchase, and product listings.

A product's history is a short nested list, so ordering it is array work in
the row's own task; only ``price_at_purchase`` joins, on ``product_id``
plus an interval condition, and each line matches at most one period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import parse_time, to_money


def usable_history(price_history: Column) -> Column:
    """History entries with a price and a valid date, oldest first; equal dates keep stored order.

    Each element is ``struct(valid_from, pos, price, date)``.
    """
    indexed = F.transform(
        price_history,
        lambda e, i: F.struct(
            parse_time(e["date"], date_only_ok=False).alias("valid_from"),
            i.alias("pos"),
            to_money(e["price"]).alias("price"),
            e["date"].alias("date"),
        ),
    )
    usable = F.filter(indexed, lambda e: e["price"].isNotNull() & e["valid_from"].isNotNull())
    return F.array_sort(usable)


def current_prices(products: DataFrame) -> DataFrame:
    """Per product: ``current_price`` (newest entry), ``creation_date`` (oldest date text), entry count,
    and whether ``base_price`` agrees."""
    history = F.coalesce(usable_history(F.col("price_history")), F.array())
    rows = products.select("product_id", to_money("base_price").alias("base_price"), history.alias("_h"))
    newest = F.try_element_at(F.col("_h"), F.lit(-1))
    oldest = F.try_element_at(F.col("_h"), F.lit(1))
    return rows.select(
        "product_id",
        newest["price"].alias("current_price"),
        oldest["date"].alias("creation_date"),
        F.size("_h").cast("long").alias("history_entries"),
        (F.col("base_price") == newest["price"]).alias("base_price_matches"),
    )


def product_price_timeline(products: DataFrame) -> DataFrame:
    """One row per usable price entry: ``position``, ``price``, ``valid_from`` and the next entry's start."""
    history = usable_history(F.col("price_history"))
    periods = F.transform(
        history,
        lambda e, i: F.struct(
            (i + 1).cast("long").alias("position"),
            e["price"].alias("price"),
            e["valid_from"].alias("valid_from"),
            F.try_element_at(history, i + 2)["valid_from"].alias("valid_to"),
        ),
    )
    return products.select("product_id", F.inline(periods))


def price_at_purchase(orders: DataFrame, timeline: DataFrame) -> DataFrame:
    """Per order line with a product: the catalogue price in effect at the order's time, and a match flag."""
    lines = orders.select(
        "transaction_id",
        parse_time("timestamp", date_only_ok=False).alias("order_time"),
        F.posexplode("items").alias("pos", "item"),
    ).select(
        "transaction_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("item.product_id").alias("product_id"),
        "order_time",
        to_money("item.unit_price").alias("unit_price"),
    ).where(F.col("product_id").isNotNull())
    periods = timeline.select(
        F.col("product_id").alias("_pid"), "valid_from", "valid_to", F.col("price").alias("price_in_effect")
    )
    in_effect = (
        (lines["product_id"] == periods["_pid"])
        & (periods["valid_from"] <= lines["order_time"])
        & (periods["valid_to"].isNull() | (lines["order_time"] < periods["valid_to"]))
    )
    joined = lines.join(periods, in_effect, "left")
    return joined.select(
        "transaction_id",
        "line_no",
        "product_id",
        "order_time",
        "unit_price",
        "price_in_effect",
        (F.col("unit_price") == F.col("price_in_effect")).alias("matches"),
    )


def find_products(products: DataFrame, category_id: str, available_only: bool = True) -> DataFrame:
    """A category's products; with ``available_only`` only active ones with stock above 0."""
    rows = products.where(F.col("category_id") == category_id)
    if available_only:
        rows = rows.where(F.coalesce(F.col("is_active"), F.lit(False)) & (F.col("current_stock") > 0))
    return rows.select("product_id", "name", to_money("base_price").alias("base_price"), "current_stock", "is_active")
