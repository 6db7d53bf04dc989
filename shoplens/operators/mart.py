"""The sales mart: one wide row per order line, and profit reports from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import MONEY, month_of, parse_time, to_money

MART_COLUMNS = [
    "transaction_id", "line_no", "order_time", "user_id", "country", "product_id", "product_name", "category_name",
    "quantity", "revenue", "profit_margin", "profit", "device_type", "referrer",
]


def product_details(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per product its name, its category's name and the profit margin of its subcategory: one row each.

    The margin is that of the product's subcategory within its own category, the first one if it is listed twice.
    """
    listed = categories.select("category_id", F.posexplode("subcategories").alias("at", "sub"))
    margins = listed.groupBy("category_id", F.col("sub.subcategory_id").alias("subcategory_id")).agg(
        F.min_by(to_money("sub.profit_margin"), "at").alias("profit_margin")
    )
    named = products.join(categories.select("category_id", F.col("name").alias("category_name")), "category_id", "left")
    return named.join(margins, ["category_id", "subcategory_id"], "left").select(
        "product_id", F.col("name").alias("product_name"), "category_name", "profit_margin"
    )


def sales_mart(orders: DataFrame, products: DataFrame, categories: DataFrame, users: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per order line with product, profit, buyer's country and the visit's device and source.

    Copies of an order count once. Every table that is looked up has one row per key when it is joined, so no line is
    lost or multiplied; what has no match is null. Buyers and visits are looked up before orders are unnested.
    """
    visits = sessions.groupBy("session_id").agg(F.min("device_profile.type").alias("device_type"), F.min("referrer").alias("referrer"))
    countries = users.select("user_id", F.col("geo_data.country").alias("country"))
    placed = orders.dropDuplicates().join(visits, "session_id", "left").join(countries, "user_id", "left")
    lines = placed.select(
        "transaction_id", parse_time("timestamp").alias("order_time"), "user_id", "country", "device_type", "referrer",
        F.posexplode("items").alias("at", "line"),
    ).where(F.col("line").isNotNull())
    lines = lines.select(
        "*", (F.col("at") + 1).alias("line_no"), "line.product_id", "line.quantity", to_money("line.subtotal").alias("revenue")
    )
    profit = (F.col("revenue") * F.col("profit_margin")).cast(MONEY).alias("profit")
    return lines.join(product_details(products, categories), "product_id", "left").withColumn("profit", profit).select(*MART_COLUMNS)


def profit_by_category_month(mart: DataFrame) -> DataFrame:
    """Revenue and profit per category name and month: ``category_name, month, revenue, profit``."""
    totals = [F.sum(c).cast(MONEY).alias(c) for c in ("revenue", "profit")]
    return mart.groupBy("category_name", month_of("order_time").alias("month")).agg(*totals)
