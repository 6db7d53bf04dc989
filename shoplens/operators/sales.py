"""Order-line reports: unnesting, revenue by category and month, top products, affinity.

Line-level work is aggregated down to one row per product (or product and
month) before any join with the catalogue, so the shuffle carries partial
sums rather than order lines, and a hot product costs one row per task.
Only sides of a known size are broadcast by hint (the fixed list of 25
categories, and a top-n cut of n rows); the product catalogue is left to
Spark's size-checked join choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import MONEY, money_mean, money_sum, month_of, parse_time, to_money

ITEM_COLUMNS = ["product_id", "quantity", "unit_price", "subtotal"]


def transaction_items(orders: DataFrame) -> DataFrame:
    """One row per non-null element of ``items``: the order's id, buyer, time text and total, and the line."""
    lines = orders.select(
        "transaction_id",
        "user_id",
        "timestamp",
        to_money("total").alias("total"),
        F.explode("items").alias("item"),
    ).where(F.col("item").isNotNull())
    return lines.select(
        "transaction_id",
        "user_id",
        "timestamp",
        "total",
        F.col("item.product_id").alias("product_id"),
        F.col("item.quantity").alias("quantity"),
        to_money("item.unit_price").alias("unit_price"),
        to_money("item.subtotal").alias("subtotal"),
    )


def line_sums(items: DataFrame, *keys: str | Column) -> DataFrame:
    """Per key: ``revenue`` (exact subtotal sum), ``units`` (quantity sum, nulls as 0) and ``lines``."""
    return items.groupBy(*keys).agg(
        money_sum("subtotal").alias("revenue"),
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def _with_category_name(per_product: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Adds ``category_name`` to per-product rows; unknown products and categories drop out."""
    catalogue = products.select("product_id", "category_id")
    names = F.broadcast(categories.select("category_id", F.col("name").alias("category_name")))
    return per_product.join(catalogue, "product_id").join(names, "category_id")


def revenue_by_category(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category name: ``total_revenue`` (line subtotals) and ``units_sold``; namesakes merge."""
    per_product = line_sums(items, "product_id")
    named = _with_category_name(per_product, products, categories)
    return (
        named.groupBy("category_name")
        .agg(money_sum("revenue").alias("total_revenue"), F.sum("units").cast("long").alias("units_sold"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category_name").asc_nulls_last())
    )


def revenue_by_category_month(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category name and ``year_month`` of the order: ``revenue`` and ``units_sold``."""
    months = items.withColumn("year_month", month_of(parse_time("timestamp")))
    per_product = line_sums(months, "product_id", "year_month")
    named = _with_category_name(per_product, products, categories)
    return (
        named.groupBy("category_name", "year_month")
        .agg(money_sum("revenue").alias("revenue"), F.sum("units").cast("long").alias("units_sold"))
        .orderBy(
            F.col("year_month").asc_nulls_first(),
            F.col("revenue").desc_nulls_last(),
            F.col("category_name").asc_nulls_last(),
        )
    )


def top_categories(revenue_by_category_rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` category names with most line revenue; ties by name, a null name last."""
    return (
        revenue_by_category_rows.orderBy(
            F.col("total_revenue").desc_nulls_last(), F.col("category_name").asc_nulls_last()
        )
        .limit(n)
        .select("category_name", "total_revenue")
    )


def most_purchased_products(items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` products by units sold, then named; a chosen product missing from the catalogue drops out."""
    per_product = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity_sold"),
        money_sum("subtotal").alias("total_revenue"),
        F.count(F.lit(1)).alias("times_purchased"),
    )
    order = [F.col("total_quantity_sold").desc_nulls_last(), F.col("product_id").asc()]
    chosen = per_product.orderBy(*order).limit(n)
    names = products.select("product_id", F.col("name").alias("product_name"))
    return (
        F.broadcast(chosen)
        .join(names, "product_id")
        .select("product_id", "product_name", "total_quantity_sold", "total_revenue", "times_purchased")
        .orderBy(*order)
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Per ``month`` of the order time: ``revenue``, the exact sum of totals (null totals as 0)."""
    return (
        orders.withColumn("month", month_of(parse_time("timestamp")))
        .groupBy("month")
        .agg(money_sum(F.coalesce(to_money("total"), F.lit(0).cast(MONEY))).alias("revenue"))
        .orderBy(F.col("month").asc_nulls_first())
    )


def order_value_by_payment_month(orders: DataFrame) -> DataFrame:
    """Per ``month`` and ``payment_method``: ``avg_order_value`` (cents, half up) and ``num_orders``."""
    total = to_money("total")
    grouped = (
        orders.withColumn("month", month_of(parse_time("timestamp")))
        .groupBy("month", "payment_method")
        .agg(
            F.sum(total).alias("_sum"),
            F.count(total).alias("_n"),
            F.count(F.lit(1)).alias("num_orders"),
        )
    )
    return grouped.select(
        "month", "payment_method", money_mean("_sum", "_n").alias("avg_order_value"), "num_orders"
    ).orderBy(
        F.col("month").asc_nulls_first(),
        F.col("avg_order_value").desc_nulls_last(),
        F.col("payment_method").asc_nulls_first(),
    )


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def revenue_reconciliation(orders: DataFrame) -> DataFrame:
    """Per month: orders, line revenue, order subtotals, discounts, order revenue and their gap."""
    line_total = F.aggregate(
        F.coalesce(F.col("items.subtotal"), F.array()),
        F.lit(0).cast("decimal(28,2)"),
        lambda acc, s: (acc + F.coalesce(s.cast(MONEY), _zero())).cast("decimal(28,2)"),
    )
    per_row = orders.select(
        month_of(parse_time("timestamp")).alias("month"),
        line_total.alias("line_total"),
        F.coalesce(to_money("subtotal"), _zero()).alias("subtotal"),
        F.coalesce(to_money("discount"), _zero()).alias("discount"),
        F.coalesce(to_money("total"), _zero()).alias("total"),
    )
    per_month = per_row.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("line_total").alias("line_revenue"),
        money_sum("subtotal").alias("order_subtotal"),
        money_sum("discount").alias("discounts"),
        money_sum("total").alias("order_revenue"),
    )
    return per_month.withColumn(
        "gap", (F.col("line_revenue") - F.col("order_revenue")).cast(MONEY)
    ).orderBy(F.col("month").asc_nulls_first())


def _ordered_pairs(values: Column, first: str, second: str) -> Column:
    """Every pair of elements of an array whose values satisfy ``a < b``, as structs."""
    present = F.filter(values, lambda v: v.isNotNull())
    return F.flatten(
        F.transform(
            present,
            lambda a: F.transform(
                F.filter(present, lambda b: a < b), lambda b: F.struct(a.alias(first), b.alias(second))
            ),
        )
    )


def product_affinity(clean_orders: DataFrame) -> DataFrame:
    """Pairs of lines in one order with ``product_a < product_b``, counted over all orders.

    Pairs are formed inside each order row by array functions, so there is no
    self-join and no shuffle before the final count, which aggregates
    partially in the scan's tasks.
    """
    pairs = _ordered_pairs(F.col("items.product_id"), "product_a", "product_b")
    return (
        clean_orders.select(F.explode(pairs).alias("pair"))
        .groupBy(F.col("pair.product_a").alias("product_a"), F.col("pair.product_b").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("co_purchase_count"))
        .orderBy(F.col("co_purchase_count").desc(), "product_a", "product_b")
    )


def category_affinity(clean_orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Pairs of category names bought in the same order, ``category_a < category_b``, counted over all orders.

    Each line takes its product's category name (lines of unknown products or
    categories, and unnamed categories, are left out); lines are regrouped per
    order row, which is bounded by the basket, and paired there as in
    ``product_affinity``. Two lines of one category never pair.
    """
    # The row id is assigned before unnesting, so all lines of one order row share it.
    numbered = clean_orders.select(F.monotonically_increasing_id().alias("_order_row"), F.col("items.product_id").alias("_products"))
    lines = numbered.select("_order_row", F.explode("_products").alias("product_id"))
    named = (
        lines.join(products.select("product_id", "category_id"), "product_id")
        .join(F.broadcast(categories.select("category_id", F.col("name").alias("category_name"))), "category_id")
        .where(F.col("category_name").isNotNull())
    )
    baskets = named.groupBy("_order_row").agg(F.collect_list("category_name").alias("names"))
    return (
        baskets.select(F.explode(_ordered_pairs(F.col("names"), "category_a", "category_b")).alias("pair"))
        .groupBy(F.col("pair.category_a").alias("category_a"), F.col("pair.category_b").alias("category_b"))
        .agg(F.count(F.lit(1)).alias("co_purchase_count"))
        .orderBy(F.col("co_purchase_count").desc(), "category_a", "category_b")
    )
