"""Order and catalogue queries over a folder of shop tables.

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame; nothing runs until the caller acts on it. The
``*_SQL`` constants state the same results in DuckDB's SQL over the raw
tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import catalog, cleaning, orders, sales
from shoplens.plans.sqlparts import items_lines, mean_cents, money, month, ts
from shoplens.sources.tables import ShopTables


def transaction_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line of the raw orders."""
    return sales.transaction_items(ShopTables(spark, data_dir).shop_orders)


TRANSACTION_ITEMS_SQL = items_lines()


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue and units per category name."""
    t = ShopTables(spark, data_dir)
    return sales.revenue_by_category(sales.transaction_items(t.shop_orders), t.products, t.categories)


REVENUE_BY_CATEGORY_SQL = f"""
WITH lines AS ({items_lines()})
SELECT c.name AS category_name, CAST(sum(l.subtotal) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(coalesce(l.quantity, 0)) AS BIGINT) AS units_sold
FROM lines l JOIN products p ON l.product_id = p.product_id JOIN categories c ON p.category_id = c.category_id
GROUP BY c.name ORDER BY total_revenue DESC, category_name
"""


def revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue and units per category name and order month."""
    t = ShopTables(spark, data_dir)
    return sales.revenue_by_category_month(sales.transaction_items(t.shop_orders), t.products, t.categories)


REVENUE_BY_CATEGORY_MONTH_SQL = f"""
WITH lines AS ({items_lines()})
SELECT c.name AS category_name, {month('l.timestamp')} AS year_month,
       CAST(sum(l.subtotal) AS DECIMAL(18,2)) AS revenue, CAST(sum(coalesce(l.quantity, 0)) AS BIGINT) AS units_sold
FROM lines l JOIN products p ON l.product_id = p.product_id JOIN categories c ON p.category_id = c.category_id
GROUP BY 1, 2 ORDER BY year_month, revenue DESC, category_name
"""


def top_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` category names with most line revenue."""
    return sales.top_categories(revenue_by_category(spark, data_dir), n)


TOP_CATEGORIES_SQL = f"""
SELECT category_name, total_revenue FROM ({REVENUE_BY_CATEGORY_SQL})
ORDER BY total_revenue DESC, category_name NULLS LAST LIMIT 10
"""


def most_purchased_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` products by units sold, with name, revenue and line count."""
    t = ShopTables(spark, data_dir)
    return sales.most_purchased_products(sales.transaction_items(t.shop_orders), t.products, n)


MOST_PURCHASED_PRODUCTS_SQL = f"""
WITH lines AS ({items_lines()}),
per_product AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
         CAST(sum(subtotal) AS DECIMAL(18,2)) AS total_revenue, count(*) AS times_purchased
  FROM lines WHERE product_id IS NOT NULL GROUP BY product_id),
chosen AS (SELECT * FROM per_product ORDER BY total_quantity_sold DESC NULLS LAST, product_id LIMIT 10)
SELECT c.product_id, p.name AS product_name, c.total_quantity_sold, c.total_revenue, c.times_purchased
FROM chosen c JOIN products p ON c.product_id = p.product_id
ORDER BY total_quantity_sold DESC NULLS LAST, product_id
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order revenue after discounts per calendar month."""
    return sales.monthly_revenue(ShopTables(spark, data_dir).shop_orders)


MONTHLY_REVENUE_SQL = f"""
SELECT {month('timestamp')} AS month, CAST(sum(coalesce({money('total')}, 0)) AS DECIMAL(18,2)) AS revenue
FROM shop_orders GROUP BY 1 ORDER BY 1
"""


def order_value_by_payment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average order value and order count per month and payment method."""
    return sales.order_value_by_payment_month(ShopTables(spark, data_dir).shop_orders)


ORDER_VALUE_BY_PAYMENT_MONTH_SQL = f"""
SELECT month, payment_method, {mean_cents('s', 'n')} AS avg_order_value, num_orders FROM (
  SELECT {month('timestamp')} AS month, payment_method, sum({money('total')}) AS s, count(total) AS n,
         count(*) AS num_orders
  FROM shop_orders GROUP BY 1, 2)
ORDER BY month, avg_order_value DESC NULLS LAST, payment_method
"""


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: line revenue against order subtotals, discounts and totals."""
    return sales.revenue_reconciliation(ShopTables(spark, data_dir).shop_orders)


REVENUE_RECONCILIATION_SQL = f"""
WITH per_row AS (
  SELECT {month('timestamp')} AS month,
         coalesce((SELECT sum(coalesce({money('x.subtotal')}, 0)) FROM (SELECT unnest(items) AS x)), 0) AS line_total,
         coalesce({money('subtotal')}, 0) AS subtotal, coalesce({money('discount')}, 0) AS discount,
         coalesce({money('total')}, 0) AS total
  FROM shop_orders)
SELECT month, count(*) AS orders, CAST(sum(line_total) AS DECIMAL(18,2)) AS line_revenue,
       CAST(sum(subtotal) AS DECIMAL(18,2)) AS order_subtotal, CAST(sum(discount) AS DECIMAL(18,2)) AS discounts,
       CAST(sum(total) AS DECIMAL(18,2)) AS order_revenue,
       CAST(sum(line_total) - sum(total) AS DECIMAL(18,2)) AS gap
FROM per_row GROUP BY month ORDER BY month
"""


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-purchase counts of product pairs over cleaned orders."""
    return sales.product_affinity(cleaning.clean_transactions(ShopTables(spark, data_dir).shop_orders, whole_lines=False))


CLEAN_ORDERS_SQL = f"""
SELECT * FROM shop_orders WHERE total IS NOT NULL AND total >= 0 AND items IS NOT NULL AND len(items) >= 1
"""

PRODUCT_AFFINITY_SQL = f"""
WITH o AS (SELECT row_number() OVER () AS rid, items FROM ({CLEAN_ORDERS_SQL})),
l AS (SELECT rid, it.product_id AS p FROM (SELECT rid, unnest(items) AS it FROM o) WHERE it.product_id IS NOT NULL)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS co_purchase_count
FROM l a JOIN l b ON a.rid = b.rid AND a.p < b.p
GROUP BY 1, 2 ORDER BY co_purchase_count DESC, product_a, product_b
"""


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-purchase counts of category-name pairs over cleaned orders."""
    t = ShopTables(spark, data_dir)
    return sales.category_affinity(cleaning.clean_transactions(t.shop_orders, whole_lines=False), t.products, t.categories)


CATEGORY_AFFINITY_SQL = f"""
WITH o AS (SELECT row_number() OVER () AS rid, items FROM ({CLEAN_ORDERS_SQL})),
l AS (SELECT o.rid, c.name AS n
      FROM (SELECT rid, unnest(items).product_id AS product_id FROM o) o
      JOIN products p ON o.product_id = p.product_id JOIN categories c ON p.category_id = c.category_id
      WHERE c.name IS NOT NULL)
SELECT a.n AS category_a, b.n AS category_b, count(*) AS co_purchase_count
FROM l a JOIN l b ON a.rid = b.rid AND a.n < b.n
GROUP BY 1, 2 ORDER BY co_purchase_count DESC, category_a, category_b
"""


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed order subtotals and totals, and whether stored amounts agree."""
    return orders.price_orders(ShopTables(spark, data_dir).shop_orders)


PRICE_ORDERS_SQL = f"""
WITH o AS (
  SELECT transaction_id, {money('subtotal')} AS subtotal, {money('discount')} AS discount, {money('total')} AS total,
         CAST(coalesce((SELECT sum(coalesce(x.quantity, 0) * coalesce({money('x.unit_price')}, 0))
                        FROM (SELECT unnest(items) AS x)), 0) AS DECIMAL(18,2)) AS computed_subtotal
  FROM shop_orders WHERE items IS NOT NULL)
SELECT transaction_id, computed_subtotal,
       CAST(computed_subtotal - coalesce(discount, 0) AS DECIMAL(18,2)) AS computed_total,
       coalesce(computed_subtotal = subtotal, false) AS subtotal_ok,
       coalesce(CAST(computed_subtotal - coalesce(discount, 0) AS DECIMAL(18,2)) = total, false) AS total_ok
FROM o
"""


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's current price and first price date from its history."""
    return catalog.current_prices(ShopTables(spark, data_dir).products)


PRICE_HISTORY_SQL = f"""
SELECT product_id, pos, {money('h.price')} AS price, h.date AS date, {ts('h.date', False)} AS valid_from
FROM (SELECT product_id, unnest(price_history) AS h, generate_subscripts(price_history, 1) AS pos FROM products)
WHERE h.price IS NOT NULL AND {ts('h.date', False)} IS NOT NULL
"""

CURRENT_PRICES_SQL = f"""
WITH h AS ({PRICE_HISTORY_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, pos DESC) AS newest,
                  row_number() OVER (PARTITION BY product_id ORDER BY valid_from, pos) AS oldest FROM h),
agg AS (SELECT product_id, max(CASE WHEN newest = 1 THEN price END) AS current_price,
               max(CASE WHEN oldest = 1 THEN date END) AS creation_date, count(*) AS history_entries
        FROM ranked GROUP BY product_id)
SELECT p.product_id, a.current_price, a.creation_date, coalesce(a.history_entries, 0) AS history_entries,
       ({money('p.base_price')} = a.current_price) AS base_price_matches
FROM products p LEFT JOIN agg a ON p.product_id = a.product_id
"""


def product_price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price validity intervals per product."""
    return catalog.product_price_timeline(ShopTables(spark, data_dir).products)


PRODUCT_PRICE_TIMELINE_SQL = f"""
WITH h AS ({PRICE_HISTORY_SQL}),
ordered AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY valid_from, pos) AS position FROM h)
SELECT product_id, position, price, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY position) AS valid_to
FROM ordered
"""


def price_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order line: the catalogue price in effect at the order's time, against the price charged."""
    t = ShopTables(spark, data_dir)
    return catalog.price_at_purchase(t.shop_orders, catalog.product_price_timeline(t.products))


PRICE_AT_PURCHASE_SQL = f"""
WITH tl AS ({PRODUCT_PRICE_TIMELINE_SQL}),
l AS (SELECT transaction_id, CAST(pos AS INTEGER) AS line_no, it.product_id AS product_id,
             {ts('timestamp', False)} AS order_time, {money('it.unit_price')} AS unit_price
      FROM (SELECT transaction_id, timestamp, unnest(items) AS it, generate_subscripts(items, 1) AS pos
            FROM shop_orders)
      WHERE it.product_id IS NOT NULL)
SELECT l.transaction_id, l.line_no, l.product_id, l.order_time, l.unit_price, tl.price AS price_in_effect,
       (l.unit_price = tl.price) AS matches
FROM l LEFT JOIN tl ON l.product_id = tl.product_id AND tl.valid_from <= l.order_time
     AND (tl.valid_to IS NULL OR l.order_time < tl.valid_to)
"""


def find_transactions(
    spark: SparkSession,
    data_dir: str,
    user_id: str | None = "user_000000007",
    start: str | None = "2026-07-01T00:00:00",
    end: str | None = "2026-08-01T00:00:00",
    product_id: str | None = None,
) -> DataFrame:
    """Orders by buyer, half-open time range and contained product."""
    from shoplens.operators import lookups

    return lookups.find_transactions(ShopTables(spark, data_dir).shop_orders, user_id, start, end, product_id)


FIND_TRANSACTIONS_SQL = f"""
SELECT transaction_id, session_id, user_id, timestamp, {money('total')} AS total, payment_method, status,
       CAST(coalesce(len(items), 0) AS BIGINT) AS item_count
FROM shop_orders
WHERE user_id = 'user_000000007' AND {ts('timestamp', False)} >= TIMESTAMP '2026-07-01 00:00:00'
  AND {ts('timestamp', False)} < TIMESTAMP '2026-08-01 00:00:00'
"""


def find_products(spark: SparkSession, data_dir: str, category_id: str = "cat_003", available_only: bool = True) -> DataFrame:
    """A category's products, optionally only those available to buy."""
    return catalog.find_products(ShopTables(spark, data_dir).products, category_id, available_only)


FIND_PRODUCTS_SQL = f"""
SELECT product_id, name, {money('base_price')} AS base_price, current_stock, is_active FROM products
WHERE category_id = 'cat_003' AND coalesce(is_active, false) AND current_stock > 0
"""


def allocate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned order lines replayed against each product's stock in time order."""
    from shoplens.session import checkpoint_root

    checkpoint_root(spark)
    t = ShopTables(spark, data_dir)
    return orders.allocate_stock(cleaning.clean_transactions(t.shop_orders), t.products)


ALLOCATE_STOCK_SQL = f"""
WITH RECURSIVE lines AS (
  SELECT transaction_id, CAST(pos AS INTEGER) AS line_no, it.product_id AS product_id, it.quantity AS quantity,
         {ts('timestamp')} AS event_ts
  FROM (SELECT transaction_id, timestamp, unnest(items) AS it, generate_subscripts(items, 1) AS pos
        FROM ({CLEAN_ORDERS_SQL}))),
live AS (
  SELECT l.*, coalesce(p.current_stock, 0) AS stock,
         row_number() OVER (PARTITION BY l.product_id ORDER BY l.event_ts NULLS LAST, l.transaction_id, l.line_no) AS k
  FROM lines l JOIN products p ON l.product_id = p.product_id WHERE coalesce(p.is_active, false)),
replay AS (
  SELECT product_id, k, transaction_id, line_no, quantity,
         (quantity IS NOT NULL AND quantity <= stock) AS accepted,
         CASE WHEN quantity IS NOT NULL AND quantity <= stock THEN stock - quantity ELSE stock END AS stock_after
  FROM live WHERE k = 1
  UNION ALL
  SELECT n.product_id, n.k, n.transaction_id, n.line_no, n.quantity,
         (n.quantity IS NOT NULL AND n.quantity <= r.stock_after),
         CASE WHEN n.quantity IS NOT NULL AND n.quantity <= r.stock_after THEN r.stock_after - n.quantity
              ELSE r.stock_after END
  FROM replay r JOIN live n ON n.product_id = r.product_id AND n.k = r.k + 1)
SELECT transaction_id, line_no, product_id, quantity, accepted, CAST(stock_after AS BIGINT) AS stock_after FROM replay
UNION ALL
SELECT l.transaction_id, l.line_no, l.product_id, l.quantity, false,
       CASE WHEN p.product_id IS NOT NULL THEN CAST(coalesce(p.current_stock, 0) AS BIGINT) END
FROM lines l LEFT JOIN products p ON l.product_id = p.product_id
WHERE p.product_id IS NULL OR NOT coalesce(p.is_active, false)
"""
