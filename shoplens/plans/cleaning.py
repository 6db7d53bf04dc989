"""Cleaning, quarantine and data-quality queries over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import cleaning, quality
from shoplens.plans.sqlparts import money, ts
from shoplens.schemas import EXPORT_TABLES
from shoplens.sources.tables import ShopTables


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with a usable total and lines, with parsed time and defaults."""
    return cleaning.clean_transactions(ShopTables(spark, data_dir).shop_orders)


ORDER_ITEMS_DECIMAL = (
    "CAST(items AS STRUCT(product_id VARCHAR, quantity BIGINT, unit_price DECIMAL(18,2), subtotal DECIMAL(18,2))[])"
)

CLEAN_TRANSACTIONS_SQL = f"""
SELECT transaction_id, session_id, user_id, timestamp, {ORDER_ITEMS_DECIMAL} AS items, {money('subtotal')} AS subtotal,
       coalesce({money('discount')}, 0.00) AS discount, {money('total')} AS total, payment_method,
       coalesce(status, 'unknown') AS status, {ts('timestamp')} AS event_ts
FROM shop_orders WHERE total IS NOT NULL AND total >= 0 AND items IS NOT NULL AND len(items) >= 1
"""


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits with a positive duration, with parsed start and end."""
    return cleaning.clean_sessions(ShopTables(spark, data_dir).sessions)


SESSION_CART_DECIMAL = "CAST(cart_contents AS MAP(VARCHAR, STRUCT(quantity BIGINT, price DECIMAL(18,2))))"

CLEAN_SESSIONS_SQL = f"""
SELECT session_id, user_id, start_time, end_time, duration_seconds, geo_data, device_profile, viewed_products,
       page_views, {SESSION_CART_DECIMAL} AS cart_contents, coalesce(conversion_status, 'browsed') AS conversion_status,
       referrer, {ts('start_time')} AS start_ts, {ts('end_time')} AS end_ts
FROM sessions WHERE duration_seconds > 0
"""


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, kept and dropped rows of orders and visits."""
    t = ShopTables(spark, data_dir)
    return cleaning.cleaning_report(t.shop_orders, t.sessions)


CLEANING_REPORT_SQL = """
SELECT 'shop_orders' AS dataset, count(*) AS raw_rows,
       count(*) FILTER (WHERE total IS NOT NULL AND total >= 0 AND items IS NOT NULL AND len(items) >= 1) AS clean_rows,
       count(*) - count(*) FILTER (WHERE total IS NOT NULL AND total >= 0 AND items IS NOT NULL AND len(items) >= 1)
         AS dropped_rows
FROM shop_orders
UNION ALL
SELECT 'sessions', count(*), count(*) FILTER (WHERE duration_seconds > 0),
       count(*) - count(*) FILTER (WHERE duration_seconds > 0)
FROM sessions
"""


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that cleaning drops, with the first rule each breaks."""
    return cleaning.transaction_quarantine(ShopTables(spark, data_dir).shop_orders)


TRANSACTION_QUARANTINE_SQL = f"""
SELECT transaction_id, user_id, timestamp, {money('total')} AS total,
       CASE WHEN total IS NULL THEN 'total_null' WHEN total < 0 THEN 'total_negative'
            WHEN items IS NULL THEN 'items_null' ELSE 'items_empty' END AS reason
FROM shop_orders WHERE NOT (total IS NOT NULL AND total >= 0 AND items IS NOT NULL AND len(items) >= 1)
"""


def session_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits that cleaning drops, with the reason."""
    return cleaning.session_quarantine(ShopTables(spark, data_dir).sessions)


SESSION_QUARANTINE_SQL = """
SELECT session_id, user_id, start_time, duration_seconds,
       CASE WHEN duration_seconds IS NULL THEN 'duration_null' WHEN duration_seconds = 0 THEN 'duration_zero'
            ELSE 'duration_negative' END AS reason
FROM sessions WHERE duration_seconds IS NULL OR duration_seconds <= 0
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit ids held by more than one row."""
    return cleaning.duplicate_keys(ShopTables(spark, data_dir).sessions, ["session_id"])


DUPLICATE_KEYS_SQL = """
SELECT session_id, count(*) AS occurrences FROM sessions GROUP BY session_id HAVING count(*) > 1
"""


def latest_session_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits table reduced to each visit's latest exported version."""
    return cleaning.latest_session_versions(ShopTables(spark, data_dir).sessions)


LATEST_SESSION_VERSIONS_SQL = f"""
SELECT session_id, user_id, start_time, end_time, duration_seconds, geo_data, device_profile, viewed_products,
       page_views, {SESSION_CART_DECIMAL} AS cart_contents, conversion_status, referrer
FROM sessions
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY {ts('end_time', False)} DESC NULLS LAST,
                           duration_seconds DESC NULLS LAST, conversion_status ASC NULLS LAST) = 1
"""


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dangling and null references per kind of reference."""
    t = ShopTables(spark, data_dir)
    return quality.referential_integrity_report(t.sessions, t.shop_orders, t.users, t.products, t.categories)


def _check_sql(name: str, refs: str, target: str, key: str) -> str:
    return (
        f"SELECT '{name}' AS check_name, count(*) FILTER (WHERE r IS NOT NULL AND r NOT IN "
        f"(SELECT {key} FROM {target} WHERE {key} IS NOT NULL)) AS bad_refs, "
        f"count(*) FILTER (WHERE r IS NULL) AS null_refs FROM ({refs})"
    )


REFERENTIAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    [
        _check_sql("session_user", "SELECT user_id AS r FROM sessions", "users", "user_id"),
        _check_sql("order_user", "SELECT user_id AS r FROM shop_orders", "users", "user_id"),
        _check_sql("order_session", "SELECT session_id AS r FROM shop_orders", "sessions", "session_id"),
        _check_sql(
            "line_product", "SELECT unnest(items).product_id AS r FROM shop_orders", "products", "product_id"
        ),
        _check_sql(
            "view_product",
            "SELECT v.product_id AS r FROM (SELECT unnest(page_views) AS v FROM sessions) "
            "WHERE v.page_type = 'product_detail'",
            "products",
            "product_id",
        ),
        _check_sql("product_category", "SELECT category_id AS r FROM products", "categories", "category_id"),
    ]
)


def visit_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and orders that contradict each other, one row per visit and problem."""
    t = ShopTables(spark, data_dir)
    return quality.visit_order_reconciliation(t.sessions, t.shop_orders)


VISIT_ORDER_RECONCILIATION_SQL = f"""
WITH v AS (
  SELECT session_id, coalesce(conversion_status, 'browsed') AS status, {ts('end_time', False)} AS ended
  FROM ({LATEST_SESSION_VERSIONS_SQL})),
o AS (
  SELECT session_id, transaction_id, user_id, {ts('timestamp', False)} AS placed FROM shop_orders
  WHERE session_id IN (SELECT session_id FROM sessions)),
n AS (SELECT session_id, count(DISTINCT transaction_id) AS order_count FROM o GROUP BY 1),
p AS (
  SELECT session_id, 'no_order' AS problem FROM v WHERE status = 'converted' AND session_id NOT IN (SELECT session_id FROM n)
  UNION SELECT session_id, 'not_converted' FROM v JOIN n USING (session_id) WHERE status <> 'converted'
  UNION SELECT session_id, 'several_orders' FROM n WHERE order_count > 1
  UNION SELECT session_id, 'other_user' FROM o WHERE user_id IS NOT NULL
        AND (session_id, user_id) NOT IN (SELECT (session_id, user_id) FROM sessions WHERE user_id IS NOT NULL)
  UNION SELECT session_id, 'other_time' FROM o JOIN v USING (session_id) WHERE placed <> ended)
SELECT session_id, problem, coalesce(order_count, 0) AS order_count FROM p LEFT JOIN n USING (session_id)
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each shop dataset and the total remaining stock."""
    t = ShopTables(spark, data_dir)
    return quality.dataset_summary({name: t[name] for name in EXPORT_TABLES}, t.products)


DATASET_SUMMARY_SQL = " UNION ALL ".join(
    [f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in EXPORT_TABLES]
    + ["SELECT 'total_stock', CAST(coalesce(sum(current_stock), 0) AS BIGINT) FROM products"]
)
