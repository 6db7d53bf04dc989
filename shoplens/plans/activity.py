"""Visit queries over a folder of shop tables: conversion, views, carts,
the keyed visit index and the daily product counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.times import in_days
from shoplens.operators import activity, lookups
from shoplens.plans.sqlparts import money, ratio, ts
from shoplens.sources.tables import ShopTables


def conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, converted visits and conversion rate per device type."""
    return activity.conversion_by_device(ShopTables(spark, data_dir).sessions)


CONVERSION_BY_DEVICE_SQL = f"""
SELECT device_type, total_sessions, converted_sessions,
       {ratio('converted_sessions', 'total_sessions', 2, 100)} AS conversion_rate_pct
FROM (SELECT device_profile.type AS device_type, count(*) AS total_sessions,
             count(*) FILTER (WHERE conversion_status = 'converted') AS converted_sessions
      FROM sessions GROUP BY 1)
ORDER BY conversion_rate_pct DESC, device_type
"""


def conversion_by_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, converted visits and conversion rate per traffic source."""
    return activity.conversion_by_referrer(ShopTables(spark, data_dir).sessions)


CONVERSION_BY_REFERRER_SQL = f"""
SELECT referrer, total_sessions, converted_sessions,
       {ratio('converted_sessions', 'total_sessions', 2, 100)} AS conversion_rate_pct
FROM (SELECT referrer, count(*) AS total_sessions,
             count(*) FILTER (WHERE conversion_status = 'converted') AS converted_sessions
      FROM sessions GROUP BY 1)
ORDER BY conversion_rate_pct DESC, referrer
"""


def most_viewed_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` products seen in the most visits, with their names."""
    t = ShopTables(spark, data_dir)
    return activity.most_viewed_products(t.sessions, t.products, n)


VIEWED_SQL = """
SELECT user_id, start_time, cart_contents, unnest(list_distinct(list_filter(viewed_products, lambda x: x IS NOT NULL)))
       AS product_id FROM sessions
"""

MOST_VIEWED_PRODUCTS_SQL = f"""
WITH c AS (SELECT product_id, count(*) AS view_count FROM ({VIEWED_SQL}) GROUP BY 1
           ORDER BY view_count DESC, product_id LIMIT 10)
SELECT c.product_id, p.name AS product_name, c.view_count FROM c JOIN products p ON c.product_id = p.product_id
ORDER BY view_count DESC, product_id
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits as flat keyed rows, newest first within each user."""
    return activity.user_sessions(ShopTables(spark, data_dir).sessions)


CART_VALUE_SQL = (
    "CAST(coalesce((SELECT sum(coalesce(v.quantity, 0) * coalesce(CAST(v.price AS DECIMAL(18,2)), 0)) "
    "FROM (SELECT unnest(map_values(cart_contents)) AS v)), 0) AS DECIMAL(18,2))"
)

USER_SESSIONS_SQL = f"""
SELECT user_id || '_' || lpad(CAST(9999999999999 - epoch_ms({ts('start_time', False)}) AS VARCHAR), 13, '0') AS row_key,
       user_id, session_id, start_time, end_time, duration_seconds, device_profile.type AS device_type, referrer,
       geo_data.city AS city, geo_data.state AS state, geo_data.country AS country, geo_data.ip_address AS ip_address,
       conversion_status, CAST(coalesce(cardinality(cart_contents), 0) AS BIGINT) AS cart_item_count,
       {CART_VALUE_SQL} AS cart_value
FROM sessions WHERE user_id IS NOT NULL AND {ts('start_time', False)} IS NOT NULL
"""


def latest_per_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed visit index: one row per key, as a key-value store keeps its last write."""
    return activity.latest_per_row_key(activity.user_sessions(ShopTables(spark, data_dir).sessions))


LATEST_PER_ROW_KEY_SQL = f"""
SELECT * FROM ({USER_SESSIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY {ts('end_time', False)} DESC NULLS LAST,
                           duration_seconds DESC NULLS LAST, session_id DESC NULLS LAST) = 1
"""


def _index(t: ShopTables) -> DataFrame:
    return activity.latest_per_row_key(activity.user_sessions(t.sessions))


def recent_sessions(spark: SparkSession, data_dir: str, user_id: str = "user_000000007", n: int = 10) -> DataFrame:
    """A user's ``n`` newest visits from the keyed index."""
    mine = ShopTables(spark, data_dir).sessions.where(F.col("user_id") == user_id)
    return activity.recent_sessions(activity.latest_per_row_key(activity.user_sessions(mine)), user_id, n)


RECENT_SESSIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY row_key) AS rank, row_key, coalesce(session_id, '') AS session_id,
       coalesce(start_time, '') AS start_time, coalesce(device_type, '') AS device_type,
       coalesce(conversion_status, '') AS conversion_status
FROM ({LATEST_PER_ROW_KEY_SQL}) WHERE user_id = 'user_000000007' ORDER BY row_key LIMIT 10
"""


def recent_sessions_all_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Every user's ``n`` newest visits from the keyed index."""
    return activity.recent_sessions_all_users(_index(ShopTables(spark, data_dir)), n)


RECENT_SESSIONS_ALL_USERS_SQL = f"""
SELECT user_id, rank, row_key, session_id, start_time, device_type, conversion_status FROM (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY row_key) AS rank, row_key,
         coalesce(session_id, '') AS session_id, coalesce(start_time, '') AS start_time,
         coalesce(device_type, '') AS device_type, coalesce(conversion_status, '') AS conversion_status
  FROM ({LATEST_PER_ROW_KEY_SQL}))
WHERE rank <= 10
"""


def _metrics(t: ShopTables) -> DataFrame:
    return activity.product_daily_metrics(t.sessions, t.shop_orders)


def product_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse per-product, per-day counters of views, cart adds, units bought and revenue."""
    return _metrics(ShopTables(spark, data_dir))


PRODUCT_DAILY_METRICS_SQL = f"""
WITH v AS (
  SELECT product_id, strftime({ts('start_time', False)}, '%Y%m%d') AS date_key, 1 AS views, 0 AS cart_adds,
         0 AS purchases, CAST(0 AS DECIMAL(18,2)) AS revenue
  FROM ({VIEWED_SQL}) WHERE {ts('start_time', False)} IS NOT NULL),
c AS (
  SELECT unnest(map_keys(cart_contents)) AS product_id, strftime({ts('start_time', False)}, '%Y%m%d') AS date_key,
         0 AS views, 1 AS cart_adds, 0 AS purchases, CAST(0 AS DECIMAL(18,2)) AS revenue
  FROM sessions WHERE {ts('start_time', False)} IS NOT NULL AND cart_contents IS NOT NULL),
o AS (
  SELECT it.product_id AS product_id, strftime({ts('timestamp', False)}, '%Y%m%d') AS date_key, 0 AS views,
         0 AS cart_adds, coalesce(it.quantity, 0) AS purchases, coalesce({money('it.subtotal')}, 0) AS revenue
  FROM (SELECT timestamp, unnest(items) AS it FROM shop_orders WHERE {ts('timestamp', False)} IS NOT NULL)
  WHERE it.product_id IS NOT NULL)
SELECT product_id || '_' || date_key AS row_key, product_id, date_key, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(cart_adds) AS BIGINT) AS cart_adds, CAST(sum(purchases) AS BIGINT) AS purchases,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM (SELECT * FROM v UNION ALL SELECT * FROM c UNION ALL SELECT * FROM o) GROUP BY product_id, date_key
"""


def product_metrics_range(
    spark: SparkSession, data_dir: str, product_id: str = "prod_00013", start: str = "20260701", end: str = "20260801"
) -> DataFrame:
    """One product's daily counters over ``start <= day < end``."""
    t = ShopTables(spark, data_dir)
    days = [f"{day[:4]}-{day[4:6]}-{day[6:]}" for day in (start, end)]
    metrics = activity.product_daily_metrics(
        t.sessions.where(in_days("start_time", *days)), t.shop_orders.where(in_days("timestamp", *days))
    )
    return activity.product_metrics_range(metrics, product_id, start, end)


PRODUCT_METRICS_RANGE_SQL = f"""
SELECT row_key, views, cart_adds, purchases, revenue FROM ({PRODUCT_DAILY_METRICS_SQL})
WHERE product_id = 'prod_00013' AND date_key >= '20260701' AND date_key < '20260801' ORDER BY row_key
"""


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product over the whole period: the four counters and the view-to-cart rate."""
    return activity.product_funnel(_metrics(ShopTables(spark, data_dir)))


PRODUCT_FUNNEL_SQL = f"""
SELECT product_id, views, cart_adds, purchases, revenue, {ratio('cart_adds', 'views', 2, 100)} AS view_to_cart_pct
FROM (SELECT product_id, CAST(sum(views) AS BIGINT) AS views, CAST(sum(cart_adds) AS BIGINT) AS cart_adds,
             CAST(sum(purchases) AS BIGINT) AS purchases, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
      FROM ({PRODUCT_DAILY_METRICS_SQL}) GROUP BY product_id)
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: abandoned visits with a filled cart and the value left in them."""
    return activity.abandoned_carts(ShopTables(spark, data_dir).sessions)


ABANDONED_CARTS_SQL = f"""
SELECT user_id, count(*) AS abandoned_sessions, CAST(sum({CART_VALUE_SQL}) AS DECIMAL(18,2)) AS abandoned_value,
       max({ts('start_time', False)}) AS last_abandoned_start
FROM sessions WHERE user_id IS NOT NULL AND conversion_status = 'abandoned' AND cardinality(cart_contents) >= 1
GROUP BY user_id
"""


def session_entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page type: views, visits entering on it and visits leaving from it."""
    return activity.session_entry_exit_pages(ShopTables(spark, data_dir).sessions)


SESSION_ENTRY_EXIT_PAGES_SQL = """
SELECT pv.page_type AS page_type, count(*) AS views, count(*) FILTER (WHERE pos = 1) AS entries,
       count(*) FILTER (WHERE pos = n) AS exits
FROM (SELECT unnest(page_views) AS pv, generate_subscripts(page_views, 1) AS pos, len(page_views) AS n FROM sessions)
GROUP BY 1
"""


def page_type_dwell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page type: recorded viewing time in total and on average."""
    return activity.page_type_dwell_summary(ShopTables(spark, data_dir).sessions)


PAGE_TYPE_DWELL_SUMMARY_SQL = """
SELECT pv.page_type AS page_type, count(*) AS views, CAST(sum(coalesce(pv.view_duration, 0)) AS BIGINT)
       AS total_view_seconds, avg(pv.view_duration) AS avg_view_seconds
FROM (SELECT unnest(page_views) AS pv FROM sessions) GROUP BY 1
"""


def approx_product_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per viewed product."""
    return activity.approx_product_viewers(ShopTables(spark, data_dir).sessions)


def find_sessions(
    spark: SparkSession, data_dir: str, user_id: str | None = None, viewed_product: str | None = "prod_00013"
) -> DataFrame:
    """Visits by visitor or by a product viewed."""
    return lookups.find_sessions(ShopTables(spark, data_dir).sessions, user_id, viewed_product)


FIND_SESSIONS_SQL = """
SELECT session_id, user_id, start_time, duration_seconds, conversion_status FROM sessions
WHERE list_contains(viewed_products, 'prod_00013')
"""


def visit_funnel_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device type: visits reaching a listing, a product page, the cart, checkout and confirmation, in order."""
    return activity.visit_funnel_steps(ShopTables(spark, data_dir).sessions)


def _funnel_sql() -> str:
    steps = activity.FUNNEL_STEPS
    # p1 is the first position of step 1; each later p_k the first position of step k after p_(k-1).
    views = "(SELECT sid, generate_subscripts(page_views, 1) AS pos, unnest(page_views).page_type AS page FROM s)"
    ctes = [f"s AS (SELECT row_number() OVER () AS sid, device_profile.type AS device_type, page_views FROM sessions)",
            f"v AS {views}"]
    previous = None
    for k, step in enumerate(steps, start=1):
        after = f"AND v.pos > p{k - 1}.pos" if previous else ""
        join = f"JOIN p{k - 1} ON v.sid = p{k - 1}.sid" if previous else ""
        ctes.append(f"p{k} AS (SELECT v.sid, min(v.pos) AS pos FROM v {join} WHERE v.page = '{step}' {after} GROUP BY v.sid)")
        previous = step
    joins = " ".join(f"LEFT JOIN p{k} ON s.sid = p{k}.sid" for k in range(1, len(steps) + 1))
    reached = ", ".join(f"count(p{k}.sid) AS reached_{step}" for k, step in enumerate(steps, start=1))
    shares = ", ".join(f"{ratio(f'reached_{step}', 'visits', 2, 100)} AS {step}_pct" for step in steps)
    names = ", ".join(f"reached_{step}" for step in steps)
    return (
        "WITH " + ", ".join(ctes) + ", "
        f"c AS (SELECT s.device_type, count(*) AS visits, {reached} FROM s {joins} GROUP BY 1) "
        f"SELECT device_type, visits, {names}, {shares} FROM c ORDER BY device_type"
    )


VISIT_FUNNEL_STEPS_SQL = _funnel_sql()


def trending_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most viewed products of every hour of the click feed."""
    return activity.trending_products(activity.product_view_hours(ShopTables(spark, data_dir).page_views), n)


TRENDING_PRODUCTS_SQL = f"""
WITH v AS (SELECT DISTINCT ON (seq) date_trunc('hour', {ts('timestamp', False)}) AS hour, product_id FROM page_views
           WHERE page_type = 'product_detail' AND product_id IS NOT NULL AND {ts('timestamp', False)} IS NOT NULL)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY count(*) DESC, product_id) AS INTEGER) AS rank, product_id, count(*) AS views
FROM v GROUP BY hour, product_id QUALIFY rank <= 10
"""
