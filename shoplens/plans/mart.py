"""The sales mart job: builds the mart, stores it by order month and reports profit from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import mart
from shoplens.plans.jobs import store_for
from shoplens.plans.sqlparts import money, ts
from shoplens.sources.parts import PartStore
from shoplens.sources.tables import ShopTables

MART, PROFIT = "mart", "profit_by_category_month"


def build_sales_mart(spark: SparkSession, data_dir: str, out_dir: str, months: list[str] | None = None) -> DataFrame:
    """Stores the mart under ``out_dir``, one part per order month, and returns it as stored.

    With ``months`` (``yyyyMM``, or ``unknown`` for orders without a valid time) only these months are built and replaced.
    The profit report is computed from the stored mart and committed together with it.
    """
    t, store = ShopTables(spark, data_dir), PartStore(spark, out_dir)
    rows = mart.sales_mart(t.shop_orders, t.products, t.categories, t.users, t.sessions)
    month = F.coalesce(F.date_format("order_time", "yyyyMM"), F.lit("unknown"))
    if months is not None:
        rows = rows.where(month.isin(months))
    now, schema = store.latest(), rows.schema
    kept = {} if months is None else {part: folders for part, folders in now.parts(MART).items() if part not in months}
    now = now.with_parts(MART, kept | store.write(rows, month))
    report = mart.profit_by_category_month(store.read(now, MART, schema))
    now = store.commit(now.with_parts(PROFIT, store.write(report, F.lit("all"))))
    return store.read(now, MART, schema)


def sales_mart_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuilds the whole mart and its profit report; returns the mart."""
    return build_sales_mart(spark, data_dir, store_for(spark, "sales_mart_job", data_dir, out_dir))


SALES_MART_JOB_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT o.*, unnest(items) AS it, generate_subscripts(items, 1) AS line_no FROM o),
v AS (SELECT session_id, min(device_profile.type) AS device_type, min(referrer) AS referrer FROM sessions GROUP BY session_id),
s AS (SELECT category_id, unnest(subcategories) AS sub, generate_subscripts(subcategories, 1) AS place FROM categories),
m AS (SELECT category_id, sub.subcategory_id AS subcategory_id, {money('arg_min(sub.profit_margin, place)')} AS profit_margin FROM s GROUP BY ALL)
SELECT transaction_id, CAST(line_no AS INTEGER) AS line_no, {ts('timestamp')} AS order_time, l.user_id, u.geo_data.country AS country,
       it.product_id AS product_id, p.name AS product_name, c.name AS category_name, it.quantity AS quantity, {money('it.subtotal')} AS revenue,
       m.profit_margin, CAST(round({money('it.subtotal')} * m.profit_margin, 2) AS DECIMAL(18,2)) AS profit, v.device_type, v.referrer
FROM l LEFT JOIN products p ON p.product_id = it.product_id LEFT JOIN categories c USING (category_id)
LEFT JOIN m ON m.category_id = p.category_id AND m.subcategory_id = p.subcategory_id
LEFT JOIN users u ON u.user_id = l.user_id LEFT JOIN v ON v.session_id = l.session_id
WHERE it IS NOT NULL
"""
