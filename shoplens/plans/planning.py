"""Planning queries over a folder of shop tables: price changes, reordering and active users."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import activity, planning
from shoplens.plans.activity import VIEWED_SQL
from shoplens.plans.jobs import JobOutput, store_for
from shoplens.plans.sales import PRODUCT_PRICE_TIMELINE_SQL
from shoplens.plans.sqlparts import money, ts
from shoplens.sources import store
from shoplens.sources.tables import ShopTables


def active_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users active on each day, in the week and in the 30 days up to it."""
    return activity.active_users_daily(ShopTables(spark, data_dir).sessions)


ACTIVE_USERS_DAILY_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST({ts('start_time', False)} AS DATE) AS day FROM sessions WHERE user_id IS NOT NULL AND {ts('start_time', False)} IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM a), (SELECT max(day) FROM a), INTERVAL 1 DAY)) AS DATE) AS day),
counted AS (
  SELECT d.day, count(DISTINCT user_id) FILTER (a.day = d.day) AS daily_users, count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS weekly_users,
         count(DISTINCT user_id) AS monthly_users
  FROM days d LEFT JOIN a ON a.day <= d.day AND a.day > d.day - 30 GROUP BY d.day)
SELECT *, CASE WHEN monthly_users > 0 THEN daily_users / monthly_users END AS stickiness FROM counted
"""


def price_change_effect(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Views, units and revenue in the ``days`` before and after each price change."""
    t = ShopTables(spark, data_dir)
    return planning.price_change_effect(t.products, t.sessions, t.shop_orders, days)


def _sum_sql(measure: str, side: str, kind: str) -> str:
    known, inside = {
        "before": ("changed_at - INTERVAL 14 DAY >= (SELECT min(moment) FROM orders)", "moment < changed_at"),
        "after": ("changed_at + INTERVAL 14 DAY <= (SELECT max(moment) FROM orders)", "moment >= changed_at"),
    }[side]
    return f"CASE WHEN {known} THEN CAST(coalesce(sum({measure}) FILTER ({inside}), 0) AS {kind}) END AS {measure}_{side}"


PRICE_CHANGE_EFFECT_SQL = f"""
WITH orders AS (SELECT *, {ts('timestamp', False)} AS moment FROM shop_orders),
periods AS (SELECT * FROM ({PRODUCT_PRICE_TIMELINE_SQL}) WHERE valid_from IS DISTINCT FROM valid_to),
changes AS (
  SELECT product_id, valid_from AS changed_at, lag(price) OVER (PARTITION BY product_id ORDER BY position) AS old_price, price AS new_price
  FROM periods QUALIFY old_price <> new_price),
activity AS (
  SELECT product_id, {ts('start_time', False)} AS moment, 1 AS views, 0 AS units, 0 AS revenue FROM ({VIEWED_SQL})
  UNION ALL SELECT it.product_id, moment, 0, coalesce(it.quantity, 0), coalesce({money('it.subtotal')}, 0) FROM (SELECT moment, unnest(items) AS it FROM orders))
SELECT c.product_id, changed_at, old_price, new_price,
       {_sum_sql('views', 'before', 'BIGINT')}, {_sum_sql('views', 'after', 'BIGINT')},
       {_sum_sql('units', 'before', 'BIGINT')}, {_sum_sql('units', 'after', 'BIGINT')},
       {_sum_sql('revenue', 'before', 'DECIMAL(18,2)')}, {_sum_sql('revenue', 'after', 'DECIMAL(18,2)')}
FROM changes c LEFT JOIN activity a ON a.product_id = c.product_id AND moment >= changed_at - INTERVAL 14 DAY AND moment < changed_at + INTERVAL 14 DAY
GROUP BY c.product_id, changed_at, old_price, new_price
"""


def restock_plan_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: datetime.datetime = datetime.datetime(2026, 8, 4)
) -> DataFrame:
    """Each product's forecast for the four weeks from ``cutoff`` and the units to reorder; the forecast's error is stored as ``report``."""
    t, target = ShopTables(spark, data_dir), store_for(spark, "restock_plan_job", data_dir, out_dir)
    plan = planning.restock_plan(t.products, t.sessions, t.shop_orders, cutoff).persist()
    version = store.commit_tables(target, {"plan": plan, "report": planning.forecast_report(plan)})
    plan.unpersist()
    return JobOutput(target, version).read(spark, "plan")
