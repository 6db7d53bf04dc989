"""Marketing queries over a folder of shop tables: traffic-source credit, recommendations, buyer scores and propensity."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import cleaning, customers, marketing, propensity
from shoplens.plans.customers import USER_PURCHASE_STATS_SQL
from shoplens.plans.jobs import JobOutput, store_for
from shoplens.plans.sales import CLEAN_ORDERS_SQL, PRODUCT_AFFINITY_SQL
from shoplens.plans.sqlparts import money, ts
from shoplens.sources import store
from shoplens.sources.tables import ShopTables


def referrer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per traffic source, by first and by last visit before the order."""
    t = ShopTables(spark, data_dir)
    return marketing.referrer_attribution(t.shop_orders, t.sessions)


REFERRER_ATTRIBUTION_SQL = f"""
WITH o AS (SELECT row_number() OVER () AS id, user_id, {ts('timestamp', False)} AS at, coalesce({money('total')}, 0) AS total FROM shop_orders),
v AS (SELECT user_id, {ts('start_time', False)} AS at, session_id, min(referrer) AS referrer FROM sessions GROUP BY ALL),
touched AS (
  SELECT o.id, v.referrer,
         row_number() OVER (PARTITION BY o.id ORDER BY v.at, v.session_id) AS from_first,
         row_number() OVER (PARTITION BY o.id ORDER BY v.at DESC, v.session_id DESC) AS from_last
  FROM o JOIN v ON o.user_id = v.user_id AND v.at <= o.at),
credited AS (
  SELECT total, CASE WHEN f.id IS NULL THEN 'none' ELSE f.referrer END AS f, CASE WHEN l.id IS NULL THEN 'none' ELSE l.referrer END AS l
  FROM o LEFT JOIN touched f ON f.id = o.id AND f.from_first = 1 LEFT JOIN touched l ON l.id = o.id AND l.from_last = 1),
sources AS (SELECT f AS referrer FROM credited UNION SELECT l FROM credited)
SELECT referrer,
       (SELECT count(*) FROM credited WHERE f IS NOT DISTINCT FROM referrer) AS first_touch_orders,
       CAST((SELECT coalesce(sum(total), 0) FROM credited WHERE f IS NOT DISTINCT FROM referrer) AS DECIMAL(18,2)) AS first_touch_revenue,
       (SELECT count(*) FROM credited WHERE l IS NOT DISTINCT FROM referrer) AS last_touch_orders,
       CAST((SELECT coalesce(sum(total), 0) FROM credited WHERE l IS NOT DISTINCT FROM referrer) AS DECIMAL(18,2)) AS last_touch_revenue
FROM sources
"""


def product_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` products each buyer is most likely to want next."""
    t = ShopTables(spark, data_dir)
    return marketing.product_recommendations(cleaning.clean_transactions(t.shop_orders, whole_lines=False), t.products, n)


PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH owned AS (
  SELECT DISTINCT user_id, it.product_id AS p FROM (SELECT user_id, unnest(items) AS it FROM ({CLEAN_ORDERS_SQL}))
  WHERE user_id IS NOT NULL AND it.product_id IS NOT NULL),
pairs AS ({PRODUCT_AFFINITY_SQL}),
linked AS (SELECT product_a AS p, product_b AS q, co_purchase_count AS n FROM pairs UNION ALL SELECT product_b, product_a, co_purchase_count FROM pairs),
scored AS (
  SELECT o.user_id, l.q AS product_id, CAST(sum(l.n) AS BIGINT) AS score
  FROM owned o JOIN linked l ON l.p = o.p JOIN products c ON c.product_id = l.q AND c.is_active AND c.current_stock > 0
  WHERE NOT EXISTS (SELECT 1 FROM owned x WHERE x.user_id = o.user_id AND x.p = l.q)
  GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER) AS rank, product_id, score
FROM scored QUALIFY rank <= 10
"""


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer's scores from 1 to 5 for recency, frequency and spend."""
    return marketing.rfm_scores(customers.user_purchase_stats(ShopTables(spark, data_dir).shop_orders))


def _score_sql(column: str) -> str:
    return f"CAST(ceil(5 * cume_dist() OVER (ORDER BY {column} NULLS FIRST)) AS INTEGER)"


RFM_SCORES_SQL = f"""
SELECT user_id, last_purchase_date, order_count, total_spent, {_score_sql('last_purchase_date')} AS recency_score,
       {_score_sql('order_count')} AS frequency_score, {_score_sql('total_spent')} AS monetary_score
FROM ({USER_PURCHASE_STATS_SQL})
"""


def purchase_propensity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: datetime.datetime = datetime.datetime(2026, 8, 2)
) -> DataFrame:
    """Every user's chance to order in the 30 days from ``cutoff``; how well it did is stored beside it as ``report``."""
    t, target = ShopTables(spark, data_dir), store_for(spark, "purchase_propensity", data_dir, out_dir)
    scores = propensity.purchase_propensity(t.users, t.sessions, t.shop_orders, cutoff).persist()
    version = store.commit_tables(target, {"scores": scores, "report": propensity.propensity_report(scores)})
    scores.unpersist()
    return JobOutput(target, version).read(spark, "scores")
