"""Customer queries over a folder of shop tables: purchase and engagement
summaries, lifetime value, spend segments, cohorts and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import cleaning, customers, stats
from shoplens.plans.sqlparts import mean_cents, money, month, ratio, ts
from shoplens.sources.tables import ShopTables


def user_purchase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: order count, total and average spend, latest order time."""
    return customers.user_purchase_stats(ShopTables(spark, data_dir).shop_orders)


USER_PURCHASE_STATS_SQL = f"""
SELECT user_id, count(transaction_id) AS order_count, CAST(sum({money('total')}) AS DECIMAL(18,2)) AS total_spent,
       {mean_cents(f"sum({money('total')})", 'count(total)')} AS avg_order_value,
       max({ts('timestamp')}) AS last_purchase_date
FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id
"""


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor: visit count, average visit length, converted visits."""
    return customers.user_engagement(ShopTables(spark, data_dir).sessions)


USER_ENGAGEMENT_SQL = f"""
SELECT user_id, count(*) AS session_count,
       {ratio('sum(duration_seconds)', 'count(duration_seconds)', 1)} AS avg_session_duration_sec,
       count(*) FILTER (WHERE conversion_status = 'converted') AS converted_sessions
FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id
"""


def _summary(t: ShopTables) -> DataFrame:
    return customers.users_with_purchase_summary(t.users, customers.user_purchase_stats(t.shop_orders))


def users_with_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with an embedded purchase summary."""
    return _summary(ShopTables(spark, data_dir))


USERS_WITH_PURCHASE_SUMMARY_SQL = f"""
WITH s AS ({USER_PURCHASE_STATS_SQL})
SELECT u.user_id, u.geo_data, u.registration_date, u.last_active,
       struct_pack(total_spent := CAST(coalesce(s.total_spent, 0) AS DECIMAL(18,2)),
                   order_count := CAST(coalesce(s.order_count, 0) AS BIGINT),
                   last_purchase_date := s.last_purchase_date) AS purchase_summary
FROM users u LEFT JOIN s ON u.user_id = s.user_id
"""


def _clv(t: ShopTables, **params) -> DataFrame:
    return customers.customer_lifetime_value(
        t.users, customers.user_purchase_stats(t.shop_orders), customers.user_engagement(t.sessions), **params
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's estimated annual value."""
    return _clv(ShopTables(spark, data_dir))


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH s AS ({USER_PURCHASE_STATS_SQL}), e AS ({USER_ENGAGEMENT_SQL}),
j AS (
  SELECT u.user_id, u.registration_date, u.geo_data.city AS city, u.geo_data.state AS state,
         u.geo_data.country AS country, coalesce(s.order_count, 0) AS order_count,
         CAST(coalesce(s.total_spent, 0) AS DECIMAL(18,2)) AS total_spent,
         CAST(coalesce(s.avg_order_value, 0) AS DECIMAL(18,2)) AS avg_order_value, s.last_purchase_date,
         coalesce(e.session_count, 0) AS session_count, e.avg_session_duration_sec,
         coalesce(e.converted_sessions, 0) AS converted_sessions
  FROM users u LEFT JOIN s ON u.user_id = s.user_id LEFT JOIN e ON u.user_id = e.user_id)
SELECT user_id, registration_date, city, state, country, order_count, total_spent, avg_order_value,
       last_purchase_date, session_count, avg_session_duration_sec, converted_sessions,
       order_count * 365.0 / 90.0 AS annualized_orders,
       1.0 + least(session_count / 20.0, 0.5) AS engagement_factor,
       CAST(CAST(sign(nm) * ((2 * abs(nm) + 1800) // 3600) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))
         AS estimated_annual_clv
FROM (SELECT *, CAST(avg_order_value * 100 AS HUGEINT) * order_count * 365 * (20 + least(session_count, 10)) AS nm
      FROM j)
"""


def spend_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All users per spend bucket, with their average order count."""
    return customers.spend_buckets(_summary(ShopTables(spark, data_dir)))


SPEND_BUCKETS_SQL = f"""
WITH u AS ({USERS_WITH_PURCHASE_SUMMARY_SQL})
SELECT CASE WHEN s >= 0 AND s < 50 THEN '0' WHEN s >= 50 AND s < 150 THEN '50' WHEN s >= 150 AND s < 300 THEN '150'
            WHEN s >= 300 AND s < 1000 THEN '300' WHEN s >= 1000 AND s < 100000 THEN '1000' ELSE '100000+' END AS bucket,
       count(*) AS user_count, avg(CAST(c AS DOUBLE)) AS avg_orders
FROM (SELECT purchase_summary.total_spent AS s, purchase_summary.order_count AS c FROM u) GROUP BY 1 ORDER BY 1
"""


def spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per spend tier, every tier shown."""
    return customers.spend_tiers(ShopTables(spark, data_dir).shop_orders)


SPEND_TIERS_SQL = f"""
WITH b AS (SELECT user_id, coalesce(sum({money('total')}), 0) AS spend FROM shop_orders
           WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT CASE WHEN spend < 50 THEN 1 WHEN spend < 150 THEN 2 WHEN spend < 300 THEN 3 WHEN spend < 1000 THEN 4
                  ELSE 5 END AS tier_order FROM b),
tiers(tier_order, tier) AS (VALUES (1, '$0-50'), (2, '$50-150'), (3, '$150-300'), (4, '$300-1000'), (5, '$1000+'))
SELECT CAST(tiers.tier_order AS INTEGER) AS tier_order, tier, count(t.tier_order) AS customers
FROM tiers LEFT JOIN t ON tiers.tier_order = t.tier_order GROUP BY 1, 2 ORDER BY 1
"""


def clv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact minimum, quartiles, maximum and mean of lifetime value over all users."""
    return stats.exact_summary(_clv(ShopTables(spark, data_dir)), "estimated_annual_clv")


CLV_SUMMARY_SQL = f"""
WITH c AS ({CUSTOMER_LIFETIME_VALUE_SQL}),
r AS (SELECT estimated_annual_clv AS v, row_number() OVER (ORDER BY estimated_annual_clv) AS k,
             count(*) OVER () AS n FROM c WHERE estimated_annual_clv IS NOT NULL)
SELECT count(*) AS users, min(v) AS min,
       max(CASE WHEN k = ceil(0.25 * n) THEN v END) AS p25, max(CASE WHEN k = ceil(0.5 * n) THEN v END) AS p50,
       max(CASE WHEN k = ceil(0.75 * n) THEN v END) AS p75, max(v) AS max, CAST(sum(v) AS DOUBLE) / count(*) AS mean
FROM r
"""


def clv_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value summary with sketched quartiles."""
    return stats.approx_summary(_clv(ShopTables(spark, data_dir)), "estimated_annual_clv")


def top_clv_users(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The ``n`` users with the highest lifetime value."""
    return customers.top_clv_users(_clv(ShopTables(spark, data_dir)), n)


TOP_CLV_USERS_SQL = f"""
SELECT user_id, order_count, total_spent, avg_order_value, session_count, avg_session_duration_sec,
       estimated_annual_clv
FROM ({CUSTOMER_LIFETIME_VALUE_SQL}) ORDER BY estimated_annual_clv DESC, user_id LIMIT 15
"""


def top_spenders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` known users who spent most."""
    t = ShopTables(spark, data_dir)
    return customers.top_spenders(t.users, t.shop_orders, n)


TOP_SPENDERS_SQL = f"""
WITH s AS (SELECT user_id, count(transaction_id) AS order_count,
                  CAST(sum({money('total')}) AS DECIMAL(18,2)) AS total_spent
           FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT s.user_id, u.geo_data.city AS city, u.geo_data.state AS state, u.geo_data.country AS country,
       s.order_count, s.total_spent
FROM s JOIN users u ON s.user_id = u.user_id ORDER BY total_spent DESC NULLS LAST, user_id LIMIT 10
"""


def cohort_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity and revenue per registration-month cohort and order month, over cleaned orders."""
    t = ShopTables(spark, data_dir)
    return customers.cohort_analysis(cleaning.clean_transactions(t.shop_orders, whole_lines=False), t.users)


COHORT_ANALYSIS_SQL = f"""
WITH o AS (SELECT user_id, {money('total')} AS total, {month('timestamp')} AS txn_month FROM shop_orders
           WHERE total IS NOT NULL AND total >= 0 AND items IS NOT NULL AND len(items) >= 1)
SELECT {month('u.registration_date')} AS reg_month, o.txn_month, count(DISTINCT o.user_id) AS active_users,
       CAST(sum(o.total) AS DECIMAL(18,2)) AS cohort_revenue, {mean_cents('sum(o.total)', 'count(*)')} AS avg_order_value
FROM o JOIN users u ON o.user_id = u.user_id GROUP BY 1, 2 ORDER BY 1, 2
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each registration cohort buying in each month."""
    t = ShopTables(spark, data_dir)
    cohorts = customers.cohort_analysis(cleaning.clean_transactions(t.shop_orders, whole_lines=False), t.users)
    return customers.cohort_retention(cohorts, t.users)


COHORT_RETENTION_SQL = f"""
WITH c AS ({COHORT_ANALYSIS_SQL}),
s AS (SELECT {month('registration_date')} AS m, count(*) AS cohort_size FROM users GROUP BY 1)
SELECT c.reg_month, c.txn_month, c.active_users, coalesce(s.cohort_size, 0) AS cohort_size,
       {ratio('c.active_users', 's.cohort_size', 2, 100)} AS retention_pct
FROM c LEFT JOIN s ON c.reg_month IS NOT DISTINCT FROM s.m ORDER BY 1, 2
"""


def user_profile_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per user: purchases, engagement and the latest visit's device."""
    t = ShopTables(spark, data_dir)
    return customers.user_profile_360(t.users, _summary(t), customers.user_engagement(t.sessions), t.sessions)


USER_PROFILE_360_SQL = f"""
WITH ps AS ({USERS_WITH_PURCHASE_SUMMARY_SQL}), e AS ({USER_ENGAGEMENT_SQL}),
v AS (SELECT user_id, {ts('start_time', False)} AS st, session_id, device_profile.type AS device_type FROM sessions
      WHERE user_id IS NOT NULL AND {ts('start_time', False)} IS NOT NULL),
l AS (SELECT user_id, st AS last_session_start, device_type AS last_device_type FROM v
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY st DESC, session_id DESC NULLS LAST) = 1)
SELECT u.user_id, u.geo_data.city AS city, u.geo_data.state AS state, u.geo_data.country AS country,
       ps.purchase_summary.order_count AS order_count, ps.purchase_summary.total_spent AS total_spent,
       ps.purchase_summary.last_purchase_date AS last_purchase_date,
       coalesce(e.session_count, 0) AS session_count, coalesce(e.converted_sessions, 0) AS converted_sessions,
       l.last_session_start, l.last_device_type
FROM users u LEFT JOIN ps ON u.user_id = ps.user_id LEFT JOIN e ON u.user_id = e.user_id
LEFT JOIN l ON u.user_id = l.user_id
"""


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each registration cohort's buyers who ordered more than once."""
    t = ShopTables(spark, data_dir)
    return customers.repeat_purchase_rate(t.shop_orders, t.users)


REPEAT_PURCHASE_RATE_SQL = f"""
WITH b AS (SELECT user_id, count(DISTINCT transaction_id) AS orders FROM shop_orders WHERE user_id IS NOT NULL
           GROUP BY user_id HAVING count(transaction_id) > 0),
c AS (SELECT {month('u.registration_date')} AS reg_month, count(*) AS buyers,
             count(*) FILTER (WHERE b.orders >= 2) AS repeat_buyers
      FROM b JOIN users u ON b.user_id = u.user_id GROUP BY 1)
SELECT reg_month, buyers, repeat_buyers, {ratio('repeat_buyers', 'buyers', 2, 100)} AS repeat_rate_pct FROM c ORDER BY 1
"""
