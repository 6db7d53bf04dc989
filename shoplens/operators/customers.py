"""Per-user aggregates and the reports built on them: purchase summaries,
engagement, lifetime value, spend segments, cohorts and profiles.

Every report aggregates orders and visits to one row per user before joining
users, so the joins are user-by-user and a user holding a tenth of all visits
is reduced to one row per task by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import MONEY, money_mean, money_sum, month_of, parse_time, ratio_half_up, to_money
from shoplens.functions.money import floor_div


def user_purchase_stats(orders: DataFrame) -> DataFrame:
    """Per non-null ``user_id``: ``order_count``, ``total_spent``, ``avg_order_value``, ``last_purchase_date``."""
    total = to_money("total")
    grouped = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("transaction_id").alias("order_count"),
            F.sum(total).alias("_sum"),
            F.count(total).alias("_n"),
            F.max(parse_time("timestamp")).alias("last_purchase_date"),
        )
    )
    return grouped.select(
        "user_id",
        "order_count",
        F.col("_sum").cast(MONEY).alias("total_spent"),
        money_mean("_sum", "_n").alias("avg_order_value"),
        "last_purchase_date",
    )


def user_engagement(sessions: DataFrame) -> DataFrame:
    """Per non-null ``user_id``: ``session_count``, ``avg_session_duration_sec`` (1 dp), ``converted_sessions``."""
    grouped = (
        sessions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("session_count"),
            F.sum("duration_seconds").alias("_sum"),
            F.count("duration_seconds").alias("_n"),
            F.count_if(F.col("conversion_status") == "converted").alias("converted_sessions"),
        )
    )
    return grouped.select(
        "user_id",
        "session_count",
        ratio_half_up("_sum", "_n", 1).alias("avg_session_duration_sec"),
        "converted_sessions",
    )


def purchase_summary_struct(total: Column, count: Column, last: Column) -> Column:
    return F.struct(
        F.coalesce(total, F.lit(0).cast(MONEY)).cast(MONEY).alias("total_spent"),
        F.coalesce(count, F.lit(0)).cast("long").alias("order_count"),
        last.alias("last_purchase_date"),
    )


def users_with_purchase_summary(users: DataFrame, stats: DataFrame) -> DataFrame:
    """Every user with ``purchase_summary{total_spent, order_count, last_purchase_date}``; non-buyers 0, 0, null."""
    joined = users.join(stats.select("user_id", "total_spent", "order_count", "last_purchase_date"), "user_id", "left")
    return joined.select(
        "user_id",
        "geo_data",
        "registration_date",
        "last_active",
        purchase_summary_struct(
            F.col("total_spent"), F.col("order_count"), F.col("last_purchase_date")
        ).alias("purchase_summary"),
    )


def customer_lifetime_value(
    users: DataFrame,
    stats: DataFrame,
    engagement: DataFrame,
    window_days: int = 90,
    horizon_days: int = 365,
    session_scale: int = 20,
    max_boost: float = 0.5,
) -> DataFrame:
    """Each user's estimated annual value: average order x annualised orders x engagement factor.

    ``estimated_annual_clv`` is computed exactly in integer units and rounded
    half up to cents once, at the end.
    """
    joined = (
        users.select(
            "user_id",
            "registration_date",
            F.col("geo_data.city").alias("city"),
            F.col("geo_data.state").alias("state"),
            F.col("geo_data.country").alias("country"),
        )
        .join(stats, "user_id", "left")
        .join(engagement, "user_id", "left")
    )
    filled = joined.withColumns(
        {
            "order_count": F.coalesce("order_count", F.lit(0)).cast("long"),
            "total_spent": F.coalesce("total_spent", F.lit(0).cast(MONEY)).cast(MONEY),
            "avg_order_value": F.coalesce("avg_order_value", F.lit(0).cast(MONEY)).cast(MONEY),
            "session_count": F.coalesce("session_count", F.lit(0)).cast("long"),
            "converted_sessions": F.coalesce("converted_sessions", F.lit(0)).cast("long"),
        }
    )
    boost = F.least(F.col("session_count") / F.lit(float(session_scale)), F.lit(float(max_boost)))
    # The factor in millionths is exact for the scales in use (session counts over 20 have two decimals).
    factor_millionths = (F.lit(1) + boost).cast("decimal(20,6)") * 1000000
    aov_cents = (F.col("avg_order_value") * 100).cast("decimal(38,0)")
    numerator = (aov_cents * F.col("order_count") * F.lit(horizon_days)).cast("decimal(38,0)") * factor_millionths.cast(
        "decimal(20,0)"
    )
    numerator = numerator.cast("decimal(38,0)")
    denominator = F.lit(window_days * 1000000).cast("decimal(38,0)")
    magnitude = floor_div(F.abs(numerator) * 2 + denominator, denominator * 2)
    cents = F.when(numerator < 0, -magnitude).otherwise(magnitude)
    return filled.select(
        "user_id",
        "registration_date",
        "city",
        "state",
        "country",
        "order_count",
        "total_spent",
        "avg_order_value",
        "last_purchase_date",
        "session_count",
        "avg_session_duration_sec",
        "converted_sessions",
        (F.col("order_count") * F.lit(float(horizon_days)) / F.lit(float(window_days))).alias("annualized_orders"),
        (F.lit(1.0) + boost).alias("engagement_factor"),
        (cents.cast("decimal(38,0)") / 100).cast(MONEY).alias("estimated_annual_clv"),
    )


DEFAULT_BUCKET_BOUNDS = (0, 50, 150, 300, 1000, 100000)


def spend_buckets(users_with_summary: DataFrame, bounds: tuple = DEFAULT_BUCKET_BOUNDS) -> DataFrame:
    """All users per spend bucket ``[lo, hi)``: ``bucket`` (lower bound text, or ``<last>+``), ``user_count``, ``avg_orders``."""
    spend = F.col("purchase_summary.total_spent")
    bucket = None
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = (spend >= lo) & (spend < hi)
        bucket = F.when(cond, F.lit(str(lo))) if bucket is None else bucket.when(cond, F.lit(str(lo)))
    bucket = bucket.otherwise(F.lit(f"{bounds[-1]}+"))
    return (
        users_with_summary.groupBy(bucket.alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("user_count"),
            F.avg(F.col("purchase_summary.order_count").cast("double")).alias("avg_orders"),
        )
        .orderBy("bucket")
    )


DEFAULT_TIER_CUTS = (50, 150, 300, 1000)


def tier_labels(cuts: tuple = DEFAULT_TIER_CUTS) -> list[str]:
    """``$0-50, $50-150, ..., $1000+`` for the given cuts."""
    edges = (0, *cuts)
    return [f"${lo}-{hi}" for lo, hi in zip(edges[:-1], edges[1:])] + [f"${cuts[-1]}+"]


def spend_tiers(orders: DataFrame, cuts: tuple = DEFAULT_TIER_CUTS) -> DataFrame:
    """Buyers per spend tier, every tier shown: ``tier_order``, ``tier``, ``customers``."""
    spend = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.coalesce(money_sum(to_money("total")), F.lit(0).cast(MONEY)).alias("spend"))
    )
    order = F.lit(len(cuts) + 1)
    for i, cut in reversed(list(enumerate(cuts, start=1))):
        order = F.when(F.col("spend") < cut, F.lit(i)).otherwise(order)
    labels = tier_labels(cuts)
    counts = spend.agg(
        *[F.count_if(order == i).alias(f"t{i}") for i in range(1, len(labels) + 1)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(i).cast("int").alias("tier_order"), F.lit(label).alias("tier"), F.col(f"t{i}").alias("customers"))
            for i, label in enumerate(labels, start=1)
        ]
    )
    return counts.select(F.inline(rows)).orderBy("tier_order")


def top_clv_users(clv: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` highest lifetime values; ties by ``user_id``."""
    return (
        clv.orderBy(F.col("estimated_annual_clv").desc_nulls_last(), F.col("user_id").asc())
        .limit(n)
        .select(
            "user_id",
            "order_count",
            "total_spent",
            "avg_order_value",
            "session_count",
            "avg_session_duration_sec",
            "estimated_annual_clv",
        )
    )


def top_spenders(users: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` known users who spent most: ``user_id, city, state, country, order_count, total_spent``."""
    per_user = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("transaction_id").alias("order_count"), money_sum(to_money("total")).alias("total_spent"))
    )
    known = per_user.join(
        users.select(
            "user_id",
            F.col("geo_data.city").alias("city"),
            F.col("geo_data.state").alias("state"),
            F.col("geo_data.country").alias("country"),
        ),
        "user_id",
    )
    return (
        known.orderBy(F.col("total_spent").desc_nulls_last(), F.col("user_id").asc())
        .limit(n)
        .select("user_id", "city", "state", "country", "order_count", "total_spent")
    )


def cohort_analysis(clean_orders: DataFrame, users: DataFrame) -> DataFrame:
    """Per registration month and order month: ``active_users``, ``cohort_revenue``, ``avg_order_value``.

    Orders are first reduced to one row per user and order month, so the join
    with users moves one row per active user-month, and the distinct count of
    users becomes a plain count.
    """
    per_user_month = (
        clean_orders.where(F.col("user_id").isNotNull())
        .withColumn("txn_month", month_of(F.col("event_ts")))
        .groupBy("user_id", "txn_month")
        .agg(F.sum("total").alias("_revenue"), F.count(F.lit(1)).alias("_orders"))
    )
    registered = users.select("user_id", month_of(parse_time("registration_date")).alias("reg_month"))
    cohorts = (
        per_user_month.join(registered, "user_id")
        .groupBy("reg_month", "txn_month")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.sum("_revenue").alias("_revenue"),
            F.sum("_orders").alias("_orders"),
        )
    )
    return cohorts.select(
        "reg_month",
        "txn_month",
        "active_users",
        F.col("_revenue").cast(MONEY).alias("cohort_revenue"),
        money_mean("_revenue", "_orders").alias("avg_order_value"),
    ).orderBy(F.col("reg_month").asc_nulls_first(), F.col("txn_month").asc_nulls_first())


def cohort_retention(cohorts: DataFrame, users: DataFrame) -> DataFrame:
    """Each cohort-month of ``cohort_analysis`` with ``cohort_size`` and ``retention_pct`` (2 dp)."""
    sizes = (
        users.select(month_of(parse_time("registration_date")).alias("size_month"))
        .groupBy("size_month")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    joined = cohorts.join(F.broadcast(sizes), cohorts["reg_month"].eqNullSafe(sizes["size_month"]), "left")
    return joined.select(
        "reg_month",
        "txn_month",
        "active_users",
        F.coalesce("cohort_size", F.lit(0)).cast("long").alias("cohort_size"),
        ratio_half_up("active_users", "cohort_size", 2, scale=100).alias("retention_pct"),
    ).orderBy(F.col("reg_month").asc_nulls_first(), F.col("txn_month").asc_nulls_first())


def user_profile_360(
    users: DataFrame, users_with_summary: DataFrame, engagement: DataFrame, sessions: DataFrame
) -> DataFrame:
    """One row per user: location, purchase summary, engagement and the latest visit's device."""
    latest_visit = (
        sessions.where(F.col("user_id").isNotNull())
        .withColumn("start_ts", parse_time("start_time", date_only_ok=False))
        .where(F.col("start_ts").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("start_ts").alias("last_session_start"),
            F.max_by(F.col("device_profile.type"), F.struct("start_ts", "session_id")).alias("last_device_type"),
        )
    )
    summary = users_with_summary.select(
        "user_id",
        F.col("purchase_summary.order_count").alias("order_count"),
        F.col("purchase_summary.total_spent").alias("total_spent"),
        F.col("purchase_summary.last_purchase_date").alias("last_purchase_date"),
    )
    return (
        users.select(
            "user_id",
            F.col("geo_data.city").alias("city"),
            F.col("geo_data.state").alias("state"),
            F.col("geo_data.country").alias("country"),
        )
        .join(summary, "user_id", "left")
        .join(engagement.select("user_id", "session_count", "converted_sessions"), "user_id", "left")
        .join(latest_visit, "user_id", "left")
        .select(
            "user_id",
            "city",
            "state",
            "country",
            "order_count",
            "total_spent",
            "last_purchase_date",
            F.coalesce("session_count", F.lit(0)).cast("long").alias("session_count"),
            F.coalesce("converted_sessions", F.lit(0)).cast("long").alias("converted_sessions"),
            "last_session_start",
            "last_device_type",
        )
    )


def repeat_purchase_rate(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Per registration month: ``buyers``, ``repeat_buyers`` (two or more orders) and ``repeat_rate_pct`` (2 dp).

    An order exported twice counts once. Orders are counted per known user first, so the join moves one row per buyer.
    """
    per_user = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.countDistinct("transaction_id").alias("orders"))
        .where(F.col("orders") > 0)
    )
    registered = users.select("user_id", month_of(parse_time("registration_date")).alias("reg_month"))
    cohorts = per_user.join(registered, "user_id").groupBy("reg_month").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("orders") >= 2).alias("repeat_buyers")
    )
    return cohorts.withColumn("repeat_rate_pct", ratio_half_up("repeat_buyers", "buyers", 2, scale=100)).orderBy(
        F.col("reg_month").asc_nulls_first()
    )
