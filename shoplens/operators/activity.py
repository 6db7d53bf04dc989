"""Visit reports and the keyed visit index: conversion, views, carts,
daily product counters, the newest-first session keys and their lookups.

Nested lists are unnested inside the scan's tasks; every count aggregates
partially before its shuffle. The keyed index sorts a user's visits newest
first by construction of ``row_key``, so "a user's latest n" is a prefix read
followed by a top-n, never a sort of the user's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import MONEY, as_event_time, day_key, epoch_millis, money_sum, money_times, parse_time, ratio_half_up, to_money

# 13 nines: start times subtracted from it sort newest first as text.
REVERSE_TIME_BASE = 9999999999999


def _size_or_zero(c: Column) -> Column:
    return F.when(c.isNotNull(), F.size(c)).otherwise(F.lit(0))


def cart_value(cart: Column) -> Column:
    """Exact sum of quantity x price over a cart map; null factors count 0, a null map gives 0.00."""
    total = F.aggregate(
        F.coalesce(F.map_values(cart), F.array()),
        F.lit(0).cast("decimal(28,2)"),
        lambda acc, v: (acc + money_times(v["quantity"], v["price"])).cast("decimal(28,2)"),
    )
    return total.cast(MONEY)


def conversion_by(sessions: DataFrame, key: Column, name: str) -> DataFrame:
    """Per value of ``key``: ``total_sessions``, ``converted_sessions``, ``conversion_rate_pct`` (2 dp)."""
    grouped = sessions.groupBy(key.alias(name)).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if(F.col("conversion_status") == "converted").alias("converted_sessions"),
    )
    return grouped.withColumn(
        "conversion_rate_pct", ratio_half_up("converted_sessions", "total_sessions", 2, scale=100)
    ).orderBy(F.col("conversion_rate_pct").desc_nulls_last(), F.col(name).asc_nulls_first())


def conversion_by_device(sessions: DataFrame) -> DataFrame:
    """Per ``device_type``: ``total_sessions``, ``converted_sessions``, ``conversion_rate_pct`` (2 dp)."""
    return conversion_by(sessions, F.col("device_profile.type"), "device_type")


def conversion_by_referrer(sessions: DataFrame) -> DataFrame:
    """Per ``referrer`` (traffic source): ``total_sessions``, ``converted_sessions``, ``conversion_rate_pct``."""
    return conversion_by(sessions, F.col("referrer"), "referrer")


def conversion_rate_by_device(sessions: DataFrame) -> DataFrame:
    """Per ``device_type``: the unrounded ``conversion_rate`` (100 x converted / total), as charted."""
    return sessions.groupBy(F.col("device_profile.type").alias("device_type")).agg(
        (F.count_if(F.col("conversion_status") == "converted") * 100.0 / F.count(F.lit(1))).alias("conversion_rate")
    )


def distinct_viewed(viewed: Column) -> Column:
    return F.array_distinct(F.filter(viewed, lambda p: p.isNotNull()))


def product_view_counts(sessions: DataFrame) -> DataFrame:
    """Per product id: ``view_count``, the visit rows whose viewed set holds it."""
    return (
        sessions.select(F.explode(distinct_viewed(F.col("viewed_products"))).alias("product_id"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("view_count"))
    )


def most_viewed_products(sessions: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` products by visits viewing them, then named; unknown products drop out after the cut."""
    order = [F.col("view_count").desc(), F.col("product_id").asc()]
    chosen = product_view_counts(sessions).orderBy(*order).limit(n)
    names = products.select("product_id", F.col("name").alias("product_name"))
    return (
        F.broadcast(chosen)
        .join(names, "product_id")
        .select("product_id", "product_name", "view_count")
        .orderBy(*order)
    )


USER_SESSION_COLUMNS = [
    "row_key",
    "user_id",
    "session_id",
    "start_time",
    "end_time",
    "duration_seconds",
    "device_type",
    "referrer",
    "city",
    "state",
    "country",
    "ip_address",
    "conversion_status",
    "cart_item_count",
    "cart_value",
]


def session_row_key(user_id: Column, start_ts: Column) -> Column:
    """``<user>_<13 digits>``: the reversed start in epoch milliseconds, so newer visits sort first."""
    return F.format_string("%s_%013d", user_id, F.lit(REVERSE_TIME_BASE) - epoch_millis(start_ts))


def user_sessions(sessions: DataFrame) -> DataFrame:
    """Flat, keyed visit rows for visits with a user and a valid start; repeats kept."""
    start_ts = parse_time("start_time", date_only_ok=False)
    keyed = sessions.withColumn("_start_ts", start_ts).where(
        F.col("user_id").isNotNull() & F.col("_start_ts").isNotNull()
    )
    return keyed.select(
        session_row_key(F.col("user_id"), F.col("_start_ts")).alias("row_key"),
        "user_id",
        "session_id",
        "start_time",
        "end_time",
        "duration_seconds",
        F.col("device_profile.type").alias("device_type"),
        "referrer",
        F.col("geo_data.city").alias("city"),
        F.col("geo_data.state").alias("state"),
        F.col("geo_data.country").alias("country"),
        F.col("geo_data.ip_address").alias("ip_address"),
        "conversion_status",
        _size_or_zero(F.col("cart_contents")).cast("long").alias("cart_item_count"),
        cart_value(F.col("cart_contents")).alias("cart_value"),
    )


def last_write_order() -> list[Column]:
    """Which of several rows for one key a keyed store ends up holding: latest end, longest, greatest id."""
    return [
        parse_time("end_time", date_only_ok=False).desc_nulls_last(),
        F.col("duration_seconds").desc_nulls_last(),
        F.col("session_id").desc_nulls_last(),
    ]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keeps the first row per key under ``order``, as repeated writes to one key leave the last."""
    ranked = df.withColumn("_write_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("_write_rank") == 1).drop("_write_rank")


def latest_per_row_key(user_session_rows: DataFrame) -> DataFrame:
    """One visit-index row per ``row_key``."""
    return latest_per_key(user_session_rows, ["row_key"], last_write_order()).select(*USER_SESSION_COLUMNS)


def _blank_if_null(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def recent_sessions(index: DataFrame, user_id: str, n: int = 10) -> DataFrame:
    """A user's ``n`` newest visits: a key-prefix read, then a distributed top-n by ``row_key``."""
    mine = index.where(F.col("row_key").startswith(f"{user_id}_") & (F.col("user_id") == user_id))
    newest = mine.orderBy("row_key").limit(n)
    ranked = newest.withColumn("rank", F.row_number().over(Window.orderBy("row_key")).cast("long"))
    return ranked.select(
        "rank",
        "row_key",
        _blank_if_null("session_id"),
        _blank_if_null("start_time"),
        _blank_if_null("device_type"),
        _blank_if_null("conversion_status"),
    ).orderBy("rank")


def recent_sessions_all_users(index: DataFrame, n: int = 10) -> DataFrame:
    """Every user's ``n`` newest visits in one pass.

    The ``rank <= n`` filter over a per-user ranking lets Spark keep only
    ``n`` rows per user in each task before the shuffle, so a heavy user
    costs ``n`` rows per task, not its history.
    """
    ranked = index.withColumn(
        "rank", F.row_number().over(Window.partitionBy("user_id").orderBy("row_key")).cast("long")
    ).where(F.col("rank") <= n)
    return ranked.select(
        "user_id",
        "rank",
        "row_key",
        _blank_if_null("session_id"),
        _blank_if_null("start_time"),
        _blank_if_null("device_type"),
        _blank_if_null("conversion_status"),
    )


METRIC_COLUMNS = ["row_key", "product_id", "date_key", "views", "cart_adds", "purchases", "revenue"]


def visit_contributions(sessions: DataFrame, with_event_time: bool = False) -> DataFrame:
    """Per visit row with a valid start: one view per distinct viewed product, one cart add per cart key.

    ``with_event_time`` adds the start as ``event_time`` for watermarking.
    """
    start_ts = parse_time("start_time", date_only_ok=False)
    events = F.concat(
        F.transform(
            distinct_viewed(F.col("viewed_products")),
            lambda p: F.struct(p.alias("product_id"), F.lit(1).alias("views"), F.lit(0).alias("cart_adds")),
        ),
        F.transform(
            F.coalesce(F.map_keys("cart_contents"), F.array().cast("array<string>")),
            lambda p: F.struct(p.alias("product_id"), F.lit(0).alias("views"), F.lit(1).alias("cart_adds")),
        ),
    )
    return (
        sessions.withColumn("_start_ts", start_ts)
        .where(F.col("_start_ts").isNotNull())
        .select(day_key("_start_ts").alias("date_key"), "_start_ts", F.explode(events).alias("e"))
        .select(
            F.col("e.product_id").alias("product_id"),
            "date_key",
            F.col("e.views").cast("long").alias("views"),
            F.col("e.cart_adds").cast("long").alias("cart_adds"),
            F.lit(0).cast("long").alias("purchases"),
            F.lit(0).cast(MONEY).alias("revenue"),
            *([as_event_time("_start_ts").alias("event_time")] if with_event_time else []),
        )
    )


def order_contributions(orders: DataFrame, with_event_time: bool = False) -> DataFrame:
    """Per order line with a product, on the order's valid day: units bought and line revenue.

    ``with_event_time`` adds the order time as ``event_time`` for watermarking.
    """
    ts = parse_time("timestamp", date_only_ok=False)
    lines = (
        orders.withColumn("_ts", ts)
        .where(F.col("_ts").isNotNull())
        .select(
            day_key("_ts").alias("date_key"),
            "_ts",
            F.inline(F.arrays_zip(F.col("items.product_id"), F.col("items.quantity"), F.col("items.subtotal"))),
        )
    )
    lines = lines.toDF("date_key", "_ts", "product_id", "quantity", "subtotal")
    return lines.where(F.col("product_id").isNotNull()).select(
        "product_id",
        "date_key",
        F.lit(0).cast("long").alias("views"),
        F.lit(0).cast("long").alias("cart_adds"),
        F.coalesce(F.col("quantity"), F.lit(0)).cast("long").alias("purchases"),
        F.coalesce(to_money("subtotal"), F.lit(0).cast(MONEY)).alias("revenue"),
        *([as_event_time("_ts").alias("event_time")] if with_event_time else []),
    )


def sum_metrics(contributions: DataFrame) -> DataFrame:
    """Adds contribution rows up to one row per product and day."""
    summed = contributions.groupBy("product_id", "date_key").agg(
        F.sum("views").cast("long").alias("views"),
        F.sum("cart_adds").cast("long").alias("cart_adds"),
        F.sum("purchases").cast("long").alias("purchases"),
        money_sum("revenue").alias("revenue"),
    )
    return summed.select(F.concat_ws("_", "product_id", "date_key").alias("row_key"), *METRIC_COLUMNS[1:])


def product_daily_metrics(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sparse per product and day: ``views``, ``cart_adds``, ``purchases`` (units), ``revenue``."""
    return sum_metrics(visit_contributions(sessions).unionByName(order_contributions(orders)))


def product_metrics_range(metrics: DataFrame, product_id: str, start: str, end: str) -> DataFrame:
    """One product's daily rows for ``start <= date_key < end``, oldest first."""
    lo, hi = f"{product_id}_{start}", f"{product_id}_{end}"
    rows = metrics.where(
        (F.col("row_key") >= lo)
        & (F.col("row_key") < hi)
        & (F.col("product_id") == product_id)
        & (F.col("date_key") >= start)
        & (F.col("date_key") < end)
    )
    return rows.select("row_key", "views", "cart_adds", "purchases", "revenue").orderBy("row_key")


def product_funnel(metrics: DataFrame) -> DataFrame:
    """Per product over all days: the four measures and ``view_to_cart_pct`` (2 dp, null without views)."""
    totals = metrics.groupBy("product_id").agg(
        F.sum("views").cast("long").alias("views"),
        F.sum("cart_adds").cast("long").alias("cart_adds"),
        F.sum("purchases").cast("long").alias("purchases"),
        money_sum("revenue").alias("revenue"),
    )
    return totals.withColumn("view_to_cart_pct", ratio_half_up("cart_adds", "views", 2, scale=100))


def abandoned_carts(sessions: DataFrame) -> DataFrame:
    """Per user: abandoned visits with a filled cart, the value left in them and the latest such start."""
    abandoned = sessions.where(
        F.col("user_id").isNotNull()
        & (F.col("conversion_status") == "abandoned")
        & (_size_or_zero(F.col("cart_contents")) >= 1)
    )
    return abandoned.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("abandoned_sessions"),
        money_sum(cart_value(F.col("cart_contents"))).alias("abandoned_value"),
        F.max(parse_time("start_time", date_only_ok=False)).alias("last_abandoned_start"),
    )


def session_entry_exit_pages(sessions: DataFrame) -> DataFrame:
    """Per page type: ``views``, visits entering on it (``entries``) and leaving from it (``exits``)."""
    views = sessions.select(
        F.posexplode("page_views.page_type").alias("pos", "page_type"), F.size("page_views").alias("n")
    )
    return views.groupBy("page_type").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(F.col("pos") == 0).alias("entries"),
        F.count_if(F.col("pos") == F.col("n") - 1).alias("exits"),
    )


def page_type_dwell_summary(sessions: DataFrame) -> DataFrame:
    """Per page type over nested views: ``views``, ``total_view_seconds``, ``avg_view_seconds``."""
    views = sessions.select(
        F.inline(F.arrays_zip(F.col("page_views.page_type"), F.col("page_views.view_duration")))
    ).toDF("page_type", "view_duration")
    return views.groupBy("page_type").agg(
        F.count(F.lit(1)).alias("views"),
        F.sum(F.coalesce(F.col("view_duration"), F.lit(0))).cast("long").alias("total_view_seconds"),
        F.avg("view_duration").alias("avg_view_seconds"),
    )


def approx_product_viewers(sessions: DataFrame, sketch_bits: int = 12) -> DataFrame:
    """Per viewed product: ``viewers_estimate``, a HyperLogLog estimate of its distinct visitors.

    Small counts are practically exact, because a sketch starts as a list of what it has seen. Sketches merge map-side, so the shuffle carries one fixed-size sketch per
    product and task whatever the number of visits.
    """
    viewed = sessions.select("user_id", F.explode(distinct_viewed(F.col("viewed_products"))).alias("product_id"))
    return viewed.groupBy("product_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(sketch_bits))).alias("viewers_estimate"))


# The shop's purchase funnel, in order.
FUNNEL_STEPS = ("category_listing", "product_detail", "cart", "checkout", "confirmation")


def funnel_depth(page_types: Column, steps: tuple = FUNNEL_STEPS) -> Column:
    """How many funnel steps a visit's page sequence reaches in order (0 to len(steps)).

    A fold over the visit's views: the next step counts once a view of it
    follows the previous step.
    """
    wanted = F.array(*[F.lit(step) for step in steps])
    return F.aggregate(
        F.coalesce(page_types, F.array().cast("array<string>")),
        F.lit(0),
        lambda depth, page: F.when(
            (depth < len(steps)) & (page == F.element_at(wanted, depth + 1)), depth + 1
        ).otherwise(depth),
    )


def visit_funnel_steps(sessions: DataFrame, steps: tuple = FUNNEL_STEPS) -> DataFrame:
    """Per device type: visits, and visits reaching each funnel step in order, with its share of visits."""
    depth = sessions.select(
        F.col("device_profile.type").alias("device_type"), funnel_depth(F.col("page_views.page_type"), steps).alias("_depth")
    )
    counts = depth.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("visits"),
        *[F.count_if(F.col("_depth") >= i).alias(f"reached_{step}") for i, step in enumerate(steps, start=1)],
    )
    shares = [
        ratio_half_up(f"reached_{step}", "visits", 2, scale=100).alias(f"{step}_pct") for step in steps
    ]
    return counts.select("device_type", "visits", *[f"reached_{step}" for step in steps], *shares).orderBy(
        F.col("device_type").asc_nulls_first()
    )


def product_view_hours(page_views: DataFrame) -> DataFrame:
    """``hour`` (its start, as text), ``seq``, ``timestamp`` and ``product_id`` of every product view with a valid time."""
    hour = F.date_trunc("hour", parse_time("timestamp", date_only_ok=False)).cast("timestamp_ntz").cast("string")
    views = page_views.where((F.col("page_type") == "product_detail") & F.col("product_id").isNotNull())
    return views.select(hour.alias("hour"), "seq", "timestamp", "product_id").where(F.col("hour").isNotNull())


def trending_products(product_views: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products viewed most in each hour: ``hour, rank, product_id, views``.

    Expects the ``hour``, ``seq`` and ``product_id`` of every view. Views with the same ``seq`` count once, and equal
    counts rank by product id.
    """
    counts = product_views.dropDuplicates(["seq"]).groupBy("hour", "product_id").agg(F.count(F.lit(1)).alias("views"))
    order = Window.partitionBy("hour").orderBy(F.col("views").desc(), "product_id")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(F.col("hour").cast("timestamp_ntz").alias("hour"), "rank", "product_id", "views")


def active_users_daily(sessions: DataFrame) -> DataFrame:
    """Per day: distinct users active on it, in the 7 and in the 30 days up to it, and daily over monthly users.

    Days without a visit between the first and the last active one are included. A user who comes back before a span is over
    goes on being counted, so each active day adds the user on that day and takes them off when the span ends or the next
    active day begins. That leaves running sums over days, however many users there are.
    """
    day = parse_time("start_time", date_only_ok=False).cast("date")
    active = sessions.where(F.col("user_id").isNotNull()).select("user_id", day.alias("day")).where(F.col("day").isNotNull()).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    spans = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}
    steps = [F.struct(F.col("day").alias("day"), *[F.lit(1).alias(name) for name in spans])]
    for name, days in spans.items():
        leaves = F.least(F.date_add("day", days), "following")
        steps.append(F.struct(leaves.alias("day"), *[F.lit(-1 if name == other else 0).alias(other) for other in spans]))
    changes = active.withColumn("following", following).select(F.inline(F.array(*steps)))
    changes = changes.groupBy("day").agg(*[F.sum(name).alias(name) for name in spans])
    calendar = active.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    calendar = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counts = calendar.join(changes, "day", "left").select("day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in spans])
    return counts.withColumn("stickiness", F.try_divide("daily_users", "monthly_users"))
