"""Marketing reports: traffic-source credit, product recommendations and buyer scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import MONEY, parse_time, to_money
from shoplens.operators.sales import product_affinity
from shoplens.operators.stats import value_ranks
from shoplens.operators.toplists import highest_sums

NO_VISIT = "none"


def _known_visits(sessions: DataFrame) -> DataFrame:
    """``user_id, day, at, visit`` of every visit with a user and a valid start, once for each start and session id."""
    starts = sessions.select("user_id", parse_time("start_time", date_only_ok=False).alias("at"), "session_id", "referrer")
    starts = starts.where(F.col("user_id").isNotNull() & F.col("at").isNotNull())
    visits = starts.groupBy("user_id", "at", "session_id").agg(F.min("referrer").alias("referrer"))
    return visits.select("user_id", F.to_date("at").alias("day"), "at", F.struct("at", "session_id", "referrer").alias("visit"))


def _last_visits(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """``orders`` (with ``user_id, day, at``) and their buyer's latest ``visit`` at or before them.

    It is looked for among the visits of the order's day, then in one row for each earlier day, so that a buyer with
    very many visits is spread over as many groups as days.
    """
    none = F.lit(None).cast(visits.schema["visit"].dataType)
    so_far = Window.partitionBy("user_id", "day").orderBy("at", "is_order", "visit").rowsBetween(Window.unboundedPreceding, 0)
    columns = [c for c in orders.columns if c not in ("user_id", "day", "at")]
    events = visits.withColumns({"is_order": F.lit(0), **{c: F.lit(None).cast(orders.schema[c].dataType) for c in columns}})
    events = events.unionByName(orders.withColumns({"is_order": F.lit(1), "visit": none}))
    placed = events.withColumn("same_day", F.last("visit", ignorenulls=True).over(so_far)).where("is_order = 1").drop("visit", "is_order")

    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = visits.select("user_id", "day", "visit").unionByName(orders.select("user_id", "day", none.alias("visit")))
    days = days.groupBy("user_id", "day").agg(F.max("visit").alias("visit"))
    days = days.select("user_id", "day", F.last("visit", ignorenulls=True).over(earlier).alias("before"))
    found = placed.join(days, ["user_id", "day"], "left")
    return found.select("user_id", "at", *columns, F.coalesce("same_day", "before").alias("visit"))


def referrer_attribution(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Orders and revenue per traffic source, credited to the buyer's first visit and to the last one before the order.

    ``referrer, first_touch_orders, first_touch_revenue, last_touch_orders, last_touch_revenue``. Orders without an
    earlier visit, a buyer or a valid time are credited to ``none``; visits without a source are a group of their own.
    Each pair of columns adds up to all orders.
    """
    placed = orders.groupBy("user_id", parse_time("timestamp", date_only_ok=False).alias("at")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce(to_money("total"), F.lit(0).cast(MONEY))).alias("revenue")
    )
    complete = F.col("user_id").isNotNull() & F.col("at").isNotNull()
    visits = _known_visits(sessions)
    last = _last_visits(placed.where(complete).withColumn("day", F.to_date("at")), visits)
    first = visits.groupBy("user_id").agg(F.min("visit").alias("first"))
    touched = last.join(first, "user_id", "left").withColumn("first", F.when(F.col("first.at") <= F.col("at"), F.col("first")))

    def source(visit: str) -> Column:
        return F.when(F.col(visit).isNull(), NO_VISIT).otherwise(F.col(f"{visit}.referrer")).alias("referrer")

    none = placed.where(~complete).select(F.lit(NO_VISIT).alias("referrer"), "orders", "revenue")
    credits = []
    for touch, visit in (("first", "first"), ("last", "visit")):
        credited = touched.select(source(visit), "orders", "revenue").unionByName(none)
        credits.append(credited.select("referrer", F.lit(touch).alias("touch"), "orders", "revenue"))
    of = lambda touch, column: F.coalesce(F.sum(F.when(F.col("touch") == touch, F.col(column))), F.lit(0))
    return credits[0].unionByName(credits[1]).groupBy("referrer").agg(
        *[
            total
            for touch in ("first", "last")
            for total in (
                of(touch, "orders").cast("long").alias(f"{touch}_touch_orders"),
                of(touch, "revenue").cast(MONEY).alias(f"{touch}_touch_revenue"),
            )
        ]
    )


def product_recommendations(clean_orders: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Per buyer the ``n`` products most often bought together with theirs: ``user_id, rank, product_id, score``.

    A product scores the sum of its co-purchase counts with each product the buyer has. Only active products in stock
    that the buyer does not have are recommended; equal scores rank by product id.
    """
    lines = clean_orders.select("user_id", F.explode("items.product_id").alias("product_id"))
    numbers = value_ranks(lines.select("product_id").distinct(), "product_id").select(F.col("value").alias("product_id"), F.col("rank_hi").alias("item"))
    numbers = numbers.checkpoint()
    owned = lines.where(F.col("user_id").isNotNull()).distinct().join(numbers, "product_id").select("user_id", "item")
    pairs = product_affinity(clean_orders).join(numbers.toDF("product_a", "a"), "product_a").join(numbers.toDF("product_b", "b"), "product_b")
    pairs = pairs.select("a", "b", F.col("co_purchase_count").alias("count")).checkpoint()
    both_ways = pairs.toDF("item", "other", "count").unionByName(pairs.toDF("other", "item", "count"))
    sellable = products.where(F.col("is_active") & (F.col("current_stock") > 0)).select("product_id")
    sellable = numbers.join(sellable, "product_id", "left_semi").select(F.col("item").alias("other"))
    scored = highest_sums(owned, both_ways.join(sellable, "other", "left_semi"), n)
    # Numbers follow the order of the ids.
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "other")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.join(numbers.withColumnRenamed("item", "other"), "other").select("user_id", "rank", "product_id", "score")


RFM_SCORES = {"recency_score": "last_purchase_date", "frequency_score": "order_count", "monetary_score": "total_spent"}


def rfm_scores(purchase_stats: DataFrame) -> DataFrame:
    """Every buyer's recency, frequency and monetary scores from 1 to 5.

    A score is five times the share of buyers whose value is at most the buyer's own, rounded up; null counts as the
    lowest value. Ranks come from counts of distinct values over all tasks, not from a sort in one.
    """
    scored, total = purchase_stats.select("user_id", *RFM_SCORES.values()), purchase_stats.count()
    for score, column in RFM_SCORES.items():
        ranks = value_ranks(purchase_stats, column)
        at_most = F.lit(total) - F.col("total") + F.col("rank_hi")
        ranks = ranks.select(F.col("value").alias(column), F.ceil(5 * at_most / F.lit(max(total, 1))).cast("int").alias(score))
        nulls = total - purchase_stats.where(F.col(column).isNotNull()).count()
        scored = scored.join(ranks, column, "left").withColumn(score, F.coalesce(score, F.lit(-(-5 * nulls // max(total, 1)))))
    return scored.select("user_id", *RFM_SCORES.values(), *RFM_SCORES)
