"""Which users will buy soon: a model of past buying, applied to what is known at a cutoff."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import parse_time
from shoplens.functions.times import in_days

DAYS = 30
FEATURES = ["orders", "visits", "sales", "carts", "days_since_order", "days_since_visit"]
#: Probabilities are rounded to this many digits, which also bounds how many different ones there are.
DIGITS = 4


def _within(column: str, start: datetime.datetime, days: int) -> tuple[Column, Column]:
    """The parsed time, and whether it lies in the ``days`` from ``start``; the plain text bounds reach the scan."""
    end, time = start + datetime.timedelta(days=days), parse_time(column, date_only_ok=False)
    bounds = [F.lit(moment.isoformat()).cast("timestamp_ntz") for moment in (start, end)]
    return time, in_days(column, start.date().isoformat(), end.date().isoformat()) & (time >= bounds[0]) & (time < bounds[1])


def buyers(orders: DataFrame, start: datetime.datetime, days: int = DAYS) -> DataFrame:
    """The distinct users who order in the ``days`` from ``start``."""
    return orders.where(_within("timestamp", start, days)[1] & F.col("user_id").isNotNull()).select("user_id").distinct()


def purchase_features(users: DataFrame, sessions: DataFrame, orders: DataFrame, at: datetime.datetime, days: int = DAYS) -> DataFrame:
    """``user_id`` and ``FEATURES`` of every row of ``users``, from the orders and visits that began in the ``days`` before ``at``."""
    start, now = at - datetime.timedelta(days=days), F.lit(at.isoformat()).cast("timestamp_ntz")
    age = lambda time: F.min(F.timestamp_diff("HOUR", time, now)) / 24.0
    (ordered, recent_order), (visited, recent_visit) = (_within(c, start, days) for c in ("timestamp", "start_time"))
    bought = orders.where(recent_order).groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), age(ordered).alias("days_since_order"))
    seen = sessions.where(recent_visit).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("conversion_status") == "converted").alias("sales"),
        F.count_if(F.col("conversion_status") == "abandoned").alias("carts"),
        age(visited).alias("days_since_visit"),
    )
    found = users.select("user_id").join(bought, "user_id", "left").join(seen, "user_id", "left")
    counts = [F.log1p(F.coalesce(c, F.lit(0))).alias(c) for c in FEATURES[:4]]
    return found.select("user_id", *counts, *[F.coalesce(c, F.lit(float(days))).alias(c) for c in FEATURES[4:]])


def purchase_propensity(users: DataFrame, sessions: DataFrame, orders: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """Every user's chance to order in the 30 days from ``cutoff``, and whether they did: ``user_id, probability, bought``.

    A logistic regression learns from the 30 days before the cutoff who of the users ordered, given their activity in
    the 30 days before that, and is applied to the latest activity. Nothing that starts at the cutoff or later is used.
    If all users or none ordered in the learning period, everyone gets that share, moved a little to the middle.
    """
    past = cutoff - datetime.timedelta(days=DAYS)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features").transform
    ordered = lambda start: buyers(orders, start).withColumn("bought", F.lit(True))
    label = F.coalesce("bought", F.lit(False))
    known = purchase_features(users, sessions, orders, past).join(ordered(past), "user_id", "left")
    known = assemble(known.withColumn("label", label.cast("double"))).select("features", "label").persist()
    n, positive = known.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    now = purchase_features(users, sessions, orders, cutoff)
    if 0 < positive < n:
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(known)
        scored = model.transform(assemble(now)).withColumn("probability", vector_to_array("probability")[1])
    else:
        scored = now.withColumn("probability", F.lit((positive + 1) / (n + 2)))
    known.unpersist()
    return scored.join(ordered(cutoff), "user_id", "left").select("user_id", F.round("probability", DIGITS).alias("probability"), label.alias("bought"))


def propensity_report(scores: DataFrame) -> DataFrame:
    """One row on how well probabilities order the users: ``pair_share, mean_probability, share_bought``.

    ``pair_share`` is the share of all pairs of a buyer and another user in which the buyer has the higher probability,
    ties counting half. It is exact: the counts for each different probability, a bounded number, are enough.
    """
    counts = scores.groupBy("probability").agg(F.count_if("bought").alias("yes"), F.count_if(~F.col("bought")).alias("no"))
    below = F.coalesce(F.sum("no").over(Window.orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ordered = counts.withColumn("won", F.col("yes").cast("double") * (below + F.col("no") / 2))
    yes, no = F.sum("yes"), F.sum("no")
    return ordered.agg(
        F.try_divide(F.sum("won"), yes.cast("double") * no).alias("pair_share"),
        F.try_divide(F.sum(F.col("probability") * (F.col("yes") + F.col("no"))), yes + no).alias("mean_probability"),
        F.try_divide(yes, yes + no).alias("share_bought"),
    )
