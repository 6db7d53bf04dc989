"""Questions of a shop's planners: what a price change did, and how much stock to order."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import MONEY, as_event_time, money_sum, parse_time
from shoplens.functions.times import in_days
from shoplens.operators.activity import distinct_viewed, order_contributions, visit_contributions
from shoplens.operators.catalog import product_price_timeline
from shoplens.session import checkpoint_root

MEASURES = ["views", "purchases", "revenue"]


def price_changes(products: DataFrame) -> DataFrame:
    """``product_id, changed_at, old_price, new_price`` for every period whose price differs from the period before it.

    Periods of zero length, which an entry with the same date follows at once, are no periods.
    """
    periods = product_price_timeline(products).where(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
    before = F.lag("price").over(Window.partitionBy("product_id").orderBy("position"))
    changes = periods.withColumn("old_price", before).where(F.col("price") != F.col("old_price"))
    return changes.select("product_id", F.col("valid_from").alias("changed_at"), "old_price", F.col("price").alias("new_price"))


def price_change_effect(products: DataFrame, sessions: DataFrame, orders: DataFrame, days: int = 14) -> DataFrame:
    """Views, units and revenue of a product in the ``days`` before and after each of its price changes.

    A span that reaches beyond the time for which there are orders has nulls, as its activity is not fully known; a span
    without activity has zeros. Activity is matched to the few changes of its product and added up before it is shuffled.
    """
    changes, span = price_changes(products), F.make_dt_interval(F.lit(days))
    at = as_event_time("changed_at")
    windows = changes.select("product_id", "changed_at", at.alias("_at"), (at - span).alias("_from"), (at + span).alias("_to"))
    activity = visit_contributions(sessions, with_event_time=True).unionByName(order_contributions(orders, with_event_time=True))
    near = activity.join(windows, "product_id").where((F.col("event_time") >= F.col("_from")) & (F.col("event_time") < F.col("_to")))
    is_before = F.col("event_time") < F.col("_at")
    sums = near.groupBy("product_id", "changed_at").agg(
        *[
            (money_sum if measure == "revenue" else F.sum)(F.when(inside, F.col(measure))).alias(f"{measure}_{side}")
            for measure in MEASURES
            for side, inside in (("before", is_before), ("after", ~is_before))
        ]
    )
    time = parse_time("timestamp", date_only_ok=False)
    first, last = orders.agg(F.min(time).cast("string"), F.max(time).cast("string")).first()
    known = {
        "before": F.col("changed_at") - span >= F.lit(first).cast("timestamp_ntz"),
        "after": F.col("changed_at") + span <= F.lit(last).cast("timestamp_ntz"),
    }
    zero = {"views": F.lit(0).cast("long"), "purchases": F.lit(0).cast("long"), "revenue": F.lit(0).cast(MONEY)}
    names = {"views": "views", "purchases": "units", "revenue": "revenue"}
    return changes.join(sums, ["product_id", "changed_at"], "left").select(
        *changes.columns,
        *[
            F.when(known[side], F.coalesce(f"{measure}_{side}", zero[measure])).alias(f"{names[measure]}_{side}")
            for measure in MEASURES
            for side in ("before", "after")
        ],
    )


FORECAST_DAYS = 28
#: Days of the past that a forecast looks at, whole weeks because weekdays differ.
HISTORY_DAYS = 56
#: A product's own sales per view count as much as the whole shop's once it has this many views.
PRIOR_VIEWS = 2000


def _between(column: str, start: datetime.datetime, end: datetime.datetime) -> Column:
    """Whether a time text lies in ``start <= time < end``; its plain text bounds reach the scan."""
    time, bounds = parse_time(column, date_only_ok=False), [F.lit(t.isoformat()).cast("timestamp_ntz") for t in (start, end)]
    return in_days(column, start.date().isoformat(), end.date().isoformat()) & (time >= bounds[0]) & (time < bounds[1])


def units_sold(orders: DataFrame, start: datetime.datetime, end: datetime.datetime) -> DataFrame:
    """``product_id, units`` ordered in ``start <= time < end``. Order rows equal in every column count once."""
    lines = orders.where(_between("timestamp", start, end)).distinct().select(F.explode("items").alias("item"))
    return lines.groupBy(F.col("item.product_id").alias("product_id")).agg(F.coalesce(F.sum("item.quantity"), F.lit(0)).alias("units"))


def sales_forecast(products: DataFrame, sessions: DataFrame, orders: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """``product_id`` and ``forecast_units``: the units each product is expected to sell in the 28 days from ``cutoff``.

    Views are many where sales are few, so a forecast is the product's recent views times its sales per view, which
    are drawn towards the whole shop's the fewer views it has. Only visits and orders from before the cutoff count.
    If the shop is younger than the eight weeks looked at, its first visit or order begins the time they are spread over.
    """
    start = cutoff - datetime.timedelta(days=HISTORY_DAYS)
    recent_visits, recent_orders = sessions.where(_between("start_time", start, cutoff)), orders.where(_between("timestamp", start, cutoff))
    viewed = recent_visits.select(F.explode(distinct_viewed(F.col("viewed_products"))).alias("product_id"))
    views = viewed.groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))
    known = products.select("product_id").join(views, "product_id", "left").join(units_sold(orders, start, cutoff), "product_id", "left")
    known = known.select("product_id", *[F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).alias(c) for c in ("views", "units")])
    checkpoint_root(products.sparkSession)
    known = known.checkpoint()

    times = recent_visits.select(F.col("start_time").alias("time")).unionByName(recent_orders.select(F.col("timestamp").alias("time")))
    first = times.agg(F.min(parse_time("time", date_only_ok=False))).first()[0] or start
    all_views, all_units = known.agg(F.coalesce(F.sum("views"), F.lit(0)), F.coalesce(F.sum("units"), F.lit(0))).first()
    scale = FORECAST_DAYS / max((cutoff - first) / datetime.timedelta(days=1), 1.0)
    per_view = all_units / all_views if all_views else 0.0
    own = (F.col("units") + PRIOR_VIEWS * per_view) / (F.col("views") + PRIOR_VIEWS)
    # Products that sell without being viewed go by their sales.
    expected = F.when(F.col("views") > 0, F.col("views") * own).otherwise(F.col("units").cast("double"))
    return known.select("product_id", (expected * scale).alias("forecast_units"))


def restock_plan(products: DataFrame, sessions: DataFrame, orders: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """One row per product: the forecast for the 28 days from ``cutoff``, what was sold in them, and the units to reorder.

    Active products are filled up to the forecast; others are not reordered.
    """
    sold = units_sold(orders, cutoff, cutoff + datetime.timedelta(days=FORECAST_DAYS)).withColumnRenamed("units", "sold_units")
    forecast = sales_forecast(products, sessions, orders, cutoff)
    missing = F.ceil(F.col("forecast_units") - F.coalesce("current_stock", F.lit(0)))
    return products.join(forecast, "product_id").join(sold, "product_id", "left").select(
        "product_id", "forecast_units", F.coalesce("sold_units", F.lit(0)).cast("long").alias("sold_units"),
        F.col("current_stock").cast("long").alias("current_stock"),
        F.when(F.col("is_active"), F.greatest(missing, F.lit(0))).otherwise(0).cast("long").alias("restock_units"),
    )


def forecast_report(plan: DataFrame) -> DataFrame:
    """One row: units forecast and sold in all, and the sum of all products' errors as a share of the units sold."""
    error = F.sum(F.abs(F.col("forecast_units") - F.col("sold_units")))
    return plan.agg(
        F.sum("forecast_units").alias("forecast_units"), F.sum("sold_units").alias("sold_units"),
        F.try_divide(error, F.sum("sold_units")).alias("error_share"),
    )
