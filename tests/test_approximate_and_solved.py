"""Queries without reference SQL, checked against brute force or their stated error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import activity, customers
from shoplens.sources.tables import ShopTables
from tests.shop_rows import table


def _cesaro_limit(rows, steps=20000):
    """Average of the distributions after 1..steps moves, by plain repeated multiplication."""
    pages = sorted({r["to_page"] for r in rows} | {r["from_page"] for r in rows if r["from_page"] != "START"})
    index = {p: i for i, p in enumerate(pages)}
    start = np.zeros(len(pages))
    step = np.zeros((len(pages), len(pages)))
    for r in rows:
        if r["from_page"] == "START":
            start[index[r["to_page"]]] += r["probability"]
        else:
            step[index[r["from_page"]], index[r["to_page"]]] += r["probability"]
    for i in range(len(pages)):
        if step[i].sum() == 0:
            step[i] = start
    x, total = start.copy(), np.zeros(len(pages))
    for _ in range(steps):
        x = x @ step
        total += x
    return {p: total[i] / steps for p, i in index.items()}


def test_approximate_viewers_stay_within_the_stated_error(spark, sf001):
    sessions = ShopTables(spark, sf001).sessions
    estimate = {r["product_id"]: r["viewers_estimate"] for r in activity.approx_product_viewers(sessions).collect()}
    exact_rows = (
        sessions.select("user_id", F.explode(activity.distinct_viewed(F.col("viewed_products"))).alias("product_id"))
        .groupBy("product_id")
        .agg(F.countDistinct("user_id").alias("n"))
        .collect()
    )
    exact = {r["product_id"]: r["n"] for r in exact_rows}
    assert set(estimate) == set(exact)
    within_ten = 0
    for product, n in exact.items():
        got = estimate[product]
        if n <= 100:
            assert abs(got - n) <= 3
        assert abs(got - n) <= 0.3 * max(n, 1)
        within_ten += abs(got - n) <= 0.1 * max(n, 1)
    assert within_ten >= 0.95 * len(exact)


def test_lifetime_value_over_many_orders_rounds_once(spark):
    # Made-up buyer with 3 orders averaging 33.33: 33.33 x 3 x 365 / 90 x 1.0 = 405.515 -> 405.52.
    users = table(spark, "users", [{"user_id": "u"}])
    orders = table(
        spark,
        "shop_orders",
        [{"transaction_id": f"t{i}", "user_id": "u", "timestamp": "2026-07-01T00:00:00", "total": t} for i, t in enumerate([33.33, 33.33, 33.34])],
    )
    clv = customers.customer_lifetime_value(
        users, customers.user_purchase_stats(orders), customers.user_engagement(table(spark, "sessions", []))
    ).first()
    assert str(clv["avg_order_value"]) == "33.33"
    assert str(clv["estimated_annual_clv"]) == "405.52"


def test_conversion_rate_rounds_half_up(spark):
    # Made-up visits: 1 of 8 converted is 12.5 %, exactly representable; 1 of 6 is 16.666... -> 16.67.
    rows = [{"session_id": f"s{i}", "referrer": "email", "conversion_status": "converted" if i == 0 else "browsed"} for i in range(8)]
    rows += [{"session_id": f"t{i}", "referrer": "social", "conversion_status": "converted" if i == 0 else "browsed"} for i in range(6)]
    rates = {r["referrer"]: r["conversion_rate_pct"] for r in activity.conversion_by_referrer(table(spark, "sessions", rows)).collect()}
    assert rates == {"email": 12.5, "social": 16.67}
