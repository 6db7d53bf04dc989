"""The worked example: three orders and three visits with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shoplens.operators import activity, cleaning, customers, sales
from tests.shop_rows import worked_example

D = Decimal


@pytest.fixture(scope="module")
def shop(spark):
    return worked_example(spark)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_affinity(shop):
    pairs = sales.product_affinity(cleaning.clean_transactions(shop["shop_orders"]))
    assert rows(pairs, "product_a", "product_b", "co_purchase_count") == [
        ("prod_00000", "prod_00001", 2),
        ("prod_00000", "prod_00002", 1),
        ("prod_00001", "prod_00002", 1),
    ]


def test_cohorts(shop):
    cohorts = customers.cohort_analysis(cleaning.clean_transactions(shop["shop_orders"]), shop["users"])
    assert rows(cohorts, "reg_month", "txn_month", "active_users", "cohort_revenue", "avg_order_value") == [
        ("2025-11", "2026-03", 1, D("157.00"), D("78.50")),
        ("2025-11", "2026-04", 1, D("50.00"), D("50.00")),
    ]


def test_revenue_by_category_merges_namesakes(shop):
    items = sales.transaction_items(shop["shop_orders"])
    result = sales.revenue_by_category(items, shop["products"], shop["categories"])
    assert rows(result, "category_name", "total_revenue", "units_sold") == [("Audio", D("180.00"), 6), ("Books", D("40.00"), 2)]


def test_revenue_by_category_month(shop):
    items = sales.transaction_items(shop["shop_orders"])
    result = sales.revenue_by_category_month(items, shop["products"], shop["categories"])
    assert rows(result, "category_name", "year_month", "revenue", "units_sold") == [
        ("Audio", "2026-03", D("130.00"), 5),
        ("Books", "2026-03", D("40.00"), 2),
        ("Audio", "2026-04", D("50.00"), 1),
    ]


def test_lifetime_value(shop):
    clv = customers.customer_lifetime_value(
        shop["users"], customers.user_purchase_stats(shop["shop_orders"]), customers.user_engagement(shop["sessions"])
    )
    got = {r["user_id"]: r for r in clv.collect()}
    assert got["user_000000001"]["estimated_annual_clv"] == D("700.39")
    assert got["user_000000002"]["estimated_annual_clv"] == D("202.78")
    assert got["user_000000003"]["estimated_annual_clv"] == D("0.00")
    assert got["user_000000002"]["avg_session_duration_sec"] is None


def test_product_daily_metrics_and_range(shop):
    metrics = activity.product_daily_metrics(shop["sessions"], shop["shop_orders"])
    assert metrics.count() == 7
    p0 = metrics.where("product_id = 'prod_00000'").orderBy("date_key")
    assert rows(p0, "date_key", "views", "cart_adds", "purchases", "revenue") == [
        ("20260301", 2, 1, 2, D("20.00")),
        ("20260305", 1, 1, 0, D("0.00")),
        ("20260331", 0, 0, 1, D("10.00")),
    ]
    window = activity.product_metrics_range(metrics, "prod_00000", "20260301", "20260331")
    assert [r["row_key"] for r in window.collect()] == ["prod_00000_20260301", "prod_00000_20260305"]


def test_conversion_by_device(shop):
    result = activity.conversion_by_device(shop["sessions"])
    assert rows(result, "device_type", "total_sessions", "converted_sessions", "conversion_rate_pct") == [
        ("mobile", 2, 1, 50.0),
        ("desktop", 1, 0, 0.0),
    ]


def test_monthly_revenue(shop):
    assert rows(sales.monthly_revenue(shop["shop_orders"]), "month", "revenue") == [
        ("2026-03", D("157.00")),
        ("2026-04", D("50.00")),
    ]


def test_spend_segments(shop):
    summary = customers.users_with_purchase_summary(shop["users"], customers.user_purchase_stats(shop["shop_orders"]))
    buckets = rows(customers.spend_buckets(summary), "bucket", "user_count", "avg_orders")
    assert sorted(buckets) == sorted([("0", 1, 0.0), ("50", 1, 1.0), ("150", 1, 2.0)])
    tiers = rows(customers.spend_tiers(shop["shop_orders"]), "tier", "customers")
    assert tiers == [("$0-50", 0), ("$50-150", 1), ("$150-300", 1), ("$300-1000", 0), ("$1000+", 0)]


def test_most_purchased_and_viewed(shop):
    items = sales.transaction_items(shop["shop_orders"])
    top = sales.most_purchased_products(items, shop["products"], 10)
    assert rows(top, "product_id", "total_quantity_sold", "total_revenue", "times_purchased") == [
        ("prod_00000", 3, D("30.00"), 2),
        ("prod_00002", 3, D("150.00"), 2),
        ("prod_00001", 2, D("40.00"), 2),
    ]
    viewed = activity.most_viewed_products(shop["sessions"], shop["products"], 10)
    assert rows(viewed, "product_id", "view_count") == [("prod_00000", 3), ("prod_00001", 1)]


def test_recent_sessions_newest_first(shop):
    index = activity.latest_per_row_key(activity.user_sessions(shop["sessions"]))
    recent = activity.recent_sessions(index, "user_000000001", 10)
    assert rows(recent, "rank", "session_id") == [(1, "s2"), (2, "s1")]
    assert "user_000000001_8227640799999" in [r["row_key"] for r in recent.collect()]


def test_category_affinity_merges_namesakes(shop):
    pairs = sales.category_affinity(cleaning.clean_transactions(shop["shop_orders"]), shop["products"], shop["categories"])
    # Order 1: Audio, Books; order 2: Audio, Books, Audio -> Audio before Books three times.
    assert rows(pairs, "category_a", "category_b", "co_purchase_count") == [("Audio", "Books", 3)]
