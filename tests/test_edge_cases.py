"""Edge cases of the cleaning, ranking, segmentation, keying and stock rules, on rows made up here."""

from __future__ import annotations

import random
from decimal import Decimal

from shoplens.operators import activity, cleaning, customers, sales
from tests.shop_rows import order, table, visit

D = Decimal


def test_order_cleaning_rules(spark):
    rows = [
        order("ok", "u", "2026-07-01T10:00:00", [("p", 1, 5.0)]),
        order("zero_total", "u", "2026-07-01T10:00:00", [("p", 1, 5.0)], total=0.0),
        order("bad_time", "u", "N/A", [("p", 1, 5.0)]),
        order("impossible_date", "u", "2026-02-30T10:00:00", [("p", 1, 5.0)]),
        order("null_total", "u", "2026-07-01T10:00:00", [("p", 1, 5.0)], total=None),
        order("negative", "u", "2026-07-01T10:00:00", [("p", 1, 5.0)], total=-1.0),
        order("no_items", "u", "2026-07-01T10:00:00", None, total=5.0),
        order("empty_items", "u", "2026-07-01T10:00:00", [], total=5.0),
        dict(order("defaults", "u", "2026-07-01 10:00:00", [("p", 1, 5.0)]), discount=None, status=None),
    ]
    orders_df = table(spark, "shop_orders", rows)
    kept = {r["transaction_id"]: r for r in cleaning.clean_transactions(orders_df).collect()}
    assert set(kept) == {"ok", "zero_total", "bad_time", "impossible_date", "defaults"}
    assert kept["bad_time"]["event_ts"] is None and kept["impossible_date"]["event_ts"] is None
    assert kept["defaults"]["discount"] == D("0.00") and kept["defaults"]["status"] == "unknown"
    assert str(kept["defaults"]["event_ts"]) == "2026-07-01 10:00:00"
    reasons = {r["transaction_id"]: r["reason"] for r in cleaning.transaction_quarantine(orders_df).collect()}
    assert reasons == {
        "null_total": "total_null",
        "negative": "total_negative",
        "no_items": "items_null",
        "empty_items": "items_empty",
    }
    report = {r["dataset"]: r for r in cleaning.cleaning_report(orders_df, table(spark, "sessions", [])).collect()}
    assert (report["shop_orders"]["raw_rows"], report["shop_orders"]["clean_rows"]) == (9, 5)


def test_visit_cleaning_rules(spark):
    rows = [
        visit("keep", "u", "2026-07-01T10:00:00", 10, "mobile", [], [], None),
        visit("zero", "u", "2026-07-01T10:00:00", 0, "mobile", [], [], "browsed"),
        visit("negative", "u", "2026-07-01T10:00:00", -5, "mobile", [], [], "browsed"),
        visit("missing", "u", "2026-07-01T10:00:00", None, "mobile", [], [], "browsed"),
    ]
    sessions = table(spark, "sessions", rows)
    kept = cleaning.clean_sessions(sessions).collect()
    assert [(r["session_id"], r["conversion_status"]) for r in kept] == [("keep", "browsed")]
    reasons = {r["session_id"]: r["reason"] for r in cleaning.session_quarantine(sessions).collect()}
    assert reasons == {"zero": "duration_zero", "negative": "duration_negative", "missing": "duration_null"}


def test_affinity_counts_repeated_lines(spark):
    orders_df = table(spark, "shop_orders", [order("t", "u", "2026-07-01T10:00:00", [("p0", 1, 1.0), ("p0", 1, 1.0), ("p1", 1, 1.0)])])
    pairs = sales.product_affinity(cleaning.clean_transactions(orders_df)).collect()
    assert [(r["product_a"], r["product_b"], r["co_purchase_count"]) for r in pairs] == [("p0", "p1", 2)]


def test_top_products_drop_unknown_after_the_cut(spark):
    orders_df = table(
        spark, "shop_orders", [order("t", "u", "2026-07-01T10:00:00", [("ghost", 9, 1.0), ("p1", 2, 1.0), ("p2", 1, 1.0)])]
    )
    products = table(spark, "products", [{"product_id": "p1", "name": "one"}, {"product_id": "p2", "name": "two"}])
    top = sales.most_purchased_products(sales.transaction_items(orders_df), products, 2).collect()
    assert [r["product_id"] for r in top] == ["p1"]


def test_spend_segment_edges(spark):
    users = table(spark, "users", [{"user_id": u} for u in ("neg", "fifty", "big")])
    orders_df = table(
        spark,
        "shop_orders",
        [
            order("a", "neg", "2026-07-01T10:00:00", [("p", 1, 1.0)], total=-1.0),
            order("b", "fifty", "2026-07-01T10:00:00", [("p", 1, 1.0)], total=50.0),
            order("c", "big", "2026-07-01T10:00:00", [("p", 1, 1.0)], total=100000.0),
        ],
    )
    summary = customers.users_with_purchase_summary(users, customers.user_purchase_stats(orders_df))
    buckets = {r["bucket"]: r["user_count"] for r in customers.spend_buckets(summary).collect()}
    assert buckets == {"100000+": 2, "50": 1}
    tiers = {r["tier"]: r["customers"] for r in customers.spend_tiers(orders_df).collect()}
    assert tiers == {"$0-50": 1, "$50-150": 1, "$150-300": 0, "$300-1000": 0, "$1000+": 1}


def test_engagement_factor_steps(spark):
    users = table(spark, "users", [{"user_id": f"u{n}"} for n in (0, 5, 10, 11)])
    visits = [
        visit(f"s{n}_{i}", f"u{n}", "2026-07-01T10:00:00", 60, "mobile", [], [], "browsed") for n in (5, 10, 11) for i in range(n)
    ]
    sessions = table(spark, "sessions", visits)
    clv = customers.customer_lifetime_value(
        users, customers.user_purchase_stats(table(spark, "shop_orders", [])), customers.user_engagement(sessions)
    )
    factors = {r["user_id"]: r["engagement_factor"] for r in clv.collect()}
    assert factors == {"u0": 1.0, "u5": 1.25, "u10": 1.5, "u11": 1.5}


def test_same_start_keeps_both_rows_until_last_write(spark):
    sessions = table(
        spark,
        "sessions",
        [
            visit("a", "u1", "2026-07-01T10:00:00", 60, "mobile", [], [], "browsed", end="2026-07-01T10:01:00"),
            visit("b", "u1", "2026-07-01T10:00:00", 90, "mobile", [], [], "browsed", end="2026-07-01T10:01:30"),
        ],
    )
    keyed = activity.user_sessions(sessions)
    assert keyed.count() == 2 and keyed.select("row_key").distinct().count() == 1
    kept = activity.latest_per_row_key(keyed).collect()
    assert [r["session_id"] for r in kept] == ["b"]


def _replay(lines, stock, active=True):
    r, out = stock, []
    for q in lines:
        ok = active and q is not None and q <= r
        r = r - q if ok else r
        out.append((ok, r))
    return out


def test_funnel_counts_steps_only_in_order(spark):
    def pages(*types):
        return [{"timestamp": "2026-07-01T10:00:00", "page_type": t} for t in types]

    # Made-up visits: the first reaches listing, product and cart (its checkout came before the cart).
    first = dict(visit("a", "u", "2026-07-01T10:00:00", 60, "mobile", [], [], "browsed"),
                 page_views=pages("product_detail", "category_listing", "product_detail", "checkout", "cart"))
    second = dict(visit("b", "u", "2026-07-01T10:00:00", 60, "mobile", [], [], "browsed"), page_views=pages("home"))
    funnel = activity.visit_funnel_steps(table(spark, "sessions", [first, second])).first()
    assert funnel["visits"] == 2
    assert [funnel[f"reached_{s}"] for s in activity.FUNNEL_STEPS] == [1, 1, 1, 0, 0]
    assert funnel["cart_pct"] == 50.0
