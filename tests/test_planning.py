"""Price changes, stock planning, active users and document lookups on small made-up rows."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

from shoplens.operators import activity, planning
from shoplens.plans import lookups
from shoplens.plans.jobs import load_documents
from shoplens.plans.planning import restock_plan_job
from tests.shop_rows import order, table, visit

CUTOFF = datetime.datetime(2026, 8, 4)


def _visit(sid, user, start, viewed=()):
    return visit(sid, user, start, 60, "mobile", list(viewed), [], "browsed")


def test_active_users_count_once_per_span_and_quiet_days_have_a_row(spark):
    rows = [
        _visit("a", "u1", "2026-01-01T10:00:00"), _visit("a", "u1", "2026-01-01T10:00:00"), _visit("b", "u1", "2026-01-03 09:00:00"),
        _visit("c", "u2", "2026-01-03T09:00:00"), _visit("d", "u2", "2026-02-05T09:00:00"), _visit("e", None, "2026-03-05T09:00:00"), _visit("f", "u3", "soon"),
    ]
    days = {r["day"]: r for r in activity.active_users_daily(table(spark, "sessions", rows)).collect()}
    assert len(days) == 36
    counts = lambda day: tuple(days[day])[1:]
    assert counts(datetime.date(2026, 1, 1)) == (1, 1, 1, 1.0)
    assert counts(datetime.date(2026, 1, 2)) == (0, 1, 1, 0.0)
    assert counts(datetime.date(2026, 1, 3)) == (2, 2, 2, 1.0)
    assert counts(datetime.date(2026, 1, 9)) == (0, 2, 2, 0.0)
    assert counts(datetime.date(2026, 1, 10)) == (0, 0, 2, 0.0)
    assert counts(datetime.date(2026, 2, 2)) == (0, 0, 0, None)
    assert counts(datetime.date(2026, 2, 5)) == (1, 1, 1, 1.0)
    assert activity.active_users_daily(table(spark, "sessions", [])).count() == 0


def test_price_change_windows_meet_at_the_change_and_unknown_time_is_null(spark):
    history = [{"price": 9.0, "date": "2026-02-01T12:00:00"}, {"price": 8.0, "date": "2026-01-01T00:00:00"}, {"price": 9.0, "date": "2026-02-20T00:00:00"}]
    products = table(spark, "products", [{"product_id": "p", "price_history": history}, {"product_id": "q", "price_history": history[:1]}])
    visits = table(spark, "sessions", [_visit("a", "u", "2026-02-01T11:59:59", ["p", "p"]), _visit("b", "u", "2026-02-01T12:00:00", ["p"]), _visit("c", "u", "2026-02-03T12:00:00", ["p"])])
    orders = [order("o1", "u", "2026-01-20T00:00:00", [("q", 1, 5.0)]), order("o2", "u", "2026-01-31T12:00:00", [("p", 3, 8.0)]), order("o3", "u", "2026-02-02T00:00:00", [("p", 2, 9.0)])]
    result = planning.price_change_effect(products, visits, table(spark, "shop_orders", orders), days=2).collect()
    moment = datetime.datetime(2026, 2, 1, 12)
    assert [tuple(r) for r in result] == [("p", moment, Decimal("8.00"), Decimal("9.00"), 1, None, 3, None, Decimal("24.00"), None)]


def test_forecast_ignores_what_comes_after_the_cutoff(spark):
    products = table(spark, "products", [{"product_id": p, "current_stock": s, "is_active": a} for p, s, a in [("p", 1, True), ("q", 0, False), ("r", None, True), ("s", 4, True)]])
    past = [_visit(f"v{i}", "u", f"2026-07-{i + 1:02d}T00:00:00", ["p", "q"] if i % 2 else ["p"]) for i in range(30)]
    orders = [order(f"o{i}", "u", f"2026-07-{i + 1:02d}T00:00:00", [("p", 2, 5.0), ("r", 1, 5.0)]) for i in range(30)]
    later = [order("n", "u", "2026-08-10T00:00:00", [("s", 7, 5.0), ("s", None, 5.0)])]
    plan = lambda o, v: {r["product_id"]: r for r in planning.restock_plan(products, table(spark, "sessions", v), table(spark, "shop_orders", o), CUTOFF).collect()}
    now = plan(orders + later + later, past + [_visit("n", "u", "2026-08-04T00:00:00", ["s"])])
    then = plan(orders, past)
    assert {p: r["forecast_units"] for p, r in now.items()} == {p: r["forecast_units"] for p, r in then.items()}
    assert (now["s"]["sold_units"], then["s"]["sold_units"]) == (7, 0)
    assert now["p"]["forecast_units"] > now["q"]["forecast_units"] > 0 and now["s"]["forecast_units"] == 0
    assert now["q"]["restock_units"] == 0 and now["s"]["restock_units"] == 0
    assert now["r"]["restock_units"] == -int(-now["r"]["forecast_units"] // 1) > 0
    assert all(r["forecast_units"] == 0 for r in plan([], []).values())


def test_forecast_error_is_small_on_a_large_shop(spark, data_root, scratch):
    restock_plan_job(spark, os.path.join(data_root, "sf0.1"), scratch)
    report = spark.read.parquet(os.path.join(scratch, "v0000000001", "report")).first()
    assert report["error_share"] < 0.35


def test_product_lookups_open_only_files_with_the_product(spark, sf001, scratch):
    documents = load_documents(spark, sf001, os.path.join(scratch, "documents"))
    lookups.index_documents(spark, documents, os.path.join(scratch, "index"))
    find = lookups.DocumentLookups.open(spark, documents.store, os.path.join(scratch, "index"))
    orders = documents.read(spark, "shop_orders")
    lines = orders.selectExpr("explode(items.product_id) AS p", "_metadata.file_path AS f").distinct().groupBy("p").count()
    rare = lines.where("p IS NOT NULL").orderBy("count", "p").first()
    files = find.files_with("shop_orders", rare["p"])
    assert len(files) == rare["count"] < len(orders.inputFiles())
    found = find.orders_by_product(rare["p"])
    assert found.columns == orders.drop("order_month").columns
    assert found.count() == orders.where(f"array_contains(items.product_id, '{rare['p']}')").count() > 0
    assert find.visits_by_product("no such product").count() == 0
    plan = find.orders_by_time(datetime.datetime(2026, 7, 1), datetime.datetime(2026, 7, 2))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan
