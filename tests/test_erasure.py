"""Erasing made-up users follows their visits through every table, and can be repeated."""

from __future__ import annotations

import os

import pytest

from shoplens.plans import erasure, jobs
from shoplens.sources import store
from shoplens.testing import plan_text
from tests.shop_rows import order, table, visit

LINES = [("p1", 1, 5.0)]


@pytest.fixture()
def shop(spark, scratch):
    """``u1`` owns ``s1`` (exported twice) and, by one page view only, ``s2``; ``u2`` owns the rest."""
    at = "2026-07-01T10:00:00"
    first = visit("s1", "u1", at, 60, "mobile", ["p1"], [("p1", 1, 5.0)], "converted")
    view = lambda session, user, seq: {"session_id": session, "user_id": user, "seq": seq, "timestamp": at, "end_time": at, "page_type": "home"}
    rows = {
        "users": [{"user_id": "u1"}, {"user_id": "u2"}],
        "sessions": [first, first, visit("s2", "u2", at, 60, "mobile", [], [], "browsed"), visit("s3", "u2", at, 60, "mobile", [], [], "browsed"), visit("s4", None, at, 9, "mobile", [], [], "browsed")],
        "shop_orders": [order("t1", "u1", at, LINES), order("t2", None, at, LINES, session="s1"), order("t3", "u2", at, LINES, session="s1"), order("t4", None, at, LINES), order("t4", None, at, LINES)],
        "page_views": [view("s2", "u1", 1), view("s2", "u2", 2), view("s3", "u2", 3), view("s5", None, 4)],
        "cart_adds": [{"session_id": s, "seq": 1, "product_id": "p1", "quantity": 1} for s in ("s1", "s3", "s3")],
        "visit_attributes": [{"session_id": s} for s in ("s1", "s2", "s3")],
    }
    for name, content in rows.items():
        table(spark, name, content).write.parquet(os.path.join(scratch, "shop", f"{name}.parquet"))
    keyed = os.path.join(scratch, "keyed")
    jobs.load_keyed_store(spark, os.path.join(scratch, "shop"), keyed)
    return os.path.join(scratch, "shop"), os.path.join(scratch, "left"), keyed


def _report(spark, out):
    return {r["table_name"]: tuple(r)[1:] for r in out.read(spark, "report").collect()}


def test_erasure_follows_visits_and_erases_nothing_twice(spark, shop):
    data, left, keyed = shop
    out = erasure.erase_users(spark, data, left, keyed, ["u1"])
    expected = {"users": (2, 1, 1), "sessions": (5, 3, 2), "shop_orders": (5, 2, 3), "page_views": (4, 2, 2), "cart_adds": (3, 1, 2), "visit_attributes": (3, 2, 1)}
    assert _report(spark, out) == expected
    assert sorted(r["transaction_id"] for r in out.read(spark, "shop_orders").collect()) == ["t3", "t4", "t4"]
    assert out.read(spark, "sessions").schema == spark.read.parquet(os.path.join(data, "sessions.parquet")).schema
    index = lambda: [r["session_id"] for r in store.read_committed(spark, keyed, "user_sessions").collect()]
    assert "s1" not in index() and "s2" not in index()
    again = erasure.erase_users(spark, left, left, keyed, ["u1"])
    assert _report(spark, again) == {name: (n, 0, n) for name, (_, _, n) in expected.items()}


def test_failed_erasure_can_be_repeated(spark, shop, monkeypatch):
    data, left, keyed = shop
    commit = store.commit_tables

    def failing(target, tables, **options):
        if target == left:
            raise OSError("made-up failure")
        return commit(target, tables, **options)

    monkeypatch.setattr(store, "commit_tables", failing)
    with pytest.raises(OSError):
        erasure.erase_users(spark, data, left, keyed, ["u1"])
    monkeypatch.undo()
    assert store.latest_version(spark, left) is None
    assert _report(spark, erasure.erase_users(spark, data, left, keyed, ["u1"]))["sessions"] == (5, 3, 2)


def test_erasure_leaves_the_other_rows_of_the_index_in_place(spark, shop):
    _, _, keyed = shop
    index = store.read_committed(spark, keyed, "user_sessions")
    visits = index.where("session_id = 's1'").select("session_id")
    left = erasure.index_without_users(index, visits, ["u1"])
    assert "partitioning(" not in plan_text(left, "simple")
    keys = [r["row_key"] for r in left.collect()]
    assert keys and keys == sorted(keys)
