"""Traffic-source credit, recommendations, buyer scores and propensity on made-up rows, against direct computation."""

from __future__ import annotations

import datetime
import random
from collections import Counter
from itertools import combinations

import pytest

from shoplens.operators import customers, marketing, propensity, toplists
from tests.shop_rows import order, table, visit

DAY = datetime.datetime(2026, 7, 1)


def _at(hours: float) -> str:
    return (DAY + datetime.timedelta(hours=hours)).isoformat()


@pytest.fixture(scope="module")
def shop():
    """Made-up orders and visits; user ``u0`` has a third of both, and some rows repeat or lack a user, time or source."""
    draw = random.Random(11)
    users = [f"u{i}" for i in range(12)]
    who = lambda: "u0" if draw.random() < 0.35 else draw.choice([*users, None])
    when = lambda: draw.choice([_at(draw.randrange(24 * 60)), _at(draw.randrange(24 * 60)), "07/01/2026 10:00"] + [_at(5)] * (draw.random() < 0.1))
    visits = [visit(f"s{i}", who(), when(), 60, "mobile", [], [], "browsed") | {"referrer": draw.choice(["email", "social", "none", None])} for i in range(400)]
    visits += visits[:20] + [visits[0] | {"referrer": "affiliate"}]
    lines = lambda: [(f"p{min(draw.randrange(12), draw.randrange(12))}", 1, 5.0) for _ in range(draw.randrange(1, 5))]
    orders = [order(f"t{i}", who(), when(), lines()) for i in range(150)]
    return visits, orders + orders[:5] + [order("t", "u1", _at(9), [("p1", 1, 5.0)], total=None)]


def _time(text: str | None):
    try:
        return datetime.datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None


def test_credit_goes_to_the_first_and_last_visit_before_each_order(spark, shop):
    visits, orders = shop
    expected = {}
    for o in orders:
        before = [v for v in visits if v["user_id"] == o["user_id"] is not None and _time(v["start_time"]) and _time(o["timestamp"]) and _time(v["start_time"]) <= _time(o["timestamp"])]
        rank = lambda v: (_time(v["start_time"]), v["session_id"])
        for touch, pick in ((0, min), (1, max)):
            source = "none"
            if before:
                chosen = rank(pick(before, key=rank))
                named = [v["referrer"] for v in before if rank(v) == chosen and v["referrer"] is not None]
                source = min(named) if named else None
            row = expected.setdefault(source, [0, 0, 0, 0])
            row[2 * touch] += 1
            row[2 * touch + 1] += o["total"] or 0
    found = marketing.referrer_attribution(table(spark, "shop_orders", orders), table(spark, "sessions", visits)).collect()
    assert {r["referrer"]: [float(x) for x in r[1:]] for r in found} == expected
    assert sum(r["last_touch_orders"] for r in found) == sum(r["first_touch_orders"] for r in found) == len(orders)


def test_recommendations_match_direct_counts_in_any_order(spark, shop):
    orders = shop[1]
    products = [{"product_id": f"p{i}", "is_active": i != 3, "current_stock": 0 if i == 4 else 5} for i in range(12)]
    together, owned = Counter(), {}
    for o in orders:
        ids = [i["product_id"] for i in o["items"]]
        together.update(tuple(sorted(pair)) for pair in combinations(ids, 2) if pair[0] != pair[1])
        owned.setdefault(o["user_id"], set()).update(ids)
    owned.pop(None)
    expected = set()
    for user, own in owned.items():
        scores = {p: sum(together[tuple(sorted((p, q)))] for q in own) for p in (f"p{i}" for i in range(12) if i not in (3, 4)) if p not in own}
        best = sorted((-s, p) for p, s in scores.items() if s)[:3]
        expected |= {(user, rank, p, -s) for rank, (s, p) in enumerate(best, 1)}
    turned = [o | {"items": o["items"][::-1]} for o in orders[::-1]]
    for rows in (orders, turned):
        found = marketing.product_recommendations(table(spark, "shop_orders", rows), table(spark, "products", products), n=3)
        assert {tuple(r) for r in found.collect()} == expected


def test_highest_sums_over_several_blocks_of_links(spark, monkeypatch):
    monkeypatch.setattr(toplists, "LINKS_HELD", 700)
    draw = random.Random(3)
    # Made up: item 1 is in every basket and linked with everything.
    links = {(1, q): 1 + q % 5 for q in range(2, 200)} | {(draw.randrange(2, 200), draw.randrange(1, 200)): draw.randrange(1, 9) for _ in range(2000)}
    baskets = {f"u{u}": {1, *draw.sample(range(2, 200), u % 7)} for u in range(60)}
    rows = spark.createDataFrame([(u, i) for u, items in baskets.items() for i in items], "user_id string, item long")
    found = toplists.highest_sums(rows, spark.createDataFrame([(*k, c) for k, c in links.items()], "item long, other long, count long"), 4)
    best = {u: [] for u in baskets}
    for user, other, score in found.collect():
        best[user].append((-score, other))
    for user, items in baskets.items():
        sums = [(-sum(links.get((i, q), 0) for i in items), q) for q in range(1, 200) if q not in items]
        assert sorted(best[user])[:4] == sorted(s for s in sums if s[0])[:4]
        assert len(best[user]) <= 4 * 4


def test_buyer_scores(spark):
    lines = [("p", 1, 5.0)]
    counts = {"a": 1, "b": 1, "c": 1, "d": 2, "e": 9}
    orders = [order(f"{u}{i}", u, "N/A" if u == "a" else _at(24 * i), lines, total=None if u == "b" else 5.0) for u, n in counts.items() for i in range(n)]
    scores = lambda rows: {r["user_id"]: tuple(r[-3:]) for r in marketing.rfm_scores(customers.user_purchase_stats(table(spark, "shop_orders", rows))).collect()}
    assert scores(orders) == {"a": (1, 3, 3), "b": (3, 3, 1), "c": (3, 3, 3), "d": (4, 4, 4), "e": (5, 5, 5)}
    assert scores([]) == {}


def _propensity(spark, visits, orders, cutoff):
    users = table(spark, "users", [{"user_id": f"u{i}"} for i in range(60)])
    return propensity.purchase_propensity(users, table(spark, "sessions", visits), table(spark, "shop_orders", orders), cutoff)


def test_propensity_learns_only_from_the_past(spark):
    cutoff = DAY + datetime.timedelta(days=60)
    # Made up: every third user visits daily and orders every ten days, the others visit once and hardly order.
    visits = [visit(f"s{u}-{d}", f"u{u}", _at(24 * d), 60, "mobile", [], [], "browsed") for u in range(60) for d in (range(90) if u % 3 == 0 else (u % 60,))]
    orders = [order(f"t{u}-{d}", f"u{u}", _at(24 * d + 1), [("p", 1, 5.0)]) for u in range(60) for d in (range(0, 90, 10) if u % 3 == 0 else (45, 70) if u % 10 == 1 else ())]
    rows = _propensity(spark, visits, orders, cutoff)
    report = propensity.propensity_report(rows).first()
    found = {r["user_id"]: (r["probability"], r["bought"]) for r in rows.collect()}
    pairs = [(a > b) + (a == b) / 2 for a, yes in found.values() if yes for b, no in found.values() if not no]
    assert report["pair_share"] == pytest.approx(sum(pairs) / len(pairs)) and report["pair_share"] > 0.8
    assert report["mean_probability"] == pytest.approx(sum(p for p, _ in found.values()) / 60)
    assert report["share_bought"] == pytest.approx(sum(b for _, b in found.values()) / 60)
    earlier = lambda rows, column: [r for r in rows if _time(r[column]) < cutoff]
    past = _propensity(spark, earlier(visits, "start_time"), earlier(orders, "timestamp"), cutoff).collect()
    assert {r["user_id"]: (r["probability"], r["bought"]) for r in past} == {u: (p, False) for u, (p, _) in found.items()}


def test_propensity_without_any_history(spark):
    rows = _propensity(spark, [], [], DAY).collect()
    assert {r["probability"] for r in rows} == {round(1 / 62, 4)} and len(rows) == 60
