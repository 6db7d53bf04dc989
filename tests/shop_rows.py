"""Small shop tables built inside tests, in the layout the exports use (money as floats).

The rows are made up for the tests.
"""

from __future__ import annotations

from shoplens.sources.tables import conform

RAW_DDL = {
    "categories": "category_id string, name string, "
    "subcategories array<struct<subcategory_id:string,name:string,profit_margin:double>>",
    "products": "product_id string, name string, category_id string, subcategory_id string, base_price double, "
    "current_stock bigint, is_active boolean, price_history array<struct<price:double,date:string>>, "
    "creation_date string",
    "users": "user_id string, geo_data struct<city:string,state:string,country:string>, registration_date string, "
    "last_active string",
    "sessions": "session_id string, user_id string, start_time string, end_time string, duration_seconds bigint, "
    "geo_data struct<city:string,state:string,country:string,ip_address:string>, "
    "device_profile struct<type:string,os:string,browser:string>, viewed_products array<string>, "
    "page_views array<struct<timestamp:string,page_type:string,product_id:string,category_id:string,"
    "view_duration:bigint>>, cart_contents map<string,struct<quantity:bigint,price:double>>, "
    "conversion_status string, referrer string",
    "shop_orders": "transaction_id string, session_id string, user_id string, timestamp string, "
    "items array<struct<product_id:string,quantity:bigint,unit_price:double,subtotal:double>>, subtotal double, "
    "discount double, total double, payment_method string, status string",
    "page_views": "session_id string, user_id string, seq bigint, timestamp string, end_time string, "
    "page_type string, product_id string, category_id string, ip_address string",
    "cart_adds": "session_id string, seq bigint, product_id string, quantity bigint, price double",
    "visit_attributes": "session_id string, device_type string, os string, browser string, referrer string, "
    "paid boolean, payment_method string, discount_rate double",
}


def table(spark, name: str, rows: list[dict]):
    """A dataset from dict rows; missing fields are null."""
    ddl = RAW_DDL[name]
    fields = spark.createDataFrame([], ddl).columns
    df = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], ddl)
    return conform(df, name)


AUTO = object()


def order(tid, user, ts, lines, discount=0.0, total=AUTO, payment="credit_card", status="completed", session=None):
    items = None if lines is None else [
        {"product_id": p, "quantity": q, "unit_price": price, "subtotal": round((q or 0) * price, 2)}
        for p, q, price in lines
    ]
    subtotal = round(sum(i["subtotal"] for i in items), 2) if items else 0.0
    return {
        "transaction_id": tid,
        "session_id": session,
        "user_id": user,
        "timestamp": ts,
        "items": items,
        "subtotal": subtotal,
        "discount": discount,
        "total": round(subtotal - (discount or 0), 2) if total is AUTO else total,
        "payment_method": payment,
        "status": status,
    }


def visit(sid, user, start, seconds, device, viewed, cart, status, end=None):
    return {
        "session_id": sid,
        "user_id": user,
        "start_time": start,
        "end_time": end,
        "duration_seconds": seconds,
        "geo_data": {"city": "Testville", "state": "TS", "country": "US", "ip_address": "192.0.2.1"},
        "device_profile": {"type": device, "os": "iOS", "browser": "Safari"},
        "viewed_products": viewed,
        "page_views": [],
        "cart_contents": {p: {"quantity": q, "price": price} for p, q, price in cart},
        "conversion_status": status,
        "referrer": "direct",
    }


def worked_example(spark) -> dict:
    """Three categories (two named Audio), three products, three users, three orders, three visits."""
    p0, p1, p2 = "prod_00000", "prod_00001", "prod_00002"
    u1, u2, u3 = "user_000000001", "user_000000002", "user_000000003"
    return {
        "categories": table(
            spark,
            "categories",
            [
                {"category_id": "cat_000", "name": "Audio"},
                {"category_id": "cat_001", "name": "Books"},
                {"category_id": "cat_002", "name": "Audio"},
            ],
        ),
        "products": table(
            spark,
            "products",
            [
                {"product_id": p0, "name": "Tiny speaker", "category_id": "cat_000", "base_price": 10.0, "current_stock": 5, "is_active": True},
                {"product_id": p1, "name": "Field guide", "category_id": "cat_001", "base_price": 20.0, "current_stock": 5, "is_active": True},
                {"product_id": p2, "name": "Headphones", "category_id": "cat_002", "base_price": 50.0, "current_stock": 5, "is_active": True},
            ],
        ),
        "users": table(
            spark,
            "users",
            [
                {"user_id": u1, "geo_data": {"city": "A", "state": "AA", "country": "US"}, "registration_date": "2025-11-05T00:00:00"},
                {"user_id": u2, "geo_data": {"city": "B", "state": "BB", "country": "US"}, "registration_date": "2025-11-20T00:00:00"},
                {"user_id": u3, "geo_data": {"city": "C", "state": "CC", "country": "US"}, "registration_date": "2025-12-01T00:00:00"},
            ],
        ),
        "shop_orders": table(
            spark,
            "shop_orders",
            [
                order("txn_1", u1, "2026-03-01T10:10:00", [(p0, 2, 10.0), (p1, 1, 20.0)]),
                order("txn_2", u1, "2026-03-31T09:00:00", [(p0, 1, 10.0), (p1, 1, 20.0), (p2, 2, 50.0)], discount=13.0, payment="paypal"),
                order("txn_3", u2, "2026-04-02T12:00:00", [(p2, 1, 50.0)], payment="paypal"),
            ],
        ),
        "sessions": table(
            spark,
            "sessions",
            [
                visit("s1", u1, "2026-03-01T10:00:00", 600, "mobile", [p0, p1], [(p0, 2, 10.0), (p1, 1, 20.0)], "converted"),
                visit("s2", u1, "2026-03-05T23:59:00", 120, "desktop", [p0], [(p0, 1, 10.0)], "abandoned"),
                visit("s3", u3, "2026-03-01T08:00:00", 30, "mobile", [p0], [], "browsed"),
            ],
        ),
    }
