"""Declared schemas of the shop's datasets.

Every field is nullable. Times stay ISO-8601 text as exported and are parsed
by the operators that need them; money is DECIMAL(18, 2).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

S, L, B, D = StringType(), LongType(), BooleanType(), DoubleType()
MONEY_TYPE = DecimalType(18, 2)


def struct(**fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields.items()])


CATEGORIES = struct(
    category_id=S,
    name=S,
    subcategories=ArrayType(struct(subcategory_id=S, name=S, profit_margin=D)),
)

PRODUCTS = struct(
    product_id=S,
    name=S,
    category_id=S,
    subcategory_id=S,
    base_price=MONEY_TYPE,
    current_stock=L,
    is_active=B,
    price_history=ArrayType(struct(price=MONEY_TYPE, date=S)),
    creation_date=S,
)

USERS = struct(
    user_id=S,
    geo_data=struct(city=S, state=S, country=S),
    registration_date=S,
    last_active=S,
)

PAGE_VIEW = struct(timestamp=S, page_type=S, product_id=S, category_id=S, view_duration=L)
CART_ENTRY = struct(quantity=L, price=MONEY_TYPE)

SESSIONS = struct(
    session_id=S,
    user_id=S,
    start_time=S,
    end_time=S,
    duration_seconds=L,
    geo_data=struct(city=S, state=S, country=S, ip_address=S),
    device_profile=struct(type=S, os=S, browser=S),
    viewed_products=ArrayType(S),
    page_views=ArrayType(PAGE_VIEW),
    cart_contents=MapType(S, CART_ENTRY),
    conversion_status=S,
    referrer=S,
)

ORDER_LINE = struct(product_id=S, quantity=L, unit_price=MONEY_TYPE, subtotal=MONEY_TYPE)

SHOP_ORDERS = struct(
    transaction_id=S,
    session_id=S,
    user_id=S,
    timestamp=S,
    items=ArrayType(ORDER_LINE),
    subtotal=MONEY_TYPE,
    discount=MONEY_TYPE,
    total=MONEY_TYPE,
    payment_method=S,
    status=S,
)

PAGE_VIEWS = struct(
    session_id=S,
    user_id=S,
    seq=L,
    timestamp=S,
    end_time=S,
    page_type=S,
    product_id=S,
    category_id=S,
    ip_address=S,
)

CART_ADDS = struct(session_id=S, seq=L, product_id=S, quantity=L, price=MONEY_TYPE)

VISIT_ATTRIBUTES = struct(
    session_id=S,
    device_type=S,
    os=S,
    browser=S,
    referrer=S,
    paid=B,
    payment_method=S,
    discount_rate=D,
)

TABLES: dict[str, StructType] = {
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "users": USERS,
    "sessions": SESSIONS,
    "shop_orders": SHOP_ORDERS,
    "page_views": PAGE_VIEWS,
    "cart_adds": CART_ADDS,
    "visit_attributes": VISIT_ATTRIBUTES,
}

# The five datasets of the shop's exports, in load order.
EXPORT_TABLES = ("categories", "products", "users", "sessions", "shop_orders")
