"""Point lookups over orders and visits: by buyer, time range or product.

Each filter is a plain predicate on stored columns, so on a clustered table
(see ``shoplens.sources.store.write_clustered``) the buyer and time filters
reach the Parquet scan and skip row groups; the product filter tests the
nested list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import parse_time, to_money
from shoplens.functions.times import in_days


def find_transactions(
    orders: DataFrame,
    user_id: str | None = None,
    start: str | None = None,
    end: str | None = None,
    product_id: str | None = None,
) -> DataFrame:
    """Orders of a buyer, in ``start <= time < end``, holding a product; absent arguments filter nothing."""
    rows = orders
    if user_id is not None:
        rows = rows.where(F.col("user_id") == user_id)
    if start is not None or end is not None:
        rows = rows.where(in_days("timestamp", start and start[:10], end and end[:10]))
        ts = parse_time("timestamp", date_only_ok=False)
        if start is not None:
            rows = rows.where(ts >= parse_time(F.lit(start), date_only_ok=True))
        if end is not None:
            rows = rows.where(ts < parse_time(F.lit(end), date_only_ok=True))
    if product_id is not None:
        rows = rows.where(F.exists("items", lambda x: x["product_id"] == product_id))
    return rows.select(
        "transaction_id",
        "session_id",
        "user_id",
        "timestamp",
        to_money("total").alias("total"),
        "payment_method",
        "status",
        F.when(F.col("items").isNotNull(), F.size("items")).otherwise(0).cast("long").alias("item_count"),
    )


def find_sessions(sessions: DataFrame, user_id: str | None = None, viewed_product: str | None = None) -> DataFrame:
    """Visits of a visitor, or whose viewed set holds a product; absent arguments filter nothing."""
    rows = sessions
    if user_id is not None:
        rows = rows.where(F.col("user_id") == user_id)
    if viewed_product is not None:
        rows = rows.where(F.coalesce(F.array_contains("viewed_products", viewed_product), F.lit(False)))
    return rows.select("session_id", "user_id", "start_time", "duration_seconds", "conversion_status")
