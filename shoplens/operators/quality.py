"""Data-quality reports: dangling references, visits and orders that disagree, and table counts.

References are counted per distinct id before they meet the target table, so
a user referenced by a tenth of all rows is one row in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import parse_time
from shoplens.operators.cleaning import latest_session_versions


def dangling_references(refs: Column | str, source: DataFrame, target: DataFrame, target_key: str, name: str) -> DataFrame:
    """One row ``check_name, bad_refs, null_refs`` for the references ``refs`` of ``source`` into ``target``."""
    ref = F.col(refs) if isinstance(refs, str) else refs
    per_id = source.select(ref.alias("_ref")).groupBy("_ref").agg(F.count(F.lit(1)).alias("_n"))
    keys = target.select(F.col(target_key).alias("_ref")).distinct().withColumn("_found", F.lit(True))
    matched = per_id.join(keys, "_ref", "left")
    dangling = F.col("_ref").isNotNull() & F.col("_found").isNull()
    return matched.agg(
        F.coalesce(F.sum(F.when(dangling, F.col("_n"))), F.lit(0)).cast("long").alias("bad_refs"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_refs"),
    ).select(F.lit(name).alias("check_name"), "bad_refs", "null_refs")


def referential_integrity_report(
    sessions: DataFrame, orders: DataFrame, users: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Dangling and null references between the shop datasets, one row per kind of reference."""
    lines = orders.select(F.explode("items.product_id").alias("product_id"))
    detail_views = sessions.select(F.explode("page_views").alias("v")).where(
        F.col("v.page_type") == "product_detail"
    ).select(F.col("v.product_id").alias("product_id"))
    checks = [
        dangling_references("user_id", sessions, users, "user_id", "session_user"),
        dangling_references("user_id", orders, users, "user_id", "order_user"),
        dangling_references("session_id", orders, sessions, "session_id", "order_session"),
        dangling_references("product_id", lines, products, "product_id", "line_product"),
        dangling_references("product_id", detail_views, products, "product_id", "view_product"),
        dangling_references("category_id", products, categories, "category_id", "product_category"),
    ]
    report = checks[0]
    for check in checks[1:]:
        report = report.unionByName(check)
    return report


def visit_order_reconciliation(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per ``session_id`` and ``problem`` between a visit and the orders that name it, with their ``order_count``.

    Problems: ``no_order`` (a converted visit without one), ``not_converted`` (an order of another visit),
    ``several_orders``, ``other_user`` (a buyer on none of the visit's rows) and ``other_time`` (not the visit's end).
    Status and end are those of the visit's latest version. Orders of no known visit are left out.
    """
    visits = latest_session_versions(sessions).select(
        "session_id",
        F.coalesce("conversion_status", F.lit("browsed")).alias("status"),
        parse_time("end_time", date_only_ok=False).alias("ended"),
    )
    visitors = sessions.groupBy("session_id").agg(F.collect_set("user_id").alias("visitors"))
    placed = orders.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count_distinct("transaction_id").alias("order_count"),
        F.collect_set("user_id").alias("buyers"),
        F.collect_set(parse_time("timestamp", date_only_ok=False)).alias("times"),
    )
    both = visits.join(visitors, "session_id").join(placed, "session_id", "left")
    converted, ordered = F.col("status") == "converted", F.col("order_count").isNotNull()
    problems = {
        "no_order": converted & ~ordered,
        "not_converted": ~converted & ordered,
        "several_orders": F.col("order_count") > 1,
        "other_user": F.size(F.array_except("buyers", "visitors")) > 0,
        "other_time": F.exists("times", lambda t: t != F.col("ended")),
    }
    named = F.array_compact(F.array(*[F.when(found, name) for name, found in problems.items()]))
    return both.select("session_id", F.explode(named).alias("problem"), F.coalesce("order_count", F.lit(0)).alias("order_count"))


def dataset_summary(tables: dict[str, DataFrame], products: DataFrame) -> DataFrame:
    """Row count per table, plus ``total_stock``: the sum of ``current_stock`` with nulls as 0."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    stock = products.agg(F.coalesce(F.sum("current_stock"), F.lit(0)).cast("long").alias("row_count")).select(
        F.lit("total_stock").alias("table_name"), "row_count"
    )
    summary = parts[0]
    for part in parts[1:] + [stock]:
        summary = summary.unionByName(part)
    return summary
