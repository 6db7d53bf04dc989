"""Cleaning rules for orders and visits, their quarantines, and key checks.

Operators never clean implicitly: callers pass cleaned rows to the reports
that ask for them (affinity, cohorts). Cleaning is row-local, so it runs in
the scan's tasks without a shuffle, and the quarantine of a table is the
complement of its cleaning rule row for row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import MONEY, parse_time
from shoplens.sources.tables import conform


def _size_or_null(c: Column) -> Column:
    """Element count, null for a null collection, whatever the session's sizeOfNull setting."""
    return F.when(c.isNotNull(), F.size(c))


def order_keep_rule() -> Column:
    """True for an order row that cleaning keeps: a non-negative total and at least one line.

    Lines are counted by one of their fields, so that the rule alone never makes a scan read the others.
    """
    return F.coalesce((F.col("total") >= 0) & (_size_or_null(F.col("items.product_id")) >= 1), F.lit(False))


def session_keep_rule() -> Column:
    """True for a visit row that cleaning keeps: a positive duration."""
    return F.coalesce(F.col("duration_seconds") > 0, F.lit(False))


def clean_transactions(orders: DataFrame, whole_lines: bool = True) -> DataFrame:
    """Orders with a usable total and lines, plus ``event_ts``; null discount 0.00, null status ``unknown``.

    ``whole_lines=False`` leaves the line fields in their stored types, for reports that read only some of them.
    """
    kept = conform(orders, "shop_orders", nested=whole_lines).where(order_keep_rule())
    return kept.withColumns(
        {
            "discount": F.coalesce(F.col("discount"), F.lit(0).cast(MONEY)),
            "status": F.coalesce(F.col("status"), F.lit("unknown")),
            "event_ts": parse_time("timestamp"),
        }
    )


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """Visits with a positive duration, plus ``start_ts`` and ``end_ts``; null status ``browsed``."""
    kept = conform(sessions, "sessions", nested=True).where(session_keep_rule())
    return kept.withColumns(
        {
            "conversion_status": F.coalesce(F.col("conversion_status"), F.lit("browsed")),
            "start_ts": parse_time("start_time"),
            "end_ts": parse_time("end_time"),
        }
    )


def transaction_quarantine(orders: DataFrame) -> DataFrame:
    """The order rows cleaning drops, each with the first rule it breaks."""
    reason = (
        F.when(F.col("total").isNull(), "total_null")
        .when(F.col("total") < 0, "total_negative")
        .when(F.col("items").isNull(), "items_null")
        .when(_size_or_null(F.col("items")) < 1, "items_empty")
    )
    return (
        orders.where(~order_keep_rule())
        .select("transaction_id", "user_id", "timestamp", F.col("total").cast(MONEY).alias("total"), reason.alias("reason"))
    )


def session_quarantine(sessions: DataFrame) -> DataFrame:
    """The visit rows cleaning drops, with ``duration_null``, ``duration_zero`` or ``duration_negative``."""
    d = F.col("duration_seconds")
    reason = F.when(d.isNull(), "duration_null").when(d == 0, "duration_zero").otherwise("duration_negative")
    return sessions.where(~session_keep_rule()).select(
        "session_id", "user_id", "start_time", "duration_seconds", reason.alias("reason")
    )


def cleaning_report(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Raw, kept and dropped rows per table, one scan of each table."""

    def one(df: DataFrame, name: str, rule: Column) -> DataFrame:
        counted = df.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(rule).alias("clean_rows"))
        return counted.select(
            F.lit(name).alias("dataset"),
            "raw_rows",
            "clean_rows",
            (F.col("raw_rows") - F.col("clean_rows")).alias("dropped_rows"),
        )

    return one(orders, "shop_orders", order_keep_rule()).unionByName(one(sessions, "sessions", session_keep_rule()))


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "occurrences") -> DataFrame:
    """Keys held by more than one row, with their row counts: a unique-index check.

    The count is partially aggregated in the scan's tasks, so a hot key costs
    one row per task in the shuffle.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def latest_session_versions(sessions: DataFrame) -> DataFrame:
    """One row per ``session_id``: the latest end, then the longest duration, then the smaller status."""
    order = Window.partitionBy("session_id").orderBy(
        parse_time("end_time", date_only_ok=False).desc_nulls_last(),
        F.col("duration_seconds").desc_nulls_last(),
        F.col("conversion_status").asc_nulls_last(),
    )
    ranked = sessions.withColumn("_version_rank", F.row_number().over(order))
    latest = ranked.where(F.col("_version_rank") == 1).drop("_version_rank")
    return conform(latest, "sessions", nested=True)
