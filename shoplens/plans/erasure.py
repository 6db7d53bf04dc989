"""Erasing customers from every stored table that holds their data."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.jobs import JobOutput, load_keyed_store, store_for
from shoplens.session import checkpoint_root
from shoplens.sources import store
from shoplens.sources.tables import ShopTables

VISIT_TABLES = ["sessions", "page_views", "cart_adds", "visit_attributes"]
ERASED_TABLES = ["users", "sessions", "shop_orders", "page_views", "cart_adds", "visit_attributes"]


def visits_of(tables: dict[str, DataFrame], user_ids: list[str]) -> DataFrame:
    """The distinct ids of all visits in which a stored row names one of the users."""
    named = [tables[name].where(F.col("user_id").isin(user_ids)).select("session_id") for name in ("sessions", "page_views")]
    return reduce(DataFrame.unionByName, named).distinct()


def without_users(tables: dict[str, DataFrame], visits: DataFrame, user_ids: list[str]) -> dict[str, DataFrame]:
    """The tables without the users, their orders and everything that belongs to their ``visits``.

    Rows of such a visit go whatever user they name. Orders go if they name such a user, or no user and such a visit.
    """
    others = ~F.coalesce(F.col("user_id").isin(user_ids), F.lit(False))
    kept = {name: tables[name].join(visits, "session_id", "left_anti").select(*tables[name].columns) for name in VISIT_TABLES}
    kept["users"] = tables["users"].where(others)
    orders, erased = tables["shop_orders"].where(others), visits.withColumnRenamed("session_id", "erased_id")
    kept["shop_orders"] = orders.join(erased, F.col("user_id").isNull() & (F.col("session_id") == F.col("erased_id")), "left_anti")
    return kept


def index_without_users(index: DataFrame, visits: DataFrame, user_ids: list[str]) -> DataFrame:
    """The stored visit index without the users and their ``visits``; the other rows keep their place, and so the key order."""
    return index.join(F.broadcast(visits), "session_id", "left_anti").where(~F.col("user_id").isin(user_ids)).select(*index.columns)


def erase_users(spark: SparkSession, data_dir: str, out_dir: str, keyed_store: str, user_ids: list[str]) -> JobOutput:
    """Stores the six tables of ``data_dir`` in ``out_dir`` without the users, and a ``report`` of what went.

    ``data_dir`` may be ``out_dir`` itself, to erase further users from what is stored there. The visit index in
    ``keyed_store`` loses the same visits first: as long as the tables still hold them, a run that failed can be repeated
    and finds the same visits again. Earlier versions in the stores are superseded, not deleted; removing them for good is
    left to whoever manages the storage.
    """
    t = ShopTables(spark, data_dir)
    tables = {name: t.as_stored(name) for name in ERASED_TABLES}
    checkpoint_root(spark)
    visits = visits_of(tables, user_ids).checkpoint()

    version = store.latest_version(spark, keyed_store)
    index, counters = (spark.read.parquet(store.table_path(keyed_store, version, name)) for name in ("user_sessions", "product_daily_metrics"))
    store.commit_tables(keyed_store, {"user_sessions": index_without_users(index, visits, user_ids), "product_daily_metrics": counters})

    kept = without_users(tables, visits, user_ids)
    before = reduce(DataFrame.unionByName, [_size(tables[name], name) for name in ERASED_TABLES])
    after = reduce(DataFrame.unionByName, [_size(kept[name], name) for name in ERASED_TABLES])
    report = before.withColumnRenamed("n", "rows_before").join(after.withColumnRenamed("n", "rows_left"), "table_name")
    report = report.select("table_name", "rows_before", (F.col("rows_before") - F.col("rows_left")).alias("rows_erased"), "rows_left")
    version = store.commit_tables(out_dir, kept | {"report": report.coalesce(1)})
    return JobOutput(out_dir, version, [*kept, "report"])


def _size(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")


def erase_users_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, user_ids: tuple[str, ...] = ("user_000000007", "user_000000013")
) -> DataFrame:
    """Erases users from the tables of ``data_dir`` and from a visit index over them; returns the rows erased per table."""
    target = store_for(spark, "erase_users_job", data_dir, out_dir)
    keyed_store = os.path.join(target, "keyed")
    load_keyed_store(spark, data_dir, keyed_store)
    return erase_users(spark, data_dir, os.path.join(target, "tables"), keyed_store, list(user_ids)).read(spark, "report")


_VISITS = """visits AS (
  SELECT session_id FROM sessions WHERE user_id IN ('user_000000007', 'user_000000013')
  UNION SELECT session_id FROM page_views WHERE user_id IN ('user_000000007', 'user_000000013'))"""
_ORDER_GOES = """coalesce(user_id IN ('user_000000007', 'user_000000013'), false)
  OR (user_id IS NULL AND coalesce(session_id IN (FROM visits), false))"""

ERASE_USERS_JOB_SQL = f"""
WITH {_VISITS}, counts AS (
  SELECT 'users' AS table_name, count(*) AS n, count(*) FILTER (user_id IN ('user_000000007', 'user_000000013')) AS gone FROM users
  UNION ALL SELECT 'shop_orders', count(*), count(*) FILTER ({_ORDER_GOES}) FROM shop_orders
  {"".join(f"UNION ALL SELECT '{name}', count(*), count(*) FILTER (session_id IN (FROM visits)) FROM {name} " for name in VISIT_TABLES)})
SELECT table_name, n AS rows_before, gone AS rows_erased, n - gone AS rows_left FROM counts
"""
