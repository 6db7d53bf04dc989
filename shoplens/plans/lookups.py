"""Lookups in the stored documents, by user, time, product and category.

The stored tables are laid out so that most lookups open little: orders and visits
lie in month folders, sorted by user, and products by category. Products stand in
lists inside orders and visits, which no order of rows can serve. For them an index
says which files hold a product; a lookup reads the index first and then those files.
"""

from __future__ import annotations

import datetime
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import parse_time
from shoplens.functions.times import in_days
from shoplens.plans.jobs import JobOutput, load_documents, store_for
from shoplens.plans.sqlparts import ts
from shoplens.sources import store

INDEX = "files_by_product"
#: Where each kind of document lists its products, and its layout column.
PRODUCT_LISTS = {"shop_orders": "items.product_id", "sessions": "viewed_products"}
MONTH_COLUMNS = ["order_month", "start_month"]


def index_documents(spark: SparkSession, documents: JobOutput, out_dir: str) -> int:
    """Stores, for each product, the files of ``documents`` that hold orders or visits with it.

    The index notes the version it was made from, and lookups read that version even if a newer one has been loaded since.
    """
    found = []
    for name, products in PRODUCT_LISTS.items():
        file = F.regexp_extract("_metadata.file_path", f"^.*/{name}/(.+)$", 1)
        rows = documents.read(spark, name).select(F.lit(name).alias("table_name"), F.explode(products).alias("product_id"), file.alias("file"))
        found.append(rows.where(F.col("product_id").isNotNull()).distinct())
    index = store.clustered(reduce(DataFrame.unionByName, found), ["table_name", "product_id", "file"])
    return store.commit_tables(out_dir, {INDEX: index}, batch_id=str(documents.version))


@dataclass
class DocumentLookups:
    """Finds stored documents. Every method returns them whole, repeated rows included; ids match as exact text."""

    spark: SparkSession
    documents: JobOutput
    index: JobOutput

    @classmethod
    def open(cls, spark: SparkSession, documents_dir: str, index_dir: str) -> DocumentLookups:
        """The newest indexed version of the documents in ``documents_dir``."""
        newest = store.commit_records(spark, index_dir).orderBy(F.col("version").desc()).first()
        return cls(spark, JobOutput(documents_dir, int(newest["batch_id"])), JobOutput(index_dir, newest["version"]))

    def _stored(self, name: str, condition: Column) -> DataFrame:
        return self.documents.read(self.spark, name).where(condition).drop(*MONTH_COLUMNS)

    def user(self, user_id: str) -> DataFrame:
        return self._stored("users", F.col("user_id") == user_id)

    def orders_by_user(self, user_id: str) -> DataFrame:
        return self._stored("shop_orders", F.col("user_id") == user_id)

    def visits_by_user(self, user_id: str) -> DataFrame:
        return self._stored("sessions", F.col("user_id") == user_id)

    def orders_by_time(self, start: datetime.datetime, end: datetime.datetime) -> DataFrame:
        """Orders with a valid time in ``start <= time < end``; only the months of the range are opened."""
        month, time = F.col("order_month").cast("string"), parse_time("timestamp", date_only_ok=False)
        first, last = (F.lit(moment.isoformat()).cast("timestamp_ntz") for moment in (start, end))
        months = (month >= f"{start:%Y-%m}") & (month <= f"{end:%Y-%m}~")
        return self._stored("shop_orders", months & in_days("timestamp", f"{start:%Y-%m-%d}", f"{end:%Y-%m-%d}") & (time >= first) & (time < last))

    def products_by_category(self, category_id: str) -> DataFrame:
        return self._stored("products", F.col("category_id") == category_id)

    def orders_by_product(self, product_id: str) -> DataFrame:
        """Orders with a line of the product."""
        return self._with_product("shop_orders", product_id)

    def visits_by_product(self, product_id: str) -> DataFrame:
        """Visits in which the product was viewed."""
        return self._with_product("sessions", product_id)

    def files_with(self, name: str, product_id: str) -> list[str]:
        """The files of a stored table that hold the product, at most all of its files."""
        entries = self.index.read(self.spark, INDEX).where((F.col("table_name") == name) & (F.col("product_id") == product_id))
        folder = store.table_path(self.documents.store, self.documents.version, name)
        return [os.path.join(folder, row["file"]) for row in entries.select("file").collect()]

    def _with_product(self, name: str, product_id: str) -> DataFrame:
        schema = self.documents.read(self.spark, name).drop(*MONTH_COLUMNS).schema
        files = self.files_with(name, product_id)
        if not files:
            return self.spark.createDataFrame([], schema)
        listed = F.coalesce(F.array_contains(PRODUCT_LISTS[name], product_id), F.lit(False))
        return self.spark.read.schema(schema).parquet(*files).where(listed)


def document_lookup_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    user_id: str = "user_000000007",
    product_id: str = "prod_00013",
    category_id: str = "cat_003",
    start: datetime.datetime = datetime.datetime(2026, 7, 1),
    end: datetime.datetime = datetime.datetime(2026, 8, 1),
) -> DataFrame:
    """Loads and indexes the documents, then runs every lookup once: ``lookup, document_id, copies``.

    ``copies`` is the number of stored rows with that id that were found.
    """
    target = store_for(spark, "document_lookup_job", data_dir, out_dir)
    documents_dir, index_dir = os.path.join(target, "documents"), os.path.join(target, "index")
    index_documents(spark, load_documents(spark, data_dir, documents_dir), index_dir)
    find = DocumentLookups.open(spark, documents_dir, index_dir)
    found = {
        "user": (find.user(user_id), "user_id"),
        "orders_by_user": (find.orders_by_user(user_id), "transaction_id"),
        "orders_by_time": (find.orders_by_time(start, end), "transaction_id"),
        "orders_by_product": (find.orders_by_product(product_id), "transaction_id"),
        "visits_by_user": (find.visits_by_user(user_id), "session_id"),
        "visits_by_product": (find.visits_by_product(product_id), "session_id"),
        "products_by_category": (find.products_by_category(category_id), "product_id"),
    }
    ids = [rows.select(F.lit(lookup).alias("lookup"), F.col(key).alias("document_id")) for lookup, (rows, key) in found.items()]
    return reduce(DataFrame.unionByName, ids).groupBy("lookup", "document_id").agg(F.count(F.lit(1)).alias("copies"))


DOCUMENT_LOOKUP_JOB_SQL = f"""
SELECT lookup, document_id, count(*) AS copies FROM (
  SELECT 'user' AS lookup, user_id AS document_id FROM users WHERE user_id = 'user_000000007'
  UNION ALL SELECT 'orders_by_user', transaction_id FROM shop_orders WHERE user_id = 'user_000000007'
  UNION ALL SELECT 'orders_by_time', transaction_id FROM shop_orders
    WHERE {ts('timestamp', False)} >= TIMESTAMP '2026-07-01' AND {ts('timestamp', False)} < TIMESTAMP '2026-08-01'
  UNION ALL SELECT 'orders_by_product', transaction_id FROM shop_orders
    WHERE len(list_filter(items, lambda it: it.product_id = 'prod_00013')) > 0
  UNION ALL SELECT 'visits_by_user', session_id FROM sessions WHERE user_id = 'user_000000007'
  UNION ALL SELECT 'visits_by_product', session_id FROM sessions WHERE list_contains(viewed_products, 'prod_00013')
  UNION ALL SELECT 'products_by_category', product_id FROM products WHERE category_id = 'cat_003')
GROUP BY ALL
"""
