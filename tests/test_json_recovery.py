"""Raw exports that are damaged or printed over several lines lose no record."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.operators import activity, customers


def test_an_order_exported_twice_is_no_repeat_purchase(spark):
    orders = spark.createDataFrame([("t1", "u1"), ("t1", "u1"), ("t2", "u2"), ("t3", "u2")], "transaction_id string, user_id string")
    users = spark.createDataFrame([("u1", "2026-05-01T00:00:00"), ("u2", "2026-05-02T00:00:00")], "user_id string, registration_date string")
    row = customers.repeat_purchase_rate(orders, users).first()
    assert (row["buyers"], row["repeat_buyers"]) == (2, 1)


def test_small_viewer_counts_are_close(spark):
    sessions = spark.range(300).select(
        F.concat(F.lit("u"), F.col("id") % 100).alias("user_id"), F.array(F.lit("p1")).alias("viewed_products")
    )
    assert abs(activity.approx_product_viewers(sessions).first()["viewers_estimate"] - 100) <= 3
