"""Batch jobs: stored outputs read back, reruns replace, failures leave stores unchanged, merges are idempotent."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import activity, cleaning, customers
from shoplens.plans import activity as visit_queries
from shoplens.plans import jobs
from shoplens.plans import sales as sales_queries
from shoplens.sources import store
from shoplens.sources.tables import ShopTables, conform
from shoplens.testing import multiset_diff, plan_text, spark_rows
from tests.shop_rows import order, table


def same_rows(a, b):
    only_a, only_b = multiset_diff(spark_rows(a), spark_rows(b, a.columns))
    return not only_a and not only_b


def test_shop_batch_writes_cleaned_tables_and_reruns_replace(spark, sf001, scratch):
    first = jobs.run_shop_batch(spark, sf001, scratch)
    again = jobs.run_shop_batch(spark, sf001, scratch)
    assert again.version == first.version + 1
    cleaned_store = os.path.join(scratch, "cleaned")
    stored = store.read_committed(spark, cleaned_store, "shop_orders")
    t = ShopTables(spark, sf001)
    assert same_rows(cleaning.clean_transactions(t.shop_orders), stored)
    report = {r["dataset"]: r for r in again.read(spark, "cleaning_report").collect()}
    assert report["shop_orders"]["clean_rows"] == stored.count()
    assert report["sessions"]["clean_rows"] == store.read_committed(spark, cleaned_store, "sessions").count()


def test_document_load_refuses_duplicate_users_and_keeps_the_old_tables(spark, sf001, scratch, tmp_path):
    good = jobs.load_documents(spark, sf001, scratch)
    dup_dir = tmp_path / "dup"
    dup_dir.mkdir()
    for name in ("categories", "products", "sessions", "shop_orders"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), dup_dir / f"{name}.parquet")
    users = spark.read.parquet(os.path.join(sf001, "users.parquet"))
    users.unionByName(users.limit(1)).write.parquet(str(dup_dir / "users.parquet"))
    with pytest.raises(jobs.DuplicateUsersError):
        jobs.load_documents(spark, str(dup_dir), scratch)
    assert store.latest_version(spark, scratch) == good.version
    stored_users = jobs.stored_document(spark, good, "users")
    assert stored_users.count() == users.count()
    assert "purchase_summary" in stored_users.columns


def test_document_load_serves_user_and_time_reads_with_pruning(spark, sf001, scratch):
    out = jobs.load_documents(spark, sf001, scratch)
    orders = out.read(spark, "shop_orders").where((F.col("order_month") == "2026-07") & (F.col("user_id") == "user_000000007"))
    plan = plan_text(orders)
    assert "PartitionFilters: [isnotnull(order_month" in plan
    assert "EqualTo(user_id,user_000000007)" in plan


def test_export_writes_capped_json_lines_that_read_back_identically(spark, sf001, scratch):
    out = jobs.export_json(spark, sf001, scratch, max_records=700)
    report = {r["table_name"]: r for r in jobs.export_report(spark, out).collect()}
    t = ShopTables(spark, sf001)
    for name in ("categories", "users", "sessions", "shop_orders"):
        assert report[name]["row_count"] == t[name].count()
        assert 0 < report[name]["max_file_rows"] <= 700
        assert same_rows(conform(t[name], name, nested=True), jobs.read_exported(spark, out, name))


def test_ingest_reads_arrays_lines_and_empty_arrays_and_quarantines_one_record(spark, tmp_path, scratch):
    raw = tmp_path / "raw" / "categories"
    raw.mkdir(parents=True)
    # Made-up category records; the third array element has a list where a name belongs.
    (raw / "part-1.json").write_text(
        json.dumps([{"category_id": "cat_000", "name": "Audio"}, {"category_id": "cat_001", "name": "Books"}])
        .replace("}, {", "},{")[:-1]
        + ',{"category_id": "cat_009", "name": ["not", "text"], "subcategories": 5}]\n'
    )
    (raw / "part-2.json").write_text('{"category_id": "cat_002", "name": "Garden"}\n{"category_id": "cat_003"}\n')
    (raw / "part-3.json").write_text("[]\n")
    out, report = jobs.ingest_json(spark, str(tmp_path / "raw"), scratch, datasets=("categories",))
    row = report.collect()[0]
    assert (row["rows_read"], row["rows_quarantined"]) == (5, 1)
    kept = sorted(r["category_id"] for r in out.read(spark, "categories").collect())
    assert kept == ["cat_000", "cat_001", "cat_002", "cat_003"]


def _split(orders):
    ts = F.col("timestamp")
    early = F.coalesce(ts < "2026-08-01", F.lit(False))
    return orders.where(early), orders.where(~early)


def test_upsert_purchase_summary_equals_full_recompute_and_is_idempotent(spark, sf001, scratch):
    t = ShopTables(spark, sf001)
    earlier, batch = _split(t.shop_orders)
    store.commit(customers.users_with_purchase_summary(t.users, customers.user_purchase_stats(earlier)), scratch)
    v1 = jobs.upsert_purchase_summary(spark, scratch, batch, t.users, batch_id="b1")
    v2 = jobs.upsert_purchase_summary(spark, scratch, batch, t.users, batch_id="b1")
    assert v1 == v2
    full = customers.users_with_purchase_summary(t.users, customers.user_purchase_stats(t.shop_orders))
    assert same_rows(full, store.read_committed(spark, scratch))


def test_merge_product_daily_metrics_equals_full_recompute_and_is_idempotent(spark, sf001, scratch):
    t = ShopTables(spark, sf001)
    earlier, batch = _split(t.shop_orders)
    store.commit(activity.product_daily_metrics(t.sessions, earlier), scratch)
    v1 = jobs.merge_product_daily_metrics(spark, scratch, batch, batch_id="b1")
    assert jobs.merge_product_daily_metrics(spark, scratch, batch, batch_id="b1") == v1
    full = activity.product_daily_metrics(t.sessions, t.shop_orders)
    assert same_rows(full, store.read_committed(spark, scratch))


def test_commit_is_invisible_until_recorded(spark, scratch):
    df = table(spark, "shop_orders", [order("t", "u", "2026-07-01T10:00:00", [("p", 1, 1.0)])])
    assert store.latest_version(spark, scratch) is None
    # A version folder without a commit record is what a failed run leaves behind.
    df.write.parquet(store.table_path(scratch, 1, "data"))
    assert store.latest_version(spark, scratch) is None
    assert store.commit(df, scratch) == 2
    assert store.read_committed(spark, scratch).count() == 1


def test_reports_and_document_load_run_on_ingested_json(spark, sf001, scratch):
    exported = jobs.export_json(spark, sf001, os.path.join(scratch, "export"))
    raw = os.path.dirname(store.table_path(exported.store, exported.version, "users"))
    scores = jobs.exports_to_reports(spark, raw, scratch)
    assert same_rows(sales_queries.revenue_by_category(spark, sf001), sales_queries.revenue_by_category(spark, os.path.join(scratch, "tables")))
    t = ShopTables(spark, sf001)
    assert store.read_committed(spark, os.path.join(scratch, "documents"), "shop_orders").count() == t.shop_orders.count()
    purchases, engagement = customers.user_purchase_stats(t.shop_orders), customers.user_engagement(t.sessions)
    assert same_rows(customers.customer_lifetime_value(t.users, purchases, engagement), scores)


def test_keyed_lookups_are_both_stored(spark, sf001, scratch):
    jobs.keyed_lookup_job(spark, sf001, scratch)
    stored = store.read_committed(spark, os.path.join(scratch, "lookups"), "product_metrics_range")
    assert same_rows(visit_queries.product_metrics_range(spark, sf001), stored)
