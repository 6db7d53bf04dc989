"""Physical plans: what reaches the scan, where aggregation happens, and what never appears."""

from __future__ import annotations

import inspect

import pytest

from shoplens.plans import activity, jobs, sales
from shoplens.sources.tables import ShopTables
from shoplens.testing import plan_text

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def test_keyed_reads_push_key_filters_into_the_scan(spark, sf001, scratch):
    jobs.load_keyed_store(spark, sf001, scratch)
    recent, metrics = jobs.keyed_lookup(spark, scratch, "user_000000007", 10, "prod_00013", "20260701", "20260801")
    recent_plan = plan_text(recent)
    assert "StringStartsWith(row_key,user_000000007_)" in recent_plan
    assert "TakeOrderedAndProject" in recent_plan
    metrics_plan = plan_text(metrics)
    assert "GreaterThanOrEqual(row_key,prod_00013_20260701)" in metrics_plan
    assert "LessThan(row_key,prod_00013_20260801)" in metrics_plan


def test_visit_index_is_shuffled_once_and_by_key_range(spark, sf001):
    plan = plan_text(jobs.visit_index(ShopTables(spark, sf001).sessions), "simple")
    assert "Exchange rangepartitioning(row_key" in plan
    assert plan.count("Exchange ") == 1


def test_newest_visits_per_user_limit_before_the_shuffle(spark, sf001):
    plan = plan_text(activity.recent_sessions_all_users(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_affinity_forms_pairs_without_a_join(spark, sf001):
    plan = plan_text(sales.product_affinity(spark, sf001))
    assert "Join" not in plan
    assert "partial_count" in plan


def test_category_revenue_aggregates_lines_before_joining(spark, sf001):
    plan = plan_text(sales.revenue_by_category(spark, sf001), "simple")
    first_join = plan.index("Join")
    assert plan.find("partial_sum", first_join) > 0


def test_nested_columns_are_pruned(spark, sf001):
    plan = plan_text(activity.conversion_by_device(spark, sf001))
    assert "ReadSchema: struct<device_profile:struct<type:string>,conversion_status:string>" in plan


def test_reports_read_only_the_line_fields_they_use(spark, sf001):
    for query in (sales.product_affinity, sales.category_affinity):
        assert "items:array<struct<product_id:string>>" in plan_text(query(spark, sf001))


def test_lookups_push_user_and_day_bounds_into_the_scan(spark, sf001):
    assert "EqualTo(user_id,user_000000007)" in plan_text(activity.recent_sessions(spark, sf001))
    assert "GreaterThanOrEqual(timestamp,2026-07-01)" in plan_text(sales.find_transactions(spark, sf001))
    assert "GreaterThanOrEqual(start_time,2026-07-01)" in plan_text(activity.product_metrics_range(spark, sf001))
