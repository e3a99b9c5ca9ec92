"""Physical plans: no cartesian products, no Python in the hot path, and
filters and column pruning reaching the scans."""

import os

import pytest

from martlet import jobs

PLANNED = ["fct_purchases", "fct_purchases_items", "dim_item", "dim_item_history",
           "rep_category_performance", "co_purchase_pairs", "reconcile_discounted",
           "category_scorecard", "customer_value_summary", "daily_item_sales"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANNED)
def test_no_cartesian_or_python(spark, data_root, job):
    plan = plan_text(getattr(jobs, job)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.dim_customer(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    assert "ReadSchema: struct<time_order_received_utc:string,customer_key:string>" in plan


@pytest.mark.parametrize("job", ["asof_join", "interval_join", "fct_purchases_items", "fct_purchases"])
def test_orders_stay_in_place_to_meet_prices_and_promotions(spark, data_root, job):
    earlier = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # Spark takes every table for a large one
    try:
        plan = plan_text(getattr(jobs, job)(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", earlier)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("job", ["rep_category_performance", "rep_item_performance"])
def test_reports_shuffle_no_order_keys(spark, data_root, job):
    plan = plan_text(getattr(jobs, job)(spark, os.path.join(data_root, "sf0.001")))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("purchase_key" in line for line in shuffles)
