"""Physical plans stay JVM-side, avoid cartesian products and single-task
windows, and prune columns at the scan."""

from __future__ import annotations

import pytest

from verdure.plans import jobs

MODELS = [
    "stage_orders", "stage_events", "shipping_dimension", "order_product_demand", "user_order_totals",
    "budget_vs_sales", "user_purchases", "user_web_analytics", "product_sales", "session_summary",
    "session_action_sequence", "sales_by_state_month", "product_daily_views",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MODELS)
def test_plan_has_no_python_no_cartesian_no_single_partition(spark, small_dir, name):
    fn = getattr(jobs, name)
    df = fn(spark, small_dir)
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in plan, f"{name}: {bad}"


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.user_order_totals(spark, small_dir))
    assert "tracking_id" not in plan and "estimated_delivery_at" not in plan
