"""Plan shape: every query stays on the JVM and never forms a Cartesian product."""

from __future__ import annotations

import pytest

from marketlake.plans import jobs

# Jobs that only read (the publishing and model jobs are covered by their own tests).
READ_ONLY = [
    "clean_customers", "clean_geolocation", "clean_order_items", "clean_order_payments", "clean_order_reviews",
    "clean_orders", "clean_products", "clean_sellers", "clean_category_translation", "monthly_revenue", "top_categories", "review_distribution", "top_states",
    "dimension_unique_check", "fact_foreign_key_check", "required_columns_check", "seller_scorecard",
    "category_monthly_revenue", "state_monthly_revenue", "payment_type_mix_monthly", "installment_distribution",
    "delivery_delay_by_state", "seller_customer_state_flows", "freight_share_by_category", "review_score_by_delay",
    "repeat_customers", "customer_cohort_retention", "order_status_funnel", "cumulative_monthly_revenue",
    "category_revenue_growth", "top_customers", "top_products", "seller_customer_distance",
    "estimated_vs_actual_delivery_monthly", "seller_daily_sales", "category_pairs_in_orders",
    "review_response_hours", "seller_delivery_punctuality", "category_review_scores", "source_null_profile", "source_duplicate_summary",
    "orphan_references", "review_id_reuse", "customer_id_conflicts", "payment_item_reconciliation", "zip_centroids",
    "untranslated_categories", "order_latest_state", "customer_snapshot_as_of", "customer_version_gaps",
    "order_customer_as_of", "approx_monthly_buyers", "approx_delivery_hours_quantiles", "approx_top_sellers",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_cartesian_or_python_nodes(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, f"{name}: {found}"
