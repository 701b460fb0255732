"""Every query with a SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from marketlake.operators import analytics, buyers, cleaning, history, quality, recommend, reports, star, wording
from marketlake.plans import jobs, pipeline
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_rows

# query name -> (SQL, rows are ordered)
CASES = {
    "clean_customers": (cleaning.CLEAN_CUSTOMERS_SQL, False),
    "clean_geolocation": (cleaning.CLEAN_GEOLOCATION_SQL, False),
    "clean_order_items": (cleaning.CLEAN_ORDER_ITEMS_SQL, False),
    "clean_order_payments": (cleaning.CLEAN_ORDER_PAYMENTS_SQL, False),
    "clean_order_reviews": (cleaning.CLEAN_ORDER_REVIEWS_SQL, False),
    "clean_orders": (cleaning.CLEAN_ORDERS_SQL, False),
    "clean_products": (cleaning.CLEAN_PRODUCTS_SQL, False),
    "clean_sellers": (cleaning.CLEAN_SELLERS_SQL, False),
    "clean_category_translation": (cleaning.CLEAN_CATEGORY_TRANSLATION_SQL, False),
    "dim_date": (star.DIM_DATE_SQL, False),
    "dimension_unique_check": (star.DIMENSION_UNIQUE_CHECK_SQL, False),
    "monthly_revenue": (reports.MONTHLY_REVENUE_SQL, True),
    "top_categories": (reports.TOP_CATEGORIES_SQL, True),
    "review_distribution": (reports.REVIEW_DISTRIBUTION_SQL, True),
    "top_states": (reports.TOP_STATES_SQL, True),
    "cumulative_monthly_revenue": (reports.CUMULATIVE_MONTHLY_REVENUE_SQL, True),
    "category_revenue_growth": (reports.CATEGORY_REVENUE_GROWTH_SQL, False),
    "seller_scorecard": (analytics.SELLER_SCORECARD_SQL, False),
    "category_monthly_revenue": (analytics.CATEGORY_MONTHLY_REVENUE_SQL, False),
    "state_monthly_revenue": (analytics.STATE_MONTHLY_REVENUE_SQL, False),
    "payment_type_mix_monthly": (analytics.PAYMENT_TYPE_MIX_MONTHLY_SQL, False),
    "installment_distribution": (analytics.INSTALLMENT_DISTRIBUTION_SQL, False),
    "delivery_delay_by_state": (analytics.DELIVERY_DELAY_BY_STATE_SQL, False),
    "seller_customer_state_flows": (analytics.SELLER_CUSTOMER_STATE_FLOWS_SQL, False),
    "freight_share_by_category": (analytics.FREIGHT_SHARE_BY_CATEGORY_SQL, False),
    "review_score_by_delay": (analytics.REVIEW_SCORE_BY_DELAY_SQL, False),
    "repeat_customers": (analytics.REPEAT_CUSTOMERS_SQL, False),
    "customer_cohort_retention": (analytics.CUSTOMER_COHORT_RETENTION_SQL, False),
    "order_status_funnel": (analytics.ORDER_STATUS_FUNNEL_SQL, False),
    "top_customers": (analytics.TOP_CUSTOMERS_SQL, True),
    "top_products": (analytics.TOP_PRODUCTS_SQL, True),
    "seller_customer_distance": (analytics.SELLER_CUSTOMER_DISTANCE_SQL, False),
    "estimated_vs_actual_delivery_monthly": (analytics.ESTIMATED_VS_ACTUAL_DELIVERY_MONTHLY_SQL, False),
    "seller_daily_sales": (analytics.SELLER_DAILY_SALES_SQL, False),
    "category_pairs_in_orders": (analytics.CATEGORY_PAIRS_IN_ORDERS_SQL, False),
    "review_response_hours": (analytics.REVIEW_RESPONSE_HOURS_SQL, False),
    "seller_delivery_punctuality": (analytics.SELLER_DELIVERY_PUNCTUALITY_SQL, False),
    "category_review_scores": (analytics.CATEGORY_REVIEW_SCORES_SQL, False),
    "customer_rfm_scores": (buyers.CUSTOMER_RFM_SCORES_SQL, False),
    "customer_repeat_interval": (buyers.CUSTOMER_REPEAT_INTERVAL_SQL, False),
    "review_complaint_words": (wording.REVIEW_COMPLAINT_WORDS_SQL, False),
    "city_spelling_map": (wording.CITY_SPELLING_MAP_SQL, False),
    "product_recommendations": (recommend.PRODUCT_RECOMMENDATIONS_SQL, False),
    "source_null_profile": (quality.SOURCE_NULL_PROFILE_SQL, False),
    "source_duplicate_summary": (quality.SOURCE_DUPLICATE_SUMMARY_SQL, False),
    "rejected_rows_quarantine": (quality.REJECTED_ROWS_QUARANTINE_SQL, False),
    "orphan_references": (quality.ORPHAN_REFERENCES_SQL, False),
    "review_id_reuse": (quality.REVIEW_ID_REUSE_SQL, False),
    "customer_id_conflicts": (quality.CUSTOMER_ID_CONFLICTS_SQL, False),
    "payment_item_reconciliation": (quality.PAYMENT_ITEM_RECONCILIATION_SQL, False),
    "zip_centroids": (quality.ZIP_CENTROIDS_SQL, False),
    "untranslated_categories": (quality.UNTRANSLATED_CATEGORIES_SQL, False),
    "order_latest_state": (history.ORDER_LATEST_STATE_SQL, False),
    "order_change_versions": (history.ORDER_CHANGE_VERSIONS_SQL, False),
    "customer_snapshot_as_of": (history.CUSTOMER_SNAPSHOT_AS_OF_SQL, False),
    "order_customer_as_of": (history.ORDER_CUSTOMER_AS_OF_SQL, False),
    "customer_scd2_apply": (history.CUSTOMER_SCD2_APPLY_SQL, False),
    "processed_zone_build": (pipeline.PROCESSED_ZONE_BUILD_SQL, False),
    "curated_zone_build": (pipeline.CURATED_ZONE_BUILD_SQL, False),
    "star_schema_build": (pipeline.STAR_SCHEMA_BUILD_SQL, False),
    "warehouse_refresh": (pipeline.WAREHOUSE_REFRESH_SQL, False),
    "dashboard_reports": (reports.DASHBOARD_REPORTS_SQL, False),
}

FOLDERS = ["sf0.01", "odd"]

# Queries that publish or read the star schema: they must fail, not publish, when a
# dimension's natural key carries two attribute sets.
NEEDS_UNIQUE_DIMENSIONS = {
    "monthly_revenue",
    "top_categories",
    "review_distribution",
    "top_states",
    "cumulative_monthly_revenue",
    "dashboard_reports",
    "star_schema_build",
    "warehouse_refresh",
}


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder_name):
    folder = os.path.join(data_root(), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} folder")
    sql, ordered = CASES[name]
    if name in NEEDS_UNIQUE_DIMENSIONS and duckdb_rows(folder, star.DIMENSION_UNIQUE_CHECK_SQL):
        with pytest.raises(Exception, match="several attribute sets|is not unique|repeated"):
            getattr(jobs, name)(spark, folder).collect()
        return
    actual = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert_same(actual, duckdb_rows(folder, sql), ordered=ordered)
