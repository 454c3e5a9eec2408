"""Each job equals its reference SQL, run by DuckDB over the same tables (sf0.001 and the odd copy)."""

import pytest

from helpers import assert_same_rows, duck
from orderlake import jobs
from orderlake.plans import (
    changes_sql,
    cleansing_sql,
    customers_sql,
    delivery_sql,
    layers_sql,
    marts_sql,
    order_model_sql,
    reviews_sql,
    timeseries_sql,
)

CASES = {
    "full_dataset_silver": marts_sql.FULL_DATASET_SILVER_SQL,
    "sales_star_schema": marts_sql.SALES_STAR_SCHEMA_SQL,
    "nightly_gold_run": marts_sql.NIGHTLY_GOLD_RUN_SQL,
    "order_status_history": changes_sql.ORDER_STATUS_HISTORY_SQL,
    "open_orders_daily": changes_sql.OPEN_ORDERS_DAILY_SQL,
    "order_volume_alerts": timeseries_sql.ORDER_VOLUME_ALERTS_SQL,
    "flagship_summary": layers_sql.GOLD_DAILY_SUMMARY_SQL,
    "chronological_gold_report": layers_sql.CHRONOLOGICAL_GOLD_REPORT_SQL,
    "status_pivot_report": layers_sql.STATUS_PIVOT_REPORT_SQL,
    "layer_day_counts": layers_sql.LAYER_DAY_COUNTS_SQL,
    "parse_lifecycle_timestamps": layers_sql.PARSE_LIFECYCLE_TIMESTAMPS_SQL,
    "order_delivery_days": layers_sql.ORDER_DELIVERY_DAYS_SQL,
    "bronze_frame": layers_sql.BRONZE_ALL_DAYS_SQL,
    "silver_frame": layers_sql.SILVER_ALL_DAYS_SQL,
    "dedup_order_items": cleansing_sql.DEDUP_ORDER_ITEMS_SQL,
    "clean_customers": cleansing_sql.CLEAN_CUSTOMERS_SQL,
    "clean_order_items": cleansing_sql.CLEAN_ORDER_ITEMS_SQL,
    "clean_order_payments": cleansing_sql.CLEAN_ORDER_PAYMENTS_SQL,
    "clean_order_reviews": cleansing_sql.CLEAN_ORDER_REVIEWS_SQL,
    "clean_products": cleansing_sql.CLEAN_PRODUCTS_SQL,
    "clean_order_changes": cleansing_sql.CLEAN_ORDER_CHANGES_SQL,
    "zip_prefix_centroids": cleansing_sql.ZIP_PREFIX_CENTROIDS_SQL,
    "quarantine_bad_orders": cleansing_sql.QUARANTINE_BAD_ORDERS_SQL,
    "orders_quality_report": cleansing_sql.ORDERS_QUALITY_REPORT_SQL,
    "referential_integrity_report": cleansing_sql.REFERENTIAL_INTEGRITY_REPORT_SQL,
    "unified_order_model": order_model_sql.UNIFIED_ORDER_MODEL_SQL,
    "daily_sales_summary": order_model_sql.DAILY_SALES_SUMMARY_SQL,
    "daily_sales_by_category": order_model_sql.DAILY_SALES_BY_CATEGORY_SQL,
    "payment_method_mix_daily": order_model_sql.PAYMENT_METHOD_MIX_DAILY_SQL,
    "installment_profile": order_model_sql.INSTALLMENT_PROFILE_SQL,
    "payment_reconciliation": order_model_sql.PAYMENT_RECONCILIATION_SQL,
    "seller_performance": order_model_sql.SELLER_PERFORMANCE_SQL,
    "category_performance": order_model_sql.CATEGORY_PERFORMANCE_SQL,
    "top_categories_by_revenue_monthly": order_model_sql.TOP_CATEGORIES_BY_REVENUE_MONTHLY_SQL,
    "top_sellers_per_state": order_model_sql.TOP_SELLERS_PER_STATE_SQL,
    "freight_ratio_by_category": order_model_sql.FREIGHT_RATIO_BY_CATEGORY_SQL,
    "freight_by_weight_band": order_model_sql.FREIGHT_BY_WEIGHT_BAND_SQL,
    "state_monthly_sales": order_model_sql.STATE_MONTHLY_SALES_SQL,
    "seller_customer_state_flows": order_model_sql.SELLER_CUSTOMER_STATE_FLOWS_SQL,
    "customer_seller_distance": order_model_sql.CUSTOMER_SELLER_DISTANCE_SQL,
    "rfm_customer_values": customers_sql.RFM_CUSTOMER_VALUES_SQL,
    "rfm_segments": customers_sql.RFM_SEGMENTS_SQL,
    "customer_spend_top": customers_sql.CUSTOMER_SPEND_TOP_SQL,
    "repeat_purchase_rate": customers_sql.REPEAT_PURCHASE_RATE_SQL,
    "monthly_cohort_retention": customers_sql.MONTHLY_COHORT_RETENTION_SQL,
    "seller_cohort_activity": customers_sql.SELLER_COHORT_ACTIVITY_SQL,
    "purchase_gaps": customers_sql.PURCHASE_GAPS_SQL,
    "customer_address_history": customers_sql.CUSTOMER_ADDRESS_HISTORY_SQL,
    "late_deliveries": delivery_sql.LATE_DELIVERIES_SQL,
    "delivery_delay_by_zip_prefix": delivery_sql.DELIVERY_DELAY_BY_ZIP_PREFIX_SQL,
    "late_share_by_state": delivery_sql.LATE_SHARE_BY_STATE_SQL,
    "approval_lag_by_day": delivery_sql.APPROVAL_LAG_BY_DAY_SQL,
    "carrier_handoff_vs_limit": delivery_sql.CARRIER_HANDOFF_VS_LIMIT_SQL,
    "order_status_funnel_monthly": delivery_sql.ORDER_STATUS_FUNNEL_MONTHLY_SQL,
    "review_score_by_delay_bucket": reviews_sql.REVIEW_SCORE_BY_DELAY_BUCKET_SQL,
    "seller_review_scores": reviews_sql.SELLER_REVIEW_SCORES_SQL,
    "review_response_time": reviews_sql.REVIEW_RESPONSE_TIME_SQL,
    "review_word_frequencies": reviews_sql.REVIEW_WORD_FREQUENCIES_SQL,
    "status_transitions_from_changes": changes_sql.STATUS_TRANSITIONS_FROM_CHANGES_SQL,
    "rolling_7day_orders": timeseries_sql.ROLLING_7DAY_ORDERS_SQL,
    "days_without_orders": timeseries_sql.DAYS_WITHOUT_ORDERS_SQL,
    "monthly_status_rollup": timeseries_sql.MONTHLY_STATUS_ROLLUP_SQL,
    "purchase_weekday_hour_matrix": timeseries_sql.PURCHASE_WEEKDAY_HOUR_MATRIX_SQL,
}

# Jobs that store layers first; they run on the smallest tables only.
STORED = {
    "gold_daily_summary_stored": layers_sql.GOLD_DAILY_SUMMARY_SQL,
    "export_gold_for_bi": layers_sql.GOLD_DAILY_SUMMARY_SQL,
    "run_busiest_day": layers_sql.RUN_BUSIEST_DAY_SQL,
    "apply_order_changes": changes_sql.APPLY_ORDER_CHANGES_SQL,
    "refresh_gold_after_changes": changes_sql.REFRESH_GOLD_AFTER_CHANGES_SQL,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    got = getattr(jobs, name)(spark, folder).collect()
    want = duck(folder).execute(CASES[name]).fetchall()
    assert_same_rows(got, want, ordered=name == "chronological_gold_report")


@pytest.mark.parametrize("name", sorted(STORED))
def test_stored_job_matches_reference_sql(spark, data_root, name):
    folder = f"{data_root}/sf0.001"
    got = getattr(jobs, name)(spark, folder).collect()
    want = duck(folder).execute(STORED[name]).fetchall()
    assert_same_rows(got, want)
