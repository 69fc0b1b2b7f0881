"""Each job against DuckDB SQL that states the same result, on the regular tables and on the
small odd copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from starloom.plans import duckdb_sql as sql
from starloom.plans import jobs
from starloom.plans.pipeline import run_models
from tests.conftest import assert_same

CASES = [
    ("stage_order_lines", jobs.stage_order_lines, sql.STAGE_ORDER_LINES_SQL),
    ("stage_customers", jobs.stage_customers, sql.STAGE_CUSTOMERS_SQL),
    ("stage_products", jobs.stage_products, sql.STAGE_PRODUCTS_SQL),
    ("dim_product", jobs.dim_product, sql.DIM_PRODUCT_SQL),
    ("dim_date", jobs.dim_date, sql.DIM_DATE_SQL),
    ("dim_customer", jobs.dim_customer, sql.DIM_CUSTOMER_SQL),
    ("fact_order_lines", jobs.fact_order_lines, sql.FACT_ORDER_LINES_SQL),
    ("mart_monthly_sales", jobs.mart_monthly_sales, sql.MART_MONTHLY_SALES_SQL),
    ("reconcile_mart_to_fact", jobs.reconcile_mart_to_fact, sql.RECONCILE_MART_TO_FACT_SQL),
    ("daily_sales_by_country", jobs.daily_sales_by_country, sql.DAILY_SALES_BY_COUNTRY_SQL),
    ("weekly_sales_by_country", jobs.weekly_sales_by_country, sql.WEEKLY_SALES_BY_COUNTRY_SQL),
    ("monthly_sales_by_segment", jobs.monthly_sales_by_segment, sql.MONTHLY_SALES_BY_SEGMENT_SQL),
    ("monthly_product_sales", jobs.monthly_product_sales, sql.MONTHLY_PRODUCT_SALES_SQL),
    ("quarterly_sales_rollup", jobs.quarterly_sales_rollup, sql.QUARTERLY_SALES_ROLLUP_SQL),
    ("guest_sales_share", jobs.guest_sales_share, sql.GUEST_SALES_SHARE_SQL),
    ("cancellation_rate_by_month_country", jobs.cancellation_rate_by_month_country, sql.CANCELLATION_RATE_BY_MONTH_COUNTRY_SQL),
    ("running_net_sales", jobs.running_net_sales, sql.RUNNING_NET_SALES_SQL),
    ("year_over_year_monthly", jobs.year_over_year_monthly, sql.YEAR_OVER_YEAR_MONTHLY_SQL),
    ("sales_restated_by_current_country", jobs.sales_restated_by_current_country, sql.SALES_RESTATED_BY_CURRENT_COUNTRY_SQL),
    ("invoice_summary", jobs.invoice_summary, sql.INVOICE_SUMMARY_SQL),
    ("customer_summary", jobs.customer_summary, sql.CUSTOMER_SUMMARY_SQL),
    ("new_customers_by_month", jobs.new_customers_by_month, sql.NEW_CUSTOMERS_BY_MONTH_SQL),
    ("cohort_retention", jobs.cohort_retention, sql.COHORT_RETENTION_SQL),
    ("product_name_variants", jobs.product_name_variants, sql.PRODUCT_NAME_VARIANTS_SQL),
    ("price_points_per_product", jobs.price_points_per_product, sql.PRICE_POINTS_PER_PRODUCT_SQL),
    ("return_to_sale_match", jobs.return_to_sale_match, sql.RETURN_TO_SALE_MATCH_SQL),
    ("late_lines_by_month", jobs.late_lines_by_month, sql.LATE_LINES_BY_MONTH_SQL),
    ("duplicate_line_report", jobs.duplicate_line_report, sql.DUPLICATE_LINE_REPORT_SQL),
    ("profile_summary", jobs.profile_summary, sql.PROFILE_SUMMARY_SQL),
    ("profile_entities", jobs.profile_entities, sql.PROFILE_ENTITIES_SQL),
    ("profile_nulls", jobs.profile_nulls, sql.PROFILE_NULLS_SQL),
    ("profile_cancellations", jobs.profile_cancellations, sql.PROFILE_CANCELLATIONS_SQL),
    ("profile_duplicates", jobs.profile_duplicates, sql.PROFILE_DUPLICATES_SQL),
    ("preview_lines", jobs.preview_lines, sql.PREVIEW_LINES_SQL),
    ("check_history_intervals", jobs.check_history_intervals, sql.CHECK_HISTORY_INTERVALS_SQL),
    ("customer_country_changes", jobs.customer_country_changes, sql.CUSTOMER_COUNTRY_CHANGES_SQL),
    ("approx_top_products", jobs.approx_top_products, sql.APPROX_TOP_PRODUCTS_SQL),
    ("snapshot_customers", jobs.snapshot_customers, sql.SNAPSHOT_CUSTOMERS_SQL),
    ("unmatched_customer_lines", jobs.unmatched_customer_lines, sql.UNMATCHED_CUSTOMER_LINES_SQL),
    ("top_products_per_month", jobs.top_products_per_month, sql.TOP_PRODUCTS_PER_MONTH_SQL),
    ("publish_fact_by_month", jobs.publish_fact_by_month, sql.PUBLISH_FACT_BY_MONTH_SQL),
    ("anomaly_samples", jobs.anomaly_samples, sql.ANOMALY_SAMPLES_SQL),
    ("validate_raw_lines", jobs.validate_raw_lines, sql.VALIDATE_RAW_LINES_SQL),
    ("check_accepted_values", jobs.check_accepted_values, sql.CHECK_ACCEPTED_VALUES_SQL),
    ("scd0_customer_country", jobs.scd0_customer_country, sql.SCD0_CUSTOMER_COUNTRY_SQL),
    ("scd3_customer_segment", jobs.scd3_customer_segment, sql.SCD3_CUSTOMER_SEGMENT_SQL),
    ("scd1_customer_country", jobs.scd1_customer_country, sql.SCD1_CUSTOMER_COUNTRY_SQL),
    ("check_not_null_keys", jobs.check_not_null_keys, sql.CHECK_NOT_NULL_KEYS_SQL),
    ("run_models", run_models, sql.RUN_MODELS_SQL),
    ("stream_daily_country_sales", jobs.stream_daily_country_sales, sql.STREAM_DAILY_COUNTRY_SALES_SQL),
    ("stream_stage_order_lines", jobs.stream_stage_order_lines, sql.STAGE_ORDER_LINES_SQL),
    ("stream_late_line_alerts", jobs.stream_late_line_alerts, sql.STREAM_LATE_LINE_ALERTS_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_regular_tables(spark, medium, name, job, statement):
    assert_same(job(spark, medium), medium, statement)


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd, name, job, statement):
    assert_same(job(spark, odd), odd, statement)
