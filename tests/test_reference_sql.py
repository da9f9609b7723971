"""Every query with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from mercadito import jobs
from mercadito.plans.sql import available, reference_sql
from tests.helpers import assert_same_rows

QUERIES = {
    "stage_products": jobs.stage_products_job,
    "stage_customers": jobs.stage_customers_job,
    "stage_sales": jobs.stage_sales_job,
    "kpi_monthly_sales": jobs.kpi_monthly_sales,
    "kpi_quarterly_sales": jobs.kpi_quarterly_sales,
    "kpi_weekday_sales": jobs.kpi_weekday_sales,
    "kpi_channel_monthly": jobs.kpi_channel_monthly,
    "kpi_daily_sales": jobs.kpi_daily_sales,
    "kpi_ytd_running_sales": jobs.kpi_ytd_running_sales,
    "kpi_monthly_growth": jobs.kpi_monthly_growth,
    "kpi_channel_sales": jobs.kpi_channel_sales,
    "kpi_channel_share": jobs.kpi_channel_share,
    "kpi_discount_levels": jobs.kpi_discount_levels,
    "customer_summary": jobs.customer_summary,
    "kpi_segment_sales": jobs.kpi_segment_sales,
    "kpi_city_sales": jobs.kpi_city_sales,
    "kpi_segment_channel": jobs.kpi_segment_channel,
    "kpi_signup_cohorts": jobs.kpi_signup_cohorts,
    "kpi_top_customers": jobs.kpi_top_customers,
    "inactive_customers": jobs.inactive_customers,
    "kpi_category_margin": jobs.kpi_category_margin,
    "kpi_brand_margin": jobs.kpi_brand_margin,
    "kpi_subcategory_margin": jobs.kpi_subcategory_margin,
    "kpi_top_products": jobs.kpi_top_products,
    "top_products_per_category": jobs.top_products_per_category,
    "products_never_sold": jobs.products_never_sold,
    "kpi_loss_sales_by_category": jobs.kpi_loss_sales_by_category,
    "kpi_returns_by_category": jobs.kpi_returns_by_category,
    "sales_drop_counts": jobs.sales_drop_counts,
    "validate_casts": jobs.validate_casts,
    "sales_duplicate_keys": jobs.sales_duplicate_keys,
    "customers_bad_signup": jobs.customers_bad_signup,
    "load_file_summary": jobs.load_file_summary,
    "late_sales_by_month": jobs.late_sales_by_month,
    "orphan_sales": jobs.orphan_sales,
    "report_before_after": jobs.report_before_after,
    "report_monthly_trend": jobs.report_monthly_trend,
    "report_channel_mix": jobs.report_channel_mix,
    "report_category_margin": jobs.report_category_margin,
    "report_top_customers": jobs.report_top_customers,
    "report_top_categories": jobs.report_top_categories,
    "query_cost_by_user_month": jobs.query_cost_by_user_month,
    "scan_cost_report": jobs.scan_cost_report,
    "explain_sales_change": jobs.explain_sales_change,
}

# Queries with reference SQL checked in their own test modules.
LATER = {"incremental_sales_load"}

# Queries that store tables; slower, so checked on the smallest tables only.
STORING = {
    "quarantine_sales": jobs.quarantine_sales,
    "load_raw_sources": jobs.load_raw_sources,
    "build_dim_customer": jobs.build_dim_customer,
    "build_dim_product": jobs.build_dim_product,
    "build_dim_date": jobs.build_dim_date,
    "build_fact_sales": jobs.build_fact_sales,
    "flat_fact_copy": jobs.flat_fact_copy,
    "channel_sales_in_range": jobs.channel_sales_in_range,
    "rebuild_star": jobs.rebuild_star,
    "publish_kpi_views": jobs.publish_kpi_views,
    "export_kpis_csv": jobs.export_kpis_csv,
    "audit_constraints": jobs.audit_constraints,
    "withdraw_sales_files": jobs.withdraw_sales_files,
    "build_sales_cube": jobs.build_sales_cube,
}


def test_every_reference_sql_is_checked():
    checked = set(QUERIES) | set(STORING) | set(LATER)
    assert set(available()) <= checked


@pytest.mark.parametrize("name", sorted(n for n in QUERIES if n in available()))
@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(QUERIES[name](spark, folder), reference_sql(name), folder)
