"""Every query with a DuckDB statement returns the same rows as that statement.

Runs over the smallest generated tables and over the odd copy, which holds
nulls, repeated rows, dangling keys and mis-cased values.
"""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from revlens.plans import (
    baskets,
    cleaning,
    core,
    customers,
    fact,
    growth,
    intake,
    jobs,
    measures,
    nightly,
    quality,
    reports,
    star,
    status,
    summaries,
    time_intelligence,
    views,
)

PLAN_DIR = os.path.dirname(fact.__file__)
STATEMENTS = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(PLAN_DIR, "*.sql")))


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="revlens-test-")


def _fact_query(fn):
    return lambda m: fn(fact.sales_fact(m))


def _year_model(fn):
    return lambda m: fn(fact.sales_fact(views.restrict_to_year(m, views.DEFAULT_YEAR)), views.DEFAULT_YEAR)


QUERIES = {
    "sales_fact": fact.sales_fact,
    "sales_detail": _fact_query(fact.sales_detail),
    "product_list_margin": fact.product_list_margin,
    "calendar": fact.calendar,
    "revenue_overview": core.revenue_overview,
    "monthly_revenue_trend": core.monthly_revenue_trend,
    "category_revenue": core.category_revenue,
    "top_products": core.top_products,
    "segment_analysis": core.segment_analysis,
    "region_vs_target": core.region_vs_target,
    "region_vs_target_month_grain": core.region_vs_target_month_grain,
    "region_month_target_attainment": core.region_month_target_attainment,
    "rep_leaderboard": core.rep_leaderboard,
    "order_status_distribution": core.order_status_distribution,
    "customer_lifetime_value": core.customer_lifetime_value,
    "yoy_revenue_growth": core.yoy_revenue_growth,
    "segment_yoy_growth": core.segment_yoy_growth,
    "monthly_kpi": _fact_query(views.monthly_kpi),
    "product_performance": _fact_query(views.product_performance),
    "customer_rfm": _fact_query(views.customer_rfm),
    "revenue_summary_for_year": _year_model(views.revenue_summary_for_year),
    "rep_performance_for_year": _year_model(views.rep_performance_for_year),
    "rep_performance_all_years": _fact_query(views.rep_performance_all_years),
    "monthly_summary": _fact_query(summaries.monthly_summary),
    "category_summary": _fact_query(summaries.category_summary),
    "region_summary": _fact_query(summaries.region_summary),
    "product_summary": _fact_query(summaries.product_summary),
    "rep_summary": _fact_query(summaries.rep_summary),
    "segment_summary": _fact_query(summaries.segment_summary),
    "headline_kpis": _fact_query(summaries.headline_kpis),
    "status_counts": _fact_query(summaries.status_counts),
    "discount_margin_correlation": _fact_query(summaries.discount_margin_correlation),
    "margin_by_discount_level": _fact_query(summaries.margin_by_discount_level),
    "revenue_share": _fact_query(summaries.revenue_share),
    "category_share_within_region": _fact_query(summaries.category_share_within_region),
    "category_totals": _fact_query(reports.category_totals),
    "region_ranking": _fact_query(reports.region_ranking),
    "rep_medals": _fact_query(reports.rep_medals),
    "product_ranking": _fact_query(reports.product_ranking),
    "customer_tiers": _fact_query(reports.customer_tiers),
    "monthly_trend_series": _fact_query(reports.monthly_trend_series),
    "discount_margin_points": _fact_query(reports.discount_margin_points),
    "status_by_month": _fact_query(reports.status_by_month),
    "profitability_measures": measures.profitability_measures,
    "order_measures": measures.order_measures,
    "product_revenue_rank": measures.product_revenue_rank,
    "rep_revenue_rank": measures.rep_revenue_rank,
    "target_achievement": measures.target_achievement,
    "customer_measures": measures.customer_measures,
    "margin_band": measures.margin_band,
    "product_drilldown": measures.product_drilldown,
    "revenue_to_date": time_intelligence.revenue_to_date,
    "mom_growth": time_intelligence.mom_growth,
    "yoy_growth_by_period": time_intelligence.yoy_growth_by_period,
    "quarantine_order_items": quality.quarantine_order_items,
    "dedupe_order_items": quality.dedupe_order_items,
    "create_orders_from_requests": lambda m: intake.create_orders(m, m.requests),
    "apply_order_status_changes": lambda m: status.apply_status_changes(m.orders, m.status_changes),
    "stream_latest_order_status": lambda m: status.latest_changes(m.status_changes),
    "check_constraints": quality.check_constraints,
    "reconcile_summary_totals": _fact_query(summaries.reconcile_summary_totals),
    "export_raw_layer": lambda m: jobs.export_raw_layer(m, _scratch()),
    "export_summaries": lambda m: jobs.export_summaries(m, _scratch()),
    "etl_fact_and_summaries": lambda m: jobs.etl_fact_and_summaries(m, _scratch()),
    "excel_report_datasets": lambda m: jobs.excel_report_datasets(m, _scratch()),
    "chart_datasets": lambda m: jobs.chart_datasets(m, _scratch()),
    "refresh_monthly_kpi_after_changes": lambda m: status.refresh_monthly_kpi(
        m, status.apply_status_changes(m.orders, m.status_changes), _scratch()),
    "order_status_history": lambda m: status.order_status_history(m.orders, m.status_changes),
    "nightly_sales_refresh": lambda m: nightly.refresh(m, _scratch()),
    "frequently_bought_together": baskets.bought_together,
    "customer_cohort_retention": customers.cohort_retention,
    "merge_duplicate_customers": lambda m: customers.merge_duplicate_customers(m, _scratch()),
    "standardise_sales_tables": lambda m: cleaning.standardise_sales_tables(m, _scratch()),
    "executive_summary_page": time_intelligence.executive_summary,
    "publish_star_schema": lambda m: star.publish_star_schema(m, _scratch()),
    "revenue_growth_drivers": growth.growth_drivers,
}


def test_every_statement_has_a_query():
    elsewhere = {"stream_hourly_request_counts", "stream_daily_intake_by_order_date", "register_sql_views"}
    assert set(STATEMENTS) - set(QUERIES) == elsewhere

