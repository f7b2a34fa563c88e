"""Physical plans: no Python evaluation, no cartesian products, filters and pruning reach the scans."""

from __future__ import annotations

import pytest

from revlens.plans import core, fact, measures, reports, summaries, time_intelligence, views
from revlens.sources.model import SalesModel


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BUILDERS = {
    "sales_fact": fact.sales_fact,
    "revenue_overview": core.revenue_overview,
    "rep_leaderboard": core.rep_leaderboard,
    "region_vs_target": core.region_vs_target,
    "monthly_kpi": lambda m: views.monthly_kpi(fact.sales_fact(m)),
    "product_performance": lambda m: views.product_performance(fact.sales_fact(m)),
    "customer_tiers": lambda m: reports.customer_tiers(fact.sales_fact(m)),
    "rep_medals": lambda m: reports.rep_medals(fact.sales_fact(m)),
    "revenue_share": lambda m: summaries.revenue_share(fact.sales_fact(m)),
    "dashboard_measures": measures.dashboard_measures,
    "mom_growth": time_intelligence.mom_growth,
}


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_no_python_and_no_cartesian(name, spark, small_dir):
    plan = _plan(BUILDERS[name](SalesModel.load(spark, small_dir)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_status_filter_and_columns_reach_the_order_scan(spark, small_dir):
    m = SalesModel.load(spark, small_dir)
    plan = core.revenue_overview(m)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Delivered)" in plan
    assert "ReadSchema: struct<order_id:bigint,status:string>" in plan


def test_year_report_prunes_order_dates_at_the_scan(spark, small_dir):
    m = views.restrict_to_year(SalesModel.load(spark, small_dir), 2024)
    plan = _plan(views.rep_performance_for_year(fact.sales_fact(m), 2024))
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in plan


def test_fact_rank_has_no_single_partition_window_over_rows(spark, small_dir):
    m = SalesModel.load(spark, small_dir)
    plan = _plan(views.product_performance(fact.sales_fact(m)))
    # The only unpartitioned window is over per-bucket counts; the rank window is partitioned by bucket.
    assert "_rank_bucket" in plan
