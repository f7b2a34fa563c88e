"""The plans taken when dimensions exceed the broadcast bound give the same answers.

Setting the bound to 0 and switching off Spark's own size-based broadcast makes
every join a shuffled join, as on inputs far larger than these test tables.
"""

from __future__ import annotations

import pytest
from revlens.plans import (
    core,
    fact,
    intake,
    measures,
    quality,
    reference_sql,
    reports,
    status,
    time_intelligence,
    views,
)
from revlens.sources import model
from revlens.sources.model import SalesModel
from tests.compare import assert_same_rows

QUERIES = {
    "sales_fact": fact.sales_fact,
    "revenue_overview": core.revenue_overview,
    "rep_leaderboard": core.rep_leaderboard,
    "region_vs_target": core.region_vs_target,
    "monthly_kpi": lambda m: views.monthly_kpi(fact.sales_fact(m)),
    "check_constraints": quality.check_constraints,
    "create_orders_from_requests": lambda m: intake.create_orders(m, m.requests),
    "customer_lifetime_value": core.customer_lifetime_value,
    "segment_analysis": core.segment_analysis,
    "quarantine_order_items": quality.quarantine_order_items,
    "apply_order_status_changes": lambda m: status.apply_status_changes(m.orders, m.status_changes),
    "product_revenue_rank": measures.product_revenue_rank,
    "customer_measures": measures.customer_measures,
    "margin_band": measures.margin_band,
    "mom_growth": time_intelligence.mom_growth,
    "rep_medals": lambda m: reports.rep_medals(fact.sales_fact(m)),
}


@pytest.fixture()
def no_broadcast(spark):
    old_bound = spark.conf.get("revlens.broadcast.maxRows", None)
    old_auto = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    old_adaptive = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    spark.conf.set("revlens.broadcast.maxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield spark
    if old_bound is None:
        spark.conf.unset("revlens.broadcast.maxRows")
    else:
        spark.conf.set("revlens.broadcast.maxRows", old_bound)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old_auto)
    if old_adaptive is None:
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    else:
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", old_adaptive)


def test_fact_plan_joins_by_sorting_which_can_spill(no_broadcast, odd_dir):
    df = fact.sales_fact(SalesModel.load(no_broadcast, odd_dir))
    df.limit(1).collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan and "ShuffledHashJoin" not in plan


def test_fact_stays_partitioned_by_order_when_products_are_many(no_broadcast, odd_dir):
    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    rows = fact.sales_fact(SalesModel.load(no_broadcast, odd_dir))
    assert shuffles(rows.groupBy("order_id").agg({"*": "count", "customer_name": "max", "product_name": "max"})) == shuffles(rows)


def test_many_products_keep_lines_of_repeated_product_rows(no_broadcast, odd_dir):
    m = SalesModel.load(no_broadcast, odd_dir)
    once = fact.sales_fact(m).count()
    assert once > 0 and fact.sales_fact(m.replace(products=m.products.unionAll(m.products))).count() == 2 * once


def test_parts_of_the_order_lines_stay_small(spark, odd_dir, odd_duck, monkeypatch):
    monkeypatch.setattr(model, "LINES_PER_PART", 200)
    m = SalesModel.load(spark, odd_dir)
    lines = m.lines()
    assert lines.rdd.getNumPartitions() >= m.row_count("order_items") / 200 > 8
    assert_same_rows(fact.sales_fact(m), odd_duck, reference_sql("sales_fact"))
