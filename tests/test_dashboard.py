"""The combined dashboard measures agree with the single-measure queries they combine."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.plans import measures, time_intelligence
from tests.builders import D, base_tables, build_model, day


def _close(a, b):
    return (a is None and b is None) or abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(b)))


def test_month_grain_matches_profitability_and_order_measures(spark, odd_model):
    dash = {(r.year, r.month): r for r in measures.dashboard_measures(odd_model).collect()}
    prof = measures.profitability_measures(odd_model).collect()
    orders = {(r.year, r.month): r for r in measures.order_measures(odd_model).collect()}
    assert len(dash) == len(orders)
    for p in prof:
        d = dash[(p.year, p.month)]
        assert d.total_revenue == p.total_revenue and d.delivered_profit == p.delivered_profit
        o = orders[(p.year, p.month)]
        assert _close(d.avg_order_value, o.avg_order_value) and _close(d.return_rate_pct, o.return_rate_pct)
    yoy = {(r.year, r.month): r for r in time_intelligence.yoy_growth_by_period(odd_model).collect()}
    for key, d in dash.items():
        assert _close(d.yoy_growth_pct, yoy[key].yoy_growth_pct)


def test_region_grain_matches_target_and_customer_measures(spark, odd_model):
    dash = {r.region_name: r for r in measures.dashboard_measures(odd_model, by=["region_name"]).collect()}
    targets = {r.region_name: r for r in measures.target_achievement(odd_model).collect()}
    people = {r.region_name: r for r in measures.customer_measures(odd_model).collect()}
    for name, t in targets.items():
        if name in dash:
            assert _close(dash[name].target_achievement_pct, t.target_achievement_pct)
            assert dash[name].unique_customers == people[name].unique_customers


def test_status_slicer_leaves_delivered_measures_alone(spark, odd_model):
    sliced = measures.dashboard_measures(odd_model, by=[], filters={"status": F.col("status") == "Pending"})
    plain = measures.dashboard_measures(odd_model, by=[])
    a, b = sliced.first(), plain.first()
    assert a.delivered_revenue == b.delivered_revenue
    assert a.total_revenue < b.total_revenue
    assert a.cancellation_rate_pct == 0.0


def _sliced_model(spark):
    """Three orders made up for the test; one customer has no region."""
    tables = base_tables()
    order = lambda i, customer, rep, status, date: {
        "order_id": i, "customer_id": customer, "rep_id": rep, "status": status, "order_date": day(date)}
    line = lambda i, order_id, product, price: {
        "item_id": i, "order_id": order_id, "product_id": product, "quantity": 1, "unit_price": D(price), "discount": D("0")}
    tables["sales_orders"] = [order(1, 1, 100, "Delivered", "2023-01-10"), order(2, 2, 101, "Delivered", "2024-01-20"),
                              order(3, 3, 100, "Pending", "2024-01-20")]
    tables["order_items"] = [line(1, 1, 10, "100"), line(2, 1, 11, "50"), line(3, 2, 12, "70"), line(4, 3, 10, "30")]
    return build_model(spark, **tables)


def test_product_and_rep_groups_carry_their_ranks(spark):
    m = _sliced_model(spark)
    products = {r.product_name: r for r in measures.dashboard_measures(m, ["product_name"]).collect()}
    assert {n: (r.total_revenue, r.product_revenue_rank) for n, r in products.items()} == {"Laptop": (130, 1), "Desk": (120, 2)}
    assert products["Desk"].total_orders == 3
    reps = {r.rep_name: r for r in measures.dashboard_measures(m, ["rep_name"]).collect()}
    assert {n: (r.delivered_revenue, r.rep_revenue_rank) for n, r in reps.items()} == {"Asha": (150, 1), "Ravi": (70, 2)}
    only = {"product_name": F.col("product_name") == "Desk"}
    assert [r.product_revenue_rank for r in measures.dashboard_measures(m, ["product_name"], only).collect()] == [2]


def test_slicers_reach_every_measure(spark):
    m = _sliced_model(spark)
    desks = {"category": F.col("category") == "Furniture"}
    assert measures.dashboard_measures(m, [], desks).first().total_revenue == 120
    assert {r.region_name: r.delivered_revenue for r in measures.target_achievement(m, desks).collect()} == {"North": 50, "South": 70}
    assert {r.region_name: r.total_revenue for r in measures.customer_measures(m, desks).collect()} == {"North": 50, "South": 70}
    assert [r.rep_name for r in measures.rep_revenue_rank(m, desks).collect()] == ["Ravi", "Asha"]
    asha = {"rep_name": F.col("rep_name") == "Asha"}
    assert [r.total_revenue for r in measures.product_revenue_rank(m, asha).collect()] == [130, 50]
    assert [r.product_id for r in measures.margin_band(m, desks).collect()] == [11, 12]
    with pytest.raises(ValueError, match="planet"):
        measures.target_achievement(m, {"planet": F.lit(True)})


def test_periods_by_group_and_grain(spark):
    m = _sliced_model(spark)
    years = time_intelligence.yoy_growth_by_period(m, grain="year", by=["region_name"]).collect()
    assert {(r.year, r.region_name): (r.revenue, r.prev_year_revenue) for r in years} == {
        (2023, "North"): (150, 0), (2023, "South"): (0, 0), (2023, None): (0, 0),
        (2024, "North"): (0, 150), (2024, "South"): (70, 0), (2024, None): (30, 0)}
    last = {r.region_name: r for r in time_intelligence.revenue_to_date(m, by=["region_name"]).where("date = '2024-01-31'").collect()}
    assert {n: (r.revenue_mtd, r.revenue_ytd) for n, r in last.items()} == {"North": (0, 0), "South": (70, 70), None: (30, 30)}
    after = time_intelligence.mom_growth(m, by=["region_name"]).where("date = '2024-02-20'").collect()
    assert {r.region_name: r.revenue_pmtd for r in after} == {"North": 0, "South": 70, None: 30}


def test_a_sliced_period_is_compared_with_earlier_ones(spark, odd_model):
    whole = [r for r in measures.dashboard_measures(odd_model).collect() if r.year == 2024 and r.month in (1, 6)]
    slicers = {"year": F.col("year") == 2024, "month": F.col("month").isin(1, 6)}
    sliced = measures.dashboard_measures(odd_model, filters=slicers).collect()
    assert sliced == whole and len(whole) == 2 and all(r.revenue_pmtd > 0 for r in whole)
