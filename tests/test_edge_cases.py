"""Hand-worked cases: line arithmetic, rounding order, target grains, ties and period edges."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from revlens.plans import core, fact, measures, reports, summaries, time_intelligence, views
from tests.builders import D, base_tables, build_model, day


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_line_arithmetic(spark):
    t = base_tables()
    t["sales_orders"] = [{"order_id": 1, "customer_id": 1, "rep_id": 100, "order_date": day("2023-06-10"),
                          "status": "Delivered"}]
    t["order_items"] = [{"item_id": 1, "order_id": 1, "product_id": 10, "quantity": 2,
                         "unit_price": D("72000.00"), "discount": D("0.05")}]
    row = _one(fact.sales_fact(build_model(spark, **t)))
    assert (row.revenue, row.cost, row.profit, row.margin_pct) == (
        D("136800.00"), D("90000.00"), D("46800.00"), D("34.21"))
    assert (row.year, row.month, row.month_name, row.quarter) == (2023, 6, "Jun", 2)


def test_list_margin_one_place(spark):
    rows = {r.product_id: r.margin_pct for r in fact.product_list_margin(build_model(spark, **base_tables())).collect()}
    assert rows[11] == D("56.2")


def test_status_shares(spark):
    t = base_tables()
    statuses = ["Delivered"] * 44 + ["Returned"] * 2 + ["Pending", "Cancelled"]
    t["sales_orders"] = [{"order_id": i, "customer_id": 1, "order_date": day("2023-01-01"), "status": s}
                         for i, s in enumerate(statuses, start=1)]
    got = {r.status: r.pct_of_total for r in core.order_status_distribution(build_model(spark, **t)).collect()}
    assert got == {"Delivered": D("91.67"), "Returned": D("4.17"), "Pending": D("2.08"), "Cancelled": D("2.08")}


def _target_model(spark):
    """One region with two-line orders in 2023-06 (no target) and 2024-06 (target 380,000)."""
    t = base_tables()
    t["sales_orders"] = [
        {"order_id": 1, "customer_id": 1, "rep_id": 100, "order_date": day("2023-06-05"), "status": "Delivered"},
        {"order_id": 2, "customer_id": 1, "rep_id": 100, "order_date": day("2024-06-05"), "status": "Delivered"},
    ]
    t["order_items"] = [
        {"item_id": 1, "order_id": 1, "product_id": 11, "quantity": 10, "unit_price": D("820.50"), "discount": D("0")},
        {"item_id": 2, "order_id": 1, "product_id": 11, "quantity": 10, "unit_price": D("820.50"), "discount": D("0")},
        {"item_id": 3, "order_id": 2, "product_id": 11, "quantity": 15, "unit_price": D("799.25"), "discount": D("0")},
        {"item_id": 4, "order_id": 2, "product_id": 11, "quantity": 15, "unit_price": D("799.25"), "discount": D("0")},
    ]
    t["monthly_targets"] = [
        {"target_id": 1, "region_id": 1, "year": 2024, "month": 6, "target_revenue": D("380000.00")},
        {"target_id": 2, "region_id": 1, "year": 2024, "month": 7, "target_revenue": D("360000.00")},
        {"target_id": 3, "region_id": 1, "year": 2024, "month": 8, "target_revenue": D("350000.00")},
        {"target_id": 4, "region_id": 1, "year": 2024, "month": 9, "target_revenue": D("360000.00")},
    ]
    return build_model(spark, **t)


def test_target_grains(spark):
    m = _target_model(spark)
    line = _one(core.region_vs_target(m))
    assert (line.actual_revenue, line.target_revenue, line.achievement_pct) == (
        D("40387.50"), D("760000.00"), D("5.31"))
    month = _one(core.region_vs_target_month_grain(m))
    assert (month.target_revenue, month.achievement_pct) == (D("380000.00"), D("10.63"))
    dax = {r.region_id: r for r in measures.target_achievement(m).collect()}
    assert round(dax[1].target_achievement_pct, 2) == 2.79
    assert dax[2].target_achievement_pct == 0.0


def test_sum_then_round_versus_round_then_sum(spark):
    t = base_tables()
    t["sales_orders"] = [{"order_id": 1, "customer_id": 1, "rep_id": 100, "order_date": day("2023-03-01"),
                          "status": "Delivered"}]
    t["order_items"] = [
        {"item_id": i, "order_id": 1, "product_id": 11, "quantity": 1, "unit_price": D("0.25"), "discount": D("0.50")}
        for i in (1, 2)
    ]
    m = build_model(spark, **t)
    assert _one(core.monthly_revenue_trend(m)).revenue == D("0.25")
    assert _one(views.monthly_kpi(fact.sales_fact(m))).revenue == D("0.26")


def test_join_sets_and_null_discount(spark):
    t = base_tables()
    t["sales_orders"] = [
        {"order_id": 1, "customer_id": 1, "rep_id": None, "order_date": day("2023-01-02"), "status": "Delivered"},
        {"order_id": 2, "customer_id": 3, "rep_id": 100, "order_date": day("2023-01-02"), "status": "Delivered"},
        {"order_id": 3, "customer_id": 1, "rep_id": 100, "order_date": day("2023-01-02"), "status": "Delivered"},
    ]
    t["order_items"] = [
        {"item_id": 1, "order_id": 1, "product_id": 11, "quantity": 1, "unit_price": D("100"), "discount": D("0")},
        {"item_id": 2, "order_id": 2, "product_id": 11, "quantity": 1, "unit_price": D("100"), "discount": D("0")},
        {"item_id": 3, "order_id": 3, "product_id": 11, "quantity": 1, "unit_price": D("100"), "discount": None},
        {"item_id": 4, "order_id": 3, "product_id": 11, "quantity": 2, "unit_price": D("100"), "discount": D("1.00")},
    ]
    m = build_model(spark, **t)
    overview = _one(core.revenue_overview(m))
    assert overview.total_orders == 3
    assert overview.total_revenue == D("200")
    assert overview.total_cost == D("1750")
    f = {r.item_id: r for r in fact.sales_fact(m).collect()}
    assert set(f) == {3, 4}
    assert f[3].revenue is None and f[3].cost == D("350.00") and f[3].margin_pct is None
    assert f[4].revenue == D("0.00") and f[4].margin_pct is None
    pm = _one(measures.profitability_measures(m))
    assert pm.total_revenue == D("300.0000")


def test_rep_selling_into_two_regions(spark):
    t = base_tables()
    t["sales_orders"] = [
        {"order_id": 1, "customer_id": 1, "rep_id": 100, "order_date": day("2023-01-02"), "status": "Delivered"},
        {"order_id": 2, "customer_id": 2, "rep_id": 100, "order_date": day("2023-01-03"), "status": "Delivered"},
    ]
    t["order_items"] = [
        {"item_id": i, "order_id": i, "product_id": 11, "quantity": 1, "unit_price": D("10"), "discount": D("0")}
        for i in (1, 2)
    ]
    m = build_model(spark, **t)
    assert core.rep_leaderboard(m).count() == 1
    assert views.rep_performance_for_year(fact.sales_fact(m), 2023).count() == 2


def test_namesakes_by_id_and_by_name(spark):
    t = base_tables()
    t["sales_orders"] = [{"order_id": 1, "customer_id": 1, "rep_id": 100, "order_date": day("2023-01-02"),
                          "status": "Delivered"}]
    t["order_items"] = [
        {"item_id": 1, "order_id": 1, "product_id": 11, "quantity": 1, "unit_price": D("10"), "discount": D("0")},
        {"item_id": 2, "order_id": 1, "product_id": 12, "quantity": 1, "unit_price": D("10"), "discount": D("0")},
    ]
    m = build_model(spark, **t)
    assert core.top_products(m).count() == 2
    assert summaries.product_summary(fact.sales_fact(m)).count() == 1


def test_ties_rank_and_position(spark):
    t = base_tables()
    t["sales_reps"] = [{"rep_id": 100 + i, "rep_name": f"R{i}", "region_id": 1} for i in range(3)]
    t["sales_orders"] = [{"order_id": i, "customer_id": 1, "rep_id": 100 + i, "order_date": day("2023-01-02"),
                          "status": "Delivered"} for i in range(3)]
    prices = [D("50"), D("50"), D("10")]
    t["order_items"] = [{"item_id": i, "order_id": i, "product_id": 11, "quantity": 1, "unit_price": p,
                         "discount": D("0")} for i, p in enumerate(prices)]
    m = build_model(spark, **t)
    assert sorted(r["rank"] for r in core.rep_leaderboard(m).collect()) == [1, 1, 3]
    medals = reports.rep_medals(fact.sales_fact(m)).orderBy("rank").collect()
    assert [(r["rank"], r.rep_name, r.medal) for r in medals] == [(1, "R0", "Gold"), (2, "R1", "Silver"),
                                                                    (3, "R2", "Bronze")]


def test_growth_previous_year_present_versus_calendar(spark):
    t = base_tables()
    t["sales_orders"] = [
        {"order_id": 1, "customer_id": 1, "rep_id": 100, "order_date": day("2021-05-01"), "status": "Delivered"},
        {"order_id": 2, "customer_id": 1, "rep_id": 100, "order_date": day("2023-05-01"), "status": "Delivered"},
    ]
    t["order_items"] = [
        {"item_id": 1, "order_id": 1, "product_id": 11, "quantity": 1, "unit_price": D("100"), "discount": D("0")},
        {"item_id": 2, "order_id": 2, "product_id": 11, "quantity": 1, "unit_price": D("150"), "discount": D("0")},
    ]
    m = build_model(spark, **t)
    rows = {r.yr: r for r in core.yoy_revenue_growth(m).collect()}
    assert rows[2023].prev_year_revenue == D("100.00") and rows[2023].yoy_growth_pct == D("50.00")
    cal = {(r.year, r.month): r for r in time_intelligence.yoy_growth_by_period(m).collect()}
    assert cal[(2023, 5)].prev_year_revenue == D("0") and cal[(2023, 5)].yoy_growth_pct == 0.0
    assert cal[(2022, 5)].yoy_growth_pct == -100.0


def test_previous_month_span_at_month_end(spark):
    t = base_tables()
    t["sales_orders"] = [{"order_id": 1, "customer_id": 1, "rep_id": 100, "order_date": day("2024-01-31"),
                          "status": "Pending"}]
    t["order_items"] = [{"item_id": 1, "order_id": 1, "product_id": 11, "quantity": 1, "unit_price": D("40"),
                         "discount": None}]
    m = build_model(spark, **t)
    rows = {r.date.isoformat(): r for r in time_intelligence.mom_growth(m).collect()}
    assert rows["2024-02-29"].revenue_pmtd == D("40")
    assert rows["2024-02-28"].revenue_pmtd == D("0")
    assert rows["2024-03-30"].revenue_pmtd == D("0")
    td = {r.date.isoformat(): r for r in time_intelligence.revenue_to_date(m).collect()}
    assert td["2024-01-31"].revenue_mtd == D("40") and td["2024-02-01"].revenue_mtd == D("0")
    assert td["2024-12-31"].revenue_ytd == D("40")


def test_equal_width_tiers(spark):
    t = base_tables()
    t["customers"] = [{"customer_id": i, "customer_name": f"C{i}", "segment": "Consumer", "region_id": 1}
                      for i in range(4)]
    t["sales_orders"] = [{"order_id": i, "customer_id": i, "rep_id": 100, "order_date": day("2023-01-02"),
                          "status": "Delivered"} for i in range(4)]
    t["order_items"] = [{"item_id": i, "order_id": i, "product_id": 11, "quantity": 1,
                         "unit_price": D(10 * i), "discount": D("0")} for i in range(4)]
    m = build_model(spark, **t)
    tiers = {r.customer_name: r.rfm_tier for r in reports.customer_tiers(fact.sales_fact(m)).collect()}
    assert tiers == {"C0": "Bronze", "C1": "Bronze", "C2": "Silver", "C3": "Gold"}
    for item in t["order_items"]:
        item["unit_price"] = D("5")
    same = reports.customer_tiers(fact.sales_fact(build_model(spark, **t))).collect()
    assert {r.rfm_tier for r in same} == {"Silver"}


def test_margin_band_edges(spark):
    rows = spark.createDataFrame(
        [(D("100"), D("60")), (D("100"), D("75")), (D("100"), D("75.01")), (D("0"), D("5"))],
        "rev decimal(20,4), cst decimal(20,4)")
    got = [r.c for r in rows.select(measures.margin_color(F.col("rev"), F.col("cst")).alias("c")).collect()]
    assert got == ["#43E97B", "#F7971E", "#FF6584", "#FF6584"]


def test_constant_discount_has_null_correlation(spark):
    t = base_tables()
    t["sales_orders"] = [{"order_id": 1, "customer_id": 1, "rep_id": 100, "order_date": day("2023-01-02"),
                          "status": "Delivered"}]
    t["order_items"] = [{"item_id": i, "order_id": 1, "product_id": 11, "quantity": i, "unit_price": D("900"),
                         "discount": D("0.10")} for i in (1, 2, 3)]
    row = _one(summaries.discount_margin_correlation(fact.sales_fact(build_model(spark, **t))))
    assert row.r is None and row.label is None


def test_no_delivered_orders(spark):
    t = base_tables()
    t["sales_orders"] = [{"order_id": 1, "customer_id": 1, "rep_id": 100, "order_date": day("2023-01-02"),
                          "status": "Pending"}]
    t["order_items"] = [{"item_id": 1, "order_id": 1, "product_id": 11, "quantity": 1, "unit_price": D("9"),
                         "discount": D("0")}]
    m = build_model(spark, **t)
    row = _one(core.revenue_overview(m))
    assert row.total_orders == 0 and row.total_revenue is None and row.profit_margin_pct is None
    kpis = _one(summaries.headline_kpis(fact.sales_fact(m)))
    assert (kpis.lines, kpis.orders, kpis.revenue, kpis.avg_order_value) == (0, 0, None, None)


def test_headers_without_lines_and_customers_without_orders(spark):
    t = base_tables()
    t["sales_orders"] = [{"order_id": 1, "customer_id": 1, "rep_id": 100, "order_date": day("2023-01-02"),
                          "status": "Cancelled"}]
    m = build_model(spark, **t)
    assert _one(core.order_status_distribution(m)).order_count == 1
    om = _one(measures.order_measures(m))
    assert om.total_orders == 1 and om.cancellation_rate_pct == 100.0 and om.avg_order_value == 0.0
    cm = {r.region_id: r.unique_customers for r in measures.customer_measures(m).collect()}
    assert cm == {1: 1, 2: 1}
    assert core.segment_analysis(m).count() == 0


def test_unsold_names_rank_last_with_zero(spark):
    t = base_tables()
    t["sales_orders"] = [{"order_id": 1, "customer_id": 1, "rep_id": 100, "order_date": day("2023-01-02"),
                          "status": "Pending"}]
    t["order_items"] = [{"item_id": 1, "order_id": 1, "product_id": 10, "quantity": 1, "unit_price": D("9"),
                         "discount": D("0")}]
    ranks = {r.product_name: (r.total_revenue, r.revenue_rank)
             for r in measures.product_revenue_rank(build_model(spark, **t)).collect()}
    assert ranks == {"Laptop": (D("9.0000"), 1), "Desk": (D("0.0000"), 2)}
    reps = {r.rep_name: r.revenue_rank for r in measures.rep_revenue_rank(build_model(spark, **t)).collect()}
    assert reps == {"Asha": 1, "Ravi": 1}


def test_repeated_lines_count_once(spark):
    t = base_tables()
    t["sales_orders"] = [{"order_id": 1, "customer_id": 1, "rep_id": 100, "order_date": day("2023-01-02"),
                          "status": "Delivered"}]
    line = {"item_id": 7, "order_id": 1, "product_id": 11, "quantity": 3, "unit_price": D("10"), "discount": D("0")}
    t["order_items"] = [line, dict(line)]
    m = build_model(spark, **t)
    assert fact.sales_fact(m).count() == 1
    assert _one(core.revenue_overview(m)).total_revenue == D("30.0000")
    assert Decimal(_one(measures.profitability_measures(m)).total_revenue) == D("30")


def test_explicit_calendar_span(spark):
    t = base_tables()
    t["sales_orders"] = [{"order_id": 1, "customer_id": 1, "rep_id": 100, "order_date": day("2024-02-10"),
                          "status": "Delivered"}]
    t["order_items"] = [{"item_id": 1, "order_id": 1, "product_id": 11, "quantity": 1, "unit_price": D("5"),
                         "discount": D("0")}]
    days = fact.calendar_between(spark, "2024-01-01", "2024-03-31")
    rows = {r.date.isoformat(): r for r in time_intelligence.revenue_to_date(build_model(spark, **t), days).collect()}
    assert len(rows) == 91
    assert rows["2024-02-09"].revenue_mtd == D("0") and rows["2024-03-31"].revenue_ytd == D("5")
