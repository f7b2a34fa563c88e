"""Approximate aggregates, clustering and forecasting against exact or brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np

from revlens.plans import forecast
from tests.builders import D, base_tables, build_model


def test_forecast_extends_an_exact_linear_trend(spark):
    t = base_tables()
    t["sales_orders"] = [
        {"order_id": i, "customer_id": 1, "rep_id": 100, "order_date": dt.date(2024, i, 15), "status": "Delivered"}
        for i in range(1, 7)
    ]
    t["order_items"] = [
        {"item_id": i, "order_id": i, "product_id": 11, "quantity": 1, "unit_price": D(1000 + 100 * i),
         "discount": D("0")}
        for i in range(1, 7)
    ]
    t["monthly_targets"] = [{"target_id": 1, "region_id": 1, "year": 2024, "month": 7,
                             "target_revenue": D("1700.00")}]
    rows = forecast.monthly_revenue_forecast(build_model(spark, **t), horizon=2).orderBy("step").collect()
    assert [(r.year, r.month, r.forecast_revenue) for r in rows] == [(2024, 7, Decimal("1700.00")),
                                                                      (2024, 8, Decimal("1800.00"))]
    assert rows[0].forecast_vs_target_pct == Decimal("100.00") and rows[1].target_revenue is None
