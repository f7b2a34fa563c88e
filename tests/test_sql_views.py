"""The temporary views published for ad-hoc SQL."""

from __future__ import annotations

import os

import pytest

from revlens.plans import fact, reference_sql, views
from revlens.sources.model import SalesModel
from tests.builders import base_tables, build_model
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_views_hold_what_the_queries_return(folder, spark, small_dir, odd_dir, small_duck, odd_duck):
    tables, duck = (small_dir, small_duck) if folder == "small" else (odd_dir, odd_duck)
    names = views.register_views(spark, tables)
    assert_same_rows(views.registered_view_counts(spark, names), duck, reference_sql("register_sql_views"))
    rows = fact.sales_fact(SalesModel.load(spark, tables)).cache()
    for name, expected in {"vw_sales_fact": rows, "vw_monthly_kpi": views.monthly_kpi(rows),
                           "vw_product_performance": views.product_performance(rows),
                           "vw_customer_rfm": views.customer_rfm(rows)}.items():
        found = spark.table(name)
        assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in expected.schema], name
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty(), name
    rows.unpersist()


def test_views_see_rows_added_after_registration(spark, workdir):
    model = build_model(spark, **base_tables())
    for name in views.MODEL_TABLES:
        model.table(name).coalesce(1).write.parquet(os.path.join(workdir, f"{name}.parquet"))
    views.register_views(spark, workdir)

    def count(name):
        return spark.sql(f"SELECT count(*) FROM {name}").first()[0]

    orders, lines = count("sales_orders"), count("vw_sales_fact")
    spark.sql("""SELECT 900001L AS order_id, c.customer_id, r.rep_id, DATE'2024-03-01' AS order_date,
                 CAST(NULL AS DATE) AS ship_date, 'Delivered' AS status
                 FROM customers c JOIN sales_regions USING (region_id) CROSS JOIN sales_reps r LIMIT 1""").write.mode(
        "append").parquet(os.path.join(workdir, "sales_orders.parquet"))
    spark.sql("""SELECT 900001L AS item_id, 900001L AS order_id, product_id, 1 AS quantity, unit_price,
                 CAST(0 AS DECIMAL(4,2)) AS discount FROM products LIMIT 1""").write.mode(
        "append").parquet(os.path.join(workdir, "order_items.parquet"))
    assert (count("sales_orders"), count("vw_sales_fact")) == (orders + 1, lines + 1)
