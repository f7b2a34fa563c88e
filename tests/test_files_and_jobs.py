"""Sinks and batch jobs: CSV round trips, reruns that overwrite or skip, and in-place merges."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from revlens.plans import fact, intake, jobs, quality, status, views
from revlens.sources import schemas
from revlens.sources.files import read_dataset, read_fact_csv, write_dataset
from revlens.sources.model import SalesModel
from revlens.sources.published import PublishedTables
from tests.builders import D, base_tables, build_model, day


def test_csv_round_trip_keeps_awkward_strings(spark, workdir):
    # Made-up product names chosen to stress CSV quoting.
    names = ["  leading", "trailing  ", 'quote " inside', "comma, inside", "accents éü 光速", "", None,
             "line\nbreak"]
    rows = [(i, n, "Cat", None, Decimal("1.10"), Decimal("2.25")) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, schemas.PRODUCTS)
    path = os.path.join(workdir, "products")
    write_dataset(df, path, "csv")
    back = read_dataset(spark, path, schemas.PRODUCTS, "csv")
    assert sorted(back.collect(), key=lambda r: r.product_id) == sorted(df.collect(), key=lambda r: r.product_id)


def test_csv_files_are_much_smaller_than_their_text(spark, workdir):
    rows = spark.range(20_000).selectExpr("id as region_id", "'North' as region_name", "'India' as country").coalesce(1)
    path = os.path.join(workdir, "regions")
    write_dataset(rows, path, "csv")
    size = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("part-"))
    assert size < 20_000 * len("12345,North,India") / 3
    assert spark.read.option("header", "true").csv(path).count() == 20_000


def test_fact_csv_reads_back_exactly(spark, odd_model, workdir):
    f = fact.sales_fact(odd_model)
    path = os.path.join(workdir, "sales_raw")
    write_dataset(f, path, "csv")
    back = read_fact_csv(spark, path)
    assert back.schema == schemas.SALES_FACT
    assert sorted(back.collect()) == sorted(f.collect())


def test_etl_writes_layers_and_reruns_overwrite(spark, small_model, workdir):
    first = {r.dataset: r.rows for r in jobs.etl_fact_and_summaries(small_model, workdir).collect()}
    second = {r.dataset: r.rows for r in jobs.etl_fact_and_summaries(small_model, workdir).collect()}
    assert first == second
    f = fact.sales_fact(small_model)
    assert first["sales_raw"] == f.count()
    assert first["monthly_summary"] == views.delivered(f).select("year", "month").distinct().count()
    assert set(first) == {"sales_raw", "products", "customers", "regions", "sales_reps", "monthly_summary",
                          "category_summary", "region_summary", "product_performance", "rep_performance",
                          "segment_summary"}
    raw = read_fact_csv(spark, os.path.join(workdir, "raw", "sales_raw"))
    assert raw.count() == first["sales_raw"]


def test_order_creation_is_applied_once(spark, odd_model, workdir):
    first = intake.apply_requests(odd_model, odd_model.requests, workdir)
    again = intake.apply_requests(odd_model, odd_model.requests, workdir)
    assert first.count() == again.count() == odd_model.requests.select("request_id").distinct().count()
    ids = again.where(F.col("order_id").isNotNull())
    assert ids.select("order_id").distinct().count() == ids.count()
    max_existing = odd_model.orders.agg(F.max("order_id")).first()[0]
    assert ids.agg(F.min("order_id")).first()[0] == max_existing + 1
    assert intake.outcome_headers(again).count() == intake.outcome_lines(again).count() == ids.count()


def test_unknown_product_gives_one_reject_and_nothing_else(spark):
    t = base_tables()
    t["sales_orders"] = [{"order_id": 5, "customer_id": 1, "order_date": day("2024-11-01"), "status": "Delivered"}]
    t["order_items"] = [{"item_id": 9, "order_id": 5, "product_id": 10, "quantity": 1, "unit_price": D("1"),
                         "discount": D("0")}]
    received = dt.datetime(2024, 11, 2, 10, 0)
    t["order_requests"] = [
        {"request_id": 1, "customer_id": 1, "rep_id": 100, "order_date": day("2024-11-02"), "product_id": 999,
         "quantity": 1, "discount": D("0"), "received_at": received},
        {"request_id": 2, "customer_id": 77, "rep_id": 100, "order_date": day("2024-11-02"), "product_id": 10,
         "quantity": 1, "discount": D("0"), "received_at": received},
        {"request_id": 3, "customer_id": 1, "rep_id": 555, "order_date": day("2024-11-02"), "product_id": 999,
         "quantity": 1, "discount": None, "received_at": received},
        {"request_id": 4, "customer_id": 2, "rep_id": None, "order_date": day("2024-11-02"), "product_id": 11,
         "quantity": 2, "discount": None, "received_at": received},
    ]
    m = build_model(spark, **t)
    out = {r.request_id: r for r in intake.create_orders(m, m.requests).collect()}
    assert out[1].reject_reason == "unknown_product" and out[1].order_id is None and out[1].status is None
    assert out[2].reject_reason == "unknown_customer"
    assert out[3].reject_reason == "unknown_rep"
    assert (out[4].order_id, out[4].item_id, out[4].unit_price, out[4].status) == (6, 10, D("799.00"), "Pending")


def test_load_table_fills_defaults_and_numbers_after_max(spark):
    existing = spark.createDataFrame([(7, 1, None, dt.date(2024, 1, 1), None, "Pending")], schemas.SALES_ORDERS)
    batch = spark.createDataFrame([(30, 2, 5, dt.date(2024, 2, 1)), (10, 3, None, dt.date(2024, 2, 2))],
                                  "request_id long, customer_id long, rep_id long, order_date date")
    rows = sorted(intake.load_table(existing, batch, "sales_orders", "request_id").collect(), key=lambda r: r.order_id)
    assert [(r.order_id, r.customer_id, r.status, r.ship_date) for r in rows] == [
        (8, 3, "Delivered", None), (9, 2, "Delivered", None)]


def test_status_merge_takes_latest_change_and_is_idempotent(spark):
    t = base_tables()
    t["sales_orders"] = [
        {"order_id": 1, "customer_id": 1, "order_date": day("2024-01-05"), "ship_date": day("2024-01-06"),
         "status": "Pending"},
        {"order_id": 2, "customer_id": 1, "order_date": day("2024-01-05"), "status": "Pending"},
    ]
    at = dt.datetime(2024, 1, 7, 12, 0)
    t["order_status_changes"] = [
        {"change_id": 1, "order_id": 1, "status": "Delivered", "ship_date": None, "changed_at": at},
        {"change_id": 3, "order_id": 1, "status": "RETURNED", "ship_date": None, "changed_at": at},
        {"change_id": 2, "order_id": 1, "status": "Cancelled", "ship_date": None, "changed_at": at - dt.timedelta(1)},
        {"change_id": 4, "order_id": 2, "status": None, "ship_date": day("2024-01-09"), "changed_at": at},
        {"change_id": 5, "order_id": 99, "status": "Delivered", "ship_date": None, "changed_at": at},
    ]
    m = build_model(spark, **t)
    once = status.apply_status_changes(m.orders, m.status_changes)
    got = {r.order_id: (r.status, r.ship_date) for r in once.collect()}
    assert got == {1: ("RETURNED", dt.date(2024, 1, 6)), 2: ("Pending", None)}
    twice = status.apply_status_changes(once, m.status_changes)
    assert sorted(twice.collect()) == sorted(once.collect())
    assert [r.change_id for r in status.unknown_order_changes(m.orders, m.status_changes).collect()] == [5]


def test_kpi_refresh_rewrites_only_changed_months(spark, odd_model, workdir):
    status.refresh_monthly_kpi(odd_model, odd_model.orders, workdir)

    def files():
        rows = PublishedTables(spark, workdir).read("monthly_kpi").select("year", "month", F.input_file_name().alias("file"))
        return {f"{r.year}-{r.month:02d}": r.file for r in rows.distinct().collect()}

    def check(model, updated):
        refreshed = status.refresh_monthly_kpi(model, updated, workdir)
        want = views.monthly_kpi(fact.sales_fact(model.replace(sales_orders=updated)))
        assert sorted(refreshed.select(*want.columns).collect()) == sorted(want.collect())

    before = files()
    march = odd_model.orders.where(F.col("order_date").between(F.lit(dt.date(2023, 3, 1)), F.lit(dt.date(2023, 3, 31))))
    changes = odd_model.status_changes.join(march.select("order_id"), "order_id", "left_semi")
    updated = status.apply_status_changes(odd_model.orders, changes)
    check(odd_model, updated)
    after = files()
    assert {m for m in before if before[m] != after.get(m)} == {"2023-03"}
    # An order that comes in with a line, and a corrected cost, change their months too.
    new_order = updated.where("status = 'Delivered'").limit(1).select(
        F.lit(10**9).alias("order_id"), "customer_id", F.lit(None).alias("rep_id"), F.lit(dt.date(2023, 5, 5)).alias("order_date"),
        "ship_date", "status")
    check(odd_model, updated.unionByName(new_order.withColumn("rep_id", F.lit(odd_model.reps.first()["rep_id"]))))
    costly = odd_model.products.withColumn("unit_cost", F.col("unit_cost") + 1)
    check(odd_model.replace(products=costly), updated)


def test_quarantine_splits_every_line_once(spark, odd_model, workdir):
    paths = quality.split_order_items(odd_model, workdir)
    clean = spark.read.parquet(paths["clean"])
    bad = spark.read.parquet(paths["quarantine"])
    total = odd_model.items.select("item_id").distinct().count()
    assert clean.count() + bad.count() == total
    assert clean.join(bad, "item_id").count() == 0
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"unknown_order", "unknown_product"}


def test_constraint_checks_catch_planted_violations(spark):
    t = base_tables()
    t["customers"] = t["customers"] + [
        {"customer_id": 1, "customer_name": "Dup", "segment": "corporate", "region_id": 9},
        {"customer_id": 5, "customer_name": None, "segment": "Consumer", "region_id": 1,
         "email": "x" * 101},
    ]
    t["sales_orders"] = [{"order_id": 1, "customer_id": 42, "rep_id": 100, "order_date": day("2024-01-01"),
                          "status": "Delivered "}]
    m = build_model(spark, **t)
    got = {(r.table_name, r.rule): r.violations for r in quality.check_constraints(m).collect()}
    assert got[("customers", "primary_key")] == 2
    assert got[("customers", "foreign_key:region_id")] == 1
    assert got[("customers", "enum:segment")] == 1
    assert got[("customers", "not_null:customer_name")] == 1
    assert got[("customers", "length:email")] == 1
    assert got[("sales_orders", "foreign_key:customer_id")] == 1
    assert got[("sales_orders", "enum:status")] == 1
    assert got[("products", "primary_key")] == 0
    assert len(got) == len(set(got))


def test_model_round_trip_through_csv_tables(spark, small_dir, workdir):
    m = SalesModel.load(spark, small_dir)
    for name in ("sales_regions", "products", "customers", "sales_reps", "sales_orders", "order_items",
                 "monthly_targets"):
        write_dataset(m.table(name), os.path.join(workdir, f"{name}.csv"), "csv")
    from_csv = SalesModel.load(spark, workdir, fmt="csv")
    a = views.monthly_kpi(fact.sales_fact(m))
    b = views.monthly_kpi(fact.sales_fact(from_csv))
    assert sorted(a.collect()) == sorted(b.collect())
