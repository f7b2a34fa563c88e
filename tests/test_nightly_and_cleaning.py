"""Jobs that publish several tables: the nightly run, cleaned tables, merged customers, the star schema."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revlens.plans import cleaning, customers, nightly, star, status, summaries
from revlens.plans.fact import sales_fact
from revlens.sources.published import MOST_ADDITIONS, PublishedTables
from tests.builders import base_tables, build_model, day
from tests.test_restarts import change, orders, requests, stop_at


def contents(spark, folder, *names):
    tables = PublishedTables(spark, folder)
    return {name: sorted(map(str, tables.read(name).collect())) for name in names}


NIGHTLY = ("sales_orders", "order_items", "outcomes", "unknown_order_changes", "sales_raw", *nightly.SUMMARIES)


def test_a_night_applies_feeds_once_and_keeps_what_it_knows(spark, workdir):
    tables = orders((1, 1, "2024-01-05", "Pending"), (2, 1, "2024-02-05", "Delivered"))
    first = [change(1, 1, "Delivered"), change(2, 3, "Delivered")]  # order 3 doesn't exist yet
    m = build_model(spark, **tables, order_requests=requests(1, 2, 5), order_status_changes=first)
    report = {r.dataset: (r.rows, r.revenue) for r in nightly.refresh(m, workdir).collect()}
    assert report["sales_orders"] == report["order_items"] == (4, None) and report["monthly_summary"] == (2, 200)
    assert len({report[name][1] for name in nightly.SUMMARIES}) == 1
    before = contents(spark, workdir, *NIGHTLY)
    nightly.refresh(m, workdir)
    assert contents(spark, workdir, *NIGHTLY) == before
    assert {r.order_id: r.status for r in PublishedTables(spark, workdir).read("sales_orders").collect()} == {
        1: "Delivered", 2: "Delivered", 3: "Pending", 4: "Pending"}
    # The next night: the feeds go on, an older change comes late, and the products are written anew.
    later = [*first, change(3, 3, "Delivered", 9), change(0, 1, "Cancelled", 1)]
    m = build_model(spark, **tables, order_requests=requests(1, 2, 3, 5), order_status_changes=later)
    m = m.replace(products=m.products.withColumn("unit_cost", F.col("unit_cost") + 1))
    nightly.refresh(m, workdir)
    now = PublishedTables(spark, workdir)
    assert {r.order_id: r.status for r in now.read("sales_orders").collect()} == {
        1: "Delivered", 2: "Delivered", 3: "Delivered", 4: "Pending", 5: "Pending"}
    assert sorted((r.request_id, r.order_id, r.reject_reason) for r in now.read("outcomes").collect()) == [
        (1, 3, None), (2, 4, None), (3, 5, None), (5, None, "unknown_customer")]
    want = summaries.monthly_summary(sales_fact(nightly.updated_model(m, now)))
    assert sorted(now.read("monthly_summary").collect()) == sorted(want.collect())


@pytest.mark.parametrize("stopped_at", ["order_items", "segment_summary", "versions"])
def test_a_night_that_stops_leaves_the_last_one(spark, workdir, monkeypatch, stopped_at):
    tables = orders((1, 1, "2024-01-05", "Pending"))
    nightly.refresh(build_model(spark, **tables, order_requests=requests(1)), workdir)
    before = contents(spark, workdir, *NIGHTLY)
    m = build_model(spark, **tables, order_requests=requests(1, 2), order_status_changes=[change(1, 1, "Delivered")])
    with monkeypatch.context() as stopped:
        stop_at(stopped, stopped_at)
        with pytest.raises(RuntimeError):
            nightly.refresh(m, workdir)
    assert contents(spark, workdir, *NIGHTLY) == before
    report = {r.dataset: r.rows for r in nightly.refresh(m, workdir).collect()}
    assert report["sales_orders"] == report["order_items"] == 3


def test_many_small_additions_are_written_as_one(spark, workdir):
    for number in range(MOST_ADDITIONS + 2):
        tables = PublishedTables(spark, workdir, {"numbers": lambda rows: rows.distinct()})
        tables.add("numbers", spark.range(number % 3, number % 3 + 1).coalesce(1))
        tables.publish()
    kept = PublishedTables(spark, workdir)
    assert len(kept._folders["numbers"]) == 2 and kept.read("numbers").distinct().count() == 3


def test_periods_follow_each_other_and_end_with_the_latest_status(spark, odd_model):
    history = status.order_status_history(odd_model.orders, odd_model.status_changes).collect()
    by_order = {}
    for r in history:
        by_order.setdefault(r.order_id, []).append(r)
    updated = {r.order_id: r.status for r in status.apply_status_changes(odd_model.orders, odd_model.status_changes).collect()}
    assert set(by_order) == set(updated)
    for order, periods in by_order.items():
        periods.sort(key=lambda r: (r.valid_from is not None, r.valid_from))
        assert periods[0].valid_from is None and periods[-1].valid_to is None and periods[-1].status == updated[order]
        assert all(a.valid_to == b.valid_from and a.status != b.status for a, b in zip(periods, periods[1:]))
    moment = dt.datetime(2024, 6, 1)
    as_of = status.status_as_of(status.order_status_history(odd_model.orders, odd_model.status_changes), F.lit(moment)).collect()
    earlier = odd_model.status_changes.where(F.col("changed_at") <= F.lit(moment))
    assert {r.order_id: r.status for r in as_of} == {
        r.order_id: r.status for r in status.apply_status_changes(odd_model.orders, earlier).collect()}


def test_cleaning_cleaned_tables_changes_nothing(spark, odd_model, workdir):
    assert cleaning.standardise_sales_tables(odd_model, workdir).count() > 0
    tables = PublishedTables(spark, workdir)
    cleaned = odd_model.replace(**{name: tables.read(name) for name in cleaning.TABLES})
    assert all(cleaned.table(name).count() == odd_model.table(name).count() for name in cleaning.TABLES)
    assert cleaning.standardise_sales_tables(cleaned, workdir).collect() == []


def test_values_made_up_to_need_cleaning(spark, workdir):
    products = [{"product_id": i, "product_name": n, "category": c} for i, (n, c) in enumerate(
        [("　Lamp\xa0", "Home"), ("a  b", " home "), ("É", "HOME"), ("", "HOME"), (" ", "Über"), (None, "über"), ("\x1cx", "ÜBER")])]
    m = build_model(spark, products=products,
                    customers=[{"customer_id": 1, "segment": "small  business"}, {"customer_id": 2, "segment": " smaLL business"}],
                    sales_orders=[{"order_id": 1, "status": "SHIPPED "}, {"order_id": 2, "status": "delivered"}, {"order_id": 3}])
    found = {(r.column_name, r.row_id): r.new_value for r in cleaning.standardise_sales_tables(m, workdir).collect()}
    assert found == {("product_name", 0): "Lamp", ("product_name", 4): "", ("category", 0): "HOME", ("category", 1): "HOME",
                     ("category", 4): "ÜBER", ("segment", 2): "Small Business", ("status", 1): "SHIPPED", ("status", 2): "Delivered"}


def test_merged_customers_stay_as_they_are_when_merged_again(spark, odd_model, workdir):
    merged = customers.merge_duplicate_customers(odd_model, workdir).collect()
    assert sum(r.merged_rows for r in merged) == odd_model.customers.count()
    tables = PublishedTables(spark, workdir)
    names = odd_model.customers.columns
    again = customers.merge_duplicate_customers(odd_model.replace(
        customers=tables.read("customers").select(*names), sales_orders=tables.read("sales_orders")), workdir).collect()
    assert {r.merged_rows for r in again} == {1}
    assert sorted(map(str, (r[:-2] + r[-1:] for r in again))) == sorted(map(str, (r[:-2] + r[-1:] for r in merged)))


def test_a_kept_customer_takes_what_it_lacks(spark, workdir):
    person = lambda i, email, **more: {"customer_id": i, "customer_name": f"n{i}", "segment": "Consumer", "email": email, **more}
    m = build_model(spark, **{**base_tables(), "customers": [
        person(5, " A@x.example"), person(7, "a@X.example ", city="Pune"), person(9, "a@x.example", city="Agra", region_id=2),
        person(10, None), person(11, " "), person(12, " ")]}, sales_orders=[{"order_id": 1, "customer_id": 9}, {"order_id": 2, "customer_id": 77}])
    found = {r.customer_id: r for r in customers.merge_duplicate_customers(m, workdir).collect()}
    assert {i: (r.merged_rows, r.orders) for i, r in found.items()} == {5: (3, 1), 10: (1, 0), 11: (1, 0), 12: (1, 0)}
    assert (found[5].customer_name, found[5].city, found[5].region_id, found[5].email) == ("n5", "Pune", 2, " A@x.example")
    assert [r.customer_id for r in PublishedTables(spark, workdir).read("sales_orders").orderBy("order_id").collect()] == [5, 77]


def test_every_line_has_one_member_in_every_dimension(spark, odd_model, workdir):
    star.publish_star_schema(odd_model, workdir)
    tables = PublishedTables(spark, workdir)
    fact = tables.read("fact_sales")
    assert fact.count() == odd_model.items.select("item_id").distinct().count()
    for dimension, key in star.KEYS.items():
        assert fact.join(tables.read(f"dim_{dimension}").select(key).distinct(), key).count() == fact.count()
    assert tables.read("dim_product").where("product_id = -1").first().product_name == "Unknown"


def test_first_order_month_is_found_across_years(spark):
    m = build_model(spark, **orders((1, 1, "2023-12-31", "Delivered"), (2, 1, "2024-02-01", "Delivered"), (3, 99, "2024-02-29", "Delivered"),
                                    (4, 2, "2023-01-01", "Pending")))
    assert [tuple(r)[:4] for r in customers.cohort_retention(m).collect()] == [
        (day("2023-12-01"), 0, 1, 1), (day("2023-12-01"), 2, 1, 1), (day("2024-02-01"), 0, 1, 1)]
