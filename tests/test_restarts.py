"""Jobs that keep state: after a restart, after a stop half way, and with one feed after another."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from revlens.plans import intake, measures, status
from revlens.session import output_root
from revlens.sources.published import PublishedTables
from revlens.streaming import order_intake, request_counts
from tests.builders import D, base_tables, build_model, day


def orders(*rows):
    heads = [{"order_id": i, "customer_id": c, "rep_id": 100, "order_date": day(d), "status": s} for i, c, d, s in rows]
    lines = [{"item_id": r["order_id"], "order_id": r["order_id"], "product_id": 10, "quantity": 1,
              "unit_price": D("100.00"), "discount": D("0.00")} for r in heads]
    return {**base_tables(), "sales_orders": heads, "order_items": lines}


def change(number, order, new, at=1):
    return {"change_id": number, "order_id": order, "status": new, "changed_at": dt.datetime(2024, 5, at)}


def test_output_folder_is_the_same_in_the_next_application(spark, workdir):
    tables = os.path.join(workdir, "tables")
    feed = f"{tables}/feed.parquet"
    spark.range(1).coalesce(1).write.parquet(f"{tables}/a.parquet")
    spark.range(1).coalesce(1).write.parquet(feed)
    kept = spark.conf.get("revlens.output.dir", None)
    before = spark.sparkContext.getCheckpointDir()
    spark.conf.unset("revlens.output.dir")
    spark.sparkContext.setCheckpointDir(workdir)  # makes a new folder of its own each time, as a new application does
    first = output_root(spark, "job", tables, [feed])
    spark.sparkContext.setCheckpointDir(workdir)
    assert output_root(spark, "job", tables, [feed]) == first
    spark.range(2).coalesce(1).write.mode("overwrite").parquet(f"{tables}/a.parquet")  # another table is written anew
    for number in range(12):  # and the feed goes on
        spark.range(number).coalesce(1).write.mode("append").parquet(feed)
    assert output_root(spark, "job", tables, [feed]) == first
    assert output_root(spark, "job", tables) == output_root(spark, "job", tables) != first
    spark.range(2).coalesce(1).write.mode("overwrite").parquet(feed)
    assert output_root(spark, "job", tables, [feed]) != first
    spark.sparkContext.setCheckpointDir(before)
    if kept:
        spark.conf.set("revlens.output.dir", kept)


def stopped_publishing(monkeypatch):
    """Jobs now stop just before the change that they have written becomes visible."""
    monkeypatch.setattr(PublishedTables, "publish", lambda self: (_ for _ in ()).throw(RuntimeError("stopped")))


def test_an_hour_is_counted_when_its_batch_is_replayed(spark, workdir, monkeypatch):
    def batch(number, hour):
        return spark.createDataFrame([(number, 1, 2, dt.datetime(2024, 12, 30, hour, 5))],
                                     "request_id long, customer_id long, quantity int, received_at timestamp")

    def counts(**kwargs):
        return [(r.window_start.hour, r.requests) for r in request_counts.hourly_counts(spark, workdir, **kwargs).collect()]

    handle = request_counts.hourly_handler(workdir)
    handle(batch(1, 10), 0)
    assert counts() == []
    with monkeypatch.context() as stopped:
        stopped_publishing(stopped)
        with pytest.raises(RuntimeError):
            handle(batch(2, 14), 1)
    assert counts(lateness=None) == [(10, 1)]
    handle(batch(2, 14), 1)
    handle(batch(2, 14), 1)
    assert counts() == [(10, 1)] and counts(lateness=None) == [(10, 1), (14, 1)]
    handle(batch(3, 10), 2)
    assert counts() == [(10, 2)]


def test_a_second_feed_keeps_the_changes_of_the_first(spark, workdir):
    tables = orders((1, 1, "2024-01-05", "Pending"), (2, 1, "2024-02-05", "Pending"))
    status.merge_status_changes(build_model(spark, **tables, order_status_changes=[change(1, 1, "Delivered")]), workdir)
    now = status.merge_status_changes(
        build_model(spark, **tables, order_status_changes=[change(2, 2, "Cancelled", 2)]), workdir)
    assert {r.order_id: r.status for r in now.collect()} == {1: "Delivered", 2: "Cancelled"}


def test_a_late_change_loses_and_set_aside_changes_stay(spark, workdir):
    tables = orders((1, 1, "2024-01-05", "Pending"), (2, 1, "2024-02-05", "Pending"))
    feeds = [[change(7, 1, "Delivered", 20), change(1, 50, "Delivered")], [change(3, 1, "Cancelled", 3), change(2, 60, "Returned")],
             [change(8, 50, "Returned", 9)], []]
    for feed in feeds:
        now = status.merge_status_changes(build_model(spark, **tables, order_status_changes=feed), workdir)
        assert {r.order_id: r.status for r in now.collect()} == {1: "Delivered", 2: "Pending"}
    assert sorted(r.change_id for r in PublishedTables(spark, workdir).read("unknown_order_changes").collect()) == [1, 2, 8]
    # Order 50 comes in later: the changes from before stay aside, a new one counts.
    tables = orders((1, 1, "2024-01-05", "Pending"), (50, 1, "2024-02-05", "Pending"))
    now = status.merge_status_changes(build_model(spark, **tables, order_status_changes=[f for feed in feeds for f in feed]), workdir)
    assert {r.order_id: r.status for r in now.collect()} == {1: "Delivered", 2: "Pending", 50: "Pending"}
    now = status.merge_status_changes(build_model(spark, **tables, order_status_changes=[change(9, 50, "Delivered", 4)]), workdir)
    assert {r.order_id: r.status for r in now.collect()} == {1: "Delivered", 2: "Pending", 50: "Delivered"}


def test_a_month_without_delivered_orders_leaves_the_stored_kpis(spark, workdir):
    m = build_model(spark, **orders((1, 1, "2024-01-05", "Delivered"), (2, 1, "2024-02-05", "Delivered")))
    updated = m.orders.withColumn("status", F.when(F.col("order_id") == 1, "Returned").otherwise(F.col("status")))
    kpi = status.refresh_monthly_kpi(m, updated, workdir)
    assert [(r.year, r.month) for r in kpi.collect()] == [(2024, 2)]


def test_dashboard_groups_without_a_name_and_unknown_slicers(spark):
    m = build_model(spark, **orders((1, 1, "2024-01-05", "Delivered"), (2, 3, "2024-01-06", "Delivered")))
    rows = {r.region_name: r for r in measures.dashboard_measures(m, ["region_name"]).collect()}
    assert set(rows) == {None, "North"}
    assert float(rows[None].delivered_revenue) == 100 and rows[None].total_orders == rows[None].unique_customers == 1
    with pytest.raises(ValueError, match="colour"):
        measures.dashboard_measures(m, ["region_name"], {"colour": F.col("colour") == "red"})


def requests(*numbers):
    return [{"request_id": n, "customer_id": 1 if n % 5 else 999, "rep_id": 100, "order_date": day("2024-05-02"),
             "product_id": 10, "quantity": n, "discount": D("0.00"), "received_at": dt.datetime(2024, 5, 2)} for n in numbers]


@pytest.mark.parametrize("stopped_at", ["sales_orders", "order_items", "outcomes", "versions"])
@pytest.mark.parametrize("stream", [False, True])
def test_created_orders_and_lines_appear_together_after_a_stop(spark, workdir, monkeypatch, stopped_at, stream):
    m = build_model(spark, **orders((7, 1, "2024-01-05", "Delivered")), order_requests=requests(1, 2, 5))
    handle = order_intake.intake_handler(m, workdir)
    apply = (lambda: handle(m.requests, 0)) if stream else lambda: intake.apply_requests(m, m.requests, workdir)
    with monkeypatch.context() as stopped:
        stop_at(stopped, stopped_at)
        with pytest.raises(RuntimeError):
            apply()
    assert intake.with_created_orders(m, workdir).orders.count() == 1
    apply()
    apply()
    now = intake.with_created_orders(m, workdir)
    assert sorted((r.order_id, r.status) for r in now.orders.collect()) == [(7, "Delivered"), (8, "Pending"), (9, "Pending")]
    assert sorted((r.item_id, r.order_id, r.quantity) for r in now.items.collect()) == [(7, 7, 1), (8, 8, 1), (9, 9, 2)]


def stop_at(monkeypatch, table):
    """Writing ``table`` fails, or publishing if it is ``versions``."""
    if table == "versions":
        return stopped_publishing(monkeypatch)
    write, write_parts = PublishedTables._write, PublishedTables._write_parts

    def stopping(original):
        def write_unless(self, name, *args):
            if name == table:
                raise RuntimeError("stopped")
            return original(self, name, *args)
        return write_unless

    monkeypatch.setattr(PublishedTables, "_write", stopping(write))
    monkeypatch.setattr(PublishedTables, "_write_parts", stopping(write_parts))


def test_an_empty_batch_of_requests_can_be_followed_by_others(spark, workdir):
    m = build_model(spark, **orders((7, 1, "2024-01-05", "Delivered")), order_requests=requests(5))
    assert intake.apply_requests(m, m.requests.limit(0), workdir).isEmpty()
    assert [r.reject_reason for r in intake.apply_requests(m, m.requests, workdir).collect()] == ["unknown_customer"]
    assert intake.with_created_orders(m, workdir).orders.count() == intake.with_created_orders(m, workdir).items.count() == 1
