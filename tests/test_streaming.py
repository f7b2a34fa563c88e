"""Streaming jobs over a feed split into files: results equal the batch answer, across restarts."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from revlens.plans import intake, reference_sql, status
from revlens.streaming import daily_intake, latest_status, order_intake, request_counts
from tests.compare import assert_same_rows


def _split_feed(df, folder: str, table: str, parts: int, order_col: str) -> list[str]:
    """Write ``df`` as ``parts`` single-file folders in arrival order; return their paths."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, parts: list[str], feed_dir: str, table: str, upto: int) -> None:
    """Make the first ``upto`` part files visible in the streamed table folder, oldest first."""
    target = os.path.join(feed_dir, f"{table}.parquet")
    os.makedirs(target, exist_ok=True)
    for i, src in enumerate(parts[:upto], start=1):
        name = f"part-{i:05d}.parquet"
        if os.path.exists(os.path.join(target, name)):
            continue
        (data,) = [f for f in os.listdir(src) if f.endswith(".parquet")]
        with open(os.path.join(src, data), "rb") as fin, open(os.path.join(target, name), "wb") as fout:
            fout.write(fin.read())
        os.utime(os.path.join(target, name), (1_700_000_000 + i, 1_700_000_000 + i))


def test_status_stream_restarts_without_loss_or_repeats(spark, odd_model, odd_duck, workdir):
    changes = odd_model.status_changes.unionByName(odd_model.status_changes.limit(200))
    parts = _split_feed(changes, os.path.join(workdir, "parts"), "order_status_changes", 4, "changed_at")
    feed, out = os.path.join(workdir, "feed"), os.path.join(workdir, "out")
    _stage(spark, parts, feed, "order_status_changes", 2)
    latest_status.run_latest_status(spark, feed, out)
    _stage(spark, parts, feed, "order_status_changes", 4)
    final = latest_status.run_latest_status(spark, feed, out)
    assert_same_rows(final, odd_duck, reference_sql("stream_latest_order_status"))
    assert sorted(final.collect()) == sorted(status.latest_changes(odd_model.status_changes).collect())


def test_intake_stream_creates_each_order_once(spark, odd_model, workdir):
    requests = odd_model.requests
    parts = _split_feed(requests, os.path.join(workdir, "parts"), "order_requests", 3, "received_at")
    feed, out = os.path.join(workdir, "feed"), os.path.join(workdir, "out")
    _stage(spark, parts, feed, "order_requests", 1)
    order_intake.run_order_intake(odd_model, feed, out)
    _stage(spark, parts, feed, "order_requests", 3)
    outcomes = order_intake.run_order_intake(odd_model, feed, out)
    again = order_intake.run_order_intake(odd_model, feed, out)
    assert outcomes.count() == again.count() == requests.select("request_id").distinct().count()
    created = outcomes.where(F.col("order_id").isNotNull())
    assert created.select("order_id").distinct().count() == created.count()
    assert created.select("item_id").distinct().count() == created.count()
    top_order = odd_model.orders.agg(F.max("order_id")).first()[0]
    top_item = odd_model.items.agg(F.max("item_id")).first()[0]
    assert created.agg(F.min("order_id")).first()[0] > top_order
    assert created.agg(F.min("item_id")).first()[0] > top_item
    batch = intake.create_orders(odd_model, requests).drop("order_id", "item_id")
    assert sorted(outcomes.drop("order_id", "item_id").collect()) == sorted(batch.collect())


def test_a_backlog_is_taken_in_at_once(spark, odd_model, workdir):
    parts = _split_feed(odd_model.requests, os.path.join(workdir, "parts"), "order_requests", 5, "received_at")
    feed, out = os.path.join(workdir, "feed"), os.path.join(workdir, "out")
    _stage(spark, parts, feed, "order_requests", 5)
    outcomes = order_intake.run_order_intake(odd_model, feed, out)
    assert len(os.listdir(os.path.join(out, "versions"))) == 1
    by_file = order_intake.run_order_intake(odd_model, feed, os.path.join(workdir, "by_file"), files_per_batch=1)
    assert len(os.listdir(os.path.join(workdir, "by_file", "versions"))) == 5
    ids = ("order_id", "item_id")
    assert sorted(outcomes.drop(*ids).collect()) == sorted(by_file.drop(*ids).collect())


def test_hourly_counts_final_result_after_restart(spark, odd_model, odd_duck, workdir):
    parts = _split_feed(odd_model.requests, os.path.join(workdir, "parts"), "order_requests", 3, "received_at")
    feed, out = os.path.join(workdir, "feed"), os.path.join(workdir, "out")
    _stage(spark, parts, feed, "order_requests", 2)
    request_counts.run_hourly_counts(spark, feed, out)
    _stage(spark, parts, feed, "order_requests", 3)
    final = request_counts.run_hourly_counts(spark, feed, out)
    assert_same_rows(final, odd_duck, reference_sql("stream_hourly_request_counts"))


def test_daily_intake_updates_late_days(spark, odd_model, odd_duck, workdir):
    parts = _split_feed(odd_model.requests, os.path.join(workdir, "parts"), "order_requests", 3, "received_at")
    feed, out = os.path.join(workdir, "feed"), os.path.join(workdir, "out")
    _stage(spark, parts, feed, "order_requests", 1)
    daily_intake.run_daily_intake(odd_model, feed, out)
    _stage(spark, parts, feed, "order_requests", 3)
    final = daily_intake.run_daily_intake(odd_model, feed, out)
    assert_same_rows(final, odd_duck, reference_sql("stream_daily_intake_by_order_date"))
