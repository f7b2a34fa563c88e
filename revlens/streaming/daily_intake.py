"""Streaming daily intake by order date: requests, valid requests and their value.

Requests may arrive days after their order date and may be redelivered. Each
micro-batch adds its requests, validated and priced, to a table of those seen.
A day's row is summed up from there, so it includes late requests as soon as
they have arrived and counts each once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import line_revenue, round_amount
from revlens.plans.intake import unique_requests, validate_requests
from revlens.session import output_root
from revlens.sources import schemas
from revlens.sources.model import SalesModel, table_path
from revlens.sources.published import PublishedTables
from revlens.streaming.feeds import run_until_caught_up, stream_table


def _priced(m: SalesModel, requests: DataFrame) -> DataFrame:
    accepted = F.col("reject_reason").isNull()
    return validate_requests(m, unique_requests(requests)).select(
        "request_id", "order_date", accepted.alias("accepted"),
        F.when(accepted, line_revenue("quantity", "_price", "discount")).alias("value"))


def daily_handler(m: SalesModel, out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = PublishedTables(m.spark, out_dir, {"seen_requests": unique_requests})
        tables.add("seen_requests", _priced(m, batch))
        tables.publish()

    return handle


def daily_totals(m: SalesModel, out_dir: str) -> DataFrame:
    """(order_date, requests, accepted, requested_revenue) over all requests seen so far."""
    seen = PublishedTables(m.spark, out_dir).read("seen_requests")
    seen = unique_requests(_priced(m, m.requests.limit(0)) if seen is None else seen)
    return seen.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("accepted").alias("accepted"),
        round_amount(F.sum("value")).alias("requested_revenue")).orderBy("order_date")


def run_daily_intake(m: SalesModel, requests_folder: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    stream = stream_table(m.spark, requests_folder, "order_requests", schemas.ORDER_REQUESTS, files_per_batch)
    run_until_caught_up(stream, daily_handler(m, out_dir), os.path.join(out_dir, "_checkpoint"))
    return daily_totals(m, out_dir)


def stream_daily_intake_by_order_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = SalesModel.load(spark, tables_dir)
    feed = table_path(tables_dir, "order_requests")
    return run_daily_intake(m, tables_dir, output_root(spark, "stream_daily_intake_by_order_date", tables_dir, [feed]))
