"""Streaming counts of incoming order requests per hour of arrival.

Distinct counts can't be kept by a streaming aggregation, so each micro-batch
adds its requests to a table of those seen, and an hour's row (requests,
customers, units) is counted from there. It is emitted once the watermark, the
latest arrival seen minus the allowed lateness, has passed the hour's end. A
request that arrives later still belongs to the table too, and its hour's row
is corrected. Nothing is dropped as late.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.aggregates import attach_totals
from revlens.plans.intake import unique_requests
from revlens.session import output_root
from revlens.sources import schemas
from revlens.sources.model import table_path
from revlens.sources.published import PublishedTables
from revlens.streaming.feeds import run_until_caught_up, stream_table

HOUR = 3600
DEFAULT_LATENESS_SECONDS = HOUR


def hourly_handler(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = PublishedTables(batch.sparkSession, out_dir, {"seen_requests": unique_requests})
        tables.add("seen_requests", unique_requests(batch).select("request_id", "customer_id", "quantity", "received_at"))
        tables.publish()

    return handle


def hourly_counts(spark: SparkSession, out_dir: str, lateness: int | None = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """(window_start, window_end, requests, customers, units) of the hours that the watermark has passed.

    With ``lateness`` None, of all hours: for when no more requests will come.
    """
    seen = PublishedTables(spark, out_dir).read("seen_requests")
    seen = spark.createDataFrame([], schemas.ORDER_REQUESTS) if seen is None else seen
    start = F.floor(F.unix_seconds("received_at") / HOUR) * HOUR
    hours = unique_requests(seen).groupBy(start.alias("start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"))
    if lateness is not None:
        hours = attach_totals(hours, seen.agg(F.unix_seconds(F.max("received_at")).alias("latest"))).where(
            F.col("start") + HOUR <= F.col("latest") - lateness)
    return hours.select(F.timestamp_seconds("start").alias("window_start"), F.timestamp_seconds(F.col("start") + HOUR).alias("window_end"),
                        "requests", "customers", "units").orderBy("window_start")


def run_hourly_counts(spark: SparkSession, requests_folder: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over the request files present now, and count all hours, as if no more were to come."""
    stream = stream_table(spark, requests_folder, "order_requests", schemas.ORDER_REQUESTS, files_per_batch)
    run_until_caught_up(stream, hourly_handler(out_dir), os.path.join(out_dir, "_checkpoint"))
    return hourly_counts(spark, out_dir, None)


def stream_hourly_request_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = table_path(tables_dir, "order_requests")
    return run_hourly_counts(spark, tables_dir, output_root(spark, "stream_hourly_request_counts", tables_dir, [feed]))
