"""Streaming order intake: validate requests as they arrive and create orders exactly once.

Each micro-batch adds its new orders, lines and outcomes (an order or a reject
with its reason) and publishes them together. Requests that have an outcome are
skipped, and new ids continue after every id given before, so neither a
redelivered request nor a batch that Spark repeats creates a second order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revlens.plans.intake import apply_requests
from revlens.session import output_root
from revlens.sources import schemas
from revlens.sources.model import SalesModel, table_path
from revlens.sources.published import PublishedTables
from revlens.streaming.feeds import run_until_caught_up, stream_table


def intake_handler(m: SalesModel, out_dir: str):
    """The ``foreachBatch`` function of the intake stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_requests(m, batch, out_dir)

    return handle


def run_order_intake(m: SalesModel, requests_folder: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the intake stream over the request files present now; return all outcomes so far."""
    stream = stream_table(m.spark, requests_folder, "order_requests", schemas.ORDER_REQUESTS, files_per_batch)
    run_until_caught_up(stream, intake_handler(m, out_dir), os.path.join(out_dir, "_checkpoint"))
    outcomes = PublishedTables(m.spark, out_dir).read("outcomes")
    return apply_requests(m, m.requests.limit(0), out_dir) if outcomes is None else outcomes


def stream_order_intake_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = SalesModel.load(spark, tables_dir)
    feed = table_path(tables_dir, "order_requests")
    return run_order_intake(m, tables_dir, output_root(spark, "stream_order_intake", tables_dir, [feed]))
