"""Streaming upsert of the current status of every order from the change feed.

A micro-batch adds the winning change of each of its orders (latest
``changed_at``, ties to the larger ``change_id``) to a table of changes. An
order's status is the winner among its rows there, so a late or repeated change
never replaces a newer one. Now and then the table is written anew with the
winners alone, which keeps it about as large as the number of orders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revlens.plans.status import latest_changes
from revlens.session import output_root
from revlens.sources import schemas
from revlens.sources.model import table_path
from revlens.sources.published import PublishedTables
from revlens.streaming.feeds import run_until_caught_up, stream_table


def _tables(spark: SparkSession, out_dir: str) -> PublishedTables:
    return PublishedTables(spark, out_dir, {"latest_status": latest_changes})


def status_handler(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = _tables(batch.sparkSession, out_dir)
        tables.add("latest_status", latest_changes(batch))
        tables.publish()

    return handle


def current_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """(order_id, status, ship_date, changed_at, change_id) per order that has had a change."""
    changes = _tables(spark, out_dir).read("latest_status")
    return latest_changes(spark.createDataFrame([], schemas.ORDER_STATUS_CHANGES) if changes is None else changes)


def run_latest_status(spark: SparkSession, changes_folder: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the status stream over the change files present now; return the current status per order."""
    stream = stream_table(spark, changes_folder, "order_status_changes", schemas.ORDER_STATUS_CHANGES,
                          files_per_batch)
    run_until_caught_up(stream, status_handler(out_dir), os.path.join(out_dir, "_checkpoint"))
    return current_status(spark, out_dir)


def stream_latest_order_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = table_path(tables_dir, "order_status_changes")
    return run_latest_status(spark, tables_dir, output_root(spark, "stream_latest_order_status", tables_dir, [feed]))
