"""The nightly run: both feeds applied, then the fact and its summaries from the updated tables.

Everything that a night writes is published together, so a report never mixes
two nights, and a run that stops half way leaves the last night's tables in
place. Feeds may be delivered again or late: changes and requests that were
applied before aren't applied again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans import summaries
from revlens.plans.fact import sales_fact
from revlens.plans.intake import answer, outcome_headers, outcome_lines
from revlens.plans.status import merge_changes
from revlens.plans.views import delivered
from revlens.session import output_root
from revlens.sources.model import SalesModel, table_path
from revlens.sources.published import PublishedTables, month_of
from revlens.sources.schemas import AMOUNT

SUMMARIES = {
    "monthly_summary": summaries.monthly_summary, "category_summary": summaries.category_summary,
    "region_summary": summaries.region_summary, "product_summary": summaries.product_summary,
    "rep_summary": summaries.rep_summary, "segment_summary": summaries.segment_summary,
}


def _update_lines(m: SalesModel, tables: PublishedTables) -> None:
    """Take in the order lines that the source table has gained since the last night, each once."""
    kept, lines = tables.read("order_items"), m.lines()
    if kept is None:
        tables.replace("order_items", lines)
        return
    gained = lines.join(kept.select("item_id"), "item_id", "left_anti").select(*lines.columns)
    if not gained.isEmpty():
        tables.add("order_items", gained)


def updated_model(m: SalesModel, tables: PublishedTables) -> SalesModel:
    """The model with the orders and lines kept in ``tables``."""
    return m.replace(**{name: tables.read(name).select(*m.table(name).columns) for name in ("sales_orders", "order_items")})


def refresh(m: SalesModel, out_dir: str) -> DataFrame:
    """Run the night over the model's feeds and publish its tables; return (dataset, rows, revenue) of each.

    ``out_dir`` then has the updated ``sales_orders`` and ``order_items``, the
    ``outcomes`` of all requests (rejected ones with their reason), the
    ``unknown_order_changes`` that were set aside, the fact ``sales_raw`` and six
    summaries. Status changes come first, so they never touch an order that the
    same night creates.
    """
    tables = PublishedTables(m.spark, out_dir)
    merge_changes(m, tables)
    _update_lines(m, tables)
    now = updated_model(m, tables)
    outcomes = answer(now, m.requests, tables.read("outcomes"))
    if tables.read("outcomes") is None or not outcomes.isEmpty():
        headers = outcome_headers(outcomes).withColumns({
            "changed_at": F.lit(None).cast("timestamp"), "change_id": F.lit(None).cast("long"), "stored_month": month_of("order_date")})
        tables.add("sales_orders", headers, "stored_month")
        tables.add("order_items", outcome_lines(outcomes))
        tables.add("outcomes", outcomes)
    tables.replace("sales_raw", sales_fact(updated_model(m, tables)))
    sold = delivered(tables.read("sales_raw"))
    for name, summary in SUMMARIES.items():
        tables.replace(name, summary(sold))
    tables.publish()
    return _report(tables)


def _report(tables: PublishedTables) -> DataFrame:
    def one(name: str) -> DataFrame:
        rows = tables.read(name)
        revenue = F.sum("revenue") if "revenue" in rows.columns else F.lit(None)
        return rows.agg(F.count(F.lit(1)).alias("rows"), revenue.cast(AMOUNT).alias("revenue")).select(
            F.lit(name).alias("dataset"), "rows", "revenue")

    return reduce(DataFrame.unionByName, map(one, ("sales_orders", "order_items", "sales_raw", *SUMMARIES)))


def nightly_sales_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = [table_path(tables_dir, name) for name in ("order_status_changes", "order_requests")]
    return refresh(SalesModel.load(spark, tables_dir), output_root(spark, "nightly_sales_refresh", tables_dir, feeds))
