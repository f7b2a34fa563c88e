"""Batch jobs that materialise datasets: the ETL layers, report workbooks and charts.

Each job writes every dataset to its own folder (replacing earlier output)
and reports one row per dataset with the number of rows written. The fact they share is persisted for the duration of the job, so it
is computed once and not once per dataset; if an executor is lost, the missing
blocks are recomputed from the source tables.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.plans import core, reports, summaries
from revlens.plans.fact import product_list_margin, sales_detail, sales_fact
from revlens.plans.views import delivered
from revlens.session import output_root
from revlens.operators.aggregates import computed_once
from revlens.sources.files import write_dataset
from revlens.sources.model import SalesModel

DATASET_ROWS = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("rows", T.LongType())])

Builder = Callable[[], DataFrame]


def write_datasets(spark: SparkSession, out_dir: str, datasets: Iterable[tuple[str, Builder]],
                   fmt: str = "csv") -> DataFrame:
    """Write each named dataset to ``out_dir/<name>`` and return (dataset, rows written).

    Rows are counted while they are written (an ``Observation`` on the write),
    so no dataset is computed or read twice.
    """
    counts = []
    for name, build in datasets:
        seen = Observation(f"rows_{name}")
        write_dataset(build().observe(seen, F.count(F.lit(1)).alias("rows")), os.path.join(out_dir, name), fmt)
        counts.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(counts, DATASET_ROWS)


def _summary_datasets(dlv: DataFrame) -> list[tuple[str, Builder]]:
    return [
        ("monthly_summary", lambda: summaries.monthly_summary(dlv)),
        ("category_summary", lambda: summaries.category_summary(dlv)),
        ("region_summary", lambda: summaries.region_summary(dlv)),
        ("product_performance", lambda: summaries.product_summary(dlv)),
        ("rep_performance", lambda: summaries.rep_summary(dlv)),
        ("segment_summary", lambda: summaries.segment_summary(dlv)),
    ]


def export_raw_layer(m: SalesModel, out_dir: str, fmt: str = "csv", fact: DataFrame | None = None) -> DataFrame:
    """Write the fact (all statuses) and four dimensions as headed files."""
    fact = fact if fact is not None else sales_fact(m)
    return write_datasets(m.spark, out_dir, [
        ("sales_raw", lambda: fact),
        ("products", lambda: product_list_margin(m)),
        ("customers", lambda: m.customers),
        ("regions", lambda: m.regions),
        ("sales_reps", lambda: m.reps),
    ], fmt)


def export_summaries(m: SalesModel, out_dir: str, fmt: str = "csv", fact: DataFrame | None = None) -> DataFrame:
    """Materialise the six Delivered summaries from one shared fact: ``fact``, which the caller persists, or one built here."""
    if fact is not None:
        return write_datasets(m.spark, out_dir, _summary_datasets(delivered(fact)), fmt)
    dlv = delivered(sales_fact(m)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_datasets(m.spark, out_dir, _summary_datasets(dlv), fmt)
    finally:
        dlv.unpersist()


def etl_fact_and_summaries(m: SalesModel, out_dir: str, fmt: str = "csv") -> DataFrame:
    """The batch ETL: build the fact, write the raw layer, then the six Delivered summaries."""
    fact = sales_fact(m).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        raw = export_raw_layer(m, os.path.join(out_dir, "raw"), fmt, fact)
        processed = export_summaries(m, os.path.join(out_dir, "processed"), fmt, fact)
    finally:
        fact.unpersist()
    return raw.unionByName(processed)


def excel_report_datasets(m: SalesModel, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the data of the seven-sheet workbook (plus the customer tiers sheet's table)."""
    fact = sales_fact(m).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_datasets(m.spark, out_dir, [
            ("sales_data", lambda: sales_detail(fact)),
            ("headline_kpis", lambda: summaries.headline_kpis(fact)),
            ("monthly_summary", lambda: summaries.monthly_summary(fact)),
            ("category_totals", lambda: reports.category_totals(fact)),
            ("region_ranking", lambda: reports.region_ranking(fact)),
            ("rep_medals", lambda: reports.rep_medals(fact)),
            ("product_ranking", lambda: reports.product_ranking(fact, 15)),
            ("customer_tiers", lambda: reports.customer_tiers(fact)),
        ], fmt)
    finally:
        fact.unpersist()


def chart_datasets(m: SalesModel, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the data behind the eight report charts."""
    fact = sales_fact(m).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_datasets(m.spark, out_dir, [
            ("monthly_trend", lambda: reports.monthly_trend_series(fact)),
            ("category", lambda: summaries.category_summary(fact)),
            ("region_share", lambda: summaries.revenue_share(fact)),
            ("top_products", lambda: reports.product_ranking(fact, 10)),
            ("reps", lambda: summaries.rep_summary(fact)),
            ("segments", lambda: summaries.segment_summary(fact)),
            ("discount_margin", lambda: reports.discount_margin_points(fact)),
            ("status_by_month", lambda: reports.status_by_month(fact)),
        ], fmt)
    finally:
        fact.unpersist()


# Titles of the exploratory report's sections, in order.
EDA_SECTIONS = (
    "Headline figures", "Orders by status", "Revenue by category", "Monthly trend",
    "Revenue by region", "Top products", "Rep performance", "Segments",
    "Discount and margin", "Year-over-year growth",
)


def eda_report(m: SalesModel, top_n: int = 5) -> DataFrame:
    """The ten-section exploratory report as rows of (section, title, row as JSON).

    Each section is a distributed query over one cached copy of the fact; only
    the sections' (small) result rows are serialised to JSON so that they can
    share one table.
    """
    return computed_once(sales_fact(m), lambda fact: _eda_sections(m, fact, top_n))


def _eda_sections(m: SalesModel, fact: DataFrame, top_n: int) -> DataFrame:
    parts = [
        summaries.headline_kpis(fact),
        summaries.status_counts(fact),
        summaries.category_summary(fact),
        summaries.monthly_summary(fact),
        summaries.region_summary(fact),
        reports.product_ranking(fact, top_n),
        summaries.rep_summary(fact),
        summaries.segment_summary(fact),
        summaries.discount_margin_correlation(fact),
        core.yoy_revenue_growth(m),
    ]
    out = None
    for i, (title, df) in enumerate(zip(EDA_SECTIONS, parts), start=1):
        rows = df.select(F.lit(i).alias("section"), F.lit(title).alias("title"),
                         F.to_json(F.struct(*df.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out


def etl_fact_and_summaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return etl_fact_and_summaries(SalesModel.load(spark, tables_dir),
                                  output_root(spark, "etl_fact_and_summaries", tables_dir))


def export_raw_layer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_raw_layer(SalesModel.load(spark, tables_dir), output_root(spark, "export_raw_layer", tables_dir))


def export_summaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_summaries(SalesModel.load(spark, tables_dir), output_root(spark, "export_summaries", tables_dir))


def excel_report_datasets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return excel_report_datasets(SalesModel.load(spark, tables_dir),
                                 output_root(spark, "excel_report_datasets", tables_dir))


def chart_datasets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_datasets(SalesModel.load(spark, tables_dir), output_root(spark, "chart_datasets", tables_dir))


def eda_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eda_report(SalesModel.load(spark, tables_dir))
