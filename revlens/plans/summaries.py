"""Processed-layer summaries and exploratory statistics over the Delivered fact.

Sums add the fact's line-rounded amounts; groups compare strings exactly with
null as a value of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions import pct, ratio
from revlens.operators.aggregates import attach_totals, by_order_then, computed_once
from revlens.plans.fact import sales_fact
from revlens.plans.views import delivered, monthly_kpi
from revlens.sources.model import SalesModel
from revlens.sources.schemas import AMOUNT


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Delivered orders, revenue, cost, profit and margin per month."""
    per = by_order_then(delivered(fact), ["year", "month", "month_name"], ["revenue", "cost", "profit"])
    return per.select(
        "year", "month", "month_name", F.col("orders").cast("long"), "revenue", "cost", "profit",
        pct("profit", "revenue").alias("margin_pct"),
    ).orderBy("year", "month")


def category_summary(fact: DataFrame) -> DataFrame:
    """Delivered revenue, profit, units and margin per category."""
    per = delivered(fact).groupBy("category").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"),
        F.sum("quantity").cast("long").alias("units"),
    )
    return per.select(
        "category", "revenue", "profit", "units", pct("profit", "revenue").alias("margin_pct")
    ).orderBy(F.col("revenue").desc_nulls_last(), "category")


def region_summary(fact: DataFrame) -> DataFrame:
    """Delivered revenue, profit and orders per customer region."""
    per = by_order_then(delivered(fact), ["region_name"], ["revenue", "profit"])
    return per.select("region_name", "revenue", "profit", F.col("orders").cast("long")).orderBy(
        F.col("revenue").desc_nulls_last(), "region_name"
    )


def product_summary(fact: DataFrame) -> DataFrame:
    """Delivered revenue, profit and units per product name and category (namesakes merge)."""
    per = delivered(fact).groupBy("product_name", "category").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"),
        F.sum("quantity").cast("long").alias("units"),
    )
    return per.orderBy(F.col("revenue").desc_nulls_last(), "product_name", "category")


def rep_summary(fact: DataFrame) -> DataFrame:
    """Delivered orders and revenue per rep name and customer region, all years."""
    per = by_order_then(delivered(fact), ["rep_name", "region_name"], ["revenue"])
    return per.select("rep_name", "region_name", F.col("orders").cast("long"), "revenue").orderBy(
        F.col("revenue").desc_nulls_last(), "rep_name", "region_name"
    )


def segment_summary(fact: DataFrame) -> DataFrame:
    """Delivered customers, revenue, orders and mean order value per segment."""
    per = by_order_then(delivered(fact), ["segment", "customer_id"], ["revenue"])
    per = per.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
    )
    return per.select(
        "segment", F.col("customers").cast("long"), "revenue", F.col("orders").cast("long"),
        ratio("revenue", "orders").alias("avg_order_value"),
    ).orderBy(F.col("revenue").desc_nulls_last(), "segment")


def headline_kpis(fact: DataFrame) -> DataFrame:
    """One row: Delivered lines, orders, revenue, profit, margin and mean order value.

    The mean order value averages each order's revenue, skipping orders whose
    lines all have null revenue.
    """
    per_order = delivered(fact).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
    )
    totals = per_order.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.count("revenue").alias("_valued"),
    )
    return totals.select(
        "lines", F.col("orders").cast("long"), "revenue", "profit",
        pct("profit", "revenue").alias("margin_pct"),
        ratio("revenue", "_valued").alias("avg_order_value"),
    )


def status_counts(fact: DataFrame) -> DataFrame:
    """Fact rows (lines, not orders) per stored status, all statuses."""
    return fact.groupBy("status").agg(F.count(F.lit(1)).alias("lines")).orderBy(
        F.col("lines").desc(), "status"
    )


def discount_margin_correlation(fact: DataFrame) -> DataFrame:
    """Sample Pearson r of line discount and line margin (3 places) and its sign label.

    The sums are exact decimals, so a constant column is detected exactly and
    gives a null r instead of an error; fewer than two rows also give null.
    """
    rows = delivered(fact).where(F.col("discount").isNotNull() & F.col("margin_pct").isNotNull())
    x, y = F.col("discount"), F.col("margin_pct")
    s = rows.agg(
        F.count(F.lit(1)).cast("decimal(20,0)").alias("n"),
        F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"),
    )
    n = F.col("n")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    r = F.when((n >= 2) & (vx > 0) & (vy > 0),
               cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double")))
    r3 = F.round(r, 3).cast(T.DecimalType(38, 3))
    return s.select(r3.alias("r")).select(
        "r", F.when(F.col("r") < 0, "Negative").when(F.col("r") >= 0, "Positive").alias("label")
    )


def margin_by_discount_level(fact: DataFrame) -> DataFrame:
    """Delivered lines, revenue, profit and margin per discount value (null is its own level)."""
    per = delivered(fact).groupBy("discount").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
    )
    return per.select(
        "discount", "lines", "revenue", "profit", pct("profit", "revenue").alias("margin_pct")
    ).orderBy(F.col("discount").asc_nulls_last())


def revenue_share(fact: DataFrame, by: list[str] | None = None, within: list[str] | None = None,
                  places: int = 1) -> DataFrame:
    """Delivered revenue per ``by`` group with its share of the total (or of its ``within`` parent)."""
    by = by or ["region_name"]
    per = delivered(fact).groupBy(*by).agg(F.sum("revenue").alias("revenue"))
    if within:
        parent = F.sum("revenue").over(Window.partitionBy(*within))
        out = per.withColumn("_total", parent)
    else:
        out = attach_totals(per, per.agg(F.sum("revenue").alias("_total")))
    return out.select(*by, "revenue", pct("revenue", "_total", places).alias("share_pct")).orderBy(
        *([*within] if within else []), F.col("revenue").desc_nulls_last(), *by
    )


def category_share_within_region(fact: DataFrame) -> DataFrame:
    """Delivered revenue per region and category with the category's share of its region."""
    return revenue_share(fact, ["region_name", "category"], within=["region_name"])


SUMMARY_NAMES = ("monthly_summary", "category_summary", "region_summary", "product_summary",
                 "rep_summary", "segment_summary", "monthly_kpi")


RECONCILE_COLUMNS = ("order_id", "order_date", "status", "year", "month", "month_name", "category",
                     "region_name", "product_name", "rep_name", "segment", "customer_id", "quantity",
                     "revenue", "cost", "profit", "margin_pct")


def reconcile_summary_totals(fact: DataFrame) -> DataFrame:
    """Check that each Delivered summary adds up to the Delivered fact's revenue.

    One row per summary: its revenue total, the fact's, and whether they match.
    The seven summaries are built from one cached copy of the Delivered fact.
    """
    builders = {
        "monthly_summary": monthly_summary, "category_summary": category_summary,
        "region_summary": region_summary, "product_summary": product_summary,
        "rep_summary": rep_summary, "segment_summary": segment_summary, "monthly_kpi": monthly_kpi,
    }

    def build(dlv: DataFrame) -> DataFrame:
        parts = [
            builders[name](dlv).agg(F.sum("revenue").cast(AMOUNT).alias("summary_revenue"))
            .select(F.lit(name).alias("summary"), "summary_revenue")
            for name in SUMMARY_NAMES
        ]
        summaries = parts[0]
        for p in parts[1:]:
            summaries = summaries.unionByName(p)
        fact_total = dlv.agg(F.sum("revenue").cast(AMOUNT).alias("fact_revenue"))
        out = attach_totals(summaries, fact_total)
        return out.select(
            "summary", "summary_revenue", "fact_revenue",
            F.coalesce(F.col("summary_revenue") == F.col("fact_revenue"),
                       F.col("summary_revenue").isNull() & F.col("fact_revenue").isNull()).alias("matches"),
        )

    return computed_once(delivered(fact).select(*RECONCILE_COLUMNS), build)


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_fact(SalesModel.load(spark, tables_dir))


def monthly_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_summary(_fact(spark, tables_dir))


def category_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_summary(_fact(spark, tables_dir))


def region_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_summary(_fact(spark, tables_dir))


def product_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_summary(_fact(spark, tables_dir))


def rep_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep_summary(_fact(spark, tables_dir))


def segment_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_summary(_fact(spark, tables_dir))


def headline_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return headline_kpis(_fact(spark, tables_dir))


def status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_counts(_fact(spark, tables_dir))


def discount_margin_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discount_margin_correlation(_fact(spark, tables_dir))


def margin_by_discount_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return margin_by_discount_level(_fact(spark, tables_dir))


def revenue_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_share(_fact(spark, tables_dir))


def category_share_within_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_share_within_region(_fact(spark, tables_dir))


def reconcile_summary_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_summary_totals(_fact(spark, tables_dir))
