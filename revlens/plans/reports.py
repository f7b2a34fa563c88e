"""Datasets behind the report workbook and charts (Delivered fact, rounded lines).

Positional ranks (1, 2, 3... with no repeats) use a deterministic tie-break on
the group names, and run through the bucketed ranking in
``revlens.operators.ranking`` rather than a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators.aggregates import attach_totals, by_order_then, checkpointed
from revlens.operators.ranking import position_by
from revlens.plans.fact import sales_fact
from revlens.plans.summaries import category_summary, monthly_summary, product_summary, region_summary, rep_summary
from revlens.plans.views import delivered
from revlens.sources.model import SalesModel

# Medals of the first three positions of the rep leaderboard, in order.
MEDALS = ("Gold", "Silver", "Bronze")
# Customer value tiers from the lowest third of monetary value to the highest.
TIER_LABELS = ("Bronze", "Silver", "Gold")
STATUSES = ("Delivered", "Pending", "Cancelled", "Returned")
LAKH = 100000


def category_totals(fact: DataFrame) -> DataFrame:
    """Category summary by revenue with an appended 'TOTAL' row carrying only revenue and profit."""
    cats = checkpointed(category_summary(fact)).select(F.lit(False).alias("is_total"), "*")
    total = cats.agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")).select(
        F.lit(True).alias("is_total"), F.lit("TOTAL").alias("category"), "revenue", "profit",
        F.lit(None).cast("long").alias("units"), F.lit(None).cast("decimal(38,2)").alias("margin_pct"),
    )
    return cats.unionByName(total).orderBy("is_total", F.col("revenue").desc_nulls_last(), "category")


def region_ranking(fact: DataFrame) -> DataFrame:
    """Region summary with a positional revenue rank (ties to the smaller name)."""
    ranked = position_by(region_summary(fact), "revenue", ties=["region_name"]).withColumn("rank", F.col("rank").cast("int"))
    return ranked.select("rank", "region_name", "revenue", "profit", "orders").orderBy("rank")


def rep_medals(fact: DataFrame) -> DataFrame:
    """Rep-region rows ranked by revenue; the first three get gold, silver and bronze."""
    ranked = position_by(rep_summary(fact), "revenue", ties=["rep_name", "region_name"]).withColumn("rank", F.col("rank").cast("int"))
    medal = F.element_at(F.array(*[F.lit(x) for x in MEDALS]), F.col("rank"))
    return ranked.select(
        "rank", "rep_name", "region_name", "orders", "revenue",
        F.when(F.col("rank") <= len(MEDALS), medal).alias("medal"),
    ).orderBy("rank")


def product_ranking(fact: DataFrame, n: int = 15) -> DataFrame:
    """Top ``n`` product names by Delivered revenue, numbered 1..n."""
    order = [F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last(),
             F.col("category").asc_nulls_last()]
    top = product_summary(fact).orderBy(*order).limit(n)
    # At most n rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "product_name", "category", "revenue", "profit", "units").orderBy("rank")


def customer_tiers(fact: DataFrame, labels: tuple[str, str, str] = TIER_LABELS) -> DataFrame:
    """Frequency and monetary value per customer name, segment and region, with a value tier.

    Tiers are three equal-width bins of monetary value between its least and
    greatest value, closed on the right; when all values are equal every
    customer is in the middle tier.
    """
    per = by_order_then(delivered(fact), ["customer_name", "segment", "region_name"], ["revenue"])
    per = checkpointed(per.select("customer_name", "segment", "region_name",
                                  F.col("orders").cast("long").alias("frequency"), F.col("revenue").alias("monetary")))
    bounds = per.agg(F.min("monetary").alias("_lo"), F.max("monetary").alias("_hi"))
    rows = attach_totals(per, bounds)
    x, lo, hi = F.col("monetary"), F.col("_lo"), F.col("_hi")
    span = hi - lo
    tier = (
        F.when(x.isNull(), F.lit(None))
        .when(lo == hi, F.lit(labels[1]))
        .when((x - lo) * 3 <= span, F.lit(labels[0]))
        .when((x - lo) * 3 <= span * 2, F.lit(labels[1]))
        .otherwise(F.lit(labels[2]))
    )
    return rows.select("customer_name", "segment", "region_name", "frequency", "monetary",
                       tier.alias("rfm_tier")).orderBy(
        F.col("monetary").desc_nulls_last(), "customer_name", "segment", "region_name"
    )


def monthly_trend_series(fact: DataFrame, unit: int = LAKH) -> DataFrame:
    """Monthly Delivered revenue and profit as two series, in units of ``unit`` (lakhs)."""
    ms = monthly_summary(fact).select(
        "year", "month", "month_name",
        (F.col("revenue").cast("double") / F.lit(float(unit))).alias("revenue"),
        (F.col("profit").cast("double") / F.lit(float(unit))).alias("profit"),
    )
    long = ms.unpivot(["year", "month", "month_name"], ["revenue", "profit"], "series", "value")
    return long.orderBy("year", "month", "series")


def discount_margin_points(fact: DataFrame) -> DataFrame:
    """One point per Delivered line: discount in percent, line margin and line revenue."""
    return delivered(fact).select(
        "item_id", (F.col("discount") * 100).cast("decimal(6,2)").alias("discount_pct"),
        "margin_pct", "revenue",
    )


def status_by_month(fact: DataFrame) -> DataFrame:
    """Fact rows per month name (years pooled) and status, zero-filled, January to December."""
    counts = [F.count_if(F.col("status") == F.lit(s)).alias(s.lower()) for s in STATUSES]
    return fact.groupBy("month", "month_name").agg(*counts).orderBy("month")


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_fact(SalesModel.load(spark, tables_dir))


def category_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_totals(_fact(spark, tables_dir))


def region_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_ranking(_fact(spark, tables_dir))


def rep_medals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep_medals(_fact(spark, tables_dir))


def product_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_ranking(_fact(spark, tables_dir))


def customer_tiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_tiers(_fact(spark, tables_dir))


def monthly_trend_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_trend_series(_fact(spark, tables_dir))


def discount_margin_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discount_margin_points(_fact(spark, tables_dir))


def status_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_by_month(_fact(spark, tables_dir))
