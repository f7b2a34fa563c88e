"""Forecast of Delivered revenue per region for the coming months, beside the targets.

Each region's monthly Delivered revenue is fitted with a least-squares line
over the month index (``regr_slope`` / ``regr_intercept``, aggregated per
region in one pass), and the line is extended ``horizon`` months past the
region's last month with sales. Forecast months are joined to the monthly
targets so the forecast can be read against the goal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import pct, round_amount
from revlens.operators.joins import lookup
from revlens.plans.core import _region_months
from revlens.sources.model import SalesModel

DEFAULT_HORIZON = 3


def monthly_revenue_forecast(m: SalesModel, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Linear-trend forecast of Delivered revenue per region for the next ``horizon`` months."""
    months = _region_months(m).select(
        "region_id", "region_name", (F.col("year") * 12 + F.col("month") - 1).alias("idx"),
        F.coalesce(F.col("rev"), F.lit(0)).cast("double").alias("rev"))
    fit = months.groupBy("region_id", "region_name").agg(
        F.regr_slope("rev", "idx").alias("slope"), F.regr_intercept("rev", "idx").alias("intercept"),
        F.avg("rev").alias("mean"), F.max("idx").alias("last_idx"), F.count(F.lit(1)).alias("history_months"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    idx = F.col("last_idx") + F.col("step")
    line = F.coalesce(F.col("intercept") + F.col("slope") * idx, F.col("mean"))
    fc = ahead.select(
        "region_id", "region_name", F.floor(idx / 12).cast("int").alias("year"),
        (F.pmod(idx, F.lit(12)) + 1).cast("int").alias("month"), "step", "history_months",
        F.greatest(line, F.lit(0.0)).cast("decimal(38,2)").alias("forecast_revenue"))
    targets = m.targets.groupBy("region_id", "year", "month").agg(F.sum("target_revenue").alias("target_revenue"))
    out = lookup(fc, targets, ["region_id", "year", "month"], "left", dim_rows=m.row_count("monthly_targets"))
    return out.select(
        "region_id", "region_name", "year", "month", "step", "history_months",
        round_amount("forecast_revenue").alias("forecast_revenue"),
        F.col("target_revenue").cast("decimal(38,2)"),
        pct("forecast_revenue", "target_revenue").alias("forecast_vs_target_pct"),
    ).orderBy("region_id", "year", "month")


def monthly_revenue_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_revenue_forecast(SalesModel.load(spark, tables_dir))
