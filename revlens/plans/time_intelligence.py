"""Period-to-date and period-over-period revenue on a daily calendar.

Daily revenue (all statuses, measure semantics) is aggregated once and
left-joined to the calendar, so days without sales carry the running totals.
Running sums are windows partitioned by month or year: each window partition
holds at most 31 or 366 days, whatever the data volume. Shifted periods are
equi-joins on a computed date, not range joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import as_measure, div0, pct0
from revlens.operators.aggregates import attach_totals, checkpointed
from revlens.operators.joins import join_groups
from revlens.plans.fact import calendar
from revlens.plans.measures import Filters, apply_filters, measure_rows
from revlens.sources.model import SalesModel


def daily_revenue(m: SalesModel, by: Sequence[str] = (), filters: Filters | None = None) -> DataFrame:
    """Measure revenue per order date and group (lines whose order exists, all statuses)."""
    rows = apply_filters(measure_rows(m, [*by, *(filters or {})], with_cost=False), filters)
    daily = rows.groupBy(F.col("order_date").alias("date"), *by).agg(F.sum("revenue").alias("day_revenue"))
    return checkpointed(daily) if by else daily


def _for_each_group(periods: DataFrame, daily: DataFrame, by: Sequence[str]) -> DataFrame:
    """The rows of ``periods`` (a calendar, so a few thousand at most) for every group in ``daily``."""
    if not by:
        return periods
    listed = periods.agg(F.collect_list(F.struct("*")).alias("periods"))
    return attach_totals(daily.select(*by).distinct(), listed).select(*by, F.inline("periods"))


def revenue_to_date(m: SalesModel, days: DataFrame | None = None, by: Sequence[str] = (),
                    filters: Filters | None = None) -> DataFrame:
    """Month-to-date and year-to-date revenue for every calendar day, and every group of ``by`` with revenue.

    ``by`` and ``filters`` take the columns that ``dashboard_measures`` does, but for year and month.
    """
    days = days if days is not None else calendar(m)
    return _to_date(days, daily_revenue(m, by, filters), by).orderBy("date", *by)


def _to_date(days: DataFrame, daily: DataFrame, by: Sequence[str]) -> DataFrame:
    every_day = _for_each_group(days.select("date", "year", "month"), daily, by)
    filled = join_groups(every_day, daily, ["date", *by]).withColumn(
        "day_revenue", F.coalesce(F.col("day_revenue"), F.lit(0)))
    upto = Window.unboundedPreceding, Window.currentRow
    mtd = F.sum("day_revenue").over(Window.partitionBy(*by, "year", "month").orderBy("date").rowsBetween(*upto))
    ytd = F.sum("day_revenue").over(Window.partitionBy(*by, "year").orderBy("date").rowsBetween(*upto))
    return filled.select("date", *by, as_measure(mtd).alias("revenue_mtd"), as_measure(ytd).alias("revenue_ytd"))


def same_span_last_month(d: F.Column) -> F.Column:
    """The day that ends the previous month's matching span.

    The same day number one month back, clamped to that month's end; when ``d``
    is its month's last day, the previous month's last day.
    """
    back = F.add_months(d, -1)
    return F.when(d == F.last_day(d), F.last_day(back)).otherwise(back)


def mom_growth(m: SalesModel, days: DataFrame | None = None, by: Sequence[str] = (),
               filters: Filters | None = None) -> DataFrame:
    """Month-to-date revenue, the same span of the previous month, and the growth between them."""
    days = days if days is not None else calendar(m)
    # Previous-month spans can reach before the calendar: extend it by one month.
    first = days.agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
    wide = first.select(F.explode(F.sequence(F.add_months("d0", -1), "d1")).alias("date")).select(
        "date", F.year("date").alias("year"), F.month("date").alias("month"))
    to_date = _to_date(wide, daily_revenue(m, by, filters), by)
    prior = to_date.select(F.col("date").alias("p_date"), *by, F.col("revenue_mtd").alias("revenue_pmtd"))
    cur = days.select("date").join(to_date, "date").withColumn("p_date", same_span_last_month(F.col("date")))
    mtd = F.col("revenue_mtd")
    pmtd = F.coalesce(F.col("revenue_pmtd"), F.lit(0))
    return join_groups(cur, prior, ["p_date", *by]).select(
        "date", *by, as_measure(mtd).alias("revenue_mtd"), as_measure(pmtd).alias("revenue_pmtd"),
        pct0(mtd - pmtd, pmtd).alias("mom_growth_pct"),
    ).orderBy("date", *by)


def yoy_growth_by_period(m: SalesModel, days: DataFrame | None = None, grain: str = "month",
                         by: Sequence[str] = (), filters: Filters | None = None) -> DataFrame:
    """Revenue per calendar year, quarter or month (``grain``) against the same period one year earlier."""
    if grain not in ("year", "quarter", "month"):
        raise ValueError(f"unknown grain {grain!r}; known: year, quarter, month")
    days = days if days is not None else calendar(m)
    names = ["year"] if grain == "year" else ["year", grain]
    period = [getattr(F, n)("date").alias(n) for n in names]
    daily = daily_revenue(m, by, filters)
    sums = daily.groupBy(*period, *by).agg(F.sum("day_revenue").alias("rev"))
    cur = join_groups(_for_each_group(days.select(*period).distinct(), daily, by), sums, [*names, *by])
    prev = sums.select((F.col("year") + 1).alias("year"), *names[1:], *by, F.col("rev").alias("prev"))
    rev = F.coalesce(F.col("rev"), F.lit(0))
    prv = F.coalesce(F.col("prev"), F.lit(0))
    return join_groups(cur, prev, [*names, *by]).select(
        *names, *by, as_measure(rev).alias("revenue"), as_measure(prv).alias("prev_year_revenue"),
        pct0(rev - prv, prv).alias("yoy_growth_pct"),
    ).orderBy(*names, *by)


def executive_summary(m: SalesModel, days: DataFrame | None = None) -> DataFrame:
    """Revenue, profit, orders and growth over the year before, for every year, quarter and month of the calendar.

    Lines and order headers are summed up per month; quarters and years add
    these few rows up.
    """
    days = days if days is not None else calendar(m)
    periods = ["year", "quarter", "month"]
    sold = measure_rows(m).groupBy("year", "month").agg(F.sum("revenue").alias("rev"), F.sum("cost").alias("cst"))
    placed = m.orders.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"))
    months = days.select(*periods).distinct().join(sold, ["year", "month"], "left").join(placed, ["year", "month"], "left")
    sums = checkpointed(months.rollup(*periods).agg(
        F.grouping_id().alias("level"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rev", "cst", "orders"))).where("year is not null"))
    grain = F.when(F.col("level") == 0, "month").when(F.col("level") == 1, "quarter").otherwise("year")
    before = sums.select("level", (F.col("year") + 1).alias("year"), "quarter", "month", F.col("rev").alias("prev"))
    profit, prev = F.col("rev") - F.col("cst"), F.coalesce(F.col("prev"), F.lit(0))
    return join_groups(sums, before, ["level", *periods]).select(
        grain.alias("grain"), *periods, as_measure("rev").alias("total_revenue"), as_measure(profit).alias("gross_profit"),
        pct0(profit, "rev").alias("profit_margin_pct"), F.col("orders").cast("long").alias("total_orders"),
        div0("rev", "orders").alias("avg_order_value"), as_measure(prev).alias("prev_year_revenue"),
        pct0(F.col("rev") - prev, prev).alias("yoy_growth_pct")).orderBy(*(F.col(c).asc_nulls_first() for c in periods))


def revenue_to_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_to_date(SalesModel.load(spark, tables_dir))


def mom_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mom_growth(SalesModel.load(spark, tables_dir))


def yoy_growth_by_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yoy_growth_by_period(SalesModel.load(spark, tables_dir))


def executive_summary_page_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executive_summary(SalesModel.load(spark, tables_dir))
