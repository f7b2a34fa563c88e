"""Views and parameterised reports over the fact's rounded lines (Delivered only).

These sum the fact's line-rounded amounts, group by names (namesakes merge)
and compare strings exactly, treating null as a value of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import pct, ratio, round_amount
from revlens.operators.aggregates import by_order_then, checkpointed
from revlens.operators.ranking import rank_by
from revlens.plans.fact import DELIVERED, is_delivered, sales_fact
from revlens.sources.model import SalesModel, table_path
from revlens.sources.schemas import MODEL_TABLES, TABLES

DEFAULT_AS_OF = "2025-01-01"
DEFAULT_YEAR = 2024


def delivered(fact: DataFrame) -> DataFrame:
    return fact.where(is_delivered())


def restrict_to_year(m: SalesModel, year: int) -> SalesModel:
    """The model with headers limited to one order year, as a range the order scan can push down."""
    start, end = dt.date(year, 1, 1), dt.date(year, 12, 31)
    orders = m.orders.where(F.col("order_date").between(F.lit(start), F.lit(end)))
    return m.replace(sales_orders=orders)


def monthly_kpi(fact: DataFrame) -> DataFrame:
    """Delivered orders, revenue, cost, profit and margin per month and customer region."""
    per = by_order_then(delivered(fact), ["year", "month", "month_name", "region_name"],
                        ["revenue", "cost", "profit"])
    return per.select(
        "year", "month", "month_name", "region_name",
        F.col("orders").cast("long"),
        "revenue", "cost", "profit",
        pct("profit", "revenue").alias("margin_pct"),
    ).orderBy("year", "month", "region_name")


def product_performance(fact: DataFrame) -> DataFrame:
    """Delivered units, revenue, profit, mean line margin and revenue rank per product name."""
    per = delivered(fact).groupBy("product_name", "category", "sub_category").agg(
        F.sum("quantity").cast("long").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("margin_pct").alias("_margin_sum"),
        F.count("margin_pct").alias("_margin_n"),
    )
    per = checkpointed(per.withColumn("avg_margin_pct", ratio("_margin_sum", "_margin_n")))
    ranked = rank_by(per, "revenue", out="revenue_rank").withColumn("revenue_rank", F.col("revenue_rank").cast("int"))
    return ranked.select(
        "product_name", "category", "sub_category", "units_sold", "revenue", "profit",
        "avg_margin_pct", "revenue_rank",
    ).orderBy("revenue_rank", "product_name", "category", "sub_category")


def customer_rfm(fact: DataFrame, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Recency (days to ``as_of``), frequency and monetary value per customer name, segment, region.

    ``as_of=None`` measures recency to today's date.
    """
    per = by_order_then(delivered(fact), ["customer_name", "segment", "region_name"], ["revenue"],
                        extra=[F.max("order_date").alias("last_order")])
    ref = F.to_date(F.lit(as_of)) if as_of else F.current_date()
    return per.select(
        "customer_name", "segment", "region_name",
        F.datediff(ref, "last_order").alias("recency_days"),
        F.col("orders").cast("long").alias("frequency"),
        round_amount("revenue").alias("monetary"),
    ).orderBy(F.col("monetary").desc_nulls_last(), "customer_name", "segment", "region_name")


def revenue_summary_for_year(fact: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """For one year, Delivered revenue, profit and margin per month, summed over regions."""
    kpi = monthly_kpi(fact.where(F.col("year") == year))
    per = kpi.groupBy("month", "month_name").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")
    )
    return per.orderBy("month").select(
        "month_name", "revenue", "profit", pct("profit", "revenue").alias("margin_pct")
    )


def rep_performance_for_year(fact: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """For one year, Delivered orders and revenue per rep name and customer region."""
    per = by_order_then(delivered(fact).where(F.col("year") == year), ["rep_name", "region_name"],
                        ["revenue"])
    return per.select(
        "rep_name", "region_name", F.col("orders").cast("long"), round_amount("revenue").alias("revenue")
    ).orderBy(F.col("revenue").desc_nulls_last(), "rep_name", "region_name")


def rep_performance_all_years(fact: DataFrame) -> DataFrame:
    """Delivered orders and revenue per year, rep name and customer region, all years at once."""
    per = by_order_then(delivered(fact), ["year", "rep_name", "region_name"], ["revenue"])
    return per.select(
        "year", "rep_name", "region_name", F.col("orders").cast("long"),
        round_amount("revenue").alias("revenue"),
    ).orderBy("year", F.col("revenue").desc_nulls_last(), "rep_name", "region_name")


def _pct_sql(a: str, b: str, multiplier: int = 100) -> str:
    """``revlens.functions.pct`` as SQL text: a / b x ``multiplier`` to 2 places, rounded exactly."""
    units = f"(abs({a}) * {200 * multiplier} + abs({b})) div (abs({b}) * 2)"
    signed = f"{units} * CAST(signum({a}) AS INT) * CAST(signum({b}) AS INT)"
    return f"IF({b} <> 0, CAST(CAST({signed} AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)), NULL)"


def _view_statements(as_of: str | None) -> dict[str, str]:
    """SQL of the published views, over the tables' own names and one another."""
    today = f"DATE'{dt.date.fromisoformat(as_of)}'" if as_of else "current_date()"
    earlier = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return {
        "vw_sales_fact": f"""
            WITH lines AS (
                SELECT /*+ REPARTITION(order_id) */ DISTINCT item_id, order_id, product_id, quantity, unit_price, discount
                FROM order_items),
            joined AS (
                SELECT *, quantity * unit_price * (1 - discount) AS earned, quantity * unit_cost AS spent
                FROM lines JOIN sales_orders USING (order_id)
                JOIN (SELECT customer_id, customer_name, segment, city, region_id FROM customers) USING (customer_id)
                JOIN (SELECT region_id, region_name FROM sales_regions) USING (region_id)
                JOIN (SELECT rep_id, rep_name FROM sales_reps) USING (rep_id)
                JOIN (SELECT product_id, product_name, category, sub_category, unit_cost FROM products) USING (product_id))
            SELECT item_id, order_id, order_date, year(order_date) AS year, month(order_date) AS month,
                   date_format(order_date, 'MMM') AS month_name, quarter(order_date) AS quarter, status, customer_id,
                   customer_name, segment, city, region_name, rep_id, rep_name, product_id, product_name, category,
                   sub_category, quantity, unit_price, discount, unit_cost,
                   CAST(round(earned, 2) AS DECIMAL(38,2)) AS revenue, CAST(round(spent, 2) AS DECIMAL(38,2)) AS cost,
                   CAST(round(earned - spent, 2) AS DECIMAL(38,2)) AS profit,
                   {_pct_sql("(earned - spent)", "earned")} AS margin_pct
            FROM joined""",
        "vw_monthly_kpi": f"""
            SELECT *, {_pct_sql("profit", "revenue")} AS margin_pct FROM (
                SELECT year, month, month_name, region_name, count(DISTINCT order_id) AS orders,
                       sum(revenue) AS revenue, sum(cost) AS cost, sum(profit) AS profit
                FROM vw_sales_fact WHERE status = '{DELIVERED}' GROUP BY ALL)""",
        # Ranks: rows in higher revenue buckets, and rows before in the same one, so no task sorts all products.
        "vw_product_performance": f"""
            WITH per AS (
                SELECT product_name, category, sub_category, sum(quantity) AS units_sold, sum(revenue) AS revenue,
                       sum(profit) AS profit, sum(margin_pct) AS margins, count(margin_pct) AS n
                FROM vw_sales_fact WHERE status = '{DELIVERED}' GROUP BY ALL),
            amounts AS (
                SELECT revenue AS amount, count(*) AS n, CAST(signum(CAST(revenue AS DOUBLE))
                       * floor(log2(abs(CAST(revenue AS DOUBLE)) + 1) * 256) AS BIGINT) AS bucket
                FROM per GROUP BY revenue),
            buckets AS (
                SELECT bucket, coalesce(sum(sum(n)) OVER (ORDER BY bucket DESC NULLS LAST {earlier}), 0) AS higher
                FROM amounts GROUP BY bucket),
            ranked AS (
                SELECT amount, bucket,
                       coalesce(sum(n) OVER (PARTITION BY bucket ORDER BY amount DESC NULLS LAST {earlier}), 0) AS above
                FROM amounts)
            SELECT product_name, category, sub_category, units_sold, revenue, profit,
                   {_pct_sql("margins", "per.n", 1)} AS avg_margin_pct, CAST(1 + higher + above AS INT) AS revenue_rank
            FROM per JOIN ranked ON revenue <=> amount JOIN buckets ON ranked.bucket <=> buckets.bucket""",
        "vw_customer_rfm": f"""
            SELECT customer_name, segment, region_name, datediff({today}, max(order_date)) AS recency_days,
                   count(DISTINCT order_id) AS frequency, CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS monetary
            FROM vw_sales_fact WHERE status = '{DELIVERED}' GROUP BY customer_name, segment, region_name""",
    }


def register_views(spark: SparkSession, tables_dir: str, as_of: str | None = DEFAULT_AS_OF) -> list[str]:
    """Publish the seven tables and four views as temporary views for ad-hoc SQL.

    Every view is kept as SQL text over the tables' paths, so each query looks
    for the tables' files anew and sees rows added since the registration.
    """
    statements = {}
    for name in MODEL_TABLES:
        path = table_path(tables_dir, name).replace("`", "``")
        columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in TABLES[name])
        statements[name] = f"SELECT {columns} FROM parquet.`{path}`"
    statements |= _view_statements(as_of)
    for name, text in statements.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")
    return list(statements)


def registered_view_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Row count of each published name, answered by SQL, as (name, rows)."""
    parts = [spark.sql(f"SELECT '{n}' AS name, COUNT(*) AS rows FROM {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("name", F.col("rows").cast("long"))


def monthly_kpi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_kpi(sales_fact(SalesModel.load(spark, tables_dir)))


def product_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_performance(sales_fact(SalesModel.load(spark, tables_dir)))


def customer_rfm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_rfm(sales_fact(SalesModel.load(spark, tables_dir)))


def revenue_summary_for_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = restrict_to_year(SalesModel.load(spark, tables_dir), DEFAULT_YEAR)
    return revenue_summary_for_year(sales_fact(m), DEFAULT_YEAR)


def rep_performance_for_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = restrict_to_year(SalesModel.load(spark, tables_dir), DEFAULT_YEAR)
    return rep_performance_for_year(sales_fact(m), DEFAULT_YEAR)


def rep_performance_all_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep_performance_all_years(sales_fact(SalesModel.load(spark, tables_dir)))


def register_sql_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registered_view_counts(spark, register_views(spark, tables_dir))
