"""What a change in revenue is made of: prices, volumes and the range of products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import as_measure, line_revenue
from revlens.operators.joins import join_groups, lookup
from revlens.plans.fact import is_delivered
from revlens.sources.model import SalesModel


def product_years(m: SalesModel) -> DataFrame:
    """(year, product_id, category, units, revenue) of Delivered lines of known products, lines without a discount left out."""
    orders = m.orders.where(is_delivered()).select("order_id", F.year("order_date").alias("year"))
    lines = m.lines().where("discount is not null").select("order_id", "product_id", "quantity", line_revenue().alias("revenue"))
    sums = lookup(lines, orders, "order_id", dim_rows=m.row_count("sales_orders")).groupBy("year", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
    return lookup(sums, m.products.select("product_id", "category"), "product_id", dim_rows=m.row_count("products"))


def growth_drivers(m: SalesModel) -> DataFrame:
    """Each year's change in Delivered revenue per category against the last year with sales, in three effects.

    For a product sold in both years the change is split into its price and its
    units; the revenue of any other product that comes, goes or has no units
    belongs to the range. The effects add up to the change.
    """
    sold = product_years(m)
    years = sold.select("year").distinct().withColumn("last_year", F.lag("year").over(Window.orderBy("year"))).where("last_year is not null")
    years = F.broadcast(years)  # a row per year
    now = sold.join(years, "year").select("year", "product_id", "category", "units", "revenue")
    before = sold.withColumnRenamed("year", "last_year").join(years, "last_year").select(
        "year", "product_id", "category", F.col("units").alias("prev_units"), F.col("revenue").alias("prev_revenue"))
    both = join_groups(now, before, ["year", "product_id", "category"], "full").fillna(
        0, ["units", "revenue", "prev_units", "prev_revenue"])
    units, prev_units, revenue, prev_revenue = (F.col(c).cast("double") for c in ("units", "prev_units", "revenue", "prev_revenue"))
    kept = (F.col("units") > 0) & (F.col("prev_units") > 0)
    price, prev_price = revenue / units, prev_revenue / prev_units
    effect = lambda change: F.coalesce(F.sum(change), F.lit(0.0))
    return both.groupBy("year", "category").agg(
        as_measure(F.sum("revenue")).alias("revenue"), as_measure(F.sum("prev_revenue")).alias("prev_revenue"),
        effect(F.when(kept, (price - prev_price) * units)).alias("price_effect"),
        effect(F.when(kept, (units - prev_units) * prev_price)).alias("volume_effect"),
        effect(F.when(~kept, (F.col("revenue") - F.col("prev_revenue")).cast("double"))).alias("range_effect"),
    ).orderBy("year", "category")


def revenue_growth_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return growth_drivers(SalesModel.load(spark, tables_dir))
