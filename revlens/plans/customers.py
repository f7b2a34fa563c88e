"""Customers over time: who comes back, and who was entered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import as_measure, line_revenue
from revlens.functions.text import ascii_lower, strip
from revlens.operators.joins import lookup
from revlens.plans.fact import is_delivered
from revlens.session import output_root
from revlens.sources.model import SalesModel
from revlens.sources.published import PublishedTables


def cohort_retention(m: SalesModel) -> DataFrame:
    """Per month of first Delivered order and month since: customers still active and what they spend.

    A customer with a large share of all orders is summed up per order and month
    before anything is gathered by customer.
    """
    orders = m.orders.where(is_delivered()).select("order_id", "customer_id", F.trunc("order_date", "month").alias("order_month"))
    spent = m.lines().groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue"))
    months = orders.join(spent, "order_id", "left").groupBy("customer_id", "order_month").agg(F.sum("revenue").alias("revenue"))
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    # Every customer is active in the first month, so its count is the size of the cohort.
    whole = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("order_month"))
    return active.withColumn("cohort_customers", whole).select(
        "cohort_month", F.months_between("order_month", "cohort_month").cast("int").alias("months_since"), "cohort_customers",
        "active_customers", (F.col("active_customers") / F.col("cohort_customers") * 100).alias("retention_pct"),
        as_measure("revenue").alias("revenue")).orderBy("cohort_month", "months_since")


def _same_customer(m: SalesModel) -> DataFrame:
    """Customers with ``kept_id``: the smallest id with the same email, or their own if they have none."""
    address = ascii_lower(strip(F.col("email")))
    known = m.customers.withColumn("address", F.when(F.length(address) > 0, address))
    first = known.where("address is not null").groupBy("address").agg(F.min("customer_id").alias("kept_id"))
    return known.join(first, "address", "left").withColumn("kept_id", F.coalesce("kept_id", "customer_id")).drop("address")


def merge_duplicate_customers(m: SalesModel, out_dir: str) -> DataFrame:
    """Merge customers with the same email into the one with the smallest id, and hand their orders over.

    Publishes the merged ``customers``, all ``sales_orders`` with the id that was
    kept, and ``replaced_customers`` (customer_id, kept_id). What a kept row lacks
    comes from the group's next row that has it. Returns the merged customers with
    the number of rows merged and of orders.
    """
    tables = PublishedTables(m.spark, out_dir)
    others = [c for c in m.customers.columns if c != "customer_id"]
    same = _same_customer(m)
    tables.replace("replaced_customers", same.where("kept_id <> customer_id").select("customer_id", "kept_id"))
    replaced = tables.read("replaced_customers")
    merged = same.groupBy("kept_id").agg(
        # The kept row's own value is the one with the smallest id, if it has one.
        *(F.min_by(c, F.when(F.col(c).isNotNull(), F.col("customer_id"))).alias(c) for c in others),
        F.count(F.lit(1)).alias("merged_rows")).withColumnRenamed("kept_id", "customer_id")
    tables.replace("customers", merged)
    moved = lookup(m.orders, replaced, "customer_id", "left", dim_rows=m.row_count("customers"))
    tables.replace("sales_orders", moved.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*m.orders.columns))
    tables.publish()
    orders = tables.read("sales_orders").groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return tables.read("customers").join(orders, "customer_id", "left").select(
        "customer_id", *others, "merged_rows", F.coalesce("orders", F.lit(0)).alias("orders"))


def customer_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_retention(SalesModel.load(spark, tables_dir))


def merge_duplicate_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_duplicate_customers(SalesModel.load(spark, tables_dir), output_root(spark, "merge_duplicate_customers", tables_dir))
