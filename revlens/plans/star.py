"""The dashboard's star schema: one fact with five dimensions, none of which loses a line.

Each dimension has a member for what it can't place. A line whose key is missing
or unknown points there, so totals are the same along every dimension, and what
is missing in the source shows up as a figure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions import as_measure, measure_revenue
from revlens.operators.joins import lookup
from revlens.plans.fact import calendar
from revlens.session import output_root
from revlens.sources.model import SalesModel
from revlens.sources.published import PublishedTables

UNKNOWN = "Unknown"
# Key of each dimension, which is also the fact's column, and the key of its Unknown member.
KEYS = {"date": "date", "customer": "customer_id", "rep": "rep_id", "region": "region_id", "product": "product_id"}
UNKNOWN_ID, UNKNOWN_DATE = -1, "0001-01-01"


def _unknown(dimension: str) -> F.Column:
    return F.to_date(F.lit(UNKNOWN_DATE)) if dimension == "date" else F.lit(UNKNOWN_ID).cast("long")


def with_unknown(members: DataFrame, dimension: str) -> DataFrame:
    """``members`` and one more whose text columns say Unknown."""
    key = KEYS[dimension]
    columns = [_unknown(dimension).alias(key) if f.name == key else
               F.lit(UNKNOWN if isinstance(f.dataType, T.StringType) else None).cast(f.dataType).alias(f.name) for f in members.schema]
    return members.unionByName(members.sparkSession.range(1).select(*columns))


def star_fact(m: SalesModel) -> DataFrame:
    """Every order line once, with the key of its member in each dimension, the order's status and the amounts."""
    regions = m.regions.select("region_id", F.col("region_id").alias("region"))
    customers = lookup(m.customers.select("customer_id", "region_id", F.col("customer_id").alias("customer")), regions,
                       "region_id", "left", dim_rows=m.row_count("sales_regions")).drop("region_id")
    heads = m.orders.select("order_id", "customer_id", "rep_id", "status", F.col("order_date").alias("date"))
    heads = lookup(heads, customers, "customer_id", "left", dim_rows=m.row_count("customers"))
    heads = lookup(heads, m.reps.select("rep_id", F.col("rep_id").alias("rep")), "rep_id", "left", dim_rows=m.row_count("sales_reps"))
    lines = lookup(m.lines(), heads.drop("customer_id", "rep_id"), "order_id", "left", dim_rows=m.row_count("sales_orders"))
    lines = lookup(lines, m.products.select("product_id", F.col("product_id").alias("product")), "product_id", "left",
                   dim_rows=m.row_count("products"))
    return lines.select("item_id", "order_id", *(F.coalesce(F.col(d), _unknown(d)).alias(key) for d, key in KEYS.items()),
                        "status", "quantity", "unit_price", "discount", as_measure(measure_revenue()).alias("revenue"))


def publish_star_schema(m: SalesModel, out_dir: str) -> DataFrame:
    """Publish ``fact_sales`` and ``dim_<dimension>`` together; return what each dimension can't place."""
    tables = PublishedTables(m.spark, out_dir)
    members = {"date": calendar(m), "customer": m.customers, "rep": m.reps, "region": m.regions, "product": m.products}
    for dimension, rows in members.items():
        tables.replace(f"dim_{dimension}", with_unknown(rows, dimension))
    tables.replace("fact_sales", star_fact(m))
    tables.publish()

    # One pass over the fact for all dimensions.
    sums = [(f"{d}_{name}", total) for d, key in KEYS.items() for name, total in (
        ("lines", F.count_if(F.col(key) == _unknown(d))), ("revenue", F.sum(F.when(F.col(key) == _unknown(d), F.col("revenue")))))]
    totals = tables.read("fact_sales").agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"),
                                           *(total.alias(name) for name, total in sums))
    amount = lambda name: as_measure(F.coalesce(F.col(name), F.lit(0)))
    report = totals.select(F.inline(F.array(*(F.struct(
        F.lit(d).alias("dimension"), F.col("lines"), F.col(f"{d}_lines").alias("unknown_lines"), amount("revenue").alias("revenue"),
        amount(f"{d}_revenue").alias("unknown_revenue")) for d in KEYS))))
    counts = reduce(DataFrame.unionByName, (tables.read(f"dim_{d}").agg(F.count(F.lit(1)).alias("members")).select(
        F.lit(d).alias("dimension"), "members") for d in KEYS))
    return counts.join(report, "dimension").select("dimension", "members", "lines", "unknown_lines", "revenue", "unknown_revenue")


def publish_star_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_star_schema(SalesModel.load(spark, tables_dir), output_root(spark, "publish_star_schema", tables_dir))
