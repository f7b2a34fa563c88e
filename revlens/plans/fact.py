"""The flat sales fact and the small tables built beside it.

``sales_fact`` is the star join every report reads: one row per distinct order
line whose order, customer, customer's region, rep and product all exist. The
order-side dimensions are joined to the headers first (headers are a quarter of
the lines), then the headers to the lines on ``order_id`` (both sides hash
partitioned on it, the lines once only), then the products. Dimensions are
broadcast only under the row bound of ``revlens.operators.joins``. Products
beyond it are joined first, while the lines are narrow.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import calendar_parts, line_cost, line_revenue, pct, round_amount
from revlens.operators.joins import lookup, max_broadcast_rows
from revlens.sources.model import SalesModel
from revlens.sources.schemas import AMOUNT

DELIVERED = "Delivered"

DETAIL_COLUMNS = [
    "order_id", "order_date", "year", "month_name", "quarter", "status", "customer_name",
    "segment", "city", "region_name", "rep_name", "product_name", "category", "quantity",
    "unit_price", "discount", "revenue", "cost", "profit", "margin_pct",
]


def is_delivered(status: Column | str = "status") -> Column:
    """Delivered means the stored status is exactly 'Delivered' (case and spaces count)."""
    s = F.col(status) if isinstance(status, str) else status
    return s == F.lit(DELIVERED)


def order_headers(m: SalesModel) -> DataFrame:
    """Orders with their customer, the customer's region and the rep (inner joins)."""
    customers = m.customers.select("customer_id", "customer_name", "segment", "city", "region_id")
    regions = m.regions.select("region_id", "region_name")
    reps = m.reps.select("rep_id", "rep_name")
    heads = m.orders.select("order_id", "order_date", "status", "customer_id", "rep_id")
    heads = lookup(heads, customers, "customer_id", dim_rows=m.row_count("customers"))
    heads = lookup(heads, regions, "region_id", dim_rows=m.row_count("sales_regions"))
    return lookup(heads, reps, "rep_id", dim_rows=m.row_count("sales_reps"))


def product_lines(m: SalesModel, products: DataFrame) -> DataFrame:
    """Distinct order lines with their product, partitioned on order_id, for products too many to broadcast.

    Both sides are shuffled on product_id, so this comes before the join to the
    headers: the lines then travel without the names of customers and reps, and
    stay partitioned by order afterwards. Copies of a line are removed after the
    join; the number of the product's row keeps apart what isn't a copy.
    """
    numbered = products.withColumn("_product_row", F.monotonically_increasing_id())
    rows = lookup(m.items, numbered, "product_id", dim_rows=m.row_count("products"))
    return m.by_order(rows).dropDuplicates(["order_id", "item_id", "_product_row"]).drop("_product_row")


def sales_fact(m: SalesModel) -> DataFrame:
    """One row per distinct order line with its order, customer, region, rep and product.

    revenue and cost are the line's values rounded to cents; profit is the
    rounded difference of the unrounded values; margin_pct is the unrounded
    profit over the unrounded revenue, as a percentage to 2 places, null when
    revenue is 0 or null. Rounding is half away from zero.
    """
    products = m.products.select("product_id", "product_name", "category", "sub_category", "unit_cost")
    narrow_first = m.row_count("products") > max_broadcast_rows(m.spark)
    lines = product_lines(m, products) if narrow_first else m.lines()
    rows = lookup(lines, order_headers(m), "order_id", dim_rows=m.row_count("sales_orders"))
    if not narrow_first:
        rows = lookup(rows, products, "product_id", dim_rows=m.row_count("products"))
    revenue = line_revenue()
    cost = line_cost()
    parts = calendar_parts("order_date")
    return rows.select(
        "item_id", "order_id", "order_date",
        parts["year"].alias("year"), parts["month"].alias("month"),
        parts["month_name"].alias("month_name"), parts["quarter"].alias("quarter"),
        "status", "customer_id", "customer_name", "segment", "city", "region_name",
        "rep_id", "rep_name", "product_id", "product_name", "category", "sub_category",
        "quantity", "unit_price", "discount", "unit_cost",
        round_amount(revenue).alias("revenue"),
        round_amount(cost).alias("cost"),
        round_amount(revenue - cost).alias("profit"),
        pct(revenue - cost, revenue).cast(AMOUNT).alias("margin_pct"),
    )


def product_list_margin(m: SalesModel) -> DataFrame:
    """Every product with its list margin, (price - cost) / price as a percentage to 1 place."""
    p = m.products
    return p.select(*p.columns, pct(F.col("unit_price") - F.col("unit_cost"), "unit_price", 1).alias("margin_pct"))


def calendar(m: SalesModel) -> DataFrame:
    """One row per day from 1 January of the first order year to 31 December of the last."""
    span = m.orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = span.select(
        F.explode(
            F.sequence(F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
                       F.make_date(F.year("hi"), F.lit(12), F.lit(31)))
        ).alias("date")
    )
    parts = calendar_parts("date")
    return days.select(
        "date", parts["year"].alias("year"), parts["month"].alias("month"),
        parts["quarter"].alias("quarter"), parts["month_name"].alias("month_name"),
    )


def calendar_between(spark: SparkSession, start: str, end: str) -> DataFrame:
    """A calendar for an explicit span, both ends included (e.g. for a dashboard)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date")
    )
    parts = calendar_parts("date")
    return days.select(
        "date", parts["year"].alias("year"), parts["month"].alias("month"),
        parts["quarter"].alias("quarter"), parts["month_name"].alias("month_name"),
    )


def sales_detail(fact: DataFrame, filters: Mapping[str, object] | None = None) -> DataFrame:
    """The report's 20-column detail extract of the fact, all statuses.

    ``filters`` maps a column to a value (equality) or to a Column predicate.
    """
    out = fact
    for column, wanted in (filters or {}).items():
        out = out.where(wanted if isinstance(wanted, Column) else F.col(column) == F.lit(wanted))
    return out.select(*DETAIL_COLUMNS)


def sales_fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_fact(SalesModel.load(spark, tables_dir))


def product_list_margin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_list_margin(SalesModel.load(spark, tables_dir))


def calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar(SalesModel.load(spark, tables_dir))


def sales_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_detail(sales_fact(SalesModel.load(spark, tables_dir)))
