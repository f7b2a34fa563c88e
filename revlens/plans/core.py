"""Core analytical queries over the base tables, summed first and rounded last.

These read the normalised tables directly, each joining only the tables it
names, so a line of an order without a rep still counts where reps are not
joined. Most of them first reduce Delivered lines to one row per order on the
``order_id`` partitioning that the line deduplication already produced, so
that "distinct orders" becomes a plain count and later group-bys shuffle order
rows instead of line rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import line_cost, line_revenue, pct, period_label, ratio, round_amount
from revlens.operators.aggregates import checkpointed
from revlens.operators.joins import lookup
from revlens.operators.ranking import rank_by
from revlens.plans.fact import is_delivered
from revlens.sources.model import SalesModel
from revlens.sources.schemas import AMOUNT, MEASURE


ORDER_ATTRS = ("customer_id", "rep_id", "order_date")


def delivered_lines(m: SalesModel, with_products: bool, attrs: tuple[str, ...] = ORDER_ATTRS) -> DataFrame:
    """Distinct lines of Delivered orders with line ``revenue`` (and ``cost`` with products).

    Carries the line's columns and the order attributes ``attrs``; asking only
    for what a query needs keeps the order scan narrow. With ``with_products``
    the lines are inner-joined to products, so lines of unknown products drop
    out, as in the queries that need a cost.
    """
    heads = m.orders.where(is_delivered()).select("order_id", *attrs)
    rows = lookup(m.lines(), heads, "order_id", dim_rows=m.row_count("sales_orders"))
    if with_products:
        products = m.products.select("product_id", "product_name", "category", "unit_cost")
        rows = lookup(rows, products, "product_id", dim_rows=m.row_count("products"))
        rows = rows.withColumn("cost", line_cost())
    return rows.withColumn("revenue", line_revenue())


def delivered_orders(m: SalesModel, with_products: bool, attrs: tuple[str, ...] = ORDER_ATTRS) -> DataFrame:
    """One row per Delivered order that has lines: unrounded revenue (and cost) sums.

    ``revenue`` is null when every line's revenue is null. The group-by runs on
    the order_id partitioning of the lines, so it adds no shuffle.
    """
    lines = delivered_lines(m, with_products, attrs)
    aggs = [F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines")]
    if with_products:
        aggs.append(F.sum("cost").alias("cost"))
    return lines.groupBy("order_id", *attrs).agg(*aggs)


def revenue_overview(m: SalesModel) -> DataFrame:
    """One row: distinct Delivered orders, exact revenue, cost, gross profit and margin."""
    orders = delivered_orders(m, with_products=True, attrs=())
    totals = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("cost").alias("total_cost"),
    )
    profit = F.col("total_revenue") - F.col("total_cost")
    return totals.select(
        F.col("total_orders").cast("long"),
        F.col("total_revenue").cast(MEASURE),
        F.col("total_cost").cast(MEASURE),
        profit.cast(MEASURE).alias("gross_profit"),
        pct(profit, "total_revenue").alias("profit_margin_pct"),
    )


def monthly_revenue_trend(m: SalesModel) -> DataFrame:
    """Delivered revenue and profit per calendar month, with a 'Mon yyyy' label."""
    orders = delivered_orders(m, with_products=True, attrs=("order_date",))
    monthly = orders.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"),
        period_label(F.trunc("order_date", "month")).alias("period"),
    ).agg(F.sum("revenue").alias("rev"), F.sum("cost").alias("cst"))
    return monthly.select(
        "year", "month", "period",
        round_amount("rev").alias("revenue"),
        round_amount(F.col("rev") - F.col("cst")).alias("profit"),
    ).orderBy("year", "month")


def category_revenue(m: SalesModel) -> DataFrame:
    """Delivered orders, units, revenue, profit and mean discount per category (exact match)."""
    lines = delivered_lines(m, with_products=True)
    per = lines.groupBy("category").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").alias("units_sold"),
        F.sum("revenue").alias("rev"),
        F.sum("cost").alias("cst"),
        F.sum("discount").alias("disc_sum"),
        F.count("discount").alias("disc_n"),
    )
    return per.select(
        "category",
        F.col("orders").cast("long"),
        F.col("units_sold").cast("long"),
        round_amount("rev").alias("revenue"),
        round_amount(F.col("rev") - F.col("cst")).alias("profit"),
        pct("disc_sum", "disc_n").alias("avg_discount_pct"),
    ).orderBy(F.col("revenue").desc_nulls_last(), "category")


def top_products(m: SalesModel, n: int = 10) -> DataFrame:
    """Top ``n`` product ids by Delivered revenue (ties to the smaller id), namesakes apart.

    Lines are summed per product before the products are joined, so a product
    with a large share of all lines isn't gathered in one task.
    """
    per = delivered_lines(m, with_products=False, attrs=()).groupBy("product_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("rev"))
    products = m.products.select("product_id", "product_name", "category", "unit_cost")
    named = lookup(per, products, "product_id", dim_rows=m.row_count("products"))
    top = named.orderBy(F.col("rev").desc_nulls_last(), "product_id").limit(n)
    return top.select(
        "product_id", "product_name", "category",
        F.col("quantity").cast("long").alias("units_sold"),
        round_amount("rev").alias("revenue"),
        pct(F.col("rev") - line_cost(), "rev").alias("margin_pct"),
    ).orderBy(F.col("revenue").desc_nulls_last(), "product_id")


def _segment_orders(m: SalesModel) -> DataFrame:
    orders = delivered_orders(m, with_products=False, attrs=("customer_id", "order_date"))
    customers = m.customers.select("customer_id", "segment")
    return lookup(orders, customers, "customer_id", dim_rows=m.row_count("customers"))


def segment_analysis(m: SalesModel) -> DataFrame:
    """Delivered customers, orders, revenue and mean order value per segment (exact match)."""
    per = _segment_orders(m).groupBy("segment").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("rev"),
    )
    return per.select(
        "segment",
        F.col("customers").cast("long"),
        F.col("orders").cast("long"),
        round_amount("rev").alias("revenue"),
        ratio("rev", "orders").alias("avg_order_value"),
    ).orderBy(F.col("revenue").desc_nulls_last(), "segment")


def _region_months(m: SalesModel) -> DataFrame:
    """Delivered revenue and line count per customer region and order month."""
    lines = delivered_lines(m, with_products=False, attrs=("customer_id", "order_date"))
    customers = m.customers.select("customer_id", "region_id")
    regions = m.regions.select("region_id", "region_name")
    per_customer_month = lines.groupBy(
        "customer_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(F.sum("revenue").alias("rev"), F.count(F.lit(1)).alias("n_lines"))
    rows = lookup(per_customer_month, customers, "customer_id", dim_rows=m.row_count("customers"))
    rows = lookup(rows, regions, "region_id", dim_rows=m.row_count("sales_regions"))
    return rows.groupBy("region_id", "region_name", "year", "month").agg(
        F.sum("rev").alias("rev"), F.sum("n_lines").alias("n_lines")
    )


def _target_months(m: SalesModel) -> DataFrame:
    return m.targets.groupBy("region_id", "year", "month").agg(
        F.sum("target_revenue").alias("target"), F.count(F.lit(1)).alias("n_targets")
    )


def region_vs_target(m: SalesModel) -> DataFrame:
    """Delivered revenue per region against targets joined at line grain.

    Every line pairs with every target row of its region and month (or with
    none), and both sums run over those pairs: a month's target is counted once
    per line and a line once per target row, so targets are overcounted;
    ``region_vs_target_month_grain`` counts each target once.
    """
    months = lookup(_region_months(m), _target_months(m), ["region_id", "year", "month"], "left",
                    dim_rows=m.row_count("monthly_targets"))
    pairs = F.greatest(F.coalesce(F.col("n_targets"), F.lit(0)), F.lit(1))
    per = months.groupBy("region_id", "region_name").agg(
        F.sum(F.col("rev") * pairs).alias("rev"),
        F.sum(F.col("target") * F.col("n_lines")).alias("target"),
    )
    return per.select(
        "region_id", "region_name",
        round_amount("rev").alias("actual_revenue"),
        F.coalesce(F.col("target"), F.lit(0)).cast(AMOUNT).alias("target_revenue"),
        pct("rev", "target").alias("achievement_pct"),
    ).orderBy(F.col("actual_revenue").desc_nulls_last(), "region_id")


def region_vs_target_month_grain(m: SalesModel) -> DataFrame:
    """Delivered revenue per region against the targets of months with sales, each row once."""
    months = lookup(_region_months(m), _target_months(m), ["region_id", "year", "month"], "left",
                    dim_rows=m.row_count("monthly_targets"))
    per = months.groupBy("region_id", "region_name").agg(
        F.sum("rev").alias("rev"), F.sum("target").alias("target")
    )
    target = F.coalesce(F.col("target"), F.lit(0))
    return per.select(
        "region_id", "region_name",
        round_amount("rev").alias("actual_revenue"),
        target.cast(AMOUNT).alias("target_revenue"),
        pct("rev", target).alias("achievement_pct"),
    ).orderBy(F.col("actual_revenue").desc_nulls_last(), "region_id")


def region_month_target_attainment(m: SalesModel) -> DataFrame:
    """Delivered revenue against target per region and month, each target row once.

    A month appears when it has a target or Delivered sales; the missing side is null.
    """
    sales = _region_months(m).select("region_id", "year", "month", "rev")
    keys = ["region_id", "year", "month"]
    both = sales.join(_target_months(m).select(*keys, "target"), keys, "full")
    regions = m.regions.select("region_id", "region_name")
    both = lookup(both, regions, "region_id", "left", dim_rows=m.row_count("sales_regions"))
    return both.select(
        "region_id", "region_name",
        F.col("year").cast("int"), F.col("month").cast("int"),
        round_amount("rev").alias("actual_revenue"),
        F.col("target").cast(AMOUNT).alias("target_revenue"),
        pct("rev", "target").alias("achievement_pct"),
    ).orderBy("region_id", "year", "month")


def rep_leaderboard(m: SalesModel) -> DataFrame:
    """Reps ranked by all-time Delivered revenue, with home region and target achievement.

    The rank is SQL ``rank()`` on the unrounded sum: ties share, gaps follow.
    """
    orders = delivered_orders(m, with_products=False, attrs=("rep_id",))
    per_rep = orders.groupBy("rep_id").agg(
        F.count(F.lit(1)).alias("orders_closed"), F.sum("revenue").alias("rev")
    )
    reps = m.reps.select("rep_id", "rep_name", "region_id", "target_amount")
    regions = m.regions.select("region_id", "region_name")
    home = lookup(reps, regions, "region_id", dim_rows=m.row_count("sales_regions"))
    rows = checkpointed(per_rep.join(home, "rep_id"))
    rows = rank_by(rows, "rev", out="rank").withColumn("rank", F.col("rank").cast("int"))
    return rows.select(
        "rep_id", "rep_name", "region_name",
        F.col("orders_closed").cast("long"),
        round_amount("rev").alias("revenue_generated"),
        "target_amount",
        pct("rev", "target_amount").alias("target_achievement_pct"),
        "rank",
    ).orderBy("rank", "rep_id")


def order_status_distribution(m: SalesModel) -> DataFrame:
    """Count and share of order headers per stored status (null is its own status)."""
    counts = m.orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))
    # One row per distinct status: the whole-result window runs over that small table.
    total = F.sum("order_count").over(Window.partitionBy())
    return counts.select(
        "status", F.col("order_count").cast("long"), pct("order_count", total).alias("pct_of_total")
    ).orderBy(F.col("order_count").desc(), "status")


def customer_lifetime_value(m: SalesModel, n: int = 5) -> DataFrame:
    """Top ``n`` customers by Delivered lifetime value (ties to the smaller id)."""
    orders = delivered_orders(m, with_products=False, attrs=("customer_id", "order_date"))
    per = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("revenue").alias("rev"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    customers = m.customers.select("customer_id", "customer_name", "segment", "region_id")
    regions = m.regions.select("region_id", "region_name")
    people = lookup(customers, regions, "region_id", dim_rows=m.row_count("sales_regions"))
    rows = per.join(people, "customer_id")
    top = rows.orderBy(F.col("rev").desc_nulls_last(), "customer_id").limit(n)
    return top.select(
        "customer_id", "customer_name", "segment", "region_name",
        F.col("total_orders").cast("long"),
        round_amount("rev").alias("lifetime_value"),
        "first_order", "last_order",
    ).orderBy(F.col("lifetime_value").desc_nulls_last(), "customer_id")


def _growth_over_previous(per: DataFrame, keys: list[str]) -> DataFrame:
    """Add prev_year_revenue (nearest earlier year present) and its growth percentage."""
    w = Window.partitionBy(*keys).orderBy("yr")
    prev = F.lag("revenue").over(w)
    return per.withColumn("prev_year_revenue", prev).withColumn(
        "yoy_growth_pct", pct(F.col("revenue") - F.col("prev_year_revenue"), "prev_year_revenue")
    )


def yoy_revenue_growth(m: SalesModel) -> DataFrame:
    """Delivered revenue per year and its growth over the previous year present."""
    orders = delivered_orders(m, with_products=False, attrs=("order_date",))
    yearly = orders.groupBy(F.year("order_date").alias("yr")).agg(F.sum("revenue").alias("rev"))
    yearly = yearly.select("yr", round_amount("rev").alias("revenue"))
    # One row per year: the window over the whole result is bounded by the year span.
    return _growth_over_previous(yearly, []).orderBy("yr")


def segment_yoy_growth(m: SalesModel) -> DataFrame:
    """Delivered revenue per segment and year with growth over the segment's previous year."""
    per = _segment_orders(m).groupBy("segment", F.year("order_date").alias("yr")).agg(
        F.sum("revenue").alias("rev")
    )
    per = per.select("segment", "yr", round_amount("rev").alias("revenue"))
    return _growth_over_previous(per, ["segment"]).orderBy("segment", "yr")


def revenue_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_overview(SalesModel.load(spark, tables_dir))


def monthly_revenue_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_revenue_trend(SalesModel.load(spark, tables_dir))


def category_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_revenue(SalesModel.load(spark, tables_dir))


def top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products(SalesModel.load(spark, tables_dir))


def segment_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_analysis(SalesModel.load(spark, tables_dir))


def region_vs_target_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_vs_target(SalesModel.load(spark, tables_dir))


def region_vs_target_month_grain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_vs_target_month_grain(SalesModel.load(spark, tables_dir))


def region_month_target_attainment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_month_target_attainment(SalesModel.load(spark, tables_dir))


def rep_leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep_leaderboard(SalesModel.load(spark, tables_dir))


def order_status_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_distribution(SalesModel.load(spark, tables_dir))


def customer_lifetime_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_lifetime_value(SalesModel.load(spark, tables_dir))


def yoy_revenue_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yoy_revenue_growth(SalesModel.load(spark, tables_dir))


def segment_yoy_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_yoy_growth(SalesModel.load(spark, tables_dir))
