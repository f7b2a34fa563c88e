"""Dashboard measures, evaluated on their home tables and joined on shared keys.

Measures read every status unless their name says Delivered, are unrounded,
count a null discount as no discount and an unknown product as zero cost, and
divide with ``div0`` (0 when the divisor is 0). Each measure is aggregated on
its own table (lines, order headers, customers or targets) and only the small
per-group results are joined, so no fact row is duplicated across grains.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import as_measure, div0, line_cost, measure_revenue, pct0
from revlens.operators.aggregates import attach_totals, checkpointed, computed_once
from revlens.operators.joins import join_groups, lookup
from revlens.operators.ranking import rank_by
from revlens.plans.fact import is_delivered
from revlens.sources.model import SalesModel
from revlens.sources.schemas import AMOUNT

# Margin colour bands of the dashboard: at least 40 %, at least 25 %, below.
MARGIN_COLORS = (("#43E97B", 40), ("#F7971E", 25), ("#FF6584", None))

Filters = Mapping[str, Column]


# Columns that groupings and slicers may use, by the table that they describe.
PRODUCT_COLUMNS = ("category", "sub_category", "product_name")
TARGET_COLUMNS = ("year", "month", "region_name")
CUSTOMER_COLUMNS = ("region_name", "segment")


def order_rows(m: SalesModel, columns: Iterable[str] = ()) -> DataFrame:
    """Order headers with year, month and status, and the customer's and rep's attributes named in ``columns``."""
    columns = set(columns)
    heads = m.orders.select(
        "order_id", "customer_id", "rep_id", "status", "order_date",
        F.year("order_date").alias("year"), F.month("order_date").alias("month"),
    )
    if columns & set(CUSTOMER_COLUMNS):
        customers = m.customers.select("customer_id", "segment", "region_id")
        heads = lookup(heads, customers, "customer_id", "left", dim_rows=m.row_count("customers"))
    if "region_name" in columns:
        regions = m.regions.select("region_id", "region_name")
        heads = lookup(heads, regions, "region_id", "left", dim_rows=m.row_count("sales_regions"))
    if "rep_name" in columns:
        heads = lookup(heads, m.reps.select("rep_id", "rep_name"), "rep_id", "left", dim_rows=m.row_count("sales_reps"))
    return heads


def measure_rows(m: SalesModel, columns: Iterable[str] = (), with_cost: bool = True) -> DataFrame:
    """Distinct lines whose order exists, with measure revenue and cost and the attributes named in ``columns``.

    The cost of an unknown product is 0. Tables that nothing asks for aren't joined.
    """
    columns = set(columns)
    lines = m.lines().select("order_id", "product_id", "quantity", measure_revenue().alias("revenue"))
    attributes = [c for c in PRODUCT_COLUMNS if c in columns]
    if with_cost or attributes:
        products = m.products.select("product_id", "unit_cost", *attributes)
        lines = lookup(lines, products, "product_id", "left", dim_rows=m.row_count("products"))
        lines = lines.withColumn("cost", F.coalesce(line_cost(), F.lit(0))).drop("unit_cost")
    return lookup(lines.drop("quantity"), order_rows(m, columns), "order_id", dim_rows=m.row_count("sales_orders"))


def apply_filters(df: DataFrame, filters: Filters | None) -> DataFrame:
    """``df`` under all slicers; a slicer on a column that it lacks is an error."""
    for column, predicate in (filters or {}).items():
        if column not in df.columns:
            raise ValueError(f"measures can't be filtered by {column!r}; known columns: {', '.join(df.columns)}")
        df = df.where(predicate)
    return df


def _only(filters: Filters | None, columns: Sequence[str]) -> Filters:
    return {k: v for k, v in (filters or {}).items() if k in columns}


def _without(filters: Filters | None, *columns: str) -> Filters:
    return {k: v for k, v in (filters or {}).items() if k not in columns}


def _beside(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """``right``'s figures beside ``left``'s: per group, or the same for all rows when there are no ``keys``."""
    return join_groups(left, right, keys, how) if keys else attach_totals(left, right)


def profitability_measures(m: SalesModel, by: Sequence[str] = ("year", "month"),
                           filters: Filters | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Total revenue, cost, gross profit, margin and Delivered revenue and profit per group.

    Lines count when their order exists; the Delivered measures replace any
    status filter with status = 'Delivered'. ``rows`` may pass in
    ``measure_rows`` computed once for several measures.
    """
    keys = list(by)
    rows = rows if rows is not None else measure_rows(m, [*keys, *(filters or {})])
    chosen = (filters or {}).get("status", F.lit(True))
    out = apply_filters(rows, _without(filters, "status")).groupBy(*keys).agg(
        F.count_if(chosen).alias("n"),
        F.sum(F.when(chosen, F.col("revenue"))).alias("rev"), F.sum(F.when(chosen, F.col("cost"))).alias("cst"),
        F.sum(F.when(is_delivered(), F.col("revenue"))).alias("d_rev"),
        F.sum(F.when(is_delivered(), F.col("cost"))).alias("d_cst"),
    )
    if keys:
        out = out.where("n > 0")
    gp = F.col("rev") - F.col("cst")
    result = out.select(
        *keys,
        as_measure("rev").alias("total_revenue"), as_measure("cst").alias("total_cost"),
        as_measure(gp).alias("gross_profit"), pct0(gp, "rev").alias("profit_margin_pct"),
        as_measure(F.coalesce(F.col("d_rev"), F.lit(0))).alias("delivered_revenue"),
        as_measure(F.coalesce(F.col("d_rev") - F.col("d_cst"), F.lit(0))).alias("delivered_profit"),
    )
    return result.orderBy(*keys) if keys else result


def order_measures(m: SalesModel, by: Sequence[str] = ("year", "month"),
                   filters: Filters | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Orders, average order value, cancellation and return rates per group of order headers.

    Product columns reach the revenue but not the headers: a product's average
    order value is its revenue over all orders of the rest of its group.
    ``rows`` may pass in ``measure_rows`` computed once for several measures.
    """
    keys = list(by)
    head_keys = [k for k in keys if k not in PRODUCT_COLUMNS]
    used = [*keys, *(filters or {})]
    heads = apply_filters(order_rows(m, used), _without(filters, *PRODUCT_COLUMNS))
    h = heads.groupBy(*head_keys).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == "Cancelled").alias("cancelled"),
        F.count_if(F.col("status") == "Returned").alias("returned"),
    )
    rows = rows if rows is not None else measure_rows(m, used, with_cost=False)
    r = apply_filters(rows, filters).groupBy(*keys).agg(F.sum("revenue").alias("rev"))
    out = _beside(h, r, keys) if head_keys == keys else _beside(r, h, head_keys)
    result = out.select(
        *keys, F.col("total_orders").cast("long"),
        div0(F.coalesce(F.col("rev"), F.lit(0)), "total_orders").alias("avg_order_value"),
        pct0("cancelled", "n").alias("cancellation_rate_pct"),
        pct0("returned", "n").alias("return_rate_pct"),
    )
    return result.orderBy(*keys) if keys else result


def _product_sums(m: SalesModel, filters: Filters | None) -> DataFrame:
    """(product_id, rev, quantity) over the lines that slicers on orders leave.

    Lines are summed before any product is joined, so a product with a large
    share of all lines isn't gathered in one task.
    """
    lines = m.lines().select("order_id", "product_id", "quantity", measure_revenue().alias("revenue"))
    on_orders = _without(filters, *PRODUCT_COLUMNS)
    if on_orders:
        heads = apply_filters(order_rows(m, on_orders), on_orders).select("order_id")
        lines = lookup(lines, heads, "order_id", dim_rows=m.row_count("sales_orders"))
    return lines.groupBy("product_id").agg(F.sum("revenue").alias("rev"), F.sum("quantity").alias("quantity"))


def product_revenue_rank(m: SalesModel, filters: Filters | None = None) -> DataFrame:
    """Every product name ranked by total revenue over all statuses (unsold names: 0, last).

    A slicer on product_name has no effect: a rank is among all names.
    """
    products = apply_filters(m.products, _only(filters, ("category", "sub_category")))
    named = _product_sums(m, filters).join(products.select("product_id", "product_name"), "product_id")
    per_name = named.groupBy("product_name").agg(F.sum("rev").alias("rev"))
    names = products.select("product_name").distinct()
    full = checkpointed(names.join(per_name, "product_name", "left").select(
        "product_name", as_measure(F.coalesce(F.col("rev"), F.lit(0))).alias("total_revenue")
    ))
    return rank_by(full, "total_revenue", out="revenue_rank").withColumn(
        "revenue_rank", F.col("revenue_rank").cast("int")).orderBy("revenue_rank", "product_name")


def _delivered_rows(m: SalesModel, filters: Filters | None) -> DataFrame:
    """Delivered lines with their revenue, under all slicers but those on the status."""
    rows = measure_rows(m, filters or (), with_cost=False)
    return apply_filters(rows, _without(filters, "status")).where(is_delivered())


def rep_revenue_rank(m: SalesModel, filters: Filters | None = None) -> DataFrame:
    """Every rep name ranked by Delivered revenue (reps without sales: 0).

    A slicer on rep_name has no effect: a rank is among all names.
    """
    per_rep = _delivered_rows(m, _without(filters, "rep_name")).groupBy("rep_id").agg(F.sum("revenue").alias("rev"))
    named = per_rep.join(m.reps.select("rep_id", "rep_name"), "rep_id")
    per_name = named.groupBy("rep_name").agg(F.sum("rev").alias("rev"))
    names = m.reps.select("rep_name").distinct()
    full = checkpointed(names.join(per_name, "rep_name", "left").select(
        "rep_name", as_measure(F.coalesce(F.col("rev"), F.lit(0))).alias("delivered_revenue")
    ))
    return rank_by(full, "delivered_revenue", out="revenue_rank").withColumn(
        "revenue_rank", F.col("revenue_rank").cast("int")).orderBy("revenue_rank", "rep_name")


def _per_region(m: SalesModel, rows: DataFrame) -> DataFrame:
    """(region_id, rev): revenue of ``rows`` per region of the customer."""
    per_customer = rows.groupBy("customer_id").agg(F.sum("revenue").alias("rev"))
    customers = m.customers.select("customer_id", F.col("region_id").alias("home_id"))
    return lookup(per_customer, customers, "customer_id", dim_rows=m.row_count("customers")).groupBy(
        F.col("home_id").alias("region_id")).agg(F.sum("rev").alias("rev"))


def target_achievement(m: SalesModel, filters: Filters | None = None) -> DataFrame:
    """Delivered revenue per region over all of the region's targets, each target once."""
    targets = apply_filters(m.targets, _only(filters, ("year", "month"))).groupBy("region_id").agg(
        F.sum("target_revenue").alias("tgt"))
    regions = apply_filters(m.regions.select("region_id", "region_name"), _only(filters, ("region_name",)))
    out = regions.join(_per_region(m, _delivered_rows(m, filters)), "region_id", "left").join(
        targets, "region_id", "left")
    rev = F.coalesce(F.col("rev"), F.lit(0))
    tgt = F.coalesce(F.col("tgt"), F.lit(0))
    return out.select(
        "region_id", "region_name", as_measure(rev).alias("delivered_revenue"),
        tgt.cast(AMOUNT).alias("target_revenue"), pct0(rev, tgt).alias("target_achievement_pct"),
    ).orderBy("region_id")


def customer_measures(m: SalesModel, filters: Filters | None = None) -> DataFrame:
    """Customers on file per region (buyers or not), their revenue and revenue per customer."""
    customers = apply_filters(m.customers.select("customer_id", "region_id", "segment"), _only(filters, ("segment",)))
    counts = customers.groupBy("region_id").agg(F.count_distinct("customer_id").alias("n"))
    rows = apply_filters(measure_rows(m, filters or (), with_cost=False), filters)
    regions = apply_filters(m.regions.select("region_id", "region_name"), _only(filters, ("region_name",)))
    out = regions.join(counts, "region_id", "left").join(_per_region(m, rows), "region_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    rev = F.coalesce(F.col("rev"), F.lit(0))
    return out.select(
        "region_id", "region_name", n.cast("long").alias("unique_customers"),
        as_measure(rev).alias("total_revenue"), div0(rev, n).alias("revenue_per_customer"),
    ).orderBy("region_id")


def margin_color(revenue: Column, cost: Column) -> Column:
    """Colour band of the unrounded margin (revenue - cost) / revenue, compared exactly."""
    profit = revenue - cost

    def at_least(p: int) -> Column:
        # margin >= p  <=>  profit * 100 >= p * revenue (for revenue > 0; reversed below 0)
        lhs, rhs = profit * F.lit(100), revenue * F.lit(p)
        return F.when(revenue > 0, lhs >= rhs).when(revenue < 0, lhs <= rhs).otherwise(F.lit(0) >= F.lit(p))

    (high, hi_p), (mid, mid_p), (low, _) = MARGIN_COLORS
    return F.when(at_least(hi_p), F.lit(high)).when(at_least(mid_p), F.lit(mid)).otherwise(F.lit(low))


def margin_band(m: SalesModel, filters: Filters | None = None) -> DataFrame:
    """Profit margin of every product over all its lines, with its traffic-light colour."""
    products = apply_filters(m.products, _only(filters, PRODUCT_COLUMNS)).select("product_id", "unit_cost")
    out = products.join(_product_sums(m, filters), "product_id", "left")
    rev = F.coalesce(F.col("rev"), F.lit(0))
    cst = F.coalesce(line_cost(), F.lit(0))
    return out.select(
        "product_id", pct0(rev - cst, rev).alias("profit_margin_pct"), margin_color(rev, cst).alias("margin_color")
    ).orderBy("product_id")


def product_drilldown(m: SalesModel, filters: Filters | None = None) -> DataFrame:
    """Revenue, cost, profit and margin with subtotals down category, sub-category and product.

    level 0: category, sub_category, product_name; 1: category, sub_category;
    2: category; 3: grand total. Lines of unknown products are left out. Lines
    are first reduced per product, so the rollup expands product rows only.
    """
    products = apply_filters(m.products, _only(filters, PRODUCT_COLUMNS)).select("product_id", "unit_cost", *PRODUCT_COLUMNS)
    rows = _product_sums(m, filters).join(products, "product_id").withColumn("cst", F.coalesce(line_cost(), F.lit(0)))
    cube = rows.rollup("category", "sub_category", "product_name").agg(
        F.sum("rev").alias("rev"), F.sum("cst").alias("cst"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    gp = F.col("rev") - F.col("cst")
    return cube.select(
        level.cast("int").alias("level"), "category", "sub_category", "product_name",
        as_measure("rev").alias("total_revenue"), as_measure("cst").alias("total_cost"),
        as_measure(gp).alias("gross_profit"), pct0(gp, "rev").alias("profit_margin_pct"),
    ).orderBy("level", "category", "sub_category", "product_name")


def profitability_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profitability_measures(SalesModel.load(spark, tables_dir))


def order_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_measures(SalesModel.load(spark, tables_dir))


def product_revenue_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_revenue_rank(SalesModel.load(spark, tables_dir))


def rep_revenue_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep_revenue_rank(SalesModel.load(spark, tables_dir))


def target_achievement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return target_achievement(SalesModel.load(spark, tables_dir))


def customer_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_measures(SalesModel.load(spark, tables_dir))


def margin_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return margin_band(SalesModel.load(spark, tables_dir))


def product_drilldown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_drilldown(SalesModel.load(spark, tables_dir))


def dashboard_measures(m: SalesModel, by: Sequence[str] = ("year", "month"),
                       filters: Filters | None = None) -> DataFrame:
    """The dashboard's measures for one grouping and set of slicers, one row per group.

    ``by`` and ``filters`` may use year, month (of the order date), status,
    region_name and segment (the customer's), rep_name, category, sub_category
    and product_name. Each measure is computed on its home table and reaches
    only the tables a filter can reach: targets follow region and calendar,
    customers follow region and segment, order counts follow all but the
    product columns. With year and month in ``by`` the time-intelligence
    measures are evaluated at each month's end: MTD is the month's revenue,
    PMTD the previous month's, YTD the running total of the year, YoY the growth
    over the same month a year earlier. With product_name or rep_name in ``by``
    each name has its revenue rank among all names in the rest of its group.
    Slicers on year and month leave the earlier periods to compare with.
    """
    keys, filters = list(by), filters or {}
    # A sliced month is still compared with the months before, so its slicers apply to the finished rows.
    periods = _only(filters, ("year", "month")) if {"year", "month"} <= set(keys) else {}
    filters = _without(filters, *periods)
    return computed_once(measure_rows(m, [*keys, *filters]),
                         lambda rows: apply_filters(_dashboard(m, keys, filters, rows), periods))


def _dashboard(m: SalesModel, keys: list[str], filters: Filters, rows: DataFrame) -> DataFrame:
    prof = profitability_measures(m, keys, filters, rows)
    out = _beside(prof, order_measures(m, keys, filters, rows), keys, "full")

    regions = m.regions.select("region_id", "region_name")
    target_keys = [k for k in keys if k in TARGET_COLUMNS]
    targets = apply_filters(lookup(m.targets, regions, "region_id", "left", dim_rows=m.row_count("sales_regions")),
                     _only(filters, TARGET_COLUMNS))
    out = _beside(out, targets.groupBy(*target_keys).agg(F.sum("target_revenue").alias("_target")), target_keys)

    customer_keys = [k for k in keys if k in CUSTOMER_COLUMNS]
    people = lookup(m.customers.select("customer_id", "segment", "region_id"), regions, "region_id", "left",
                    dim_rows=m.row_count("sales_regions"))
    people = apply_filters(people, _only(filters, CUSTOMER_COLUMNS))
    out = _beside(out, people.groupBy(*customer_keys).agg(F.count_distinct("customer_id").alias("_customers")), customer_keys)

    rev = F.coalesce(F.col("total_revenue"), F.lit(0))
    cost = F.coalesce(F.col("total_cost"), F.lit(0))
    out = out.select(
        "*",
        pct0("delivered_revenue", F.coalesce(F.col("_target"), F.lit(0))).alias("target_achievement_pct"),
        F.coalesce(F.col("_customers"), F.lit(0)).cast("long").alias("unique_customers"),
        div0(rev, F.col("_customers")).alias("revenue_per_customer"),
        margin_color(rev, cost).alias("margin_color"),
    ).drop("_target", "_customers")
    if "year" in keys and "month" in keys:
        out = _month_end_intelligence(out, [k for k in keys if k not in ("year", "month")])
    if "product_name" in keys:
        sold = apply_filters(rows, _without(filters, "product_name"))
        out = join_groups(out, _ranks(sold, keys, "product_name", "product_revenue_rank"), keys)
    if "rep_name" in keys:
        closed = apply_filters(rows, _without(filters, "rep_name", "status")).withColumn(
            "revenue", F.when(is_delivered(), F.col("revenue")))
        out = join_groups(out, _ranks(closed, keys, "rep_name", "rep_revenue_rank"), keys)
    return out.orderBy(*keys) if keys else out


def _ranks(rows: DataFrame, keys: list[str], name: str, out: str) -> DataFrame:
    """``keys`` and the rank ``out`` of each ``name`` by revenue, among the names that share the other keys."""
    sums = rows.groupBy(*keys).agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("_revenue"))
    others = [k for k in keys if k != name]
    if others:
        ranked = sums.withColumn(out, F.rank().over(Window.partitionBy(*others).orderBy(F.desc("_revenue"))))
    else:
        ranked = rank_by(sums, "_revenue", out=out)
    return ranked.select(*keys, F.col(out).cast("int").alias(out))


def _month_end_intelligence(df: DataFrame, other_keys: list[str]) -> DataFrame:
    """MTD, PMTD, MoM, YTD and YoY at month ends, for rows keyed by year and month."""
    rev = F.coalesce(F.col("total_revenue"), F.lit(0))
    ytd = F.sum(rev).over(Window.partitionBy("year", *other_keys).orderBy("month")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    base = df.withColumn("revenue_mtd", as_measure(rev)).withColumn("revenue_ytd", as_measure(ytd))
    idx = F.col("year") * 12 + F.col("month")
    prev_month = base.select(*other_keys, (idx + 1).alias("_idx"), F.col("revenue_mtd").alias("revenue_pmtd"))
    prev_year = base.select(*other_keys, (idx + 12).alias("_idx"), F.col("revenue_mtd").alias("_prev_year"))
    joined = join_groups(join_groups(base.withColumn("_idx", idx), prev_month, [*other_keys, "_idx"]),
                         prev_year, [*other_keys, "_idx"])
    pmtd = F.coalesce(F.col("revenue_pmtd"), F.lit(0))
    py = F.coalesce(F.col("_prev_year"), F.lit(0))
    return joined.select(
        *base.columns,
        as_measure(pmtd).alias("revenue_pmtd"),
        pct0(F.col("revenue_mtd") - pmtd, pmtd).alias("mom_growth_pct"),
        pct0(F.col("revenue_mtd") - py, py).alias("yoy_growth_pct"),
    )


def dashboard_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard_measures(SalesModel.load(spark, tables_dir))
