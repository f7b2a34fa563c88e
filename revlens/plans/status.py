"""Status changes: merge the change feed into the order headers, and refresh stored KPIs.

The winning change of an order is the one with the latest ``changed_at``, ties
to the larger ``change_id``, whatever order the feed delivered them in: a
``max`` over a struct of (changed_at, change_id, ...) picks it, aggregated
map-side, so an order with thousands of changes is still one small group.

Updated headers are kept by month of the order date, each with the time and id
of the change that it shows. So a feed that arrives late is compared with what
earlier feeds brought, and only months with a newer change are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators.aggregates import checkpointed
from revlens.plans.fact import sales_fact
from revlens.plans.views import monthly_kpi
from revlens.session import output_root
from revlens.sources.model import SalesModel, table_path
from revlens.sources.published import PublishedTables, month_of


def latest_changes(changes: DataFrame) -> DataFrame:
    """Winning change per order: (order_id, status, ship_date, changed_at, change_id).

    Repeated change rows count once and changes with a null status are ignored.
    """
    valid = changes.where(F.col("status").isNotNull()).dropDuplicates(["change_id"])
    best = valid.groupBy("order_id").agg(
        F.max(F.struct("changed_at", "change_id", "status", "ship_date")).alias("w")
    )
    return best.select("order_id", "w.status", "w.ship_date", "w.changed_at", "w.change_id")


def apply_status_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Order headers after the change feed: each order with a change takes the winning one.

    The status is taken as given (case kept); the ship date only when the
    change carries one. Changes for unknown orders insert nothing.
    """
    win = latest_changes(changes).select(
        "order_id", F.col("status").alias("_new_status"), F.col("ship_date").alias("_new_ship"),
        F.lit(True).alias("_changed"))
    merged = orders.join(win, "order_id", "left")
    changed = F.col("_changed").isNotNull()
    return merged.select(
        "order_id", "customer_id", "rep_id", "order_date",
        F.when(changed, F.coalesce(F.col("_new_ship"), F.col("ship_date"))).otherwise(F.col("ship_date"))
        .alias("ship_date"),
        F.when(changed, F.col("_new_status")).otherwise(F.col("status")).alias("status"),
    )


def unknown_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Change rows naming an order that does not exist (set aside, not applied)."""
    return changes.dropDuplicates(["change_id"]).join(orders.select("order_id"), "order_id", "left_anti")


def _latest(changed_at: str, change_id: str) -> Column:
    return F.struct(F.col(changed_at).alias("at"), F.col(change_id).alias("id"))


def merge_changes(m: SalesModel, tables: PublishedTables) -> DataFrame:
    """Apply the model's feed to the headers kept in ``tables``; return the headers as they are now.

    Headers that the source tables have gained are taken in. Changes for
    unknown orders are set aside and never applied, also if an order gets that
    id later.
    """
    kept, aside = tables.read("sales_orders"), tables.read("unknown_order_changes")
    columns = m.orders.columns
    fresh = m.orders.withColumns({"changed_at": F.lit(None).cast("timestamp"), "change_id": F.lit(None).cast("long"),
                                  "written": F.lit(False)})
    orders = fresh
    if kept is not None:
        orders = kept.withColumn("written", F.lit(True)).unionByName(fresh.join(kept.select("order_id"), "order_id", "left_anti"))
    changes = m.status_changes
    if aside is not None:
        changes = changes.join(aside.select("change_id"), "change_id", "left_anti")
    win = latest_changes(changes).select("order_id", *(F.col(c).alias(f"new_{c}") for c in ("status", "ship_date", "changed_at", "change_id")))
    newer = F.col("new_change_id").isNotNull() & (F.col("change_id").isNull() | (
        _latest("new_changed_at", "new_change_id") > _latest("changed_at", "change_id")))
    merged = orders.join(win, "order_id", "left").select(
        *(c for c in columns if c not in ("ship_date", "status")),
        F.when(newer, F.coalesce("new_ship_date", "ship_date")).otherwise(F.col("ship_date")).alias("ship_date"),
        *(F.when(newer, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in ("status", "changed_at", "change_id")),
        month_of("order_date").alias("stored_month"), (newer | ~F.col("written")).alias("to_write"))
    months = [r.stored_month for r in merged.where("to_write").select("stored_month").distinct().collect()]
    if months or kept is None:
        rows = merged.where(F.col("stored_month").isin(months)).drop("to_write")
        tables.replace_parts("sales_orders", rows, "stored_month", months)
    unknown = checkpointed(unknown_order_changes(orders, changes))
    if aside is None or not unknown.isEmpty():
        tables.add("unknown_order_changes", unknown)
    return tables.read("sales_orders").select(*columns)


def merge_status_changes(m: SalesModel, out_dir: str) -> DataFrame:
    """Apply the feed to the headers as earlier feeds left them, publish them, and return them.

    The same feed again changes nothing, and neither does an older change that comes late.
    """
    tables = PublishedTables(m.spark, out_dir)
    headers = merge_changes(m, tables)
    tables.publish()
    return headers


def order_status_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Every status that an order has had: (order_id, valid_from, valid_to, status).

    The first period of an order has its status in ``orders`` and no start, the
    last has no end. A change to the status that the order already has starts
    no period. Of changes at the same moment the one with the largest id counts;
    changes without a status or for unknown orders don't.
    """
    events = changes.where("status is not null and changed_at is not null").groupBy("order_id", "changed_at").agg(
        F.max_by("status", "change_id").alias("status"))
    rows = events.withColumn("known", F.lit(False)).unionByName(orders.select(
        "order_id", F.lit(None).cast("timestamp").alias("changed_at"), "status", F.lit(True).alias("known")))
    in_time = Window.partitionBy("order_id").orderBy(F.col("changed_at").asc_nulls_first())
    # The header sorts first: without one, the order is unknown.
    starts = rows.withColumns({"known": F.first("known").over(in_time), "before": F.lag("status").over(in_time)}).where(
        F.col("known") & (F.col("changed_at").isNull() | ~F.col("before").eqNullSafe(F.col("status"))))
    return starts.select("order_id", F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(in_time).alias("valid_to"), "status")


def status_as_of(history: DataFrame, moment: Column) -> DataFrame:
    """(order_id, status) as they were at ``moment``, from ``order_status_history``."""
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.where(started & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).select("order_id", "status")


def refresh_monthly_kpi(m: SalesModel, updated_orders: DataFrame, out_dir: str) -> DataFrame:
    """Bring a stored monthly KPI table up to date, writing only the months whose figures have changed.

    A month can change through any table: a status, a new order or line, a
    corrected cost. So the figures come from the whole fact and are compared
    with the stored ones; the files of months that are the same stay as they are.
    """
    tables = PublishedTables(m.spark, out_dir)
    month = F.format_string("%04d-%02d", "year", "month")
    now = checkpointed(monthly_kpi(sales_fact(m.replace(sales_orders=updated_orders))))
    stored = tables.read("monthly_kpi")
    differing = now if stored is None else now.exceptAll(stored).unionByName(stored.exceptAll(now))
    months = [r.month for r in differing.select(month.alias("month")).distinct().collect()]
    if months or stored is None:
        rows = now.withColumn("stored_month", month).where(F.col("stored_month").isin(months))
        tables.replace_parts("monthly_kpi", rows, "stored_month", months)
        tables.publish()
    return tables.read("monthly_kpi")


def apply_order_status_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = SalesModel.load(spark, tables_dir)
    feed = table_path(tables_dir, "order_status_changes")
    return merge_status_changes(m, output_root(spark, "apply_order_status_changes", tables_dir, [feed]))


def refresh_monthly_kpi_after_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = SalesModel.load(spark, tables_dir)
    updated = apply_status_changes(m.orders, m.status_changes)
    return refresh_monthly_kpi(m, updated, output_root(spark, "refresh_monthly_kpi_after_changes", tables_dir))


def order_status_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = SalesModel.load(spark, tables_dir)
    return order_status_history(m.orders, m.status_changes)
