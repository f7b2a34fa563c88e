"""Order intake: bulk appends with defaults, and order creation from requests.

New ids continue after the current maximum in a caller-chosen order (ascending
request id). Numbering deals the rows by ranges of that order, so no task gets
them all, and the result doesn't depend on how the batch was partitioned.

Requests are validated before anything is created: a request yields both a
header and a line, or one reject with a reason. A batch adds its headers, its
lines and its outcomes to three tables that are published together
(``revlens.sources.published``), so readers find all of them or none. Request
ids that have an outcome are skipped, so a rerun never applies a request twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.aggregates import attach_totals, checkpointed
from revlens.operators.joins import maybe_broadcast
from revlens.operators.ranking import number_rows
from revlens.session import output_root
from revlens.sources import schemas
from revlens.sources.model import SalesModel, table_path
from revlens.sources.published import PublishedTables

PENDING = "Pending"

# Column defaults of the source schema, applied to omitted columns on load.
TABLE_DEFAULTS = {
    "sales_regions": {"country": "India"},
    "sales_orders": {"status": "Delivered"},
    "order_items": {"quantity": 1, "discount": 0},
}

OUTCOME_COLUMNS = [
    "request_id", "order_id", "item_id", "customer_id", "rep_id", "order_date", "product_id",
    "quantity", "discount", "unit_price", "status", "reject_reason",
]


def number_after(df: DataFrame, order_key: str, base: DataFrame, base_col: str, out: str) -> DataFrame:
    """Add ``out`` = max(``base_col`` of ``base``, or 0) + 1-based position of ``order_key`` ascending."""
    start = base.agg(F.coalesce(F.max(base_col), F.lit(0)).alias("_base"))
    return attach_totals(number_rows(df, order_key, "_pos"), start).withColumn(out, (F.col("_base") + F.col("_pos")).cast("long")).drop(
        "_base", "_pos")


def load_table(existing: DataFrame, rows: DataFrame, table: str, order_key: str) -> DataFrame:
    """Rows to append to ``table``: typed, omitted columns defaulted, new ids after the maximum.

    ``rows`` carries ``order_key`` (the order in which ids are handed out) and
    any subset of the table's columns other than its id.
    """
    schema = schemas.TABLES[table]
    id_col = schema.fields[0].name
    numbered = number_after(rows, order_key, existing, id_col, id_col)
    defaults = TABLE_DEFAULTS.get(table, {})
    cols = []
    for f in schema.fields:
        if f.name in numbered.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return numbered.select(*cols)


def append_rows(new_rows: DataFrame, table_dir: str, fmt: str = "parquet") -> None:
    """Append to a stored table without rewriting its existing files."""
    new_rows.write.mode("append").format(fmt).save(table_dir)


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (redelivered requests are identical copies)."""
    return requests.dropDuplicates(["request_id"])


def validate_requests(m: SalesModel, requests: DataFrame) -> DataFrame:
    """Requests with ``reject_reason`` (first failing check) and the product's list price."""
    customers = maybe_broadcast(m.spark, m.customers.select("customer_id", F.lit(True).alias("_c"))
                                .dropDuplicates(["customer_id"]), m.row_count("customers"))
    reps = maybe_broadcast(m.spark, m.reps.select("rep_id", F.lit(True).alias("_r"))
                           .dropDuplicates(["rep_id"]), m.row_count("sales_reps"))
    products = maybe_broadcast(m.spark, m.products.select("product_id", F.col("unit_price").alias("_price"),
                                                          F.lit(True).alias("_p"))
                               .dropDuplicates(["product_id"]), m.row_count("products"))
    checked = (requests.join(customers, "customer_id", "left").join(reps, "rep_id", "left")
               .join(products, "product_id", "left"))
    reason = (
        F.when(F.col("_c").isNull(), F.lit("unknown_customer"))
        .when(F.col("rep_id").isNotNull() & F.col("_r").isNull(), F.lit("unknown_rep"))
        .when(F.col("_p").isNull(), F.lit("unknown_product"))
    )
    return checked.withColumn("reject_reason", reason).drop("_c", "_r", "_p")


def create_orders(m: SalesModel, requests: DataFrame, order_ids_from: DataFrame | None = None,
                  item_ids_from: DataFrame | None = None) -> DataFrame:
    """One outcome row per distinct request: a new Pending order and line, or a reject reason.

    Accepted requests are numbered 1, 2, ... by ascending request_id; the new
    order_id and item_id add that position to the largest existing order_id
    and item_id (of ``order_ids_from`` / ``item_ids_from``, by default the
    model's orders and lines).
    """
    checked = validate_requests(m, unique_requests(requests))
    accepted = checked.where(F.col("reject_reason").isNull())
    rejected = checked.where(F.col("reject_reason").isNotNull())
    orders_base = order_ids_from if order_ids_from is not None else m.orders
    items_base = item_ids_from if item_ids_from is not None else m.items
    ranked = attach_totals(number_rows(accepted, "request_id", "_pos"), orders_base.agg(F.coalesce(F.max("order_id"), F.lit(0)).alias("_orders")))
    ranked = attach_totals(ranked, items_base.agg(F.coalesce(F.max("item_id"), F.lit(0)).alias("_items")))
    created = ranked.select(
        "request_id",
        (F.col("_orders") + F.col("_pos")).cast("long").alias("order_id"),
        (F.col("_items") + F.col("_pos")).cast("long").alias("item_id"),
        "customer_id", "rep_id", "order_date", "product_id", "quantity", "discount",
        F.col("_price").alias("unit_price"), F.lit(PENDING).alias("status"), "reject_reason",
    )
    refused = rejected.select(
        "request_id", F.lit(None).cast("long").alias("order_id"), F.lit(None).cast("long").alias("item_id"),
        "customer_id", "rep_id", "order_date", "product_id", "quantity", "discount",
        F.lit(None).cast(schemas.MONEY).alias("unit_price"), F.lit(None).cast("string").alias("status"),
        "reject_reason",
    )
    return created.unionByName(refused)


def outcome_headers(outcomes: DataFrame) -> DataFrame:
    """Order headers created by accepted requests."""
    return outcomes.where(F.col("order_id").isNotNull()).select(
        "order_id", "customer_id", "rep_id", "order_date", F.lit(None).cast("date").alias("ship_date"), "status")


def outcome_lines(outcomes: DataFrame) -> DataFrame:
    """Order lines created by accepted requests."""
    return outcomes.where(F.col("item_id").isNotNull()).select(
        "item_id", "order_id", "product_id", "quantity", "unit_price", "discount")


def answer(m: SalesModel, requests: DataFrame, outcomes: DataFrame | None) -> DataFrame:
    """Outcomes of the requests that have none yet among the stored ``outcomes``, computed once.

    New ids continue after both the model's ids and those given before.
    """
    fresh = unique_requests(requests)
    order_base, item_base = m.orders.select("order_id"), m.items.select("item_id")
    if outcomes is not None:
        fresh = fresh.join(outcomes.select("request_id"), "request_id", "left_anti")
        order_base = order_base.unionByName(outcomes.select("order_id"))
        item_base = item_base.unionByName(outcomes.select("item_id"))
    return checkpointed(create_orders(m, fresh, order_base, item_base).select(*OUTCOME_COLUMNS))


def apply_requests(m: SalesModel, requests: DataFrame, out_dir: str) -> DataFrame:
    """Apply a batch of requests once and publish what it creates; return the outcomes of all batches."""
    tables = PublishedTables(m.spark, out_dir)
    outcomes = answer(m, requests, tables.read("outcomes"))
    if not outcomes.isEmpty():
        tables.add("sales_orders", outcome_headers(outcomes))
        tables.add("order_items", outcome_lines(outcomes))
        tables.add("outcomes", outcomes)
        tables.publish()
    stored = tables.read("outcomes")
    return outcomes if stored is None else stored


def with_created_orders(m: SalesModel, out_dir: str) -> SalesModel:
    """The model with the orders and lines that batches published under ``out_dir`` have added."""
    tables = PublishedTables(m.spark, out_dir)
    added = {name: tables.read(name) for name in ("sales_orders", "order_items")}
    return m.replace(**{name: m.table(name).unionByName(rows) for name, rows in added.items() if rows is not None})


def create_orders_from_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = SalesModel.load(spark, tables_dir)
    feed = table_path(tables_dir, "order_requests")
    return apply_requests(m, m.requests, output_root(spark, "create_orders_from_requests", tables_dir, [feed]))
