"""Data-quality jobs: constraint checks, line quarantine and line deduplication.

The source schema declared keys, references, required columns, enumerations
and length limits that the raw extracts do not enforce. ``check_constraints``
counts the rows that break each rule with one scan and one key aggregation per
table, so its cost is a few scans and shuffles, never a pairwise check.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.joins import maybe_broadcast
from revlens.session import output_root
from revlens.sources.model import SalesModel

# Allowed values of the two enumerated columns, compared exactly.
SEGMENTS = ("Consumer", "Corporate", "Small Business")
STATUSES = ("Delivered", "Pending", "Cancelled", "Returned")

# First column (primary key) of each table of the model.
PRIMARY_KEYS = {
    "sales_regions": "region_id",
    "products": "product_id",
    "customers": "customer_id",
    "sales_reps": "rep_id",
    "sales_orders": "order_id",
    "order_items": "item_id",
    "monthly_targets": "target_id",
}

# (child table, column, parent table, parent key)
FOREIGN_KEYS = (
    ("customers", "region_id", "sales_regions", "region_id"),
    ("sales_reps", "region_id", "sales_regions", "region_id"),
    ("monthly_targets", "region_id", "sales_regions", "region_id"),
    ("sales_orders", "customer_id", "customers", "customer_id"),
    ("sales_orders", "rep_id", "sales_reps", "rep_id"),
    ("order_items", "order_id", "sales_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
)

# Required columns besides each table's first column.
NOT_NULL = {
    "sales_regions": ("region_name", "country"),
    "products": ("product_name", "category", "unit_cost", "unit_price"),
    "customers": ("customer_name", "segment"),
    "sales_reps": ("rep_name",),
    "sales_orders": ("customer_id", "order_date"),
    "order_items": ("order_id", "product_id", "quantity", "unit_price"),
    "monthly_targets": ("region_id", "year", "month", "target_revenue"),
}

# Maximum lengths in characters.
MAX_LENGTH = {
    "products": (("product_name", 100), ("category", 50), ("sub_category", 50)),
    "customers": (("customer_name", 100), ("email", 100), ("city", 50)),
    "sales_reps": (("rep_name", 100),),
    "sales_regions": (("region_name", 50), ("country", 50)),
}

ENUMS = {"customers": (("segment", SEGMENTS),), "sales_orders": (("status", STATUSES),)}


def _row_rules(table: str) -> list[tuple[str, Column]]:
    """(rule, violation predicate) pairs checked row by row on one table."""
    rules = []
    pk = PRIMARY_KEYS[table]
    for col in (pk, *NOT_NULL.get(table, ())):
        rules.append((f"not_null:{col}", F.col(col).isNull()))
    for col, domain in ENUMS.get(table, ()):
        rules.append((f"enum:{col}", F.col(col).isNotNull() & ~F.col(col).isin(*domain)))
    for col, limit in MAX_LENGTH.get(table, ()):
        rules.append((f"length:{col}", F.length(col) > limit))
    return rules


def _table_checks(m: SalesModel, table: str) -> DataFrame:
    """All rules of one table from a single scan: (table_name, rule, violations).

    Each referenced parent's distinct keys are left-joined to flag orphans
    (broadcast under the row bound), then one group-by on the table's first
    column counts duplicate keys and, in the same pass, rows breaking each
    row rule or reference. The second aggregate runs over one row per key.
    """
    pk = PRIMARY_KEYS[table]
    rows = m.table(table)
    rules = _row_rules(table)
    for child, col, parent, key in FOREIGN_KEYS:
        if child != table:
            continue
        flag = f"_has_{col}"
        keys = m.table(parent).select(F.col(key).alias(col)).where(F.col(col).isNotNull()).distinct()
        keys = maybe_broadcast(m.spark, keys.withColumn(flag, F.lit(True)), m.row_count(parent))
        rows = rows.join(keys, col, "left")
        rules.append((f"foreign_key:{col}", F.col(col).isNotNull() & F.col(flag).isNull()))
    names = [name for name, _ in rules]
    per_key = rows.groupBy(pk).agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(pred).alias(n) for n, pred in rules])
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(pk).isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0))
        .alias("primary_key"),
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names],
    )
    return totals.unpivot([], ["primary_key", *names], "rule", "violations").select(
        F.lit(table).alias("table_name"), "rule", F.col("violations").cast("long")
    )


def check_constraints(m: SalesModel) -> DataFrame:
    """One row per (table_name, rule) with the number of rows breaking it, zeros included."""
    parts = [_table_checks(m, table) for table in PRIMARY_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "rule")


def quarantine_reasons(m: SalesModel) -> DataFrame:
    """Distinct lines with ``reason``: 'unknown_order', else 'unknown_product', else null (clean)."""
    lines = m.lines()
    orders = m.orders.select("order_id", F.lit(True).alias("_has_order")).dropDuplicates(["order_id"])
    products = m.products.select("product_id", F.lit(True).alias("_has_product")).dropDuplicates(["product_id"])
    products = maybe_broadcast(m.spark, products, m.row_count("products"))
    tagged = lines.join(orders, "order_id", "left").join(products, "product_id", "left")
    reason = (F.when(F.col("_has_order").isNull(), F.lit("unknown_order"))
              .when(F.col("_has_product").isNull(), F.lit("unknown_product")))
    return tagged.select("item_id", "order_id", "product_id", "quantity", "unit_price", "discount",
                         reason.alias("reason"))


def quarantine_order_items(m: SalesModel) -> DataFrame:
    """Lines that reference an unknown order or product, with the reason."""
    return quarantine_reasons(m).where(F.col("reason").isNotNull())


def split_order_items(m: SalesModel, out_dir: str) -> dict[str, str]:
    """Write clean lines and quarantined lines (with reasons) to two tables, replacing both.

    Each distinct line lands in exactly one of the two.
    """
    tagged = quarantine_reasons(m).persist()
    try:
        clean_path = os.path.join(out_dir, "order_items_clean")
        quarantine_path = os.path.join(out_dir, "order_items_quarantine")
        tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
        tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    finally:
        tagged.unpersist()
    return {"clean": clean_path, "quarantine": quarantine_path}


def dedupe_order_items(m: SalesModel) -> DataFrame:
    """Order lines with each item_id once; repeated rows are identical copies."""
    return m.lines().select("item_id", "order_id", "product_id", "quantity", "unit_price", "discount")


def write_deduplicated_items(m: SalesModel, out_dir: str) -> str:
    path = os.path.join(out_dir, "order_items")
    dedupe_order_items(m).write.mode("overwrite").parquet(path)
    return path


def check_constraints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_constraints(SalesModel.load(spark, tables_dir))


def quarantine_order_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = split_order_items(SalesModel.load(spark, tables_dir), output_root(spark, "quarantine_order_items", tables_dir))
    return spark.read.parquet(paths["quarantine"])


def dedupe_order_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = write_deduplicated_items(SalesModel.load(spark, tables_dir), output_root(spark, "dedupe_order_items", tables_dir))
    return spark.read.parquet(path)
