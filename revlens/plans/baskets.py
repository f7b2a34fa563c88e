"""Products that are bought together.

Two products count once per order that holds both. An order with many products
makes many pairs, so its products are cut into pieces of bounded size and each
pair of pieces is a row that Spark deals out like any other: no task works
through all pairs of a large order. Pairs are counted within a task before they
are shuffled, so a best seller isn't gathered in one place either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators.aggregates import attach_totals, checkpointed
from revlens.operators.joins import lookup
from revlens.plans.fact import is_delivered
from revlens.sources.model import SalesModel

PIECE = 64


def products_held(m: SalesModel) -> DataFrame:
    """(order_id, product_id), each pair once: the known products in Delivered orders."""
    orders = m.orders.where(is_delivered()).select("order_id")
    lines = m.items_by_order().select("order_id", "product_id").distinct()
    held = lookup(lines, orders, "order_id", "left_semi", dim_rows=m.row_count("sales_orders"))
    return lookup(held, m.products.select("product_id"), "product_id", "left_semi", dim_rows=m.row_count("products"))


def pair_counts(held: DataFrame, piece: int = PIECE) -> DataFrame:
    """(a, b, together) for every two products a < b that share an order."""
    orders = held.groupBy("order_id").agg(F.sort_array(F.collect_list("product_id")).alias("held")).where("size(held) > 1")
    small = orders.where(F.size("held") <= piece).select(F.col("held").alias("left"), F.col("held").alias("right"))
    large = orders.where(F.size("held") > piece)
    cut = F.transform(F.sequence(F.lit(1), F.size("held"), F.lit(piece)), lambda start: F.slice("held", start, piece))
    from_here = F.expr(f"transform(sequence(at * {piece} + 1, size(held), {piece}), start -> slice(held, start, {piece}))")
    pieces = large.select(F.posexplode(cut).alias("at", "left"), "held").select("left", F.explode(from_here).alias("right"))
    dealt = pieces.repartition(int(held.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    pairs = small.unionByName(dealt).select(F.explode("left").alias("a"), "right").select(
        "a", F.explode("right").alias("b")).where("a < b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))


def bought_together(m: SalesModel, companions: int = 5) -> DataFrame:
    """For every product its ``companions`` most frequent companions, with confidence and lift.

    Ties go to the smaller companion_id. A product that was never bought with
    another gives no row.
    """
    held = checkpointed(products_held(m))
    per_product = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    pairs = checkpointed(pair_counts(held))
    both_ways = pairs.select(F.col("a").alias("product_id"), F.col("b").alias("companion_id"), "together").unionByName(
        pairs.select(F.col("b").alias("product_id"), F.col("a").alias("companion_id"), "together"))
    order = Window.partitionBy("product_id").orderBy(F.desc("together"), "companion_id")
    best = both_ways.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= companions)
    rows = m.row_count("products")
    best = lookup(best, per_product, "product_id", dim_rows=rows)
    best = lookup(best, per_product.select(F.col("product_id").alias("companion_id"), F.col("orders").alias("companion_orders")),
                  "companion_id", dim_rows=rows)
    best = attach_totals(best, held.agg(F.count_distinct("order_id").alias("all_orders")))
    together = F.col("together").cast("double")
    return best.select(
        "product_id", "rank", "companion_id", F.col("together").alias("orders_together"), (together / F.col("orders")).alias("confidence"),
        # Written so that a pair has the same lift both ways.
        (together * F.col("all_orders") / (F.col("orders").cast("double") * F.col("companion_orders"))).alias("lift"),
    ).orderBy("product_id", "rank")


def frequently_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bought_together(SalesModel.load(spark, tables_dir))
