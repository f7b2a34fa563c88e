"""Mixing sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, the source's
target size over its present size. The documents are laid out one after the
other, each as long as its expected copies, from one random offset per source,
and a document is taken once for every whole number its stretch reaches. So
each gets its expected copies rounded down or up, and the source's total comes
out right to within a document or so, because the layout runs from short to
long documents.

The running sum over a source doesn't pass through one task: documents are
numbered within lanes (size class and a hash of the id), and the lanes, at most
a few thousand per source, are summed up separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm import read, stored

_LANES = 64
_OFFSETS = 1024
_LANE = ["mix_source", "mix_unnamed", "mix_class", "mix_lane"]


def word_count(text: Column) -> Column:
    """Number of white-space separated words; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeat: int = 3) -> DataFrame:
    """``sizes`` (mix_source, mix_unnamed, source_size; one row per source) with the column ``target``.

    Sources in code point order, the unnamed one last, take the weights in
    turn and share the total size by them. No source goes over ``max_repeat``
    times its size; the excess is shared among the others, by weight again.
    """
    order = Window.orderBy("mix_unnamed", "mix_source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    sized = sizes.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * float(max_repeat))
    # Sources fill up in the order of cap per weight; the first that doesn't sets the level for all the rest.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "mix_unnamed", "mix_source")
    everywhere = Window.partitionBy()
    full_before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = sized.withColumn("level", (F.sum("source_size").over(everywhere) - full_before) / weight_left).withColumn(
        "place", F.row_number().over(filling))
    level = F.min_by("level", F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("place"))).over(everywhere)
    return levels.withColumn("target", F.least("cap", F.coalesce(level * F.col("weight"), "cap"))).select(
        *sizes.columns, "target")


def _laid_out(rows: DataFrame, weights: tuple[int, ...], max_repeat: int, seed: int) -> DataFrame:
    """``rows`` (row, doc_id, source, size) with source_size, target and copies."""
    rows = rows.select(
        "row", "doc_id", "size", F.coalesce("source", F.lit("")).alias("mix_source"),
        F.col("source").isNull().alias("mix_unnamed"), F.floor(F.log2(F.col("size") + 1) * 8).alias("mix_class"),
        F.pmod(F.xxhash64("doc_id"), F.lit(_LANES)).alias("mix_lane"))
    lanes = stored(rows.groupBy(*_LANE).agg(F.count("*").alias("rows"), F.sum("size").alias("lane_size")))
    targets = source_targets(lanes.groupBy("mix_source", "mix_unnamed").agg(F.sum("lane_size").alias("source_size")),
                             weights, max_repeat)
    earlier = Window.partitionBy("mix_source", "mix_unnamed").orderBy("mix_class", "mix_lane").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = lanes.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).join(
        targets, ["mix_source", "mix_unnamed"]).drop("rows", "lane_size")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "mix_source", "mix_unnamed"), F.lit(_OFFSETS)) / _OFFSETS
    numbered = rows.withColumn("in_lane", F.row_number().over(Window.partitionBy(*_LANE).orderBy("doc_id", "size")))
    place = F.col("before") + F.col("in_lane")
    return numbered.join(placed, _LANE).withColumn(
        "copies", F.floor(offset + place * rate) - F.floor(offset + (place - 1) * rate))


def _rows(docs: DataFrame, row: Column) -> DataFrame:
    return docs.select(row.alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"))


def planned_copies(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeat: int = 3,
                   seed: int = 0) -> DataFrame:
    """(doc_id, size, source_size, target, copies) per row of ``docs``; needs ``doc_id``, ``text`` and ``source``.

    ``size`` is in words, ``target`` the words its source should give. A null
    source is a source of its own. Null and empty texts have size 0. Of repeated
    rows each is planned by itself. Reruns with the same seed agree.
    """
    return _laid_out(_rows(docs, F.lit(None).cast("int")), weights, max_repeat, seed).select(
        "doc_id", "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeat: int = 3,
                seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as planned, with its columns unchanged."""
    planned = _laid_out(_rows(docs, F.struct("*")), weights, max_repeat, seed)
    return planned.where("copies > 0").select("row", F.explode(F.expr("sequence(1, copies)"))).select("row.*")


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, beside its source's size and target."""
    return planned_copies(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
