"""Global ranks and positions without a single-partition window.

``rank() over (order by x desc)`` with no ``partition by`` makes Spark move
every row into one task. These helpers compute the same numbers in parallel.

Positions (``number_rows``, ``position_by``): rows are dealt by ranges of the
sort keys, and each partition's rows are counted on from the partitions before.

Ranks with ties (``rank_by``): equal keys are counted first, so that a key
shared by many rows is one row. Each key gets an order-preserving *bucket*, a
pure function of the key on a fine logarithmic scale (256 buckets per doubling,
so a few tens of thousands at most). Keys are ranked inside their bucket, and
the number of rows in earlier buckets, a table of bounded size, is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.aggregates import checkpointed

_BUCKET = "_rank_bucket"
_LOCAL = "_rank_local"
_OFFSET = "_rank_offset"
_COUNT = "_rank_count"
_KEY = "_rank_key"


def magnitude_bucket(x: Column, per_doubling: int = 256) -> Column:
    """Order-preserving bucket of a numeric value on a signed log scale."""
    xd = x.cast("double")
    return (F.signum(xd) * F.floor(F.log2(F.abs(xd) + F.lit(1.0)) * F.lit(per_doubling))).cast("long")


def _offsets(counts: DataFrame, descending: bool) -> DataFrame:
    """Rows before each bucket. ``counts`` has one row per bucket (a bounded table)."""
    order = F.col(_BUCKET).desc_nulls_last() if descending else F.col(_BUCKET).asc_nulls_last()
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        F.col(_BUCKET), F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET)
    )


def _key_order(key: Column, descending: bool) -> Column:
    return key.desc_nulls_last() if descending else key.asc_nulls_last()


def rank_by(df: DataFrame, key: str, out: str = "rank", descending: bool = True) -> DataFrame:
    """Add ``out`` = 1 + number of rows whose ``key`` sorts strictly before (SQL ``rank()``).

    Ties share a rank and leave a gap; null keys rank after all others.
    """
    k = F.col(key)
    values = df.groupBy(k.alias(_KEY)).agg(F.count(F.lit(1)).alias(_COUNT))
    values = values.withColumn(_BUCKET, magnitude_bucket(F.col(_KEY)))
    w = Window.partitionBy(_BUCKET).orderBy(_key_order(F.col(_KEY), descending))
    values = values.withColumn(
        _LOCAL, F.coalesce(F.sum(_COUNT).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    counts = values.groupBy(_BUCKET).agg(F.sum(_COUNT).alias(_COUNT))
    offsets = F.broadcast(_offsets(counts, descending).withColumnRenamed(_BUCKET, "_rank_b2"))
    ranked = values.join(offsets, values[_BUCKET].eqNullSafe(offsets["_rank_b2"])).select(
        F.col(_KEY), (F.lit(1) + F.col(_OFFSET) + F.col(_LOCAL)).cast("long").alias(out)
    )
    return (
        df.join(ranked, df[key].eqNullSafe(ranked[_KEY]), "inner")
        .drop(_KEY)
    )


def number_rows(df: DataFrame, order: Column | str | Sequence[Column | str], out: str) -> DataFrame:
    """Add ``out`` = 1, 2, 3... in the order of the sort keys ``order``; ``df`` is computed now.

    Rows are dealt by ranges of all sort keys and sorted there, so a row's
    number is its place in its partition after the rows of all earlier
    partitions. Only rows that are equal in every sort key have to share a task.
    """
    keys = [order] if isinstance(order, (Column, str)) else list(order)
    placed = checkpointed(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        _LOCAL, F.monotonically_increasing_id()))
    part = F.shiftright(_LOCAL, 33)  # the upper bits of the id are the partition's number
    sizes = placed.groupBy(part.alias(_BUCKET)).agg(F.count(F.lit(1)).alias(_COUNT))
    offsets = F.broadcast(_offsets(sizes, descending=False))
    return placed.withColumn(_BUCKET, part).join(offsets, _BUCKET).withColumn(
        out, F.col(_OFFSET) + F.col(_LOCAL).bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop(_BUCKET, _LOCAL, _OFFSET)


def position_by(df: DataFrame, key: str, ties: Sequence[str] = (), out: str = "rank", descending: bool = True) -> DataFrame:
    """Add ``out`` = 1, 2, 3... in (``key``, then ``ties`` ascending) order (SQL ``row_number()``).

    Nulls sort last everywhere. ``ties`` should make the order total so that
    positions are deterministic; they also split rows that share one key value.
    """
    return number_rows(df, [_key_order(F.col(key), descending), *(F.col(t).asc_nulls_last() for t in ties)], out)
