"""Dimension lookups with a size-checked broadcast.

A dimension (or the order headers) is broadcast only when its row count, read
from the stored table, is under a bound (``revlens.broadcast.maxRows``, default
1,000,000 rows). Callers project a dimension to the few columns they need
(ids, names, a price), which keeps a row to about 100 bytes and the broadcast
to about 100 MB at the bound. Beyond the bound both sides are shuffled and
sorted, which can spill to disk and never broadcasts the larger side, and
adaptive execution splits partitions that a hot key (one product on a tenth
of all lines, one customer on a few percent of orders) makes too large.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def max_broadcast_rows(spark: SparkSession) -> int:
    return int(spark.conf.get("revlens.broadcast.maxRows", str(DEFAULT_MAX_BROADCAST_ROWS)))


def maybe_broadcast(spark: SparkSession, dim: DataFrame, rows: int) -> DataFrame:
    """Mark ``dim`` for broadcast when its known row count is within the bound.

    Otherwise ask for a sort-merge join, so that the other (larger) side is
    never chosen for a broadcast and no partition has to fit in memory.
    """
    return F.broadcast(dim) if rows <= max_broadcast_rows(spark) else dim.hint("merge")


def lookup(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner",
           dim_rows: int | None = None) -> DataFrame:
    """Join ``fact`` to a dimension on shared key columns.

    ``dim_rows`` is the dimension's stored row count (an upper bound of the
    projected side); without it the choice is left to Spark's own size estimate.
    """
    if dim_rows is not None:
        dim = maybe_broadcast(fact.sparkSession, dim, dim_rows)
    return fact.join(dim, on=on, how=how)


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join per-group results on their grouping columns, with null as a group like any other."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = reduce(Column.__and__, [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys])
    joined = left.join(renamed, same, how)
    return joined.withColumns({k: F.coalesce(k, f"_right_{k}") for k in keys}).drop(
        *(f"_right_{k}" for k in keys))
