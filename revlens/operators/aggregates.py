"""Aggregation patterns shared by the fact-based reports.

``by_order_then`` counts distinct orders without a distinct aggregate: when
every grouping column is an attribute of the order (its date, customer, region,
rep), the fact is first reduced to one row per order, a group-by that the
fact's ``order_id`` partitioning satisfies without a shuffle, and the report's
own group-by then shuffles order rows, not line rows. Hot customers or reps are
harmless here: both steps aggregate map-side before their shuffle.

``attach_totals`` adds the values of a one-row aggregate (a grand total, a
min and max) to every row as scalar subqueries: Spark evaluates each once and
embeds the value in the outer plan, so no join is needed, and the shuffle
feeding both the aggregate and the rows is shared between them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import shared_dir


def by_order_then(fact: DataFrame, keys: Sequence[str], sums: Sequence[str],
                  extra: Sequence[Column] = ()) -> DataFrame:
    """Group fact rows by ``keys`` with ``orders`` = distinct orders and sums of ``sums``.

    ``keys`` must be attributes of the order. ``extra`` are aggregates over the
    order-grain rows (columns: the keys, the sums, ``lines`` and ``order_date``).
    """
    order_keys = ["order_id", *[k for k in ("order_date",) if k not in keys], *keys]
    per_order = fact.groupBy(*order_keys).agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(s).alias(s) for s in sums]
    )
    return per_order.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("lines"),
        *[F.sum(s).alias(s) for s in sums],
        *extra,
    )


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each column of the single-row ``totals`` to every row of ``df``."""
    return df.withColumns({c: totals.select(c).scalar() for c in totals.columns})


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the shared checkpoint folder, for grouped rows that several later steps read."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def computed_once(shared: DataFrame, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Evaluate ``build(shared)`` with ``shared`` cached, so many aggregates read it once.

    Branches of one plan that project different columns of the same input do
    not share its scan, so a query made of several aggregates over one fact
    would read the source once per aggregate. Here ``shared`` is persisted
    (memory, spilling to disk), the result is computed and written to the
    shared checkpoint folder with ``checkpoint()``, and the cache is released.
    The returned DataFrame reads the (small) checkpointed result.
    """
    shared_dir(shared.sparkSession)
    cached = shared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return build(cached).checkpoint(eager=True)
    finally:
        cached.unpersist()
