"""The sales model: the typed tables a job reads, loaded lazily from one folder.

``SalesModel.load(spark, folder)`` reads ``<folder>/<table>.parquet`` (or another
format) with the declared schemas. Nothing is read until an action runs; column
pruning and filters reach the scans through Catalyst. ``lines()`` is the order
line table with repeated rows removed, hash-partitioned on ``order_id`` so that
the usual next step, the join to the order headers, needs no second shuffle of
the largest table.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources import schemas
from revlens.sources.files import content_version, path_exists, read_dataset

LINES_PER_PART = 250_000


def table_path(folder: str, table: str, fmt: str = "parquet") -> str:
    """Path of one table inside a tables folder: ``<folder>/<table>.<fmt>``."""
    return os.path.join(folder, f"{table}.{fmt}")


def read_table(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one sales table with its declared schema (never inferred)."""
    return read_dataset(spark, table_path(folder, table, fmt), schemas.TABLES[table], fmt)


@dataclass
class SalesModel:
    """Typed sales tables plus cached row counts used to size broadcast joins."""

    spark: SparkSession
    frames: dict[str, DataFrame]
    _counts: dict[str, int] = field(default_factory=dict, repr=False)
    _sources: dict[str, tuple] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> SalesModel:
        frames, sources = {}, {}
        for name in schemas.TABLES:
            path = table_path(folder, name, fmt)
            if path_exists(spark, path):
                frames[name] = read_table(spark, folder, name, fmt)
                sources[name] = (path, fmt, *content_version(spark, path))
        return cls(spark, frames, _sources=sources)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> SalesModel:
        """Build a model from DataFrames already in hand (tests, staged batches)."""
        typed = {}
        for name, df in frames.items():
            schema = schemas.TABLES[name]
            typed[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
        return cls(spark, typed)

    def replace(self, **frames: DataFrame) -> SalesModel:
        """A copy of the model with some tables swapped (e.g. updated order headers)."""
        merged = dict(self.frames)
        merged.update(frames)
        sources = {k: v for k, v in self._sources.items() if k not in frames}
        counts = {k: v for k, v in self._counts.items() if k not in frames}
        return SalesModel(self.spark, merged, counts, sources)

    def table(self, name: str) -> DataFrame:
        try:
            return self.frames[name]
        except KeyError:
            raise KeyError(f"table {name!r} is not part of this model") from None

    @property
    def regions(self) -> DataFrame:
        return self.table("sales_regions")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def reps(self) -> DataFrame:
        return self.table("sales_reps")

    @property
    def orders(self) -> DataFrame:
        return self.table("sales_orders")

    @property
    def items(self) -> DataFrame:
        """Order lines exactly as stored, repeated rows included."""
        return self.table("order_items")

    @property
    def targets(self) -> DataFrame:
        return self.table("monthly_targets")

    @property
    def requests(self) -> DataFrame:
        return self.table("order_requests")

    @property
    def status_changes(self) -> DataFrame:
        return self.table("order_status_changes")

    def by_order(self, lines: DataFrame) -> DataFrame:
        """Order lines hash-partitioned on order_id.

        Left to itself, adaptive execution sizes the parts by compressed bytes.
        Ids compress so well that a task would get millions of lines, and the
        more the larger the table, so the number of parts follows the number of
        lines once there are more than the cluster's cores would share.
        """
        parts = -(-self.row_count("order_items") // LINES_PER_PART)
        if parts <= self.spark.sparkContext.defaultParallelism:
            return lines.repartition("order_id")
        return lines.repartition(max(parts, int(self.spark.conf.get("spark.sql.shuffle.partitions"))), "order_id")

    def items_by_order(self) -> DataFrame:
        """Order lines as stored, hash-partitioned on order_id."""
        return self.by_order(self.items)

    def lines(self) -> DataFrame:
        """Order lines with each item_id once.

        Repeated rows are identical copies, so they share an order_id: the
        deduplication runs on the order_id hash partitioning, which the join to
        the headers then reuses. order_id is not a hot key (an order has a few
        lines), so this partitioning stays balanced under customer or product skew.
        """
        return self.items_by_order().dropDuplicates(["order_id", "item_id"])

    def row_count(self, name: str) -> int:
        """Row count of a table, an upper bound for any projection or filter of it.

        Parquet answers it from file footers. Counts of loaded tables are
        remembered per version of their files (path, size, number and
        modification time), so repeated jobs over unchanged files don't count again.
        """
        if name not in self._counts:
            key = self._sources.get(name)
            if key is not None and key in _COUNT_CACHE:
                self._counts[name] = _COUNT_CACHE[key]
            else:
                self._counts[name] = self.table(name).count()
                if key is not None:
                    _COUNT_CACHE[key] = self._counts[name]
        return self._counts[name]


_COUNT_CACHE: dict[tuple, int] = {}
