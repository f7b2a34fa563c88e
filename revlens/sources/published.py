"""Tables that change together.

A store is a folder with data folders, each written once and never changed, and
versions. A version is a small table that lists the data folders every table
consists of, and counts once it is complete. A change writes its data first and
one new version last, so after a stop at any point readers still find the old
tables, all of them, and after the last write all new ones.

Rows can replace a table, be added to it, or replace some of its parts (a month,
a day), whose other parts' files stay as they are. A table with many small
additions is written anew as one.

Folders that no version uses any more aren't removed: a reader may still be on
them. Clear them with the rules for old files of your file system.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.files import latest_version, subfolders

MOST_ADDITIONS = 32
_PART = "stored_part"


class PublishedTables:
    """One change of a store, seen with what it has written so far; others see it after ``publish``.

    ``merge`` says, per table, how to combine its rows when additions are
    written anew as one (by default they are kept as they are).
    """

    def __init__(self, spark: SparkSession, root: str,
                 merge: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
        self._spark, self._root, self._merge = spark, root.rstrip("/"), merge or {}
        self._version = latest_version(spark, f"{self._root}/versions")
        self._folders: dict[str, list[tuple[str | None, str]]] = {}
        if self._version:
            for row in spark.read.parquet(f"{self._root}/versions/{self._version}").collect():
                self._folders.setdefault(row.table, []).append((row.part, row.folder))

    def read(self, table: str) -> DataFrame | None:
        """The table's rows, or None if it was never written."""
        folders = [f"{self._root}/data/{folder}" for _, folder in self._folders.get(table, [])]
        return self._spark.read.parquet(*folders) if folders else None

    def replace(self, table: str, rows: DataFrame) -> None:
        self._folders[table] = [(None, self._write(table, rows))]

    def add(self, table: str, rows: DataFrame, part: str | None = None) -> None:
        """Add ``rows``; to the parts that column ``part`` names if the table is kept in parts."""
        known = self._folders.get(table, [])
        if part is not None:
            self._folders[table] = [*known, *self._write_parts(table, rows, part)]
        elif len(known) < MOST_ADDITIONS:
            self._folders[table] = [*known, (None, self._write(table, rows))]
        else:
            whole = self.read(table).unionByName(rows)
            self.replace(table, self._merge[table](whole) if table in self._merge else whole)

    def replace_parts(self, table: str, rows: DataFrame, part: str, parts: Collection[str]) -> None:
        """Put ``rows`` in the place of ``parts``. Column ``part`` (a string) says which part a row belongs to.

        The table is read without this column. A part without rows goes.
        """
        written = self._write_parts(table, rows, part)
        gone = {None, *parts, *(name for name, _ in written)}
        self._folders[table] = [entry for entry in self._folders.get(table, []) if entry[0] not in gone] + written
        if not self._folders[table]:
            self.replace(table, rows.drop(part).limit(0))

    def publish(self) -> None:
        """Make all that this change has written visible at once."""
        entries = [(table, part, folder) for table, folders in self._folders.items() for part, folder in folders]
        number = int((self._version or "0").partition("-")[0]) + 1
        version = f"{number:09d}-{uuid.uuid4().hex[:8]}"
        self._spark.createDataFrame(entries, "table string, part string, folder string").coalesce(1).write.parquet(
            f"{self._root}/versions/{version}")
        self._version = version

    def _write(self, table: str, rows: DataFrame) -> str:
        folder = f"{table}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self._root}/data/{folder}")
        return folder

    def _write_parts(self, table: str, rows: DataFrame, part: str) -> list[tuple[str, str]]:
        folder = f"{table}-{uuid.uuid4().hex}"
        rows.withColumnRenamed(part, _PART).write.partitionBy(_PART).parquet(f"{self._root}/data/{folder}")
        return [(name.partition("=")[2], f"{folder}/{name}")
                for name in subfolders(self._spark, f"{self._root}/data/{folder}", f"{_PART}=")]


def month_of(date: str) -> F.Column:
    """The part of a table kept by month, such as 2024-05; ``none`` for a missing date."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("none"))
