"""Feeds read as streams, file by file.

The jobs here keep what they have seen in published tables
(``revlens.sources.published``): a micro-batch adds its own rows, so a small
batch writes little, and a stop at any point loses nothing. Rows that come
twice are dropped by their ids when the tables are read, so it does no harm
that Spark repeats a batch after a failure.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revlens.sources.files import is_file


def stream_table(spark: SparkSession, folder: str, table: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream a table's Parquet files in arrival (file modification) order.

    A micro-batch takes all files that have arrived, or ``files_per_batch`` of
    them. Every batch looks at what earlier ones have stored, so working off a
    long backlog in small batches takes time that grows with its square.

    ``<folder>/<table>.parquet`` may be a folder of part files or a single file;
    a single file is picked out of its folder by name.
    """
    path = os.path.join(folder, f"{table}.parquet")
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_until_caught_up(stream_df: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Process everything the source holds now, then stop; restartable from ``checkpoint``."""
    query = (stream_df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
