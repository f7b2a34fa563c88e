"""Preparing text and vector corpora for model training: scoring, deduplication, mixing, encoding, search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.session import shared_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One corpus table, ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
