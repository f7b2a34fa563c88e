"""Preparing a text corpus for training, from raw documents to token ids.

Every stage takes the documents that the one before it kept, and its result is
written before the next one starts. A stage that fails can so be run again from
the last files written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from revlens.llm import read
from revlens.llm.mixing import mix_sources
from revlens.llm.pieces import encode, model_file
from revlens.llm.quality import keep_good
from revlens.llm.simhash import keep_one_per_group
from revlens.llm.substrings import drop_repeats
from revlens.session import shared_dir


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, read(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that other documents, or the same one, have had before."""
    return drop_repeats(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source gets its share."""
    return mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts to piece ids with an end id: the training data."""
    return encode(docs, model_file())


STAGES = [
    ("quality", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; their files go to the shared checkpoint folder."""
    docs = read(spark, folder, "documents")
    root = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
