"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A batch of changes is reduced to one row per group, with what it adds to or
takes from the group's documents and tokens, and stored in a folder of its own
under the batch's name. The totals are the sum over all stored batches, so
neither the documents nor earlier counts are ever read again.

A batch counts once, however often it is committed: a name that is already
stored is left alone, and a write that broke off has no success marker, isn't
read, and is replaced by the next try.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.pieces import encode
from revlens.sources.files import path_exists

GROUP = ["source", "lang", "tokenizer"]
_SUMS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, model_path: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, tokens) per row of ``docs``, with the ``carried`` columns: piece ids of the whole text, without an end id."""
    return encode(docs, model_path, carried).select("doc_id", *carried, (F.size("ids") - 1).cast("long").alias("tokens"))


def signed(changes: DataFrame) -> DataFrame:
    """Sums per group of ``changes`` (source, lang, tokenizer, before, after).

    ``before`` and ``after`` are a document's token counts: a null ``before`` is
    an insert, a null ``after`` a delete, and two numbers are a revised count. A
    document that moves to another group is a delete and an insert. Null is a
    group value like any other.
    """
    count = F.col("after").isNotNull().cast("int") - F.col("before").isNotNull().cast("int")
    tokens = F.coalesce("after", F.lit(0)) - F.coalesce("before", F.lit(0))
    return changes.groupBy(*GROUP).agg(F.sum(count).alias("documents"), F.sum(tokens).alias("tokens"))


def commit(changes: DataFrame, root: str, batch: str) -> bool:
    """Store the sums of ``changes`` as ``batch`` under ``root``; False if that batch is already stored."""
    path = f"{root}/{batch}"
    if path_exists(changes.sparkSession, f"{path}/_SUCCESS"):
        return False
    signed(changes).write.mode("overwrite").parquet(path)
    return True


def totals(spark: SparkSession, root: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) over all stored batches; groups without documents are left out."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/*/_SUCCESS")
    stored = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    paths = [s.getPath().getParent().toString() for s in stored or []]
    deltas = spark.read.schema(_SUMS).parquet(*paths) if paths else spark.createDataFrame([], _SUMS)
    return deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
        "documents <> 0 or tokens <> 0")
