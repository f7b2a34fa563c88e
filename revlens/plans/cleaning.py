"""Clean text in the source tables, with a log of every correction.

Reports compare text exactly, so a stray space or another case splits a group or
hides a row. Here white space around values goes, and values that differ from a
known spelling only in the case of A-Z take that spelling. Categories have no
fixed list: they take the spelling that most products have.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.text import ascii_lower, strip
from revlens.session import output_root
from revlens.sources.model import SalesModel
from revlens.sources.published import PublishedTables

TABLES = ("sales_regions", "products", "customers", "sales_reps", "sales_orders")
SPELLINGS = {
    ("customers", "segment"): ("Consumer", "Corporate", "Small Business"),
    ("sales_orders", "status"): ("Delivered", "Pending", "Cancelled", "Returned"),
}


def _known_spelling(text: Column, spellings: tuple[str, ...]) -> Column:
    by_key = F.create_map(*(F.lit(s) for spelling in spellings for s in (spelling.lower(), spelling)))
    return F.coalesce(F.try_element_at(by_key, ascii_lower(text)), text)


def _usual_categories(products: DataFrame) -> DataFrame:
    """(key, usual): for categories alike but for case, the most frequent spelling, ties to the smallest."""
    spelled = products.groupBy(strip(F.col("category")).alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    return spelled.where("spelling is not null").groupBy(ascii_lower(F.col("spelling")).alias("key")).agg(
        F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("usual"))


def clean(m: SalesModel, table: str) -> DataFrame:
    """All rows and columns of a table, and beside every text column its stored value as ``stored_<column>``."""
    rows = m.table(table)
    texts = [f.name for f in rows.schema if isinstance(f.dataType, T.StringType)]
    cleaned = rows.withColumnsRenamed({c: f"stored_{c}" for c in texts}).withColumns({
        c: _known_spelling(strip(F.col(f"stored_{c}")), SPELLINGS.get((table, c), ())) if (table, c) in SPELLINGS
        else strip(F.col(f"stored_{c}")) for c in texts})
    if table == "products":
        cleaned = cleaned.join(_usual_categories(rows), ascii_lower(F.col("category")) == F.col("key"), "left").withColumn(
            "category", F.coalesce("usual", "category"))
    return cleaned.select(*rows.columns, *(f"stored_{c}" for c in texts))


def corrections(cleaned: DataFrame, table: str) -> DataFrame:
    """(table_name, row_id, column_name, old_value, new_value) for every value that cleaning has changed."""
    stored = [c for c in cleaned.columns if c.startswith("stored_")]
    values = F.array(*(F.struct(F.lit(c.removeprefix("stored_")).alias("column_name"), F.col(c).alias("old_value"),
                                F.col(c.removeprefix("stored_")).alias("new_value")) for c in stored))
    return cleaned.select(F.lit(table).alias("table_name"), F.col(cleaned.columns[0]).alias("row_id"), F.inline(values)).where(
        "old_value <> new_value")


def standardise_sales_tables(m: SalesModel, out_dir: str) -> DataFrame:
    """Publish the cleaned tables and the log of ``corrections`` together; return the log."""
    tables = PublishedTables(m.spark, out_dir)
    cleaned = {name: clean(m, name) for name in TABLES}
    for name, rows in cleaned.items():
        tables.replace(name, rows.select(*m.table(name).columns))
    tables.replace("corrections", reduce(DataFrame.unionByName, (corrections(rows, name) for name, rows in cleaned.items())))
    tables.publish()
    return tables.read("corrections")


def standardise_sales_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardise_sales_tables(SalesModel.load(spark, tables_dir), output_root(spark, "standardise_sales_tables", tables_dir))
