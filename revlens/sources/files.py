"""File sinks and readers for the raw and processed layers.

CSV is written with a header and read back with a declared schema, never an
inferred one. Whitespace is kept as stored, fields with quotes, commas or line
breaks are quoted, empty strings stay distinct from nulls, and dates and
decimals are parsed exactly. Files are read with ``multiLine`` so quoted line
breaks survive; each written part file is then one read task. The files are
compressed with gzip, since flat facts repeat the same names in every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.sources.schemas import SALES_FACT

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def write_dataset(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write ``df`` to its own folder, replacing earlier output."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS, compression="gzip")
    writer.format(fmt).save(path)


# CSV writes a null as an empty field and an empty string as "" (quoted). When
# reading, the quoted form is mapped to this marker first, because the parser
# would otherwise turn both into null; the marker then becomes "" again.
_EMPTY_MARKER = "\u0000empty\u0000"


def read_dataset(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """Read a dataset written by ``write_dataset`` with its declared schema."""
    reader = spark.read.schema(schema)
    if fmt != "csv":
        return reader.format(fmt).load(path)
    reader = (reader.options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARKER)
              .option("multiLine", "true").option("mode", "FAILFAST"))
    df = reader.format(fmt).load(path)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])


def read_fact_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV copy of the flat sales fact with the fact's declared types."""
    return read_dataset(spark, path, SALES_FACT, "csv")


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that Spark reads ``path`` from, and the path in its terms."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, target = _file_system(spark, path)
    return fs.exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, not a folder of files."""
    fs, target = _file_system(spark, path)
    return fs.exists(target) and fs.getFileStatus(target).isFile()


def content_version(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, number of files and modification time of a file or folder; changes when its data does."""
    fs, target = _file_system(spark, path)
    content = fs.getContentSummary(target)
    return content.getLength(), content.getFileCount(), fs.getFileStatus(target).getModificationTime()


def oldest_file(spark: SparkSession, path: str) -> str:
    """Name, size and time of the first data file that a table had; empty if there is none.

    Files added later leave it as it is.
    """
    fs, target = _file_system(spark, path)
    if not fs.exists(target):
        return ""
    files = [(f.getModificationTime(), f.getPath().getName(), f.getLen()) for f in fs.listStatus(target)]
    return str(min((f for f in files if f[1][0] not in "._"), default=""))


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the entries of a folder that start with ``prefix``."""
    fs, target = _file_system(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(target) if f.getPath().getName().startswith(prefix))


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Name of the last completely written version (a subfolder) of what is kept at ``path``."""
    fs, marker = _file_system(spark, f"{path}/*/_SUCCESS")
    return max((s.getPath().getParent().getName() for s in fs.globStatus(marker) or []), default=None)
