"""File sources and sinks: typed CSV, round-tripping CSV export, Parquet cache."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Written NULLs are empty unquoted fields and empty strings are `""`; on read,
# an unquoted empty field maps to this marker, which is then turned back into
# NULL. A stored value equal to the marker would also read back as NULL.
_NULL_MARKER = "\u0000mirrorfold:null\u0000"

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
}


def csv_writer(df: DataFrame, compression: str | None = None):
    """A CSV writer whose output :func:`read_csv_exact` reads back unchanged."""
    writer = df.write.options(**_WRITE_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    return writer


def export_csv(df: DataFrame, path: str, compression: str | None = None,
               mode: str = "errorifexists") -> None:
    """Write a frame as CSV with a header line; NULL and '' stay distinct."""
    csv_writer(df, compression).mode(mode).csv(path)


def read_csv_exact(spark: SparkSession, paths: str | list[str], columns: list[str]) -> DataFrame:
    """Read CSV written by :func:`export_csv`, every column as text.

    Quotes, commas, newlines, tabs and edge spaces inside values survive, and an
    empty string reads back as an empty string while NULL reads back as NULL.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**_READ_OPTIONS).schema(schema).csv(paths)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV by column name into typed rows.

    Columns are matched by header name, not position. Casts are ANSI casts, so
    a value that does not fit its type (a bad integer, say) fails the load.
    """
    raw = (spark.read.option("header", "true").option("multiLine", "true")
           .option("escape", '"').option("inferSchema", "false").csv(path))
    return raw.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def cached_parquet(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Return the Parquet copy at ``path``, building and writing it when missing.

    A copy counts as present once its ``_SUCCESS`` marker exists, so a write that
    died halfway is rebuilt rather than trusted.
    """
    if not _exists(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()
