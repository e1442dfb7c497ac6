"""A table that grows by one folder per micro-batch and can be replaced in one step.

Rows lie under ``epoch=N`` folders. :func:`replace_log` writes the rows to keep beside
them and names the epochs that they stand for. Readers take up the new rows when their
folder is complete, and from then on skip the folders of these epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorfold.sources.files import path_exists


def _kept(spark: SparkSession, path: str) -> tuple[int, int, int, str] | None:
    """Number, first and last epoch, and folder of the latest complete replacement."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_kept")
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return None
    found = []
    for entry in files.listStatus(root):
        name = entry.getPath().getName()
        if path_exists(spark, f"{path}/_kept/{name}/_SUCCESS"):
            found.append((*map(int, name.split("_")), f"{path}/_kept/{name}"))
    return max(found, default=None)


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows; ``schema`` includes ``epoch``. Empty if nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    kept = _kept(spark, path)
    if kept is None:
        return rows
    _, first, last, folder = kept
    return rows.where(~F.col("epoch").between(first, last)).unionByName(spark.read.schema(schema).parquet(folder))


def replace_log(spark: SparkSession, path: str, schema: T.StructType, rows: DataFrame) -> None:
    """Put ``rows`` in the place of all that is there now. A stop before the end changes nothing."""
    before = _kept(spark, path)
    epochs = spark.read.schema(schema).parquet(path).agg(F.min("epoch"), F.max("epoch")).first()
    number, first, last = (before[0] + 1, min(before[1], epochs[0]), max(before[2], epochs[1])) if before else (0, *epochs)
    rows.select(*schema.fieldNames()).write.parquet(f"{path}/_kept/{number}_{first}_{last}")
