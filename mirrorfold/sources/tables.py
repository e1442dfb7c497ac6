"""Reading the input tables of a data folder.

Input tables are Parquet, one folder or file per table, named
``{data_dir}/{name}.parquet``. Jobs that depend on the order in which rows were
written ("file order") read it from the scan's hidden ``_metadata`` column, so
no data is collected or re-numbered to recover it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_PATH = "_file_path"
ROW_INDEX = "_row_index"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str,
               with_file_order: bool = False) -> DataFrame:
    """Scan one input table; optionally add its file-order columns.

    ``_file_path`` and ``_row_index`` (the row's position inside its file) come
    from the Parquet reader itself, so they stay correct however the scan is
    split into tasks.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if with_file_order:
        df = df.select("*", F.col("_metadata.file_path").alias(FILE_PATH),
                       F.col("_metadata.row_index").alias(ROW_INDEX))
    return df


def input_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Changes whenever a file of the table does: a hash of all paths, sizes and times."""
    files = spark.read.parquet(table_path(data_dir, name)).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first())


def file_order() -> list[Column]:
    """Sort keys that reproduce file order: by file, then by row position."""
    return [F.col(FILE_PATH), F.col(ROW_INDEX)]
