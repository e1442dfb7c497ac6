"""Warehouse layers: named tables and views in catalog databases.

Each layer (``raw``, ``staging``, ``core``, ``master_data``, ``egress``) is a
catalog database. Tables are Parquet folders registered as external tables;
every publish writes a new version folder and then repoints the table, so a
reader never sees a half-written table and a table can be rebuilt from itself.
Views are stored queries over these tables.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mirrorfold.session import output_root

LAYERS = ("raw", "staging", "core", "master_data", "egress")


@dataclass(frozen=True)
class Jdbc:
    """Connection settings for a database table read or written over JDBC."""

    url: str
    properties: dict
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None


def ensure_layers(spark: SparkSession, layers=LAYERS) -> None:
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")


def create_view(spark: SparkSession, layer: str, name: str, query: str) -> DataFrame:
    """Publish a query over catalog tables as the view ``{layer}.{name}``.

    The catalog keeps the query, so every session that uses it can read the
    view, and the view follows new versions of its tables.
    """
    ensure_layers(spark, [layer])
    spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {query}")
    return spark.table(f"`{layer}`.`{name}`")


def materialize(df: DataFrame, layer: str, name: str, root: str | None = None,
                partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> DataFrame:
    """Write a model as a new Parquet version of the table ``{layer}.{name}`` and return a scan of it.

    ``partition_by`` and ``sort_by`` give readers partition pruning and tight
    row-group statistics instead of indexes.
    """
    spark = df.sparkSession
    ensure_layers(spark, [layer])
    base = (root or output_root(spark)).rstrip("/")
    location = f"{base}/{layer}/{name}/v-{uuid.uuid4().hex}"
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{name}`")
    spark.sql(f"CREATE TABLE `{layer}`.`{name}` USING parquet LOCATION '{location}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE `{layer}`.`{name}`")
    return spark.table(f"`{layer}`.`{name}`")


def replace_table(df: DataFrame, name: str, jdbc: Jdbc | None = None,
                  root: str | None = None) -> DataFrame | None:
    """Replace a table with a frame, schema included.

    ``name`` is ``layer.table``. Over JDBC the target table is overwritten with
    the frame's schema; otherwise a new version is published with
    :func:`materialize`.
    """
    if jdbc is not None:
        df.write.jdbc(jdbc.url, name, mode="overwrite", properties=jdbc.properties)
        return None
    layer, table = name.split(".", 1)
    return materialize(df, layer, table, root=root)


def read_table(spark: SparkSession, name: str, jdbc: Jdbc | None = None) -> DataFrame:
    """Scan a named table from the catalog, or in parallel over JDBC.

    A JDBC read with ``partition_column`` and bounds splits into
    ``num_partitions`` range queries instead of one single-threaded scan.
    """
    if jdbc is None:
        return spark.table(name)
    if jdbc.partition_column:
        return spark.read.jdbc(jdbc.url, name, column=jdbc.partition_column,
                               lowerBound=jdbc.lower_bound, upperBound=jdbc.upper_bound,
                               numPartitions=jdbc.num_partitions or 8,
                               properties=jdbc.properties)
    return spark.read.jdbc(jdbc.url, name, properties=jdbc.properties)
