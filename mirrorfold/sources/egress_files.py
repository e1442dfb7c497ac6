"""Egress files: full-reload snapshots, per-batch change files, DDL files, registry.

Layout under a base folder::

    {base}/snapshots/{table}/{YYYY-MM-DDTHH-mm-ss}/full_reload/part-*.csv.gz
    {base}/snapshots/{table}/{YYYY-MM-DDTHH-mm-ss}/manifest/part-*.json
    {base}/files/epoch={n}/streaming/table_name=.../batch=.../chunk=.../part-*.csv.gz
    {base}/files/epoch={n}/ddl/table_name=.../batch=.../part-*.txt
    {base}/_registry/file_log/...            (Parquet, appended)

Files are registered only after they are written, from what is on disk: each
file's row count, size and SHA-256 are read back from it, so the registry never describes a half-written file.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorfold.functions.lsn import format_lsn
from mirrorfold.functions.time import ntz_timestamp, to_utc_wall, utc_timestamp
from mirrorfold.sources.epoch_log import read_log
from mirrorfold.sources.files import csv_writer

#: Columns of a change file: change metadata, then the JSON row images.
CHANGE_FILE_COLUMNS = ["lsn", "change_type", "commit_ts", "received_at", "data", "old_data"]

REGISTRY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("batch_timestamp", T.TimestampNTZType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("file_type", T.StringType()),
    T.StructField("chunk", T.IntegerType()),
    T.StructField("end_lsn", T.StringType()),
    T.StructField("end_lsn_value", T.LongType()),
    T.StructField("row_count", T.IntegerType()),
    T.StructField("has_ddl", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("byte_count", T.LongType()),
    T.StructField("epoch", T.LongType()),
])


def folder_time(ts: dt.datetime) -> str:
    """Folder name of a batch or snapshot time: ``YYYY-MM-DDTHH-mm-ss`` (UTC)."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts.strftime("%Y-%m-%dT%H-%M-%S")


def registry_path(base: str) -> str:
    return f"{base.rstrip('/')}/_registry/file_log"


def read_registry(spark: SparkSession, base: str) -> DataFrame:
    return read_log(spark, registry_path(base), REGISTRY_SCHEMA)


def _block_checksums(block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch.column("file_path").to_pylist():
                uri = quote(path, safe="/:@")
                if uri.startswith("file:/") and not uri.startswith("file://"):
                    uri = uri.replace("file:", "file://", 1)
                system, name = FileSystem.from_uri(uri)
                digest = hashlib.sha256()
                with system.open_input_stream(name, compression=None) as stream:
                    while block := stream.read(block_bytes):
                        digest.update(block)
                found.append(digest.hexdigest())
            yield batch.append_column("sha256", pa.array(found, pa.string()))
    return run


def file_facts(spark: SparkSession, folder: str, glob: str, whole_bytes: int = 64 << 20,
               block_bytes: int = 4 << 20) -> DataFrame:
    """``file_path``, ``size_bytes`` and ``sha256`` of every file under ``folder`` that is not empty.

    Files of up to ``whole_bytes`` are read by Spark, one row each. Larger ones
    are read in blocks, so a file may be larger than a task's memory; their
    path must be one that Arrow can open (local, HDFS, S3, GCS or ABFS).
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder))
    facts = [F.col("path").alias("file_path"), F.col("length").alias("size_bytes")]
    size = F.col("_metadata.file_size")  # decides before any file is opened
    large = (files.where(size > whole_bytes).select(*facts)
             .mapInArrow(_block_checksums(block_bytes), "file_path string, size_bytes long, sha256 string"))
    return files.where(size <= whole_bytes).select(*facts, F.sha2("content", 256).alias("sha256")).union(large)


def csv_row_counts(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Rows per CSV file under ``folder``, read back from the files."""
    options = {"header": "true", "multiLine": "true", "escape": '"',
               "recursiveFileLookup": "true", "pathGlobFilter": "*.csv.gz"}
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.options(**options).schema(schema).csv(folder)
            .groupBy(F.col("_metadata.file_path").alias("file_path"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def append_registry(rows: DataFrame, base: str, epoch: int) -> None:
    """Write one epoch's registry rows; rewriting an epoch replaces, never duplicates."""
    (rows.select(*[F.col(f.name).cast(f.dataType) for f in REGISTRY_SCHEMA.fields])
     .coalesce(1).write.mode("overwrite").parquet(f"{registry_path(base)}/epoch={epoch}"))


def _next_ids(spark: SparkSession, base: str) -> int:
    top = read_registry(spark, base).agg(F.max("id")).first()[0]
    return int(top or 0)


def _utc_naive(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def register_snapshot_files(spark: SparkSession, base: str, folder: str, name: str, columns: list[str],
                            as_of: dt.datetime, lsn: int | None, epoch: int) -> None:
    """Add one ``full_reload`` registry row per file written under ``folder``."""
    facts = file_facts(spark, folder, "*.csv.gz")
    counts = csv_row_counts(spark, folder, columns)
    first_id = _next_ids(spark, base)
    numbered = facts.join(counts, on="file_path", how="left").withColumn(
        "_n", F.row_number().over(Window.orderBy("file_path")))
    rows = numbered.select(
        (F.lit(first_id) + F.col("_n")).alias("id"), F.lit(name).alias("table_name"),
        ntz_timestamp(as_of).alias("batch_timestamp"),
        "file_path", F.lit("full_reload").alias("file_type"), F.lit(0).alias("chunk"),
        (format_lsn(F.lit(lsn)) if lsn is not None else F.lit(None).cast("string")).alias("end_lsn"),
        F.lit(lsn).cast("bigint").alias("end_lsn_value"),
        F.coalesce("row_count", F.lit(0)).cast("int").alias("row_count"), F.lit(False).alias("has_ddl"),
        to_utc_wall(F.current_timestamp()).alias("created_at"), "sha256", "size_bytes",
        F.lit(None).alias("byte_count"), F.lit(epoch).alias("epoch"))
    append_registry(rows, base, epoch)


MANIFEST_DDL = ("table_name string, row_count bigint, column_names array<string>, "
                "column_types array<string>, primary_key array<string>")


def export_snapshots(spark: SparkSession, tables: list[tuple], base: str, as_of,
                     lsn: int | None = None) -> DataFrame:
    """Full export of each table, smallest first: gzip CSV, manifest, registry rows.

    ``tables`` holds ``(table_name, frame, est_rows, key_columns)``. Each table
    is written under its snapshot-time folder, its row count is observed
    during the write itself, and one ``full_reload`` registry row is added per
    written file. Returns one manifest row per table.
    """
    base = base.rstrip("/")
    as_of = _utc_naive(as_of)
    manifests = []
    # Snapshot registrations use negative epochs, apart from stream batch ids.
    epoch = -int(dt.datetime.now(dt.timezone.utc).timestamp() * 1000)
    for i, (name, frame, _, keys) in enumerate(sorted(tables, key=lambda t: (t[2] or 0, t[0]))):
        folder = f"{base}/snapshots/{name}/{folder_time(as_of)}"
        obs = Observation(f"snapshot_rows_{i}")
        observed = frame.observe(obs, F.count(F.lit(1)).alias("rows"))
        csv_writer(observed, compression="gzip").mode("errorifexists").csv(f"{folder}/full_reload")
        manifest = {
            "table_name": name, "row_count": int(obs.get["rows"]),
            "column_names": [f.name for f in frame.schema.fields],
            "column_types": [f.dataType.simpleString() for f in frame.schema.fields],
            "primary_key": list(keys) if keys is not None else None,
        }
        manifests.append(manifest)
        (spark.createDataFrame([manifest], MANIFEST_DDL).withColumn("exported_at", utc_timestamp(as_of))
         .coalesce(1).write.mode("errorifexists").json(f"{folder}/manifest"))
        register_snapshot_files(spark, base, f"{folder}/full_reload", name, frame.columns, as_of, lsn, epoch - i)
    return spark.createDataFrame(manifests, MANIFEST_DDL).withColumn("exported_at", utc_timestamp(as_of))
