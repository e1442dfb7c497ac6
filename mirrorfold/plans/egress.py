"""Egress jobs that write files: the streaming egress, its restart, and file checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorfold.operators import changes as C
from mirrorfold.operators import registry as R
from mirrorfold.plans.changes import mirror_tables, newest_schema, reloads
from mirrorfold.plans.registry import DEFAULT_EXPIRY_NOW
from mirrorfold.session import new_run_dir
from mirrorfold.sources.egress_files import file_facts, read_registry
from mirrorfold.sources.files import is_folder, path_exists, read_csv_exact
from mirrorfold.sources.tables import read_input, table_path
from mirrorfold.streaming import egress as S

ORDERS = "public.orders"
#: Columns of ``public.orders`` as declared in the source database, before
#: any captured DDL is applied.
ORDERS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("total_cents", T.IntegerType()),
    T.StructField("currency", T.StringType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
#: Window before the stop in which the newest registered file is looked up.
RECENT_FILE_WINDOW = dt.timedelta(hours=1)


def _source(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Folder and file pattern of the change table, which is one file or a folder of files."""
    path = table_path(data_dir, "change_log")
    if is_folder(spark, path):
        return path, "*"
    folder, name = path.rsplit("/", 1)
    return folder, name


def run_egress(spark: SparkSession, data_dir: str, base: str | None = None,
               seed_file_log: bool = False, max_rows: int = C.MAX_BATCH_ROWS, **settings) -> tuple[str, DataFrame]:
    """Run the streaming egress over ``change_log``; returns ``(base, registry)``.

    With ``seed_file_log`` the run starts from the registry as found
    (``file_log``) and resumes each table after its own registered position.
    Other ``settings`` go to :func:`~mirrorfold.streaming.egress.run_change_egress`.
    """
    base = base or new_run_dir(spark, "egress", "stream")
    positions = None
    if seed_file_log:
        fl = read_input(spark, data_dir, "file_log")
        S.seed_registry(spark, base, fl)
        positions = R.positions(fl)
    folder, name = _source(spark, data_dir)
    registry = S.run_change_egress(spark, folder, name, mirror_tables(spark, data_dir), base,
                                   positions=positions, max_rows=max_rows, **settings)
    return base, registry


def change_egress_stream(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Stream all changes into per-table 5-minute files; the registry rows it adds."""
    _, registry = run_egress(spark, data_dir, base)
    return S.as_result(registry)


def egress_restart(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Restart from the registry as found, exporting only what each table has not registered."""
    _, registry = run_egress(spark, data_dir, base, seed_file_log=True)
    return S.as_result(registry)


def egress_with_reloads(spark: SparkSession, data_dir: str, base: str | None = None, delta_strategy: str = "discard",
                        max_rows: int = C.MAX_BATCH_ROWS, max_bytes: int = C.MAX_BATCH_BYTES) -> DataFrame:
    """Stream all changes outside reloads into files within both limits; the registry rows it adds."""
    _, registry = run_egress(spark, data_dir, base, max_rows=max_rows, max_bytes=max_bytes, delta_strategy=delta_strategy)
    return S.as_result(registry, "byte_count")


def egress_with_cleanup(spark: SparkSession, data_dir: str, base: str | None = None, now=DEFAULT_EXPIRY_NOW,
                        days: int = R.RETENTION_DAYS) -> DataFrame:
    """Restart from the registry as found, then expire its old entries; the entries left, with ``added`` for new ones."""
    base, _ = run_egress(spark, data_dir, base, seed_file_log=True, now=now)
    S.ChangeEgress(spark, base, mirror_tables(spark, data_dir)).expire(now, days)
    return read_registry(spark, base).select(
        (F.col("epoch") >= 0).alias("added"), "table_name", "batch_timestamp", "file_type",
        F.col("end_lsn_value").alias("end_lsn"), "row_count", "has_ddl", "file_path")


def read_change_files(spark: SparkSession, data_dir: str, table_name: str = ORDERS, position: int = 0,
                      base: str | None = None) -> DataFrame:
    """Consumer read: the table's streaming files past ``position``, as typed change rows.

    Files are chosen through the registry (never by listing folders); rows
    are typed with the table's newest schema.
    """
    base, registry = run_egress(spark, data_dir, base)
    listed = R.files_since(registry, table_name, position)
    paths = [r[0] for r in listed.where(F.col("file_type") == "streaming").select("file_path").collect()]
    schema = newest_schema(spark, data_dir, table_name, ORDERS_SCHEMA)
    if not paths:
        return spark.createDataFrame([], _change_row_schema(schema))
    rows = read_csv_exact(spark, paths, S.CHANGE_FILE_COLUMNS)
    img = C.typed_image("data", schema)
    old_id = F.get_json_object("old_data", "$.id").try_cast("bigint")
    ct = F.col("change_type")
    return rows.select(
        F.col("lsn").cast("bigint").alias("lsn"), "change_type",
        F.col("commit_ts").cast("timestamp").alias("commit_ts"),
        F.when(ct == "delete", old_id).otherwise(img["id"]).alias("id"),
        *[F.when(ct != "delete", img[f.name]).alias(f.name) for f in schema.fields if f.name != "id"])


def _change_row_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("lsn", T.LongType()), T.StructField("change_type", T.StringType()),
                         T.StructField("commit_ts", T.TimestampType())] + list(schema.fields))


def verify_registry(spark: SparkSession, registry: DataFrame, files_root: str) -> DataFrame:
    """Compare registered files with the files on disk under ``files_root``.

    ``ok``: present with the registered size and checksum; ``partial``: present
    but different; ``missing``: registered but absent or empty; ``unregistered``: on disk
    but not in the registry.
    """
    facts = (file_facts(spark, files_root, "*") if path_exists(spark, files_root)
             else spark.createDataFrame([], "file_path string, size_bytes long, sha256 string"))
    on_disk = facts.select("file_path", F.col("size_bytes").alias("actual_size"), F.col("sha256").alias("actual_sha256"))
    reg = registry.select("file_path", "table_name", "file_type", "row_count",
                          F.col("size_bytes").alias("registered_size"),
                          F.col("sha256").alias("registered_sha256"))
    joined = reg.join(on_disk, on="file_path", how="full_outer")
    status = (F.when(F.col("registered_size").isNull() & F.col("registered_sha256").isNull()
                     & F.col("table_name").isNull(), F.lit("unregistered"))
              .when(F.col("actual_sha256").isNull(), F.lit("missing"))
              .when((F.col("actual_sha256") == F.col("registered_sha256"))
                    & (F.col("actual_size") == F.col("registered_size")), F.lit("ok"))
              .otherwise(F.lit("partial")))
    return joined.select("file_path", "table_name", "file_type", status.alias("status"),
                         "registered_size", "actual_size", "registered_sha256", "actual_sha256")


def verify_files(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Restart the egress from the registry as found, then check every registered file."""
    base, registry = run_egress(spark, data_dir, base, seed_file_log=True)
    return verify_registry(spark, read_registry(spark, base), f"{base}/files")


def recovery_report(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """What a restart must do: each interrupted reload's action, and the newest recent file.

    A reload is interrupted when it is still active (no END in the change log), or
    when its END lies beyond what the stopped egress registered for the table. Its action is ``complete`` when the change log holds the END,
    ``resume`` when full-reload files were registered for it, else
    ``restart``. The newest file is the latest registry row created within an
    hour before ``now`` (default: the registry's last write).
    """
    fl = read_input(spark, data_dir, "file_log")
    pos = R.positions(fl)
    ops = reloads(spark, data_dir).join(pos, on="table_name", how="left")
    interrupted = ops.where("end_marker_lsn is null or position is null or end_marker_lsn > position")
    reload_files = (fl.where(F.col("file_type") == R.FULL_RELOAD).groupBy("table_name")
                    .agg(F.max("batch_timestamp").alias("_last_reload_file")))
    created = F.col("created_at").cast("timestamp_ntz")
    decided = (interrupted.join(reload_files, on="table_name", how="left").select(
        F.lit("reload").alias("item"), "table_name", "export_id", "start_marker_lsn", "end_marker_lsn",
        F.when(F.col("end_marker_lsn").isNotNull(), F.lit("complete"))
        .when(F.col("_last_reload_file") >= created, F.lit("resume"))
        .otherwise(F.lit("restart")).alias("action"),
        F.lit(None).cast("string").alias("file_path"), F.lit(None).cast("timestamp_ntz").alias("file_created_at")))
    stop = now if now is not None else fl.agg(F.max("created_at")).first()[0]
    recent = (fl.where(F.col("created_at") > F.lit(stop - RECENT_FILE_WINDOW).cast("timestamp_ntz"))
              .orderBy(F.desc("created_at"), F.desc("id")).limit(1)
              .select(F.lit("latest_file").alias("item"), "table_name", F.lit(None).cast("string").alias("export_id"),
                      F.lit(None).cast("bigint").alias("start_marker_lsn"),
                      F.lit(None).cast("bigint").alias("end_marker_lsn"), F.lit("check_partial").alias("action"),
                      "file_path", F.col("created_at").alias("file_created_at")))
    return decided.unionByName(recent)
