"""The egress file registry: positions, table modes, consumer queries, upkeep.

The registry (``file_log``) has one row per written file with its table,
batch, type, last LSN (text form) and row count. It is metadata, one row per
file, so it is small next to the data; still, every operator here is a
grouped aggregation or a join, never a collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorfold.functions.lsn import parse_lsn
from mirrorfold.functions.time import ntz_timestamp
from mirrorfold.operators.changes import DDL_TABLE, published_tables
from mirrorfold.operators.ranking import rank_in_order

STREAMING, DDL_FILE, FULL_RELOAD = "streaming", "ddl", "full_reload"
PENDING_RELOAD, RELOADING, STREAMING_MODE = "pending_reload", "reloading", "streaming"
#: Days a registry entry is kept before it may expire.
RETENTION_DAYS = 7


def with_end_lsn(file_log: DataFrame) -> DataFrame:
    """Add ``end_lsn_value``: the numeric value of the text ``end_lsn``."""
    return file_log.withColumn("end_lsn_value", parse_lsn("end_lsn"))


def mirrored_tables(tables: DataFrame) -> DataFrame:
    """Published, keyed tables the egress exports (the DDL capture table excluded)."""
    return published_tables(tables).where(F.col("table_name") != DDL_TABLE)


def positions(file_log: DataFrame) -> DataFrame:
    """Each table's registered position: the largest ``end_lsn`` of any of its files."""
    return (with_end_lsn(file_log).groupBy("table_name")
            .agg(F.max("end_lsn_value").alias("position")))


def table_state(tables: DataFrame, file_log: DataFrame, reloads: DataFrame) -> DataFrame:
    """Mode and last streamed position per mirrored table.

    'reloading' while the table has an active reload; otherwise
    'pending_reload' until a full-reload file is registered; then 'streaming'.
    The reload columns come from the active reload with the largest start.
    """
    fl = with_end_lsn(file_log)
    per_table = fl.groupBy("table_name").agg(
        F.max(F.when(F.col("file_type") == STREAMING, F.col("end_lsn_value"))).alias("last_streaming_lsn"),
        F.count_if(F.col("file_type") == FULL_RELOAD).alias("_reload_files"))
    active = (reloads.where(F.col("status") == "active").groupBy("table_name")
              .agg(F.max_by(F.struct("export_id", "start_marker_lsn"), "start_marker_lsn").alias("_a")))
    out = (mirrored_tables(tables).select("table_name")
           .join(per_table, on="table_name", how="left")
           .join(active, on="table_name", how="left"))
    mode = (F.when(F.col("_a").isNotNull(), F.lit(RELOADING))
            .when(F.coalesce(F.col("_reload_files"), F.lit(0)) == 0, F.lit(PENDING_RELOAD))
            .otherwise(F.lit(STREAMING_MODE)))
    return out.select("table_name", mode.alias("current_mode"), "last_streaming_lsn",
                      F.col("_a.export_id").alias("reload_export_id"),
                      F.col("_a.start_marker_lsn").alias("reload_start_lsn"))


def export_progress(state: DataFrame) -> DataFrame:
    """Each table's mode beside the total and streaming table counts.

    The window spans the table list (one row per mirrored table), which is
    catalogue-sized.
    """
    everything = Window.partitionBy()
    streaming = F.col("current_mode") == STREAMING_MODE
    return state.select(
        "table_name", "current_mode",
        F.count(F.lit(1)).over(everything).alias("total_tables"),
        F.sum(streaming.cast("bigint")).over(everything).alias("streaming_tables"),
        streaming.alias("healthy"))


def files_since(file_log: DataFrame, table_name: str, position: int) -> DataFrame:
    """Files of a table with ``end_lsn`` strictly above ``position``, in log order.

    ``seq`` numbers them by (end LSN, id) without sending them to one task.
    """
    fl = with_end_lsn(file_log).where((F.col("table_name") == table_name)
                                      & (F.col("end_lsn_value") > F.lit(position)))
    return rank_in_order(fl, ["end_lsn_value", "id"], name="seq").select(
        "seq", "id", "file_path", "file_type", F.col("end_lsn_value").alias("end_lsn"),
        "row_count", "batch_timestamp")


def expire_registry(file_log: DataFrame, now, days: int = RETENTION_DAYS) -> DataFrame:
    """Registry rows to keep: recent ones, plus every table's newest position.

    A row is kept when ``created_at >= now - days`` or when its ``end_lsn`` is
    its table's largest (all such rows when tied), so a restart can always
    resume from the registry.
    """
    cutoff = ntz_timestamp(now) - F.make_dt_interval(days=F.lit(days))
    fl = with_end_lsn(file_log)
    newest = positions(file_log)
    joined = fl.join(newest, on="table_name", how="left")
    keep = (F.col("created_at") >= cutoff) | (F.col("end_lsn_value") == F.col("position"))
    return joined.where(keep).select(*file_log.columns)


def egress_metrics(file_log: DataFrame) -> DataFrame:
    """Hourly per-table files, folders, rows written, batch sizes and last activity."""
    ft = F.col("file_type")
    folder = F.regexp_replace("file_path", r"/[^/]*$", "")
    return (file_log.withColumn("hour", F.date_trunc("hour", "batch_timestamp"))
            .groupBy("table_name", "hour").agg(
                F.count(F.lit(1)).alias("files"),
                F.count_distinct(folder).alias("folders"),
                F.coalesce(F.sum(F.when(ft == STREAMING, F.col("row_count"))), F.lit(0)).cast("bigint")
                .alias("streaming_rows"),
                F.coalesce(F.sum(F.when(ft == FULL_RELOAD, F.col("row_count"))), F.lit(0)).cast("bigint")
                .alias("reload_rows"),
                F.count_if(ft == DDL_FILE).alias("ddl_files"),
                F.max(F.when(ft == STREAMING, F.col("row_count"))).alias("max_batch_rows"),
                F.max("created_at").alias("last_created")))


def duplicate_registrations(file_log: DataFrame) -> DataFrame:
    """Paths registered more than once, and whether their registrations agree.

    Agreement is ``min(content) == max(content)`` over the path's rows, which
    needs constant memory however many times a path was registered.
    """
    content = F.struct("table_name", "batch_timestamp", "file_type", "end_lsn", "row_count", "has_ddl")
    return (file_log.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("registrations"), F.min("id").alias("first_id"),
        F.max("id").alias("last_id"), (F.min(content) == F.max(content)).alias("same_content"))
        .where(F.col("registrations") > 1))


def egress_startup(tables: DataFrame, file_log: DataFrame) -> DataFrame:
    """Per table at start: resume from its registered position, or a full export.

    Full exports are ranked smallest first (estimated rows, then name).
    """
    pos = file_log.groupBy("table_name").agg(F.max(parse_lsn("end_lsn")).alias("position"),
                                             F.count(F.lit(1)).alias("_files"))
    t = (mirrored_tables(tables).select("table_name", "est_rows")
         .join(pos, on="table_name", how="left"))
    resume = t.where(F.col("_files").isNotNull()).select(
        "table_name", F.lit("resume").alias("action"), F.col("position").alias("start_lsn"),
        F.lit(None).cast("int").alias("export_rank"))
    full = t.where(F.col("_files").isNull())
    full = rank_in_order(full, ["est_rows", "table_name"], name="export_rank", num_partitions=1).select(
        "table_name", F.lit("full_export").alias("action"), F.lit(None).cast("bigint").alias("start_lsn"),
        "export_rank")
    return resume.unionByName(full)
