"""The change egress as a Structured Streaming job.

``readStream`` over the decoded change table feeds ``foreachBatch``; each
micro-batch (an *epoch*) runs the batch transforms of
:mod:`mirrorfold.operators.changes` and then:

1. skips the epoch entirely if its registry rows already exist (the epoch was
   registered but the stream stopped before committing its offsets);
2. keeps one row per LSN, the earliest arrival within the epoch, and drops
   LSNs exported by earlier epochs, found in an LSN index restricted to this
   epoch's LSN range (a re-delivery carries the same LSN, so only that range
   can hold it);
3. writes one gzip CSV per (table, 5-minute batch, chunk) and one DDL text per
   (table, batch) into folders named by the epoch, overwriting on replay;
4. writes the epoch's LSN index, then registers every file from what is on
   disk (row count, last LSN, SHA-256, size). Spark advances the stream
   position only after ``foreachBatch`` returns, so the order is always:
   files, registry, position.

A replayed epoch therefore rewrites the same paths and replaces its own
registry rows: no file and no registry row appears twice, and nothing is
lost. Reload markers are kept for later epochs. With the ``discard`` strategy, changes
inside a reload are written to no file; those of a reload that is still active are
set aside, in case its END marker arrives after changes that follow it. A restart from an existing registry passes per-table positions, so each
table resumes after its own last registered LSN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorfold.functions.lsn import format_lsn, parse_lsn
from mirrorfold.functions.time import ntz_timestamp, to_utc_wall
from mirrorfold.operators import changes as C
from mirrorfold.operators.registry import expire_registry
from mirrorfold.sources.egress_files import (REGISTRY_SCHEMA, append_registry, file_facts,
                                             read_registry, registry_path)
from mirrorfold.sources.epoch_log import read_log, replace_log
from mirrorfold.sources.files import csv_writer, path_exists

CHANGE_LOG_SCHEMA = T.StructType([
    T.StructField("lsn", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("commit_ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("data", T.StringType()),
    T.StructField("old_data", T.StringType()),
])

INDEX_SCHEMA = T.StructType([
    T.StructField("lsn", T.LongType()), T.StructField("table_name", T.StringType()),
    T.StructField("change_type", T.StringType()), T.StructField("epoch", T.LongType())])

#: Columns of a streaming change file.
CHANGE_FILE_COLUMNS = ["lsn", "change_type", "commit_ts", "received_at", "data", "old_data"]
_PATH_PARTS = r"table_name=([^/]+)/batch=([^/]+)(?:/chunk=([0-9]+))?/[^/]+$"


def _unescape(c):
    """Partition folder values are URL-escaped by the writer."""
    return F.url_decode(c)


def _batch_folder(c) -> F.Column:
    return F.date_format(to_utc_wall(c), "yyyy-MM-dd'T'HH-mm-ss")


class ChangeEgress:
    """State and per-epoch work of one egress run under ``base``."""

    def __init__(self, spark: SparkSession, base: str, tables: DataFrame,
                 positions: DataFrame | None = None, max_rows: int = C.MAX_BATCH_ROWS,
                 seconds: int = C.BATCH_SECONDS, max_bytes: int = C.MAX_BATCH_BYTES,
                 delta_strategy: str = "apply", now=None):
        if delta_strategy not in ("apply", "discard", "validate"):
            raise ValueError(f"unknown strategy {delta_strategy!r}")
        self.now = now
        self.max_bytes = max_bytes
        self.delta_strategy = delta_strategy
        self.spark = spark
        self.base = base.rstrip("/")
        self.tables = tables
        self.positions = positions
        self.max_rows = max_rows
        self.seconds = seconds

    # ------------------------------------------------------------------ paths
    def files_dir(self, epoch: int, kind: str) -> str:
        return f"{self.base}/files/epoch={epoch}/{kind}"

    def index_dir(self) -> str:
        return f"{self.base}/_state/exported"

    def exported(self) -> DataFrame:
        """LSN, table and type of every change and command written so far."""
        return read_log(self.spark, self.index_dir(), INDEX_SCHEMA)

    def registered(self, epoch: int) -> bool:
        return path_exists(self.spark, f"{registry_path(self.base)}/epoch={epoch}/_SUCCESS")

    # ------------------------------------------------------------------ steps
    def _after_positions(self, df: DataFrame, table_col: str) -> DataFrame:
        if self.positions is None:
            return df
        pos = self.positions.select(F.col("table_name").alias("_pt"), F.col("position").alias("_pp"))
        return (df.join(pos, df[table_col] == pos["_pt"], "left")
                .where(F.col("_pp").isNull() | (F.col("lsn") > F.col("_pp"))).drop("_pt", "_pp"))

    def _not_exported(self, changes: DataFrame, epoch: int) -> DataFrame:
        if not path_exists(self.spark, self.index_dir()):
            return changes
        lo, hi = changes.agg(F.min("lsn"), F.max("lsn")).first()
        if lo is None:
            return changes
        seen = (self.exported()
                .where((F.col("epoch") < epoch) & F.col("lsn").between(lo, hi)).select("lsn"))
        return changes.join(seen, on="lsn", how="left_anti")

    def process(self, batch: DataFrame, epoch: int) -> None:
        """Export one micro-batch; safe to call again for the same epoch."""
        if self.registered(epoch):
            return
        selected = C.select_changes(C.normalize_changes(batch), self.tables)
        fresh = self._not_exported(C.one_per_lsn(selected), epoch).cache()
        data = fresh.where(F.col("table_name") != C.DDL_TABLE)
        if self.delta_strategy != "apply":
            self._keep_markers(C.split_ddl(fresh), epoch)
        if self.delta_strategy == "discard":
            data = self._outside_reloads(data, epoch)
        data = self._after_positions(data, "table_name")
        ddl = self._after_positions(C.split_ddl(fresh), "target_table")
        self._write(data, ddl, epoch)
        fresh.unpersist()

    def _keep_markers(self, ddl: DataFrame, epoch: int) -> None:
        C.reload_markers(ddl).coalesce(1).write.mode("overwrite").parquet(f"{self.base}/_state/markers/epoch={epoch}")

    def reloads(self, epoch: int | None = None) -> DataFrame:
        """All reloads whose markers arrived by ``epoch`` (default: so far)."""
        markers = self.spark.read.parquet(f"{self.base}/_state/markers")
        return C.reload_operations(markers if epoch is None else markers.where(F.col("epoch") <= epoch))

    def _outside_reloads(self, data: DataFrame, epoch: int) -> DataFrame:
        """Changes outside every reload, also earlier ones that a late END marker shows to lie behind it."""
        reloads, aside = self.reloads(epoch), f"{self.base}/_state/aside"
        ended = self.spark.read.parquet(f"{self.base}/_state/markers").where(
            (F.col("epoch") == epoch) & (F.col("action") == C.EXPORT_END))
        if path_exists(self.spark, aside) and not ended.isEmpty():
            earlier = self.spark.read.parquet(aside).where(F.col("epoch") < epoch)
            data = data.unionByName(self._not_exported(C.one_per_lsn(earlier.drop("epoch")), epoch))
        outside = C.reconcile_deltas(data, reloads, "discard")
        active = C.reconcile_deltas(data, reloads.where("status = 'active'"), "discard").select("lsn")
        data.join(active, on="lsn", how="left_anti").select(*data.columns).write.mode("overwrite").parquet(f"{aside}/epoch={epoch}")
        return outside

    def reload_report(self) -> DataFrame:
        """Changes written inside each reload's range, by type: what the ``validate`` strategy reports."""
        written = self.exported().where(F.col("change_type").isNotNull())
        return C.reload_delta_counts(written, self.reloads())

    def expire(self, now, days: int) -> None:
        """Drop old registry entries, and the LSNs of epochs that have none left.

        Each table's newest position stays. A change that is delivered again after its
        LSN expired is exported again.
        """
        registry = read_registry(self.spark, self.base)
        if registry.isEmpty():
            return
        kept = expire_registry(registry, now, days)
        replace_log(self.spark, registry_path(self.base), REGISTRY_SCHEMA, kept)
        if path_exists(self.spark, self.index_dir()):
            epochs = read_registry(self.spark, self.base).select("epoch").distinct()
            replace_log(self.spark, self.index_dir(), INDEX_SCHEMA, self.exported().join(epochs, on="epoch", how="left_semi"))

    def _earlier_registry(self, epoch: int) -> DataFrame:
        """Registry rows of earlier epochs only, so a redone epoch never sees its own."""
        return read_registry(self.spark, self.base).where(F.col("epoch") < epoch)

    def _chunk_offsets(self, epoch: int) -> DataFrame:
        reg = self._earlier_registry(epoch).where(F.col("file_type") == "streaming")
        return (reg.groupBy("table_name", "batch_timestamp")
                .agg((F.max("chunk") + 1).alias("_offset")))

    def _write(self, data: DataFrame, ddl: DataFrame, epoch: int) -> None:
        capped = C.fill_files(data, self.max_rows, self.max_bytes, self.seconds)
        offsets = self._chunk_offsets(epoch)
        capped = (capped.withColumn("batch_timestamp", to_utc_wall("batch_start"))
                  .join(offsets, on=["table_name", "batch_timestamp"], how="left")
                  .withColumn("chunk", F.col("chunk") + F.coalesce("_offset", F.lit(0)))
                  .withColumn("batch", _batch_folder("batch_start")))
        capped = capped.cache()
        # One file per (table, batch, chunk); an explicit task count keeps the
        # many small file writes parallel (adaptive execution never coalesces it).
        writers = 4 * self.spark.sparkContext.defaultParallelism
        (csv_writer(capped.repartition(writers, "table_name", "batch", "chunk")
                    .sortWithinPartitions("table_name", "batch", "chunk", "lsn")
                    .select(*CHANGE_FILE_COLUMNS, "table_name", "batch", "chunk"), compression="gzip")
         .mode("overwrite").partitionBy("table_name", "batch", "chunk").csv(self.files_dir(epoch, "streaming")))
        written = (capped.groupBy("table_name", "batch", "chunk")
                   .agg(F.count(F.lit(1)).alias("row_count"), F.max("lsn").alias("end_lsn_value"), F.sum("size").alias("byte_count")))

        log = C.ddl_log(ddl, self.seconds).withColumn("batch", _batch_folder("batch_start"))
        (log.select("ddl_text", F.col("target_table").alias("table_name"), "batch")
         .repartition(writers, "table_name", "batch").write.mode("overwrite")
         .partitionBy("table_name", "batch").text(self.files_dir(epoch, "ddl")))

        index = data.select("lsn", "table_name", "change_type").unionByName(
            ddl.select("lsn", F.col("target_table").alias("table_name")), allowMissingColumns=True)
        (index.repartitionByRange("lsn").sortWithinPartitions("lsn").write.mode("overwrite")
         .parquet(f"{self.index_dir()}/epoch={epoch}"))

        self._register(log, written, epoch)
        capped.unpersist()

    def _register(self, log: DataFrame, written: DataFrame, epoch: int) -> None:
        """Registry rows for the files now on disk.

        Paths, sizes and checksums come from the files; row counts and last
        LSNs from the rows that were written, matched by (table, batch, chunk).
        """
        spark = self.spark
        stream_dir, ddl_dir = self.files_dir(epoch, "streaming"), self.files_dir(epoch, "ddl")
        parts = []
        if path_exists(spark, stream_dir):
            parts.append(file_facts(spark, stream_dir, "*.csv.gz").withColumn("file_type", F.lit("streaming")))
        if path_exists(spark, ddl_dir):
            parts.append(file_facts(spark, ddl_dir, "*.txt").withColumn("file_type", F.lit("ddl")))
        if not parts:
            append_registry(spark.createDataFrame([], REGISTRY_SCHEMA), self.base, epoch)
            return
        files = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        files = files.select(
            "*", _unescape(F.regexp_extract("file_path", _PATH_PARTS, 1)).alias("table_name"),
            _unescape(F.regexp_extract("file_path", _PATH_PARTS, 2)).alias("batch"),
            F.when(F.regexp_extract("file_path", _PATH_PARTS, 3) != "",
                   F.regexp_extract("file_path", _PATH_PARTS, 3).cast("int")).alias("chunk"))
        ddl_meta = log.select(F.col("target_table").alias("table_name"), "batch",
                              F.col("last_lsn").alias("_ddl_lsn"), F.lit(True).alias("_has_ddl"))
        files = (files.withColumn("chunk", F.coalesce("chunk", F.lit(0)))
                 .join(ddl_meta, on=["table_name", "batch"], how="left")
                 .join(written.withColumn("file_type", F.lit("streaming")),
                       on=["table_name", "batch", "chunk", "file_type"], how="left")
                 .withColumn("end_lsn_value", F.when(F.col("file_type") == "ddl", F.col("_ddl_lsn"))
                             .otherwise(F.col("end_lsn_value")))
                 .withColumn("row_count", F.coalesce("row_count", F.lit(0)))
                 .withColumn("byte_count", F.coalesce("byte_count", F.lit(0))))
        first_id = int(self._earlier_registry(epoch).agg(F.max("id")).first()[0] or 0)
        order = Window.orderBy("table_name", "batch", "file_type", "chunk", "file_path")
        rows = files.select(
            (F.lit(first_id) + F.row_number().over(order)).alias("id"), "table_name",
            F.to_timestamp_ntz("batch", F.lit("yyyy-MM-dd'T'HH-mm-ss")).alias("batch_timestamp"),
            "file_path", "file_type", "chunk",
            format_lsn("end_lsn_value").alias("end_lsn"), "end_lsn_value",
            F.col("row_count").cast("int").alias("row_count"),
            F.coalesce("_has_ddl", F.lit(False)).alias("has_ddl"),
            (to_utc_wall(F.current_timestamp()) if self.now is None else ntz_timestamp(self.now)).alias("created_at"),
            "sha256", "size_bytes", "byte_count", F.lit(epoch).alias("epoch"))
        append_registry(rows, self.base, epoch)


def seed_registry(spark: SparkSession, base: str, file_log: DataFrame) -> None:
    """Start a run's registry from an existing ``file_log`` (kept as epoch -1)."""
    rows = file_log.select(
        "id", "table_name", "batch_timestamp", "file_path", "file_type", F.lit(0).alias("chunk"),
        "end_lsn", parse_lsn("end_lsn").alias("end_lsn_value"), "row_count", "has_ddl", "created_at",
        F.lit(None).cast("string").alias("sha256"), F.lit(None).cast("bigint").alias("size_bytes"),
        F.lit(None).cast("bigint").alias("byte_count"), F.lit(-1).cast("bigint").alias("epoch"))
    append_registry(rows, base, -1)


def run_change_egress(spark: SparkSession, source_dir: str, source_glob: str, tables: DataFrame,
                      base: str, positions: DataFrame | None = None,
                      max_rows: int = C.MAX_BATCH_ROWS, seconds: int = C.BATCH_SECONDS,
                      max_files_per_trigger: int | None = None, timeout_s: int | None = None,
                      processing_time: str | None = None, max_bytes: int = C.MAX_BATCH_BYTES,
                      delta_strategy: str = "apply", now=None) -> DataFrame:
    """Stream every change file under ``source_dir`` through the egress; return the registry.

    By default uses ``availableNow``: all data present at start is processed
    in one or more micro-batches, then the query stops. With
    ``processing_time`` (for example ``'5 minutes'``) it runs continuously on
    that interval until ``timeout_s`` passes or the query is stopped. The
    checkpoint lives under ``base``, so running again resumes where the last
    run stopped. Registrations carry the time ``now`` (default: the real one).
    """
    egress = ChangeEgress(spark, base, tables, positions, max_rows, seconds, max_bytes, delta_strategy, now)
    reader = spark.readStream.schema(CHANGE_LOG_SCHEMA).option("pathGlobFilter", source_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream.foreachBatch(egress.process)
              .option("checkpointLocation", f"{base.rstrip('/')}/_checkpoint"))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination(timeout_s)
    if processing_time and query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return read_registry(spark, base)


def registry_added(registry: DataFrame) -> DataFrame:
    """Registry rows written by stream epochs (not seeded or snapshot rows)."""
    return registry.where(F.col("epoch") >= 0)


EGRESS_COLUMNS = ["table_name", "batch_timestamp", "file_type", "chunk", "end_lsn", "row_count",
                  "has_ddl", "file_path"]


def as_result(registry: DataFrame, *more: str) -> DataFrame:
    """Registry rows with the numeric end LSN, as the egress jobs report them."""
    return registry_added(registry).select(
        "table_name", "batch_timestamp", "file_type", "chunk",
        F.col("end_lsn_value").alias("end_lsn"), "row_count", *more, "has_ddl", "file_path")
