"""Change-data processing over a decoded logical-replication stream.

The input is one row per delivered change: its log position (LSN) as text,
``schema.table``, change type, commit and arrival times, and the new and old
row images as JSON text. Every operator here is a plain DataFrame transform,
so the same code runs on a batch read of the change table and inside a
streaming ``foreachBatch``.

Repeated deliveries are removed by keeping one row per LSN (the copy that
arrived first) with an aggregation, which combines map-side: a hot key or a
storm of replays never lands in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorfold.functions.ddl import apply_actions, column_actions
from mirrorfold.functions.json import is_json, json_field
from mirrorfold.functions.lsn import parse_lsn
from mirrorfold.functions.time import json_ts_ntz, json_ts_utc, utc_floor
from mirrorfold.operators.ranking import first_per_key, rank_in_order

#: Change types that carry data; anything else (such as DDL events) is not published.
CHANGE_TYPES = ("insert", "update", "delete")
#: Schemas whose tables are published, and system schemas that never are.
INCLUDED_SCHEMAS = ("public", "analytics")
SYSTEM_SCHEMAS = ("pg_catalog", "information_schema", "pg_toast")
#: Temporary-table schemas start with this prefix (pg_temp_3, ...).
TEMP_SCHEMA_PREFIX = "pg_temp"
#: The egress's own registry schema: its changes are never exported.
REGISTRY_SCHEMA = "cdc_registry"
#: Table into which a database trigger copies every DDL command.
DDL_TABLE = "public.ddl_history"
#: Micro-batch length in seconds, aligned to the hour (5 minutes).
BATCH_SECONDS = 300
#: Most changes one file may hold before a batch is cut into another chunk.
MAX_BATCH_ROWS = 1_000_000
#: Most bytes of row images one file may hold, unless a single change is larger.
MAX_BATCH_BYTES = 500_000_000
#: Prefix of a table comment that carries a reload marker.
RELOAD_PREFIX = "CDC_RELOAD:"
EXPORT_START = "EXPORT_START"
EXPORT_END = "EXPORT_END"

ENVELOPE = ["lsn", "table_name", "schema_name", "table", "change_type", "commit_ts",
            "received_at", "data", "old_data"]

DDL_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("ddl_tag", T.StringType()),
    T.StructField("object_type", T.StringType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("object_identity", T.StringType()),
    T.StructField("command_tag", T.StringType()),
    T.StructField("ddl_command", T.StringType()),
])


# --------------------------------------------------------------------------- envelope

def normalize_changes(raw: DataFrame) -> DataFrame:
    """One envelope per delivered change, repeats kept.

    ``lsn`` becomes its numeric value (NULL for malformed text); ``lsn_text``
    keeps the original. ``schema_name`` and ``table`` split ``table_name`` at
    its first dot. ``change_type`` is lower case; times and JSON images pass
    through unchanged.
    """
    name = F.col("table_name")
    return raw.select(
        parse_lsn("lsn").alias("lsn"),
        name.alias("table_name"),
        F.when(F.instr(name, ".") > 0, F.substring_index(name, ".", 1)).alias("schema_name"),
        F.when(F.instr(name, ".") > 0, F.expr("substr(table_name, instr(table_name, '.') + 1)")).alias("table"),
        F.lower("change_type").alias("change_type"),
        "commit_ts", "received_at", "data", "old_data",
        F.col("lsn").alias("lsn_text"))


def published_tables(tables: DataFrame) -> DataFrame:
    """Tables in the publication with a known, non-empty primary key."""
    return tables.where(F.col("published") & F.col("key_columns").isNotNull()
                        & (F.size("key_columns") > 0))


def select_changes(changes: DataFrame, tables: DataFrame,
                   include=INCLUDED_SCHEMAS, exclude=SYSTEM_SCHEMAS) -> DataFrame:
    """Inserts, updates and deletes of published, keyed tables in included schemas.

    The registry's own schema is never selected. The table list is a
    semi-join; being a catalogue of tables it is small, and Spark broadcasts
    it whenever its measured size is under the broadcast threshold.
    """
    keep = (F.col("change_type").isin(*CHANGE_TYPES) & F.col("schema_name").isin(*include)
            & ~F.col("schema_name").isin(*exclude) & (F.col("schema_name") != REGISTRY_SCHEMA))
    return changes.where(keep).join(published_tables(tables).select("table_name"),
                                    on="table_name", how="left_semi")


def copy_order() -> list[Column]:
    """Order among deliveries of one LSN: earliest arrival first; between copies
    that arrived together, one with its row images before one without, then by
    a hash of the content, so the choice never depends on arrival order."""
    return [F.col("received_at"), F.col("data").isNull(), F.col("old_data").isNull(), F.col("commit_ts"),
            F.xxhash64("table_name", "change_type", "data", "old_data")]


def one_per_lsn(changes: DataFrame, columns: list[str] | None = None, table: str | None = None) -> DataFrame:
    """One row per numeric LSN: the copy with the earliest arrival (ties broken by content).

    Name the ``columns`` a job needs, and the ``table`` if it needs only one: row
    images that it does not read are then never shuffled. Copies of one LSN may
    name different tables, so rows of other tables take part without images.
    """
    columns = columns or changes.columns
    ranked = changes.where(F.col("lsn").isNotNull()).withColumn("_order", F.struct(*copy_order()))
    if table is None:
        return first_per_key(ranked, ["lsn"], ["_order"], columns)
    ours = F.col("table_name") == table
    ranked = ranked.withColumns({c: F.when(ours, F.col(c)) for c in ("data", "old_data")})
    return first_per_key(ranked, ["lsn"], ["_order"], columns).where(ours)


def data_changes(selected: DataFrame, columns: list[str] | None = None, table: str | None = None) -> DataFrame:
    """Selected changes other than captured DDL, one per LSN; see :func:`one_per_lsn`."""
    return one_per_lsn(selected.where(F.col("table_name") != DDL_TABLE), columns, table)


# --------------------------------------------------------------------------- batches

def with_batch_start(df: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Batch of each change: its arrival time floored to ``seconds`` (UTC, hour-aligned)."""
    return df.withColumn("batch_start", utc_floor("received_at", seconds))


def batch_changes(changes: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per (table, batch): change count by type and the LSN range."""
    ct = F.col("change_type")
    return (with_batch_start(changes, seconds).groupBy("table_name", "batch_start").agg(
        F.count(F.lit(1)).alias("change_count"),
        F.count_if(ct == "insert").alias("inserts"),
        F.count_if(ct == "update").alias("updates"),
        F.count_if(ct == "delete").alias("deletes"),
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn")))


def cap_batches(changes: DataFrame, max_rows: int = MAX_BATCH_ROWS,
                seconds: int = BATCH_SECONDS) -> DataFrame:
    """Cut each (table, batch) in LSN order into chunks of at most ``max_rows``.

    Adds ``chunk`` (0-based) and ``position`` (1-based within the chunk). The
    numbering is range-partitioned, so one huge batch is shared by many tasks.
    """
    ranked = rank_in_order(with_batch_start(changes, seconds), ["lsn"],
                           groups=["table_name", "batch_start"], name="_rank")
    return (ranked.withColumn("chunk", F.floor((F.col("_rank") - 1) / max_rows).cast("int"))
            .withColumn("position", (F.pmod(F.col("_rank") - 1, F.lit(max_rows)) + 1).cast("int"))
            .drop("_rank"))


def image_bytes() -> Column:
    """Size of a change: the UTF-8 bytes of its row images."""
    return (F.coalesce(F.octet_length("data"), F.lit(0)) + F.coalesce(F.octet_length("old_data"), F.lit(0))).cast("long")


def fill(sizes: np.ndarray, max_rows: int, max_bytes: int, rows: int = 0, size: int = 0) -> tuple[np.ndarray, int, int]:
    """How many files are closed before each change, when files are filled in order up to both limits.

    ``rows`` and ``size`` are those of the file that is open at the start; the same is
    returned for the end. A change over ``max_bytes`` gets a file of its own.
    """
    total = np.cumsum(sizes)
    closed = np.zeros(len(sizes), np.int64)
    at = files = 0
    while at < len(sizes):
        before = int(total[at - 1]) if at else 0
        end = min(at + max_rows - rows, int(np.searchsorted(total, before + max_bytes - size, side="right")))
        if end <= at and not rows:
            end = at + 1
        closed[at:end] = files
        rows, size = rows + max(0, end - at), size + (int(total[end - 1]) - before if end > at else 0)
        at = max(at, end)
        if at < len(sizes):
            files, rows, size = files + 1, 0, 0
    return closed, rows, size


def fill_files(changes: DataFrame, max_rows: int = MAX_BATCH_ROWS, max_bytes: int = MAX_BATCH_BYTES,
               seconds: int = BATCH_SECONDS) -> DataFrame:
    """Add ``batch_start``, ``size`` and ``chunk``: each change's file within its table and batch.

    In LSN order, changes fill a file until the next one would take it over either
    limit. Batches within both limits need no order. Of larger ones, only LSNs and sizes
    are put in order, each batch as a stream through one task.
    """
    sized = with_batch_start(changes, seconds).withColumn("size", image_bytes())
    groups = ["table_name", "batch_start"]
    large = (sized.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("total"))
             .where((F.col("n") > max_rows) | (F.col("total") > max_bytes)).select(*groups))
    if large.isEmpty():
        return sized.withColumn("chunk", F.lit(0))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, chunk, rows, size = None, 0, 0, 0
        for batch in batches:
            names, starts = batch.column("table_name").to_pylist(), batch.column("batch_start").cast(pa.int64()).to_pylist()
            keys = list(zip(names, starts, strict=True))
            sizes = batch.column("size").to_numpy()
            edges = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]] + [len(keys)]
            chunks = []
            for start, end in zip(edges, edges[1:], strict=False):
                if keys[start] != last:
                    last, chunk, rows, size = keys[start], 0, 0, 0
                closed, rows, size = fill(sizes[start:end], max_rows, max_bytes, rows, size)
                chunks.append(closed + chunk)
                chunk += int(closed[-1])
            if chunks:
                yield pa.record_batch({"lsn": batch.column("lsn"), "chunk": pa.array(np.concatenate(chunks), pa.int32())})

    numbered = (sized.select(*groups, "lsn", "size").join(large, on=groups, how="left_semi")
                .repartition(*groups).sortWithinPartitions(*groups, "lsn").mapInArrow(number, "lsn long, chunk int"))
    return sized.join(numbered, on="lsn", how="left").withColumn("chunk", F.coalesce("chunk", F.lit(0)))


#: Width of the arrival-time buckets the out-of-order check is split into.
ARRIVAL_BUCKET_SECONDS = 3600


def out_of_order(changes: DataFrame, bucket_seconds: int = ARRIVAL_BUCKET_SECONDS) -> DataFrame:
    """Flag changes that arrived before some change of the same table with a smaller LSN.

    A change is out of order when the smallest LSN among its table's strictly
    later arrivals is below its own. Each table is cut into arrival buckets:
    within a bucket a running minimum over later arrivals is a window over
    that bucket only, and the minimum over all later buckets comes from a
    table of per-bucket minima (one row per table and bucket). A busy table
    is thus spread over many tasks instead of one.
    """
    micros = F.unix_micros("received_at")
    keyed = changes.withColumn("_t", micros).withColumn(
        "_bucket", F.floor(micros / (bucket_seconds * 1_000_000)))
    later_in_bucket = (Window.partitionBy("table_name", "_bucket").orderBy(F.desc("_t"))
                       .rangeBetween(Window.unboundedPreceding, -1))
    keyed = keyed.withColumn("_local", F.min("lsn").over(later_in_bucket))
    later_buckets = (Window.partitionBy("table_name").orderBy(F.desc("_bucket"))
                     .rowsBetween(Window.unboundedPreceding, -1))
    suffix = (keyed.groupBy("table_name", "_bucket").agg(F.min("lsn").alias("_bucket_min"))
              .withColumn("_later", F.min("_bucket_min").over(later_buckets))
              .select("table_name", "_bucket", "_later"))
    flagged = keyed.join(suffix, on=["table_name", "_bucket"], how="left")
    smallest_later = F.least(F.col("_local"), F.col("_later"))
    return (flagged.withColumn("out_of_order", F.coalesce(smallest_later < F.col("lsn"), F.lit(False)))
            .drop("_t", "_bucket", "_local", "_later"))


# --------------------------------------------------------------------------- DDL

def split_ddl(selected: DataFrame) -> DataFrame:
    """Captured DDL commands, one per LSN, each assigned to its target table.

    Fields come from the JSON row image of the ``ddl_history`` insert. System
    and temporary schemas are skipped; a NULL schema is kept.
    """
    ddl = one_per_lsn(selected.where((F.col("table_name") == DDL_TABLE)
                                     & (F.col("change_type") == "insert")))
    parsed = ddl.withColumn("_d", F.from_json("data", DDL_SCHEMA))
    schema = F.col("_d.schema_name")
    skip = schema.isin(*SYSTEM_SCHEMAS) | schema.startswith(TEMP_SCHEMA_PREFIX)
    return parsed.where(schema.isNull() | ~skip).select(
        "lsn", F.col("_d.id").alias("ddl_id"),
        json_ts_utc(F.col("_d.event_time")).alias("event_time"),
        "received_at",
        F.col("_d.object_identity").alias("target_table"),
        F.col("_d.schema_name").alias("schema_name"),
        F.col("_d.object_type").alias("object_type"),
        F.col("_d.command_tag").alias("command_tag"),
        F.col("_d.ddl_command").alias("ddl_command"),
        "commit_ts")


def ddl_log(ddl: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """One DDL text per (table, batch): commands in LSN order joined by newlines."""
    ordered = F.array_sort(F.collect_list(F.struct("lsn", "ddl_command")))
    return (with_batch_start(ddl.where(F.col("target_table").isNotNull()), seconds)
            .groupBy("target_table", "batch_start").agg(
                F.count(F.lit(1)).alias("ddl_count"),
                F.max("lsn").alias("last_lsn"),
                F.array_join(F.transform(ordered, lambda x: x["ddl_command"]), "\n").alias("ddl_text")))


_COMMENT = r"(?is)^\s*COMMENT\s+ON\s+TABLE\s+.+?\s+IS\s+'(.*)'\s*;?\s*$"


def reload_markers(ddl: DataFrame, prefix: str = RELOAD_PREFIX) -> DataFrame:
    """Reload START and END markers found in table comments.

    The marker is the JSON after ``prefix`` in a ``COMMENT ON TABLE`` text
    (quotes un-doubled, white space and newlines allowed). Unparseable JSON and
    other actions are dropped. ``table_name`` falls back to the DDL's target.
    """
    comment = F.regexp_replace(F.regexp_extract("ddl_command", _COMMENT, 1), "''", "'")
    is_comment = F.col("ddl_command").rlike(_COMMENT)
    body = F.when(is_comment & comment.startswith(prefix), F.substr(comment, F.lit(len(prefix) + 1)))
    markers = ddl.select("lsn", "commit_ts", "target_table", body.alias("_body"))

    def get(key: str) -> Column:
        return json_field(F.col("_body"), key)

    out = markers.where(is_json(F.col("_body"))).select(
        "lsn",
        get("action").alias("action"),
        get("export_id").alias("export_id"),
        F.coalesce(get("table_name"), F.col("target_table")).alias("table_name"),
        F.try_to_timestamp(get("timestamp")).alias("marker_ts"),
        get("rows_exported").try_cast("bigint").alias("rows_exported"),
        "commit_ts")
    return out.where(F.col("action").isin(EXPORT_START, EXPORT_END))


def reload_operations(markers: DataFrame) -> DataFrame:
    """Pair each table's START with the first matching END after it.

    One row per (table, export id) with a START; ``end_marker_lsn`` is NULL
    and ``status`` 'active' until an END with the same table and export id
    follows. An END without a START yields nothing.
    """
    starts = (markers.where(F.col("action") == EXPORT_START).groupBy("table_name", "export_id")
              .agg(F.min("lsn").alias("start_marker_lsn"),
                   F.min_by("commit_ts", "lsn").alias("created_at")))
    ends = markers.where(F.col("action") == EXPORT_END).select(
        "table_name", "export_id", F.col("lsn").alias("_end"))
    paired = (starts.join(ends, on=["table_name", "export_id"], how="left")
              .groupBy("table_name", "export_id", "start_marker_lsn", "created_at")
              .agg(F.min(F.when(F.col("_end") > F.col("start_marker_lsn"), F.col("_end")))
                   .alias("end_marker_lsn")))
    return paired.select(
        "export_id", "table_name", "start_marker_lsn", "end_marker_lsn",
        F.when(F.col("end_marker_lsn").isNotNull(), F.lit("completed")).otherwise(F.lit("active"))
        .alias("status"),
        "created_at")


def _inside_reload(changes: DataFrame, reloads: DataFrame) -> Column:
    return ((changes["table_name"] == reloads["_rt"]) & (changes["lsn"] > reloads["_rs"])
            & (reloads["_re"].isNull() | (changes["lsn"] <= reloads["_re"])))


def _reload_ranges(reloads: DataFrame) -> DataFrame:
    return reloads.select(F.col("table_name").alias("_rt"), F.col("export_id").alias("_rx"),
                          F.col("status").alias("_st"),
                          F.col("start_marker_lsn").alias("_rs"), F.col("end_marker_lsn").alias("_re"))


def reconcile_deltas(changes: DataFrame, reloads: DataFrame, strategy: str = "discard") -> DataFrame:
    """Changes that fall inside a table's reload range, handled by ``strategy``.

    A change is inside a reload when its table matches and
    ``start < lsn <= end`` (no upper bound while active). ``discard`` drops
    those changes, ``apply`` keeps every change, ``validate`` returns the
    per-reload counts of :func:`reload_delta_counts`. Reload ranges come from
    markers; adaptive execution broadcasts them when their measured size allows.
    """
    if strategy == "apply":
        return changes
    if strategy == "validate":
        return reload_delta_counts(changes, reloads)
    if strategy != "discard":
        raise ValueError(f"unknown strategy {strategy!r}")
    ranges = _reload_ranges(reloads)
    return changes.join(ranges, on=_inside_reload(changes, ranges), how="left_anti")


def reload_delta_counts(changes: DataFrame, reloads: DataFrame) -> DataFrame:
    """Per reload: the changes inside its range, in total and by type (0 when none)."""
    ranges = _reload_ranges(reloads)
    inside = changes.join(ranges, on=_inside_reload(changes, ranges), how="inner")
    ct = F.col("change_type")
    counts = inside.groupBy("_rt", "_rx").agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(ct == "insert").alias("inserts"),
        F.count_if(ct == "update").alias("updates"), F.count_if(ct == "delete").alias("deletes"))
    return (_reload_ranges(reloads).join(counts, on=["_rt", "_rx"], how="left")
            .select(F.col("_rt").alias("table_name"), F.col("_rx").alias("export_id"),
                    F.col("_st").alias("status"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ["changes", "inserts", "updates", "deletes"]]))


# --------------------------------------------------------------------------- apply

def _json_id(c: str) -> Column:
    return F.get_json_object(F.col(c), "$.id").try_cast("bigint")


def key_events(changes: DataFrame, payload: Column | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each change as the key events it causes: ``set`` a key or ``remove`` it.

    insert/update sets ``data``'s id; an update whose ``old_data`` id differs
    first removes that old id; a delete removes ``old_data``'s id. Writes
    without a readable new id, or deletes without an old one, cause nothing.
    Only a ``set`` has a ``payload``; columns named in ``carry`` stay on both.
    """
    payload = payload if payload is not None else F.col("data")
    new_id, old_id = _json_id("data"), _json_id("old_data")
    ct = F.col("change_type")
    events = F.array(
        F.when(ct.isin("insert", "update") & new_id.isNotNull(),
               F.struct(new_id.alias("id"), F.lit("set").alias("kind"))),
        F.when(((ct == "update") & F.coalesce(old_id != new_id, F.lit(False)))
               | ((ct == "delete") & old_id.isNotNull()),
               F.struct(old_id.alias("id"), F.lit("remove").alias("kind"))))
    return (changes.select("table_name", "lsn", *carry, payload.alias("payload"),
                           F.explode(F.filter(events, lambda e: e.isNotNull())).alias("_e"))
            .select("table_name", F.col("_e.id").alias("id"), "lsn", *carry, F.col("_e.kind").alias("kind"),
                    F.when(F.col("_e.kind") == "set", F.col("payload")).alias("payload")))


def latest_state(events: DataFrame, keys=("table_name", "id")) -> DataFrame:
    """Live keys after applying events in LSN order: the last event per key is a set.

    ``max_by`` combines map-side, so a key changed millions of times costs one
    partial row per input partition.
    """
    last = events.groupBy(*keys).agg(F.max_by(F.struct("kind", "lsn", "payload"), "lsn").alias("_last"))
    return (last.where(F.col("_last.kind") == "set")
            .select(*keys, F.col("_last.lsn").alias("lsn"), F.col("_last.payload").alias("payload")))


def apply_changes(changes: DataFrame) -> DataFrame:
    """Current rows of each mirrored table: ``table_name, id, lsn, data``."""
    return latest_state(key_events(changes)).withColumnRenamed("payload", "data")


def live_row_counts(state: DataFrame) -> DataFrame:
    return state.groupBy("table_name").agg(F.count(F.lit(1)).alias("live_rows"),
                                           F.max("lsn").alias("max_lsn"))


# --------------------------------------------------------------------------- schemas

#: PostgreSQL type names and the Spark types their values are read as.
PG_TYPES = {
    "text": "string", "varchar": "string", "character varying": "string", "char": "string",
    "character": "string", "uuid": "string", "json": "string", "jsonb": "string",
    "smallint": "smallint", "int2": "smallint", "integer": "int", "int": "int", "int4": "int",
    "bigint": "bigint", "int8": "bigint", "serial": "int", "bigserial": "bigint",
    "boolean": "boolean", "bool": "boolean", "real": "float", "float4": "float",
    "double precision": "double", "float8": "double", "numeric": "decimal(38,9)",
    "decimal": "decimal(38,9)", "date": "date", "timestamp": "timestamp_ntz",
    "timestamp without time zone": "timestamp_ntz", "timestamptz": "timestamp",
    "timestamp with time zone": "timestamp",
}


def spark_type_of(pg_type: str) -> str:
    """The Spark type a declared type is read as; types without a counterpart are read as text."""
    plain = " ".join(re.sub(r"\(.*?\)", " ", pg_type.lower()).split())
    if plain.endswith("]"):
        return f"array<{spark_type_of(plain[:plain.index('[')])}>"
    return PG_TYPES.get(plain, "string")


def evolve_schema(schema: T.StructType, ddl_commands: list[str]) -> T.StructType:
    """Apply the column changes of ``ALTER TABLE`` commands, in order, to a schema.

    Other DDL (indexes, comments, defaults, constraints) leaves it as it is.
    Raises ``ValueError`` on column DDL that cannot be read.
    """
    columns = [(f.name, f.dataType) for f in schema.fields]
    for command in ddl_commands:
        columns = apply_actions(columns, column_actions(command or ""),
                                lambda t: T._parse_datatype_string(spark_type_of(t)))
    return T.StructType([T.StructField(n, t) for n, t in columns])


def typed_image(c: str | Column, schema: T.StructType) -> Column:
    """Parse a JSON row image into ``schema``; timestamp text is read as wall time."""
    col = F.col(c) if isinstance(c, str) else c
    as_text = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))
                      else f.dataType) for f in schema.fields])
    parsed = F.from_json(col, as_text)
    out = []
    for f in schema.fields:
        v = parsed[f.name]
        if isinstance(f.dataType, T.TimestampNTZType):
            v = json_ts_ntz(v)
        elif isinstance(f.dataType, T.TimestampType):
            v = json_ts_utc(v)
        out.extend([F.lit(f.name), v])
    return F.named_struct(*out)
