"""Change-data jobs over the decoded change table (batch form).

The same transforms run inside the streaming egress; here they read the
whole ``change_log`` table, so each result is the final state of the stream
(late arrivals and repeated deliveries included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorfold.functions.lsn import lsn_value_sql, parse_lsn
from mirrorfold.functions.time import utc_floor
from mirrorfold.operators import changes as C
from mirrorfold.operators.ranking import first_per_key
from mirrorfold.plans.common import DEFAULT_AS_OF
from mirrorfold.session import new_run_dir
from mirrorfold.sources import layers
from mirrorfold.sources.egress_files import export_snapshots as write_snapshots
from mirrorfold.sources.tables import read_input

USERS = "public.users"
#: Seconds after commit beyond which a change counts as arriving late.
LATE_SECONDS = 600


def normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_changes(read_input(spark, data_dir, "change_log"))


def mirror_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "mirror_tables")


def selected(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.select_changes(normalized(spark, data_dir), mirror_tables(spark, data_dir))


def data_changes(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                 table: str | None = None) -> DataFrame:
    """Data changes, one per LSN; of one ``table`` and with some ``columns`` only, if named."""
    return C.data_changes(selected(spark, data_dir), columns, table)


def ddl_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.split_ddl(selected(spark, data_dir))


def reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.reload_operations(C.reload_markers(ddl_rows(spark, data_dir)))


# --------------------------------------------------------------------------- queries

def normalize_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered change in one envelope with a numeric LSN."""
    return normalized(spark, data_dir).select(*C.ENVELOPE)


def select_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of published, keyed tables that the egress exports."""
    return selected(spark, data_dir).select(*C.ENVELOPE)


def split_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured DDL, one row per command, with its target table."""
    return ddl_rows(spark, data_dir).drop("commit_ts")


def batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute micro-batches per table, by arrival time."""
    return C.batch_changes(data_changes(spark, data_dir, ["lsn", "table_name", "change_type", "received_at"]))


def cap_batches(spark: SparkSession, data_dir: str, max_rows: int = C.MAX_BATCH_ROWS) -> DataFrame:
    """Each change's chunk and position when batches are capped at ``max_rows``."""
    return C.cap_batches(data_changes(spark, data_dir, ["lsn", "table_name", "received_at"]), max_rows).select(
        "lsn", "table_name", "batch_start", "chunk", "position")


def ddl_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered DDL text per table and micro-batch."""
    return C.ddl_log(ddl_rows(spark, data_dir))


def reload_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload START and END markers from table comments."""
    return C.reload_markers(ddl_rows(spark, data_dir)).drop("commit_ts")


def reload_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload ranges per table and export id, published as ``egress.reload_operations``."""
    return layers.materialize(reloads(spark, data_dir), "egress", "reload_operations")


def reconcile_deltas(spark: SparkSession, data_dir: str, strategy: str = "discard") -> DataFrame:
    """Data changes outside every reload range (the discard strategy)."""
    out = C.reconcile_deltas(data_changes(spark, data_dir), reloads(spark, data_dir), strategy)
    if strategy == "validate":
        return out
    return out.select("lsn", "table_name", "change_type", "commit_ts", "data", "old_data")


def reload_delta_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes inside each reload's range, by type (the validate strategy)."""
    return C.reload_delta_counts(data_changes(spark, data_dir, ["lsn", "table_name", "change_type"]),
                                 reloads(spark, data_dir))


def apply_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Current rows of every mirrored table, written to a new state folder."""
    state = C.apply_changes(data_changes(spark, data_dir))
    return layers.materialize(state, "egress", "mirror_state", root=root,
                              sort_by=["table_name", "id"])


def live_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rows per mirrored table after applying every change."""
    return C.live_row_counts(C.apply_changes(data_changes(spark, data_dir)))


def newest_schema(spark: SparkSession, data_dir: str, table: str, base: T.StructType) -> T.StructType:
    """``base`` evolved by the table's captured column DDL, in log order.

    The DDL of one table is a handful of rows; only its text reaches the driver.
    """
    cmds = (ddl_rows(spark, data_dir).where(F.col("target_table") == table)
            .orderBy("lsn").select("ddl_command").collect())
    return C.evolve_schema(base, [r[0] for r in cmds])


def _users_schema(spark: SparkSession, data_dir: str) -> T.StructType:
    return newest_schema(spark, data_dir, USERS, read_input(spark, data_dir, "mirror_users").schema)


def typed_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every public.users change image as a typed row of the newest schema."""
    schema = _users_schema(spark, data_dir)
    users = data_changes(spark, data_dir, table=USERS)
    img = C.typed_image("data", schema)
    old_id = F.get_json_object("old_data", "$.id").try_cast("bigint")
    ct = F.col("change_type")
    return users.select(
        "lsn", "change_type",
        F.when(ct == "delete", old_id).otherwise(img["id"]).alias("id"),
        F.when(ct == "update", old_id).alias("old_id"),
        *[F.when(ct != "delete", img[f.name]).alias(f.name) for f in schema.fields if f.name != "id"])


def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """public.users as a consumer sees it: latest completed reload snapshot plus later changes.

    The snapshot is taken at the reload's START marker; changes with a larger
    LSN are applied on top by key, all read in the newest schema.
    """
    schema = _users_schema(spark, data_dir)
    latest = snapshot_position(spark, data_dir, USERS)
    start = latest if latest is not None else -1
    snap = read_input(spark, data_dir, "mirror_users")
    row = F.named_struct(*[x for f in schema.fields for x in (
        F.lit(f.name), (F.col(f.name) if f.name in snap.columns else F.lit(None)).cast(f.dataType))])
    snapshot_events = snap.select(F.lit(USERS).alias("table_name"), F.col("id").cast("bigint").alias("id"),
                                  F.lit(start).cast("bigint").alias("lsn"), F.lit("set").alias("kind"),
                                  row.alias("payload"))
    later = data_changes(spark, data_dir, table=USERS).where(F.col("lsn") > start)
    change_events = C.key_events(later, C.typed_image("data", schema))
    state = C.latest_state(snapshot_events.unionByName(change_events))
    return state.select("payload.*")


def snapshot_position(spark: SparkSession, data_dir: str, table: str) -> int | None:
    """The START marker's LSN of the table's latest completed reload, at which its snapshot was taken."""
    return (reloads(spark, data_dir).where((F.col("table_name") == table) & (F.col("status") == "completed"))
            .agg(F.max("start_marker_lsn")).first()[0])


def export_snapshots(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     base: str | None = None) -> DataFrame:
    """Full export of public.users (from its reload snapshot) with a manifest row."""
    base = base or new_run_dir(spark, "egress", "snapshots")
    tables = mirror_tables(spark, data_dir)
    keys = {r["table_name"]: (list(r["key_columns"]) if r["key_columns"] is not None else None, r["est_rows"])
            for r in tables.where(F.col("table_name") == USERS).collect()}
    key_columns, est_rows = keys.get(USERS, (None, 0))
    return write_snapshots(spark, [(USERS, read_input(spark, data_dir, "mirror_users"), est_rows, key_columns)],
                           base, as_of, snapshot_position(spark, data_dir, USERS))


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly commit-to-arrival lag per table, over every delivered change.

    Lags are whole microseconds until the final division, so averages are
    exact sums divided once.
    """
    raw = read_input(spark, data_dir, "change_log")
    first = first_per_key(raw.select("lsn", "table_name", "commit_ts", "received_at"), ["lsn"], ["received_at"])
    lag_us = F.unix_micros("received_at") - F.unix_micros("commit_ts")
    return (first.withColumn("_lag_us", lag_us).withColumn("hour", utc_floor("commit_ts", 3600))
            .groupBy("table_name", "hour").agg(
                F.count(F.lit(1)).alias("changes"),
                (F.avg("_lag_us") / 1_000_000.0).alias("avg_lag_seconds"),
                (F.max("_lag_us") / 1_000_000.0).alias("max_lag_seconds"),
                F.count_if(F.col("_lag_us") > LATE_SECONDS * 1_000_000).alias("late_changes")))


def change_stream_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of replays, bad positions, unselected rows, missing images and late order."""
    norm = normalized(spark, data_dir)
    sel = C.select_changes(norm, mirror_tables(spark, data_dir))
    ct = F.col("change_type")
    base = norm.agg(
        (F.count(F.lit(1)) - F.count_distinct("lsn_text")).alias("replayed"),
        F.count_if(F.col("lsn").isNull()).alias("bad_lsn"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if((ct == "delete") & F.col("old_data").isNull()).alias("delete_without_key"),
        F.count_if(ct.isin("insert", "update") & F.col("data").isNull()).alias("write_without_data"))
    kept = sel.agg(F.count(F.lit(1)).alias("_kept"))
    ordered = C.out_of_order(C.one_per_lsn(norm, ["lsn", "table_name", "received_at"]))
    late = ordered.agg(F.count_if("out_of_order").alias("out_of_order"))
    wide = (base.unionByName(kept, allowMissingColumns=True).unionByName(late, allowMissingColumns=True)
            .agg(*[F.max(c).alias(c) for c in ["replayed", "bad_lsn", "_rows", "delete_without_key",
                                               "write_without_data", "_kept", "out_of_order"]]))
    checks = ["replayed", "bad_lsn", "not_selected", "delete_without_key", "write_without_data", "out_of_order"]
    wide = wide.withColumn("not_selected", F.col("_rows") - F.col("_kept"))
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("offending_rows"))
        for c in checks])))


def resume_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes each table has not yet registered in the file log."""
    fl = read_input(spark, data_dir, "file_log")
    pos = fl.groupBy("table_name").agg(F.max(parse_lsn("end_lsn")).alias("_position"))
    changes = data_changes(spark, data_dir)
    return (changes.join(pos, on="table_name", how="left")
            .where(F.col("_position").isNull() | (F.col("lsn") > F.col("_position")))
            .select("lsn", "table_name", "change_type", "commit_ts", "received_at", "data", "old_data"))


#: Data changes of published tables, one per LSN (earliest arrival), as a DuckDB CTE.
_DATA_CHANGES_CTE = f"""
WITH dn AS (
  SELECT {lsn_value_sql('lsn')} AS lsn, table_name, split_part(table_name, '.', 1) AS schema_name,
         lower(change_type) AS change_type, commit_ts, received_at, data, old_data
  FROM change_log WHERE position('.' IN table_name) > 0),
dpub AS (SELECT table_name FROM mirror_tables
        WHERE published AND key_columns IS NOT NULL AND len(key_columns) > 0),
dsel AS (SELECT * FROM dn
        WHERE change_type IN ('insert', 'update', 'delete') AND schema_name IN ('public', 'analytics')
          AND table_name IN (SELECT table_name FROM dpub) AND table_name <> 'public.ddl_history'
          AND lsn IS NOT NULL),
one AS (SELECT lsn, table_name, change_type, commit_ts, received_at, data, old_data
        FROM dsel QUALIFY row_number() OVER (
          PARTITION BY lsn ORDER BY received_at, data IS NULL, data, old_data IS NULL, old_data,
                                    commit_ts, change_type) = 1)
"""

#: Five-minute arrival batches per table, in DuckDB SQL over ``change_log`` and ``mirror_tables``.
BATCH_CHANGES_SQL = _DATA_CHANGES_CTE + """
SELECT table_name, make_timestamp(epoch_us(received_at) // 300000000 * 300000000) AS batch_start,
       count(*) AS change_count,
       count(*) FILTER (WHERE change_type = 'insert') AS inserts,
       count(*) FILTER (WHERE change_type = 'update') AS updates,
       count(*) FILTER (WHERE change_type = 'delete') AS deletes,
       min(lsn) AS first_lsn, max(lsn) AS last_lsn
FROM one GROUP BY 1, 2
"""

#: Changes past each table's registered position, in DuckDB SQL (adds ``file_log``).
RESUME_CHANGES_SQL = _DATA_CHANGES_CTE + f"""
, pos AS (SELECT table_name, max({lsn_value_sql('end_lsn')}) AS position FROM file_log GROUP BY table_name)
SELECT lsn, one.table_name, change_type, commit_ts, received_at, data, old_data
FROM one LEFT JOIN pos ON one.table_name = pos.table_name
WHERE pos.position IS NULL OR one.lsn > pos.position
"""

#: Live rows after applying every change by key, as a DuckDB CTE over the data changes.
_LIVE_ROWS_CTE = _DATA_CHANGES_CTE + """
, ids AS (SELECT *,
            TRY_CAST(CASE WHEN json_valid(data) THEN json_extract_string(data, '$.id') END AS BIGINT) AS new_id,
            TRY_CAST(CASE WHEN json_valid(old_data) THEN json_extract_string(old_data, '$.id') END AS BIGINT)
              AS old_id
          FROM one),
ev AS (SELECT table_name, new_id AS id, lsn, 'set' AS kind, data FROM ids
       WHERE change_type IN ('insert', 'update') AND new_id IS NOT NULL
       UNION ALL
       SELECT table_name, old_id AS id, lsn, 'remove' AS kind, NULL AS data FROM ids
       WHERE (change_type = 'update' AND old_id <> new_id) OR (change_type = 'delete' AND old_id IS NOT NULL)),
live AS (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY lsn DESC) = 1)
"""

#: Current rows of every mirrored table, in DuckDB SQL over ``change_log`` and ``mirror_tables``.
APPLY_CHANGES_SQL = _LIVE_ROWS_CTE + """
SELECT table_name, id, lsn, data FROM live WHERE kind = 'set'
"""

#: Live rows per mirrored table, in DuckDB SQL over ``change_log`` and ``mirror_tables``.
LIVE_ROW_COUNTS_SQL = _LIVE_ROWS_CTE + """
SELECT table_name, count(*) AS live_rows, max(lsn) AS max_lsn FROM live WHERE kind = 'set' GROUP BY table_name
"""

_ENVELOPE_SQL = f"""
SELECT {lsn_value_sql('lsn')} AS lsn, table_name,
       CASE WHEN position('.' IN table_name) > 0 THEN split_part(table_name, '.', 1) END AS schema_name,
       CASE WHEN position('.' IN table_name) > 0 THEN substr(table_name, position('.' IN table_name) + 1) END
         AS "table",
       lower(change_type) AS change_type, commit_ts, received_at, data, old_data
FROM change_log
"""

#: Every delivered change in one envelope, in DuckDB SQL over ``change_log``.
NORMALIZE_CHANGES_SQL = _ENVELOPE_SQL

#: Changes the egress exports, in DuckDB SQL over ``change_log`` and ``mirror_tables``.
SELECT_CHANGES_SQL = f"""
WITH n AS ({_ENVELOPE_SQL})
SELECT * FROM n
WHERE change_type IN ('insert', 'update', 'delete') AND schema_name IN ('public', 'analytics')
  AND table_name IN (SELECT table_name FROM mirror_tables
                     WHERE published AND key_columns IS NOT NULL AND len(key_columns) > 0)
"""

#: Chunk and position of each change with batches capped at the default size, in DuckDB SQL.
CAP_BATCHES_SQL = _DATA_CHANGES_CTE + f"""
SELECT lsn, table_name, batch_start,
       ((rn - 1) // {C.MAX_BATCH_ROWS})::INTEGER AS chunk, ((rn - 1) % {C.MAX_BATCH_ROWS} + 1)::INTEGER AS position
FROM (SELECT lsn, table_name, make_timestamp(epoch_us(received_at) // 300000000 * 300000000) AS batch_start,
             row_number() OVER (PARTITION BY table_name, epoch_us(received_at) // 300000000 ORDER BY lsn) AS rn
      FROM one)
"""

#: Captured DDL, one per LSN, as a DuckDB CTE named ``d`` over the selected changes.
_SPLIT_DDL_CTE = f"""
WITH n AS ({_ENVELOPE_SQL}),
sel AS (SELECT * FROM n
        WHERE change_type = 'insert' AND table_name = 'public.ddl_history' AND lsn IS NOT NULL
          AND table_name IN (SELECT table_name FROM mirror_tables
                             WHERE published AND key_columns IS NOT NULL AND len(key_columns) > 0)
        QUALIFY row_number() OVER (
          PARTITION BY lsn ORDER BY received_at, data IS NULL, data, old_data IS NULL, old_data,
                                    commit_ts, change_type) = 1),
j AS (SELECT lsn, received_at, commit_ts, CASE WHEN json_valid(data) THEN data END AS doc FROM sel),
d AS (SELECT lsn, TRY_CAST(json_extract_string(doc, '$.id') AS BIGINT) AS ddl_id,
             try_strptime(json_extract_string(doc, '$.event_time'), '%Y-%m-%d %H:%M:%S.%f') AS event_time,
             received_at, json_extract_string(doc, '$.object_identity') AS target_table,
             json_extract_string(doc, '$.schema_name') AS schema_name,
             json_extract_string(doc, '$.object_type') AS object_type,
             json_extract_string(doc, '$.command_tag') AS command_tag,
             json_extract_string(doc, '$.ddl_command') AS ddl_command, commit_ts
      FROM j),
dd AS (SELECT * FROM d
       WHERE schema_name IS NULL
          OR NOT (schema_name IN ('pg_catalog', 'information_schema', 'pg_toast')
                  OR starts_with(schema_name, 'pg_temp')))
"""

#: Captured DDL per command with its target table, in DuckDB SQL.
SPLIT_DDL_SQL = _SPLIT_DDL_CTE + """
SELECT lsn, ddl_id, event_time, received_at, target_table, schema_name, object_type, command_tag, ddl_command
FROM dd
"""

#: One ordered DDL text per table and five-minute batch, in DuckDB SQL.
DDL_LOG_SQL = _SPLIT_DDL_CTE + """
SELECT target_table, make_timestamp(epoch_us(received_at) // 300000000 * 300000000) AS batch_start,
       count(*) AS ddl_count, max(lsn) AS last_lsn, string_agg(ddl_command, chr(10) ORDER BY lsn) AS ddl_text
FROM dd WHERE target_table IS NOT NULL
GROUP BY 1, 2
"""

_MARKERS_CTE = _SPLIT_DDL_CTE + r"""
, c AS (SELECT lsn, commit_ts, target_table,
               replace(regexp_extract(ddl_command, '(?is)^\s*COMMENT\s+ON\s+TABLE\s+.+?\s+IS\s+''(.*)''\s*;?\s*$', 1),
                       '''''', '''') AS comment,
               regexp_matches(ddl_command, '(?is)^\s*COMMENT\s+ON\s+TABLE\s+.+?\s+IS\s+''(.*)''\s*;?\s*$')
                 AS is_comment
        FROM dd),
b AS (SELECT lsn, commit_ts, target_table, substr(comment, 12) AS body FROM c
      WHERE is_comment AND starts_with(comment, 'CDC_RELOAD:')),
m AS (SELECT lsn, json_extract_string(body, '$.action') AS action,
             json_extract_string(body, '$.export_id') AS export_id,
             coalesce(json_extract_string(body, '$.table_name'), target_table) AS table_name,
             TRY_CAST(json_extract_string(body, '$.timestamp') AS TIMESTAMPTZ) AS marker_ts,
             TRY_CAST(json_extract_string(body, '$.rows_exported') AS BIGINT) AS rows_exported, commit_ts
      FROM b WHERE json_valid(body)),
mk AS (SELECT * FROM m WHERE action IN ('EXPORT_START', 'EXPORT_END'))
"""

#: Reload START and END markers from table comments, in DuckDB SQL.
RELOAD_MARKERS_SQL = _MARKERS_CTE + """
SELECT lsn, action, export_id, table_name, marker_ts, rows_exported FROM mk
"""

#: Reload ranges per table and export id, in DuckDB SQL.
RELOAD_OPERATIONS_SQL = _MARKERS_CTE + """
, s AS (SELECT table_name, export_id, min(lsn) AS start_marker_lsn, arg_min(commit_ts, lsn) AS created_at
        FROM mk WHERE action = 'EXPORT_START' GROUP BY table_name, export_id)
SELECT s.export_id, s.table_name, s.start_marker_lsn, min(e.lsn) AS end_marker_lsn,
       CASE WHEN min(e.lsn) IS NOT NULL THEN 'completed' ELSE 'active' END AS status, s.created_at
FROM s LEFT JOIN mk e
  ON e.action = 'EXPORT_END' AND e.table_name = s.table_name AND e.export_id = s.export_id
 AND e.lsn > s.start_marker_lsn
GROUP BY s.export_id, s.table_name, s.start_marker_lsn, s.created_at
"""


def _json_text_sql(doc: str, field: str) -> str:
    return f"CASE WHEN json_valid({doc}) THEN json_extract_string({doc}, '$.{field}') END"


#: public.users change images as typed rows of the newest schema, in DuckDB SQL.
TYPED_USER_CHANGES_SQL = _DATA_CHANGES_CTE + f"""
SELECT lsn, change_type,
       CASE WHEN change_type = 'delete' THEN TRY_CAST({_json_text_sql('old_data', 'id')} AS BIGINT)
            ELSE TRY_CAST({_json_text_sql('data', 'id')} AS BIGINT) END AS id,
       CASE WHEN change_type = 'update' THEN TRY_CAST({_json_text_sql('old_data', 'id')} AS BIGINT) END AS old_id,
       CASE WHEN change_type <> 'delete' THEN {_json_text_sql('data', 'email')} END AS email,
       CASE WHEN change_type <> 'delete' THEN {_json_text_sql('data', 'name')} END AS name,
       CASE WHEN change_type <> 'delete'
            THEN try_strptime({_json_text_sql('data', 'created_at')}, '%Y-%m-%d %H:%M:%S.%f') END AS created_at,
       CASE WHEN change_type <> 'delete'
            THEN try_strptime({_json_text_sql('data', 'updated_at')}, '%Y-%m-%d %H:%M:%S.%f') END AS updated_at,
       CASE WHEN change_type <> 'delete' THEN TRY_CAST({_json_text_sql('data', 'is_active')} AS BOOLEAN) END
         AS is_active,
       CASE WHEN change_type <> 'delete' THEN {_json_text_sql('data', 'phone')} END AS phone
FROM one WHERE table_name = '{USERS}'
"""

#: Reload ranges as a DuckDB CTE ``ops`` (markers first), for the jobs built on them.
RELOAD_RANGES_CTE = _MARKERS_CTE + """
, s AS (SELECT table_name, export_id, min(lsn) AS start_marker_lsn, arg_min(commit_ts, lsn) AS created_at
        FROM mk WHERE action = 'EXPORT_START' GROUP BY table_name, export_id),
ops AS (SELECT s.export_id, s.table_name, s.start_marker_lsn, min(e.lsn) AS end_marker_lsn,
               CASE WHEN min(e.lsn) IS NOT NULL THEN 'completed' ELSE 'active' END AS status, s.created_at
        FROM s LEFT JOIN mk e
          ON e.action = 'EXPORT_END' AND e.table_name = s.table_name AND e.export_id = s.export_id
         AND e.lsn > s.start_marker_lsn
        GROUP BY s.export_id, s.table_name, s.start_marker_lsn, s.created_at)
"""

_DATA_AND_RELOADS_CTE = RELOAD_RANGES_CTE + ", " + _DATA_CHANGES_CTE.strip()[len("WITH "):] + """
, inside AS (SELECT one.lsn, ops.table_name AS rt, ops.export_id AS rx, one.change_type
             FROM one JOIN ops ON one.table_name = ops.table_name AND one.lsn > ops.start_marker_lsn
              AND (ops.end_marker_lsn IS NULL OR one.lsn <= ops.end_marker_lsn))
"""

#: Data changes outside every reload range, in DuckDB SQL.
RECONCILE_DELTAS_SQL = _DATA_AND_RELOADS_CTE + """
SELECT lsn, table_name, change_type, commit_ts, data, old_data FROM one
WHERE lsn NOT IN (SELECT lsn FROM inside)
"""

#: Changes inside each reload range by type, in DuckDB SQL.
RELOAD_DELTA_COUNTS_SQL = _DATA_AND_RELOADS_CTE + """
SELECT ops.table_name, ops.export_id, ops.status,
       count(inside.lsn) AS changes,
       count(inside.lsn) FILTER (WHERE inside.change_type = 'insert') AS inserts,
       count(inside.lsn) FILTER (WHERE inside.change_type = 'update') AS updates,
       count(inside.lsn) FILTER (WHERE inside.change_type = 'delete') AS deletes
FROM ops LEFT JOIN inside ON inside.rt = ops.table_name AND inside.rx IS NOT DISTINCT FROM ops.export_id
GROUP BY ops.table_name, ops.export_id, ops.status
"""

#: public.users as a consumer sees it, in DuckDB SQL over ``mirror_users``, ``change_log``
#: and ``mirror_tables``: the snapshot at the latest completed reload plus later changes.
CURRENT_USERS_SQL = _DATA_AND_RELOADS_CTE + f"""
, start AS (SELECT coalesce(max(start_marker_lsn), -1) AS s FROM ops
            WHERE table_name = '{USERS}' AND status = 'completed'),
typed AS (SELECT lsn, change_type,
                 TRY_CAST({_json_text_sql('data', 'id')} AS BIGINT) AS new_id,
                 TRY_CAST({_json_text_sql('old_data', 'id')} AS BIGINT) AS old_id,
                 {_json_text_sql('data', 'email')} AS email, {_json_text_sql('data', 'name')} AS name,
                 try_strptime({_json_text_sql('data', 'created_at')}, '%Y-%m-%d %H:%M:%S.%f') AS created_at,
                 try_strptime({_json_text_sql('data', 'updated_at')}, '%Y-%m-%d %H:%M:%S.%f') AS updated_at,
                 TRY_CAST({_json_text_sql('data', 'is_active')} AS BOOLEAN) AS is_active,
                 {_json_text_sql('data', 'phone')} AS phone
          FROM one WHERE table_name = '{USERS}' AND lsn > (SELECT s FROM start)),
ev AS (SELECT id, (SELECT s FROM start) AS lsn, 'set' AS kind, email, name, created_at, updated_at, is_active,
              CAST(NULL AS VARCHAR) AS phone
       FROM mirror_users
       UNION ALL
       SELECT new_id, lsn, 'set', email, name, created_at, updated_at, is_active, phone FROM typed
       WHERE change_type IN ('insert', 'update') AND new_id IS NOT NULL
       UNION ALL
       SELECT old_id, lsn, 'remove', NULL, NULL, NULL, NULL, NULL, NULL FROM typed
       WHERE (change_type = 'update' AND old_id <> new_id) OR (change_type = 'delete' AND old_id IS NOT NULL)),
last AS (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1)
SELECT id, email, name, created_at, updated_at, is_active, phone FROM last WHERE kind = 'set'
"""

#: Hourly commit-to-arrival lag per table, in DuckDB SQL over ``change_log``.
REPLICATION_LAG_SQL = f"""
WITH f AS (SELECT table_name, commit_ts, received_at FROM change_log
           QUALIFY row_number() OVER (PARTITION BY lsn ORDER BY received_at) = 1),
l AS (SELECT table_name, make_timestamp(epoch_us(commit_ts) // 3600000000 * 3600000000) AS hour,
             epoch_us(received_at) - epoch_us(commit_ts) AS lag_us FROM f)
SELECT table_name, hour, count(*) AS changes, avg(lag_us) / 1000000.0 AS avg_lag_seconds,
       max(lag_us) / 1000000.0 AS max_lag_seconds,
       count(*) FILTER (WHERE lag_us > {LATE_SECONDS * 1_000_000}) AS late_changes
FROM l GROUP BY table_name, hour
"""
