"""Registry jobs over the egress ``file_log`` as found after a stop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mirrorfold.functions.lsn import lsn_value_sql
from mirrorfold.operators import registry as R
from mirrorfold.plans.changes import RELOAD_RANGES_CTE, mirror_tables, reloads
from mirrorfold.sources import layers
from mirrorfold.sources.tables import read_input

#: Consumer position and table of the file-listing job when none is given.
DEFAULT_FILES_TABLE = "public.orders"
DEFAULT_FILES_POSITION = 0
#: Clock of the retention job when none is given: a day after the data's week.
DEFAULT_EXPIRY_NOW = dt.datetime(2025, 3, 11, 0, 0, 0)


def file_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "file_log")


def table_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode and last streamed position per mirrored table, published as ``egress.table_state``."""
    state = R.table_state(mirror_tables(spark, data_dir), file_log(spark, data_dir), reloads(spark, data_dir))
    return layers.materialize(state, "egress", "table_state")


def export_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial-export progress: each table's mode with total and streaming counts."""
    state = R.table_state(mirror_tables(spark, data_dir), file_log(spark, data_dir), reloads(spark, data_dir))
    return R.export_progress(state)


def files_since(spark: SparkSession, data_dir: str, table_name: str = DEFAULT_FILES_TABLE,
                position: int = DEFAULT_FILES_POSITION) -> DataFrame:
    """Files of one table registered past a log position, in log order."""
    return R.files_since(file_log(spark, data_dir), table_name, position)


def expire_registry(spark: SparkSession, data_dir: str, now=DEFAULT_EXPIRY_NOW,
                    days: int = R.RETENTION_DAYS) -> DataFrame:
    """Registry rows kept after retention, written as the new ``egress.file_log``."""
    kept = R.expire_registry(file_log(spark, data_dir), now, days)
    return layers.materialize(kept, "egress", "file_log", sort_by=["table_name", "id"])


def egress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly egress metrics per table."""
    return R.egress_metrics(file_log(spark, data_dir))


def duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files registered more than once."""
    return R.duplicate_registrations(file_log(spark, data_dir))


def egress_startup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table at start: resume from its position or begin with a full export."""
    return R.egress_startup(mirror_tables(spark, data_dir), file_log(spark, data_dir))


#: Paths registered more than once, in DuckDB SQL over ``file_log``.
DUPLICATE_REGISTRATIONS_SQL = """
SELECT file_path, count(*) AS registrations, min(id) AS first_id, max(id) AS last_id,
       (min(table_name) = max(table_name) AND min(batch_timestamp) = max(batch_timestamp)
        AND min(file_type) = max(file_type) AND min(end_lsn) = max(end_lsn)
        AND min(row_count) = max(row_count) AND min(has_ddl::INT) = max(has_ddl::INT)) AS same_content
FROM file_log
GROUP BY file_path
HAVING count(*) > 1
"""

#: Hourly egress metrics per table, in DuckDB SQL over ``file_log``.
EGRESS_METRICS_SQL = """
SELECT table_name, date_trunc('hour', batch_timestamp) AS hour, count(*) AS files,
       count(DISTINCT regexp_replace(file_path, '/[^/]*$', '')) AS folders,
       coalesce(sum(row_count) FILTER (WHERE file_type = 'streaming'), 0) AS streaming_rows,
       coalesce(sum(row_count) FILTER (WHERE file_type = 'full_reload'), 0) AS reload_rows,
       count(*) FILTER (WHERE file_type = 'ddl') AS ddl_files,
       max(row_count) FILTER (WHERE file_type = 'streaming') AS max_batch_rows,
       max(created_at) AS last_created
FROM file_log
GROUP BY table_name, date_trunc('hour', batch_timestamp)
"""

#: Files of the default table past the default position, in DuckDB SQL over ``file_log``.
FILES_SINCE_SQL = f"""
SELECT row_number() OVER (ORDER BY v, id) AS seq, id, file_path, file_type, v AS end_lsn, row_count,
       batch_timestamp
FROM (SELECT *, {lsn_value_sql('end_lsn')} AS v FROM file_log WHERE table_name = '{DEFAULT_FILES_TABLE}')
WHERE v > {DEFAULT_FILES_POSITION}
"""

#: Registry rows kept at the default clock and retention, in DuckDB SQL over ``file_log``.
EXPIRE_REGISTRY_SQL = f"""
WITH f AS (SELECT *, {lsn_value_sql('end_lsn')} AS v FROM file_log),
     m AS (SELECT table_name, max(v) AS mv FROM f GROUP BY table_name)
SELECT id, table_name, batch_timestamp, file_path, file_type, end_lsn, row_count, has_ddl, created_at
FROM f JOIN m USING (table_name)
WHERE created_at >= TIMESTAMP '{DEFAULT_EXPIRY_NOW:%Y-%m-%d %H:%M:%S}' - INTERVAL {R.RETENTION_DAYS} DAY
   OR v = mv
"""

#: Start-up decision per mirrored table, in DuckDB SQL over ``mirror_tables`` and ``file_log``.
EGRESS_STARTUP_SQL = f"""
WITH t AS (SELECT table_name, est_rows FROM mirror_tables
           WHERE published AND key_columns IS NOT NULL AND len(key_columns) > 0
             AND table_name <> 'public.ddl_history'),
     p AS (SELECT table_name, max({lsn_value_sql('end_lsn')}) AS pos FROM file_log GROUP BY table_name)
SELECT t.table_name,
       CASE WHEN p.table_name IS NOT NULL THEN 'resume' ELSE 'full_export' END AS action,
       p.pos AS start_lsn,
       CASE WHEN p.table_name IS NULL THEN row_number() OVER (
         PARTITION BY p.table_name IS NULL ORDER BY t.est_rows, t.table_name) END AS export_rank
FROM t LEFT JOIN p ON t.table_name = p.table_name
"""

_TABLE_STATE_CTE = RELOAD_RANGES_CTE + f"""
, t AS (SELECT table_name FROM mirror_tables
        WHERE published AND key_columns IS NOT NULL AND len(key_columns) > 0
          AND table_name <> 'public.ddl_history'),
fl AS (SELECT table_name,
              max(CASE WHEN file_type = 'streaming' THEN {lsn_value_sql('end_lsn')} END) AS last_streaming_lsn,
              count(*) FILTER (WHERE file_type = 'full_reload') AS reload_files
       FROM file_log GROUP BY table_name),
act AS (SELECT table_name, arg_max(export_id, start_marker_lsn) AS reload_export_id,
               max(start_marker_lsn) AS reload_start_lsn
        FROM ops WHERE status = 'active' GROUP BY table_name),
st AS (SELECT t.table_name,
              CASE WHEN act.table_name IS NOT NULL THEN 'reloading'
                   WHEN coalesce(fl.reload_files, 0) = 0 THEN 'pending_reload' ELSE 'streaming' END AS current_mode,
              fl.last_streaming_lsn, act.reload_export_id, act.reload_start_lsn
       FROM t LEFT JOIN fl ON t.table_name = fl.table_name LEFT JOIN act ON t.table_name = act.table_name)
"""

#: Mode and last streamed position per mirrored table, in DuckDB SQL (adds the change log).
TABLE_STATE_SQL = _TABLE_STATE_CTE + """
SELECT table_name, current_mode, last_streaming_lsn, reload_export_id, reload_start_lsn FROM st
"""

#: Initial-export progress per table, in DuckDB SQL.
EXPORT_PROGRESS_SQL = _TABLE_STATE_CTE + """
SELECT table_name, current_mode, count(*) OVER () AS total_tables,
       sum(CASE WHEN current_mode = 'streaming' THEN 1 ELSE 0 END) OVER () AS streaming_tables,
       current_mode = 'streaming' AS healthy
FROM st
"""
