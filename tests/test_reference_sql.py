"""Jobs that DuckDB SQL can state, compared row for row with that SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from mirrorfold.plans import changes as PC
from mirrorfold.plans import events as PE
from mirrorfold.plans import registry as PR
from mirrorfold.plans import warehouse as PW

CASES = [
    (PW.person_contract_violations, PW.PERSON_CONTRACT_VIOLATIONS_SQL),
    (PW.profile_person_sources, PW.PROFILE_PERSON_SOURCES_SQL),
    (PR.duplicate_registrations, PR.DUPLICATE_REGISTRATIONS_SQL),
    (PR.egress_metrics, PR.EGRESS_METRICS_SQL),
    (PE.event_contract_violations, PE.EVENT_CONTRACT_VIOLATIONS_SQL),
    (PR.files_since, PR.FILES_SINCE_SQL),
    (PR.expire_registry, PR.EXPIRE_REGISTRY_SQL),
    (PR.egress_startup, PR.EGRESS_STARTUP_SQL),
    (PC.batch_changes, PC.BATCH_CHANGES_SQL),
    (PC.resume_changes, PC.RESUME_CHANGES_SQL),
    (PC.apply_changes, PC.APPLY_CHANGES_SQL),
    (PC.live_row_counts, PC.LIVE_ROW_COUNTS_SQL),
    (PC.normalize_changes, PC.NORMALIZE_CHANGES_SQL),
    (PC.select_changes, PC.SELECT_CHANGES_SQL),
    (PC.cap_batches, PC.CAP_BATCHES_SQL),
    (PC.split_ddl, PC.SPLIT_DDL_SQL),
    (PC.ddl_log, PC.DDL_LOG_SQL),
    (PC.reload_markers, PC.RELOAD_MARKERS_SQL),
    (PC.reload_operations, PC.RELOAD_OPERATIONS_SQL),
    (PC.typed_user_changes, PC.TYPED_USER_CHANGES_SQL),
    (PC.reconcile_deltas, PC.RECONCILE_DELTAS_SQL),
    (PC.reload_delta_counts, PC.RELOAD_DELTA_COUNTS_SQL),
    (PR.table_state, PR.TABLE_STATE_SQL),
    (PR.export_progress, PR.EXPORT_PROGRESS_SQL),
    (PC.current_users, PC.CURRENT_USERS_SQL),
    (PC.replication_lag, PC.REPLICATION_LAG_SQL),
]
TABLES = ["person_records", "person_history", "file_log", "app_events", "change_log", "mirror_tables",
          "mirror_users"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_job_equals_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = _rows(con.execute(sql).fetchall())
    got = _rows([tuple(r) for r in job(spark, d).collect()])
    assert got == want
