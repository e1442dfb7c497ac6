"""Change-data transforms and registry jobs against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mirrorfold.operators import changes as C
from mirrorfold.operators import registry as R
from mirrorfold.operators.ranking import rank_in_order
from mirrorfold.plans import changes as PC
from mirrorfold.plans import registry as PR

UTC = dt.timezone.utc


def _lsn(text):
    hi, lo = text.split("/")
    return int(hi, 16) * 2 ** 32 + int(lo, 16)


def _published(d):
    t = pd.read_parquet(f"{d}/mirror_tables.parquet")
    return {r.table_name for r in t.itertuples() if r.published and r.key_columns is not None
            and len(r.key_columns) > 0}


def python_data_changes(d):
    cl = pd.read_parquet(f"{d}/change_log.parquet")
    pub = _published(d)
    rows = {}
    for r in cl.astype(object).where(cl.notna(), None).itertuples(index=False):
        schema = r.table_name.split(".", 1)[0]
        ct = r.change_type.lower()
        if ct not in C.CHANGE_TYPES or schema not in ("public", "analytics") or r.table_name not in pub:
            continue
        if r.table_name == C.DDL_TABLE:
            continue
        lsn = _lsn(r.lsn)
        row = {"lsn": lsn, "table_name": r.table_name, "change_type": ct, "received_at": r.received_at,
               "data": r.data, "old_data": r.old_data}
        if lsn not in rows or _copy_key(row) < _copy_key(rows[lsn]):
            rows[lsn] = row
    return rows


def _copy_key(row):
    # Earliest arrival, then copies that carry their row images, then by text.
    return (row["received_at"], row["data"] is None, row["data"] or "",
            row["old_data"] is None, row["old_data"] or "")


def test_normalize_keeps_every_row_and_orders_lsn(spark, odd_dir):
    norm = PC.normalize_changes(spark, odd_dir)
    raw = pd.read_parquet(f"{odd_dir}/change_log.parquet")
    assert norm.count() == len(raw)
    got = norm.select("lsn", "table_name", "schema_name", "table").collect()
    lsns = sorted(_lsn(t) for t in raw.lsn)
    assert sorted(r.lsn for r in got) == lsns
    assert all(r.schema_name + "." + r.table == r.table_name for r in got)


def test_batches_match_pandas(spark, odd_dir):
    rows = pd.DataFrame(python_data_changes(odd_dir).values())
    rows["batch_start"] = rows.received_at.dt.floor("5min")
    want = rows.groupby(["table_name", "batch_start"]).agg(
        change_count=("lsn", "size"), first_lsn=("lsn", "min"), last_lsn=("lsn", "max"),
        inserts=("change_type", lambda s: (s == "insert").sum())).reset_index()
    got = PC.batch_changes(spark, odd_dir).toPandas()
    got["batch_start"] = pd.to_datetime(got.batch_start).dt.tz_localize("UTC")
    m = want.merge(got, on=["table_name", "batch_start"], suffixes=("", "_got"))
    assert len(m) == len(want) == len(got)
    for c in ["change_count", "first_lsn", "last_lsn", "inserts"]:
        assert (m[c] == m[f"{c}_got"]).all()


def test_cap_batches_chunks(spark, odd_dir):
    capped = PC.cap_batches(spark, odd_dir, max_rows=3).toPandas()
    for _, g in capped.groupby(["table_name", "batch_start"]):
        g = g.sort_values("lsn")
        n = len(g)
        assert list(g.chunk) == [i // 3 for i in range(n)]
        assert list(g.position) == [i % 3 + 1 for i in range(n)]


def test_rank_in_order_equals_window(spark):
    rows = [(i % 3 if i < 900 else 9, (i * 7919) % 10007) for i in range(1000)]
    df = spark.createDataFrame(rows, "g int, v int")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("v")))
    ranked = rank_in_order(df, ["v"], groups=["g"], num_partitions=7)
    assert ranked.exceptAll(want.select(*ranked.columns)).isEmpty()
    assert ranked.count() == 1000
    whole = rank_in_order(df, ["g", "v"], num_partitions=5)
    want_whole = df.withColumn("rank", F.row_number().over(Window.orderBy("g", "v")))
    assert whole.exceptAll(want_whole.select(*whole.columns)).isEmpty()


def python_apply(changes):
    state = {}
    for c in sorted(changes.values(), key=lambda r: r["lsn"]):
        new = json.loads(c["data"]).get("id") if c["data"] else None
        old = json.loads(c["old_data"]).get("id") if c["old_data"] else None
        key = c["table_name"]
        if c["change_type"] in ("insert", "update"):
            if c["change_type"] == "update" and old is not None and new is not None and old != new:
                state.pop((key, old), None)
            if new is not None:
                state[(key, new)] = (c["lsn"], c["data"])
        elif old is not None:
            state.pop((key, old), None)
    return state


def test_apply_changes_matches_replay(spark, odd_dir):
    want = python_apply(python_data_changes(odd_dir))
    got = {(r.table_name, r.id): (r.lsn, r.data) for r in
           C.apply_changes(PC.data_changes(spark, odd_dir)).collect()}
    assert got == want


def test_apply_changes_ignores_arrival_order(spark):
    # Made-up changes: delete then insert, a key change, and a replay delivered twice.
    t0 = dt.datetime(2025, 3, 3, tzinfo=UTC)
    rows = [
        ("0/10", "public.t", "insert", t0, '{"id": 1, "v": "a"}', None),
        ("0/20", "public.t", "delete", t0, None, '{"id": 1}'),
        ("0/30", "public.t", "insert", t0, '{"id": 1, "v": "b"}', None),
        ("0/40", "public.t", "update", t0, '{"id": 2, "v": "c"}', '{"id": 1}'),
        ("0/40", "public.t", "update", t0, '{"id": 2, "v": "c"}', '{"id": 1}'),
        ("0/50", "public.t", "delete", t0, None, '{"id": 9}'),
    ]
    df = spark.createDataFrame(rows, "lsn string, table_name string, change_type string, received_at timestamp, "
                                     "data string, old_data string")
    changes = C.one_per_lsn(C.normalize_changes(df.withColumn("commit_ts", F.col("received_at"))))
    state = {(r.id, r.data) for r in C.apply_changes(changes.orderBy(F.desc("lsn"))).collect()}
    assert state == {(2, '{"id": 2, "v": "c"}')}


def test_reload_pairing(spark):
    # Made-up reload markers: a good pair, an END with the wrong id, a START without END.
    t0 = dt.datetime(2025, 3, 3, tzinfo=UTC)
    rows = [(10, "EXPORT_START", "e1", "public.a", t0), (20, "EXPORT_END", "e1", "public.a", t0),
            (30, "EXPORT_START", "e2", "public.b", t0), (40, "EXPORT_END", "zz", "public.b", t0),
            (5, "EXPORT_END", "e3", "public.c", t0), (50, "EXPORT_START", "e3", "public.c", t0)]
    markers = spark.createDataFrame(rows, "lsn long, action string, export_id string, table_name string, "
                                          "commit_ts timestamp")
    ops = {(r.table_name, r.export_id): (r.start_marker_lsn, r.end_marker_lsn, r.status)
           for r in C.reload_operations(markers).collect()}
    assert ops == {("public.a", "e1"): (10, 20, "completed"), ("public.b", "e2"): (30, None, "active"),
                   ("public.c", "e3"): (50, None, "active")}
    changes = spark.createDataFrame([(15, "public.a", "update"), (25, "public.a", "update"),
                                     (35, "public.b", "insert"), (99, "public.b", "delete")],
                                    "lsn long, table_name string, change_type string")
    reloads = C.reload_operations(markers)
    kept = {r.lsn for r in C.reconcile_deltas(changes, reloads, "discard").collect()}
    assert kept == {25}
    counts = {(r.table_name, r.export_id): r.changes for r in C.reload_delta_counts(changes, reloads).collect()}
    assert counts == {("public.a", "e1"): 1, ("public.b", "e2"): 2, ("public.c", "e3"): 0}


def test_reload_markers_from_ddl(spark, mid_dir):
    markers = PC.reload_markers(spark, mid_dir).collect()
    assert markers and all(m.action in (C.EXPORT_START, C.EXPORT_END) for m in markers)
    ops = PC.reloads(spark, mid_dir).collect()
    assert {o.status for o in ops} <= {"active", "completed"}


def test_schema_evolution_from_ddl():
    from pyspark.sql import types as T
    base = T.StructType([T.StructField("id", T.LongType()), T.StructField("total", T.IntegerType())])
    out = C.evolve_schema(base, ["ALTER TABLE public.t ADD COLUMN phone text",
                                 "ALTER TABLE public.t ALTER COLUMN total TYPE bigint",
                                 "CREATE INDEX i ON public.t (id)",
                                 "ALTER TABLE public.t ADD COLUMN IF NOT EXISTS seen boolean DEFAULT false"])
    assert [(f.name, f.dataType.simpleString()) for f in out.fields] == [
        ("id", "bigint"), ("total", "bigint"), ("phone", "string"), ("seen", "boolean")]


def test_current_users_live_ids(spark, mid_dir):
    users = PC.current_users(spark, mid_dir)
    assert users.columns == ["id", "email", "name", "created_at", "updated_at", "is_active", "phone"]
    ids = [r.id for r in users.select("id").collect()]
    assert len(ids) == len(set(ids))


def test_change_stream_quality_counts(spark, odd_dir):
    got = {r.check_name: r.offending_rows for r in PC.change_stream_quality(spark, odd_dir).collect()}
    raw = pd.read_parquet(f"{odd_dir}/change_log.parquet")
    assert got["replayed"] == len(raw) - raw.lsn.nunique()
    assert got["bad_lsn"] == 0
    assert got["write_without_data"] == (raw.change_type.str.lower().isin(["insert", "update"]) & raw.data.isna()).sum()
    assert set(got) == {"replayed", "bad_lsn", "not_selected", "delete_without_key", "write_without_data",
                        "out_of_order"}


def test_registry_queries(spark, odd_dir):
    fl = pd.read_parquet(f"{odd_dir}/file_log.parquet")
    fl["v"] = fl.end_lsn.map(_lsn)
    table = "public.orders"
    p = int(fl[fl.table_name == table].v.median())
    got = PR.files_since(spark, odd_dir, table, p).orderBy("seq").collect()
    want = fl[(fl.table_name == table) & (fl.v > p)].sort_values(["v", "id"])
    assert [r.id for r in got] == list(want.id) and [r.seq for r in got] == list(range(1, len(want) + 1))
    now = dt.datetime(2025, 3, 8)
    kept = {r.id for r in R.expire_registry(PR.file_log(spark, odd_dir), now, 2).collect()}
    newest = fl.groupby("table_name").v.transform("max")
    want_ids = set(fl[(fl.created_at >= now - dt.timedelta(days=2)) | (fl.v == newest)].id)
    assert kept == want_ids
    start = {r.table_name: r for r in PR.egress_startup(spark, odd_dir).collect()}
    for t, g in fl.groupby("table_name"):
        if t in start:
            assert start[t].action == "resume" and start[t].start_lsn == g.v.max()


def test_resume_changes_after_positions(spark, odd_dir):
    fl = pd.read_parquet(f"{odd_dir}/file_log.parquet")
    pos = fl.assign(v=fl.end_lsn.map(_lsn)).groupby("table_name").v.max().to_dict()
    want = {lsn for lsn, c in python_data_changes(odd_dir).items()
            if c["table_name"] not in pos or lsn > pos[c["table_name"]]}
    got = [r.lsn for r in PC.resume_changes(spark, odd_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("key,value", [("page", "/checkout"), ("amount", "50.93"), ("code", "500")])
def test_events_by_property(spark, small_dir, key, value):
    from mirrorfold.plans import events as PE
    got = {r.event_id for r in PE.events_by_property(spark, small_dir, key, value).collect()}
    ev = pd.read_parquet(f"{small_dir}/app_events.parquet")
    want = set()
    for r in ev.itertuples():
        if r.event_id is None or r.properties is None:
            continue
        try:
            obj = json.loads(r.properties)
        except ValueError:
            continue
        if not isinstance(obj, dict) or key not in obj:
            continue
        v = obj[key]
        if isinstance(v, str) and v == value or (isinstance(v, (int, float)) and not isinstance(v, bool)
                                                 and json.dumps(v) == value):
            if r.user_id == r.user_id and r.event_type is not None and len(r.event_type) <= 100:
                want.add(r.event_id)
    assert got == want


@pytest.mark.parametrize("bucket", [1, 7, 3600])
def test_out_of_order_matches_all_pairs(spark, bucket):
    import random
    rng = random.Random(bucket)
    t0 = dt.datetime(2025, 3, 3, tzinfo=UTC)
    rows = [(i, rng.choice(["a", "b"]), t0 + dt.timedelta(seconds=rng.randint(0, 40))) for i in range(300)]
    df = spark.createDataFrame(rows, "lsn long, table_name string, received_at timestamp")
    got = {r.lsn: r.out_of_order for r in C.out_of_order(df, bucket_seconds=bucket).collect()}
    for lsn, table, ts in rows:
        want = any(t == table and r > ts and other < lsn for other, t, r in rows)
        assert got[lsn] == want


def test_snapshot_export_round_trips_and_registers(spark, odd_dir, scratch_dir):
    from mirrorfold.sources.egress_files import read_registry
    from mirrorfold.sources.files import read_csv_exact
    base = f"{scratch_dir}/snap"
    manifest = PC.export_snapshots(spark, odd_dir, base=base).collect()
    source = spark.read.parquet(f"{odd_dir}/mirror_users.parquet")
    assert manifest[0].row_count == source.count()
    assert manifest[0].column_names == source.columns and manifest[0].primary_key == ["id"]
    registry = read_registry(spark, base).collect()
    assert {r.file_type for r in registry} == {"full_reload"}
    assert sum(r.row_count for r in registry) == source.count() and all(r.sha256 for r in registry)
    text = read_csv_exact(spark, [r.file_path for r in registry], source.columns)
    back = text.select(*[
        (F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS")) if source.schema[c].dataType.simpleString()
         == "timestamp_ntz" else F.col(c).cast(source.schema[c].dataType)).alias(c) for c in source.columns])
    assert back.exceptAll(source).isEmpty() and source.exceptAll(back).isEmpty()


def test_load_app_events_matches_pandas(spark, odd_dir):
    from mirrorfold.plans import events as PE
    from mirrorfold.plans.common import DEFAULT_AS_OF
    ev = pd.read_parquet(f"{odd_dir}/app_events.parquet")
    ev = ev.astype(object).where(ev.notna(), None)

    def valid_json(t):
        try:
            json.loads(t)
            return True
        except ValueError:
            return False
    kept = {}
    generated = 0
    for r in ev.itertuples(index=False):
        if r.user_id is None or r.event_type is None or len(r.event_type) > 100:
            continue
        if r.properties is not None and not valid_json(r.properties):
            continue
        if r.event_id is None:
            generated += 1
            continue
        t = r.event_time if r.event_time is not None else DEFAULT_AS_OF
        key = (pd.Timestamp(t).tz_convert("UTC"), int(r.user_id), r.event_type,
               r.properties is None, r.properties or "")
        if r.event_id not in kept or key < kept[r.event_id][0]:
            kept[r.event_id] = (key, r)
    events, quarantine = PE.loaded_events(spark, odd_dir)
    rows = events.collect()
    got = {r.event_id: (r.user_id, r.event_type, r.properties) for r in rows if not r.id_generated}
    want = {k: (int(v[1].user_id), v[1].event_type, v[1].properties) for k, v in kept.items()}
    assert got == want
    assert sum(1 for r in rows if r.id_generated) == generated
    assert len({r.event_id for r in rows}) == len(rows)
