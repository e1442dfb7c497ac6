"""The streaming egress: several micro-batches, replays and restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import numpy as np
import pytest
from pyspark.sql import functions as F

from mirrorfold.functions.time import to_utc_wall
from mirrorfold.operators import changes as C
from mirrorfold.plans import changes as PC
from mirrorfold.plans import egress as PE
from mirrorfold.session import local_path
from mirrorfold.sources.egress_files import read_registry, registry_path
from mirrorfold.sources.files import read_csv_exact
from mirrorfold.sources.tables import read_input
from mirrorfold.streaming import egress as S


def _split_source(src: str, out_dir: str, parts: int) -> None:
    table = pq.read_table(src)
    order = pc.sort_indices(table, sort_keys=[("received_at", "ascending")])
    table = table.take(order)
    os.makedirs(out_dir)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{out_dir}/part-{i:02d}.parquet")


def _run(spark, src_dir, tables, base, **kw):
    return S.run_change_egress(spark, src_dir, "part-*.parquet", tables, base, max_files_per_trigger=1, **kw)


def test_egress_epochs_replay_and_restart(spark, small_dir, scratch_dir):
    src = f"{scratch_dir}/source"
    _split_source(f"{small_dir}/change_log.parquet", src, 3)
    tables = read_input(spark, small_dir, "mirror_tables")
    base = f"{scratch_dir}/egress"
    registry = _run(spark, src, tables, base, max_rows=7)
    added = S.registry_added(registry).cache()
    assert added.select("epoch").distinct().count() == 3

    # Every data change is in exactly one streaming file, whatever the epoch.
    want = PC.data_changes(spark, small_dir).select("lsn", "table_name").collect()
    files = added.where(F.col("file_type") == "streaming").select("file_path", "table_name").collect()
    rows = read_csv_exact(spark, [f.file_path for f in files], S.CHANGE_FILE_COLUMNS)
    got = rows.select(F.col("lsn").cast("bigint").alias("lsn"), F.col("_metadata.file_path").alias("p")).collect()
    assert sorted(r.lsn for r in got) == sorted(r.lsn for r in want)
    assert added.where(F.col("file_type") == "streaming").agg(F.max("row_count")).first()[0] <= 7
    assert added.agg(F.sum(F.when(F.col("file_type") == "streaming", F.col("row_count")))).first()[0] == len(want)
    assert added.select("file_path").distinct().count() == added.count()

    # Running again from the checkpoint adds nothing.
    again = S.registry_added(_run(spark, src, tables, base, max_rows=7))
    assert again.count() == added.count()

    # Losing an epoch's registration (a stop before it was written) redoes that epoch only.
    shutil.rmtree(local_path(f"{registry_path(base)}/epoch=1"))
    egress = S.ChangeEgress(spark, base, tables, max_rows=7)
    batch = spark.read.schema(S.CHANGE_LOG_SCHEMA).parquet(f"{src}/part-01.parquet")
    egress.process(batch, 1)
    redone = S.registry_added(read_registry(spark, base))
    assert redone.count() == added.count()
    assert redone.select("file_path").distinct().count() == redone.count()


def test_egress_matches_batch_counts(spark, small_dir, scratch_dir):
    tables = read_input(spark, small_dir, "mirror_tables")
    base = f"{scratch_dir}/egress"
    folder = small_dir
    registry = S.run_change_egress(spark, folder, "change_log.parquet", tables, base)
    streaming = (S.as_result(registry).where(F.col("file_type") == "streaming")
                 .groupBy("table_name", "batch_timestamp").agg(F.sum("row_count").alias("n"),
                                                               F.max("end_lsn").alias("last")))
    batches = PC.batch_changes(spark, small_dir).select(
        "table_name", to_utc_wall("batch_start").alias("batch_timestamp"),
        F.col("change_count").alias("n"), F.col("last_lsn").alias("last"))
    assert streaming.exceptAll(batches).isEmpty() and batches.exceptAll(streaming).isEmpty()
    ddl = S.as_result(registry).where(F.col("file_type") == "ddl")
    logs = C.ddl_log(PC.ddl_rows(spark, small_dir))
    assert ddl.count() == logs.count()


def test_restart_resumes_each_table(spark, small_dir, scratch_dir):
    from mirrorfold.operators import registry as R
    tables = read_input(spark, small_dir, "mirror_tables")
    fl = read_input(spark, small_dir, "file_log")
    base = f"{scratch_dir}/egress"
    S.seed_registry(spark, base, fl)
    positions = R.positions(fl)
    registry = S.run_change_egress(spark, small_dir, "change_log.parquet", tables, base, positions=positions)
    added = S.as_result(registry).where(F.col("file_type") == "streaming")
    pos = {r.table_name: r.position for r in positions.collect()}
    rows = read_csv_exact(spark, [r.file_path for r in added.select("file_path").collect()], S.CHANGE_FILE_COLUMNS)
    per_table = rows.select(F.col("lsn").cast("bigint").alias("lsn"),
                            F.regexp_extract(F.col("_metadata.file_path"), "table_name=([^/]+)/", 1).alias("t"))
    for r in per_table.groupBy("t").agg(F.min("lsn").alias("lo")).collect():
        if r.t in pos:
            assert r.lo > pos[r.t]
    assert read_registry(spark, base).where(F.col("epoch") == -1).count() == fl.count()


def test_processing_time_trigger_exports_the_same(spark, small_dir, scratch_dir):
    tables = read_input(spark, small_dir, "mirror_tables")
    once = S.as_result(S.run_change_egress(spark, small_dir, "change_log.parquet", tables, f"{scratch_dir}/a"))
    timed = S.as_result(S.run_change_egress(spark, small_dir, "change_log.parquet", tables, f"{scratch_dir}/b",
                                            processing_time="2 seconds", timeout_s=45))
    key = ["table_name", "batch_timestamp", "file_type", "chunk", "end_lsn", "row_count", "has_ddl"]
    assert once.select(*key).exceptAll(timed.select(*key)).isEmpty()
    assert timed.select(*key).exceptAll(once.select(*key)).isEmpty()


def test_verify_finds_changed_missing_and_unregistered_files(spark, small_dir, scratch_dir):
    from mirrorfold.plans.egress import verify_registry
    tables = read_input(spark, small_dir, "mirror_tables")
    base = f"{scratch_dir}/egress"
    registry = S.run_change_egress(spark, small_dir, "change_log.parquet", tables, base)
    paths = [r.file_path for r in registry.where(F.col("file_type") == "streaming").orderBy("file_path")
             .select("file_path").limit(2).collect()]
    changed, missing = local_path(paths[0]), local_path(paths[1])
    # Deliberately corrupted and removed files, made by this test in its own folder.
    with open(changed, "ab") as f:
        f.write(b"not part of the file")
    # The local file system keeps a checksum beside each file and would refuse
    # the altered one outright; drop it so the registry comparison is tested.
    sidecar = os.path.join(os.path.dirname(changed), "." + os.path.basename(changed) + ".crc")
    if os.path.exists(sidecar):
        os.remove(sidecar)
    os.remove(missing)
    extra = local_path(f"{base}/files/epoch=0/streaming/stray.csv.gz")
    with open(extra, "wb") as f:
        f.write(b"made up for the test")
    status = {local_path(r.file_path): r.status
              for r in verify_registry(spark, read_registry(spark, base), f"{base}/files").collect()}
    assert status[changed] == "partial" and status[missing] == "missing" and status[extra] == "unregistered"
    assert sum(1 for s in status.values() if s == "ok") == registry.count() - 2


def test_change_table_in_a_folder_is_exported_whole(spark, small_dir, scratch_dir):
    data = f"{scratch_dir}/data"
    _split_source(f"{small_dir}/change_log.parquet", f"{data}/change_log.parquet", 2)
    for name in ("file_log", "mirror_tables"):
        shutil.copy(f"{small_dir}/{name}.parquet", data)
    kinds = [PE.verify_files(spark, folder).groupBy("file_type", "status").count().collect() for folder in (small_dir, data)]
    assert sorted(kinds[0]) == sorted(kinds[1])
    assert {r.status for r in kinds[1]} == {"ok", "missing"}


def test_verify_without_any_written_file(spark, small_dir, scratch_dir):
    S.seed_registry(spark, scratch_dir, read_input(spark, small_dir, "file_log"))
    registry = read_registry(spark, scratch_dir)
    checked = PE.verify_registry(spark, registry, f"{scratch_dir}/files")
    assert [tuple(r) for r in checked.groupBy("status").count().collect()] == [("missing", registry.count())]


def files_by_loop(sizes, max_rows, max_bytes):
    files, rows, size = [], 0, 0
    for s in sizes:
        if rows and (rows == max_rows or size + s > max_bytes):
            rows, size = 0, 0
        files.append(files[-1] + (rows == 0) if files else 0)
        rows, size = rows + 1, size + s
    return files


def test_files_fill_up_to_both_limits():
    rng = np.random.default_rng(3)
    for _ in range(300):
        sizes = rng.integers(0, 12, rng.integers(1, 40))
        max_rows, max_bytes, cut = int(rng.integers(1, 9)), int(rng.integers(1, 30)), int(rng.integers(0, len(sizes) + 1))
        first, rows, size = C.fill(sizes[:cut], max_rows, max_bytes)
        rest, _, _ = C.fill(sizes[cut:], max_rows, max_bytes, rows, size)
        got = [*first, *(rest + (first[-1] if cut else 0))]
        assert got == files_by_loop(sizes.tolist(), max_rows, max_bytes)


def test_limits_and_discarded_reloads_equal_a_loop(spark, small_dir, scratch_dir):
    max_rows, max_bytes = 5, 900
    got = PE.egress_with_reloads(spark, small_dir, f"{scratch_dir}/egress", max_rows=max_rows, max_bytes=max_bytes).collect()
    outside = C.fill_files(C.reconcile_deltas(PC.data_changes(spark, small_dir), PC.reloads(spark, small_dir)))
    batches = {}
    for r in outside.select("table_name", to_utc_wall("batch_start").alias("at"), "lsn", "size").orderBy("lsn").collect():
        batches.setdefault((r["table_name"], r["at"]), []).append((r["lsn"], r["size"]))
    want = {}
    for key, changes in batches.items():
        for (lsn, size), chunk in zip(changes, files_by_loop([s for _, s in changes], max_rows, max_bytes), strict=True):
            _, n, total = want.get((*key, chunk), (0, 0, 0))
            want[*key, chunk] = (lsn, n + 1, total + size)
    assert {(r.table_name, r.batch_timestamp, r.chunk): (r.end_lsn, r.row_count, r.byte_count)
            for r in got if r.file_type == "streaming"} == want
    assert {r.byte_count for r in got if r.file_type == "ddl"} == {0}


@pytest.mark.parametrize("strategy", ["discard", "validate"])
def test_reload_markers_outlive_a_micro_batch(spark, small_dir, scratch_dir, strategy):
    """START, changes, END and a change behind END that arrives before it: a made-up log in four files."""
    def change(n, kind="insert"):
        return (f"0/{n:X}", "public.users", kind, n, f'{{"id": {n}}}', None)

    def marker(n, action):
        text = f"COMMENT ON TABLE public.users IS 'CDC_RELOAD: {{\\\"action\\\": \\\"{action}\\\", \\\"export_id\\\": \\\"e\\\"}}'"
        return (f"0/{n:X}", "public.ddl_history", "insert", n,
                f'{{"id": {n}, "object_identity": "public.users", "schema_name": "public", "ddl_command": "{text}"}}', None)

    parts = [[change(1), marker(2, "EXPORT_START")], [change(3), change(4)], [change(7)], [marker(5, "EXPORT_END"), change(8)]]
    for i, rows in enumerate(parts):
        frame = spark.createDataFrame(rows, "lsn string, table_name string, change_type string, n long, data string, old_data string")
        at = F.timestamp_seconds(F.lit(1_741_000_000) + F.col("n"))
        (frame.withColumn("commit_ts", at).withColumn("received_at", at).drop("n").select(*S.CHANGE_LOG_SCHEMA.fieldNames())
         .coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{i}"))
        os.makedirs(f"{scratch_dir}/source", exist_ok=True)
        written = next(f for f in os.listdir(f"{scratch_dir}/{i}") if f.endswith(".parquet") and f.startswith("part-"))
        os.rename(f"{scratch_dir}/{i}/{written}", f"{scratch_dir}/source/part-{i}.parquet")
        os.utime(f"{scratch_dir}/source/part-{i}.parquet", (1_741_000_000 + i, 1_741_000_000 + i))
    tables = read_input(spark, small_dir, "mirror_tables")
    base = f"{scratch_dir}/egress"
    registry = _run(spark, f"{scratch_dir}/source", tables, base, delta_strategy=strategy)
    paths = [r.file_path for r in registry.where("file_type = 'streaming'").collect()]
    lsns = sorted(int(r.lsn) for r in read_csv_exact(spark, paths, S.CHANGE_FILE_COLUMNS).collect())
    assert registry.select("epoch").distinct().count() == (2 if strategy == "discard" else 4)
    assert lsns == ([1, 7, 8] if strategy == "discard" else [1, 3, 4, 7, 8])
    if strategy == "validate":
        report = S.ChangeEgress(spark, base, tables, delta_strategy=strategy).reload_report().first()
        assert (report.export_id, report.status, report.changes, report.inserts) == ("e", "completed", 2, 2)


def test_cleanup_keeps_positions_and_settles(spark, small_dir, scratch_dir):
    base = f"{scratch_dir}/egress"
    left = PE.egress_with_cleanup(spark, small_dir, base)
    first = left.collect()
    newest = {r[0]: r[1] for r in left.groupBy("table_name").agg(F.max("end_lsn")).collect()}
    logged = {r.table_name: r.position for r in PE.R.positions(read_input(spark, small_dir, "file_log")).collect()}
    assert logged.keys() <= newest.keys() and all(newest[t] >= p for t, p in logged.items())
    assert len(first) < read_input(spark, small_dir, "file_log").count() + left.where("added").count()
    again = S.run_change_egress(spark, small_dir, "change_log.parquet", read_input(spark, small_dir, "mirror_tables"), base)
    assert again.count() == len(first)
    S.ChangeEgress(spark, base, read_input(spark, small_dir, "mirror_tables")).expire(PE.DEFAULT_EXPIRY_NOW, 7)
    assert read_registry(spark, base).count() == len(first)
