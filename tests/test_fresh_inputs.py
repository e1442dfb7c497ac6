"""Jobs follow their input: new files, interrupted reloads, malformed text."""

from __future__ import annotations

from pyspark.sql import functions as F

from mirrorfold.functions.lsn import parse_lsn
from mirrorfold.plans import changes, egress, linkage


def test_scores_follow_a_changed_file(spark, small_dir, scratch_dir, monkeypatch):
    people = spark.read.parquet(f"{small_dir}/person_records.parquet")
    target = f"{scratch_dir}/person_records.parquet"
    people.coalesce(1).write.parquet(target)
    before = linkage.score_pairs(spark, scratch_dir).count()
    people.where("unique_id % 2 = 0").coalesce(1).write.mode("overwrite").parquet(target)
    assert linkage.score_pairs(spark, scratch_dir).count() < before
    monkeypatch.setattr(linkage, "CONFIDENT_PROBABILITY", 1.0)
    none = linkage.confident_matches(spark, scratch_dir).collect()
    assert [(r.confident_pairs, r.unique_id_l) for r in none] == [(0, None)]


def test_recovery_lists_every_active_reload(spark, mid_dir):
    active = {r.export_id for r in changes.reload_operations(spark, mid_dir).where("status = 'active'").collect()}
    report = {r.export_id: r.action for r in egress.recovery_report(spark, mid_dir).where("item = 'reload'").collect()}
    assert active
    assert active <= set(report)
    assert all(report[e] in ("resume", "restart") for e in active)


def test_position_text_must_match_to_its_end(spark):
    rows = spark.createDataFrame([("0/A0",), ("0/A0\n",)], "t string").select(parse_lsn(F.col("t"))).collect()
    assert [r[0] for r in rows] == [160, None]
