"""Warehouse models and quality checks against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest

from mirrorfold.operators import quality, warehouse
from mirrorfold.plans import warehouse as W
from mirrorfold.plans.common import DEFAULT_AS_OF

_EDGE = re.compile(r"^[\t\n\x0b\x0c\r\x85   -     　 ]+|"
                   r"[\t\n\x0b\x0c\r\x85   -     　 ]+$")


def _strip(v):
    if v is None:
        return None
    s = _EDGE.sub("", v)
    return s or None


def _iso(t):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return False, None
    try:
        return True, dt.date.fromisoformat(t)
    except ValueError:
        return False, None


def expected_seed(path: str) -> dict:
    raw = pd.read_parquet(path)
    seen, loaded = set(), {}
    for r in raw.astype(object).where(raw.notna(), None).itertuples(index=False):
        if r.unique_id is None or r.unique_id in seen:
            continue
        seen.add(r.unique_id)
        if r.dob is None or r.dob == "":
            dob = None
        else:
            ok, dob = _iso(_EDGE.sub("", r.dob))
            if not ok:
                continue
        if any(len(_strip(getattr(r, c)) or "") > n for c, n in [("first_name", 100), ("surname", 100), ("city", 100), ("email", 200)]):
            continue
        loaded[int(r.unique_id)] = (_strip(r.first_name), _strip(r.surname), dob, _strip(r.city),
                                    _strip(r.email), None if r.cluster is None else int(r.cluster))
    return loaded


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_seed_matches_row_by_row_load(spark, request, which):
    d = request.getfixturevalue(which)
    want = expected_seed(f"{d}/person_records.parquet")
    loaded, quarantine = W.raw_person_rows(spark, d)
    got = {r.unique_id: (r.first_name, r.surname, r.dob, r.city, r.email, r.cluster) for r in loaded.collect()}
    assert got == want
    raw_rows = pd.read_parquet(f"{d}/person_records.parquet").shape[0]
    assert len(got) + quarantine.count() == raw_rows


def test_dim_person_keeps_smallest_id_per_cluster_and_email(spark, odd_dir):
    loaded = expected_seed(f"{odd_dir}/person_records.parquet")
    groups = {}
    for k, (_, _, _, _, email, cl) in loaded.items():
        key = (cl, None if email is None else email.strip(" ").lower())
        groups[key] = min(k, groups.get(key, k))
    raw, _ = W.raw_person_rows(spark, odd_dir)
    dim = warehouse.dim_person(warehouse.stage_persons(raw, DEFAULT_AS_OF), DEFAULT_AS_OF)
    rows = dim.collect()
    assert {r.person_id for r in rows} == set(groups.values())
    assert (None, None) in groups  # the collapsing NULL group is exercised
    one = next(r for r in rows if r.dob is not None)
    d = one.dob
    want_age = ((20250310 - (d.year * 10000 + d.month * 100 + d.day)) // 10000)
    assert one.age == want_age
    assert one.loaded_at == one.created_at == one.updated_at == dt.datetime(2025, 3, 10)


def test_dim_person_edge_rows(spark):
    # Made-up staged rows: NULL names, NULL cluster and email, leap-day and future births.
    rows = [(1, None, "lee", dt.date(2000, 2, 29), None, None, None),
            (2, "ann", None, dt.date(2030, 1, 1), None, None, None),
            (3, "bo", "li", None, None, "x@y", 7), (4, "bo", "li", None, None, "x@y", 7)]
    staged = spark.createDataFrame(rows, "unique_id long, first_name string, surname string, dob date, "
                                         "city string, email string, cluster long")
    staged = warehouse.with_audit_columns(staged, dt.datetime(2001, 2, 28))
    out = {r.person_id: r for r in warehouse.dim_person(staged, dt.datetime(2001, 2, 28)).collect()}
    assert set(out) == {1, 3}
    assert out[1].full_name == " lee" and out[1].age == 0


def test_contract_violations_match_pandas(spark, odd_dir):
    raw = pd.read_parquet(f"{odd_dir}/person_records.parquet")
    got = {r.rule: r.violations for r in W.person_contract_violations(spark, odd_dir).collect()}
    ids = raw.unique_id.dropna()
    assert got["unique_id_null"] == raw.unique_id.isna().sum()
    assert got["unique_id_duplicate"] == len(ids) - ids.nunique()
    assert got["email_too_long"] == (raw.email.dropna().str.len() > 200).sum()
    assert got["surname_too_long"] == (raw.surname.dropna().str.len() > 100).sum()
    bad = sum(1 for t in raw.dob.dropna() if t != "" and not _iso(_EDGE.sub("", t))[0])
    assert got["dob_invalid"] == bad
    assert len(got) == 7


def test_column_tests_and_layer_validation(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k long")
    res = {r.test: (r.failures, r.passed) for r in quality.column_tests("m", df, "k").collect()}
    assert res == {"not_null": (2, False), "unique": (1, False)}
    empty = spark.createDataFrame([], "k long")
    counts = quality.layer_counts([("raw", empty), ("staging", df), ("dimension", df)])
    out = {r.layer: (r.row_count, r.passed) for r in quality.validate_layers(counts).collect()}
    assert out == {"raw": (0, False), "staging": (5, False), "dimension": (5, False), "all": (None, False)}


def test_profile_counts(spark, small_dir):
    raw = pd.read_parquet(f"{small_dir}/person_history.parquet")
    rows = {r.column_name: r for r in W.profile_person_sources(spark, small_dir).collect()
            if r.table_name == "person_history"}
    for i, c in enumerate(raw.columns, start=1):
        assert rows[c].position == i
        assert rows[c].null_count == raw[c].isna().sum()
        assert rows[c].distinct_count == raw[c].dropna().nunique()


def test_sample_extract_order(spark, odd_dir):
    raw = pd.read_parquet(f"{odd_dir}/person_records.parquet").reset_index()
    raw["null_last"] = raw.unique_id.isna()
    want = raw.sort_values(["null_last", "unique_id", "index"], kind="stable").head(1000)
    got = W.person_sample_extract(spark, odd_dir).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, len(want) + 1))
    assert [r.first_name for r in got] == [None if pd.isna(v) else v for v in want.first_name]


def test_export_csv_round_trip_and_cache(spark, odd_dir, scratch_dir):
    loaded, _ = W.raw_person_rows(spark, odd_dir)
    back = W.export_person_csv(spark, odd_dir, path=f"{scratch_dir}/csv")
    as_text = loaded.selectExpr(*[f"cast({c} as string) as {c}" for c in loaded.columns])
    assert sorted(back.collect()) == sorted(as_text.collect())
    path = f"{scratch_dir}/cache"
    first = W.cached_person_parquet(spark, odd_dir, path=path).count()
    second = W.cached_person_parquet(spark, "/nonexistent", path=path).count()
    assert first == second == loaded.count()


def test_load_keyed_ignores_conflicts(spark):
    rows = [(1, "a", 0), (1, "b", 1), (2, "c", 2), (3, "d", 3), (None, "e", 4)]
    df = spark.createDataFrame(rows, "k long, v string, pos int")
    first = {r.k: r.v for r in warehouse.load_keyed(df, "k", ["pos"]).collect()}
    assert first == {1: "a", 2: "c", 3: "d"}
    existing = spark.createDataFrame([(2,)], "k long")
    assert {r.k for r in warehouse.load_keyed(df, "k", ["pos"], existing).collect()} == {1, 3}


def test_read_typed_csv_by_header_name(spark, scratch_dir):
    from pyspark.sql import types as T
    from mirrorfold.sources.files import read_typed_csv
    path = f"{scratch_dir}/people.csv"
    with open(path, "w") as f:
        f.write("name,unique_id\nann,1\nbo,2\n")
    schema = T.StructType([T.StructField("unique_id", T.LongType()), T.StructField("name", T.StringType())])
    assert [tuple(r) for r in read_typed_csv(spark, path, schema).collect()] == [(1, "ann"), (2, "bo")]
    bad = f"{scratch_dir}/bad.csv"
    with open(bad, "w") as f:
        f.write("name,unique_id\nann,one\n")
    with pytest.raises(Exception):
        read_typed_csv(spark, bad, schema).collect()


def test_staging_view_is_readable_from_another_session(spark, odd_dir):
    returned = W.stage_person_records(spark, odd_dir, dt.datetime(2025, 3, 1, 12, 30, 0, 5))
    read = spark.newSession().table("staging.stg_person_records")
    want = warehouse.stage_persons(spark.table("raw.person_records"), "2025-03-01 12:30:00.000005")
    assert read.dtypes == returned.dtypes == want.dtypes
    rows = sorted(map(repr, want.collect()))
    assert rows and sorted(map(repr, read.collect())) == sorted(map(repr, returned.collect())) == rows
