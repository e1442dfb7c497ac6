"""Row versions, past states, schema changes and merged persons against plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from mirrorfold.functions.json import is_json, json_field
from mirrorfold.operators import linkage as L
from mirrorfold.plans import changes as PC
from mirrorfold.plans import history as H
from mirrorfold.plans import linkage as P


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_versions_give_every_past_state(spark, request, which):
    d = request.getfixturevalue(which)
    changes = PC.data_changes(spark, d).cache()
    versions = [r.asDict() for r in H.row_versions(spark, d).collect()]
    lsns = sorted(r.lsn for r in changes.select("lsn").collect())
    for p in (lsns[len(lsns) // 3], lsns[-1]):
        want = {tuple(r) for r in PC.C.apply_changes(changes.where(F.col("lsn") <= p)).collect()}
        got = {(v["table_name"], v["id"], v["valid_from"], v["data"]) for v in versions
               if v["valid_from"] <= p and (v["valid_to"] is None or v["valid_to"] > p)}
        assert got == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_orders_meet_their_user_of_that_moment(spark, request, which):
    d = request.getfixturevalue(which)
    users, orders = defaultdict(list), 0
    for v in H.row_versions(spark, d).collect():
        users[v.id].append(v) if v.table_name == "public.users" else None
        orders += v.table_name == "public.orders"
    facts = H.order_facts(spark, d).collect()
    assert len(facts) == orders > 0
    for f in facts:
        valid = [u for u in users.get(f.user_id, []) if u.valid_from < f.order_lsn and (u.valid_to is None or u.valid_to > f.order_lsn)]
        assert f.user_lsn == (valid[0].valid_from if valid else None)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_snapshot_counts_add_up(spark, request, which):
    rows = H.snapshot_consistency(spark, request.getfixturevalue(which)).collect()
    assert rows and sum(r.matching for r in rows) > 0
    for r in rows:
        assert r.matching + r.different + r.only_rebuilt == r.rebuilt_rows
        assert r.matching + r.different + r.only_live == r.live_rows


def test_schema_history_follows_renames_and_drops(spark, odd_dir):
    rows = {(r.table_name, r.version): r for r in H.schema_history(spark, odd_dir).collect()}
    last = rows["public.order_lines", max(v for t, v in rows if t == "public.order_lines")]
    assert last.column_names == ["order_id", "line_no", "sku", "quantity", "unit_cents", "discount_cents", "tags", "note"]
    assert last.column_types[4:7] == ["bigint", "integer", "text[]"]


def test_json_is_one_whole_value(spark):
    # Texts made up for the test: valid ones first.
    good = ['{"a":1,"a":2}', ' {"a": [1, null]}\n', "1", "null", '"x"', "[]"]
    bad = ['{"a":1} xyz', '{"a":1}{"b":2}', "1,2", '1,"b":2', "1]", "1}", "", "{'a':1}", '{"a":01}', '{"a":1', "NaN"]
    df = spark.createDataFrame([(t, t in good) for t in good + bad], "t string, good boolean")
    assert df.where(is_json(F.col("t")) != F.col("good")).count() == 0
    keys = spark.createDataFrame([('{"it\'s":"x","a\\\\b":"y","a":1,"a":2}',)], "t string")
    assert tuple(keys.select(*[json_field(F.col("t"), k) for k in ("it's", "a\\b", "a", "z")]).first()) == ("x", "y", "2", None)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_pair_counts_and_components_need_no_pairs(spark, request, which):
    d = request.getfixturevalue(which)
    records = P.person_records(spark, d, label=True).cache()
    pairs = L.candidate_pairs(records).select("match_key", "unique_id_l", "unique_id_r", "cluster_l", "cluster_r").collect()
    counts = {r.match_key: r.new_pairs for r in P.blocking_rule_counts(spark, d).collect()}
    assert counts == {k: Counter(p.match_key for p in pairs)[k] for k in range(4)}
    recall = P.blocking_recall(spark, d).first()
    assert (recall.candidates, recall.found) == (len(pairs), sum(p.cluster_l is not None and p.cluster_l == p.cluster_r for p in pairs))
    edges = spark.createDataFrame([(p.unique_id_l, p.unique_id_r) for p in pairs], "src long, dst long")
    want = components_in_python(records, edges)
    assert {tuple(r) for r in P.candidate_components(spark, d).collect()} == want


def components_in_python(records, edges):
    parent = {r.unique_id: r.unique_id for r in records.select("unique_id").collect()}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges.collect():
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {(x, root(x)) for x in parent}


def test_merged_persons_take_the_most_frequent_value(spark):
    rows = [(1, 7, "ann", None), (2, 7, "bo", None), (3, 7, "bo", "x"), (4, 9, None, "z"), (5, 9, None, "y")]
    members = spark.createDataFrame(rows, "unique_id long, cluster_id long, first_name string, city string")
    got = {tuple(r) for r in L.merge_clusters(members, ["first_name", "city"]).select("cluster_id", "record_count", "first_name", "city").collect()}
    assert got == {(7, 3, "bo", "x"), (9, 2, None, "z")}


def test_history_duplicates_equal_grouping_in_python(spark, odd_dir):
    got = P.person_history_duplicates(spark, odd_dir).collect()
    groups = defaultdict(list)
    for r in got:
        groups[r.first_name, r.surname, r.dob].append(r)
    for members in groups.values():
        assert {r.group_size for r in members} == {len(members)} and len(members) > 1
        assert {r.group_id for r in members} == {min(r.unique_id for r in members)}
