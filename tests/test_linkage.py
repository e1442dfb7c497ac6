"""Record linkage against brute-force versions built in plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mirrorfold.functions.similarity import jaro, jaro_winkler, similarities
from mirrorfold.operators import linkage as L
from mirrorfold.operators.graph import connected_components
from mirrorfold.plans import linkage as P


def _records(spark, d, label=False):
    return P.person_records(spark, d, label=label)


def _agree(a, b, rule):
    return all(a[c] is not None and b[c] is not None and a[c] == b[c] for c in rule)


def brute_candidates(rows):
    out = {}
    for a, b in itertools.combinations(sorted(rows, key=lambda r: r["unique_id"]), 2):
        for k, rule in enumerate(L.BLOCKING_RULES):
            if _agree(a, b, rule):
                out[(a["unique_id"], b["unique_id"])] = k
                break
    return out


def test_candidate_pairs_equal_all_pairs_check(spark, small_dir):
    records = _records(spark, small_dir)
    rows = [r.asDict() for r in records.collect()]
    want = brute_candidates(rows)
    got = {(r.unique_id_l, r.unique_id_r): r.match_key for r in P.candidate_pairs(spark, small_dir).collect()}
    assert got == want


def test_salted_blocks_make_the_same_pairs(spark, odd_dir):
    records = _records(spark, odd_dir).cache()
    plain = L.candidate_pairs(records).select("unique_id_l", "unique_id_r", "match_key")
    salted = L.candidate_pairs(records, salt_rows=2).select("unique_id_l", "unique_id_r", "match_key")
    assert plain.count() == salted.count()
    assert plain.exceptAll(salted).isEmpty() and salted.exceptAll(plain).isEmpty()


def test_hot_block_is_complete(spark):
    # Made-up records: one block of 300 identical names plus a few others.
    rows = [(i, "ann", "lee", None, "x", None) for i in range(300)] + [(1000, "bo", "li", None, "x", None)]
    records = spark.createDataFrame(rows, "unique_id long, first_name string, surname string, dob string, "
                                          "city string, email string")
    pairs = L.block_pairs(records, ("first_name", "surname"), salt_rows=16)
    assert pairs.count() == 300 * 299 // 2
    assert pairs.select("unique_id_l", "unique_id_r").distinct().count() == 300 * 299 // 2


def test_pairs_are_compared_where_the_join_makes_them(spark):
    # Made-up records: one block of 120 equal names with different e-mails.
    rows = [(i, "ann", "lee", "1990-01-02", "x", f"a{i}@b.test") for i in range(120)]
    records = spark.createDataFrame(rows, "unique_id long, first_name string, surname string, dob string, "
                                          "city string, email string")
    levelled = L.comparison_levels(L.candidate_pairs(records, salt_rows=20)).select("unique_id_l", *L.GAMMAS)
    plan = levelled._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "hashpartitioning(unique_id_l" not in plan
    per_task = [r["count"] for r in levelled.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 120 * 119 // 2 and max(per_task) < sum(per_task) / 4


def _level(a, b, kind):
    if a is None or b is None:
        return -1
    if a == b:
        return {"fn": 3, "sn": 3}[kind]
    s = round((jaro_winkler if kind == "fn" else jaro)(a, b), 9)
    hi, lo = (0.9, 0.8) if kind == "fn" else (0.9, 0.7)
    return 2 if s >= hi else 1 if s >= lo else 0


def _iso(t):
    import re
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def _osa1(a, b):
    if a == b:
        return False
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        diff = [i for i in range(len(a)) if a[i] != b[i]]
        return len(diff) == 1 or (len(diff) == 2 and diff[1] == diff[0] + 1
                                  and a[diff[0]] == b[diff[1]] and a[diff[1]] == b[diff[0]])
    s, t = (a, b) if len(a) < len(b) else (b, a)
    return any(t[:i] + t[i + 1:] == s for i in range(len(t)))


def _dob_level(a, b):
    da, db = _iso(a), _iso(b)
    if da is None or db is None:
        return -1
    if a == b:
        return 5
    if _osa1(a, b):
        return 4
    days = abs((da - db).days)
    return 3 if days <= 30 else 2 if days <= 365 else 1 if days <= 3652 else 0


def _email_level(a, b):
    if a is None or b is None:
        return -1
    if a == b:
        return 4
    ua = a.split("@", 1)[0] if "@" in a else None
    ub = b.split("@", 1)[0] if "@" in b else None
    if ua is not None and ub is not None and ua == ub:
        return 3
    if round(jaro_winkler(a, b), 9) >= 0.88:
        return 2
    if ua is not None and ub is not None and round(jaro_winkler(ua, ub), 9) >= 0.88:
        return 1
    return 0


def test_comparison_levels_match_python(spark, odd_dir):
    levelled = P.comparison_vectors(spark, odd_dir)
    records = {r.unique_id: r.asDict() for r in _records(spark, odd_dir).collect()}
    for r in levelled.collect():
        a, b = records[r.unique_id_l], records[r.unique_id_r]
        assert r.gamma_first_name == _level(a["first_name"], b["first_name"], "fn")
        assert r.gamma_surname == _level(a["surname"], b["surname"], "sn")
        assert r.gamma_dob == _dob_level(a["dob"], b["dob"])
        city = -1 if a["city"] is None or b["city"] is None else int(a["city"] == b["city"])
        assert r.gamma_city == city
        assert r.gamma_email == _email_level(a["email"], b["email"])


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("shape", ["random", "chain", "cycle", "none"])
def test_connected_components_match_union_find(spark, shape):
    rng = random.Random(7)
    nodes = list(range(1, 301))
    if shape == "random":
        edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(250)]
    elif shape == "chain":
        order = nodes[:]
        rng.shuffle(order)
        edges = list(zip(order, order[1:]))
    elif shape == "cycle":
        edges = [(n, n % 300 + 1) for n in nodes]
    else:
        edges = []
    v = spark.createDataFrame([(n,) for n in nodes], "unique_id long")
    e = spark.createDataFrame(edges or [(1, 1)], "src long, dst long")
    got = {r.unique_id: r.cluster_id for r in connected_components(v, e).collect()}
    assert got == _union_find(nodes, [x for x in edges if x[0] != x[1]])


def test_connected_components_by_group_and_string_ids(spark):
    v = spark.createDataFrame([(t, s) for t in (0.8, 0.9) for s in "abcd"], "threshold double, unique_id string")
    e = spark.createDataFrame([(0.8, "a", "b"), (0.8, "b", "c"), (0.9, "c", "d")],
                              "threshold double, src string, dst string")
    got = {(r.threshold, r.unique_id): r.cluster_id for r in connected_components(v, e, by=["threshold"]).collect()}
    assert got[(0.8, "c")] == "a" and got[(0.8, "d")] == "d"
    assert got[(0.9, "d")] == "c" and got[(0.9, "a")] == "a"


def test_em_recovers_planted_parameters():
    rng = np.random.default_rng(3)
    m_true = {"surname": [0.05, 0.05, 0.1, 0.8], "city": [0.2, 0.8], "email": [0.1, 0.05, 0.05, 0.1, 0.7]}
    u = {"first_name": [0.9, 0.05, 0.03, 0.02], "surname": [0.9, 0.06, 0.03, 0.01], "dob": [0.5] + [0.1] * 5,
         "city": [0.95, 0.05], "email": [0.97, 0.01, 0.01, 0.005, 0.005]}
    hist = {}
    for _ in range(40000):
        match = rng.random() < 0.3
        g = [0, 0, 0, 0, 0]
        for c in ("surname", "city", "email"):
            probs = m_true[c] if match else u[c]
            g[L.LINK_COLUMNS.index(c)] = int(rng.choice(len(probs), p=probs))
        hist[tuple(g)] = hist.get(tuple(g), 0) + 1
    m, p, rounds = L.expectation_maximisation(list(hist.items()), ["surname", "city", "email"], L.initial_m(), u)
    assert abs(p - 0.3) < 0.03
    for c in ("surname", "city", "email"):
        assert np.allclose(m[c], m_true[c], atol=0.04)
    assert 1 <= rounds <= L.EM_MAX_ROUNDS


def test_prior_and_u_on_exact_pairs(spark, small_dir):
    records = _records(spark, small_dir).cache()
    rows = [r.asDict() for r in records.collect()]
    n = len(rows)
    pairs0 = sum(1 for a, b in itertools.combinations(rows, 2) if _agree(a, b, ("first_name", "surname")))
    prior = L.estimate_prior(records).first()
    assert prior.records == n and prior.pairs == pairs0
    assert prior.prior == pytest.approx(pairs0 / 0.7 / (n * (n - 1) / 2))
    # A target above the number of pairs makes the random sample every pair.
    u = {(r.column_name, r.gamma): r.u for r in L.estimate_u(records, target_pairs=10 ** 7).collect()}
    levels = {"first_name": [], "surname": [], "dob": [], "city": [], "email": []}
    for a, b in itertools.combinations(rows, 2):
        levels["first_name"].append(_level(a["first_name"], b["first_name"], "fn"))
        levels["dob"].append(_dob_level(a["dob"], b["dob"]))
        levels["email"].append(_email_level(a["email"], b["email"]))
    for c, vals in levels.items():
        if not vals:
            continue
        valid = [x for x in vals if x >= 0]
        for g in range(L.MAX_LEVEL[c] + 1):
            assert u[(c, g)] == pytest.approx(valid.count(g) / len(valid), abs=1e-9)


def test_scores_and_waterfall_sum_to_weight(spark, small_dir):
    model = L.LinkageModel(prior=0.01, m=L.initial_m(),
                           u={c: [0.9] + [0.1 / L.MAX_LEVEL[c]] * L.MAX_LEVEL[c] for c in L.LINK_COLUMNS})
    records = L.with_term_frequencies(_records(spark, small_dir))
    scored = L.score_pairs(L.comparison_levels(L.candidate_pairs(records)), model, None).cache()
    terms = P.waterfall_terms(scored, model)
    last = terms.where(F.col("step") == len(L.LINK_COLUMNS))
    bad = last.where(F.abs(F.col("cumulative_weight") - F.col("match_weight")) > 1e-9).count()
    assert bad == 0 and last.count() == scored.count()
    probs = scored.select("match_weight", "match_probability").collect()
    for r in probs:
        assert r.match_probability == pytest.approx(1 / (1 + 2 ** -r.match_weight))


def test_resolution_quality_on_labels(spark, mid_dir):
    records = _records(spark, mid_dir, label=True)
    clusters = P.cluster_records(spark, mid_dir)
    q = P.check_resolution_quality(clusters, records, L.candidate_pairs(records))
    assert q["precision"] >= 0.9 and q["recall"] >= 0.6
    both = P.cluster_at_thresholds(spark, mid_dir, thresholds=(0.99, 0.5))
    strict = both.where(F.col("threshold") == 0.99).select("unique_id", F.col("cluster_id").alias("hi"))
    loose = both.where(F.col("threshold") == 0.5).select("unique_id", F.col("cluster_id").alias("lo"))
    # A higher threshold only splits clusters: each strict cluster lies inside one loose cluster.
    spread = strict.join(loose, "unique_id").groupBy("hi").agg(F.count_distinct("lo").alias("n"))
    assert spread.where(F.col("n") > 1).count() == 0
    assert strict.select("hi").distinct().count() >= loose.select("lo").distinct().count()


def test_jaro_on_unicode_text():
    # Only s, g and l agree: accented letters are different code points.
    assert jaro("sügölïö", "sugolio") == pytest.approx((3 / 7 + 3 / 7 + 1) / 3)


@pytest.mark.parametrize("alphabet, longest", [("ab", 6), ("abcdefghij@.", 30), ("a\u00f6\u00fc\u6f22b", 20), ("abc", 70), ("\0\x01a", 8)])
def test_batch_similarity_equals_single_pairs(alphabet, longest):
    rng = random.Random(5)
    left, right = (["".join(rng.choices(alphabet, k=rng.randint(0, longest))) for _ in range(3000)] for _ in range(2))
    right[::2] = ["".join(rng.sample(t, len(t))) for t in left[::2]]
    pairs = [(a, b) for a, b in zip(left, right) if a != b]
    left, right = (pa.array([None, *side]) for side in zip(*pairs))
    for winkler, single in ((True, jaro_winkler), (False, jaro)):
        assert similarities(left, right, winkler).to_pylist() == [None, *(round(single(a, b), 9) for a, b in pairs)]


def test_cluster_size_distribution_accounts_for_every_record(spark, small_dir):
    dist = P.cluster_size_distribution(spark, small_dir).collect()
    n = P.person_records(spark, small_dir).count()
    by_threshold = {}
    for r in dist:
        assert r.records == r.clusters * r.cluster_size
        by_threshold[r.threshold] = by_threshold.get(r.threshold, 0) + r.records
    assert set(by_threshold) == set(P.REPORT_THRESHOLDS) and all(v == n for v in by_threshold.values())


@pytest.mark.parametrize("min_weight", [-10.0, 2.0])
def test_pairs_that_cannot_reach_the_weight_are_not_compared(spark, mid_dir, min_weight):
    model, _ = P.train_model(spark, mid_dir)
    records = L.with_evidence(L.with_parts(L.with_term_frequencies(P.person_records(spark, mid_dir))), model).cache()
    columns = ["unique_id_l", "unique_id_r", "match_weight"]
    every = L.score_pairs(L.comparison_levels(L.candidate_pairs(records)), model, min_weight).select(columns)
    assert sorted(map(tuple, L.scored_candidates(records, model, min_weight).select(columns).collect())) == \
        sorted(map(tuple, every.collect()))


def test_strangers_of_a_large_block_are_not_compared(spark, mid_dir):
    model, _ = P.train_model(spark, mid_dir)
    letters = "bcdfghjklmnpqrstvwxz"  # people made up for the test
    rows = [(i, "Ana", 3 * a + "aeiou"[i % 5], f"{1920 + 4 * i}-0{1 + i % 9}-{10 + i}", "Rome", f"{3 * a}@{a}.test")
            for i, a in enumerate(letters)]
    records = spark.createDataFrame(rows, "unique_id long, first_name string, surname string, dob string, city string, email string")
    records = L.with_evidence(L.with_parts(L.with_term_frequencies(records)), model)
    pairs = L.candidate_pairs(records)
    assert pairs.count() == 190
    assert pairs.where(L.may_reach(model, 2.0)).count() == 0


@pytest.mark.parametrize("min_weight", [-10.0, 2.0])
def test_strangers_make_no_rows_and_no_scored_pair_is_lost(spark, mid_dir, min_weight):
    model, _ = P.train_model(spark, mid_dir)
    rng = random.Random(5)  # people made up for the test
    names = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(150)]
    rows = []
    for i in range(300):
        name = names[i % 150] if i < 150 else names[i % 150][:-1] + "é"
        born = dt.date(1930, 1, 1) + dt.timedelta(days=157 * (i % 150))
        rows.append((i, "Ana", None if i % 17 == 0 else name, None if i % 13 == 0 else str(born), "Rome",
                     None if i % 11 == 0 else f"{name}{i}" + ("" if i % 7 == 0 else f"@{name[::-1]}.test")))
    records = spark.createDataFrame(rows, "unique_id long, first_name string, surname string, dob string, city string, email string")
    records = L.with_evidence(L.with_parts(L.with_term_frequencies(records)), model).cache()
    ids = ["unique_id_l", "unique_id_r", "match_key"]
    every = L.score_pairs(L.comparison_levels(L.candidate_pairs(records)), model, min_weight).where("match_key = 3").select(ids)
    for salt_rows in (1000, 40):
        made = L.possible_common_pairs(records, model, min_weight, salt_rows).select(ids).cache()
        assert made.distinct().count() == made.count() < 300 * 299 // 2 // 3
        assert every.exceptAll(made).isEmpty()
    assert every.count() > 100


def test_clustering_reads_records_that_are_cleaned_already(spark, small_dir):
    assert not any("person_records.parquet" in f for f in P.cluster_records(spark, small_dir).inputFiles())
