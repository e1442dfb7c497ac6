"""Entity-resolution jobs over the raw person file.

The flow is the classic deduplication demo, run on Spark end to end:
records -> candidate pairs (four blocking rules) -> comparison levels ->
prior, u (random pairs) and m (EM on two blocking sessions) -> scores ->
connected components at a probability threshold -> clustered records.

Only small things reach the driver: counts, the level-pattern histograms that
EM iterates on, and the trained parameters (a few dozen numbers).
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorfold.functions.text import blank_to_null
from mirrorfold.operators import linkage as L
from mirrorfold.operators.graph import connected_components
from mirrorfold.plans.common import fail_if
from mirrorfold.plans.warehouse import build_dim_person, stage_person_records
from mirrorfold.session import discard, materialize, new_run_dir
from mirrorfold.sources import files, layers
from mirrorfold.sources.tables import input_version, read_input

#: Probability at or above which a scored pair links two records into one cluster.
CLUSTER_THRESHOLD = 0.9
#: Thresholds of the multi-threshold clustering report.
REPORT_THRESHOLDS = (0.95, 0.9, 0.8)
#: Probability strictly above which a pair counts as a confident match.
CONFIDENT_PROBABILITY = 0.9
#: Examples listed by the confident-match report.
CONFIDENT_EXAMPLES = 10
#: Scored pairs below this match weight are dropped.
MIN_MATCH_WEIGHT = -10.0
#: Random pairs drawn to estimate u.
U_SAMPLE_PAIRS = 300_000

#: Results kept for later jobs of a session, by the version of the input files.
_RECORDS: dict = {}
_MODELS: dict = {}
_U_ROWS: dict = {}
_SCORED: dict = {}
_LINKABLE: dict = {}


def _version(spark: SparkSession, data_dir: str) -> tuple:
    return (spark.sparkContext.applicationId, data_dir, *input_version(spark, data_dir, "person_records"))


def person_records(spark: SparkSession, data_dir: str, label: bool = False) -> DataFrame:
    """Records to match; with ``label`` the true ``cluster`` column rides along."""
    raw = read_input(spark, data_dir, "person_records", with_file_order=True)
    return L.linkage_records(raw, extra=["cluster"] if label else None)


def _written_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records to match with their parts, cleaned and written once per session and folder: every step reads them several times."""
    key = _version(spark, data_dir)
    if key not in _RECORDS:
        _RECORDS[key] = materialize(L.with_parts(person_records(spark, data_dir)), "records")
    return _RECORDS[key]


def _candidates(spark: SparkSession, data_dir: str, label: bool = False) -> DataFrame:
    return L.candidate_pairs(person_records(spark, data_dir, label))


# --------------------------------------------------------------------------- blocking

def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair agreeing on a blocking rule, labelled with the first such rule."""
    return _candidates(spark, data_dir).select(
        "unique_id_l", "unique_id_r", F.col("match_key").cast("int").alias("match_key"))


def blocking_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each blocking rule before matching."""
    return L.blocking_rule_counts(person_records(spark, data_dir))


def comparison_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison level of every candidate pair on the five compared columns."""
    levelled = L.comparison_levels(L.candidate_pairs(_written_records(spark, data_dir)))
    return levelled.select("unique_id_l", "unique_id_r", *L.GAMMAS)


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value frequencies of first name, surname and city."""
    return L.term_frequencies(person_records(spark, data_dir))


def estimate_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior match probability from pairs sharing first name and surname."""
    return L.estimate_prior(person_records(spark, data_dir))


def u_rows(spark: SparkSession, data_dir: str, sample_pairs: int = U_SAMPLE_PAIRS,
           records: DataFrame | None = None) -> list:
    """The u table (one row per column and level), computed once per session and folder."""
    key = (*_version(spark, data_dir), sample_pairs)
    if key not in _U_ROWS:
        records = records if records is not None else _written_records(spark, data_dir)
        _U_ROWS[key] = L.estimate_u(records, target_pairs=sample_pairs).collect()
    return _U_ROWS[key]


def estimate_u_probabilities(spark: SparkSession, data_dir: str,
                             sample_pairs: int = U_SAMPLE_PAIRS) -> DataFrame:
    """u per comparison level, from exact value frequencies and random pairs."""
    return spark.createDataFrame(u_rows(spark, data_dir, sample_pairs), "column_name string, gamma int, u double")


def candidate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of records linked by candidate pairs."""
    records = person_records(spark, data_dir)
    return connected_components(records, L.block_links(records))


def _cluster_stats(clusters: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = list(by or [])
    sizes = clusters.groupBy(*by, "cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy(*by).agg(
        F.sum("size").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("clusters"),
        F.count_if(F.col("size") > 1).alias("multi_record_clusters"),
        F.max("size").cast("bigint").alias("largest_cluster"))


def cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of candidate components, those with 2+ records, and the largest size."""
    return _cluster_stats(candidate_components(spark, data_dir))


def _pairs_with_labels(pairs: DataFrame, records: DataFrame) -> DataFrame:
    labels = records.select("unique_id", "cluster")
    return (pairs.join(labels.withColumnRenamed("unique_id", "unique_id_l")
                       .withColumnRenamed("cluster", "cluster_l"), on="unique_id_l")
            .join(labels.withColumnRenamed("unique_id", "unique_id_r")
                  .withColumnRenamed("cluster", "cluster_r"), on="unique_id_r"))


def blocking_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """True duplicate pairs found by blocking, measured with the cluster labels."""
    records = person_records(spark, data_dir, label=True)
    true_pairs = (records.where(F.col("cluster").isNotNull()).groupBy("cluster")
                  .agg(F.count(F.lit(1)).alias("n"))
                  .agg(F.coalesce(F.sum(F.expr("n * (n - 1) div 2")), F.lit(0)).cast("bigint").alias("true_pairs")))
    candidates = L.new_pair_counts(records).agg(F.sum("new_pairs").alias("candidates"))
    found = L.new_pair_counts(records, also=("cluster",)).agg(F.sum("new_pairs").alias("found"))
    both = (true_pairs.unionByName(candidates, allowMissingColumns=True).unionByName(found, allowMissingColumns=True)
            .agg(*[F.max(c).alias(c) for c in ["true_pairs", "candidates", "found"]]))
    return both.select(
        "true_pairs", "candidates", "found",
        (F.col("candidates") - F.col("found")).alias("false_candidates"),
        F.when(F.col("true_pairs") > 0, F.col("found") / F.col("true_pairs")).cast("double").alias("recall"),
        F.when(F.col("candidates") > 0, F.col("found") / F.col("candidates")).cast("double").alias("precision"))


# --------------------------------------------------------------------------- training

def train_model(spark: SparkSession, data_dir: str, sample_pairs: int = U_SAMPLE_PAIRS) -> tuple:
    """Train (prior, u, m) and return ``(model, sessions)``; memoised per session and folder.

    ``sessions`` lists, per training rule, the learned columns, EM rounds and
    the session's own p.
    """
    key = (*_version(spark, data_dir), sample_pairs)
    if key in _MODELS:
        return _MODELS[key]
    records = _written_records(spark, data_dir)
    prior = L.estimate_prior(records).first()["prior"]
    u = L.u_from_frame(u_rows(spark, data_dir, sample_pairs, records))
    m = L.initial_m()
    learned: dict = {c: [] for c in L.LINK_COLUMNS}
    sessions = []
    for rule in L.TRAINING_RULES:
        hist = L.pattern_histogram(L.comparison_levels(L.block_pairs(records, rule)))
        learn = [c for c in L.LINK_COLUMNS if c not in rule]
        m_new, p_session, rounds = L.expectation_maximisation(hist, learn, m, u)
        for c in learn:
            learned[c].append(m_new[c])
        m = m_new
        sessions.append({"rule": L.rule_name(rule), "learned": learn, "rounds": rounds,
                         "session_p": p_session, "patterns": len(hist)})
    final_m = {c: (list(np.mean(np.array(learned[c]), axis=0)) if learned[c] else m[c])
               for c in L.LINK_COLUMNS}
    model = L.LinkageModel(prior=prior, m=final_m, u=u)
    _MODELS[key] = (model, sessions)
    return model, sessions


def model_frame(spark: SparkSession, model: L.LinkageModel) -> DataFrame:
    return spark.createDataFrame(
        model.as_rows(), "column_name string, gamma int, m double, u double, match_weight double")


def train_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trained m and u per comparison level, with each level's match weight.

    Extra columns give the prior and a JSON note of the two EM sessions.
    """
    model, sessions = train_model(spark, data_dir)
    return (model_frame(spark, model)
            .withColumn("prior", F.lit(model.prior))
            .withColumn("sessions", F.lit(json.dumps(sessions))))


# --------------------------------------------------------------------------- scoring

def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored candidate pairs, written once per session and folder to the checkpoint folder.

    Scoring is the costly part of every report and clustering job; keeping
    one checkpointed copy lets them all read the same pairs, as clustering at
    several thresholds reuses one set of edges.
    """
    key = _version(spark, data_dir)
    if key not in _SCORED:
        _SCORED[key] = _score(spark, data_dir, MIN_MATCH_WEIGHT, [*SCORE_COLUMNS, *EXAMPLE_COLUMNS])
    return _SCORED[key]


def _score(spark: SparkSession, data_dir: str, min_weight: float, columns: list[str]) -> DataFrame:
    model, _ = train_model(spark, data_dir)
    records = L.with_term_frequencies(_written_records(spark, data_dir))
    records = materialize(L.with_evidence(records, model), "records")
    scored = materialize(L.scored_candidates(records, model, min_weight).select(*columns), "scored_pairs")
    discard(records)
    return scored


def _linkable(spark: SparkSession, data_dir: str, threshold: float) -> DataFrame:
    """Scored pairs for clustering at ``threshold``: at least those that reach it.

    Clusters need no weaker pairs, so most strangers of large blocks are never compared in full.
    Pairs that are scored already for a report are used again.
    """
    key, least = _version(spark, data_dir), min(REPORT_THRESHOLDS)
    if key in _SCORED or threshold < least:
        return _scored(spark, data_dir)
    if key not in _LINKABLE:
        _LINKABLE[key] = _score(spark, data_dir, math.log2(least / (1 - least)) - 1e-6,
                                ["unique_id_l", "unique_id_r", "match_probability"])
    return _LINKABLE[key]


SCORE_COLUMNS = (["unique_id_l", "unique_id_r", "match_key", "match_weight", "match_probability"]
                 + L.GAMMAS + [f"bf_{c}" for c in L.LINK_COLUMNS]
                 + [f"bf_tf_adj_{c}" for c in L.TF_COLUMNS]
                 + [f"tf_{c}_{s}" for c in L.TF_COLUMNS for s in ("l", "r")])
#: Texts shown beside the examples of confident matches.
EXAMPLE_COLUMNS = [f"{c}_{s}" for c in ("first_name", "surname", "email") for s in ("l", "r")]


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate pair with match weight at least -10, scored by the trained model."""
    return _scored(spark, data_dir).select(*SCORE_COLUMNS)


def confident_matches(spark: SparkSession, data_dir: str, examples: int = CONFIDENT_EXAMPLES) -> DataFrame:
    """The number of pairs with probability over 0.9, beside a few of them as examples.

    Without any such pair, one row says 0 and has no example.
    """
    confident = _scored(spark, data_dir).where(F.col("match_probability") > CONFIDENT_PROBABILITY)
    total = confident.count()
    listed = (confident.orderBy(F.desc("match_probability"), "unique_id_l", "unique_id_r").limit(examples)
              .withColumn("confident_pairs", F.lit(total)))
    counted = spark.range(1).select(F.lit(total).alias("confident_pairs"))
    return (counted.join(listed, on="confident_pairs", how="left")
            .select(F.col("confident_pairs").cast("bigint").alias("confident_pairs"),
                    "unique_id_l", "unique_id_r", "match_probability", "match_weight",
                    *EXAMPLE_COLUMNS))


def _edges(scored: DataFrame, threshold: float) -> DataFrame:
    return (scored.where(F.col("match_probability") >= threshold)
            .select(F.col("unique_id_l").alias("src"), F.col("unique_id_r").alias("dst")))


def cluster_records(spark: SparkSession, data_dir: str, threshold: float = CLUSTER_THRESHOLD) -> DataFrame:
    """Each record with the smallest id of its component of pairs at probability >= threshold."""
    records = _written_records(spark, data_dir)
    return connected_components(records, _edges(_linkable(spark, data_dir, threshold), threshold))


def cluster_at_thresholds(spark: SparkSession, data_dir: str,
                          thresholds=REPORT_THRESHOLDS) -> DataFrame:
    """One clustering per threshold, computed together: rows keyed by (threshold, unique_id).

    Scores are computed once; each edge is tagged with every threshold it
    passes, and one connected-components run handles all thresholds.
    """
    scored = _linkable(spark, data_dir, min(thresholds))
    ths = F.array(*[F.lit(float(t)) for t in thresholds])
    edges = (scored.select("unique_id_l", "unique_id_r", "match_probability")
             .withColumn("threshold", F.explode(F.filter(ths, lambda t: F.col("match_probability") >= t)))
             .select("threshold", F.col("unique_id_l").alias("src"), F.col("unique_id_r").alias("dst")))
    vertices = _written_records(spark, data_dir).select("unique_id").withColumn("threshold", F.explode(ths))
    return connected_components(vertices, edges, by=["threshold"]).select("threshold", "unique_id", "cluster_id")


def cluster_size_distribution(spark: SparkSession, data_dir: str,
                              thresholds=REPORT_THRESHOLDS) -> DataFrame:
    """Number of clusters of each size at each threshold, to spot over-merging.

    One row per (threshold, cluster_size) with ``clusters`` and ``records``
    (clusters times size); the records column sums to the record count at
    every threshold.
    """
    clusters = cluster_at_thresholds(spark, data_dir, thresholds)
    sizes = clusters.groupBy("threshold", "cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (sizes.groupBy("threshold", "cluster_size")
            .agg(F.count(F.lit(1)).alias("clusters"), F.sum("cluster_size").cast("bigint").alias("records")))


def match_weights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comparison level: trained m, u and weight, and the scored pairs at that level."""
    model, _ = train_model(spark, data_dir)
    scored = _SCORED.get(_version(spark, data_dir))
    if scored is None:  # only the levels are counted, so nothing else is written
        scored = _score(spark, data_dir, MIN_MATCH_WEIGHT, L.GAMMAS)
    stacked = scored.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"gamma_{c}").alias("gamma")) for c in L.LINK_COLUMNS])))
    counts = stacked.groupBy("column_name", "gamma").agg(F.count(F.lit(1)).alias("pairs"))
    return (model_frame(spark, model).join(counts, on=["column_name", "gamma"], how="left")
            .select("column_name", "gamma", "m", "u", "match_weight",
                    F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs")))


def waterfall_terms(scored: DataFrame, model: L.LinkageModel) -> DataFrame:
    """Each pair's weight split into the prior and one term per column, with running totals.

    Terms are log2 Bayes factors (frequency adjustment included); the last
    running total equals the pair's match weight.
    """
    prior_w = math.log2(model.prior / (1 - model.prior))
    terms = [F.struct(F.lit(0).alias("step"), F.lit("prior").alias("column_name"),
                      F.lit(None).cast("int").alias("gamma"), F.lit(prior_w).alias("term"))]
    for i, c in enumerate(L.LINK_COLUMNS, start=1):
        term = F.log2(F.col(f"bf_{c}"))
        if c in L.TF_COLUMNS:
            term = term + F.log2(F.col(f"bf_tf_adj_{c}"))
        terms.append(F.struct(F.lit(i).alias("step"), F.lit(c).alias("column_name"),
                              F.col(f"gamma_{c}").alias("gamma"), term.alias("term")))
    running = F.aggregate(F.array(*terms), F.array().cast("array<double>"),
                          lambda acc, t: F.concat(acc, F.array(
                              F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0)) + t["term"])))
    exploded = scored.select("unique_id_l", "unique_id_r", "match_weight",
                             F.arrays_zip(F.array(*terms).alias("t"), running.alias("c")).alias("z"))
    return exploded.select("unique_id_l", "unique_id_r", F.inline("z"), "match_weight") \
        .select("unique_id_l", "unique_id_r", "t.step", "t.column_name", "t.gamma",
                F.col("t.term").alias("term_weight"), F.col("c").alias("cumulative_weight"),
                "match_weight")


def waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data behind the waterfall chart, for every scored pair."""
    model, _ = train_model(spark, data_dir)
    return waterfall_terms(_scored(spark, data_dir), model)


# --------------------------------------------------------------------------- whole flow

def resolve_entities(spark: SparkSession, data_dir: str, threshold: float = CLUSTER_THRESHOLD,
                     root: str | None = None) -> DataFrame:
    """Deduplicate the person file and publish ``master_data.person_clusters``.

    Cluster counts go to ``master_data.person_cluster_stats``.
    """
    clusters = cluster_records(spark, data_dir, threshold)
    table = layers.materialize(clusters, "master_data", "person_clusters", root=root,
                               sort_by=["cluster_id", "unique_id"])
    layers.materialize(_cluster_stats(table), "master_data", "person_cluster_stats", root=root)
    return table


def master_persons(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One merged record per resolved person, published as ``master_data.persons``."""
    staged = stage_person_records(spark, data_dir)
    clusters = resolve_entities(spark, data_dir, root=root)
    members = staged.select("unique_id", *L.LINK_COLUMNS).join(clusters.select("unique_id", "cluster_id"), on="unique_id")
    return layers.materialize(L.merge_clusters(members), "master_data", "persons", root=root, sort_by=["cluster_id"])


def person_history_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the historical person list that share first name, surname and date of birth."""
    names = ["first_name", "surname", "dob"]
    entries = [read_input(spark, data_dir, source).select(F.lit(source).alias("source"), "unique_id",
                                                          *[blank_to_null(c).alias(c) for c in names])
               for source in ("person_history", "person_history_more")]
    entries = entries[0].unionByName(entries[1]).dropna(subset=names)
    groups = (entries.groupBy(*names).agg(F.min("unique_id").alias("group_id"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    return entries.join(groups, on=names).select("source", "unique_id", *names, "group_id", "group_size")


def entity_resolution_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             thresholds=REPORT_THRESHOLDS) -> DataFrame:
    """Train, score, count confident matches, cluster at three thresholds, export.

    Writes clusters (CSV, one folder per threshold) and the data behind the
    weights and waterfall charts (Parquet) under ``out_dir``; returns one row
    per threshold with cluster statistics and the export folder.
    """
    out_dir = out_dir or new_run_dir(spark, "reports", "entity_resolution")
    model, _ = train_model(spark, data_dir)
    scored = _scored(spark, data_dir)
    confident = scored.where(F.col("match_probability") > CONFIDENT_PROBABILITY).count()
    scored_pairs = scored.count()
    clusters = cluster_at_thresholds(spark, data_dir, thresholds)
    for t in thresholds:
        files.export_csv(clusters.where(F.col("threshold") == float(t)).select("unique_id", "cluster_id"),
                         f"{out_dir}/clusters_threshold_{t:.2f}")
    match_weights_report(spark, data_dir).write.parquet(f"{out_dir}/match_weights")
    waterfall_terms(scored, model).write.parquet(f"{out_dir}/waterfall")
    stats = _cluster_stats(clusters, by=["threshold"])
    return stats.select("threshold", "records", "clusters", "multi_record_clusters", "largest_cluster",
                        F.lit(confident).cast("bigint").alias("confident_pairs"),
                        F.lit(scored_pairs).cast("bigint").alias("scored_pairs"),
                        F.lit(out_dir).alias("export_path"))


def dim_person_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person dimension with cluster ids from resolved entities."""
    clusters = resolve_entities(spark, data_dir)
    return build_dim_person(spark, data_dir, clusters=clusters)


def _pairs_within(df: DataFrame, keys: list[str]) -> DataFrame:
    """Unordered pairs of rows sharing ``keys``, counted from group sizes."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.expr("n * (n - 1) div 2")), F.lit(0)).cast("bigint").alias("pairs")))


def quality_against_labels(clusters: DataFrame, records: DataFrame, candidates: DataFrame) -> DataFrame:
    """One row: pairwise precision of clusters, and recall over labelled candidate pairs.

    Pairs inside a cluster count as predicted; those sharing the ``cluster``
    label are true. Recall counts only true pairs that are candidates, since
    blocking caps what any threshold can find. Records with a NULL label are
    ignored. All counts come from group sizes and joins; nothing is collected.
    """
    lab = records.where(F.col("cluster").isNotNull()).select("unique_id", "cluster")
    c = clusters.join(lab, on="unique_id")
    predicted = _pairs_within(c, ["cluster_id"]).select(F.col("pairs").alias("predicted_pairs"))
    correct = _pairs_within(c, ["cluster_id", "cluster"]).select(F.col("pairs").alias("true_positive_pairs"))
    cid = clusters.select("unique_id", "cluster_id")
    true_cands = (_pairs_with_labels(candidates.select("unique_id_l", "unique_id_r"), records)
                  .where(F.col("cluster_l") == F.col("cluster_r")))
    found = (true_cands.join(cid.withColumnRenamed("unique_id", "unique_id_l")
                             .withColumnRenamed("cluster_id", "c_l"), on="unique_id_l")
             .join(cid.withColumnRenamed("unique_id", "unique_id_r")
                   .withColumnRenamed("cluster_id", "c_r"), on="unique_id_r")
             .agg(F.count(F.lit(1)).alias("true_candidate_pairs"),
                  F.count_if(F.col("c_l") == F.col("c_r")).alias("found_pairs")))
    cols = ["predicted_pairs", "true_positive_pairs", "true_candidate_pairs", "found_pairs"]
    parts = [predicted, correct, found]
    wide = None
    for part in parts:
        filled = part.select(*[(F.col(x) if x in part.columns else F.lit(None).cast("bigint")).alias(x)
                               for x in cols])
        wide = filled if wide is None else wide.unionByName(filled)
    wide = wide.agg(*[F.max(x).alias(x) for x in cols])
    return wide.select(
        *cols,
        F.when(F.col("predicted_pairs") > 0, F.col("true_positive_pairs") / F.col("predicted_pairs"))
        .cast("double").alias("precision"),
        F.when(F.col("true_candidate_pairs") > 0, F.col("found_pairs") / F.col("true_candidate_pairs"))
        .cast("double").alias("recall"))


def resolution_quality(spark: SparkSession, data_dir: str, threshold: float = CLUSTER_THRESHOLD) -> DataFrame:
    """Precision and recall of resolved entities against the person file's cluster label."""
    records = person_records(spark, data_dir, label=True)
    clusters = cluster_records(spark, data_dir, threshold)
    return (quality_against_labels(clusters, records, L.candidate_pairs(records))
            .select(F.lit(float(threshold)).alias("threshold"), "*"))


def check_resolution_quality(clusters: DataFrame, records: DataFrame, candidates: DataFrame,
                             min_precision: float = 0.9, min_recall: float = 0.6) -> dict:
    """Evaluate :func:`quality_against_labels` and fail below the given bounds."""
    row = quality_against_labels(clusters, records, candidates).first()
    result = {"precision": row["precision"], "recall": row["recall"]}
    fail_if(result["precision"] is not None and result["precision"] < min_precision,
            f"pairwise precision {result['precision']:.3f} below {min_precision}")
    fail_if(result["recall"] is not None and result["recall"] < min_recall,
            f"candidate recall {result['recall']:.3f} below {min_recall}")
    return result
