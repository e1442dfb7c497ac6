"""Warehouse jobs: load, stage, dimension, tests, profiles, extracts and exports.

Each job takes ``(spark, data_dir)``, reads the input tables it needs from
``data_dir`` and returns a DataFrame. Jobs that publish tables write them under
the session's output root (see :func:`mirrorfold.session.output_root`).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorfold.functions.text import is_iso_date, strip_space
from mirrorfold.functions.time import utc_text
from mirrorfold.operators import quality, warehouse
from mirrorfold.operators.ranking import rank_in_order
from mirrorfold.plans.common import DEFAULT_AS_OF, fail_if
from mirrorfold.session import new_run_dir, output_root
from mirrorfold.sources import files, layers
from mirrorfold.sources.tables import FILE_PATH, ROW_INDEX, read_input

#: Declared rules of the raw person table: key, and maximum text lengths.
PERSON_CONTRACT_LENGTHS = {"first_name": 100, "surname": 100, "city": 100, "email": 200}

#: What :func:`mirrorfold.operators.warehouse.stage_persons` computes, as a query that the catalog can keep.
STAGED_PERSONS_VIEW = """
    SELECT unique_id, lower(trim(first_name)) AS first_name, lower(trim(surname)) AS surname, dob,
           lower(trim(city)) AS city, lower(trim(email)) AS email, cluster, TIMESTAMP '{as_of}' AS loaded_at
    FROM raw.person_records
    WHERE unique_id IS NOT NULL
"""


def raw_person_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(loaded, quarantine)`` of the raw person file, not yet published."""
    raw = read_input(spark, data_dir, "person_records", with_file_order=True)
    return warehouse.seed_person_records(raw)


def seed_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw person file into ``raw.person_records``.

    Replaces the raw table, writes refused rows with their reason to
    ``raw.person_records_quarantine``, and fails when no row is loaded.
    """
    loaded, quarantine = raw_person_rows(spark, data_dir)
    table = layers.replace_table(loaded, "raw.person_records")
    layers.replace_table(quarantine, "raw.person_records_quarantine")
    fail_if(table.isEmpty(), "no person record was loaded into the raw layer")
    return table


def stage_person_records(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staging model over the raw layer, published as the view ``staging.stg_person_records``."""
    seed_person_records(spark, data_dir)
    return layers.create_view(spark, "staging", "stg_person_records",
                              STAGED_PERSONS_VIEW.format(as_of=utc_text(as_of)))


def _assert_key(df: DataFrame, col: str, model: str) -> None:
    tests = quality.column_tests(model, df, col).where(~F.col("passed")).collect()
    fail_if(bool(tests), f"{model}.{col} failed: " + ", ".join(
        f"{r['test']} ({r['failures']} failures)" for r in tests))


def build_dim_person(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     clusters: DataFrame | None = None) -> DataFrame:
    """Person dimension in ``core.dim_person``: load, stage, derive, deduplicate, test.

    ``clusters`` (``unique_id``, ``cluster_id``) replaces the input's cluster
    label with resolved entities when given.
    """
    staged = stage_person_records(spark, data_dir, as_of)
    cluster_col = "cluster"
    if clusters is not None:
        staged = (staged.drop("cluster")
                  .join(clusters.select("unique_id", F.col("cluster_id").alias("cluster")),
                        on="unique_id", how="left"))
    dim = warehouse.dim_person(staged, as_of, cluster_col=cluster_col)
    table = layers.materialize(dim, "core", "dim_person", sort_by=["person_id"])
    _assert_key(table, "person_id", "dim_person")
    return table


def daily_layer_validation(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           fail: bool = False) -> DataFrame:
    """Row counts and pass/fail of raw, staging and dimension, plus an ``all`` row.

    With ``fail=True`` the job raises when ``all`` did not pass.
    """
    loaded, _ = raw_person_rows(spark, data_dir)
    staged = warehouse.stage_persons(loaded, as_of)
    dim = warehouse.dim_person(staged, as_of)
    counts = quality.layer_counts([("raw", loaded), ("staging", staged), ("dimension", dim)])
    result = quality.validate_layers(counts)
    if fail:
        ok = result.where(F.col("layer") == "all").select("passed").first()
        fail_if(not (ok and ok[0]), "daily layer validation failed")
    return result


def schema_tests(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Declared ``not_null`` and ``unique`` tests of the raw and staged ids."""
    persons = read_input(spark, data_dir, "person_records")
    events = read_input(spark, data_dir, "app_events")
    loaded, _ = raw_person_rows(spark, data_dir)
    staged = warehouse.stage_persons(loaded, as_of)
    return (quality.column_tests("person_records", persons, "unique_id")
            .unionByName(quality.column_tests("app_events", events, "event_id"))
            .unionByName(quality.column_tests("stage_person_records", staged, "unique_id")))


def person_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the raw person file breaks the raw table's declared rules, before loading."""
    persons = read_input(spark, data_dir, "person_records")
    dob = F.col("dob")
    contract = quality.Contract(
        key="unique_id", max_length=PERSON_CONTRACT_LENGTHS,
        extra={"dob_invalid": dob.isNotNull() & (dob != "") & ~is_iso_date(strip_space(dob))})
    return quality.check_contract(persons, contract)


def profile_person_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of both person sources: types, NULLs and exact distinct counts."""
    return (quality.profile(read_input(spark, data_dir, "person_records"), "person_records")
            .unionByName(quality.profile(read_input(spark, data_dir, "person_history"),
                                         "person_history")))


def person_sample_extract(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` raw rows by ``unique_id`` (NULL last), ties in file order."""
    raw = read_input(spark, data_dir, "person_records", with_file_order=True)
    order = [F.col("unique_id").asc_nulls_last(), F.col(FILE_PATH), F.col(ROW_INDEX)]
    head = quality.head_sample(raw, n, order)
    ranked = rank_in_order(head.withColumn("_null_last", F.col("unique_id").isNull()),
                           ["_null_last", "unique_id", FILE_PATH, ROW_INDEX], num_partitions=1)
    return ranked.select("rank", "unique_id", "first_name", "surname", "dob", "city", "email",
                         "cluster")


def export_person_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the loaded person records as header CSV and read the folder back as text."""
    loaded, _ = raw_person_rows(spark, data_dir)
    path = path or new_run_dir(spark, "exports", "person_records_csv")
    as_text = loaded.select(*[F.col(c).cast("string").alias(c) for c in loaded.columns])
    files.export_csv(as_text, path)
    return files.read_csv_exact(spark, path, loaded.columns)


def cached_person_parquet(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Loaded person records from a Parquet copy at ``path``, built on first use."""
    if path is None:
        digest = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
        path = f"{output_root(spark)}/cache/person_records/{digest}"
    return files.cached_parquet(spark, path, lambda: raw_person_rows(spark, data_dir)[0])


#: Rule violations of the raw person file, in DuckDB SQL over ``person_records``.
PERSON_CONTRACT_VIOLATIONS_SQL = r"""
WITH p AS (
  SELECT *, regexp_replace(dob, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS dob_trimmed
  FROM person_records
)
SELECT 'unique_id_null' AS rule, count(*) FILTER (WHERE unique_id IS NULL) AS violations FROM p
UNION ALL SELECT 'unique_id_duplicate', count(unique_id) - count(DISTINCT unique_id) FROM p
UNION ALL SELECT 'first_name_too_long', count(*) FILTER (WHERE length(first_name) > 100) FROM p
UNION ALL SELECT 'surname_too_long', count(*) FILTER (WHERE length(surname) > 100) FROM p
UNION ALL SELECT 'city_too_long', count(*) FILTER (WHERE length(city) > 100) FROM p
UNION ALL SELECT 'email_too_long', count(*) FILTER (WHERE length(email) > 200) FROM p
UNION ALL SELECT 'dob_invalid', count(*) FILTER (
  WHERE dob IS NOT NULL AND dob <> ''
    AND NOT coalesce(regexp_full_match(dob_trimmed, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND try_strptime(dob_trimmed, '%Y-%m-%d') IS NOT NULL, false)) FROM p
"""


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = [f"SELECT '{table}' AS table_name, {i} AS position, '{c}' AS column_name, '{t}' AS data_type, "
             f"count(*) AS row_count, count(*) - count(\"{c}\") AS null_count, "
             f"count(DISTINCT \"{c}\") AS distinct_count FROM {table}"
             for i, (c, t) in enumerate(columns, start=1)]
    return "\nUNION ALL ".join(parts)


#: Column profile of both person sources, in DuckDB SQL.
PROFILE_PERSON_SOURCES_SQL = (
    _profile_sql("person_records", [("unique_id", "bigint"), ("first_name", "string"), ("surname", "string"),
                                    ("dob", "string"), ("city", "string"), ("email", "string"),
                                    ("cluster", "bigint")])
    + "\nUNION ALL "
    + _profile_sql("person_history", [(c, "string") for c in ["unique_id", "full_name", "first_name", "surname",
                                                              "dob", "birth_place", "postcode_fake", "occupation"]]))
