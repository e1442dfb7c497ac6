"""Warehouse models: raw person load, staging model and person dimension."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorfold.functions.text import (age_in_years, blank_to_null, full_name, iso_date,
                                       normalize_text, strip_space)
from mirrorfold.functions.time import utc_date, utc_timestamp
from mirrorfold.operators.ranking import first_per_key
from mirrorfold.sources.tables import FILE_PATH, ROW_INDEX

PERSON_TEXT = ["first_name", "surname", "city", "email"]
#: Most characters the raw person table holds in each text column.
PERSON_LENGTHS = {"first_name": 100, "surname": 100, "city": 100, "email": 200}
PERSON_COLUMNS = ["unique_id", "first_name", "surname", "dob", "city", "email", "cluster"]


def timestamp_lit(as_of: dt.datetime | str) -> Column:
    """A TIMESTAMP literal; naive datetimes and strings are read as UTC."""
    return utc_timestamp(as_of)


def with_audit_columns(df: DataFrame, as_of, names=("loaded_at",)) -> DataFrame:
    """Stamp audit columns with the transaction time ``as_of``."""
    ts = timestamp_lit(as_of) if as_of is not None else F.current_timestamp()
    return df.select("*", *[ts.alias(n) for n in names])


def load_keyed(df: DataFrame, key: str, order: list, existing: DataFrame | None = None) -> DataFrame:
    """Rows to insert into a keyed table: the first row per key, conflicts ignored.

    Without ``existing`` the target is truncated first, so every key's first
    row (by ``order``) is kept; with it, keys already present are skipped, as
    an insert that ignores key conflicts would.
    """
    first = first_per_key(df.where(F.col(key).isNotNull()), [key], order)
    if existing is None:
        return first
    return first.join(existing.select(key), on=key, how="left_anti")


def seed_person_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load the raw person file: returns ``(loaded, quarantine)``.

    ``raw`` carries the file-order columns. Text loses edge white space and
    blanks become NULL. Per ``unique_id`` only the first row in file order
    counts. ``dob`` must be '' (stored as NULL) or, once trimmed, a real
    YYYY-MM-DD date, and other text, once stripped, must fit its column. Rows that
    cannot be loaded go to quarantine with a reason: a NULL id, a later repeat of an
    id, an invalid date, or text that is too long.
    """
    order = [F.col(FILE_PATH), F.col(ROW_INDEX)]
    cleaned = raw.select(
        "unique_id", *[blank_to_null(c).alias(c) for c in ["first_name", "surname"]],
        F.col("dob").alias("dob_text"),
        *[blank_to_null(c).alias(c) for c in ["city", "email"]],
        "cluster", FILE_PATH, ROW_INDEX)
    with_id = cleaned.where(F.col("unique_id").isNotNull())
    first = first_per_key(with_id, ["unique_id"], order)
    parsed = first.withColumn(
        "dob", F.when(F.col("dob_text") != "", iso_date(strip_space("dob_text"))))
    bad_dob = F.col("dob_text").isNotNull() & (F.col("dob_text") != "") & F.col("dob").isNull()
    too_long = reduce(or_, [F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in PERSON_LENGTHS.items()])
    loaded = parsed.where(~bad_dob & ~too_long).select(*PERSON_COLUMNS)

    raw_cols = [F.col(c) for c in ["unique_id", "first_name", "surname"]] + \
        [F.col("dob_text").alias("dob")] + [F.col(c) for c in ["city", "email", "cluster"]]
    repeats = with_id.join(first.select("unique_id", FILE_PATH, ROW_INDEX),
                           on=["unique_id", FILE_PATH, ROW_INDEX], how="left_anti")
    quarantine = (
        cleaned.where(F.col("unique_id").isNull()).select(*raw_cols, F.lit("unique_id_null").alias("reason"))
        .unionByName(repeats.select(*raw_cols, F.lit("unique_id_repeated").alias("reason")))
        .unionByName(parsed.where(bad_dob | too_long).select(
            *raw_cols, F.when(bad_dob, "dob_invalid").otherwise("text_too_long").alias("reason"))))
    return loaded, quarantine


def stage_persons(raw_layer: DataFrame, as_of) -> DataFrame:
    """Staging model: ``lower(trim(x))`` on names, city and email; stamp ``loaded_at``."""
    return (raw_layer.where(F.col("unique_id").isNotNull())
            .select("unique_id",
                    normalize_text("first_name").alias("first_name"),
                    normalize_text("surname").alias("surname"),
                    "dob",
                    normalize_text("city").alias("city"),
                    normalize_text("email").alias("email"),
                    "cluster",
                    timestamp_lit(as_of).alias("loaded_at")))


def dim_person(staged: DataFrame, as_of, cluster_col: str = "cluster") -> DataFrame:
    """The person dimension: one row per (cluster, email), smallest id kept.

    Rows group by ``(cluster_id, email)`` with NULL equal to NULL, so rows with
    neither a cluster nor an email collapse to one. ``age`` is completed years
    at the ``as_of`` date in UTC.
    """
    ts = timestamp_lit(as_of)
    projected = staged.select(
        F.col("unique_id").alias("person_id"), "first_name", "surname",
        full_name("first_name", "surname").alias("full_name"),
        "dob",
        age_in_years("dob", utc_date(ts)).alias("age"),
        "city", "email",
        F.col(cluster_col).cast("bigint").alias("cluster_id"),
        "loaded_at", ts.alias("created_at"), ts.alias("updated_at"))
    return first_per_key(projected, ["cluster_id", "email"], ["person_id"])
