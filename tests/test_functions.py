"""Column functions: similarity, log positions, text cleaning, dates, CSV round trips."""

from __future__ import annotations

import datetime as dt
import hashlib
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from mirrorfold.functions.lsn import format_lsn, parse_lsn
from mirrorfold.functions.similarity import jaro, jaro_winkler, one_edit_apart, scorer
from mirrorfold.functions.text import age_in_years, blank_to_null, full_name, iso_date, normalize_text
from mirrorfold.sources.egress_files import file_facts
from mirrorfold.sources.files import export_csv, read_csv_exact


@pytest.mark.parametrize("a,b,j,jw", [
    ("martha", "marhta", 0.944444, 0.961111),
    ("dixon", "dicksonx", 0.766667, 0.813333),
    ("dwayne", "duane", 0.822222, 0.840000),
    ("abcxxxxx", "abcyyyyy", 0.583333, 0.583333),
])
def test_jaro_published_values(a, b, j, jw):
    assert round(jaro(a, b), 6) == j
    assert round(jaro_winkler(a, b), 6) == jw


def test_jaro_edge_cases():
    assert jaro("", "") == 0.0
    assert jaro("a", "") == 0.0
    assert jaro("abc", "abc") == 1.0
    assert jaro("abc", "xyz") == 0.0
    # Code points, not bytes: accented letters count once.
    assert jaro("müller", "muller") == pytest.approx((5 / 6 + 5 / 6 + 1) / 3)
    # No prefix bonus at or below 0.7.
    assert jaro_winkler("ab", "ax") == jaro("ab", "ax")


def test_each_pair_of_values_is_scored_once():
    seen = []

    def similarity(a, b):
        seen.append((a, b))
        return len(a) / len(b)

    score = scorer(similarity)
    first = score(pd.Series(["ann", "ann", None, "bo"]), pd.Series(["anna", "anna", "x", None]))
    second = score(pd.Series(["ann", "anna"]), pd.Series(["anna", "ann"]))
    assert first[:2].tolist() == [0.75, 0.75] and first[2:].isna().all()
    assert second.tolist() == [0.75, round(4 / 3, 9)]
    assert seen == [("ann", "anna"), ("anna", "ann")]


def test_files_read_whole_and_in_blocks_have_the_same_checksum(spark, scratch_dir):
    contents = {"small.txt": b"abc", "batch=2025-01-01 10%3A05.csv.gz": bytes(range(256)) * 40,
                "m\u00fcller #1.csv.gz": b"\x1f\x8b" + b"not really gzip" * 500}
    for name, content in contents.items():
        (Path(scratch_dir) / name).write_bytes(content)
    want = {(len(c), hashlib.sha256(c).hexdigest()) for c in contents.values()}
    whole = file_facts(spark, scratch_dir, "*").collect()
    blocks = file_facts(spark, scratch_dir, "*", whole_bytes=3, block_bytes=1000).collect()
    assert sorted(whole) == sorted(blocks) and len(blocks) == len(contents)
    assert {(r["size_bytes"], r["sha256"]) for r in blocks} == want


def test_parse_lsn_orders_numerically(spark):
    rows = [("0/F",), ("0/A0",), ("1/0",), ("FFFFFFFF/FFFFFFFF",), ("7FFFFFFF/FFFFFFFF",), ("0/a0",),
            ("bad",), ("1/2/3",), (None,), ("",), ("123456789/0",)]
    df = spark.createDataFrame(rows, "t string").select("t", parse_lsn("t").alias("v"))
    got = {r.t: r.v for r in df.collect()}
    assert got["0/F"] == 15 and got["0/A0"] == 160 and got["0/a0"] == 160
    assert got["1/0"] == 2 ** 32
    assert got["7FFFFFFF/FFFFFFFF"] == 2 ** 63 - 1
    assert got["FFFFFFFF/FFFFFFFF"] is None
    assert got["bad"] is None and got["1/2/3"] is None and got[""] is None and got[None] is None
    assert got["123456789/0"] is None
    back = spark.createDataFrame([(160,), (2 ** 32 + 10,)], "v long").select(format_lsn("v").alias("t")).collect()
    assert [r.t for r in back] == ["0/A0", "1/A"]


def test_text_cleaning(spark):
    rows = [(" \tAnn ",), ("   ",), ("",), (None,), ("A  B",)]
    df = spark.createDataFrame(rows, "s string").select(
        "s", blank_to_null("s").alias("b"), normalize_text("s").alias("n"))
    got = [(r.b, r.n) for r in df.collect()]
    assert got == [("Ann", "\tann "), (None, ""), (None, ""), (None, None), ("A  B", "a  b")]


def test_full_name_treats_null_as_empty(spark):
    df = spark.createDataFrame([("ann", None), (None, "lee"), (None, None), ("ann", "lee")], "f string, s string")
    assert [r[0] for r in df.select(full_name("f", "s")).collect()] == ["ann ", " lee", " ", "ann lee"]


def test_age_and_iso_dates(spark):
    rows = [("2000-02-29",), ("1987-02-30",), ("0000-00-00",), ("1990-1-1",), ("2030-01-01",), ("1990-03-10",)]
    df = spark.createDataFrame(rows, "t string").select("t", iso_date("t").alias("d"))
    df = df.select("t", "d", age_in_years("d", F.lit(dt.date(2001, 2, 28))).alias("a"),
                   age_in_years("d", F.lit(dt.date(2025, 3, 10))).alias("b"))
    got = {r.t: (r.d, r.a, r.b) for r in df.collect()}
    assert got["2000-02-29"] == (dt.date(2000, 2, 29), 0, 25)
    assert got["1987-02-30"][0] is None and got["0000-00-00"][0] is None and got["1990-1-1"][0] is None
    assert got["2030-01-01"][1] == -28 and got["2030-01-01"][2] == -4
    assert got["1990-03-10"][2] == 35


def test_one_edit_apart(spark):
    rows = [("1990-01-02", "1990-01-03", True), ("1990-01-02", "1990-10-02", True),
            ("1990-01-02", "1990-01-02", False), ("1990-01-02", "1991-02-02", False),
            ("abc", "abcd", True), ("abc", "bac", True), ("abc", "cba", False)]
    df = spark.createDataFrame(rows, "a string, b string, want boolean")
    for r in df.select("want", one_edit_apart(F.col("a"), F.col("b")).alias("got")).collect():
        assert r.got == r.want


def test_csv_round_trip_keeps_null_empty_and_specials(spark, scratch_dir):
    # Made-up values that stress CSV quoting.
    rows = [("1", None), ("2", ""), ("3", ' a "quoted", b \n next\t '), ("4", "\\N"), ("5", "  "),
            ("6", '""'), ("7", "x\r\ny"), ("8", "comma, here")]
    df = spark.createDataFrame(rows, "k string, v string")
    path = f"{scratch_dir}/csv"
    export_csv(df.coalesce(2), path, compression="gzip")
    back = {r.k: r.v for r in read_csv_exact(spark, path, ["k", "v"]).collect()}
    assert back == dict(rows)
