"""Rows rebuilt through column changes, against a row-by-row replay of the log."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F
from mirrorfold.functions.json import json_texts
from mirrorfold.operators.evolution import evolved_rows

LOG = "lsn long, table_name string, change_type string, data string, old_data string"


def as_text(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False) if isinstance(value, (list, dict, bool)) else value


def test_json_values_keep_their_text(spark):
    # Made-up row images: numbers beside strings that hold digits, quotes and backslashes.
    text = r'{"a": 1.50, "b 2": "3.10 \"4\" \\", "c": [1.0, "5", {"d": -2e10}], "e": null, "f": true, "g": 12345678901234567890.10, "h": ""}'
    frame = spark.createDataFrame([(text,), (None,), ("no json",)], "t string").select(F.inline(json_texts(F.col("t"))))
    assert [tuple(r) for r in frame.collect()] == [
        ("a", "1.50"), ("b 2", '3.10 "4" \\'), ("c", '[1.0,"5",{"d":-2e10}]'), ("e", None), ("f", "true"), ("g", "12345678901234567890.10"), ("h", "")]


def read(text):
    return None if text is None else json.loads(text, parse_int=str, parse_float=str)


def test_renamed_dropped_and_returning_columns(spark):
    # A made-up log: a key column is renamed, and a dropped column comes back under its old name.
    log = [("insert", '{"k":1,"part":"a","x":"old","y":1.50}', None), ("insert", '{"k":2,"part":"a","x":"stays","y":2}', None),
           ("ddl", "ALTER TABLE s.t RENAME k TO id, RENAME y TO x2", None), ("ddl", "ALTER TABLE s.t DROP x", None),
           ("update", '{"id":2,"part":"A","x2":[1.0, " , "]}', '{"id":2,"part":"a"}'), ("ddl", "ALTER TABLE s.t ADD x text, ADD z json", None),
           ("insert", '{"id":3,"part":"b","x":"new","x2":true,"z":["a b", {"c": 1}],"k":9}', None), ("insert", '{"id":4,"x":"no key"}', None),
           ("delete", None, '{"id":9,"part":"b"}'), ("delete", None, '{"id":3,"part":"b"}'), ("insert", '{"id":3,"part":"b","z":["a b", 1]}', None)]
    changes = spark.createDataFrame([(i, "s.t", *c) for i, c in enumerate(log) if c[0] != "ddl"], LOG)
    ddl = spark.createDataFrame([(i, "s.t", c[1]) for i, c in enumerate(log) if c[0] == "ddl"], "lsn long, target_table string, ddl_command string")
    schemas = spark.createDataFrame([("s.t", ["k", "part", "x", "y"], ["int", "text", "text", "int"], ["k", "part"]), ("s.u", ["a"], ["int"], [])],
                                    "table_name string, column_names array<string>, column_types array<string>, key_columns array<string>")
    got = {}
    for r in evolved_rows(changes, schemas, ddl).collect():
        got.setdefault(tuple(r.row_key), {})[r.column_name] = r.value
    assert got == {("1", "a"): {"id": "1", "part": "a", "x2": "1.50", "x": None, "z": None},
                   ("2", "A"): {"id": "2", "part": "A", "x2": '[1.0," , "]', "x": None, "z": None},
                   ("3", "b"): {"id": "3", "part": "b", "x2": None, "x": None, "z": '["a b",1]'}}
