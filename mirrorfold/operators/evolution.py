"""Current rows of tables whose columns were added, renamed, retyped and dropped over time.

A column keeps its identity through renames and loses it when it is dropped, so a
column added again under an old name starts empty. Per table, the log's schema
changes are worked out once into a few layouts: from which log position on it holds,
what the key columns were called then, and under which name each of today's columns
was stored. Changes only look their layout up, so the data itself is read in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorfold.functions.ddl import apply_actions, column_actions
from mirrorfold.functions.json import json_texts
from mirrorfold.operators.changes import latest_state
from mirrorfold.session import materialize

_LAYOUT = pa.list_(pa.struct([
    ("after", pa.int64()), ("keys", pa.list_(pa.string())),
    ("columns", pa.list_(pa.struct([("name", pa.string()), ("stored_as", pa.string())])))]))
_LAYOUT_TYPE = ("array<struct<after: long, keys: array<string>, "
                "columns: array<struct<name: string, stored_as: string>>>>")


def layouts(names: list[str], keys: list[str], commands: list[tuple[int, str]]) -> list[dict]:
    """The table's layouts in log order; a layout holds for changes ``after`` its log position.

    ``commands`` are the table's DDL as ``(lsn, text)`` in log order. Raises
    ``ValueError`` on a column change that cannot be read.
    """
    fresh = count()
    columns = [(name, next(fresh)) for name in names]
    key_ids = [dict(columns).get(k) for k in keys]
    history = [(-1, columns)]
    for lsn, text in commands:
        actions = [a for a in column_actions(text or "") if a[0] != "retype"]
        columns = apply_actions(columns, actions, lambda _: next(fresh))
        if columns != history[-1][1]:
            history.append((lsn, columns))
    out = []
    for lsn, then in history:
        called = {identity: name for name, identity in then}
        out.append({"after": lsn, "keys": [called.get(i) for i in key_ids],
                    "columns": [{"name": n, "stored_as": called.get(i)} for n, i in columns]})
    return out


def table_layouts(schemas: DataFrame, ddl: DataFrame) -> DataFrame:
    """``table_name, layouts`` of every table with a key; see :func:`layouts`.

    ``schemas`` holds each table's columns and key columns before the first
    change, ``ddl`` the captured commands with their ``target_table``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [layouts(t["column_names"], t["key_columns"],
                             [(c["lsn"], c["ddl_command"]) for c in t["commands"] or []]) for t in batch.to_pylist()]
            yield pa.record_batch({"table_name": batch.column("table_name"), "layouts": pa.array(found, _LAYOUT)})

    commands = ddl.groupBy(F.col("target_table").alias("table_name")).agg(
        F.array_sort(F.collect_list(F.struct("lsn", "ddl_command"))).alias("commands"))
    keyed = schemas.where(F.size("key_columns") > 0).select("table_name", "column_names", "key_columns")
    return keyed.join(commands, on="table_name", how="left").mapInArrow(run, f"table_name string, layouts {_LAYOUT_TYPE}")


def _value(fields: Column, name: Column) -> Column:
    """The text of a field; NULL if it is absent or NULL. The last one counts if it repeats."""
    return F.try_element_at(F.filter(fields, lambda f: f["key"] == name), F.lit(-1))["value"]


def _key(image: str) -> Column:
    return F.transform("keys", lambda name: _value(F.col(image), name))


def _layout_at(lsn: str) -> Column:
    return F.element_at(F.filter("layouts", lambda v: v["after"] < F.col(lsn)), -1)


def evolved_rows(changes: DataFrame, schemas: DataFrame, ddl: DataFrame) -> DataFrame:
    """Return ``table_name, row_key, column_name, value``: live rows, one row per column of the newest schema.

    ``changes`` holds one row per LSN. A row is known by all its key columns, whose
    values ``row_key`` lists as text. Writes that lack a part of the key and deletes
    of absent rows do nothing. A value follows its column through renames. It is
    NULL if the row was last written before the column was added. Arrays are given as
    JSON without white space between their parts.
    """
    tables = materialize(table_layouts(schemas, ddl), "layouts")  # a row per table, of a size that the join knows
    images = changes.join(tables, on="table_name").select(
        "table_name", "lsn", "change_type", "data", _layout_at("lsn")["keys"].alias("keys"),
        json_texts(F.col("data")).alias("new"), json_texts(F.col("old_data")).alias("old"))
    keys = images.select("table_name", "lsn", "change_type", "data",
                         _key("new").alias("new"), _key("old").alias("old"))
    written = F.col("change_type").isin("insert", "update") & F.forall("new", lambda v: v.isNotNull())
    gone = (F.forall("old", lambda v: v.isNotNull())
            & ((F.col("change_type") == "delete") | (F.col("change_type") == "update") & ~F.col("new").eqNullSafe(F.col("old"))))
    events = F.filter(F.array(
        F.when(written, F.struct(F.col("new").alias("row_key"), F.lit("set").alias("kind"), F.col("data").alias("payload"))),
        F.when(gone, F.struct(F.col("old").alias("row_key"), F.lit("remove").alias("kind"), F.lit(None).cast("string").alias("payload")))),
        lambda e: e.isNotNull())
    live = latest_state(keys.select("table_name", "lsn", F.inline(events)), ("table_name", "row_key"))
    cells = live.join(tables, on="table_name").select(
        "table_name", "row_key", json_texts(F.col("payload")).alias("fields"), F.inline(_layout_at("lsn")["columns"]))
    return cells.select("table_name", "row_key", F.col("name").alias("column_name"),
                        _value(F.col("fields"), F.col("stored_as")).alias("value"))
