"""Data-quality checks: profiles, declared column tests, contracts, layer counts.

Every check is one aggregation pass (partial aggregation map-side) that returns
a small result frame; nothing row-level is collected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is NULL; the test passes when there are none."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-NULL keys that occur in more than one row, with their row count."""
    key_present = F.lit(True)
    for c in cols:
        key_present = key_present & F.col(c).isNotNull()
    return (df.where(key_present).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def column_tests(model: str, df: DataFrame, col: str) -> DataFrame:
    """The ``not_null`` and ``unique`` tests of one column, as two result rows.

    ``not_null`` failures are rows with a NULL value; ``unique`` failures are
    distinct non-NULL values that occur in more than one row.
    """
    per_value = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    res = per_value.agg(
        F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count_if(F.col(col).isNotNull() & (F.col("n") > 1)).alias("repeats"))
    return res.select(F.inline(F.array(
        F.struct(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                 F.lit("not_null").alias("test"), F.col("nulls").cast("bigint").alias("failures")),
        F.struct(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                 F.lit("unique").alias("test"), F.col("repeats").cast("bigint").alias("failures"))))) \
        .withColumn("passed", F.col("failures") == 0)


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: position, Spark type name, rows, NULLs and exact distinct values.

    One aggregation computes every count; ``stack`` then turns the single wide
    row into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}"))
        aggs.append(F.count_distinct(F.col(f"`{c}`")).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(table_name).alias("table_name"), F.lit(i + 1).alias("position"),
                     F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                     F.col("_rows").alias("row_count"), F.col(f"_n{i}").alias("null_count"),
                     F.col(f"_d{i}").alias("distinct_count"))
            for i, c in enumerate(df.columns)]
    return wide.select(F.inline(F.array(*rows)))


@dataclass(frozen=True)
class Contract:
    """Declared rules of a table: key, NOT NULL columns and maximum lengths."""

    key: str | None = None
    not_null: tuple[str, ...] = ()
    max_length: dict = field(default_factory=dict)
    extra: dict = field(default_factory=dict)


def check_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Count the rows that break each rule; one row per rule, 0 when clean.

    Rules are ``{key}_null`` and ``{key}_duplicate`` (non-NULL rows minus
    distinct non-NULL keys), ``{col}_null``, ``{col}_too_long`` (Unicode
    characters of the value as given) and any extra named conditions.
    """
    rules: list[tuple[str, Column]] = []
    aggs = []
    if contract.key:
        k = F.col(contract.key)
        aggs += [F.count_if(k.isNull()).alias(f"{contract.key}_null"),
                 (F.count(k) - F.count_distinct(k)).alias(f"{contract.key}_duplicate")]
        rules += [(f"{contract.key}_null", None), (f"{contract.key}_duplicate", None)]
    for c in contract.not_null:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}_null"))
        rules.append((f"{c}_null", None))
    for c, n in contract.max_length.items():
        aggs.append(F.count_if(F.char_length(F.col(c)) > n).alias(f"{c}_too_long"))
        rules.append((f"{c}_too_long", None))
    for name, cond in contract.extra.items():
        aggs.append(F.count_if(cond).alias(name))
        rules.append((name, None))
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("violations"))
        for name, _ in rules])))


def layer_counts(layers: list[tuple[str, DataFrame]]) -> DataFrame:
    """Rows per layer, one row each, in the given order (step 1, 2, ...)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(i + 1).alias("step"), F.lit(name).alias("layer"), "row_count")
             for i, (name, df) in enumerate(layers)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_layers(counts: DataFrame) -> DataFrame:
    """Pass/fail per layer plus an ``all`` status row.

    A layer passes when it holds rows. If the first (raw) layer is empty the
    run stops there: later layers are reported as not passed.
    """
    first_ok = F.max(F.when(F.col("step") == 1, F.col("row_count") > 0)).over(
        Window.partitionBy())
    per_layer = counts.withColumn(
        "passed", (F.col("row_count") > 0) & ((F.col("step") == 1) | F.coalesce(first_ok, F.lit(False))))
    status = per_layer.agg(
        (F.max("step") + 1).alias("step"), F.lit("all").alias("layer"),
        F.lit(None).cast("bigint").alias("row_count"),
        F.coalesce(F.bool_and("passed"), F.lit(False)).alias("passed"))
    return per_layer.select("step", "layer", "row_count", "passed").unionByName(status)


def head_sample(df: DataFrame, n: int, order: list) -> DataFrame:
    """First ``n`` rows in a stated order (a top-k, never an arbitrary sample)."""
    return df.orderBy(*order).limit(n)
