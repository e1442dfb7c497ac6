"""Keeping one row per key, and numbering rows in order, without hot tasks.

``first_per_key`` is an aggregation, so Spark combines rows map-side before the
shuffle: a key holding a third of all rows costs one partial row per input
partition, not a third of the data in one task.

``running_total`` sums a value in order within groups, and ``rank_in_order``
numbers rows 1, 2, ... with it. Rows are range-partitioned on (group, order), so
a group of any size is spread over as many tasks as it needs. Each row gets the
sum inside its own range plus the group's sums of all earlier ranges; only that
small table (one row per group and range) is joined back. The ranges are written
once to the shared checkpoint folder, so both sides see the same layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from mirrorfold.session import materialize


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_per_key(df: DataFrame, keys: list[str], order: list[str | Column],
                  columns: list[str] | None = None) -> DataFrame:
    """Keep, for each key, the row that sorts first by ``order``, with ``columns`` (default: all).

    NULL keys form one group, as in ``GROUP BY``. ``order`` should break all
    ties (end it with a unique column) so the survivor is deterministic.
    """
    columns = columns or df.columns
    payload = [c for c in columns if c not in keys]
    if not payload:
        return df.select(*keys).distinct()
    row = F.struct(*[F.col(c) for c in payload])
    ordering = F.struct(*_as_cols(order))
    return (df.groupBy(*keys)
            .agg(F.min_by(row, ordering).alias("_first"))
            .select(*keys, *[F.col(f"_first.`{c}`").alias(c) for c in payload])
            .select(*columns))


def _in_ranges(df: DataFrame, value: Column, order: list[str], groups: list[str],
               num_partitions: int | None) -> DataFrame:
    """``df`` with ``_value`` and the number ``_part`` of its range of (groups, order), written once."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.withColumn("_value", value).repartitionByRange(n, *groups, *order)
                       .withColumn("_part", F.spark_partition_id()), "ranges")


def _with_range_facts(rows: DataFrame, facts: DataFrame, groups: list[str]) -> DataFrame:
    """Join one row per group and range; NULL group values match each other."""
    facts = facts.withColumnsRenamed({"_part": "_p", **{g: f"_g{i}" for i, g in enumerate(groups)}})
    same = F.col("_part") == F.col("_p")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return rows.join(facts, on=same)


def running_total(df: DataFrame, value: str | Column, order: list[str],
                  groups: list[str] | None = None, name: str = "total",
                  num_partitions: int | None = None, fold=F.sum,
                  merge=lambda earlier, within: F.coalesce(earlier, F.lit(0)) + within) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and including each row, in ``order``.

    ``order`` must be unique within a group of ``groups``. NULL group values
    form one group. Another ``fold`` than the sum needs a ``merge`` that
    combines its values of all earlier ranges and of the row's own.
    """
    groups = list(groups or [])
    ranged = _in_ranges(df, value if isinstance(value, Column) else F.col(value), order, groups, num_partitions)
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(*groups, "_part").agg(fold("_value").alias("_sum"))
               .select(*groups, "_part", fold("_sum").over(before).alias("_offset")))
    within = (Window.partitionBy("_part", *groups).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_with_range_facts(ranged.withColumn("_within", fold("_value").over(within)), offsets, groups)
            .select(*df.columns, merge(F.col("_offset"), F.col("_within")).alias(name)))


def next_in_order(df: DataFrame, value: Column, order: list[str], groups: list[str], name: str = "next",
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: ``value`` (never NULL) of the group's following row in ``order``; NULL on its last."""
    ranged = _in_ranges(df, value, order, groups, num_partitions)
    firsts = (ranged.groupBy(*groups, "_part").agg(F.min_by("_value", F.struct(*order)).alias("_first"))
              .select(*groups, "_part", F.lead("_first").over(Window.partitionBy(*groups).orderBy("_part")).alias("_after")))
    following = F.lead("_value").over(Window.partitionBy("_part", *groups).orderBy(*order))
    return (_with_range_facts(ranged.withColumn("_following", following), firsts, groups)
            .select(*df.columns, F.coalesce("_following", "_after").alias(name)))


def rank_in_order(df: DataFrame, order: list[str], groups: list[str] | None = None,
                  name: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` within each group of ``groups``.

    ``order`` must be a total order within a group (unique), which makes the
    numbering deterministic and safe to recompute after a lost task.
    """
    ranked = running_total(df, F.lit(1), order, groups, name, num_partitions)
    return ranked.withColumn(name, F.col(name).cast("int"))
