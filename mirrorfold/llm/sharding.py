"""Shards of nearly equal bytes whose documents have similar metadata.

A k-d tree over metadata: every node is split along the dimension in which its
documents spread widest, at the weighted median of their bytes, until each leaf
holds one shard's share. The median is exact: running sums of bytes in order of
the dimension say on which side each document falls, and those sums are built
from range-partitioned rows, so no node is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorfold.operators.ranking import rank_in_order, running_total
from mirrorfold.session import materialize

#: Bytes a document takes beside its text.
OVERHEAD = 8


def kd_shards(docs: DataFrame, shards: int, dimensions: tuple[str, ...] = ("source", "lang", "doc_id")) -> DataFrame:
    """Put every document in one of ``shards`` shards.

    Returns ``doc_id, size, text_crc32, shard, slot`` for each input row: UTF-8
    bytes plus 8, the text's CRC-32, the shard from 0 and the place in it, from 0
    without gaps. Text dimensions are compared by hash, NULL counts as the
    lowest value, and ties in a dimension are split by ``doc_id``. NULL texts
    have no bytes. Shards differ by about one document's bytes.
    """
    axes = []
    for c in dimensions:
        text = dict(docs.dtypes)[c] == "string"
        axes.append(F.coalesce((F.crc32(F.encode(c, "utf-8")) if text else F.col(c)).cast("double"), F.lit(-1.0)))
    body = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(body) + OVERHEAD).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        *[a.alias(f"x{i}") for i, a in enumerate(axes)], F.lit(0).alias("first"), F.lit(shards).alias("leaves")), "sizes")
    xs = [f"x{i}" for i in range(len(axes))]
    reach = rows.agg(*[(F.max(x) - F.min(x)).alias(x) for x in xs]).first()
    reach = {x: reach[x] or 1.0 for x in xs}

    leaves = shards
    while leaves > 1:
        spread = F.array(*[((F.max(x) - F.min(x)) / reach[x]) for x in xs])
        nodes = (rows.groupBy("first").agg(F.sum("size").alias("bytes"), spread.alias("spread"))
                 .select("first", "bytes", F.array_position("spread", F.array_max("spread")).cast("int").alias("axis")))
        # At most one row per shard.
        placed = rows.join(F.broadcast(nodes), on="first").withColumn("at", F.element_at(F.array(*xs), F.col("axis")))
        summed = running_total(placed, "size", ["at", "doc_id", "text_crc32", "size"], ["first"], "upto")
        left = F.floor(F.col("leaves") / 2).cast("int")
        is_left = (F.col("upto") - F.col("size") / 2) * F.col("leaves") < F.col("bytes") * left
        rows = materialize(summed.select(
            "doc_id", "size", "text_crc32", *xs,
            F.when(is_left, F.col("first")).otherwise(F.col("first") + left).alias("first"),
            F.greatest(F.lit(1), F.when(is_left, left).otherwise(F.col("leaves") - left)).alias("leaves")), "nodes")
        leaves = -(-leaves // 2)
    rows = rows.select("doc_id", "size", "text_crc32", F.col("first").alias("shard"))
    slots = rank_in_order(rows, ["doc_id", "text_crc32", "size"], ["shard"], "slot")
    return slots.withColumn("slot", F.col("slot").cast("long") - 1)
