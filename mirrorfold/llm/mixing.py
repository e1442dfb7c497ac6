"""Mix sources to target weights by Poisson replication.

A source with n of N documents and target weight w should be repeated at the rate
``N * w / n``. Each document gets a Poisson number of copies with that mean: a
uniform value hashed from the seed and its id is looked up in the source's
cumulative distribution. Rows decide for themselves, so no counts pass between
tasks and a rerun gives the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorfold.session import materialize

#: Largest mean looked up at once; a larger rate is the sum of several draws.
MAX_MEAN = 32.0


def _uniform(*parts: Column) -> Column:
    """A value in [0, 1) hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _cumulative(mean: Column) -> Column:
    """P(X <= k) of a Poisson variable for k = 0, 1, ... far beyond ``MAX_MEAN``."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("below"))
    terms = F.aggregate(F.sequence(F.lit(1), F.lit(int(4 * MAX_MEAN))), start, lambda a, k: F.struct(
        (a["p"] * mean / k).alias("p"),
        F.concat(a["below"], F.array(F.element_at(a["below"], -1) + a["p"] * mean / k)).alias("below")))
    return terms["below"]


def repetition_rates(docs: DataFrame, by: str = "source", weights: dict[str, float] | None = None,
                     power: float = 0.7) -> DataFrame:
    """Per value of ``by``: ``docs, weight, rate``. NULL is a source of its own.

    ``weights`` gives target shares of the output (scaled to sum to 1; sources
    not named get none). Without it, a source's share follows its size to
    ``power``, which evens out large and small sources.
    """
    sizes = docs.groupBy(F.col(by).alias("mixed")).agg(F.count("*").alias("docs"))
    if weights is None:
        wanted = F.pow("docs", F.lit(power))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        wanted = F.coalesce(F.try_element_at(given, F.col("mixed")), F.lit(0.0))
    sizes = sizes.withColumn("wanted", wanted.cast("double"))
    every = Window.partitionBy()  # one row per source
    share = F.coalesce(F.try_divide("wanted", F.sum("wanted").over(every)), F.lit(0.0))
    return (sizes.withColumn("weight", share)
            .select("mixed", "docs", "weight", (F.sum("docs").over(every) * F.col("weight") / F.col("docs")).alias("rate")))


def mix_sources(docs: DataFrame, by: str = "source", weights: dict[str, float] | None = None,
                power: float = 0.7, seed: int = 0) -> DataFrame:
    """Replicate documents towards target weights and shuffle them globally.

    Returns the columns of ``docs``, one row per copy, in random order. About as
    many rows come out as went in. A source whose rate is 1 loses about 37 % of
    its documents and repeats others; that is the Poisson distribution. Repeated
    rows get the same number of copies. Rows with a NULL ``doc_id`` share one
    draw per text.
    """
    names = docs.columns
    rates = repetition_rates(docs, by, weights, power)
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / MAX_MEAN)).cast("int")
    rates = materialize(rates.select("mixed", draws.alias("draws"), _cumulative(F.col("rate") / draws).alias("below")), "rates")
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(f"`{by}`").alias("by"),
                      F.xxhash64(F.lit(seed), F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text"))).alias("key"))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda n, i: n + F.size(
        F.filter("below", lambda p: p <= _uniform(F.col("key"), i))))
    counted = row.join(rates, on=F.col("by").eqNullSafe(F.col("mixed"))).select("row", "key", copies.alias("copies"))
    return (counted.where("copies > 0").select("row", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .withColumn("order", F.xxhash64(F.lit(seed + 1), "key", "copy"))
            .repartition("order").sortWithinPartitions("order", "copy")
            .select(*[F.col(f"row.`{c}`").alias(c) for c in names]))
