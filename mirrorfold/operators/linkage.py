"""Fellegi-Sunter record linkage on Spark: block, compare, train, score.

The model (Fellegi and Sunter, 1969) scores a record pair by how much more
likely its comparison levels are among true matches (``m``) than among
non-matches (``u``). Work is split as follows:

* blocking joins records on exact rule values, one equi-join per rule, with
  large blocks salted so that a block holding a third of all records is spread
  over many tasks while every pair is still produced exactly once;
* comparison levels are JVM expressions, with the two fuzzy measures computed
  by one Arrow-batched UDF per pair;
* training reduces the blocked pairs to a histogram of level patterns
  (bounded by the product of level counts, a few thousand rows) and runs
  expectation-maximisation on that histogram only;
* scoring inlines the trained parameters as literals, so it is one projection.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field
from itertools import chain, combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorfold.functions.similarity import one_edit_apart, pair_similarity
from mirrorfold.functions.strangers import possible_pairs
from mirrorfold.functions.text import blank_to_null, iso_date
from mirrorfold.operators.ranking import first_per_key
from mirrorfold.sources.tables import FILE_PATH, ROW_INDEX

ID = "unique_id"
LINK_COLUMNS = ["first_name", "surname", "dob", "city", "email"]

#: Blocking rules in priority order: a pair is labelled with the first rule
#: (its ``match_key``) whose columns it agrees on exactly.
BLOCKING_RULES = [("first_name", "surname"), ("surname", "dob"), ("email",), ("first_name", "city")]

#: The rule whose blocks grow with the square of the records, and the columns that spare most of its pairs a comparison.
COMMON_RULE = ("first_name", "city")
EVIDENCE = ["common_weight", "surname_letters", "birth_parts"]

#: Highest comparison level of each column; ``-1`` is NULL or invalid, ``0`` no agreement.
MAX_LEVEL = {"first_name": 3, "surname": 3, "dob": 5, "city": 1, "email": 4}
#: Columns whose exact level is adjusted by the frequency of the shared value.
TF_COLUMNS = ["first_name", "surname", "city"]

#: Training sessions: the rule a session blocks on, in order.
TRAINING_RULES = [("first_name", "dob"), ("email",)]
#: Share of true matches the prior's rule is assumed to find.
PRIOR_RULE = ("first_name", "surname")
PRIOR_RECALL = 0.7

#: EM settings: rounds, convergence tolerance and the floor of m and u.
EM_MAX_ROUNDS = 25
EM_TOLERANCE = 1e-4
PROBABILITY_FLOOR = 1e-6
#: Initial m of a column's exact level; other levels share the rest evenly.
M_START_EXACT = 0.95

#: Block size above which a block is split across several tasks.
SALT_BLOCK_ROWS = 1000
#: Tasks per core that make and compare pairs.
TASKS_PER_CORE = 8


def rule_name(rule) -> str:
    return ",".join(rule)


# --------------------------------------------------------------------------- records

def linkage_records(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Records to match: non-NULL id, first row per id in file order.

    Every text value (``dob`` too) loses edge white space and blanks become
    NULL; case is kept. ``extra`` columns (such as a label) pass through.
    """
    extra = list(extra or [])
    cleaned = raw.where(F.col(ID).isNotNull()).select(
        ID, *[blank_to_null(c).alias(c) for c in LINK_COLUMNS], *extra, FILE_PATH, ROW_INDEX)
    first = first_per_key(cleaned, [ID], [FILE_PATH, ROW_INDEX])
    return first.drop(FILE_PATH, ROW_INDEX)


# --------------------------------------------------------------------------- blocking

def _both_present(rule, side: str = "") -> Column:
    cond = F.lit(True)
    for c in rule:
        cond = cond & F.col(f"{c}{side}").isNotNull()
    return cond


def _agree(rule) -> Column:
    """Both sides non-NULL and equal on every column of ``rule`` (never NULL)."""
    cond = F.lit(True)
    for c in rule:
        cond = cond & F.coalesce(F.col(f"{c}_l") == F.col(f"{c}_r"), F.lit(False))
    return cond


def _pairs_in_block() -> Column:
    return F.expr("block_rows * (block_rows - 1) div 2")


def block_sizes(records: DataFrame, rule) -> DataFrame:
    """Records per group of equal rule values (rows with a NULL rule column excluded)."""
    return records.where(_both_present(rule)).groupBy(*rule).agg(F.count(F.lit(1)).alias("block_rows"))


def _pairing_tasks(records: DataFrame) -> int:
    spark = records.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), TASKS_PER_CORE * spark.sparkContext.defaultParallelism)


def _with_fan(keyed: DataFrame, sizes: DataFrame, keys: list[str], salt_rows: int) -> DataFrame:
    """Add ``_fan``, the number of slices that a key's rows are cut into."""
    hot = (sizes.where(F.col("block_rows") > salt_rows)
           .select(*keys, F.ceil(F.col("block_rows") / salt_rows).cast("int").alias("_fan")))
    # At most one row per key and salt_rows records.
    return keyed.join(F.broadcast(hot), on=keys, how="left").withColumn("_fan", F.coalesce("_fan", F.lit(1)))


def _pairs_by_key(keyed: DataFrame, sizes: DataFrame, keys: list[str], columns: list[str], carry: list[str],
                  salt_rows: int) -> DataFrame:
    """Pairs ``{c}_l``, ``{c}_r`` of rows with equal ``keys``, left id below right id, beside the ``carry`` columns.

    A key with more than ``salt_rows`` rows is cut into slices by a hash of the id,
    and every left slice meets every right slice in a cell of its own: no cell
    has more than about ``salt_rows`` squared pairs. Cells are dealt over a fixed
    number of tasks, because adaptive execution would size them by the rows, not by
    the far more numerous pairs; so later steps need no shuffle of the pairs.
    """
    tasks, keyed = _pairing_tasks(keyed), _with_fan(keyed, sizes, keys, salt_rows)
    # Leading the join's keys, a hash spares the sort most comparisons of texts.
    keyed, keys = keyed.withColumn("_hash", F.xxhash64(*keys)), ["_hash", *keys]
    own = F.pmod(F.xxhash64(F.col(ID)), F.col("_fan")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_fan") - 1))
    cell = [*keys, "_slice_l", "_slice_r"]
    left = keyed.select(*[F.col(c).alias(f"{c}_l") for c in columns], *keys,
                        own.alias("_slice_l"), every.alias("_slice_r"))
    right = keyed.select(*[F.col(c).alias(f"{c}_r") for c in columns], *keys, every.alias("_slice_l"), own.alias("_slice_r"))
    return (left.repartition(tasks, *cell).join(right.repartition(tasks, *cell), on=cell)
            .where(F.col(f"{ID}_l") < F.col(f"{ID}_r"))
            .select(*[f"{c}_l" for c in columns], *[f"{c}_r" for c in columns], *carry))


def block_pairs(records: DataFrame, rule, columns: list[str] | None = None,
                salt_rows: int = SALT_BLOCK_ROWS) -> DataFrame:
    """Every unordered pair of distinct records agreeing exactly on ``rule``.

    Output has ``{c}_l`` and ``{c}_r`` for each of ``columns`` (default: all
    record columns), with ``unique_id_l < unique_id_r``. Large blocks are shared
    by many tasks (see :func:`_pairs_by_key`).
    """
    return _pairs_by_key(records.where(_both_present(rule)), block_sizes(records, rule), list(rule),
                         columns or records.columns, [], salt_rows)


def stack_rules(records: DataFrame, rules=BLOCKING_RULES) -> DataFrame:
    """One row per (record, rule it can block on), keyed by ``_rule`` and ``_key``.

    ``_key`` is the array of the rule's values; a record with a NULL in a rule
    column has no row for that rule. Stacking lets every rule share one
    aggregation and one join instead of one of each per rule.
    """
    entries = []
    for k, rule in enumerate(rules):
        entries.append(F.when(_both_present(rule), F.struct(
            F.lit(k).alias("rule"), F.array(*[F.col(c).cast("string") for c in rule]).alias("key"))))
    stacked = records.select("*", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_b"))
    return stacked.select(*records.columns, F.col("_b.rule").alias("_rule"), F.col("_b.key").alias("_key"))


def stacked_block_sizes(stacked: DataFrame) -> DataFrame:
    return stacked.groupBy("_rule", "_key").agg(F.count(F.lit(1)).alias("block_rows"))


def candidate_pairs(records: DataFrame, rules=BLOCKING_RULES,
                    salt_rows: int = SALT_BLOCK_ROWS) -> DataFrame:
    """Pairs agreeing on at least one rule, with ``match_key`` = first such rule.

    All rules run as one equi-join on (rule, rule values) over the stacked
    records (an ``OR`` of rules would become a nested-loop join). A pair that
    also agrees on an earlier rule is dropped inside the join, so each pair
    appears once without a de-duplication shuffle. Large blocks are shared by many
    tasks as in :func:`block_pairs`. Carries both records' columns.
    """
    stacked = stack_rules(records, rules)
    pairs = _pairs_by_key(stacked, stacked_block_sizes(stacked), ["_rule", "_key"], records.columns, ["_rule"], salt_rows)
    first_rule = F.lit(True)
    for j, earlier in enumerate(rules):
        first_rule = first_rule & ((F.col("_rule") <= j) | ~_agree(earlier))
    return pairs.where(first_rule).withColumnRenamed("_rule", "match_key")


def block_links(records: DataFrame, rules=BLOCKING_RULES) -> DataFrame:
    """Edges ``src, dst`` from each record to the smallest id of each of its blocks.

    They connect the same records as all candidate pairs do, with at most one
    edge per record and rule.
    """
    stacked = stack_rules(records, rules).select(ID, "_rule", "_key")
    smallest = stacked.groupBy("_rule", "_key").agg(F.min(ID).alias("dst"))
    return (stacked.join(smallest, on=["_rule", "_key"]).where(F.col(ID) > F.col("dst"))
            .select(F.col(ID).alias("src"), "dst"))


def new_pair_counts(records: DataFrame, rules=BLOCKING_RULES, also: tuple[str, ...] = ()) -> DataFrame:
    """``match_key, new_pairs``: pairs agreeing on a rule and on none before it.

    With ``also``, only pairs that agree on those columns too. Pairs are counted
    from block sizes by inclusion and exclusion: pairs that agree on several
    rules are the blocks of all their columns together. No pair is made.
    """
    terms: Counter = Counter()
    for k, rule in enumerate(rules):
        for size in range(k + 1):
            for earlier in combinations(rules[:k], size):
                terms[k, tuple(sorted({*rule, *also, *chain(*earlier)}))] += (-1) ** size
    columns = sorted({c for _, c in terms})
    signs = records.sparkSession.createDataFrame(
        [(k, columns.index(c), sign) for (k, c), sign in terms.items()], "match_key int, _rule int, sign int")
    pairs = (stacked_block_sizes(stack_rules(records, columns).select("_rule", "_key"))
             .groupBy("_rule").agg(F.sum(_pairs_in_block()).alias("pairs")))
    return (signs.join(pairs, on="_rule", how="left").groupBy("match_key")
            .agg(F.sum(F.col("sign") * F.coalesce("pairs", F.lit(0))).cast("bigint").alias("new_pairs")))


def blocking_rule_counts(records: DataFrame, rules=BLOCKING_RULES) -> DataFrame:
    """Per rule: pairs it makes, pairs new to it, blocks of 2+ records, largest block.

    All counts come from block sizes (``n * (n - 1) / 2`` pairs per block), so
    sizing a rule never makes its pairs; all rules share one aggregation.
    """
    sized = (stacked_block_sizes(stack_rules(records, rules)).groupBy("_rule").agg(
        F.sum(_pairs_in_block()).cast("bigint").alias("pairs"),
        F.count_if(F.col("block_rows") >= 2).alias("blocks"),
        F.max("block_rows").cast("bigint").alias("largest_block")))
    names = records.sparkSession.createDataFrame(
        [(k, rule_name(rule)) for k, rule in enumerate(rules)], "match_key int, rule string")
    return (names.join(sized.withColumnRenamed("_rule", "match_key"), on="match_key", how="left")
            .join(new_pair_counts(records, rules), on="match_key")
            .select("match_key", "rule",
                    F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"), "new_pairs",
                    F.coalesce("blocks", F.lit(0)).cast("bigint").alias("blocks"),
                    "largest_block"))


# --------------------------------------------------------------------------- comparison

def _level(conds: list[tuple[Column, int]], missing: Column) -> Column:
    expr = F.when(missing, F.lit(-1))
    for cond, lvl in conds:
        expr = expr.when(cond, F.lit(lvl))
    return expr.otherwise(F.lit(0)).cast("int")


def with_parts(df: DataFrame, *sides: str) -> DataFrame:
    """Add ``birth_date`` (``dob`` as a date) and ``email_user`` (text before the first '@') where missing.

    On records, they are worked out once per record instead of once per pair.
    """
    parts = {}
    for s in sides or ("",):
        email = F.col(f"email{s}")
        parts[f"birth_date{s}"] = iso_date(f"dob{s}")
        parts[f"email_user{s}"] = F.when(F.instr(email, "@") > 0, F.substring_index(email, "@", 1))
    return df.withColumns({name: part for name, part in parts.items() if name not in df.columns})


def comparison_levels(pairs: DataFrame) -> DataFrame:
    """Add ``gamma_{column}`` for the five compared columns (first level that holds wins).

    first_name: 3 equal, 2 Jaro-Winkler >= 0.9, 1 >= 0.8. surname: 3 equal,
    2 Jaro >= 0.9, 1 >= 0.7. dob (both real YYYY-MM-DD dates, else -1):
    5 equal, 4 one edit or adjacent swap apart, 3/2/1 within 30/365/3652 days.
    city: 1 equal. email: 4 equal, 3 same text before the first '@',
    2 Jaro-Winkler >= 0.88, 1 username Jaro-Winkler >= 0.88.
    """
    def side(c, s):
        return F.col(f"{c}_{s}")

    def user(s):
        return side("email_user", s)

    sim = pair_similarity(side("first_name", "l"), side("first_name", "r"),
                          side("surname", "l"), side("surname", "r"),
                          side("email", "l"), side("email", "r"), user("l"), user("r"))
    with_sim = with_parts(pairs, "_l", "_r").withColumn("_sim", sim)

    def missing(c):
        return side(c, "l").isNull() | side(c, "r").isNull()

    def eq(c):
        return side(c, "l") == side(c, "r")

    d_l, d_r = side("birth_date", "l"), side("birth_date", "r")
    days = F.abs(F.datediff(d_l, d_r))
    return with_sim.select(
        *pairs.columns,
        _level([(eq("first_name"), 3), (F.col("_sim.jw_first_name") >= 0.9, 2),
                (F.col("_sim.jw_first_name") >= 0.8, 1)], missing("first_name")).alias("gamma_first_name"),
        _level([(eq("surname"), 3), (F.col("_sim.jaro_surname") >= 0.9, 2),
                (F.col("_sim.jaro_surname") >= 0.7, 1)], missing("surname")).alias("gamma_surname"),
        _level([(eq("dob"), 5), (one_edit_apart(side("dob", "l"), side("dob", "r")), 4),
                (days <= 30, 3), (days <= 365, 2), (days <= 3652, 1)],
               d_l.isNull() | d_r.isNull()).alias("gamma_dob"),
        _level([(eq("city"), 1)], missing("city")).alias("gamma_city"),
        _level([(eq("email"), 4), (user("l").isNotNull() & (user("l") == user("r")), 3),
                (F.col("_sim.jw_email") >= 0.88, 2), (F.col("_sim.jw_email_user") >= 0.88, 1)],
               missing("email")).alias("gamma_email"),
    )


GAMMAS = [f"gamma_{c}" for c in LINK_COLUMNS]


# --------------------------------------------------------------------------- frequencies

def term_frequencies(records: DataFrame, columns=TF_COLUMNS) -> DataFrame:
    """Per column and distinct non-NULL value: records holding it and its share.

    The per-column totals are single numbers computed first, so the shares are
    a projection of the value counts (no global window or cross join).
    """
    totals = records.agg(*[F.count(c).alias(c) for c in columns]).first()
    parts = []
    for c in columns:
        counts = records.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")) \
            .agg(F.count(F.lit(1)).alias("value_count"))
        parts.append(counts.select(F.lit(c).alias("column_name"), "value", "value_count",
                                   (F.col("value_count") / F.lit(max(totals[c], 1))).alias("tf")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_term_frequencies(records: DataFrame, columns=TF_COLUMNS) -> DataFrame:
    """Add ``tf_{c}`` to each record: the share of records holding its value."""
    totals = records.agg(*[F.count(c).alias(c) for c in columns]).first()
    out = records
    for c in columns:
        counts = records.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        tf = counts.select(c, (F.col("_n") / F.lit(max(totals[c], 1))).alias(f"tf_{c}"))
        out = out.join(tf, on=c, how="left")
    return out.select(*records.columns, *[f"tf_{c}" for c in columns])


# --------------------------------------------------------------------------- prior

def estimate_prior(records: DataFrame, rule=PRIOR_RULE, recall: float = PRIOR_RECALL) -> DataFrame:
    """Chance that two random records match: ``(pairs / recall) / (N (N - 1) / 2)``.

    ``pairs`` counts pairs agreeing on ``rule`` from block sizes. Evaluating the
    result fails the job unless ``0 < prior < 1``.
    """
    n = records.agg(F.count(F.lit(1)).alias("records"), F.lit(None).cast("bigint").alias("pairs"))
    pairs = block_sizes(records, rule).agg(
        F.lit(None).cast("bigint").alias("records"),
        F.coalesce(F.sum(_pairs_in_block()), F.lit(0)).cast("bigint").alias("pairs"))
    both = n.unionByName(pairs).agg(F.max("records").alias("records"), F.max("pairs").alias("pairs"))
    prior = (F.col("pairs") / F.lit(recall)) / (F.col("records") * (F.col("records") - 1) / 2)
    return both.select("records", "pairs",
                       F.when((prior > 0) & (prior < 1), prior)
                       .otherwise(F.raise_error(F.lit("prior match probability is outside (0, 1)")))
                       .cast("double").alias("prior"))


# --------------------------------------------------------------------------- u

def random_pairs(records: DataFrame, target_pairs: int, seed: int = 42) -> DataFrame:
    """About ``target_pairs`` random pairs of distinct records, no cross join.

    Each record draws one of ``S = N^2 / (2 * target)`` slots from a seeded
    hash of its id; pairs are made only within a slot. Slots are random and of
    bounded expected size ``2 * target / N``, so no task receives a data-driven
    hot group, and the pair count stays near ``target`` at any N.
    """
    n = records.count()
    slots = max(1, int(round(n * (n - 1) / 2 / max(1, target_pairs))))
    slotted = records.withColumn("_slot", F.pmod(F.xxhash64(F.lit(seed), F.col(ID)), F.lit(slots)))
    left = slotted.select(*[F.col(c).alias(f"{c}_l") for c in records.columns], "_slot")
    right = slotted.select(*[F.col(c).alias(f"{c}_r") for c in records.columns], "_slot")
    return left.join(right, on="_slot").where(F.col(f"{ID}_l") < F.col(f"{ID}_r")).drop("_slot")


def _levels_frame(records: DataFrame) -> DataFrame:
    rows = [(c, g) for c in LINK_COLUMNS for g in range(MAX_LEVEL[c] + 1)]
    return records.sparkSession.createDataFrame(rows, "column_name string, gamma int")


def level_shares(levelled: DataFrame) -> DataFrame:
    """Per column and level: the share of pairs at that level among non-NULL levels."""
    stacked = levelled.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"gamma_{c}").alias("gamma"))
        for c in LINK_COLUMNS])))
    counts = (stacked.where(F.col("gamma") >= 0).groupBy("column_name", "gamma")
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("column_name")))


def estimate_u(records: DataFrame, target_pairs: int = 300_000, seed: int = 42) -> DataFrame:
    """u per (column, level): how often the level occurs among random pairs.

    The exact-agreement level is computed exactly from value frequencies
    (``sum n_v (n_v - 1) / 2`` over pairs with both values present); the other
    levels come from random pairs and share the remaining probability in the
    proportions the sample shows among non-exact pairs.
    """
    sample = comparison_levels(random_pairs(records, target_pairs, seed))
    shares = level_shares(sample)
    exact_parts = []
    for c in LINK_COLUMNS:
        valid = records.where(iso_date(c).isNotNull()) if c == "dob" else records.where(F.col(c).isNotNull())
        per_value = valid.groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        exact_parts.append(per_value.agg(
            F.sum(F.col("_n") * (F.col("_n") - 1) / 2).alias("same"),
            F.sum("_n").alias("m"))
            .select(F.lit(c).alias("column_name"),
                    F.when(F.col("m") > 1, F.col("same") / (F.col("m") * (F.col("m") - 1) / 2))
                    .otherwise(F.lit(0.0)).alias("u_exact")))
    exact = exact_parts[0]
    for p in exact_parts[1:]:
        exact = exact.unionByName(p)
    top = F.create_map(*[x for c in LINK_COLUMNS for x in (F.lit(c), F.lit(MAX_LEVEL[c]))])
    levels = _levels_frame(records).withColumn("_top", top[F.col("column_name")])
    inexact = (shares.withColumn("_top", top[F.col("column_name")])
               .where(F.col("gamma") < F.col("_top"))
               .withColumn("_cond", F.col("n") / F.sum("n").over(Window.partitionBy("column_name"))))
    joined = (levels.join(F.broadcast(exact), on="column_name", how="left")
              .join(inexact.select("column_name", "gamma", "_cond"), on=["column_name", "gamma"], how="left"))
    u = F.when(F.col("gamma") == F.col("_top"), F.col("u_exact")).otherwise(
        F.coalesce(F.col("_cond"), F.lit(0.0)) * (F.lit(1.0) - F.coalesce(F.col("u_exact"), F.lit(0.0))))
    return joined.select("column_name", "gamma", u.cast("double").alias("u"))


# --------------------------------------------------------------------------- model

@dataclass
class LinkageModel:
    """Trained parameters: the prior and, per column, m and u by level (index = level)."""

    prior: float
    m: dict = field(default_factory=dict)
    u: dict = field(default_factory=dict)

    def weight(self, column: str, level: int) -> float:
        return math.log2(self.m[column][level] / self.u[column][level])

    def as_rows(self) -> list[tuple]:
        return [(c, g, float(self.m[c][g]), float(self.u[c][g]), self.weight(c, g))
                for c in LINK_COLUMNS for g in range(MAX_LEVEL[c] + 1)]


def initial_m() -> dict:
    m = {}
    for c in LINK_COLUMNS:
        top = MAX_LEVEL[c]
        rest = (1.0 - M_START_EXACT) / top
        m[c] = [rest] * top + [M_START_EXACT]
    return m


def u_from_frame(u_rows) -> dict:
    u = {c: [PROBABILITY_FLOOR] * (MAX_LEVEL[c] + 1) for c in LINK_COLUMNS}
    for r in u_rows:
        u[r["column_name"]][r["gamma"]] = max(float(r["u"]), PROBABILITY_FLOOR)
    return u


def pattern_histogram(levelled: DataFrame) -> list[tuple]:
    """Counts of each comparison-level pattern, in order: a few thousand rows at most."""
    rows = levelled.groupBy(*GAMMAS).agg(F.count(F.lit(1)).alias("n")).collect()
    return sorted((tuple(int(r[g]) for g in GAMMAS), int(r["n"])) for r in rows)


def expectation_maximisation(histogram: list[tuple], learn: list[str], m: dict, u: dict,
                             p: float = 0.5, max_rounds: int = EM_MAX_ROUNDS,
                             tol: float = EM_TOLERANCE) -> tuple[dict, float, int]:
    """EM over a level-pattern histogram, learning m of ``learn`` with u fixed.

    E-step: ``r = p*prod(m) / (p*prod(m) + (1-p)*prod(u))`` per pattern over the
    learned columns (NULL levels contribute nothing). M-step: a level's m is its
    share of ``r * count`` among non-NULL levels; p is the weighted mean of r.
    Stops when no parameter moves by ``tol`` or after ``max_rounds``.
    Returns ``(m, p, rounds)``.
    """
    m = {c: list(v) for c, v in m.items()}
    if not histogram:
        return m, p, 0
    idx = [LINK_COLUMNS.index(c) for c in learn]
    g = np.array([h[0] for h in histogram], dtype=np.int64)
    n = np.array([h[1] for h in histogram], dtype=np.float64)
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        log_m = np.zeros(len(n))
        log_u = np.zeros(len(n))
        for c, j in zip(learn, idx):
            lv = g[:, j]
            ok = lv >= 0
            mc = np.array(m[c])
            uc = np.array(u[c])
            log_m[ok] += np.log(mc[lv[ok]])
            log_u[ok] += np.log(uc[lv[ok]])
        a = np.log(p) + log_m
        b = np.log1p(-p) + log_u
        r = 1.0 / (1.0 + np.exp(np.clip(b - a, -700, 700)))
        w = r * n
        delta = 0.0
        new_m = {}
        for c, j in zip(learn, idx):
            lv = g[:, j]
            ok = lv >= 0
            total = w[ok].sum()
            vals = []
            for level in range(MAX_LEVEL[c] + 1):
                share = w[lv == level].sum() / total if total > 0 else m[c][level]
                vals.append(max(share, PROBABILITY_FLOOR))
            delta = max(delta, max(abs(x - y) for x, y in zip(vals, m[c])))
            new_m[c] = vals
        new_p = float(min(max(w.sum() / n.sum(), PROBABILITY_FLOOR), 1 - PROBABILITY_FLOOR))
        delta = max(delta, abs(new_p - p))
        m.update(new_m)
        p = new_p
        if delta < tol:
            break
    return m, p, rounds


# --------------------------------------------------------------------------- scoring

def score_pairs(levelled: DataFrame, model: LinkageModel, min_weight: float | None = -10.0) -> DataFrame:
    """Add Bayes factors, ``match_weight`` and ``match_probability``.

    ``levelled`` carries ``gamma_*`` and the ``tf_{c}_l``/``tf_{c}_r`` columns.
    ``match_weight = log2(p/(1-p)) + sum log2(m/u) + sum log2(u_exact/tf)``,
    the last over exact levels of frequency-adjusted columns, using the larger
    of the two values' frequencies. Parameters are inlined as literals.
    Pairs below ``min_weight`` are dropped (``None`` keeps all).
    """
    prior_w = math.log2(model.prior / (1 - model.prior))
    cols = []
    weight = F.lit(prior_w)
    for c in LINK_COLUMNS:
        g = F.col(f"gamma_{c}")
        factors = F.create_map(*[x for level in range(MAX_LEVEL[c] + 1)
                                 for x in (F.lit(level), F.lit(model.m[c][level] / model.u[c][level]))])
        bf = F.coalesce(factors[g], F.lit(1.0))
        cols.append(bf.alias(f"bf_{c}"))
        weight = weight + F.log2(bf)
        if c in TF_COLUMNS:
            tf = F.greatest(F.col(f"tf_{c}_l"), F.col(f"tf_{c}_r"))
            top = MAX_LEVEL[c]
            adj = F.when((g == top) & tf.isNotNull(),
                         F.lit(model.u[c][top]) / F.greatest(tf, F.lit(PROBABILITY_FLOOR))).otherwise(F.lit(1.0))
            cols.append(adj.alias(f"bf_tf_adj_{c}"))
            weight = weight + F.log2(adj)
    scored = levelled.select("*", *cols).withColumn("match_weight", weight)
    scored = scored.withColumn("match_probability",
                               F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(2.0), -F.col("match_weight"))))
    if min_weight is not None:
        scored = scored.where(F.col("match_weight") >= min_weight)
    return scored


def with_evidence(records: DataFrame, model: LinkageModel) -> DataFrame:
    """Add per record what :func:`may_reach` compares, so that a pair costs a few operations on numbers.

    ``common_weight`` is the weight of agreeing on this first name and city, prior included.
    ``surname_letters`` has one bit for each of 32 classes of characters met once and
    another for those met again, ``birth_parts`` year, month and day in bits of their own.
    ``records`` have the columns of :func:`with_parts` and :func:`with_term_frequencies`.
    """
    weight = F.lit(math.log2(model.prior / (1 - model.prior)))
    for c in COMMON_RULE:
        top = MAX_LEVEL[c]
        weight = weight + F.log2(F.lit(model.m[c][top]) / F.greatest(F.col(f"tf_{c}"), F.lit(PROBABILITY_FLOOR)))
    bit = "shiftleft(1L, ascii(c) % 32)"
    return records.withColumns({
        "common_weight": weight,
        "surname_letters": F.expr(f"aggregate(split(surname, ''), 0L, (seen, c) -> seen | if(seen & {bit} = 0, {bit}, shiftleft({bit}, 32)))"),
        "birth_parts": F.year("birth_date") * 512 + F.month("birth_date") * 32 + F.day("birth_date")})


def may_reach(model: LinkageModel, min_weight: float) -> Column:
    """Whether a candidate pair can reach ``min_weight``, judged without its fuzzy scores.

    Only pairs found by first name and city alone are judged: their blocks grow with the
    square of the records, and most of their pairs are strangers. Every column counts
    with the best level still possible. Jaro never matches letters that only one
    surname has, and dates one edit apart differ in one of year, month and day.
    """
    def side(c: str) -> tuple[Column, Column]:
        return F.col(f"{c}_l"), F.col(f"{c}_r")

    def best(c: str, highest: int) -> Column:
        return F.lit(max(model.weight(c, level) for level in range(highest + 1)))

    (a, b), (n_a, n_b) = side("surname_letters"), [F.length(c) for c in side("surname")]
    shared = F.least(n_a - F.bit_count(a.bitwiseAND(F.bitwise_not(b))), n_b - F.bit_count(b.bitwiseAND(F.bitwise_not(a))))
    both = shared * (n_a + n_b) / (n_a * n_b) + 1e-6  # at most 3 * Jaro - 1
    surname = F.when(both < 1.1, best("surname", 0)).when(both < 1.7, best("surname", 1)).when(both >= 1.7, best("surname", 2))
    parts = F.expr("birth_parts_l ^ birth_parts_r")
    near = (parts < 32) | (parts.bitwiseAND(511) == 0) | ((parts < 512) & (parts.bitwiseAND(31) == 0))
    days = F.abs(F.datediff(*side("birth_date")))
    dob = F.when(parts == 0, best("dob", 5)).when(near | (days <= 30), best("dob", 4)).when(days <= 365, best("dob", 2)) \
        .when(days > 365, best("dob", 1))
    user_l, user_r = side("email_user")
    email = F.when(user_l == user_r, best("email", 3)).otherwise(F.greatest(best("email", 2), F.lit(0.0)))
    weight = F.col("common_weight_l") + F.coalesce(surname, F.lit(0.0)) + F.coalesce(dob, F.lit(0.0)) + email
    return (F.col("match_key") != BLOCKING_RULES.index(COMMON_RULE)) | (weight >= min_weight - 1e-6)


def possible_common_pairs(records: DataFrame, model: LinkageModel, min_weight: float,
                          salt_rows: int = SALT_BLOCK_ROWS) -> DataFrame:
    """Candidate pairs found by first name and city alone, without most of those that cannot reach ``min_weight``.

    The blocks grow with the square of the records, so their pairs are judged on numbers before
    a row is made for any of them. ``records`` come from :func:`with_evidence`; columns are those
    of :func:`candidate_pairs`.
    """
    rule = list(COMMON_RULE)
    sliced = _with_fan(records.where(_both_present(rule)), block_sizes(records, rule), rule, salt_rows).withColumn(
        "_own", F.pmod(F.xxhash64(ID), "_fan").cast("int"))
    # Each slice meets every slice, itself too, in a cell of its own.
    celled = (sliced.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_fan") - 1)))
              .withColumn("_whole", F.col("_own") == F.col("_other"))
              .withColumn("_cell", F.xxhash64(*rule, F.least("_own", "_other"), F.greatest("_own", "_other"))).drop("_fan", "_other"))
    best = {c: [max(model.weight(c, level) for level in range(top + 1)) for top in range(MAX_LEVEL[c] + 1)] for c in LINK_COLUMNS}
    schema = ", ".join(f"`{c}_{s}` {kind}" for s in "lr" for c, kind in records.dtypes)
    pairs = (celled.repartition(_pairing_tasks(records), "_cell").sortWithinPartitions("_cell")
             .mapInArrow(possible_pairs(records.columns, best, min_weight), schema))
    k = BLOCKING_RULES.index(COMMON_RULE)
    new = _agree(COMMON_RULE)  # cells are told apart by a hash
    for earlier in BLOCKING_RULES[:k]:
        new = new & ~_agree(earlier)
    return pairs.where(new).withColumn("match_key", F.lit(k))


def scored_candidates(records: DataFrame, model: LinkageModel, min_weight: float) -> DataFrame:
    """Candidate pairs with at least ``min_weight``, scored; only pairs that may reach it are compared in full.

    ``records`` come from :func:`with_evidence`.
    """
    close = candidate_pairs(records, [rule for rule in BLOCKING_RULES if rule != COMMON_RULE])
    likely = close.unionByName(possible_common_pairs(records, model, min_weight)).where(may_reach(model, min_weight))
    return score_pairs(comparison_levels(likely.drop(*[f"{c}_{s}" for c in EVIDENCE for s in "lr"])), model, min_weight)


# --------------------------------------------------------------------------- merging

def merge_clusters(members: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One record per ``cluster_id``: its ids and the most frequent value of each column.

    Of equally frequent values, the one of the smallest ``unique_id`` wins. NULLs
    do not count; a column is NULL if no member has a value.
    """
    columns = columns or LINK_COLUMNS
    kinds = dict(members.dtypes)
    ids = members.groupBy("cluster_id").agg(F.array_sort(F.collect_list(ID)).alias("record_ids"))
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    votes = (members.select("cluster_id", ID, F.inline(values)).where("value is not null")
             .groupBy("cluster_id", "column", "value").agg(F.count("*").alias("votes"), F.min(ID).alias("first_id")))
    rank = F.struct(F.col("votes"), -F.col("first_id"))
    best = votes.groupBy("cluster_id").agg(*[
        F.max_by(F.when(F.col("column") == c, F.col("value")), F.when(F.col("column") == c, rank)).cast(kinds[c]).alias(c)
        for c in columns])
    return (ids.join(best, on="cluster_id", how="left")
            .select("cluster_id", "record_ids", F.size("record_ids").cast("bigint").alias("record_count"), *columns))
