"""String similarity for record comparison.

Jaro and Jaro-Winkler (Winkler 1990) on Unicode code points. Spark has no
built-in for either, so they run as one Arrow UDF that scores every fuzzy
column of many pairs at a time; equal or missing values are passed as NULL and
skipped, since their level is decided JVM-side.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions with the UDF by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Winkler's prefix scale, longest rewarded prefix, and the Jaro score a pair
#: must exceed before the prefix bonus applies.
WINKLER_SCALE = 0.1
WINKLER_MAX_PREFIX = 4
WINKLER_BOOST_THRESHOLD = 0.7
#: Scores are rounded before comparing with a threshold, since short strings
#: land exactly on 0.7, 0.8 or 0.9 and float noise would move them.
SCORE_DECIMALS = 9
#: Scores of long texts that are kept for each compared column.
REMEMBERED = 100_000
#: Longest text whose characters fit the bits of one machine word.
WORD_BITS = 64
#: Pairs scored together: their character tables stay within the processor's cache.
BATCH_PAIRS = 2_000


def jaro(a: str, b: str) -> float:
    """Jaro similarity: ``(c/|a| + c/|b| + (c - t)/c) / 3``, 0 when nothing matches.

    ``c`` counts characters of ``a`` matched, left to right, to the first unused
    equal character of ``b`` within ``max(0, max(|a|, |b|) // 2 - 1)``
    positions; ``t`` is half the matched characters that are out of order.
    """
    if a == b:
        return 1.0 if a else 0.0
    la, lb = len(a), len(b)
    if la == 0 or lb == 0:
        return 0.0
    window = max(0, max(la, lb) // 2 - 1)
    used = bytearray(lb)
    matched_a = []
    for i, ch in enumerate(a):
        hi = i + window + 1
        j = b.find(ch, i - window if i > window else 0, hi)
        while j != -1 and used[j]:
            j = b.find(ch, j + 1, hi)
        if j != -1:
            used[j] = 1
            matched_a.append(ch)
    c = len(matched_a)
    if c == 0:
        return 0.0
    matched_b = [ch for ch, u in zip(b, used) if u]
    transpositions = sum(1 for x, y in zip(matched_a, matched_b) if x != y) // 2
    return (c / la + c / lb + (c - transpositions) / c) / 3.0


def jaro_winkler(a: str, b: str) -> float:
    """Jaro plus ``0.1 * prefix * (1 - jaro)``, prefix at most 4, only above 0.7."""
    j = jaro(a, b)
    if j <= WINKLER_BOOST_THRESHOLD:
        return j
    prefix = 0
    for x, y in zip(a[:WINKLER_MAX_PREFIX], b[:WINKLER_MAX_PREFIX]):
        if x != y:
            break
        prefix += 1
    return j + WINKLER_SCALE * prefix * (1.0 - j)


def scorer(similarity: Callable[[str, str], float]) -> Callable[[pd.Series, pd.Series], pd.Series]:
    """Scores two columns row by row, computing each pair of values once.

    Values repeat in many pairs of a block. The last ``REMEMBERED`` results are kept.
    """
    score = lru_cache(REMEMBERED)(lambda a, b: round(similarity(a, b), SCORE_DECIMALS))

    def run(left: pd.Series, right: pd.Series) -> pd.Series:
        missing = left.isna() | right.isna()
        return pd.Series([None if skip else score(x, y) for x, y, skip in zip(left, right, missing)], dtype="float64")
    return run


def _characters(texts: pa.Array, width: int) -> np.ndarray:
    """Code points of each text as one column, filled up with zeros."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]] if data else np.zeros(0, np.uint8)
    starts, codes = starts - starts[0], raw
    if len(raw) and raw.max() > 127:
        starts = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[starts]
        codes = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
    inside = np.arange(width) < np.diff(starts)[:, None]
    rows = np.zeros(inside.shape, codes.dtype)
    rows[inside] = codes
    return np.ascontiguousarray(rows.T)


def _jaro_batch(left: pa.Array, right: pa.Array, winkler: bool) -> np.ndarray:
    """:func:`jaro` or :func:`jaro_winkler` of many pairs of different texts of up to ``WORD_BITS`` characters.

    Bit ``j`` of ``same[i]`` says whether character ``i`` on the left equals ``j`` on the right.
    """
    n_l, n_r = (pc.utf8_length(t).to_numpy(zero_copy_only=False).astype(np.int64) for t in (left, right))
    steps, one = int(n_l.max()), np.uint64(1)
    width = -(-int(n_r.max()) // 8) * 8
    equal = (_characters(left, steps)[:, None] == _characters(right, width)).view(np.uint8)
    octets = equal[:, ::8]
    for bit in range(1, 8):
        octets = octets | equal[:, bit::8] << bit
    same = np.zeros((steps, len(n_l)), np.uint64)
    for k in range(width // 8):
        same |= octets[:, k].astype(np.uint64) << np.uint64(8 * k)
    same &= ~np.uint64(0) >> (WORD_BITS - np.maximum(n_r, 1)).astype(np.uint64)
    same[:, n_r == 0] = 0
    same[np.arange(steps)[:, None] >= n_l] = 0

    window = np.maximum(0, np.maximum(n_l, n_r) // 2 - 1)
    reach = (one << (window + 1).astype(np.uint64)) - one
    used = np.zeros(len(n_l), np.uint64)
    matched = np.zeros(same.shape, bool)
    for i in range(steps):
        free = same[i] & reach & ~used
        used |= free & (~free + one)
        matched[i] = free != 0
        reach = (reach << one) | (i < window)
    moved = np.zeros(len(n_l), np.int64)
    rest = used.copy()
    for i in range(steps):
        following = rest & (~rest + one)
        moved += matched[i] & ((same[i] & following) == 0)
        rest ^= np.where(matched[i], following, np.uint64(0))
    c = np.bitwise_count(used).astype(np.int64)
    some = np.maximum(c, 1)
    score = np.where(c > 0, (c / np.maximum(n_l, 1) + c / np.maximum(n_r, 1) + (c - moved // 2) / some) / 3.0, 0.0)
    if winkler:
        prefix, going = np.zeros(len(n_l), np.int64), np.ones(len(n_l), bool)
        for i in range(min(WINKLER_MAX_PREFIX, steps)):
            going &= (same[i] >> np.uint64(i)) & one == one
            prefix += going
        score = np.where(score > WINKLER_BOOST_THRESHOLD, score + WINKLER_SCALE * prefix * (1.0 - score), score)
    return score


def similarities(left: pa.Array, right: pa.Array, winkler: bool) -> pa.Array:
    """Rounded scores of two columns of texts row by row, NULL where either side is.

    Texts of up to ``WORD_BITS`` characters are scored many at a time, longer ones singly.
    """
    scores = np.full(len(left), np.nan)
    longest = pc.max_element_wise(pc.utf8_length(left), pc.utf8_length(right), skip_nulls=False)
    short = np.flatnonzero(pc.fill_null(pc.less_equal(longest, WORD_BITS), False).to_numpy(zero_copy_only=False))
    for start in range(0, len(short), BATCH_PAIRS):
        rows = short[start:start + BATCH_PAIRS]
        scores[rows] = _jaro_batch(left.take(pa.array(rows)), right.take(pa.array(rows)), winkler)
    long = pa.array(np.flatnonzero(pc.fill_null(pc.greater(longest, WORD_BITS), False).to_numpy(zero_copy_only=False)))
    if len(long):
        single = scorer(jaro_winkler if winkler else jaro)
        scores[long] = single(left.take(long).to_pandas(), right.take(long).to_pandas())
    return pa.array(np.round(scores, SCORE_DECIMALS), from_pandas=True)


SIMILARITY_SCHEMA = T.StructType([
    T.StructField("jw_first_name", T.DoubleType()),
    T.StructField("jaro_surname", T.DoubleType()),
    T.StructField("jw_email", T.DoubleType()),
    T.StructField("jw_email_user", T.DoubleType()),
])


@F.arrow_udf(SIMILARITY_SCHEMA)
def _pair_similarity(fn_l: pa.Array, fn_r: pa.Array, sn_l: pa.Array, sn_r: pa.Array,
                     em_l: pa.Array, em_r: pa.Array, us_l: pa.Array, us_r: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(
        [similarities(fn_l, fn_r, True), similarities(sn_l, sn_r, False),
         similarities(em_l, em_r, True), similarities(us_l, us_r, True)], names=SIMILARITY_SCHEMA.fieldNames())


def _only_if_differs(left: Column, right: Column) -> tuple[Column, Column]:
    """NULL out both sides unless both are present and differ (nothing to score)."""
    differs = left.isNotNull() & right.isNotNull() & (left != right)
    return F.when(differs, left), F.when(differs, right)


def pair_similarity(first_l: Column, first_r: Column, sur_l: Column, sur_r: Column,
                    email_l: Column, email_r: Column, user_l: Column, user_r: Column) -> Column:
    """Struct of the four fuzzy scores of a pair; a field is NULL when not needed."""
    args = []
    for left, right in [(first_l, first_r), (sur_l, sur_r), (email_l, email_r), (user_l, user_r)]:
        args.extend(_only_if_differs(left, right))
    return _pair_similarity(*args)


def one_edit_apart(a: Column, b: Column) -> Column:
    """True when the texts differ by one substitution, insertion, deletion or adjacent swap.

    Swaps are only sought in texts at most two edits apart, as any swap is.
    """
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))),
        lambda i: F.concat(F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)),
                           F.substr(a, i, F.lit(1)), F.substr(a, i + 2, F.length(a))) == b)
    edits = F.levenshtein(a, b, 2)  # -1 if more
    return (a != b) & F.when(edits < 2, edits >= 0).otherwise((F.length(a) == F.length(b)) & swapped)
