"""Reject documents whose statistics are outliers among their language and source.

Fixed rules come first. For the rest, every (language, source) group gets a robust
centre and covariance by minimum covariance determinant: concentration steps keep
the share of documents closest to the current estimate and estimate again from
them, until the determinant stops falling. Each step is an aggregation over all
documents, so a group of any size is spread over all tasks. Documents beyond a
chi-square quantile of the squared Mahalanobis distance are rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorfold.llm.words import small_batches, text_bytes, window_hashes, word_hashes
from mirrorfold.session import materialize

_WHITE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Transformed statistics, with the spread (standard deviation) below which a
#: difference is never held against a document.
FEATURES = {"word_length": 0.12, "symbols": 0.08, "repeats": 0.12, "dup_lines": 0.12, "upper": 0.08, "marks": 0.06}
#: Words of an average text that each short text's ratios are blended with.
PRIOR_WORDS = 30


def repeated_words(words: np.ndarray, width: int = 5) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    windows = window_hashes(words, width)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    twice[starts] += 1
    twice[starts + width] -= 1
    return int((np.cumsum(twice) > 0).sum())


def _statistics(text: bytes, words: np.ndarray) -> tuple[int, ...]:
    solid = text.translate(None, _WHITE)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(solid.decode()), len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), len(solid) - len(solid.translate(None, _UPPER)), len(solid.translate(None, _LETTERS)), len(solid))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        texts = text_bytes(batch.column("text"))
        found = np.array([_statistics(t, w) for t, w in zip(texts, word_hashes(texts), strict=True)], np.int64)
        words, chars, symbols, dup, repeat, lines, upper, marks, size = found.T.astype(float)
        k = PRIOR_WORDS
        features = {
            "word_length": np.log((chars + 5 * k) / (words + k)), "symbols": np.sqrt(symbols / (words + k)),
            "repeats": np.sqrt(repeat / (words + k)), "dup_lines": np.sqrt(dup / (lines + 3)),
            "upper": np.sqrt(upper / (size + 5 * k)), "marks": np.sqrt(marks / (size + 5 * k))}
        yield pa.record_batch({
            **{c: batch.column(c) for c in ("doc_id", "lang", "source")},
            **{c: found[:, i] for i, c in enumerate(COUNTS)}, **features})


def chi_square_tail(x: float, dims: int) -> float:
    """P(X > x) for an even number of degrees of freedom."""
    return math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dims // 2))


def chi_square_quantile(tail: float, dims: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_tail(middle, dims) > tail else (low, middle)
    return high


def _pairs(p: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(p) for j in range(i, p)]


def _invert(spreads: list[float], scale: float, prior_rows: int):
    """Each group's inverse covariance, blended with the least spreads so that it exists."""
    p = len(spreads)
    floor = np.diag(np.square(spreads))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inverses, volumes = [], []
            for n, values in zip(batch.column("n").to_pylist(), batch.column("covariance").to_pylist(), strict=True):
                cov = np.zeros((p, p))
                for (i, j), value in zip(_pairs(p), values, strict=True):
                    cov[i, j] = cov[j, i] = value or 0.0
                cov = (n * scale * cov + prior_rows * floor) / (n + prior_rows) + floor
                inverse = np.linalg.inv(cov)
                inverses.append([inverse[i, j] * (1 if i == j else 2) for i, j in _pairs(p)])
                volumes.append(np.linalg.slogdet(cov)[1])
            yield pa.record_batch({"lang": batch.column("lang"), "source": batch.column("source"), "centre": batch.column("centre"),
                                   "inverse": pa.array(inverses, pa.list_(pa.float64())), "volume": pa.array(volumes, pa.float64())})
    return run


def robust_estimates(rows: DataFrame, features: dict[str, float], share: float = 0.75, steps: int = 12) -> DataFrame:
    """Minimum-covariance-determinant estimates per ``lang, source`` of ``rows``.

    ``features`` names numeric columns and their least spreads. Returns ``lang,
    source, centre, inverse, volume`` (log determinant). The first estimate is
    the coordinatewise median and the spread between quartiles.
    """
    names, p = list(features), len(features)
    inner = chi_square_quantile(1 - share, p)
    scale = share / (1 - chi_square_tail(inner, p + 2))
    schema = "lang string, source string, centre array<double>, inverse array<double>, volume double"

    def fit(groups: DataFrame, factor: float) -> DataFrame:
        return materialize(groups.mapInArrow(_invert(list(features.values()), factor, 20), schema), "estimates")

    quartiles = rows.groupBy("lang", "source").agg(F.count("*").alias("n"), *[
        F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in names])
    spread = {c: F.pow((F.col(c)[2] - F.col(c)[0]) / 1.349, F.lit(2)) for c in names}
    estimates = fit(quartiles.select("lang", "source", "n", F.array(*[F.col(c)[1] for c in names]).alias("centre"), F.array(
        *[spread[names[i]] if i == j else F.lit(0.0) for i, j in _pairs(p)]).alias("covariance")), 1.0)
    before = None
    for _ in range(steps):
        measured = with_distance(rows, estimates, names)
        nearest = measured.groupBy("lang", "source").agg(F.percentile_approx("distance", share, 1000).alias("edge"))
        kept = _by_group(measured, nearest).where("distance <= edge").groupBy("lang", "source").agg(
            F.count("*").alias("n"), F.array(*[F.avg(c) for c in names]).alias("centre"),
            F.array(*[F.covar_pop(names[i], names[j]) for i, j in _pairs(p)]).alias("covariance"))
        estimates = fit(kept, scale)
        volume = estimates.agg(F.sum("volume")).first()[0] or 0.0
        if before is not None and before - volume < 1e-3 * (1 + abs(before)):
            break
        before = volume
    return estimates


def _by_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join one row per (lang, source); NULL is a value like any other."""
    groups = groups.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    return rows.join(groups, on=F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")),
                     how="left").drop("_lang", "_source")


def with_distance(rows: DataFrame, estimates: DataFrame, names: list[str]) -> DataFrame:
    """Add ``distance``: the squared Mahalanobis distance to the row's group."""
    off = [F.col(c) - F.col("centre")[i] for i, c in enumerate(names)]
    distance: Column = F.lit(0.0)
    for k, (i, j) in enumerate(_pairs(len(names))):
        distance = distance + F.col("inverse")[k] * off[i] * off[j]
    return _by_group(rows, estimates).withColumn("distance", distance).drop("centre", "inverse", "volume")


def quality_verdicts(docs: DataFrame, tail: float = 1e-5) -> DataFrame:
    """Judge every document by fixed rules and by its distance from its group.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, distance`` for each input row; other
    columns of ``docs`` are ignored. A text fails the rules with fewer than 10
    words, or if over 20 % of its words lie in repeated 5-word windows. ``tail``
    is the share of regular documents that may be rejected by distance. NULL
    texts have no words. NULL languages and sources form groups of their own.
    """
    schema = ", ".join(["doc_id long, lang string, source string", *[f"{c} long" for c in COUNTS], *[f"{c} double" for c in FEATURES]])
    rows = materialize(docs.select("doc_id", "text", "lang", "source").mapInArrow(_measure, schema), "statistics")
    rows = rows.withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"))
    estimates = robust_estimates(rows.where("NOT base_failed"), FEATURES)
    limit = chi_square_quantile(tail, len(FEATURES))
    regular = F.coalesce(F.col("distance") <= limit, F.lit(True))
    return with_distance(rows, estimates, list(FEATURES)).select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & regular).alias("kept"), "distance")
