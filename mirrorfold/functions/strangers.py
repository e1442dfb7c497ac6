"""Pairs of a large block that can still be one person, told from strangers by a few numbers per record.

A block of ``n`` records has ``n * (n - 1) / 2`` pairs, nearly all of them strangers.
They are judged here many at a time on letter counts and dates, so that a row is
made only for a pair whose weight can reach the least one asked for.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Ship this module's functions with the job by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Classes of characters that are counted, and the highest count told apart.
CLASSES, MOST = 32, 4
#: Pairs returned in one batch.
BATCH_PAIRS = 20_000
#: Scores are rounded before they meet a threshold, so bounds get this much slack.
SLACK = 1e-6


def letter_bits(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text one bit for each class of characters and each time it is met, and the length (NaN if missing)."""
    n = len(texts)
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = np.frombuffer("".join(t or "" for t in texts.to_pylist()).encode("utf-32-le"), np.uint32) % CLASSES
    counts = np.bincount(np.repeat(np.arange(n), lengths) * CLASSES + codes, minlength=n * CLASSES).reshape(n, CLASSES)
    bits = np.packbits(np.concatenate([counts >= k for k in range(1, MOST + 1)], axis=1), axis=1).view(np.uint64)
    return bits, np.where(lengths > 0, lengths, np.nan)


def jaro_bound(texts: tuple[np.ndarray, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """At least the Jaro similarity of texts ``a`` and ``b``, which never matches a letter that only one has; NaN if one is missing."""
    bits, lengths = texts
    x, y, n_x, n_y = bits[a], bits[b], lengths[a], lengths[b]
    shared = np.minimum(n_x - np.bitwise_count(x & ~y).sum(1), n_y - np.bitwise_count(y & ~x).sum(1))
    return (shared / n_x + shared / n_y + 1) / 3 + SLACK


def _judge(rows: pa.Table, best: dict[str, list[float]], min_weight: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Whether rows ``a`` and ``b`` can reach the weight if every column agrees as well as it still may."""
    surname, email, user = (letter_bits(rows.column(c).combine_chunks()) for c in ("surname", "email", "email_user"))
    born = rows.column("birth_date").cast(pa.int32()).to_numpy().astype(float)
    parts = pc.fill_null(rows.column("birth_parts"), 0).to_numpy()
    common, own, whole = (rows.column(c).to_numpy() for c in ("common_weight", "_own", "_whole"))

    def judge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        name = jaro_bound(surname, a, b)
        weight = common[a] + np.where(np.isnan(name), 0, np.choose((name >= 0.7) + 1 * (name >= 0.9), best["surname"][:3]))
        days, differ = np.abs(born[a] - born[b]), parts[a] ^ parts[b]
        near = (differ < 32) | (differ & 511 == 0) | ((differ < 512) & (differ & 31 == 0)) | (days <= 365)
        weight += np.where(np.isnan(days), 0, np.where(days == 0, best["dob"][5], np.where(near, best["dob"][4], best["dob"][1])))
        # A common prefix of four letters lifts a Jaro similarity of 0.8 to 0.88.
        mail, login = jaro_bound(email, a, b), jaro_bound(user, a, b)
        level = np.where(login >= 1, 3, np.where(mail >= 0.8, 2, 1 * (login >= 0.8)))
        weight += np.where(np.isnan(mail), 0, np.choose(level, best["email"][:4]))
        return (weight >= min_weight - SLACK) & (whole[a] | (own[a] != own[b]))
    return judge


def _pairs(rows: pa.Table, columns: list[str], best: dict[str, list[float]], min_weight: float) -> Iterator[pa.RecordBatch]:
    """Pairs of rows of one cell: each row with the next one, then with the one after that, and so on."""
    cells, ids = rows.column("_cell").to_numpy(), rows.column("unique_id").to_numpy()
    ends = np.searchsorted(cells, cells, side="right")
    judge = _judge(rows, best, min_weight)
    found, waiting, step, a = [], 0, 1, np.arange(len(cells))
    while len(a := a[a + step < ends[a]]) or found:
        if len(a):
            kept = a[judge(a, a + step)]
            found.append((kept, kept + step))
            waiting += len(kept)
            step += 1
        if waiting >= BATCH_PAIRS or not len(a):
            x, y = (np.concatenate(side) for side in zip(*found, strict=True))
            sides = np.where(ids[x] < ids[y], x, y), np.where(ids[x] < ids[y], y, x)
            found, waiting = [], 0
            for at in range(0, len(x), BATCH_PAIRS):
                left, right = (rows.select(columns).take(pa.array(side[at:at + BATCH_PAIRS])) for side in sides)
                pairs = pa.table([*left.columns, *right.columns], names=[f"{c}_{s}" for s in "lr" for c in columns])
                yield from pairs.combine_chunks().to_batches()


def possible_pairs(columns: list[str], best: dict[str, list[float]], min_weight: float):
    """A function for ``mapInArrow`` that pairs rows of equal ``_cell``, by which they come sorted.

    ``best`` has, per column and level, the highest weight up to that level. In a cell that is
    not ``_whole``, only rows with different ``_own`` are paired.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                if not batch.num_rows:
                    continue
                held.append(batch)
                if held[0].column("_cell")[0] == batch.column("_cell")[-1]:
                    continue  # the cell may go on in the next batch
            if held:
                rows = pa.Table.from_batches(held).combine_chunks()
                cells = rows.column("_cell").to_numpy()
                end = len(cells) if batch is None else int(np.searchsorted(cells, cells[-1]))
                yield from _pairs(rows.slice(0, end), columns, best, min_weight)
                held = rows.slice(end).to_batches()
    return run
