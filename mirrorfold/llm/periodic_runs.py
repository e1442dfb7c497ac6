"""Word runs that repeat themselves, such as a menu or a phrase printed over and over.

A run of period q is a stretch of words in which every word equals the one q
words before it. Runs are found while words are appended, by catching squares (a
stretch directly followed by its copy). Every completed block of 2^k words is
watched by a catcher, which knows the block again when it ends the text so far, 2
to 4 block lengths later. Each period belongs to the catchers of one block size, as
a stretch of that period is sure to hold such a block. What a catcher finds
becomes an open comparison of the text with itself, ``period`` words apart. Each
appended word continues or ends the open comparisons, so that all squares of a run
merge into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mirrorfold.llm.words import small_batches, text_bytes, word_hashes

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Words appended at once; results do not depend on it.
PIECE = 1 << 16
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class SquareCatcher:
    """Collects the runs of a growing sequence that hold ``repeats`` (2 or more) periods or more.

    Periods above ``longest`` need not be found.
    """

    def __init__(self, repeats: int = 4, longest: int | None = None):
        self.repeats, self.longest = repeats, longest
        self.words = np.zeros(0, np.uint64)
        self._sums = np.zeros(1, np.uint64)  # of the words before each place, times powers of the base
        self._powers = np.ones(1, np.uint64)
        self._open = np.zeros((2, 0), np.int64)  # start and period of comparisons that still go on
        self._ended: list[np.ndarray] = []  # start, end and period

    def append(self, words: np.ndarray) -> None:
        before, after = len(self.words), len(self.words) + len(words)
        while len(self._powers) <= after:
            self._powers = np.concatenate([self._powers, self._powers * (self._powers[-1:] * _BASE)])
        self.words = np.concatenate([self.words, words])
        self._sums = np.concatenate([self._sums, self._sums[-1] + np.cumsum(words * self._powers[before:after])])
        start, period = self._open
        self._open = np.zeros((2, 0), np.int64)
        self._follow(start, before - period, period)
        block, longest = 1, min(after // self.repeats, self.longest or after)
        if longest:
            self._catch(before, 1, np.array([1]), self.repeats - 1)
        while 2 * block <= longest:
            self._catch(before, block, np.array([2, 3]), 2 * self.repeats - 3)
            block *= 2

    def _catch(self, before: int, block: int, apart: np.ndarray, in_a_row: int) -> None:
        """Find blocks met again in a suffix that ends at a new word, ``apart`` blocks later or a bit more.

        A run long enough to count repeats ``in_a_row`` neighbouring blocks, so one is
        caught at the last of these and not again at the blocks after it.
        """
        first = max(0, before - block + 1 - in_a_row * block)
        places = np.arange(first, len(self.words) - block + 1)
        for blocks in apart:
            watched = (places // block - blocks) * block
            at = np.searchsorted(places, blocks * block)
            met = np.zeros(len(places) + in_a_row * block, bool)  # padded in front
            known = met[in_a_row * block:]
            known[at:] = self._same(watched[at:], places[at:] - watched[at:], block)
            if not known.any():
                continue
            caught = known & ~met[:len(places)]
            for i in range(1, in_a_row):
                caught &= met[i * block:i * block + len(places)]
            caught &= places + block > before
            found = watched[caught]
            period = places[caught] - found
            self._follow(found - self._agreement(found, period, -1), found, period)

    def _same(self, at: np.ndarray, period: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether ``length`` words from ``at`` equal those ``period`` later, by their hashes."""
        later = at + period
        return (self._sums[at + length] - self._sums[at]) * self._powers[period] == self._sums[later + length] - self._sums[later]

    def _agreement(self, at: np.ndarray, period: np.ndarray, way: int) -> np.ndarray:
        """How many words from ``at`` on (or before it, if ``way`` is -1) equal those ``period`` later."""
        most = at if way < 0 else len(self.words) - at - period
        length = np.zeros(len(at), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            longer = length + (1 << bit)
            fits = np.flatnonzero(longer <= most)
            begin = at[fits] - longer[fits] if way < 0 else at[fits]
            fits = fits[self._same(begin, period[fits], longer[fits])]
            length[fits] = longer[fits]
        return length

    def _follow(self, start: np.ndarray, at: np.ndarray, period: np.ndarray) -> None:
        """Continue comparisons from ``at`` to where they end, or keep them open at the last word."""
        end = at + period + self._agreement(at, period, 1)
        goes_on = end == len(self.words)
        self._open = np.concatenate([self._open, np.stack([start, period])[:, goes_on]], axis=1)
        self._ended.append(np.stack([start, end, period])[:, ~goes_on])

    def runs(self, min_words: int = 6) -> np.ndarray:
        """Rows of start, length and smallest period of the runs so far, by start and period."""
        start, period = self._open
        found = np.concatenate([*self._ended, np.stack([start, np.full(len(start), len(self.words)), period])], axis=1)
        found = found[:, found[1] - found[0] >= np.maximum(min_words, self.repeats * found[2])]
        found = found[:, np.lexsort(found[[2, 1, 0]])]
        same = (found[:2, 1:] == found[:2, :-1]).all(0)  # multiples of a run's smallest period
        found = found[:, np.append(np.ones(min(1, found.shape[1]), bool), ~same)]
        real = [bool((self.words[s:e - p] == self.words[s + p:e]).all()) for s, e, p in found.T]
        start, end, period = found[:, np.array(real, bool)]
        order = np.lexsort([period, start])
        return np.stack([start, end - start, period], axis=1)[order]


def word_runs(texts: list[np.ndarray], repeats: int = 4, min_words: int = 6) -> list[np.ndarray]:
    """Start, length and period of each run in each sequence of word hashes.

    Texts of similar length are appended to one catcher, each after a word of its own that no run can cross.
    """
    found = [np.zeros((0, 3), np.int64)] * len(texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] >= max(min_words, repeats)]
    group = np.cumsum(sizes[order]) // PIECE
    for members in np.split(order, np.flatnonzero(np.diff(group)) + 1):
        if not len(members):
            continue
        catcher = SquareCatcher(repeats, int(sizes[members[-1]]) // repeats)
        gaps = np.arange(1, len(members) + 1, dtype=np.uint64)[:, None]
        words = np.concatenate([part for i, gap in zip(members, gaps, strict=True) for part in (gap, texts[i])])
        for at in range(0, len(words), PIECE):
            catcher.append(words[at:at + PIECE])
        runs = catcher.runs(min_words)
        starts = np.cumsum(sizes[members] + 1) - sizes[members]
        for i, start, own in zip(members, starts, np.split(runs, np.searchsorted(runs[:, 0], starts[1:])), strict=True):
            found[i] = own - [start, 0, 0]
    return found


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def find_runs(docs: DataFrame, repeats: int = 4, min_words: int = 6) -> DataFrame:
    """Return ``doc_id, runs, text``: each text's runs, and the text with each cut to its first period.

    ``runs`` lists ``start, length, period`` in words (split at ASCII white
    space, numbered from 0), by start and then period. A run has at least ``repeats``
    periods and ``min_words`` words, goes on as far as its period does, and has no
    smaller period. White space between the words of the new text is one space.
    Other columns of ``docs`` are ignored, and one row comes out per input row, also
    for repeated rows and those without ``doc_id``. A NULL, empty or blank text has no
    runs and gives an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = text_bytes(batch.column("text"))
            found = word_runs(word_hashes(texts), repeats, min_words)
            flat = np.concatenate(found)
            spans = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(_RUNS.value_type))
            ends = np.cumsum([0, *map(len, found)])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "runs": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans),
                "text": pa.array([collapse(t.split(), r).decode() for t, r in zip(texts, found, strict=True)], pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, text string")
