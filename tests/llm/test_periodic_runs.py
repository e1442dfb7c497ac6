"""Runs of repeated words against a search of all periods."""

from __future__ import annotations

import numpy as np
import pytest

from mirrorfold.llm.periodic_runs import SquareCatcher, find_runs, word_runs

WORDS = np.array([11, 22, 33], np.uint64) << np.uint64(40)


def every_run(words, repeats, min_words):
    """All runs by definition: for each period, the longest stretches that keep it."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_words, repeats * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted([s, n, p] for (s, n), p in found.items())


def sequences():
    rng = np.random.default_rng(5)
    for n in [0, 1, 5, 6, 7, 16, 33, 64, 120]:
        for kinds in [1, 2, 3]:
            yield rng.integers(0, kinds, n)
            phrase = rng.integers(0, kinds, rng.integers(1, 9))
            yield np.concatenate([rng.integers(0, kinds, 5), np.tile(phrase, 1 + n // len(phrase))[:n], rng.integers(0, kinds, 4)])
    inner = np.tile([0, 0, 0, 0, 0, 0, 1], 9)
    yield np.concatenate([inner, inner[:5], [2], inner])


@pytest.mark.parametrize("repeats", [2, 4])
def test_equals_a_search_of_all_periods(repeats):
    texts = list(sequences())
    got = word_runs([WORDS[words] for words in texts], repeats, 6)
    assert [g.tolist() for g in got] == [every_run(words, repeats, 6) for words in texts]


def test_result_does_not_depend_on_how_words_are_appended():
    rng = np.random.default_rng(6)
    for words in sequences():
        values = WORDS[words]
        one, some = SquareCatcher(3), SquareCatcher(3)
        for i in range(len(values)):
            one.append(values[i:i + 1])
        for part in np.split(values, np.sort(rng.integers(0, len(values) + 1, 4))):
            some.append(part)
        expected = every_run(words, 3, 4)
        assert one.runs(4).tolist() == some.runs(4).tolist() == expected


def test_texts_and_odd_rows(make_docs):
    phrase = "buy now and save "
    texts = ["Start " + phrase * 6 + "end", None, "", " \n ", "a a a a a", "a\ta a\na a a b", "é é é é é é é",
             " ".join(f"w{i}" for i in range(3000)), "x y " * 300_000]
    rows = [(i, t, "en", "s") for i, t in enumerate(texts)]
    got = {(r["doc_id"], r["text"]): [tuple(s) for s in r["runs"]]
           for r in find_runs(make_docs([*rows, rows[0], (None, "q " * 8, "en", "s")])).collect()}
    assert got == {
        (0, "Start buy now and save end"): [(1, 24, 4)], (1, ""): [], (2, ""): [], (3, ""): [], (4, "a a a a a"): [],
        (5, "a b"): [(0, 6, 1)], (6, "é"): [(0, 7, 1)], (7, texts[7]): [], (8, "x y"): [(0, 600_000, 2)], (None, "q"): [(0, 8, 1)]}
    assert find_runs(make_docs([])).count() == 0
