"""Shingle components against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from mirrorfold.llm import shingle_join
from mirrorfold.llm.shingle_join import apart, fine_outline, finely_apart, may_link, outline, outline_bits, reaches, shingle_components
from mirrorfold.llm.words import word_hashes


def brute(rows, width, percent):
    """Set sizes and smallest reachable ids by comparing every pair."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        k = min(width, len(words))
        sets[doc_id] = {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if k else set()
    label = {d: d for d in sets}

    def find(d):
        while label[d] != d:
            d = label[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = sets[a], sets[b]
            if min(len(x), len(y)) * 100 >= percent * max(len(x), len(y), 1) and 100 * len(x & y) >= percent * len(x | y):
                p, q = sorted((find(a), find(b)))
                label[q] = p
    return {d: (len(s), find(d)) for d, s in sets.items()}


def result(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_equals_brute_force_on_chains_of_copies(spark, width, percent):
    rng = random.Random(7)
    pool = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(12):
        words = [rng.choice(pool) for _ in range(rng.randint(3, 90))]
        for _ in range(rng.randint(1, 14)):  # each copy changes the one before it
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(pool)
    rng.shuffle(texts)
    rows = [*enumerate(texts), (900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, texts[0].upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(shingle_components(docs, width, percent)) == brute(rows, width, percent)


def test_equals_brute_force_on_documents(documents):
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    assert result(shingle_components(documents, 4, 85)) == brute(rows, 4, 85)


def test_odd_rows(spark):
    schema = "doc_id long, text string, set_id string, shingle int"
    assert shingle_components(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f", "x", 1), (1, "a b c d e f", "x", 1), (None, "a b c d e f", None, None), (2, "A b c d e f", "", 2)]
    got = sorted(tuple(-1 if v is None else v for v in r) for r in shingle_components(spark.createDataFrame(rows, schema)).collect())
    assert got == [(-1, 2, -1), (1, 2, 1), (1, 2, 1), (2, 2, 1)]


def test_word_hashes_do_not_depend_on_the_position():
    long = b"alpha beta " * 150_000 + b"x" * 1_200_000 + b" alpha"
    short, longer, empty = word_hashes([b" beta\talpha", long, b""])
    assert len(longer) == 300_002
    assert len(empty) == 0
    assert set(short) == set(longer[:2]) == {longer[-1], longer[1]}


def test_reaches_counts_like_sets():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(1, 60)).astype(np.uint64)) for _ in "ab")
        x, y = set(a), set(b)
        assert reaches(a, b, 40, step=4) == (100 * len(x & y) >= 40 * len(x | y))


@pytest.mark.parametrize("size", [1, 30, 400, 20_000])
def test_outlines_rule_out_no_similar_pair_and_most_others(size):
    rng = np.random.default_rng(size)
    ruled_out = []
    for changed in np.linspace(0, size, 25).astype(int):
        a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        b = np.unique(np.append(a[changed:], rng.integers(0, 2**64, changed + size // 50, dtype=np.uint64)))
        bits = outline_bits(pa.array([outline(a), outline(b)], pa.binary()))
        n_a, n_b = np.array([len(a)]), np.array([len(b)])
        likely = may_link(apart(bits[:1], bits[1:], n_a, n_b), n_a, n_b, 80)[0]
        if reaches(a, b, 80):
            assert likely
        else:
            ruled_out.append(not likely)
    if size <= 400:
        assert np.mean(ruled_out) > 0.9


@pytest.mark.parametrize("size", [1, 40, 900, 5_000, 70_000])
def test_fine_outlines_tell_large_sets_apart(size):
    rng = np.random.default_rng(size)
    a, other = (np.unique(rng.integers(0, 2**64, size, dtype=np.uint64)) for _ in range(2))
    for b in [a, a[size // 10:], np.append(a[size // 12:], other[:size // 12]), np.append(a, other[:size // 5])]:
        assert finely_apart(fine_outline(a), fine_outline(b)) <= len(np.setxor1d(a, b))
    if size >= 900:
        distance = np.array([finely_apart(fine_outline(a), fine_outline(other))])
        assert not may_link(distance, np.array([len(a)]), np.array([len(other)]), 80)[0]


def test_sets_of_long_texts_are_made_a_few_at_a_time():
    texts = [" ".join(f"w{i}x{j}" for j in range(60_000)) for i in range(24)]  # made up for the test
    batch = pa.record_batch({"doc_id": range(24), "text": texts})
    made = list(shingle_join._full_sets(5)(iter([batch])))
    assert sum(b.num_rows for b in made) == 24
    assert max(b.nbytes for b in made) < batch.nbytes / 3
