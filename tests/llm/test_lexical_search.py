"""Ranked search against scores worked out for every document and item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from mirrorfold.llm import lexical_search
from mirrorfold.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def expected(docs, items, k):
    texts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    lengths = [sum(c.values()) for _, c in texts]
    n_docs, total = sum(n > 0 for n in lengths), sum(lengths)
    df = Counter(t for _, c in texts for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for (doc_id, tf), n in zip(texts, lengths, strict=True):
            score = 0
            for t in terms(text):
                if tf[t]:
                    m = 75 + 25 * n * n_docs // total
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m))
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("columns", [8, 1 << 14])
def test_equals_scoring_every_document(spark, make_docs, monkeypatch, columns):
    monkeypatch.setattr(lexical_search, "COLUMNS", columns)
    monkeypatch.setattr(lexical_search, "ITEMS", 7)
    rng = random.Random(columns)
    kinds = ["The", "É", "x1", "b-c", *(f"w{i}" for i in range(60))]
    def text(n):
        return " ".join(rng.choices(kinds, [40, 9, 9, 9] + [1] * 60, k=n))
    docs = [(i * 3, text(rng.randint(0, 60))) for i in range(300)]
    docs += [(901 + i, docs[7][1]) for i in range(50)] + [(1000, None), (1001, " ? "), (None, text(9)), (1002, "the " * 300_000)]
    items = [(i, text(rng.randint(1, 30))) for i in range(12)] + [(20, None), (21, "nowhere"), (22, docs[7][1])]
    got = best_documents(make_docs([(i, t, "en", "s") for i, t in docs]).repartition(5),
                         spark.createDataFrame([*items, items[0]], "item_id long, text string"), 20)
    assert sorted(map(tuple, got.collect())) == expected(docs, items, 20)


def test_empty_tables(spark, make_docs):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert best_documents(make_docs([]), items).collect() == []
    assert best_documents(make_docs(["a b"]), items.limit(0)).collect() == []
