"""Benchmark passages in texts against a search of all word positions."""

from __future__ import annotations

import random
import re

import pytest

from mirrorfold.llm.decontamination import find_leaks, remove_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, items, width=10):
    out = []
    for doc_id, text in docs:
        here, hit, met = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            n = min(width, len(w))
            grams = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
            for i in range(len(here) - n + 1):
                if tuple(here[i:i + n]) in grams:
                    hit.update(range(i, i + n))
                    met.add(item_id)
        out.append((doc_id, len(here), sorted(hit), sorted(met - {None})))
    return sorted(out, key=str)


def found(docs, items, width=10):
    rows = find_leaks(docs, items, width).collect()
    return sorted([(r["doc_id"], r["n_words"], [i for s in r["spans"] for i in range(s["start"], s["end"])], sorted(r["items"]))
                   for r in rows], key=str)


@pytest.mark.parametrize("shortest", [1, 4, 10])
def test_equals_a_search_of_all_positions(spark, make_docs, shortest):
    rng = random.Random(shortest)
    def text(n):
        return " ".join(rng.choice(["Ab", "b,", "É", "c3\n", "d"]) for _ in range(n))
    items = [(i, text(rng.randint(shortest, 16))) for i in range(30)] + [(40, None), (41, "?!"), (None, text(12))]
    items += [(50, items[0][1]), items[1]]
    docs = [(i, " ".join([text(rng.randint(0, 30)), rng.choice(items[:30])[1] if i % 2 else "", text(rng.randint(0, 9))]))
            for i in range(60)]
    docs += [(100, None), (101, ""), (102, " - "), docs[1], (docs[1][0], "other text"), (None, docs[3][1])]
    got = found(make_docs([(i, t, "en", "s") for i, t in docs]), spark.createDataFrame(items, "item_id long, text string"))
    assert got == expected(docs, items)


def test_very_long_text_and_empty_tables(spark, make_docs):
    item = " ".join(f"q{i}" for i in range(20))
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    docs = make_docs(["filler " * 200_003 + item + " end"])
    assert found(docs, items) == [(0, 200_024, list(range(200_003, 200_023)), [7])]
    assert found(docs, items.limit(0)) == [(0, 200_024, [], [])]
    assert found(docs.limit(0), items) == []


def test_removal_of_passages_and_documents(spark, make_docs):
    item = "One two three, four five six seven eight nine TEN eleven."
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    docs = make_docs([f"Keep this: {item} And this!", "Clean, text.", None])
    docs = docs.selectExpr("*", "source as key", "source as spans", "source as items")
    cut = {r["doc_id"]: r["text"] for r in remove_leaks(docs, items).collect()}
    assert cut == {0: "Keep this. And this!", 1: "Clean, text.", 2: None}
    clean = remove_leaks(docs, items, documents=True)
    assert clean.columns == docs.columns
    assert sorted(r["doc_id"] for r in clean.collect()) == [1, 2]
