"""The recurrent model and the corpus-wide word counts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from mirrorfold.llm.recurrent_model import train_recurrent_model
from mirrorfold.llm.text_scores import score_documents
from mirrorfold.llm.words import word_hashes


def test_scores_and_counts_equal_plain_counting(documents):
    extra = documents.sparkSession.createDataFrame([(-1, None), (-2, ""), (-3, "New WORDS here here"), (-3, "New WORDS here here"), (None, "lost id")],
                                                   "doc_id long, text string")
    docs = documents.select("doc_id", "text").union(extra).withColumn("score", F.lit("clash"))
    got = score_documents(docs, learn="doc_id % 3 <> 1", sample_bytes=500_000).collect()
    words = {(r.doc_id, i): [*(r.text or "").encode().lower().split(), None] for i, r in enumerate(docs.collect())}
    c = Counter(w for (d, _), ws in words.items() if d is not None and math.fmod(d, 3) != 1 for w in ws)
    n, v = sum(c.values()), len(c)
    want = sorted((-9 if d is None else d, len(ws), sum(c[w] > 0 for w in ws), round(sum(math.log10((c[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws), 4))
                  for (d, _), ws in words.items())
    assert {r.train_tokens for r in got} == {n}
    for a, b in zip(sorted((-9 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got), want, strict=True):
        assert a[:3] == b[:3]
        assert abs(a[3] - b[3]) < 0.001
    unseen = [r for r in got if not r.learned]
    assert sum(r.score for r in unseen) > 1.15 * sum(r.base_score for r in unseen)
    assert score_documents(docs.limit(0)).count() == 0


def test_model_learns_from_texts_outside_the_sample(documents):
    got = score_documents(documents, learn="doc_id % 3 <> 1", sample_bytes=0).where("not learned").agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > 1.3 * got[1]


def test_long_unseen_words_cost_by_their_length(make_docs):
    # Made-up words without white space.
    docs = make_docs(["the cat sat on the mat"] * 5 + ["qz" * 1_000, "qz" * 100_000])
    got = {r.doc_id: r.score for r in score_documents(docs, learn="doc_id < 5").collect()}
    assert 90 < got[6] / got[5] < 101


def test_model_learns_what_follows_and_windows_do_not_matter():
    # Made-up text in which each word has one successor.
    texts = [(" ".join("abcdefgh"[(i + s) % 8] for i in range(40))).encode() for s in range(8)] * 40
    model = train_recurrent_model(texts, words=16, classes=4, streams=8, epochs=3)
    right, wrong = (model.encode(h) for h in word_hashes([texts[3], b" ".join(sorted(texts[3].split()))]))
    scores = model.score([right, wrong, right[:5]])
    assert scores[0] > -8 > scores[1]
    assert np.allclose(scores, model.score([right, wrong, right[:5]], window_rows=1), atol=1e-3)
    states = np.zeros((1, 16), np.float32)
    logs = model.log_probabilities(np.repeat(states, 16, 0), np.arange(16))
    assert abs(np.exp(logs).sum() - 1) < 1e-5


def test_spellings_sum_to_one():
    model = train_recurrent_model([b"ab ba aab \xc3\xa9 b"], words=4, classes=2)
    p = 10 ** model.spelling.table.reshape(40, 40, 40, 40)[0, 0, 0].astype(float)
    assert abs(p[:-1].sum() + p[-1] * (256 - 6 - 38) - 1) < 1e-4
    one, both = model.spelling.words(b"ab"), model.spelling.words(b" ab\n\nba ")
    assert np.isclose(one[0], both[0])
    assert len(both) == 2
