"""Language labels, quality verdicts and fingerprints."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mirrorfold.llm.fingerprints import change_fingerprint, fingerprint, fingerprint_text, likeness
from mirrorfold.llm.language_id import identify_languages, keep_identified, label_texts, train_languages, viterbi
from mirrorfold.llm.quality_outliers import chi_square_quantile, quality_verdicts


@pytest.fixture(scope="module")
def model(documents):
    return train_languages(documents.where("doc_id % 2 = 0"), per_language=100)


def test_languages_of_unseen_documents(documents, model):
    unseen = documents.where("doc_id % 2 = 1").withColumn("score", F.lit("clash"))
    right = identify_languages(unseen, model).join(documents, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_mixed_text_gets_spans(documents, model):
    parts = {lang: documents.where(f"lang = '{lang}' and n_chars between 400 and 900").orderBy("doc_id").first().text for lang in ("en", "de")}
    (lang, score, spans), = label_texts([parts["en"] + "\n" + parts["de"]], model)
    assert [s["lang"] for s in spans] == ["en", "de"]
    assert abs(spans[1]["start"] - len(parts["en"])) < 40
    assert lang in parts
    assert 0.3 < score < 0.8


def test_language_odd_rows(make_docs, documents, model):
    docs = make_docs([None, "", " 123 !?", "the and of", "the and of", "Ωμέγα"])
    got = [r.lang_pred for r in identify_languages(docs, model).orderBy("doc_id").collect()]
    assert got[:3] == ["und"] * 3
    assert got[3] == got[4] != "und"
    assert sorted(r.doc_id for r in keep_identified(docs, model).collect()) == [3, 4, 5]
    labelled = documents.where("doc_id < 200").withColumn("known", F.col("lang")).withColumn("lang", F.lit(None).cast("string"))
    assert keep_identified(labelled, model).where("lang = known").count() > 190
    empty = train_languages(make_docs([]))
    assert identify_languages(docs, empty).where("lang_pred = 'und'").count() == 6


def test_unlabelled_texts_stay(make_docs):
    docs = make_docs([(i, t, None, "s") for i, t in enumerate([None, "", " 123 !?", "the and of", "Ωμέγα"])])
    assert sorted(r.doc_id for r in keep_identified(docs, train_languages(docs)).collect()) == [3, 4]


def test_viterbi_equals_trying_all_paths():
    rng = np.random.default_rng(5)
    arrays = [rng.normal(0, 2, (n, 3)) for n in (5, 0, 7, 1, 5)]
    for scores, path in zip(arrays, viterbi(arrays, 1.5), strict=True):
        def value(p, scores=scores):
            return sum(scores[i, s] for i, s in enumerate(p)) - 1.5 * sum(a != b for a, b in itertools.pairwise(p))
        assert np.isclose(value(path), max(map(value, itertools.product(range(3), repeat=len(scores)))))


def plain_counts(text):
    """The fixed rules' statistics, word by word."""
    text = text or ""
    words = [w for w in "".join(" " if c in " \t\n\r\x0b\x0c" else c for c in text).split(" ") if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if any(c not in " \t\n\r\x0b\x0c" for c in line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), dup, len(inside)


def test_quality_counts_and_verdicts(documents, mid_dir):
    rows = quality_verdicts(documents.withColumn("distance", F.lit("clash"))).cache()
    texts = {r.doc_id: r.text for r in documents.collect()}
    for r in rows.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    labels = documents.sparkSession.read.parquet(f"{mid_dir}/labels.parquet")
    shares = {r.quality: r.kept for r in rows.where("not base_failed").join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.99
    assert shares[0] < 0.3


def test_quality_odd_rows(make_docs):
    rows = [(None, None, None, None), (1, "", "en", None), (1, "", "en", None), (2, "a b c d e f g h i\u00a0j k l", None, "s")]
    got = {(r.doc_id, r.n_words, r.kept) for r in quality_verdicts(make_docs(rows)).collect()}
    assert got == {(None, 0, False), (1, 0, False), (2, 11, True)}
    assert quality_verdicts(make_docs([])).count() == 0
    assert abs(chi_square_quantile(0.05, 6) - 12.592) < 0.001


def test_fingerprints_follow_edits_in_any_order(spark):
    rng = random.Random(2)
    lines = [" ".join(rng.choice("abcdefghijkl") * rng.randint(1, 3) for _ in range(12)) for _ in range(30)]
    whole = fingerprint_text("\n".join(lines))
    assert fingerprint_text("\n".join(reversed(lines))) == whole
    assert change_fingerprint(fingerprint_text("\n".join(lines[3:])), added=lines[:3]) == whole
    assert change_fingerprint(whole, removed=lines[5:], added=["new"]) == fingerprint_text("\n".join([*lines[:5], "new"]))
    assert len({fingerprint_text(t) for t in ("a\nb", "a b", "ab", "", "a\nb\nb", "a\nb\n")}) == 6
    other = " ".join(rng.choice("mnopqrstuv") * 2 for _ in range(300))
    rows = [("\n".join(lines), "\n".join(lines[:23]) + other[:200]), ("\n".join(lines), other), (None, ""), ("a", None)]
    got = spark.createDataFrame(rows, "a string, b string").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()
    near, far, same, none = (r[0] for r in got)
    assert near > 0.7 > 0.3 > far
    assert (same, none) == (1.0, 0.0)
