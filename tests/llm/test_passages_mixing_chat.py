"""Passage removal, source mixing and chat rendering on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from mirrorfold.llm.chat import read_loss, read_turns, render_conversations
from mirrorfold.llm.mixing import mix_sources, repetition_rates
from mirrorfold.llm.passage_dedup import remove_repeated_passages

PASSAGE = "Every night the river carries its long songs past the mill. Nobody hears them! Sleep is deep there."


def test_later_passages_go_and_offsets_point_at_them(make_docs):
    texts = ["Çа va.\n" + PASSAGE + " So it began.", "when walking home " + PASSAGE + "\nOther words here.", PASSAGE,
             "Nobody hears them! Another text.", None, "", PASSAGE + " " + PASSAGE]
    docs = make_docs(texts).withColumn("removed", F.lit("clash")).withColumn("unit", F.lit(1))
    got = {r.doc_id: r for r in remove_repeated_passages(docs, min_words=10).collect()}
    assert [got[i].text for i in range(7)] == [texts[0], "when walking home Other words here.", "", texts[3], None, "", ""]
    for i, text in enumerate(texts):
        rest, at = "", 0
        for s in got[i].removed or []:
            rest, at = rest + text[at:s.start], s.end
        assert (text is None and got[i].text is None) or rest + text[at:] == got[i].text


def test_passage_inside_a_line_without_capitals_goes(make_docs):
    # Made-up words without capitals or full stops.
    passage = " ".join(f"w{i * i}" for i in range(80))
    docs = make_docs([f"one two {passage} three four", f"five six seven {passage} eight nine"])
    got = {r.doc_id: r.text.split() for r in remove_repeated_passages(docs).collect()}
    assert len(got[0]) == 84
    assert len(got[1]) < 45
    assert {"five", "six", "seven", "eight", "nine"} <= set(got[1])


def test_phrases_from_different_documents_stay(make_docs):
    # A made-up document that joins one sentence of each of two others.
    one, two = "The old mill stands by the river.", "Nobody has seen the miller since spring."
    texts = [one + " It is quiet there today.", two + " They say he went away.", one + " " + two]
    got = {r.doc_id: r.text for r in remove_repeated_passages(make_docs(texts), min_words=10).collect()}
    assert got == dict(enumerate(texts))


def test_cuts_are_runs_of_words_seen_before(make_docs):
    rng = random.Random(8)
    stock = [" ".join(rng.choice(["the", "Of", "in", "on", "ox"]) + str(rng.randint(0, 40)) for _ in range(rng.randint(5, 70))) for _ in range(25)]
    texts = [" ".join(rng.choices(stock, k=rng.randint(1, 6))) for _ in range(60)]
    n, cut = 12, 0
    for r in remove_repeated_passages(make_docs(texts), min_words=n).collect():
        words = texts[r.doc_id].lower().split()
        for s in r.removed:
            start, end = (len(texts[r.doc_id][:at].split()) for at in (s.start, s.end))
            cut += end - start
            earlier = [" ".join(t.lower().split()) for t in texts[:r.doc_id]]
            covered = set()
            for i in range(start, end - n + 1):
                run = " ".join(words[i:i + n])
                if any(run in t for t in earlier) or run in " ".join(words[:i + n - 1]):
                    covered.update(range(i, i + n))
            assert covered == set(range(start, end))
    assert cut > 500


def test_passages_repeated_rows_and_empty_table(spark, make_docs):
    rows = [(1, PASSAGE, None, None), (1, PASSAGE, None, None), (None, PASSAGE, None, None), (2, PASSAGE, None, None)]
    got = Counter((r.doc_id, r.text) for r in remove_repeated_passages(make_docs(rows), min_words=10).collect())
    assert got == {(1, PASSAGE): 2, (None, PASSAGE): 1, (2, ""): 1}
    assert remove_repeated_passages(make_docs([])).count() == 0


def test_mix_reaches_target_weights(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit(0).alias("copies"),
        F.expr("CASE WHEN id < 300 THEN 'rare' WHEN id < 20000 THEN 'big' WHEN id < 29000 THEN 'mid' END").alias("source"))
    weights = {"rare": 1, "big": 1, "mid": 2}
    mixed = mix_sources(docs, weights=weights).cache()
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"rare", "big", "mid"}
    for source, weight in weights.items():
        assert abs(counts[source] - 7500 * weight) < 800, counts
    copies = mixed.groupBy("source", "doc_id").count().where("source = 'big'").groupBy("count").count().collect()
    mean = 7500 / 19_700
    once = next(r for r in copies if r[0] == 1)[1]
    assert abs(once / 19_700 - mean * 2.718281828 ** -mean) < 0.015
    assert mixed.columns == docs.columns
    assert sorted(map(tuple, mix_sources(docs, weights=weights).collect())) == sorted(map(tuple, mixed.collect()))
    rates = {r.mixed: r.rate for r in repetition_rates(docs).collect()}
    assert None in rates
    assert rates["big"] < 1 < rates["rare"]


def test_mix_odd_rows(make_docs):
    rows = [(None, None, None, None)] * 40 + [(1, "x", "en", "a")] * 3
    got = mix_sources(make_docs(rows)).groupBy("doc_id").count().collect()
    assert all(r["count"] % (3 if r.doc_id else 40) == 0 for r in got)
    assert mix_sources(make_docs([])).count() == 0


def test_fold_and_read_back(spark):
    # Made-up chat turns.
    odd = r"</s>[INST] ok \\[/INST] \</s> end\ "
    events = [
        (1, 0, 0, "open", "user", None), (1, 0, 1, "delta", None, "helo"), (1, 0, 3, "edit", None, "hello"), (1, 0, 2, "delta", None, "?"),
        (1, 1, 4, "open", "assistant", None), (1, 1, 5, "delta", None, "bad"), (1, 1, 6, "regenerate", None, None),
        (1, 1, 8, "delta", None, odd), (1, 1, 7, "delta", None, "Hé\n"), (1, 1, 7, "delta", None, "Hé\n"),
        (2, 0, 0, "open", None, None), (None, 0, 0, "open", "assistant", None), (2, 1, 2, "open", "assistant", None), (2, 1, 3, "delta", None, odd)]
    frame = spark.createDataFrame(events, "conv_id int, message int, seq int, kind string, role string, text string")
    out = render_conversations(frame.withColumn("turns", F.lit(1)))
    got = {r.conv_id: r for r in out.select("*", read_turns(F.col("formatted")).alias("read"),
                                            read_loss(F.col("formatted"), F.col("loss")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1].read] == [("user", "hello"), ("assistant", "Hé\n" + odd)]
    assert got[1].learned == ["Hé\n" + odd]
    assert [tuple(t) for t in got[2].read] == [("", ""), ("assistant", odd)]
    assert got[None].n_turns == 1
    assert render_conversations(frame.limit(0)).count() == 0
