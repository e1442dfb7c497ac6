"""Label the language of each span of a text, and of the text as a whole.

Every word gets a log-likelihood per language from its letter trigrams. The word's
script first narrows the candidates to languages that are written in it. Viterbi
decoding over the words of a text then finds the best labelling in which each
change of language costs a penalty, so a stray word does not break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorfold.llm.words import small_batches

UNKNOWN = "und"
#: First code points of blocks of letters, in order, with their script.
SCRIPTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Indic", 0x0E00: "Thai", 0x0E80: "Asian", 0x10A0: "Georgian",
    0x1100: "Hangul", 0x1200: "Other", 0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "Other", 0x3040: "Kana",
    0x3100: "Han", 0xAC00: "Hangul", 0xD7B0: "Other", 0xF900: "Han", 0xFB00: "Other", 0x20000: "Han"}
_NAMES = sorted(set(SCRIPTS.values()))
_STARTS = np.array(list(SCRIPTS))
_SCRIPT_OF = np.array([_NAMES.index(s) for s in SCRIPTS.values()])
BUCKETS = 1 << 16
#: Added to the score of languages not written in a word's script.
NOT_WRITTEN = -1e4


@dataclass
class LanguageModel:
    """``weights`` has a row of log-probabilities per trigram bucket, ``scripts`` a row of 0 or NOT_WRITTEN per script."""
    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


@cache
def _letters() -> np.ndarray:
    """The lower-case form of every code point that is a letter, and 0 for others."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        ch = chr(c)
        if ch.isalpha():
            low = ch.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def letter_trigrams(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all letters, the first letter and length of each word, and the words' scripts."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    low = np.zeros(len(points) + 2, np.uint32)
    low[1:-1] = _letters()[points]
    at = np.flatnonzero(low)
    grams = low[at - 1] * np.uint32(0x9E3779B1) + low[at] * np.uint32(0x85EBCA6B) + low[at + 1] * np.uint32(0xC2B2AE35)
    grams ^= grams >> np.uint32(15)
    grams *= np.uint32(0x2C1B3C6D)
    first = np.flatnonzero(np.diff(at, prepend=-1) > 1)
    script = _SCRIPT_OF[np.searchsorted(_STARTS, low[at[first]], side="right") - 1]
    return (grams >> np.uint32(16)).astype(np.int64), first, at[first] - 1, script


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts of the texts of one language."""
    grams, scripts, lang = np.zeros(BUCKETS), np.zeros(len(_NAMES)), None
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            found, _, _, script = letter_trigrams(text)
            grams += np.bincount(found, minlength=BUCKETS)
            scripts += np.bincount(script, minlength=len(_NAMES))
    yield pa.record_batch({"lang": [lang], "grams": [grams.tobytes()], "scripts": [scripts.tobytes()]})


def train_languages(docs: DataFrame, per_language: int = 1500, max_languages: int = 200) -> LanguageModel:
    """Learn from ``text`` and non-NULL ``lang`` of a sample of ``docs``.

    About ``per_language`` texts of each of the ``max_languages`` most frequent
    languages are read, chosen by a hash of the text.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(_NAMES), 0), np.float32))
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r.lang, min(1.0, per_language / r["count"]))])
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    sample = labelled.where(draw < F.try_element_at(share, F.col("lang")))
    rows = sorted(sample.groupBy("lang").applyInArrow(
        lambda table: pa.Table.from_batches(_count(table.to_batches())), "lang string, grams binary, scripts binary").collect())
    grams, scripts = (np.stack([np.frombuffer(r[i]) for r in rows], axis=1) for i in (1, 2))
    grams = np.log((grams + 0.5) / (grams.sum(0) + 0.5 * BUCKETS))
    return LanguageModel([r.lang for r in rows], grams.astype(np.float32),
                         np.where(scripts > 0.001 * scripts.sum(0), 0, NOT_WRITTEN).astype(np.float32))


def viterbi(scores: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """The best state for each row of each array, where a change of state costs ``penalty``.

    The arrays advance side by side, the longest first, one row at a time.
    """
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    sizes = np.array([len(scores[i]) for i in order])
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(1, steps + 1), side="right")
    begins = np.append(0, np.cumsum(active))
    offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    flat = np.concatenate([scores[i] for i in order]) if steps else np.zeros((0, 1), np.float32)
    came_from = np.empty(int(begins[-1]), np.int16)
    stayed = np.empty((int(begins[-1]), flat.shape[1]), bool)
    total = flat[offsets[:active[0]]].astype(np.float64) if steps else None
    final = total
    if steps:
        final = total.copy()
    for t in range(1, steps):
        k, rows = active[t], slice(begins[t], begins[t + 1])
        total = total[:k]
        best = total.argmax(1)
        other = total[np.arange(k), best] - penalty
        keep = total >= other[:, None]
        came_from[rows], stayed[rows] = best, keep
        total = np.where(keep, total, other[:, None]) + flat[offsets[:k] + t]
        final[:k] = total
    path = np.empty(len(flat), np.int16)
    state = final.argmax(1) if steps else None
    for t in range(steps - 1, -1, -1):
        k, rows = active[t], slice(begins[t], begins[t + 1])
        path[offsets[:k] + t] = state[:k]
        if t:
            now = state[:k]
            state[:k] = np.where(stayed[rows][np.arange(k), now], now, came_from[rows])
    out: list[np.ndarray] = [None] * len(scores)
    for place, i in enumerate(order):
        out[i] = path[offsets[place]:offsets[place] + sizes[place]] if sizes[place] else np.zeros(0, np.int16)
    return out


def label_texts(texts: list[str | None], model: LanguageModel, penalty: float = 12.0) -> list[tuple[str, float, list[dict]]]:
    """Per text: its language, the share of its letters labelled so, and its spans."""
    scores, places = [], []
    count = len(model.languages)
    for text in texts:
        grams, first, starts, script = letter_trigrams(text or "")
        places.append((starts, np.diff(np.append(first, len(grams)))))
        if len(first) and count:
            scores.append(np.add.reduceat(model.weights[grams], first, axis=0) + model.scripts[script])
        else:
            scores.append(np.zeros((0, max(1, count)), np.float32))
    out = []
    for path, (starts, lengths) in zip(viterbi(scores, penalty), places, strict=True):
        if not len(path):
            out.append((UNKNOWN, 0.0, []))
            continue
        letters = np.bincount(path, lengths, count)
        edges = np.append(np.flatnonzero(np.diff(path, prepend=-1)), len(path))
        spans = [{"start": int(starts[a]), "end": int(starts[b - 1] + lengths[b - 1]), "lang": model.languages[path[a]]}
                 for a, b in zip(edges, edges[1:], strict=False)]
        out.append((model.languages[int(letters.argmax())], float(letters.max() / letters.sum()), spans))
    return out


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score, spans`` for each row of ``docs``.

    ``lang_pred`` is the language of most letters, ``score`` their share and
    ``spans`` the ``start, end`` (characters) and ``lang`` of each stretch. A text
    that is NULL or has no letter is ``und`` with score 0 and no spans. Only
    ``text`` is used; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 8 << 20):
            found = label_texts(batch.column("text").to_pylist(), model)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": [f[0] for f in found],
                                   "score": [f[1] for f in found], "spans": pa.array([f[2] for f in found], kind)})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text has a language, with that language as ``lang``.

    All other columns stay as they are. If ``model`` knows no language, every text
    with a letter stays, with its own ``lang``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 8 << 20):
            texts = batch.column("text").to_pylist()
            if model.languages:
                found = [f[0] for f in label_texts(texts, model)]
                keep = [lang != UNKNOWN for lang in found]
                if "lang" in batch.schema.names:
                    place = batch.schema.get_field_index("lang")
                    batch = batch.set_column(place, batch.schema.field(place), pa.array(found, batch.schema.field(place).type))
            else:
                keep = [any(map(str.isalpha, t or "")) for t in texts]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
