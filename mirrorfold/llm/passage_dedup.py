"""Remove passages that already occur in an earlier document.

Lines are cut into sentence-like units. A passage is a run of whole units that
together have ``min_words`` words, and one starts at every unit. Their hashes are
grouped over the whole corpus: the occurrence in the smallest ``doc_id`` stays, later
ones are removed. So a text loses only words that follow each other elsewhere too,
never a short phrase that repeats by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorfold.llm.words import sentence_units, small_batches, span_hashes, text_bytes
from mirrorfold.session import materialize

#: Words in the shortest passage that is removed. Cut into whole units, one of 50 still has as many.
MIN_WORDS = 30


def passages(text: bytes, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and end of the passage that starts at each unit, and the first byte of every unit.

    Units too close to the text's end start none.
    """
    hashes, counts, firsts = sentence_units(text)
    words = np.append(0, np.cumsum(counts))
    ends = np.searchsorted(words, words[:-1] + min_words)
    ends = ends[ends < len(words)]
    return span_hashes(hashes, np.arange(len(ends)), ends), ends, firsts


def _passages(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = [passages(t, min_words)[0] for t in text_bytes(batch.column("text"))]
            sizes = [len(f) for f in found]
            yield pa.record_batch({
                "passage": np.concatenate(found).view(np.int64), "doc_id": np.repeat(batch.column("doc_id").to_numpy(), sizes),
                "place": np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])})
    return run


def cut_repeats(text: bytes, repeats: list[tuple[int, int]], min_words: int) -> tuple[str, list[dict]]:
    """The text without repeated passages, and the offsets of what was cut in characters.

    ``repeats`` has the place and hash of passages that occur earlier elsewhere.
    """
    hashes, ends, firsts = passages(text, min_words)
    change = np.zeros(len(firsts) + 1, np.int64)
    for place, passage in repeats:
        if place < len(hashes) and hashes[place].view(np.int64) == passage:
            change[place] += 1
            change[ends[place]] -= 1
    gone = np.concatenate([[False], np.cumsum(change) > 0])
    edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
    kept, spans, at, chars = [], [], 0, 0
    bounds = np.append(firsts, len(text))
    for start, end in bounds[edges]:
        before = text[at:start].decode()
        kept.append(before)
        length = len(text[start:end].decode())
        spans.append({"start": chars + len(before), "end": chars + len(before) + length})
        chars, at = chars + len(before) + length, end
    return "".join([*kept, text[at:].decode()]), spans


def _cut(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in small_batches(batches, "text"):
            texts, spans = [], []
            given = batch.column("text").to_pylist()
            for text, found in zip(given, batch.column("repeats").to_pylist(), strict=True):
                new, gone = (text, []) if not found or text is None else cut_repeats(
                    text.encode(), [(r["place"], r["passage"]) for r in found], min_words)
                texts.append(new)
                spans.append(gone)
            rest = {c: batch.column(c) for c in batch.schema.names if c not in ("text", "repeats")}
            yield pa.record_batch(rest | {"text": pa.array(texts, pa.string()), "removed": pa.array(spans, kind)})
    return run


def cut_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, text, removed`` as below, and ``row``: a struct of the other columns."""
    found = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        _passages(min_words), "passage long, doc_id long, place int")
    first = materialize(found.groupBy("passage").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
                        .where("n > 1").select("passage", "first"), "first")  # written, so that the join can split a common one
    repeats = (found.join(first, on="passage").where(F.struct("doc_id", "place") != F.col("first"))
               .groupBy("doc_id").agg(F.collect_list(F.struct("place", "passage")).alias("repeats")))
    rows = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.join(repeats, on="doc_id", how="left").mapInArrow(
        _cut(min_words), f"doc_id long, row {kind}, text string, removed array<struct<start: long, end: long>>")


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``doc_id, text, removed``: each text without what an earlier one already says.

    ``removed`` lists the cuts as ``start, end`` offsets (characters, end
    exclusive) in the original text. Other columns of ``docs`` are ignored. One
    row comes out per input row. NULL texts stay NULL. Rows without ``doc_id``
    have no rank and stay as they are. Rows that share a ``doc_id`` count as the
    same document, so repeated rows do not remove each other's text.
    """
    return cut_passages(docs.select("doc_id", "text"), min_words).select("doc_id", "text", "removed")
