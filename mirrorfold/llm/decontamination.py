"""Find and remove benchmark passages in training texts.

The n-grams of all benchmark items make up a hash set that every task gets. Each
text is scanned where it lies. Since an n-gram of 10 words holds five words that start
at a multiple of five, most texts are cleared by looking up every fifth place
only. The rest is scanned word by word, and n-grams found in the set are verified
by joining their words with those of the benchmark. Only these hits are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorfold.session import materialize

#: Largest hash set in bytes, 64 or more for each n-gram up to then. A full one lets more n-grams through to the join.
MAX_SET = 1 << 24
#: Benchmark n-grams sent to every task for the join (about 100 bytes each); more are joined by a shuffle.
MAX_BROADCAST = 200_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII letters and digits and all other characters beyond ASCII make up words.
_SPANS = "array<struct<start: int, end: int>>"
_FOUND = "array<struct<start: int, end: int, passage: string>>"
_OTHER = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def words_of(text: Column) -> Column:
    """The words of a text in lower case (A-Z only); none if it is NULL."""
    plain = F.octet_length(text) == F.char_length(text)  # ``lower`` is faster, but right for ASCII only
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.coalesce(F.array_remove(F.split(lower, f"[{_OTHER}]+"), ""), F.array().cast("array<string>"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once per row, also if ``use`` needs it for each part of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _places(words: Column, length: int, step: int = 1) -> Column:
    """Where runs of ``length`` words start, at multiples of ``step``."""
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _hash_set(hashes: DataFrame, n: int) -> Callable[[Column], Column]:
    """A test whether a hash may be among ``hashes``; about one in 200,000 others passes while the set has room."""
    size = min(MAX_SET, 1 << (64 * n).bit_length())

    def slots(value: Column) -> list[Column]:
        return [F.pmod(F.shiftright(value, bits), F.lit(size)).cast("int") for bits in (0, 20, 40)]

    table = bytearray(size)
    for slot in hashes.select(F.explode(F.array(*slots(F.col("hash")))).alias("slot")).distinct().toArrow().column("slot").to_pylist():
        table[slot] = 1
    held = F.lit(bytes(table))
    return lambda value: reduce(and_, [F.substring(held, slot + 1, F.lit(1)) == F.lit(b"\x01") for slot in slots(value)])


def _merged(spans: Column) -> Column:
    """Spans joined where they touch or overlap, in order."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(span))
                .when(span["start"] <= last["end"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(span))))
    return F.aggregate(F.array_sort(spans), F.array().cast(_SPANS), add)


def _scan(docs: DataFrame, items: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Each row's ``doc_id, key, n_words``, and for texts with hits ``doc_id, key, spans, items``.

    ``key`` tells rows of one id and different text apart.
    """
    items = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(width))
    place = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    grams = items.select("item_id", "words", length.alias("length"), place.alias("at")).select(
        "item_id", "length", F.slice("words", F.col("at"), F.col("length")).alias("gram"))
    passages = materialize(grams.groupBy("length", F.concat_ws(" ", "gram").alias("passage"))
                           .agg(F.collect_set("item_id").alias("items"), F.first("gram").alias("gram")), "passages")
    sizes = {r["length"]: r["count"] for r in passages.groupBy("length").count().collect()}  # ``width`` rows at most
    n, step = sum(sizes.values()), (min(sizes, default=1) + 1) // 2
    blocks = passages.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.col("length") - step + 1), lambda i: F.xxhash64(F.slice("gram", i, step)))).alias("hash"))
    known = _hash_set(passages.select(F.xxhash64("gram").alias("hash")).union(blocks), 2 * n)

    def found(words: Column, length: int) -> Column:
        places = F.filter(_places(words, length), lambda i: known(F.xxhash64(F.slice(words, i + 1, length))))
        return F.transform(places, lambda i: F.struct(i.alias("start"), (i + length).alias("end"),
                                                      F.concat_ws(" ", F.slice(words, i + 1, length)).alias("passage")))

    def search(words: Column) -> Column:
        suspect = F.exists(_places(words, step, step), lambda i: known(F.xxhash64(F.slice(words, i + 1, step))))
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.when(suspect, F.flatten(F.array(F.array().cast(_FOUND), *[found(words, k) for k in sizes]))).alias("found"))

    rows = materialize(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"),
                                   once(words_of(F.col("text")), search).alias("seen")), "scanned")
    passages = passages.select("passage", "items")
    hits = (rows.where("size(seen.found) > 0").select("doc_id", "key", F.inline("seen.found"))
            .join(F.broadcast(passages) if n <= MAX_BROADCAST else passages, on="passage")
            .groupBy("doc_id", "key").agg(_merged(F.collect_set(F.struct("start", "end"))).alias("spans"),
                                          F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))
    return rows.select("doc_id", "key", "seen.n_words"), hits


def _with_hits(rows: DataFrame, hits: DataFrame) -> DataFrame:
    hits = hits.withColumnsRenamed({"doc_id": "_id", "key": "_key"})
    return rows.join(hits, on=F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), how="left")


def find_leaks(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Return ``doc_id, n_words, spans, items``: where each text has passages of benchmark items.

    ``items`` needs ``item_id`` and ``text``. A passage is a run of ``width`` words
    of an item, or the whole item if it has fewer. ``spans`` lists ``start, end`` in
    words (end exclusive) without overlaps, and ``items`` the ids of the items met. An
    item without id marks words but is not listed. A NULL text has no words. One row
    comes out per input row, also for repeated rows and rows without ``doc_id``; other
    columns of ``docs`` are ignored.
    """
    rows, hits = _scan(docs.select("doc_id", "text"), items, width)
    return _with_hits(rows, hits).select(
        "doc_id", "n_words", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"),
        F.coalesce("items", F.array()).alias("items"))


def remove_leaks(docs: DataFrame, items: DataFrame, width: int = 10, documents: bool = False) -> DataFrame:
    """``docs`` without the passages that :func:`find_leaks` finds, or without the ``documents`` that hold any.

    White space and punctuation in front of a removed word go with it. All other
    text, and all columns but ``text``, stay as they are.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    found = _with_hits(rows, _scan(docs.select("doc_id", "text"), items, width)[1])
    if documents:
        return found.where("spans is null").select("_row.*")
    pieces = F.regexp_extract_all("text", F.lit(f"[{_OTHER}]*[^{_OTHER}]+"), F.lit(0))
    kept = F.filter(pieces, lambda piece, i: ~F.exists("spans", lambda s: (s["start"] <= i) & (i < s["end"])))
    rest = F.regexp_extract("text", rf"[{_OTHER}]*\z", 0)
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.concat(F.concat_ws("", kept), rest))
    return found.select(*[text.alias(c) if c == "text" else F.col(f"_row.`{c}`").alias(c) for c in docs.columns])
