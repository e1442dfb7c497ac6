"""Ranked search for the texts that best match given ones, by a treap over terms and documents.

The corpus is a grid: a row per search term, a column per document, and in each
cell the term's impact on the document's score. Blocks of columns are kept as K2-treaps: a
quadtree in which each cell has the largest impact inside it and empty
quadrants take no space. A search follows the rows of all its terms down the
tree at once. The weighted maxima of their cells bound the score of every document
in a range of columns, so ranges are taken up best first, and those that
cannot reach the best results so far are never opened.

Every task searches its own documents for all items, and only its best results are
shuffled. Counts and weights are those of the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorfold.llm.words import small_batches, text_bytes
from mirrorfold.session import materialize

#: Documents in one treap.
COLUMNS = 1 << 14
#: Items searched in one pass over the corpus; their terms go to every task.
ITEMS = 2000
#: Ranges opened together.
AT_ONCE = 128
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Place of a quadrant among those a cell has, by the bits of these.
_PLACE = np.array([[(have & ((1 << q) - 1)).bit_count() if have >> q & 1 else -1 for q in range(4)] for have in range(16)])


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters (in lower case), digits and characters beyond ASCII."""
    return text.translate(_TERM_BYTES).split()


def impact(tf: np.ndarray, n_terms: np.ndarray, n_docs: int, total: int) -> np.ndarray:
    """What ``tf`` occurrences in a text of ``n_terms`` count, between 0 and a million."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * (75 + 25 * n_terms * n_docs // total))


class Treap:
    """Impacts of terms (rows) on documents (columns), as a quadtree of maxima."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, n_rows: int, n_columns: int):
        self.depth = max(1, (max(n_rows, n_columns) - 1).bit_length())
        code = np.zeros(len(rows), np.int64)
        for bit in range(self.depth):
            code |= (rows >> bit & 1) << (2 * bit + 1) | (columns >> bit & 1) << (2 * bit)
        order = np.argsort(code)
        code, best = code[order], impacts[order]
        levels = [(best, np.zeros(len(best), np.int64), np.zeros(len(best), np.int64))]
        for _ in range(self.depth):
            first = np.flatnonzero(np.append(True, code[1:] >> 2 != code[:-1] >> 2))
            have = np.bitwise_or.reduceat(1 << (code & 3), first)
            best, code = np.maximum.reduceat(best, first), code[first] >> 2
            levels.append((best, have, first))
        levels.reverse()  # the root comes first, and cell 0 stands for all empty ones
        starts = 1 + np.cumsum([0, *(len(level[0]) for level in levels)])
        self.best = np.concatenate([[0], *(level[0] for level in levels)])
        self._have = np.concatenate([[0], *(level[1] for level in levels)])
        self._first = np.concatenate([[0], *(level[2] + start for level, start in zip(levels, starts[1:], strict=True))])

    def quadrant(self, cells: np.ndarray, which: np.ndarray) -> np.ndarray:
        place = _PLACE[self._have[cells], which]
        return np.where(place < 0, 0, self._first[cells] + place)


class Best:
    """The ``k`` highest scores above 0, those of smaller ids first."""

    def __init__(self, k: int):
        self.k = k
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort([ids, -scores])[:self.k]
        self.scores, self.ids = scores[order], ids[order]

    def may_enter(self, bounds: np.ndarray, ids: np.ndarray) -> np.ndarray:
        if len(self.ids) < self.k:
            return bounds > 0
        return (bounds > self.scores[-1]) | (bounds == self.scores[-1]) & (ids < self.ids[-1])


def search(treap: Treap, doc_ids: np.ndarray, rows: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Add the best documents for terms in ``rows`` to ``best``. ``doc_ids`` ascend."""
    turns = np.stack([2 * (rows >> (treap.depth - 1 - d) & 1) for d in range(treap.depth)])
    cells = np.ones((1, len(rows)), np.int64)
    column, depth = np.zeros(1, np.int64), np.zeros(1, np.int64)
    bound = treap.best[cells] @ weights
    while len(bound):
        top = np.argpartition(-bound, AT_ONCE)[:AT_ONCE] if len(bound) > AT_ONCE else np.arange(len(bound))
        way = turns[depth[top]]
        opened = np.concatenate([treap.quadrant(cells[top], way), treap.quadrant(cells[top], way + 1)])
        sides = np.concatenate([2 * column[top], 2 * column[top] + 1])
        below = np.tile(depth[top] + 1, 2)
        bounds = treap.best[opened] @ weights
        leaf = (below == treap.depth) & (bounds > 0)
        if leaf.any():
            best.add(bounds[leaf], doc_ids[sides[leaf]])
        rest, inner = np.ones(len(bound), bool), below < treap.depth
        rest[top] = False
        bound = np.concatenate([bound[rest], bounds[inner]])
        column, depth = np.concatenate([column[rest], sides[inner]]), np.concatenate([depth[rest], below[inner]])
        first = doc_ids[np.minimum(column << (treap.depth - depth), len(doc_ids) - 1)]
        open_ = best.may_enter(bound, first)
        cells = np.concatenate([cells[rest], opened[inner]])[open_]
        bound, column, depth = bound[open_], column[open_], depth[open_]


def _postings(vocabulary: dict[bytes, int]):
    """Per text its number of terms, and which search terms it has how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            n, found, counts = [], [], []
            for text in text_bytes(batch.column("text")):
                terms = terms_of(text)
                ids, tf = np.unique(np.array([i for i in map(vocabulary.get, terms) if i is not None], np.int32), return_counts=True)
                n.append(len(terms))
                found.append(ids)
                counts.append(tf)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n": pa.array(n, pa.int64()),
                "terms": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found), pa.int32())),
                "tf": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts), pa.int32()))})
    return run


def _search_all(queries: list[tuple[np.ndarray, np.ndarray]], row_of: np.ndarray, n_docs: int, total: int, k: int):
    """The best documents of a task for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]

        def block(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks().sort_by("doc_id")
            terms, tf = table.column("terms").combine_chunks(), table.column("tf").combine_chunks()
            sizes = terms.value_lengths().to_numpy()
            if not sizes.sum():
                return
            doc_ids, n = table.column("doc_id").to_numpy(), table.column("n").to_numpy()
            treap = Treap(row_of[terms.flatten().to_numpy()], np.repeat(np.arange(len(n)), sizes),
                          impact(tf.flatten().to_numpy().astype(np.int64), np.repeat(n, sizes), n_docs, total), len(row_of), len(n))
            for (rows, weights), found in zip(queries, best, strict=True):
                if len(rows):
                    search(treap, doc_ids, rows, weights, found)

        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, COLUMNS):
                part = batch.slice(at, COLUMNS)
                if held and size + part.num_rows > COLUMNS:
                    block(held)
                    held, size = [], 0
                held.append(part)
                size += part.num_rows
        if held:
            block(held)
        yield pa.record_batch({
            "item": pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best]), pa.int32()),
            "doc_id": pa.array(np.concatenate([b.ids for b in best]), pa.int64()),
            "score": pa.array(np.concatenate([b.scores for b in best]), pa.int64())})
    return run


def _search_items(docs: DataFrame, items: list, kind: str, k: int) -> DataFrame:
    """Results of up to about ``ITEMS`` items."""
    spark = docs.sparkSession
    terms = [terms_of((r["text"] or "").encode()) for r in items]
    vocabulary = {t: i for i, t in enumerate(sorted({t for found in terms for t in found}))}
    postings = materialize(docs.mapInArrow(_postings(vocabulary), "doc_id long, n long, terms array<int>, tf array<int>"), "postings")
    n_docs, total = postings.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(vocabulary), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow().to_pylist():
        df[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    row_of = np.empty(len(df), np.int64)
    row_of[np.argsort(-df, kind="stable")] = np.arange(len(df))  # terms of like frequency share cells
    queries = []
    for found in terms:
        ids, repeats = np.unique(np.array([vocabulary[t] for t in found], np.int64), return_counts=True)
        queries.append((row_of[ids], weight[ids] * repeats))
    best = postings.mapInArrow(_search_all(queries, row_of, n_docs, total, k), "item int, doc_id long, score long")
    best = best.withColumn("part", F.spark_partition_id() % 256)
    for groups in (["item", "part"], ["item"]):
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)], f"item int, item_id {kind}")
    return best.join(F.broadcast(names), on="item").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """Return ``item_id, rank, doc_id, score``: the ``k`` documents that match each item's text best.

    A term adds its rarity times its impact for each time the item has it.
    Documents that share no term with an item, or only terms of no weight, are not
    ranked for it. Equal scores rank by ``doc_id``. A NULL text has no terms. Rows of
    ``docs`` without ``doc_id`` are left out, and repeated rows rank one by one. Of rows of
    ``items`` that share an ``item_id``, the text that sorts first is searched for.
    Other columns are ignored.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = materialize(items.groupBy("item_id").agg(F.min("text").alias("text")), "items")
    passes = -(-items.count() // ITEMS)
    results = []
    for i in range(passes):  # the driver holds the items of one pass at a time
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).orderBy("item_id").collect()
        if block:
            results.append(materialize(_search_items(docs, block, kind, k), "found"))
    if not results:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, results)
