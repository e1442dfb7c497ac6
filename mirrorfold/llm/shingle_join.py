"""Documents whose word shingles overlap, found by T-occurrence search.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold, so they must share at least T shingles. DivideSkip looks for sets
that occur T times in the inverted lists of a query's shingles: the T-1 longest
lists are set aside, the short ones are merged, and every document met there is
probed in the long lists by binary search until T is reached or out of reach.

Here the short lists are merged by a shuffle on the shingle; every document
posts only its rarest shingles, n - T + 1 of them, and two linked documents are
sure to meet in one of these lists. The long lists are never built: a probe
looks a shingle up in the other document's own sorted set.

Equal sets are one node throughout, and nodes already connected are not compared
again. Near copies meet in many lists, so links are sought in steps: first each set is
compared with the nearest of the sets that lead its lists, then sets still apart from
the rest of their longest list with the nearest one there, and only what is left with all
others. So a group of copies costs a number of comparisons in proportion to its
size. Nothing is capped or sampled, so the components are those of all links. The
links themselves are not listed or counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorfold.llm.words import mix, small_batches, text_bytes, window_hashes, word_hashes
from mirrorfold.operators.graph import connected_components
from mirrorfold.session import discard, materialize

#: Bits of the outline that rules out most pairs before their sets are read.
BINS = 1024
#: Members of a list compared in one task; longer lists are cut into cells.
TILE = 4096
#: Text whose shingles are made at once; these take several times its memory.
BATCH_BYTES = 2 << 20


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingles; a text of fewer words is a single shingle."""
    if 0 < len(words) < width:
        return window_hashes(words, len(words))
    return np.unique(window_hashes(words, width))


def _set_id(shingles: np.ndarray) -> int:
    total = np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)
    return int(mix(total).view(np.int64)[0])


def least_overlap(n: int, percent: int) -> int:
    """The fewest shingles a set of ``n`` shares with any set it links to."""
    return -(-percent * n // 100)


def outline(shingles: np.ndarray) -> bytes:
    """One bit per bin: whether an odd number of shingles falls in it."""
    return np.packbits(np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=BINS) & 1).tobytes()


def fine_outline(shingles: np.ndarray) -> bytes:
    """Like :func:`outline`, with about as many bins as shingles: in large sets, a fixed number tells nothing apart."""
    bins = 1 << max(6, len(shingles).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1).tobytes()


def finely_apart(a: bytes, b: bytes) -> int:
    """The fewest shingles that only one of two sets has, by their fine outlines; the longer one is folded to fit."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum(dtype=np.int64))


def outline_bits(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, BINS // 64)


def apart(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The fewest shingles that only one of two sets has: as many as differ in their outlines' bits and their sizes."""
    return np.maximum(np.bitwise_count(a ^ b).sum(-1, dtype=np.int64), np.abs(n_a - n_b))


def may_link(distance: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes, this far apart, can reach the similarity."""
    return (100 + percent) * distance <= (100 - percent) * (n_a + n_b)


def _sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    texts = [t.lower() for t in text_bytes(batch.column("text"))]
    return [shingle_set(w, width) for w in word_hashes(texts)]


def _outlines(width: int):
    """Per document its set's size, id and outline; also counts of shingles met more than once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = _sets(batch, width)
            found, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts > 1
            n, m = len(sets), int(often.sum())
            yield pa.record_batch({
                "doc_id": pa.concat_arrays([batch.column("doc_id"), pa.nulls(m, pa.int64())]),
                "n_shingles": pa.array([len(s) for s in sets] + [None] * m, pa.int64()),
                "set_id": pa.array([_set_id(s) for s in sets] + [None] * m, pa.int64()),
                "outline": pa.array([outline(s) for s in sets] + [None] * m, pa.binary()),
                "fine": pa.array([fine_outline(s) for s in sets] + [None] * m, pa.binary()),
                "shingle": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(found[often].view(np.int64))]),
                "met": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(counts[often])])})
    return run


def _postings(width: int, percent: int, common: np.ndarray, counts: np.ndarray):
    """Each set's rarest shingles, as many as make sure that linked sets share one.

    Any order of shingles gives right results if all documents use the same
    one. This one puts the most common shingles last and others by hash.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            ids, keys, seen = [], [], set()
            for s in _sets(batch, width):
                if not len(s) or (node := _set_id(s)) in seen:
                    continue
                seen.add(node)
                if len(common):
                    at = np.minimum(np.searchsorted(common, s), len(common) - 1)
                    s = s[np.argsort(np.where(common[at] == s, counts[at], 0), kind="stable")]
                s = s[:len(s) - least_overlap(len(s), percent) + 1]
                keys.append(s)
                ids.append(np.full(len(s), node))
            if keys:
                yield pa.record_batch({"shingle": np.concatenate(keys).view(np.int64),
                                       "set_id": np.concatenate(ids)})
    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            sets = _sets(batch, width)
            yield pa.record_batch({"set_id": pa.array([_set_id(s) for s in sets], pa.int64()),
                                   "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})
    return run


def reaches(a: np.ndarray, b: np.ndarray, percent: int, step: int = 256) -> bool:
    """Whether two sorted sets reach the similarity, probing the larger one in steps."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return False
    need = -(-percent * (len(a) + len(b)) // (100 + percent))
    found = 0
    for i in range(0, len(a), step):
        if found + len(a) - i < need:
            return False
        part = a[i:i + step]
        found += int((b[np.minimum(np.searchsorted(b, part), len(b) - 1)] == part).sum())
    return found >= need


def _likely(percent: int):
    """Pairs whose outlines differ by no more than linked sets can, and by how much."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n_a, n_b = batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()
            distance = apart(outline_bits(batch.column("outline_a")), outline_bits(batch.column("outline_b")), n_a, n_b)
            found = pa.record_batch({"a": batch.column("a"), "b": batch.column("b"), "apart": pa.array(distance)})
            yield found.filter(pa.array(may_link(distance, n_a, n_b, percent)))
    return run


def _finely_likely(percent: int):
    """Pairs whose fine outlines differ by no more than linked sets can."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = np.array([finely_apart(a.as_py(), b.as_py()) for a, b in zip(batch.column("fine_a"), batch.column("fine_b"), strict=True)], np.int64)
            keep = may_link(distance, batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _unconnected(percent: int, nearest: bool = False):
    """Pairs of one list (or one cell of a long one) that are not connected yet and may link.

    Rows come sorted by list. Members of the largest connected part are compared
    with the others only. With ``nearest``, each of the others gets one pair at most.
    """
    def pairs(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids, part, n = (rows.column(c).to_numpy() for c in ("set_id", "part", "n_shingles"))
        bits = outline_bits(rows.column("outline"))
        cell = np.stack([rows.column("shingle").to_numpy(), *(c.to_numpy() for c in rows.column("cell").combine_chunks().flatten())])
        edges = np.append(np.flatnonzero(np.append(True, (cell[:, 1:] != cell[:, :-1]).any(0))), len(ids))
        for start, end in zip(edges, edges[1:], strict=False):
            if (part[start:end] == part[start]).all():
                continue
            here = slice(start, end)
            values, counts = np.unique(part[here], return_counts=True)
            for i in start + np.flatnonzero(part[here] != values[counts.argmax()]):
                distance = apart(bits[here], bits[i], n[here], n[i])
                near = np.flatnonzero(may_link(distance, n[here], n[i], percent) & (part[here] != part[i]))
                if nearest and len(near):
                    near = near[[distance[near].argmin()]]
                found = ids[here][near]
                if len(found):
                    yield np.minimum(found, ids[i]), np.maximum(found, ids[i])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None and not batch.num_rows:
                continue
            ready, tail = held, []
            if batch is not None:  # the last list may go on in the next batch
                shingle = batch.column("shingle").to_numpy()
                cut = int(np.searchsorted(shingle, shingle[-1]))
                ready, tail = [*held, batch.slice(0, cut)] if cut else [], [batch.slice(cut)] if cut else [*held, batch]
                if not cut and held and held[-1].column("shingle")[-1].as_py() != shingle[0]:
                    ready, tail = held, [batch]
            held = tail
            found = list(pairs(pa.Table.from_batches(ready))) if ready else []
            if found:
                a, b = np.unique(np.concatenate([np.stack(f) for f in found], axis=1), axis=1)
                yield pa.record_batch({"a": a, "b": b})
    return run


def _probe(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [reaches(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), percent)
                    for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _links(docs: DataFrame, nodes: DataFrame, likely: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ``likely`` that reach the similarity. ``likely`` is read for the last time.

    Whole sets are sent only for pairs that their fine outlines, 64 times smaller, do not rule out.
    """
    outlined = likely.select("a", "b")
    for side in "ab":
        outlined = outlined.join(nodes.select(F.col("set_id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                              F.col("fine").alias(f"fine_{side}")), on=side)
    coarse, likely = likely, materialize(outlined.mapInArrow(_finely_likely(percent), "a long, b long"), "likely")
    discard(coarse)
    wanted = likely.select(F.col("a").alias("set_id")).union(likely.select("b")).distinct()
    readers = nodes.join(wanted, on="set_id").select("doc_id")
    sets = materialize(docs.join(readers, on="doc_id", how="left_semi")
                       .mapInArrow(_full_sets(width), "set_id long, shingles binary")
                       .join(wanted, on="set_id", how="left_semi").dropDuplicates(["set_id"]), "sets")
    pairs = likely.select("a", "b")
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("shingles").alias(f"shingles_{side}")), on=side)
    links = materialize(pairs.mapInArrow(_probe(percent), "a long, b long"), "links")
    discard(likely, sets)
    return links


def shingle_components(docs: DataFrame, width: int = 5, percent: int = 80,
                       common_shingles: int = 500_000) -> DataFrame:
    """Label each document with the smallest id that links of similar texts lead to.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. A
    set holds the distinct runs of ``width`` words in lower case (A-Z only). Two
    documents link when ``100 * shared >= percent * union``. Returns one row per
    input row: ``doc_id, n_shingles, component_id``. A NULL, empty or blank text
    has no shingles and links with nothing. Repeated rows are returned as often
    as they come. A row without ``doc_id`` links with nothing and has a NULL
    component. ``common_shingles`` bounds the list of the corpus's most common
    shingles that every task gets (16 bytes each); it affects speed only.
    """
    docs = docs.select("doc_id", "text")
    seen = materialize(docs.mapInArrow(
        _outlines(width), "doc_id long, n_shingles long, set_id long, outline binary, fine binary, shingle long, met long"), "outlines")
    known = seen.where(F.col("n_shingles").isNotNull())
    common = (seen.where(F.col("shingle").isNotNull()).groupBy("shingle").agg(F.sum("met").alias("met"))
              .where("met >= 32").orderBy(F.desc("met"), "shingle").limit(common_shingles).toArrow())
    keys = common.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    counts = common.column("met").to_numpy()[order]

    nodes = materialize(known.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
                        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                             F.first("outline").alias("outline"), F.first("fine").alias("fine")), "nodes")
    postings = (docs.where("doc_id is not null")
                .mapInArrow(_postings(width, percent, keys[order], counts), "shingle long, set_id long"))
    lists = materialize(postings.groupBy("shingle").agg(F.min("set_id").alias("pivot"), F.max("set_id").alias("last"))
                        .where("pivot < last").drop("last"), "lists")  # written, so that the join can split a long list
    members_written = materialize(postings.join(lists, on="shingle"), "members")
    members = members_written.distinct()
    discard(lists)
    facts = nodes.select("set_id", "n_shingles", "outline")

    def connected(edges: DataFrame) -> DataFrame:
        ends = edges.select(F.col("a").alias("set_id")).union(edges.select("b")).distinct()
        return connected_components(ends, edges.select(F.col("a").alias("src"), F.col("b").alias("dst")), "set_id")

    def divided(parts: DataFrame) -> DataFrame:
        """Members of the lists of three or more that hold several parts, with the number of cells a list is cut into.

        Near copies meet in hundreds of lists with the same members; one list stands for all of these.
        """
        labelled = materialize(members.join(parts, on="set_id", how="left").select(
            "shingle", "set_id", F.coalesce("cluster_id", "set_id").alias("part")), "labelled")
        several = (labelled.groupBy("shingle").agg(F.min("part").alias("p"), F.max("part").alias("q"), F.count("*").alias("k"),
                                                       F.bit_xor(F.xxhash64("set_id")).alias("members"))
                   .where("p < q and k > 2").groupBy("k", "members").agg(F.min("shingle").alias("shingle"))
                   .select("shingle", "k", F.ceil(F.col("k") / TILE).cast("int").alias("tiles")))
        rows = materialize(labelled.join(several, on="shingle"), "divided")
        discard(labelled)
        return rows

    def compared(rows: DataFrame, nearest: bool) -> DataFrame:
        cells = rows.join(facts, on="set_id").select("shingle", "set_id", "part", "cell", "n_shingles", "outline")
        return (cells.repartition("shingle", "cell").sortWithinPartitions("shingle", "cell")
                .mapInArrow(_unconnected(percent, nearest), "a long, b long").distinct())

    stars = members.where("set_id <> pivot").select(F.col("pivot").alias("a"), F.col("set_id").alias("b")).distinct()
    for side in "ab":
        stars = stars.join(facts.withColumnsRenamed({"set_id": side, "n_shingles": f"n_{side}", "outline": f"outline_{side}"}), on=side)
    stars = materialize(stars.mapInArrow(_likely(percent), "a long, b long, apart long"), "stars")
    first = stars.groupBy("b").agg(F.min_by("a", F.struct("apart", "a")).alias("a"))
    links = _links(docs, nodes, materialize(first, "pairs"), width, percent)

    own = F.pmod("set_id", "tiles")
    rows = divided(connected(links))
    longest = rows.groupBy("set_id").agg(F.max_by(F.struct("shingle", "part", "tiles"), F.struct("k", "shingle")).alias("list"))
    longest = longest.select("set_id", "list.*").withColumn("cell", F.struct(own.alias("i"), own.alias("j")))
    links = links.union(_links(docs, nodes, materialize(compared(longest, nearest=True), "pairs"), width, percent))
    discard(rows)

    parts = materialize(connected(links), "parts")
    rows = divided(parts)
    cells = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                        lambda t: F.struct(F.least(own, t).alias("i"), F.greatest(own, t).alias("j")))
    left = stars.select("a", "b")  # leaders that were not the nearest
    for side in "ab":
        left = left.join(parts.withColumnsRenamed({"set_id": side, "cluster_id": f"part_{side}"}), on=side, how="left")
    left = left.where(F.coalesce("part_a", "a") != F.coalesce("part_b", "b")).select("a", "b")
    pairs = materialize(left.union(compared(rows.withColumn("cell", F.explode(cells)), nearest=False)).distinct(), "pairs")
    links = links.union(_links(docs, nodes, pairs, width, percent))
    discard(rows, stars, parts, members_written)

    parts = nodes.join(connected(links), on="set_id", how="left").select(
        "set_id", "doc_id", F.coalesce("cluster_id", "set_id").alias("part"))
    smallest = parts.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    labels = materialize(parts.join(smallest, on="part").select("set_id", "component_id"), "labels")
    return (known.join(labels, on="set_id", how="left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNull(), None).when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))
