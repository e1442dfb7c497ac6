"""Pack tokenized documents into as few fixed-length sequences as possible.

A grouping genetic algorithm works on whole bins. Crossover injects well-filled
bins of one parent into the other, drops the bins that now hold an item twice and
puts displaced items back by best fit. Pieces are dealt into batches of bounded
size; each batch is evolved by several islands in different tasks, whose best
packings migrate to the next island between epochs. An island stops as soon as
its packing reaches the least possible number of bins.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorfold.llm.tokens import Encoder
from mirrorfold.llm.words import small_batches
from mirrorfold.session import materialize

RANKS = "byte_bpe_50k.tiktoken"
#: Pieces of one batch, on average.
BATCH = 4096


def best_fit(items, sizes, capacity: int, bins: list[list[int]]) -> list[list[int]]:
    """Add ``items`` to ``bins``, each where it leaves the least room, or to a new bin."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0
    for b, members in enumerate(bins):
        left = capacity - sum(sizes[i] for i in members)
        room[left].append(b)
        open_rooms |= 1 << left
    for i in items:
        size = sizes[i]
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            b = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
            bins[b].append(i)
        else:
            left, b = capacity, len(bins)
            bins.append([i])
        left -= size
        room[left].append(b)
        open_rooms |= 1 << left
    return bins


def crossover(a: list[list[int]], b: list[list[int]], sizes, capacity: int, rng) -> list[list[int]]:
    """A child of ``a`` that takes over a run of the fullest bins of ``b``."""
    fullest = sorted(b, key=lambda m: -sum(sizes[i] for i in m))
    start = int(rng.integers(0, max(1, len(b) // 4)))
    taken = fullest[start:start + max(1, len(b) // 3)]
    inside = {i for members in taken for i in members}
    child, displaced = [list(m) for m in taken], []
    for members in a:
        if inside.isdisjoint(members):
            child.append(list(members))
        else:
            displaced += [i for i in members if i not in inside]
    return best_fit(sorted(displaced, key=lambda i: -sizes[i]), sizes, capacity, child)


def fitness(bins: list[list[int]], sizes, capacity: int) -> tuple[int, float]:
    """Fewer bins are better; among equals, those with fuller bins."""
    return -len(bins), sum((sum(sizes[i] for i in m) / capacity) ** 2 for m in bins)


def evolve(sizes: list[int], capacity: int, seed: int, migrant: list[list[int]] | None = None,
           population: int = 6, generations: int = 12) -> list[list[int]]:
    """Pack ``sizes`` into bins; ``migrant`` is another island's best packing."""
    least = -(-sum(sizes) // capacity)
    falling = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    best = best_fit(falling, sizes, capacity, [])
    if migrant is not None:
        best = max(best, migrant, key=lambda p: fitness(p, sizes, capacity))
    if len(best) <= least:
        return best
    rng = np.random.default_rng(seed)
    people = [best]
    while len(people) < population:  # falling order, disturbed a little
        noise = rng.normal(0, capacity / 20, len(sizes))
        people.append(best_fit(np.argsort(noise - np.array(sizes)).tolist(), sizes, capacity, []))
    for _ in range(generations):
        people.sort(key=lambda p: fitness(p, sizes, capacity), reverse=True)
        if len(people[0]) <= least:
            break
        half = people[:population // 2]
        people = half + [crossover(half[rng.integers(len(half))], people[rng.integers(len(people))], sizes, capacity, rng)
                         for _ in range(population - len(half))]
    return max(people, key=lambda p: fitness(p, sizes, capacity))


#: Islands that evolve one after the other in a task, in about a second.
ISLANDS_PER_TASK = 8


def _island(capacity: int):
    """Evolve each row's batch, starting from the migrant it carries, if any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, places, used = [], [], []
            for key, island, lengths, migrant in zip(*[batch.column(c).to_pylist() for c in ("batch", "island", "lengths", "bins")], strict=True):
                given = None
                if migrant is not None:
                    given = [[] for _ in range(max(migrant) + 1)]
                    for i, b in enumerate(migrant):
                        given[b].append(i)
                packed = evolve(lengths, capacity, key * 1009 + island, given)
                of, at = np.zeros(len(lengths), np.int32), np.zeros(len(lengths), np.int32)
                for b, members in enumerate(packed):
                    place = 0
                    for i in members:
                        of[i], at[i] = b, place
                        place += lengths[i]
                bins.append(of)
                places.append(at)
                used.append(len(packed))
            yield pa.record_batch({"batch": batch.column("batch"), "island": batch.column("island"), "lengths": batch.column("lengths"),
                                   "bins": pa.array(bins, pa.list_(pa.int32())), "places": pa.array(places, pa.list_(pa.int32())),
                                   "used": pa.array(used, pa.int32())})
    return run


def _cut_tokens(ranks_file: str, capacity: int, end_id: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks_file)
        for batch in small_batches(batches, "text"):
            out: dict[str, list] = {c: [] for c in ("doc_id", "piece", "start", "length", "ids_crc32", "ids", "deal")}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.append(encoder.encode(text or ""), np.uint32(end_id)).astype("<u4")
                edges = sorted({0, *range(len(ids) % capacity, len(ids) + 1, capacity)})
                for piece, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
                    data = ids[start:end].tobytes()
                    row = (doc_id, piece, start, end - start, zlib.crc32(data), data if keep_ids else None,
                           zlib.crc32(f"{doc_id} {piece} {len(out['piece'])}".encode()))
                    for column, value in zip(out.values(), row, strict=True):
                        column.append(value)
            yield pa.record_batch({
                "doc_id": pa.array(out["doc_id"], pa.int64()), "piece": pa.array(out["piece"], pa.int32()),
                **{c: pa.array(out[c], pa.int64()) for c in ("start", "length", "ids_crc32")},
                "ids": pa.array(out["ids"], pa.binary()), "deal": pa.array(out["deal"], pa.int64())})
    return run


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048, end_id: int = 0,
                   islands: int = 2, epochs: int = 2, keep_ids: bool = False) -> DataFrame:
    """Place the token ids of every document in sequences of at most ``capacity``.

    A document is its text's ids and then ``end_id``. Only documents longer than
    a sequence are cut, into full pieces after a first one that may be shorter. Returns one row per piece:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, and with
    ``keep_ids`` the ids as little-endian 32-bit numbers and ``batch``, by which the rows
    are dealt and which has its sequences to itself. NULL and empty texts
    are a lone ``end_id``. Repeated rows are packed as often as they come; other
    columns of ``docs`` are ignored. ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR and must exist on every worker.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, deal long"
    pieces = docs.select("doc_id", "text").mapInArrow(_cut_tokens(ranks, capacity, end_id, keep_ids), schema)
    pieces = materialize(pieces if keep_ids else pieces.drop("ids"), "pieces")
    batches = max(1, round(pieces.count() / BATCH))
    pieces = pieces.withColumn("batch", F.pmod("deal", F.lit(batches)))

    lengths = F.array_sort(F.collect_list(F.col("length").cast("int")))  # about BATCH numbers
    groups = pieces.groupBy("batch").agg(lengths.alias("lengths"))
    state = groups.select("batch", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), "lengths",
                          F.lit(None).cast("array<int>").alias("bins"))
    packed = "batch long, island int, lengths array<int>, bins array<int>, places array<int>, used int"
    tasks = -(-batches * islands // ISLANDS_PER_TASK)  # a fixed number, as the rows are few but take long
    for _ in range(epochs):
        done = materialize(state.repartition(tasks, "batch", "island").mapInArrow(_island(capacity), packed), "islands")
        state = done.select("batch", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), "lengths", "bins")
    best = done.groupBy("batch").agg(F.min_by(F.struct("bins", "places"), F.struct("used", "island")).alias("best"))
    first = Window.partitionBy("batch").orderBy("length", "deal", "doc_id", "piece")
    place = F.element_at("best.places", F.col("rank"))
    return (pieces.withColumn("rank", F.row_number().over(first)).join(best, on="batch")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("batch") * (1 << 20) + F.element_at("best.bins", F.col("rank"))).alias("sequence_id"),
                    place.cast("long").alias("offset"), *(["ids", "batch"] if keep_ids else [])))


def join_sequences(pieces: DataFrame) -> DataFrame:
    """Training sequences, ``sequence_id, n_tokens, doc_ids, ids``, from packed pieces with ids.

    The pieces of a batch lie together already, so grouping by it too spares the ids another shuffle.
    """
    part = F.struct("offset", "doc_id", "length", "ids")
    rows = pieces.groupBy("batch", "sequence_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))  # at most capacity tokens
    return rows.select("sequence_id", F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("n_tokens"),
                       F.transform("parts", lambda p: p["doc_id"]).alias("doc_ids"),
                       F.aggregate("parts", F.lit(b""), lambda b, p: F.concat(b, p["ids"])).alias("ids"))
