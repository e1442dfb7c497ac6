"""Score every document by a recurrent language model and by word frequencies.

The recurrent model gets its first weights from a small sample. Then every task
trains them on all its training texts, and the tasks' weights are averaged. Word
frequencies are exact counts over the whole corpus: frequent words are counted where they are read, and
all others travel in packets, dealt by hash, to the task that counts them and
scores each document's share. The recurrent model predicts such a word as "other";
which one it is follows from those counts, or from its spelling if it is new.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorfold.llm.recurrent_model import OTHER, RecurrentModel, Spelling, Training, count_bytes, train_recurrent_model
from mirrorfold.llm.words import small_batches, text_bytes, word_hashes
from mirrorfold.session import materialize

#: Text that one counting task handles, in bytes.
TASK_BYTES = 16 << 20
#: Share of other words that are expected to occur in the training texts.
SEEN = 0.75
#: Words that get an id of their own in the recurrent model, with the end and "other".
WORDS = 1024
#: Numbers in one row when the tasks' results are added up.
PIECE = 1024


def _read(batches: Iterator[pa.RecordBatch], max_bytes: int = 32 << 20):
    """Per slice: ids, training flags, keys of (id, text), lower-case texts and word hashes."""
    for batch in small_batches(batches, "text", max_bytes):
        texts = text_bytes(batch.column("text"))
        ids = batch.column("doc_id").to_pylist()
        keys = np.array([xxhash.xxh3_64_intdigest(t, (i or 0) % 2**64) for t, i in zip(texts, ids, strict=True)], np.uint64)
        texts = [t.lower() for t in texts]
        yield ids, np.array(batch.column("learn").to_pylist(), bool), keys.view(np.int64), texts, word_hashes(texts)


def _send_words(buckets: int):
    """Each slice's words and their frequencies by bucket; bucket -1 has its bytes instead."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, texts, hashed in _read(batches):
            words, times = np.unique(np.concatenate(hashed), return_counts=True)
            to = (words % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(to, kind="stable")
            edges = np.searchsorted(to[order], np.arange(buckets + 1))
            parts = [order[a:b] for a, b in zip(edges, edges[1:], strict=False)]
            yield pa.record_batch({
                "bucket": pa.array(range(-1, buckets), pa.int32()),
                "words": [np.arange(256, dtype=np.uint64).tobytes(), *[words[p].tobytes() for p in parts]],
                "times": [count_bytes(texts).tobytes(), *[times[p].tobytes() for p in parts]]})
    return run


def _most_frequent(table: pa.Table) -> pa.Table:
    """The most frequent words of one bucket."""
    words, times = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("words", np.uint64), ("times", np.int64)))
    found, at = np.unique(words, return_inverse=True)
    total = np.bincount(at, times, len(found)).astype(np.int64)
    most = np.argsort(-total, kind="stable")[:WORDS]
    return pa.table({"bucket": table.column("bucket")[:1], "words": [found[most].tobytes()], "times": [total[most].tobytes()]})


def _train(model: RecurrentModel, streams: int = 512, window: int = 16, rate: float = 0.005):
    """Train on all texts of a task. Pieces of one long row of numbers come out, which add up over tasks:
    how often each id occurs, the weights times the number of words, and the counts of spellings.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(model, weights={k: w.copy() for k, w in model.weights.items()})
        training = Training(own)
        counts, spelled = np.zeros(WORDS), np.zeros(own.spelling.kinds ** 4)
        for _, _, _, texts, hashed in _read(batches):
            coded = [own.encode(h) for h in hashed]
            counts += np.bincount(np.concatenate(coded), minlength=WORDS)
            spelled += own.spelling.count(texts)
            training.read(coded, streams, window, rate)
        row = np.concatenate([counts, *[w.ravel() * counts.sum() for w in own.weights.values()], spelled])
        pieces = [(i, row[at:at + PIECE].tobytes()) for i, at in enumerate(range(0, len(row), PIECE)) if row[at:at + PIECE].any()]
        yield pa.record_batch({"piece": pa.array([p[0] for p in pieces], pa.int32()), "numbers": pa.array([p[1] for p in pieces], pa.binary())})
    return run


def _add_pieces(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(b) for b in table.column("numbers").to_pylist())
    return pa.table({"piece": table.column("piece")[:1], "numbers": [total.tobytes()]})


def train_on_all(texts: DataFrame, start: list[bytes], buckets: int) -> tuple[RecurrentModel, np.ndarray]:
    """A model trained on all rows of ``texts``, with first weights from ``start``, and how often each of its ids occurs."""
    found = {r.bucket: (np.frombuffer(r.words, np.uint64), np.frombuffer(r.times, np.int64)) for r in texts.mapInArrow(
        _send_words(buckets), "bucket int, words binary, times binary").groupBy("bucket").applyInArrow(
        _most_frequent, "bucket int, words binary, times binary").collect()}
    often = np.zeros(256, np.int64)
    if -1 in found:
        values, times = found.pop(-1)
        often[values.astype(np.int64)] = times
    words, times = (np.concatenate([np.zeros(0, kind), *[f[i] for f in found.values()]]) for i, kind in enumerate((np.uint64, np.int64)))
    model = train_recurrent_model(start, words=WORDS, often=words[np.lexsort((words, -times))], spelling=Spelling(often))

    sizes = [WORDS, *[w.size for w in model.weights.values()], model.spelling.kinds ** 4]
    row = np.zeros(sum(sizes))
    for r in texts.mapInArrow(_train(model), "piece int, numbers binary").groupBy("piece").applyInArrow(_add_pieces, "piece int, numbers binary").collect():
        numbers = np.frombuffer(r.numbers)
        row[r.piece * PIECE:r.piece * PIECE + len(numbers)] = numbers
    counts, *weights, spelled = np.split(row, np.cumsum(sizes)[:-1])
    if counts.any():
        model.weights = {k: (w / counts.sum()).astype(np.float32).reshape(old.shape)
                         for (k, old), w in zip(model.weights.items(), weights, strict=True)}
    model.spelling.learn(spelled)
    return model, counts


def _send_rare(model: RecurrentModel, buckets: int):
    """Packets of each text's other words: hash, frequency and spelling, text by text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, learn, keys, texts, hashed in _read(batches):
            words, times, spelled, owners = [], [], [], []
            for i, h in enumerate(hashed):
                other = model.encode(h)[:-1] == OTHER
                found, first, n = np.unique(h[other], return_index=True, return_counts=True)
                words.append(found)
                times.append(n)
                spelled.append(model.spelling.words(texts[i])[other][first].astype(np.float32))
                owners.append(np.full(len(found), i))
            words, times, spelled, owners = map(np.concatenate, (words, times, spelled, owners))
            to = (words % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(to, kind="stable")
            edges = np.searchsorted(to[order], np.arange(buckets + 1))
            rows = []
            for b in np.flatnonzero(np.diff(edges)):
                part = order[edges[b]:edges[b + 1]]
                text, length = np.unique(owners[part], return_counts=True)
                rows.append((int(b), int(keys[0]), words[part].tobytes(), times[part].astype(np.uint32).tobytes(), spelled[part].tobytes(), keys[text].tobytes(),
                             length.astype(np.uint32).tobytes(), learn[text].tobytes()))
            if rows:
                columns = list(zip(*rows, strict=True))
                yield pa.record_batch({"bucket": pa.array(columns[0], pa.int32()), "slice": pa.array(columns[1], pa.int64()), **{
                    c: pa.array(v, pa.binary()) for c, v in zip(("words", "times", "spelled", "keys", "lengths", "learn"), columns[2:], strict=True)}})
    return run


def _count_rare(all_other: float):
    """Sum up each text's words of one bucket; ``all_other`` is the number of other words in training texts.

    ``logs`` adds up log10(c + 0.5), ``known`` the words that occur in training
    texts and ``chosen`` log10 of the words' probabilities among other words. They
    go back to the slice that sent them in one row. A row without slice has the
    number of distinct words.
    """
    def run(table: pa.Table) -> pa.Table:
        def column(name: str, kind) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

        words, times, spelled = column("words", np.uint64), column("times", np.uint32).astype(float), column("spelled", np.float32)
        keys, lengths, learn = column("keys", np.int64), column("lengths", np.uint32).astype(np.int64), column("learn", bool)
        _, word = np.unique(words, return_inverse=True)
        counts = np.bincount(word, times * np.repeat(learn, lengths))
        starts = np.cumsum(lengths) - lengths
        logs = np.add.reduceat(np.log10(counts + 0.5)[word] * times, starts)
        known = np.add.reduceat((counts > 0)[word] * times, starts)
        with np.errstate(divide="ignore"):  # a new word has no share by frequency
            seen = np.log(SEEN * counts[word] / max(all_other, 1.0))
        share = np.logaddexp(seen, np.log(1 - SEEN) + np.log(10) * spelled.astype(float)) / np.log(10)
        chosen = np.add.reduceat(share * times, starts)
        out = np.stack([keys.view(float), logs, known, chosen], 1)
        texts = np.cumsum([len(k) // 8 for k in table.column("keys").to_pylist()])
        distinct = np.array([[np.nan, 0, (counts > 0).sum(), 0]])
        return pa.table({"slice": pa.array([*table.column("slice").to_pylist(), None], pa.int64()),
                         "sums": [part.tobytes() for part in [*np.split(out, texts[:-1]), distinct]]})
    return run


def _add_up(table: pa.Table) -> pa.Table:
    """One row per text of a slice from the sums of all buckets; the number of distinct words has no key."""
    sums = np.frombuffer(b"".join(table.column("sums").to_pylist())).reshape(-1, 4)
    if table.column("slice")[0].as_py() is None:
        return pa.table({"key": pa.array([None], pa.int64()), "logs": [0.0], "known": [int(sums[:, 2].sum())], "chosen": [0.0]})
    keys, at = np.unique(np.ascontiguousarray(sums[:, 0]).view(np.int64), return_inverse=True)
    return pa.table({"key": keys, "logs": np.bincount(at, sums[:, 1]), "known": np.bincount(at, sums[:, 2]).astype(np.int64),
                     "chosen": np.bincount(at, sums[:, 3])})


def _score(model: RecurrentModel, counts: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, known = np.log10(counts + 0.5), counts > 0
        for ids, learn, keys, _, hashed in _read(batches):
            coded = [model.encode(h) for h in hashed]
            scores = model.score(coded)
            frequent = np.zeros((len(ids), 2))
            for i, words in enumerate(coded):
                rest = words[words != OTHER]
                frequent[i] = logs[rest].sum(), known[rest].sum()
            yield pa.record_batch({
                "doc_id": pa.array(ids, pa.int64()), "learn": learn, "key": keys, "n_tokens": np.array([len(c) for c in coded]),
                "logs": frequent[:, 0], "known": frequent[:, 1].astype(np.int64), "score": scores})
    return run


def score_documents(docs: DataFrame, learn: str = "true", sample_bytes: int = 6_000_000) -> DataFrame:
    """Log10 probabilities of every whole text.

    Rows for which the SQL condition ``learn`` holds are the training texts; the
    recurrent model learns from all of them, beginning with about ``sample_bytes``
chosen by hash, which give the weights that all tasks start from. Returns
    for each input row ``doc_id, learned, n_tokens, n_known, train_tokens,
    base_score, score``: whether it is a training text, its words and one end,
    how many of them occur in training texts, the number of training tokens, the
    score by word frequencies (0.5 is added to every count) and the recurrent
    model's. NULL texts are empty: a lone end. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.expr(learn), F.lit(False)).alias("learn"))
    size = F.octet_length(F.encode("text", "utf-8"))
    every, trained = docs.agg(F.sum(size), F.sum(F.when(F.col("learn"), size))).first()
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / float(1 << 53)
    sample = docs.where("learn and text is not null").where(draw < min(1.0, sample_bytes / (trained or 1)))
    start = [r.text.encode().lower() for r in sample.orderBy("doc_id", "text").select("text").collect()]
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), (every or 0) // TASK_BYTES)
    model, counts = train_on_all(docs.where("learn"), start, buckets)
    all_other, counts[OTHER] = counts[OTHER], 0
    packets = docs.mapInArrow(_send_rare(model, buckets), "bucket int, slice long, words binary, times binary, spelled binary, keys binary, lengths binary, learn binary")
    rare = materialize(packets.groupBy("bucket").applyInArrow(_count_rare(all_other), "slice long, sums binary")
                       .groupBy("slice").applyInArrow(_add_up, "key long, logs double, known long, chosen double")
                       .groupBy("key").agg(*[F.sum(c).alias(f"rare_{c}") for c in ("logs", "known", "chosen")]), "rare")
    scored = materialize(docs.mapInArrow(
        _score(model, counts), "doc_id long, learn boolean, key long, n_tokens long, logs double, known long, score double"), "scores")

    tokens = scored.where("learn").agg(F.sum("n_tokens")).first()[0] or 0
    distinct = int((counts > 0).sum()) + (rare.where("key is null").agg(F.sum("rare_known")).first()[0] or 0)
    copies = F.count("*").over(Window.partitionBy("key"))  # repeated rows were summed together
    shares = scored.withColumn("copies", copies).join(rare.where("key is not null"), on="key", how="left")

    def rare_part(name: str):
        return F.coalesce(F.col(f"rare_{name}") / F.col("copies"), F.lit(0.0))

    return shares.select(
        "doc_id", F.col("learn").alias("learned"), "n_tokens", (F.col("known") + rare_part("known")).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_part("logs") - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (distinct + 1)))).alias("base_score"),
        (F.col("score") + rare_part("chosen")).alias("score"))
