"""Shard balance and sequence packing."""

from __future__ import annotations

import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mirrorfold.llm.packing import best_fit, crossover, evolve, join_sequences, pack_documents
from mirrorfold.llm.sharding import kd_shards


def test_shards_are_even_and_slots_gapless(documents):
    rows = kd_shards(documents.withColumn("shard", F.lit("clash")), 24).collect()
    texts = {r.doc_id: r.text.encode() for r in documents.collect()}
    slots, size = defaultdict(list), defaultdict(int)
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]))
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert sorted(slots) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) <= 1.5 * max(map(len, texts.values()))


def test_shards_odd_rows(make_docs):
    rows = kd_shards(make_docs([(None, None, None, None), (1, "a", None, "s"), (1, "a", None, "s"), (2, "", "en", None)]), 3).collect()
    assert sorted(r.size for r in rows) == [8, 8, 9, 9]
    assert kd_shards(make_docs([]), 4).count() == 0


def test_packing_matches_the_tokenizer(documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    extra = documents.sparkSession.createDataFrame(
        [(-1, None), (-2, ""), (-3, " a  b \n c\u00a0 d <|endoftext|> x's "), (-3, "twice"), (-3, "twice")], "doc_id long, text string")
    docs = documents.select("doc_id", "text").where("doc_id < 300").union(extra).withColumn("batch", F.lit("clash"))
    want = []
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]  # only the first piece may be short
        want += [(r.doc_id, n, i, zlib.crc32(np.array(ids[i:j], "<u4").tobytes()))
                 for n, (i, j) in enumerate(itertools.pairwise([*starts, len(ids)]))]
    packed = pack_documents(docs, keep_ids=True).cache()
    rows = packed.collect()
    assert sorted((r.doc_id, r.piece, r.start, r.ids_crc32) for r in rows) == sorted(want)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= -(-sum(r.length for r in rows) // 2048) + 1
    joined = join_sequences(packed).collect()
    assert len(joined) == len(sequences)
    assert all(len(r.ids) == 4 * r.n_tokens for r in joined)
    assert pack_documents(docs.limit(0)).count() == 0


def test_joining_sequences_moves_no_ids(make_docs):
    packed = pack_documents(make_docs([(1, "a b", "en", "s"), (2, "c", "en", "s"), (3, None, None, None)]), keep_ids=True)
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
                for df in (packed, join_sequences(packed))]
    assert shuffles[0] == shuffles[1] > 0


def test_crossover_keeps_every_item_once():
    rng = np.random.default_rng(3)
    sizes = rng.integers(20, 60, 80).tolist()
    a, b = best_fit(range(80), sizes, 100, []), best_fit(range(79, -1, -1), sizes, 100, [])
    for _ in range(20):
        a, b = b, crossover(a, b, sizes, 100, rng)
        assert sorted(i for m in b for i in m) == list(range(80))
        assert all(sum(sizes[i] for i in m) <= 100 for m in b)
    packed = evolve(sizes, 100, 1)
    assert len(packed) <= len(best_fit(sorted(range(80), key=lambda i: -sizes[i]), sizes, 100, []))
