"""Words and stable word hashes of UTF-8 texts, for code that runs inside tasks.

A word is a run of bytes other than ASCII white space (tab to carriage return,
and space), which is what ``bytes.split`` splits on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; longer texts are cut at white space.
CHUNK = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_EMPTY = np.zeros(0, np.uint64)
_powers: list[np.ndarray] = [_EMPTY, _EMPTY]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, up to ``n``."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(max(n, CHUNK), base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _hash_block(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``block`` and where they start."""
    data = np.frombuffer(block, np.uint8)
    if not len(data):
        return _EMPTY, np.zeros(0, np.int64)
    space = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return _EMPTY, starts
    power, inverse = _power_tables(len(data))
    sums = np.add.reduceat(_BYTE[data] * power[:len(data)], starts)
    return mix(sums * inverse[starts]), starts


def _blocks(text: bytes) -> Iterator[bytes]:
    at = 0
    while len(text) - at > CHUNK:
        window = np.flatnonzero(_SPACE[np.frombuffer(text, np.uint8, CHUNK, at)])
        if len(window):
            end = at + int(window[-1]) + 1
        else:
            rest = np.flatnonzero(_SPACE[np.frombuffer(text, np.uint8, -1, at)])
            end = at + int(rest[0]) + 1 if len(rest) else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """A stable 64-bit hash of every word, one array for each text."""
    out: list[np.ndarray] = []
    group: list[bytes] = []
    size = 0

    def flush() -> None:
        hashes, starts = _hash_block(b"\n".join(group))
        ends = np.cumsum([len(t) + 1 for t in group])
        out.extend(np.split(hashes, np.searchsorted(starts, ends[:-1])))
        group.clear()

    for text in texts:
        if len(text) > CHUNK:
            if group:
                flush()
                size = 0
            out.append(np.concatenate([_hash_block(b)[0] for b in _blocks(text)]))
            continue
        if size + len(text) > CHUNK and group:
            flush()
            size = 0
        group.append(text)
        size += len(text) + 1
    if group:
        flush()
    return out


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; none if there are fewer words."""
    if len(words) < width:
        return _EMPTY
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + words[i:len(words) - width + 1 + i]
    return mix(total)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs of ``values`` from each start up to its end (exclusive)."""
    power, inverse = _power_tables(len(values) + 1)
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(values * power[:len(values)]))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def _least(words: np.ndarray, reach: int = 4) -> np.ndarray:
    """Whether each hash is below the ``reach`` before it and not above those after it."""
    least = np.ones(len(words), bool)
    for k in range(1, min(reach, len(words) - 1) + 1):
        least[k:] &= words[k:] < words[:-k]
        least[:-k] &= words[:-k] <= words[k:]
    return least


def sentence_units(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, word count and first byte of each sentence-like unit of a text.

    A unit starts after a line break, after a word that ends in ``. ! ?``, at a
    capital letter, and at words whose hash is the least among their neighbours,
    about one in nine. So text pasted
    into the middle of a sentence, or of a line without capitals and full stops,
    soon starts a unit of its own. Case and white space do not count in the hash. A
    unit never spans more than ``CHUNK`` bytes.
    """
    hashes, counts, firsts = [], [], []
    base = 0
    for block in _blocks(text):
        words, starts = _hash_block(block.lower())
        if len(words):
            data = np.frombuffer(block, np.uint8)
            lead, after = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
            opens = (lead >= 65) & (lead <= 90) | (lead == 0xC3) & (after >= 0x80) & (after <= 0x9E)
            breaks = np.cumsum(data == 10)[starts]
            last = np.flatnonzero(~_SPACE[data] & np.r_[_SPACE[data[1:]], True])
            opens[1:] |= (breaks[1:] != breaks[:-1]) | np.isin(data[last[:-1]], (33, 46, 63))
            opens |= _least(words)
            opens[0] = True
            at = np.flatnonzero(opens)
            power, inverse = _power_tables(len(words))
            hashes.append(mix(np.add.reduceat(words * power[:len(words)], at) * inverse[at]))
            counts.append(np.diff(np.append(at, len(words))))
            firsts.append(starts[at] + base)
        base += len(block)
    if not hashes:
        return _EMPTY, np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(counts), np.concatenate(firsts)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; NULL gives an empty text."""
    return [b or b"" for b in column.cast(pa.large_binary()).to_pylist()]


def small_batches(batches: Iterator[pa.RecordBatch], column: str,
                  max_bytes: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``max_bytes`` in each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        pieces = max(1, min(batch.num_rows, batch.column(column).nbytes // max_bytes))
        step = -(-batch.num_rows // pieces)
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)
