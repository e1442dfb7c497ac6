"""Fingerprints of a document's paragraphs that do not depend on their order.

Each paragraph (line) hashes to a wide vector and a document is the sum of its
paragraphs' vectors, modulo a power of two. Adding or removing a paragraph adds or
subtracts its vector, so a fingerprint can follow edits without the text. The first
part of the vector is a cryptographic hash and tells texts apart. The second adds
+1 or -1 for each three-word run of the paragraph to one of its places; documents
that share most of their wording have similar sums there.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from mirrorfold.llm.words import window_hashes, word_hashes

#: 32-bit numbers that identify, and 16-bit numbers that compare.
EXACT, LIKE = 16, 192


def paragraph_sums(paragraphs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The two parts of the sum of the paragraphs' vectors."""
    digests = b"".join(hashlib.blake2b(p).digest() for p in paragraphs)
    exact = np.frombuffer(digests, "<u4").reshape(-1, EXACT).sum(0, dtype=np.uint32)
    runs = []
    for words in word_hashes(paragraphs):
        runs.append(window_hashes(words, min(3, len(words))) if len(words) else words)
    runs = np.concatenate(runs)
    place = (runs >> np.uint64(8)) % np.uint64(LIKE)
    like = np.bincount(place.astype(np.int64), np.where(runs & np.uint64(1), 1, -1), LIKE)
    return exact, like.astype(np.int64).astype(np.uint16)


def encode_fingerprint(exact: np.ndarray, like: np.ndarray) -> str:
    return base64.b64encode(exact.astype("<u4").tobytes() + like.astype("<u2").tobytes()).decode()


def decode_fingerprint(text: str) -> tuple[np.ndarray, np.ndarray]:
    data = base64.b64decode(text)
    return np.frombuffer(data, "<u4", EXACT), np.frombuffer(data, "<u2", LIKE, 4 * EXACT)


def fingerprint_text(text: str | None) -> str:
    return encode_fingerprint(*paragraph_sums((text or "").encode().split(b"\n")))


def change_fingerprint(fingerprint: str, added: list[str] = (), removed: list[str] = ()) -> str:
    """The fingerprint after adding and removing whole paragraphs."""
    exact, like = decode_fingerprint(fingerprint)
    for paragraphs, sign in ((added, 1), (removed, -1)):
        if paragraphs:
            more, alike = paragraph_sums([p.encode() for p in paragraphs])
            exact, like = (exact + more, like + alike) if sign > 0 else (exact - more, like - alike)
    return encode_fingerprint(exact, like)


def fingerprint(text: Column) -> Column:
    """A document's fingerprint; NULL counts as an empty text."""
    return F.pandas_udf(lambda texts: texts.map(fingerprint_text), "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """How much wording two fingerprints share, from 0 to 1; 1 if they are equal, NULL if one is."""
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right, strict=True):
            if x is None or y is None or x == y:
                out.append(None if x is None or y is None else 1.0)
                continue
            u, v = (decode_fingerprint(f)[1].view(np.int16).astype(float) for f in (x, y))
            size = np.sqrt((u @ u) * (v @ v))
            out.append(min(1.0, max(0.0, u @ v / size)) if size else 0.0)
        return pd.Series(out, dtype="float64")

    return F.pandas_udf(compare, "double")(a, b)
