"""Token ids of a byte-level BPE vocabulary, for code that runs inside tasks."""

from __future__ import annotations

import base64
import re

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words kept by each task.
CACHED_WORDS = 400_000
_RUN = re.compile(r"\s\s")


class Encoder:
    """Encodes texts word by word and remembers the words.

    A space between two other characters always starts a new piece for the
    vocabulary's split pattern, so words can be encoded on their own. Texts with
    runs of white space are encoded whole. Strings of special tokens are ordinary
    text.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._words: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        if _RUN.search(text):
            return np.array(self._encode(text), np.uint32)
        known = self._words
        first, *words = text.split(" ")
        parts = [np.array(self._encode(first), np.uint32).tobytes()]
        for word in words:
            ids = known.get(word)
            if ids is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                ids = known[word] = np.array(self._encode(" " + word), np.uint32).tobytes()
            parts.append(ids)
        return np.frombuffer(b"".join(parts), np.uint32)
