"""Token ids of a byte-level BPE vocabulary for texts of any shape.

The vocabulary's split pattern looks ahead after white space, and the engine that runs it gives
up on very long runs of it. Such a run is one part of the split up to its last character, so it
is encoded by itself, and the ids stay the same.
"""

from __future__ import annotations

import base64

import numpy as np
import regex
import tiktoken

# How the vocabulary's tokenizer splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = regex.compile(r"\p{White_Space}{5000,}")


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Tokens and their ids from lines of a base64 token and an id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, vocabulary.splitlines()))}


class ByteTokenizer:
    """Encodes with given ranks; the names of special tokens are theirs in any text."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None) -> None:
        self._model = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special or {})
        self._space = tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if len(text) < 5000 or not LONG_SPACE.search(text):
            return self._encoded(text)
        parts, done = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            parts += [self._encoded(text[done:run.start()]), np.array(self._space.encode_ordinary(text[run.start():end]), np.uint32)]
            done = end
        return np.concatenate([*parts, self._encoded(text[done:])])

    def _encoded(self, text: str) -> np.ndarray:
        return self._model.encode_to_numpy(text, allowed_special="all")
