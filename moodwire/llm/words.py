"""Vectorized tokenization of text batches into 64-bit word hashes.

A word is a case-folded run of letters and digits in any script, so anything built on these hashes
is insensitive to punctuation and whitespace.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from moodwire.llm.batches import lengths_to_offsets

# Keep text chunks small enough to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

_HASH_BASE = 0x9E3779B97F4A7C15


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts; those of text `i` are `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray
    text_starts: np.ndarray

    def span(self, text_idx: int, first_word: int, last_word: int) -> tuple[int, int]:
        """Return the (start, end) code point offsets of an inclusive word range within a text."""
        start, end = (
            self.edges[self.bounds[text_idx] + [first_word, last_word], [0, 1]]
            - self.text_starts[text_idx]
        )
        return int(start), int(end)


class WordHasher:
    """Computes a polynomial hash of each word's code points without a per-word Python loop."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = code_points.view("U1")
        self._folded = np.where(np.strings.isalnum(characters), code_points, 0)
        is_upper = np.strings.isupper(characters) & (self._folded > 0)
        self._folded[is_upper] = [
            ord(char.lower()[0]) for char in characters[is_upper].tolist()
        ]
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def read(self, texts: Sequence[str]) -> HashedWords:
        """Tokenize the texts and hash each word."""
        encoded = f" {' '.join(texts)} ".encode("utf-32-le")
        code_points = self._folded.take(np.frombuffer(encoded, np.uint32))
        if len(code_points) > len(self._powers):
            self._powers, self._inverse_powers = (
                np.full(len(code_points), base, np.uint64).cumprod()
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
            )
        in_word = code_points > 0
        edges = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2)
        word_starts = edges[:, 0].copy()
        sums = np.add.reduceat(
            code_points * self._powers[: len(code_points)], word_starts
        )
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        hashes = mix64(sums * self._inverse_powers[word_starts])
        return HashedWords(
            hashes, np.searchsorted(word_starts, text_starts), edges, text_starts
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
