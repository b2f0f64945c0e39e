"""Hashed words and word n-grams of many texts at once, as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: Different words a task remembers; beyond that it starts again, which changes no result.
WORDS_KEPT = 200_000


class WordHashes(dict):
    """The 64-bit hash of each word, worked out when first asked for."""

    def __missing__(self, word: str) -> int:
        import xxhash

        if len(self) >= WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words of ``texts`` in a row, and the number of words of each text."""
        words = [(t or "").split() for t in texts]
        lengths = np.array([len(w) for w in words], np.int64)
        hashes = np.fromiter((self[w] for own in words for w in own), np.uint64, int(lengths.sum()))
        return hashes, lengths


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with its bits spread evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ngrams_from(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each position on; the last ``n - 1`` positions have none.

    Positions whose words reach into the next text must be left out by the caller.
    """
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - n + 1 + i])
    return total
