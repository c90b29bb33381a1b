"""Word shingles of whole texts as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

from corpuslog.llm.worker_cache import worker_cache

#: Word hashes a worker remembers before it starts afresh.
REMEMBERED_WORDS = 200_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """64-bit hash of a word, computed once per worker and word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def hash_words(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(worker_cache("word hashes", WordHashes).__getitem__, words), np.uint64, len(words))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of ``text``.

    Words are what ASCII white space separates, with A-Z lower-cased.  A text of fewer words is one
    shingle; a text without words, or null, has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = hash_words(words)
    width = min(width, len(words))
    count = len(words) - width + 1
    rolled = np.full(count, np.uint64(width), np.uint64)
    for offset in range(width):
        rolled = (rolled + hashes[offset : offset + count]) * _GOLDEN
        rolled ^= rolled >> np.uint64(32)
    return np.unique(mix(rolled))
