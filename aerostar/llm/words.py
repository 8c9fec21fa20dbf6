"""Words and word-shingle hashes of UTF-8 texts, for use inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hash of each word (bytes); remembers recent words, in bounded memory."""

    def __init__(self, most: int = 300_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))

    @staticmethod
    def whole(hashes: np.ndarray) -> int:
        """Signed 64-bit hash of a sequence of word hashes."""
        value = xxhash.xxh3_64_intdigest(hashes.tobytes())
        return value - (1 << 64) if value >> 63 else value


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(text: bytes | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words in a text.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text with fewer words is one shingle; a text without words, or NULL, has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, dtype=np.uint64)
    own = hashes.of(words)
    width = min(width, len(own))
    count = len(own) - width + 1
    rolled = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        rolled = mixed(rolled * _MIX + own[k : k + count])
    return np.unique(rolled)
