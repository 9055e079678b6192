"""Hashed word shingles of whole texts.

Words are runs of bytes other than ASCII white space; A-Z count as lower case.
A shingle's hash depends on its words and their order only.
"""

from __future__ import annotations

import numpy as np
import xxhash

REMEMBERED_WORDS = 100_000
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class WordHashes(dict):
    """The hash of each word seen so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def shingles(self, text: bytes | None, width: int) -> np.ndarray:
        """The hashes of all runs of ``width`` words, in text order.

        A text with fewer words has one shingle with all of them, one without
        words has none.
        """
        words = (text or b"").lower().split()
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        width = min(width, len(words))
        if not width:
            return codes
        hashed = np.full(len(words) - width + 1, width, np.uint64)
        for at in range(width):
            hashed = mix(hashed * STEP + codes[at : at + len(hashed)])
        return hashed


WORDS = WordHashes()
