"""Five-word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np

from timeclerk.llm.words import split_words

SHINGLE_WORDS = 5
#: Words hashed together; bounds memory and keeps the arrays in the processor's cache.
WORDS_AT_ONCE = 1 << 17
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _windows(words: list[bytes], counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in order, and how many each text has."""
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    last = len(words) - SHINGLE_WORDS + 1
    if last <= 0:
        return np.empty(0, np.uint64), np.zeros(len(counts), np.int64)
    mixed = np.zeros(last, np.uint64)
    for k in range(SHINGLE_WORDS):
        mixed = mixed * _STEP + hashes[k : k + last] + np.uint64(1)
    mixed ^= mixed >> np.uint64(31)
    mixed *= _MIX
    mixed ^= mixed >> np.uint64(29)
    counts = np.asarray(counts)
    inside = np.ones(len(words), bool)
    ends = np.cumsum(counts)[counts > 0]
    for k in range(1, SHINGLE_WORDS):
        inside[ends - k] = False
    return mixed[inside[:last]], np.maximum(counts - SHINGLE_WORDS + 1, 0)


def shingle_batches(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For consecutive texts: the hashes of their shingles, and each text's number of them.

    A text of one to four words has one shingle, of all its words; one without words none.
    """
    words, counts = [], []
    for text in texts:
        own = split_words(text)
        if 0 < len(own) < SHINGLE_WORDS:
            own += [b""] * (SHINGLE_WORDS - len(own))
        words += own
        counts.append(len(own))
        if len(words) >= WORDS_AT_ONCE:
            yield _windows(words, counts)
            words, counts = [], []
    if counts:
        yield _windows(words, counts)
