"""Word shingling: sets of overlapping word n-grams, lowercased and without punctuation."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from glomera.llm.arrays import splitmix64, find_run_boundaries
from glomera.llm.words import TokenizedTexts

SHINGLE_WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(
    words: TokenizedTexts, width: int = SHINGLE_WORDS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's sorted, distinct 64-bit shingle hashes and their counts.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    word_hashes = words.hashes()
    window_hashes = _hash_windows(word_hashes, width)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            shingle_hashes = np.sort(window_hashes[start : end - width + 1])
        else:
            shingle_hashes = _hash_windows(word_hashes[start:end], max(end - start, 1))
        bounds = find_run_boundaries(shingle_hashes)
        yield shingle_hashes[bounds[:-1]], bounds[1:] - bounds[:-1]


def extract_shingles(
    words: list[str], width: int = SHINGLE_WORDS
) -> set[tuple[str, ...]]:
    """Return the distinct shingles of exactly ``width`` words."""
    return set(zip(*(words[offset:] for offset in range(width))))


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    combined = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        combined = combined * _BASE + word_hashes[offset : offset + len(combined)]
    return splitmix64(combined)
