"""Vectorized word tokenization for batches of texts, with no per-word Python loop."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from glomera.llm.arrays import (
    decode_code_points,
    offsets_to_parent_indices,
    get_string_buffers,
)

_SEPARATOR, _WORD, _MARK = range(3)


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a batch of texts, in order. Text ``i`` spans ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.StringArray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_parent_indices(self.offsets)

    def of_text(self, index: int) -> list[str]:
        """Return the words of the text at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]].to_pylist()

    def encoded(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        vocabulary, codes = self.encoded()
        return hash_words(vocabulary)[codes]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def lookup_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or -1 if it is absent.

    ``words`` must be distinct. The hash table is built on ``words``, which is expected to be the smaller side.
    """
    word_indices = pc.index_in(vocabulary, words).fill_null(len(words)).to_numpy()
    vocabulary_indices = np.full(len(words) + 1, -1)
    vocabulary_indices[word_indices] = np.arange(len(vocabulary))
    return vocabulary_indices[:-1]


def spaced_words(texts: pa.Array, split_off: bytes = b"") -> TokenizedTexts:
    """Split on ASCII whitespace, preserving case. Also split before any ``split_off`` byte that follows an ASCII letter."""
    data, offsets = get_string_buffers(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    if not split_off:
        return _extract_word_runs(data, offsets, in_word)
    split_positions = (
        np.flatnonzero(
            _classify_bytes(data[1:], lambda byte: byte in split_off).view(bool)
        )
        + 1
    )
    follows_letter = _classify_bytes(
        data[split_positions - 1], lambda byte: bytes([byte]).isalpha()
    ).view(bool)
    return _extract_word_runs(data, offsets, in_word, split_positions[follows_letter])


def letter_words(texts: pa.Array) -> TokenizedTexts:
    """Extract lowercased runs of Unicode letters, including their combining marks."""
    return _split_by_unicode_category(texts, "L")


def plain_words(texts: pa.Array) -> TokenizedTexts:
    """Extract lowercased runs of Unicode letters and digits, including their combining marks."""
    return _split_by_unicode_category(texts, "LN")


def _split_by_unicode_category(texts: pa.Array, categories: str) -> TokenizedTexts:
    def classify_code_point(code_point: int) -> int:
        category = unicodedata.category(chr(code_point))[0]
        return (
            _WORD
            if category in categories
            else _MARK if category == "M" else _SEPARATOR
        )

    data, offsets = get_string_buffers(pc.utf8_lower(texts))
    byte_classes = _classify_bytes(data, classify_code_point)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = decode_code_points(data[non_ascii])
    class_lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_code_points] = [
        classify_code_point(code_point) for code_point in distinct_code_points
    ]
    byte_classes[non_ascii] = np.repeat(
        class_lookup[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )

    # A combining mark inherits the class of the preceding character. At the start of a text it is a separator.
    byte_classes[np.intersect1d(offsets, np.flatnonzero(byte_classes == _MARK))] = (
        _SEPARATOR
    )
    mark_positions = np.flatnonzero(byte_classes == _MARK)
    run_starts = np.maximum.accumulate(
        np.where(np.diff(mark_positions, prepend=-1) > 1, mark_positions, 0)
    )
    byte_classes[mark_positions] = byte_classes[run_starts - 1]
    return _extract_word_runs(data, offsets, byte_classes == _WORD)


def _classify_bytes(data: np.ndarray, classify: Callable[[int], int]) -> np.ndarray:
    return np.frombuffer(
        bytearray(data).translate(bytes(map(classify, range(256)))), np.uint8
    )


def _extract_word_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    in_word: np.ndarray,
    *split_positions: np.ndarray
) -> TokenizedTexts:
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    forced_splits = np.concatenate([offsets[offsets < len(data)], *split_positions])
    is_word_start[forced_splits] = in_word[forced_splits]
    word_bytes = data[in_word]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[in_word]), len(word_bytes)
    ).astype(np.int32)
    values = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
    )
    return TokenizedTexts(
        values, np.searchsorted(np.flatnonzero(is_word_start), offsets)
    )
