"""Batch-encode texts with a Hugging Face tokenizer, caching token IDs so each distinct word is tokenized once."""

import os
import re
import struct

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from glomera.llm.arrays import get_string_buffers
from glomera.llm.words import TokenizedTexts, lookup_word_indices, spaced_words

TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHE_BYTES = 32 * 2**20

# Punctuation that cannot start a contraction or special token. A simple word is Latin letters, optionally followed by it.
_PUNCTUATION = '!"#$%&()*+,-./:;?'
_SIMPLE_WORD_REGEX = re.compile(f"([A-Za-zÀ-ÖØ-öø-ÿ]+)([{re.escape(_PUNCTUATION)}]*)")
# A fast path is enabled only if its output matches the full tokenizer pipeline on these probe texts.
_SPACING_PROBE = " One two,  three's\n\n4\t56 (seven)\r\n"
_SIMPLE_WORD_PROBES = (
    "a",
    "Tokenisation",
    "camelCase.",
    "ÉTÉ!!",
    "größer),",
    "señor?",
    "x-",
    "end...",
)


class TokenEncoder:
    """Caching encoder that matches ``Tokenizer.encode`` with special tokens, truncation and padding disabled."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._split_word = self._tokenizer.model.tokenize
        self._forget()
        self._by_word = self._full_ids(_SPACING_PROBE) == b"".join(
            map(self._full_ids, _SPACING_PROBE.split())
        )
        self._spelling = self._letter_spellings()
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probes = map(_SIMPLE_WORD_REGEX.fullmatch, _SIMPLE_WORD_PROBES)
        self._by_model = (
            self._by_word
            and not any(
                _SIMPLE_WORD_REGEX.match(token) or set(token) & set(_PUNCTUATION)
                for token in added_tokens
            )
            and all(
                self._simple_ids(*probe.groups()) == self._full_ids(probe[0])
                for probe in probes
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's start offset, with the total count as the last offset."""
        # Splitting off punctuation reduces the number of distinct words by a third.
        split_off = _PUNCTUATION.encode() if self._by_model else b""
        segments = (
            spaced_words(texts, split_off)
            if self._by_word
            else TokenizedTexts(texts, np.arange(len(texts) + 1))
        )
        vocabulary, codes = segments.encoded()
        cache_indices = lookup_word_indices(self._units, vocabulary)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._units) + np.arange(len(cache_misses))
        new_ids = pa.array(
            map(
                self._new_ids,
                vocabulary.take(cache_misses).to_numpy(zero_copy_only=False),
            ),
            self._ids.type,
        )
        self._units = pa.concat_arrays([self._units, vocabulary.take(cache_misses)])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        data, offsets = get_string_buffers(self._ids.take(cache_indices[codes]))
        if self._units.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[segments.offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _forget(self) -> None:
        """Reset the cache. It is stored as two Arrow arrays, which use a quarter of the memory of a dict."""
        self._units, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.large_binary()
        )

    def _new_ids(self, segment: str) -> bytes:
        simple_match = self._by_model and _SIMPLE_WORD_REGEX.fullmatch(segment)
        return (
            self._simple_ids(*simple_match.groups())
            if simple_match
            else self._full_ids(segment)
        )

    def _full_ids(self, text: str) -> bytes:
        return _pack_token_ids(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def _simple_ids(self, letters: str, punctuation: str) -> bytes:
        """Encode a simple word by calling the tokenizer's model directly.

        Normalization and pre-tokenization cost four times as much as the model and reduce to a per-character lookup here.
        """
        tokens = self._split_word(letters.translate(self._spelling))
        if punctuation:
            tokens += self._split_word(punctuation.translate(self._spelling))
        return _pack_token_ids([token.id for token in tokens])

    def _letter_spellings(self) -> list[str]:
        """Return the normalized, pre-tokenized form of each of the first 256 code points."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        chars = list(map(chr, range(256)))
        if normalizer is not None:
            chars = list(map(normalizer.normalize_str, chars))
        if pre_tokenizer is None:
            return chars
        return [
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(char))
            for char in chars
        ]


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
