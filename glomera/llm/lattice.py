"""Subword vocabulary and the lattice of all possible segmentations of words into its pieces."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from glomera.llm.arrays import (
    offsets_to_parent_indices,
    get_string_buffers,
    find_run_boundaries,
)

# Piece IDs 0 to 255 are the single bytes. Words never contain a line feed, so its ID serves as the end-of-text token.
END_PIECE = ord("\n")
_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces as bytes, with their natural log probabilities. A leading space marks the start of a word."""

    pieces: tuple[bytes, ...]
    log_probs: np.ndarray

    @classmethod
    def from_weights(cls, weights: dict[bytes, float]) -> "Vocabulary":
        """Normalise the weights. Missing single bytes get the minimum weight so that every word can be segmented."""
        min_weight = min(weights.values(), default=1.0)
        all_weights = {bytes([byte]): min_weight for byte in range(256)} | weights
        values = np.array(list(all_weights.values()))
        return cls(tuple(all_weights), np.log(values / values.sum()))

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load the pieces of a SentencePiece model that can occur within a lower-case word, weighted by score.

        Unigram model scores are log probabilities. BPE model scores are integer ranks, which are converted to
        probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        weights = (
            1 / ranks if np.array_equal(scores, np.round(scores)) else np.exp(scores)
        )
        pieces = [
            model.id_to_piece(piece_id).replace(_WORD_START, " ").encode()
            for piece_id in piece_ids
        ]
        valid_pieces = {
            piece
            for piece in pieces
            if b" " not in piece[1:] and piece == piece.lower()
        }
        return cls.from_weights(
            {
                piece: weight
                for piece, weight in zip(pieces, weights)
                if piece in valid_pieces
            }
        )

    def trie(self) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the pieces and return its transitions and the piece ID of each state (-1 if none).

        Transitions are encoded as ``256 * state + byte``, and transition i leads to state i + 1.
        """
        transitions: dict[int, int] = {}
        state_to_piece = {}
        for piece_id, piece in enumerate(self.pieces):
            state = 0
            for byte in piece:
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            state_to_piece[state] = piece_id
        return pd.Index(list(transitions)), np.array(
            [state_to_piece.get(state, -1) for state in range(len(transitions) + 1)]
        )


class Lattice:
    """Segmentation lattice for a batch of words, with one node per byte boundary and one edge per piece match."""

    def __init__(
        self, words: pa.Array, trie: tuple[pd.Index, np.ndarray], log_probs: np.ndarray
    ):
        data, offsets = get_string_buffers(pc.utf8_replace_slice(words, 0, 0, " "))
        byte_to_word = offsets_to_parent_indices(offsets)
        starts, ends, piece_ids = _find_pieces(data, offsets[1:][byte_to_word], *trie)
        depth = starts - offsets[byte_to_word[starts]]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        self._word = byte_to_word[starts[order]]
        self._source, self._target = (
            starts[order] + self._word,
            ends[order] + self._word,
        )
        self._piece = piece_ids[order]
        self._weight = log_probs[self._piece]
        self._layers = [
            slice(*bounds) for bounds in pairwise(find_run_boundaries(depth[order]))
        ]
        word_indices = np.arange(len(words))
        self._first = offsets[:-1] + word_indices
        self._last = offsets[1:] + word_indices
        self._n_nodes = len(data) + len(words)
        self._n_pieces = len(log_probs)

    def log_marginals(self) -> np.ndarray:
        """Return the natural log of each word's probability, marginalised over all its segmentations."""
        return self._forward()[self._last]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, weighting words by ``word_counts``."""
        log_alpha = self._forward()
        edge_log_probs = (
            log_alpha[self._source] + self._weight + self._backward()[self._target]
        )
        edge_posteriors = np.exp(edge_log_probs - log_alpha[self._last][self._word])
        return np.bincount(
            self._piece, edge_posteriors * word_counts[self._word], self._n_pieces
        )

    def _forward(self) -> np.ndarray:
        log_alpha = np.full(self._n_nodes, -np.inf)
        log_alpha[self._first] = 0.0
        for layer in self._layers:
            targets = self._target[layer]
            log_alpha[targets] = np.logaddexp(
                log_alpha[targets], log_alpha[self._source[layer]] + self._weight[layer]
            )
        return log_alpha

    def _backward(self) -> np.ndarray:
        log_beta = np.full(self._n_nodes, -np.inf)
        log_beta[self._last] = 0.0
        for layer in reversed(self._layers):
            np.logaddexp.at(
                log_beta,
                self._source[layer],
                log_beta[self._target[layer]] + self._weight[layer],
            )
        return log_beta


def _find_pieces(
    data: np.ndarray,
    word_ends: np.ndarray,
    transitions: pd.Index,
    state_to_piece: np.ndarray,
) -> np.ndarray:
    """Return the start, end and piece ID of every match in ``data``, traversing the trie from all offsets at once."""
    starts = ends = np.arange(len(data))
    states = np.zeros(len(data), np.int64)
    matches = [np.empty((3, 0), np.int64)]
    while len(starts):
        states = transitions.get_indexer(256 * states + data[ends]) + 1
        ends = ends + 1
        terminal = np.flatnonzero(state_to_piece[states] >= 0)
        matches.append(
            np.stack(
                [starts[terminal], ends[terminal], state_to_piece[states[terminal]]]
            )
        )
        active = np.flatnonzero((states > 0) & (ends < word_ends[starts]))
        starts = starts[active]
        ends = ends[active]
        states = states[active]
    return np.hstack(matches)
