"""Tests that lattice probabilities match a sum over all segmentations and that the baseline matches token counts."""

import math
import random
import re
import struct
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from glomera.llm.lattice import END_PIECE, Lattice, Vocabulary
from glomera.llm.likelihood import SubwordModel
from glomera.llm.queries import SUBWORD_VOCABULARY, resolve_tokenizer_path
from tests.llm.support import documents, random_text
from tests.support import assert_same_rows

VOCABULARY = Vocabulary.from_weights(
    {b" ": 3, b" ta": 5, b"ta": 4, b"a": 2, b"ke": 3, b"take": 1, "né".encode(): 2}
)


@cache
def segmentations(spelling: bytes) -> list[tuple[int, ...]]:
    if not spelling:
        return [()]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if spelling.startswith(piece)
    ]
    return [
        (piece_id, *rest)
        for piece_id, piece in prefixes
        for rest in segmentations(spelling[len(piece) :])
    ]


def segmentation_probabilities(word: str, vocabulary: Vocabulary) -> np.ndarray:
    return np.array(
        [
            math.exp(vocabulary.log_probs[list(piece_ids)].sum())
            for piece_ids in segmentations(f" {word}".encode())
        ]
    )


def split_tokens(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    ) + [None]


def test_lattice_sums_over_all_segmentations():
    words = ["take", "tataketa", "néa", "漢", "a"]
    counts = np.array([3, 1, 2, 5, 1])
    lattice = Lattice(pa.array(words), VOCABULARY.trie(), VOCABULARY.log_probs)
    assert lattice.log_marginals() == pytest.approx(
        [math.log(segmentation_probabilities(word, VOCABULARY).sum()) for word in words]
    )
    expected = np.zeros(len(VOCABULARY.pieces))
    for word, count in zip(words, counts):
        weights = segmentation_probabilities(word, VOCABULARY)
        for piece_ids, weight in zip(segmentations(f" {word}".encode()), weights):
            np.add.at(expected, list(piece_ids), count * weight / weights.sum())
    assert lattice.expected_counts(counts) == pytest.approx(expected)


def test_reads_unigram_file_scores_as_log_probabilities(tmp_path):
    def serialize_piece(piece, score, piece_type=1):
        piece_bytes = piece.encode()
        fields = (
            bytes([0x0A, len(piece_bytes)])
            + piece_bytes
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    # Build a synthetic SentencePiece model file in protobuf format; type 2 marks the unknown piece.
    weights = {"▁take": 0.1, "▁ta": 0.4, "ke": 0.3, "k": 0.2}
    pieces = [
        serialize_piece("<unk>", 0, piece_type=2),
        *(
            serialize_piece(piece, math.log(weight))
            for piece, weight in weights.items()
        ),
    ]
    (tmp_path / "unigram.model").write_bytes(b"".join(pieces))
    vocabulary = Vocabulary.from_file(str(tmp_path / "unigram.model"))
    probs = dict(zip(vocabulary.pieces, np.exp(vocabulary.log_probs)))
    assert [
        probs[piece] / probs[b" take"] for piece in (b" ta", b"ke", b"k")
    ] == pytest.approx([4, 3, 2])


@pytest.mark.parametrize("broadcast_cells", [0, 40, 10**6])
def test_scores_match_brute_force_on_edge_case_rows(spark, broadcast_cells):
    rng = random.Random(0)
    training = [(doc_id, random_text(rng, 30)) for doc_id in range(20)] + [
        (20, None),
        (21, "Ta TA"),
        (21, "Ta TA"),
    ]
    rows = training + [
        (None, "ta\x0bke É"),
        (22, ""),
        (22, " \n"),
        (23, "unseen ta " * 20_000),
    ]
    model = SubwordModel.fit(documents(spark, training), VOCABULARY, passes=1)
    counts = Counter(token for _, text in training for token in split_tokens(text))

    @cache
    def log_probability(token):
        end_log_prob = model.vocabulary.log_probs[END_PIECE] / math.log(10)
        return (
            end_log_prob
            if token is None
            else math.log10(segmentation_probabilities(token, model.vocabulary).sum())
        )

    expected = []
    for doc_id, text in set(rows):
        tokens = split_tokens(text)
        baseline = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                len(tokens),
                n_known,
                counts.total(),
                baseline,
                sum(map(log_probability, tokens)),
            )
        )
    assert_same_rows(
        model.score(documents(spark, rows), broadcast_cells).drop("perplexity"),
        expected,
    )


def test_fitting_weights_improves_held_out_score(spark):
    rng = random.Random(1)
    vocabulary = Vocabulary.from_file(resolve_tokenizer_path(SUBWORD_VOCABULARY))
    training = documents(
        spark, [(doc_id, random_text(rng, 2_000)) for doc_id in range(10)]
    )
    held_out = documents(
        spark, [(0, random_text(rng, 200)), (1, "qxzj " * 200), (2, "a" * 20_000)]
    )
    pretrained, adapted = (
        sorted(SubwordModel.fit(training, vocabulary, n).score(held_out).collect())
        for n in (0, 2)
    )
    assert np.exp(vocabulary.log_probs).sum() == pytest.approx(1)
    assert (
        adapted[0].score > pretrained[0].score and adapted[0].score > adapted[1].score
    )
    assert -math.inf < adapted[2].score < -400


def test_handles_empty_input(spark):
    model = SubwordModel.fit(documents(spark, []), VOCABULARY, passes=1)
    assert model.score(documents(spark, [])).isEmpty()
    assert model.score(documents(spark, [(1, "ta")])).first()[:5] == (1, 2, 0, 0, 0.0)
