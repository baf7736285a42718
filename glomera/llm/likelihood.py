"""Score documents with a unigram subword model, marginalising over all segmentations.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. Pieces never span word
boundaries, so a document's marginal probability is the product of its token marginals, and the forward algorithm
runs once per distinct word instead of once per occurrence.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glomera.llm.arrays import rebatch_by_size, lists_to_matrix
from glomera.llm.corpus import valid_utf8_text
from glomera.llm.lattice import END_PIECE, Lattice, Vocabulary
from glomera.llm.lexicon import (
    MAX_BROADCAST_CELLS,
    WORD_BATCH_BYTES,
    count_words,
    sum_word_scores,
)
from glomera.llm.tasks import map_batches
from glomera.llm.words import TokenizedTexts, spaced_words


@dataclass(frozen=True)
class SubwordModel:
    """Unigram subword model holding piece probabilities and the training word counts used for the baseline score."""

    vocabulary: Vocabulary
    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls, training: DataFrame, vocabulary: Vocabulary, passes: int = 2
    ) -> "SubwordModel":
        """Count the words in ``training``, including duplicate rows, and re-estimate the piece probabilities.

        The set of pieces is fixed. Probabilities are initialised from the vocabulary and updated by ``passes``
        iterations of expectation maximisation (EM). They are unchanged if ``passes`` is 0 or ``training`` is empty.
        """
        word_counts = count_words(
            training.select(valid_utf8_text().alias("text"), F.lit(0).alias("label")),
            _tokenize,
        )
        n_words, n_distinct = word_counts.agg(
            F.sum(F.col("counts")[0]), F.count("*")
        ).first()
        n_texts = training.count()
        # Use the initial probabilities as a prior averaging one pseudo-count per piece, so none drops to zero.
        prior = np.exp(vocabulary.log_probs) * len(vocabulary.pieces)
        for _ in range(passes):
            piece_counts = prior + _expected_piece_counts(word_counts, vocabulary)
            piece_counts[END_PIECE] += n_texts
            vocabulary = Vocabulary(
                vocabulary.pieces, np.log(piece_counts / piece_counts.sum())
            )
        return cls(
            vocabulary,
            word_counts,
            n_texts,
            (n_words or 0) + n_texts,
            n_distinct + (n_texts > 0),
        )

    def score(
        self, docs: DataFrame, broadcast_cells: int = MAX_BROADCAST_CELLS
    ) -> DataFrame:
        """Return one row of scores per distinct document. Null or empty text is scored as just the end-of-text token.

        ``score`` is the log10 marginal probability, and ``perplexity`` is the corresponding per-token perplexity.
        ``base_score`` is the log10 probability under add-one smoothed word counts, and ``n_known`` is the number of
        tokens seen in training.
        """
        broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
            (self.vocabulary.trie(), self.vocabulary.log_probs)
        )

        def score_words(words: pa.Array, counts: np.ndarray) -> np.ndarray:
            marginals = Lattice(
                words, *broadcast_vocab.value
            ).log_marginals() / math.log(10)
            return np.column_stack(
                [np.ones(len(words)), counts > 0, np.log10(counts + 1), marginals]
            )

        end_marginal = float(self.vocabulary.log_probs[END_PIECE]) / math.log(10)
        end_token_scores = (
            1,
            int(self.n_texts > 0),
            math.log10(self.n_texts + 1),
            end_marginal,
        )
        n_tokens, n_known, log_counts, score = (
            F.col("totals")[i] + value for i, value in enumerate(end_token_scores)
        )
        totals = sum_word_scores(
            docs,
            self.word_counts,
            _tokenize,
            score_words,
            1,
            len(end_token_scores),
            broadcast_cells,
        )
        return totals.select(
            "doc_id",
            n_tokens.cast("long").alias("n_tokens"),
            n_known.cast("long").alias("n_known"),
            F.lit(self.n_tokens).cast("long").alias("train_tokens"),
            (
                log_counts - n_tokens * math.log10(self.n_tokens + self.n_distinct + 1)
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return spaced_words(pc.ascii_lower(texts))


def _expected_piece_counts(
    word_counts: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    """Compute the expected count of each piece (the E-step). Collects at most one row per piece to the driver."""
    broadcast_vocab = word_counts.sparkSession.sparkContext.broadcast(
        (vocabulary.trie(), vocabulary.log_probs)
    )
    n_pieces = len(vocabulary.pieces)

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(n_pieces)
        for batch in rebatch_by_size(batches, "word", WORD_BATCH_BYTES):
            partial_counts += Lattice(
                batch["word"], *broadcast_vocab.value
            ).expected_counts(lists_to_matrix(batch["counts"], 1)[:, 0])
        piece_ids = np.flatnonzero(partial_counts)
        yield pa.record_batch({"piece": piece_ids, "uses": partial_counts[piece_ids]})

    piece_counts = (
        map_batches(word_counts, accumulate_counts, "piece long, uses double")
        .groupBy("piece")
        .agg(F.sum("uses").alias("uses"))
    )
    piece_counts = piece_counts.toArrow()
    return np.bincount(
        piece_counts["piece"].to_numpy(), piece_counts["uses"].to_numpy(), n_pieces
    )
