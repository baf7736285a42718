"""Word-based language identification with character n-gram backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

A word seen in training is scored by its log10 relative frequency in each language, with a penalty for languages in
which it never occurred. An out-of-vocabulary (OOV) word gets the mean score of its known n-grams, using the longest
n-gram length that has a match. The predicted language is the one with the highest mean score over all words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glomera.llm.arrays import (
    rebatch_by_size,
    decode_code_points,
    build_list_array,
    lists_to_matrix,
    matrix_to_lists,
    splitmix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    get_string_buffers,
    sum_rows_by_group,
)
from glomera.llm.corpus import DOCUMENT_KEY, valid_utf8_text, exclude_documents
from glomera.llm.lexicon import (
    MAX_BROADCAST_CELLS,
    WORD_BATCH_BYTES,
    filter_most_frequent,
    count_words,
    sum_arrays,
    sum_word_scores,
)
from glomera.llm.tasks import map_batches
from glomera.llm.words import letter_words
from glomera.operators.relational import join_attributes
from glomera.sources.workspace import materialize

UNDETERMINED = "und"
# Pseudo-count for a word or n-gram missing from a language, relative to the largest language's total count.
_PENALTY_COUNT = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Per-language training word counts and character n-gram scores, with n-grams keyed by hash.

    ``grams`` and ``gram_scores`` hold the most frequent n-grams. Any others are in ``rare_grams``, a materialized
    DataFrame with columns ``gram``, ``length`` and ``scores``.
    """

    languages: tuple[str, ...]
    word_counts: DataFrame
    word_totals: np.ndarray
    longest_gram: int
    grams: pd.Index
    gram_scores: np.ndarray
    rare_grams: DataFrame | None

    @classmethod
    def fit(
        cls, training: DataFrame, max_ngram_length: int = 4, gram_cells: int = 2**22
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` columns of rows with a non-null ``lang``. Duplicate rows all count.

        No words or n-grams are pruned. ``gram_cells`` caps the number of broadcast scores (one per n-gram and
        language). It does not affect the result, because the remaining scores are looked up with a join. If there
        are no labelled rows, the only language is ``und``.
        """
        labelled = training.select(
            valid_utf8_text().alias("text"), F.col("lang").cast("string")
        ).dropna()
        languages = tuple(
            sorted(row.lang for row in labelled.select("lang").distinct().collect())
        ) or (UNDETERMINED,)
        n_languages = len(languages)
        label = F.array_position(F.lit(list(languages)), F.col("lang")) - 1
        word_counts = count_words(
            labelled.withColumn("label", label), letter_words, n_languages
        )
        word_totals = [
            total or 0
            for total in word_counts.agg(sum_arrays("counts", n_languages)).first()[0]
        ]

        gram_counts = _count_ngrams(word_counts, n_languages, max_ngram_length)
        totals = np.zeros((max_ngram_length + 1, n_languages))
        n_grams = 0
        by_length = gram_counts.groupBy("length").agg(
            sum_arrays("counts", n_languages), F.count("*")
        )
        for length, sums, n_distinct in by_length.collect():
            totals[length] = sums
            n_grams += n_distinct
        frequent_df = filter_most_frequent(gram_counts, gram_cells // n_languages)
        frequent_table = frequent_df.toArrow()
        scores = _log_frequencies(
            lists_to_matrix(frequent_table["counts"], n_languages),
            totals[frequent_table["length"].to_numpy()],
        )
        grams = pd.Index(frequent_table["gram"].to_numpy())
        rare_grams = None
        if len(grams) < n_grams:
            rare_grams = _score_ngrams(
                gram_counts.join(frequent_df, ["gram", "length"], "left_anti"), totals
            )
        return cls(
            languages,
            word_counts,
            np.array(word_totals),
            max_ngram_length,
            grams,
            scores,
            rare_grams,
        )

    def predict(
        self, docs: DataFrame, broadcast_cells: int = MAX_BROADCAST_CELLS
    ) -> DataFrame:
        """Return the document key, ``lang_pred``, ``score`` and ``n_words`` for each distinct document.

        ``score`` is the predicted language's geometric mean word frequency divided by the sum over all languages,
        so it ranges from 0 to 1. Ties are broken alphabetically. Text that is null or has no letters gets ``und``
        with score 0.
        """
        backoff = docs.sparkSession.sparkContext.broadcast(
            (self.grams, self.gram_scores, self.longest_gram)
        )
        word_totals = self.word_totals
        n_languages = len(self.languages)

        def score_words(words: pa.Array, counts: np.ndarray) -> np.ndarray:
            scores = _log_frequencies(counts, word_totals)
            oov_indices = np.flatnonzero(~counts.any(axis=1))
            scores[oov_indices] = _backoff_scores(
                words.take(oov_indices), *backoff.value
            )
            return np.column_stack([np.ones(len(words)), scores])

        def score_oov_words(oov_words: DataFrame) -> DataFrame:
            return _join_backoff_scores(
                oov_words, backoff, self.rare_grams, n_languages
            )

        oov_scorer = None if self.rare_grams is None else score_oov_words
        totals = sum_word_scores(
            docs,
            self.word_counts,
            letter_words,
            score_words,
            n_languages,
            n_languages + 1,
            broadcast_cells,
            oov_scorer,
        )
        n_words = F.col("totals")[0].cast("long")
        # Round so that floating-point summation order does not affect tie-breaking.
        means = F.transform(
            F.slice("totals", 2, n_languages),
            lambda total: F.round(F.try_divide(total, n_words), 9),
        )
        scored = totals.select(
            *DOCUMENT_KEY, n_words.alias("n_words"), means.alias("means")
        )
        max_mean = F.array_max("means")
        has_words = F.col("n_words") > 0
        predicted_lang = F.get(
            F.lit(list(self.languages)),
            (F.array_position("means", max_mean) - 1).cast("int"),
        )
        confidence = 1 / F.aggregate(
            "means", F.lit(0.0), lambda acc, mean: acc + F.pow(10.0, mean - max_mean)
        )
        return scored.select(
            *DOCUMENT_KEY,
            F.when(has_words, predicted_lang)
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            F.when(has_words, confidence).otherwise(0.0).alias("score"),
            "n_words",
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows that contain letters and score at least ``min_score``, unchanged and including duplicates."""
        rejected = self.predict(docs).where(
            (F.col("n_words") == 0) | (F.col("score") < min_score)
        )
        return exclude_documents(docs, rejected)


def _log_frequencies(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    totals = np.maximum(totals, 1)
    return np.log10(
        np.where(
            counts > 0,
            counts / totals,
            _PENALTY_COUNT / totals.max(axis=-1, keepdims=True),
        )
    )


def _hash_ngrams(
    words: pa.Array, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(length, n-gram hashes, word indices)`` for each n-gram length from 1 to ``max_length``.

    Words are padded with a space on both sides, but a space alone does not count as an n-gram.
    """
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    code_points = decode_code_points(get_string_buffers(padded)[0])
    word_indices = offsets_to_parent_indices(
        sizes_to_offsets(pc.utf8_length(padded).to_numpy())
    )
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for length in range(1, max_length + 1):
        hashes = splitmix64(hashes[:-1] + code_points[length - 1 :])
        valid_starts = np.flatnonzero(
            word_indices[: len(hashes)] == word_indices[length - 1 :]
            if length > 1
            else code_points != ord(" ")
        )
        yield length, hashes[valid_starts].view(np.int64), word_indices[valid_starts]


def _count_ngrams(
    word_counts: DataFrame, n_languages: int, max_length: int
) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "word", WORD_BATCH_BYTES):
            counts = lists_to_matrix(batch["counts"], n_languages)
            for length, hashes, word_indices in _hash_ngrams(batch["word"], max_length):
                codes, grams = pd.factorize(hashes)
                sums = matrix_to_lists(
                    sum_rows_by_group(codes, counts[word_indices], len(grams))
                )
                yield pa.record_batch(
                    {
                        "gram": grams,
                        "length": np.full(len(grams), length),
                        "counts": sums,
                    }
                )

    partial_counts = map_batches(
        word_counts, count_batches, "gram long, length long, counts array<double>"
    )
    return materialize(
        partial_counts.groupBy("gram", "length").agg(
            sum_arrays("counts", n_languages).alias("counts")
        )
    )


def _score_ngrams(gram_counts: DataFrame, totals: np.ndarray) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = lists_to_matrix(batch["counts"], totals.shape[1])
            scores = _log_frequencies(counts, totals[batch["length"].to_numpy()])
            yield batch.select(["gram", "length"]).append_column(
                "scores", matrix_to_lists(scores)
            )

    return materialize(
        map_batches(
            gram_counts, score_batches, "gram long, length long, scores array<double>"
        )
    )


def _backoff_scores(
    words: pa.Array, grams: pd.Index, gram_scores: np.ndarray, max_length: int
) -> np.ndarray:
    """Score OOV words by n-gram backoff. A word with no known n-grams scores 0 in every language."""
    scores = np.zeros((len(words), gram_scores.shape[1]))
    pending = np.ones(len(words), bool)
    for _, hashes, word_indices in reversed(list(_hash_ngrams(words, max_length))):
        pending_grams = np.flatnonzero(pending[word_indices])
        gram_indices = grams.get_indexer(hashes[pending_grams])
        word_indices = word_indices[pending_grams][gram_indices >= 0]
        gram_indices = gram_indices[gram_indices >= 0]
        n_known = np.bincount(word_indices, minlength=len(words))
        has_match = n_known > 0
        scores[has_match] = (
            sum_rows_by_group(word_indices, gram_scores[gram_indices], len(words))[
                has_match
            ]
            / n_known[has_match, None]
        )
        pending &= ~has_match
    return scores


def _join_backoff_scores(
    oov_words: DataFrame, backoff: Broadcast, rare_grams: DataFrame, n_languages: int
) -> DataFrame:
    """Add ``values`` for each OOV ``word``: a count of 1, then its backoff scores from broadcast and rare n-grams."""
    # Key on a digest so that a long word is not copied once per n-gram.
    oov_words = materialize(oov_words.withColumn("digest", F.unhex(F.md5("word"))))
    schema = "digest binary, length long, values array<double>, rare array<long>"
    partial_sums = materialize(
        map_batches(
            oov_words.select("digest", "word").distinct(),
            _sum_broadcast_ngram_scores,
            schema,
            backoff,
        )
    )
    rare_matches = join_attributes(
        partial_sums.select("digest", "length", F.explode("rare").alias("gram")),
        rare_grams,
        ["gram", "length"],
    )
    rare_scores = rare_matches.select(
        "digest", "length", F.array_prepend("scores", 1.0).alias("values")
    )
    all_scores = (
        partial_sums.drop("rare").where(F.col("values")[0] > 0).unionByName(rare_scores)
    )
    by_length = all_scores.groupBy("digest", "length").agg(
        sum_arrays("values", n_languages + 1).alias("sums")
    )
    longest_match = by_length.groupBy("digest").agg(
        F.max_by("sums", "length").alias("sums")
    )
    means = longest_match.select(
        "digest",
        F.transform("sums", lambda total: total / F.col("sums")[0]).alias("values"),
    )
    values = F.coalesce("values", F.lit([1.0] + [0.0] * n_languages))
    return (
        join_attributes(oov_words, means, ["digest"], "left")
        .withColumn("values", values)
        .drop("digest")
    )


def _sum_broadcast_ngram_scores(
    batches: Iterator[pa.RecordBatch], backoff: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Count and sum the broadcast n-gram scores per word and length, listing the unmatched n-grams in ``rare``.

    Once a word matches a broadcast n-gram, shorter lengths cannot affect its score and are omitted.
    """
    grams, gram_scores, max_length = backoff.value
    for batch in rebatch_by_size(batches, "word", WORD_BATCH_BYTES):
        pending = np.ones(len(batch), bool)
        for length, hashes, word_indices in reversed(
            list(_hash_ngrams(batch["word"], max_length))
        ):
            hashes = hashes[pending[word_indices]]
            word_indices = word_indices[pending[word_indices]]
            gram_indices = grams.get_indexer(hashes)
            is_known = gram_indices >= 0
            n_known = np.bincount(word_indices[is_known], minlength=len(batch))
            sums = sum_rows_by_group(
                word_indices[is_known], gram_scores[gram_indices[is_known]], len(batch)
            )
            columns = {
                "digest": batch["digest"],
                "length": np.full(len(batch), length),
                "values": matrix_to_lists(np.column_stack([n_known, sums])),
                "rare": build_list_array(
                    hashes[~is_known],
                    sizes_to_offsets(
                        np.bincount(word_indices[~is_known], minlength=len(batch))
                    ),
                ),
            }
            yield pa.record_batch(columns).filter(pending)
            pending &= n_known == 0
