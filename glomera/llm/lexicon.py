"""Count the words in a corpus and sum per-word scores by document.

The word count table grows with the corpus, so only the most frequent words are broadcast. These cover nearly all
word occurrences. The remaining occurrences are looked up with a join, which therefore has no hot keys.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glomera.llm.arrays import (
    rebatch_by_size,
    build_list_array,
    lists_to_matrix,
    matrix_to_lists,
    sum_rows_by_group,
)
from glomera.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from glomera.llm.tasks import map_batches
from glomera.llm.words import TokenizedTexts, lookup_word_indices
from glomera.sources.workspace import materialize

WordSplitter = Callable[[pa.Array], TokenizedTexts]
# Maps distinct words and their count matrix (zeros for out-of-vocabulary words) to one row of scores per word.
WordScorer = Callable[[pa.Array, np.ndarray], np.ndarray]

MAX_BROADCAST_CELLS = 3 * 2**19
WORD_BATCH_BYTES = 2**18
_BROADCAST_WORD_BYTES = 48


def count_words(
    labelled: DataFrame, tokenize: WordSplitter, n_labels: int = 1
) -> DataFrame:
    """Return a materialized DataFrame of ``word`` and per-label ``counts``, given ``text`` and a 0-based ``label``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            words = tokenize(batch["text"])
            distinct_words, codes = words.encoded()
            labels = batch["label"].to_numpy()[words.owners()]
            pair_ids, pair_counts = np.unique(
                codes * n_labels + labels, return_counts=True
            )
            yield pa.record_batch(
                {
                    "word": distinct_words.take(pair_ids // n_labels),
                    "label": pair_ids % n_labels,
                    "n": pair_counts,
                }
            )

    label_counts = [
        F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0))
        for label in range(n_labels)
    ]
    partial_counts = map_batches(
        labelled.select("text", "label"),
        count_batches,
        "word string, label long, n long",
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.array(*label_counts).alias("counts"))
    )


def sum_arrays(column: str, width: int) -> Column:
    """Aggregate an array column by element-wise sum."""
    return F.array(*(F.sum(F.col(column)[position]) for position in range(width)))


def filter_most_frequent(df: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest total ``counts``, using a log-scale histogram to avoid a sort."""
    total = F.aggregate("counts", F.lit(0.0), lambda acc, count: acc + count)
    bucket = F.floor(4 * F.log2(total))
    top_buckets, cumulative_rows = [], 0
    for bucket_id, n_rows in sorted(df.groupBy(bucket).count().collect(), reverse=True):
        cumulative_rows += n_rows
        if cumulative_rows <= limit:
            top_buckets.append(bucket_id)
    return df.filter(bucket.isin(top_buckets))


def sum_word_scores(
    docs: DataFrame,
    word_counts: DataFrame,
    tokenize: WordSplitter,
    scorer: WordScorer,
    n_labels: int,
    n_scores: int,
    broadcast_cells: int = MAX_BROADCAST_CELLS,
    oov_scorer: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each document's key and ``totals``, the element-wise sum of the ``n_scores`` scores of its words.

    ``broadcast_cells`` caps the number of broadcast scores and does not affect the result.
    ``oov_scorer``, if given, replaces ``scorer`` for out-of-vocabulary words (those missing from ``word_counts``).
    It takes a DataFrame with a ``word`` column and adds a ``values`` column.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "word", WORD_BATCH_BYTES):
            encoded = batch["word"].dictionary_encode()
            codes = encoded.indices.to_numpy()
            count_matrix = np.zeros((len(encoded.dictionary), n_labels), np.int64)
            count_matrix[codes] = lists_to_matrix(batch["counts"], n_labels)
            scores = scorer(encoded.dictionary, count_matrix)[codes]
            yield batch.drop_columns("counts").append_column(
                "values", matrix_to_lists(scores)
            )

    short_words = word_counts.filter(F.octet_length("word") <= _BROADCAST_WORD_BYTES)
    frequent = map_batches(
        filter_most_frequent(short_words, broadcast_cells // n_scores),
        score_batches,
        "word string, values array<double>",
    )
    frequent = frequent.toArrow()
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (
            frequent["word"].combine_chunks(),
            np.vstack(
                [lists_to_matrix(frequent["values"], n_scores), np.zeros(n_scores)]
            ),
        )
    )

    def sum_frequent_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_words, frequent_scores = broadcast_lookup.value
        for batch in rebatch_by_size(batches):
            words = tokenize(batch["text"])
            distinct_words, codes = words.encoded()
            lookup_indices = lookup_word_indices(frequent_words, distinct_words)
            doc_indices = words.owners()
            totals = [
                sum_rows_by_group(doc_indices, column[codes, None], len(batch))
                for column in frequent_scores[lookup_indices].T
            ]
            rare_indices = np.flatnonzero((lookup_indices < 0)[codes])
            rare_words = build_list_array(
                words.values.take(rare_indices),
                np.searchsorted(rare_indices, words.offsets),
            )
            keys = batch.select(DOCUMENT_KEY)
            yield keys.append_column(
                "values", matrix_to_lists(np.hstack(totals))
            ).append_column("rare", rare_words)

    key_schema = "doc_id long, text_hash long"
    partial_schema = f"{key_schema}, values array<double>, rare array<string>"
    partial_sums = materialize(
        map_batches(select_keyed_texts(docs), sum_frequent_scores, partial_schema)
    )
    zero_counts = F.array_repeat(F.lit(0).cast("long"), n_labels)
    rare_occurrences = partial_sums.select(
        *DOCUMENT_KEY, F.explode("rare").alias("word")
    )
    joined = rare_occurrences.join(
        word_counts.hint("merge"), "word", "inner" if oov_scorer else "left"
    )
    rare_counts = joined.select(
        *DOCUMENT_KEY, "word", F.coalesce("counts", zero_counts).alias("counts")
    )
    rare_scores = map_batches(
        rare_counts, score_batches, f"{key_schema}, word string, values array<double>"
    )
    if oov_scorer:
        rare_scores = rare_scores.unionByName(
            oov_scorer(
                rare_occurrences.join(word_counts.hint("merge"), "word", "left_anti")
            )
        )
    all_scores = partial_sums.select(
        *DOCUMENT_KEY, "values", F.lit(1).alias("n_rows")
    ).unionByName(rare_scores.select(*DOCUMENT_KEY, "values", F.lit(0).alias("n_rows")))
    sums = sum_arrays("values", n_scores).alias("sums")
    doc_sums = all_scores.groupBy(*DOCUMENT_KEY).agg(
        sums, F.sum("n_rows").alias("n_rows")
    )
    return doc_sums.select(
        *DOCUMENT_KEY,
        F.transform("sums", lambda total: total / F.col("n_rows")).alias("totals"),
    )
