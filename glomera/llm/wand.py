"""Inverted index shards with exact BM25 top-k search using block-max WAND (Ding and Suel, 2011).

Documents are scanned in order against a rising threshold, the k-th best score so far. A document is a *pivot* if the
upper bounds of the posting lists that may contain it reach the threshold, and it is fully scored only if its
block-max upper bound does too. Advancing cursors one posting at a time would be slow in Python, so both checks are
vectorized over a range of documents and a tile of queries. The remaining candidates are scored with one float32
matrix product, and those within rounding error of the top k are rescored in float64.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from glomera.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_boundaries,
)
from glomera.llm.words import plain_words, hash_words

SHARD_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "terms": pa.list_(pa.int64()),
        "list_sizes": pa.list_(pa.int64()),
        "postings": pa.binary(),
        "frequencies": pa.binary(),
    }
)
MAX_SHARD_DOCS = 2**16
SCORE_DECIMALS = 6
_DOCS_PER_BLOCK = 4
_DOCS_PER_RANGE = 256
_DOCS_PER_LONG_POSTING = 16
# These two limits cap memory usage per task and do not affect results.
_MAX_LONG_CELLS, _MAX_TILE_CELLS = 2**23, 2**21


def count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term hash and term frequency of each distinct (text, term) pair, ordered by text."""
    words = plain_words(texts)
    vocabulary, codes = words.encoded()
    packed_keys, counts = np.unique(words.owners() << 32 | codes, return_counts=True)
    hashes = hash_words(vocabulary).view(np.int64)
    return (
        (packed_keys >> 32).astype(np.int32),
        hashes[packed_keys & 2**32 - 1],
        counts.astype(np.uint32),
    )


def build_shard(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    """Build a single-row index shard from batches of ``doc_id`` and ``text``.

    Documents are numbered by descending length. Adjacent documents then have similar weights, which keeps block
    maxima tight, and those likely to match many terms come first, which raises the threshold early.
    """
    batch_offsets = sizes_to_offsets(list(map(len, batches)))
    term_counts = (count_terms(batch["text"]) for batch in batches)
    batch_postings = [
        (rows + np.int32(offset), terms, counts)
        for offset, (rows, terms, counts) in zip(batch_offsets, term_counts)
    ]
    rows, terms, counts = map(np.concatenate, zip(*batch_postings))
    del batch_postings
    doc_lengths = np.bincount(rows, counts, batch_offsets[-1]).astype(np.int64)
    length_order = np.argsort(-doc_lengths, kind="stable")
    term_order = np.argsort(terms)
    terms = terms[term_order]
    term_offsets = find_run_boundaries(terms)
    shard = {
        "doc_ids": pa.concat_arrays([batch["doc_id"] for batch in batches])
        .take(length_order)
        .to_pylist(),
        "lengths": doc_lengths[length_order],
        "terms": terms[term_offsets[:-1]],
        "list_sizes": np.diff(term_offsets),
        "postings": np.argsort(length_order).astype("<u2")[rows[term_order]].tobytes(),
        "frequencies": counts[term_order].astype("<u4").tobytes(),
    }
    return pa.RecordBatch.from_pylist([shard], SHARD_SCHEMA)


class IndexShard:
    """A searchable index shard, with BM25 weights based on the corpus-wide average document length.

    A *long* posting list averages at least one posting every few blocks. It is stored densely by document for
    constant-time access, along with its block maxima. In a *short* list, each posting is its own block maximum.
    """

    def __init__(self, row: pa.RecordBatch, k1: float, b: float, avg_doc_length: float):
        self.doc_ids = row["doc_ids"].flatten()
        self._terms = row["terms"].flatten().to_numpy()
        self._sizes = row["list_sizes"].flatten().to_numpy()
        list_offsets = sizes_to_offsets(self._sizes)
        docs = np.frombuffer(row["postings"][0].as_buffer(), "<u2")
        frequencies = np.frombuffer(row["frequencies"][0].as_buffer(), "<u4")
        doc_lengths = row["lengths"].flatten().to_numpy()
        saturation = k1 * (1 - b + b * doc_lengths / avg_doc_length)
        impacts = (k1 + 1) * frequencies / (frequencies + saturation[docs])
        self._starts = list_offsets
        self._docs = memoryview(docs)
        self._impacts = memoryview(impacts)

        n_blocks = -(-len(doc_lengths) // _DOCS_PER_BLOCK)
        frequent_terms = np.flatnonzero(
            self._sizes * _DOCS_PER_LONG_POSTING >= len(doc_lengths)
        )
        long_lists = frequent_terms[np.argsort(-self._sizes[frequent_terms])][
            : _MAX_LONG_CELLS // (n_blocks * _DOCS_PER_BLOCK)
        ]
        self._column = np.full(len(self._terms), -1)
        self._column[long_lists] = np.arange(len(long_lists))
        postings = concat_ranges(list_offsets[long_lists], self._sizes[long_lists])
        self._by_document = np.zeros((n_blocks * _DOCS_PER_BLOCK, len(long_lists)))
        self._by_document[
            docs[postings],
            offsets_to_parent_indices(sizes_to_offsets(self._sizes[long_lists])),
        ] = impacts[postings]
        self._rough = self._by_document.astype(np.float32)
        self._block_maxima = self._rough.reshape(
            n_blocks, _DOCS_PER_BLOCK, len(long_lists)
        ).max(axis=1)
        self._list_maxima = self._block_maxima.max(axis=0)
        self._id_rank = np.argsort(
            pc.array_sort_indices(self.doc_ids, null_placement="at_start").to_numpy()
        )
        self.n_scored = 0

    def search(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield the top ``k`` documents that reach its minimum score, and their rounded scores."""
        list_ids = pd.Index(self._terms).get_indexer(terms)
        matched = np.flatnonzero(list_ids >= 0)
        list_ids = list_ids[matched]
        weights = weights[matched]
        offsets = np.searchsorted(matched, offsets)
        tile_size = max(_MAX_TILE_CELLS // max(*self._by_document.shape, k), 1)
        for start in range(0, len(min_scores), tile_size):
            short_scores, long_weights = self._read_lists(
                list_ids, weights, offsets[start : start + tile_size + 1]
            )
            tile_min_scores = min_scores[start : start + tile_size]
            for query, docs in enumerate(
                self._contenders(
                    short_scores, long_weights.astype(np.float32), tile_min_scores, k
                )
            ):
                exact_scores = short_scores[query, docs]
                if len(docs):
                    exact_scores += self._by_document[docs] @ long_weights[query]
                    ranking = np.lexsort(
                        [self._id_rank[docs], -exact_scores.round(SCORE_DECIMALS)]
                    )
                    ranking = ranking[
                        exact_scores[ranking]
                        > _pruning_threshold(tile_min_scores[query])
                    ][:k]
                    docs = docs[ranking]
                    exact_scores = exact_scores[ranking]
                yield docs, exact_scores.round(SCORE_DECIMALS)

    def _read_lists(
        self, list_ids: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's partial document scores from short posting lists, and its weight for each long list."""
        list_ids = list_ids[offsets[0] : offsets[-1]]
        weights = weights[offsets[0] : offsets[-1]]
        queries = offsets_to_parent_indices(offsets)
        n_docs, n_long = self._by_document.shape
        short_scores = np.empty((len(offsets) - 1, n_docs))
        long_weights = np.zeros((len(offsets) - 1, n_long))
        columns = self._column[list_ids]
        is_long = columns >= 0
        np.add.at(
            long_weights.ravel(),
            queries[is_long] * n_long + columns[is_long],
            weights[is_long],
        )
        short_lists = list_ids[~is_long]
        weights = weights[~is_long]
        sizes = self._sizes[short_lists]
        list_starts = self._starts[short_lists].tolist()
        list_ends = self._starts[short_lists + 1].tolist()
        query_offsets = np.searchsorted(queries[~is_long], np.arange(len(offsets)))
        for query, (start, end) in enumerate(pairwise(query_offsets.tolist())):
            # Copying whole posting lists is faster than gathering individual postings.
            spans = list(map(slice, list_starts[start:end], list_ends[start:end]))
            docs = np.frombuffer(b"".join([self._docs[span] for span in spans]), "<u2")
            contributions = np.repeat(weights[start:end], sizes[start:end])
            contributions *= np.frombuffer(
                b"".join([self._impacts[span] for span in spans])
            )
            short_scores[query] = np.bincount(
                docs, contributions, short_scores.shape[1]
            )
        return short_scores, long_weights

    def _contenders(
        self,
        short_scores: np.ndarray,
        long_weights: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> list[np.ndarray]:
        """Return each query's top-``k`` candidate documents, allowing for float32 rounding error."""
        # All summands are positive, so this margin covers the relative error of both the score and the threshold.
        margin = 1 - (long_weights.shape[1] + 4) * float(np.finfo(np.float32).eps)
        top_scores = np.repeat(min_scores[:, None], k, axis=1)
        thresholds = _pruning_threshold(min_scores * margin)
        list_bounds = long_weights @ self._list_maxima
        block_bounds = long_weights @ self._block_maxima.T
        range_starts = np.arange(0, short_scores.shape[1], _DOCS_PER_RANGE)
        max_short_scores = np.maximum.reduceat(short_scores, range_starts, axis=1)
        max_block_bounds = np.maximum.reduceat(
            block_bounds, range_starts // _DOCS_PER_BLOCK, axis=1
        )
        candidates = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
        for start, short_bounds, long_bounds in zip(
            range_starts, max_short_scores.T, max_block_bounds.T
        ):
            pivot_queries = np.flatnonzero(short_bounds + list_bounds > thresholds)
            queries = pivot_queries[
                (short_bounds + long_bounds > thresholds)[pivot_queries]
            ]
            partial_scores = short_scores[queries, start : start + _DOCS_PER_RANGE]
            range_block_bounds = block_bounds[
                queries,
                start // _DOCS_PER_BLOCK : (start + _DOCS_PER_RANGE) // _DOCS_PER_BLOCK,
            ]
            is_candidate = partial_scores > np.repeat(
                thresholds[queries, None] - range_block_bounds, _DOCS_PER_BLOCK, axis=1
            )
            rows = np.flatnonzero(is_candidate.any(axis=1))
            docs = np.flatnonzero(is_candidate.any(axis=0))
            queries = queries[rows]
            scores = (
                partial_scores[rows].take(docs, axis=1)
                + long_weights[queries] @ self._rough[start + docs].T
            )
            self.n_scored += scores.size
            if len(
                rows := np.flatnonzero(
                    scores.max(axis=1, initial=0) > thresholds[queries]
                )
            ):
                queries, scores = queries[rows], scores[rows]
                top_scores[queries] = np.partition(
                    np.hstack([top_scores[queries], scores]), -k, axis=1
                )[:, -k:]
                thresholds[queries] = _pruning_threshold(
                    top_scores[queries, 0] * margin
                )
                rows, columns = np.nonzero(scores > thresholds[queries, None])
                candidates.append(
                    (queries[rows], start + docs[columns], scores[rows, columns])
                )
        queries, docs, scores = map(np.concatenate, zip(*candidates))
        selected = np.flatnonzero(scores > thresholds[queries])
        selected = selected[np.argsort(queries[selected], kind="stable")]
        return np.split(
            docs[selected],
            np.searchsorted(queries[selected], np.arange(1, len(min_scores))),
        )


def _pruning_threshold(threshold: np.ndarray) -> np.ndarray:
    """Return the score a document must exceed, lowered so that documents that could tie after rounding are not pruned."""
    return np.maximum(threshold - 10.0**-SCORE_DECIMALS, 0.0)
