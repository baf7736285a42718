"""Find benchmark items inside documents by size-partitioned MinHash containment search (Zhu et al., 2016).

A short item inside a long document has very low Jaccard similarity with it, so no single LSH configuration finds
every match. Documents and items are therefore partitioned by shingle count, in powers of two. For each pair of
partitions, the containment threshold determines the number of single-row bands. Signatures use one-permutation
hashing, where each band is the minimum of one slice of the hash range, so extra bands need no extra hashing. Items
that share a band with a document are verified by exact shingle comparison. Documents are never shuffled.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glomera.llm.arrays import (
    rebatch_by_size,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_boundaries,
)
from glomera.llm.blocks import search_in_broadcast_blocks
from glomera.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    materialize_with_join_hint,
    valid_utf8_text,
    join_document_results,
    exclude_documents,
)
from glomera.llm.shingles import SHINGLE_WORDS, hash_shingles, extract_shingles
from glomera.llm.tasks import map_batches
from glomera.llm.words import TokenizedTexts, plain_words

_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "containment": pa.float64(),
    }
)


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = SHINGLE_WORDS,
    miss_rate: float = 1e-6,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Find (document, item) pairs where the document contains at least ``threshold`` of the item's distinct shingles.

    ``benchmark`` has ``item_id`` and ``text``. Returns one row per pair with the document key, ``item_id`` and the
    exact ``containment``. The false negative probability per pair is at most about ``miss_rate``. Documents and
    items with null text or fewer than ``width`` words never match. Duplicate rows count once.
    """

    def search_block(block: Broadcast) -> DataFrame:
        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _BenchmarkIndex(block.value, threshold, width, miss_rate)
            for batch in rebatch_by_size(batches):
                words = plain_words(batch["text"])
                matches = [
                    {name: batch[name][row].as_py() for name in DOCUMENT_KEY} | match
                    for row, candidates in index.candidates(words)
                    for match in index.verify(candidates, words.of_text(row))
                ]
                yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)

        return map_batches(
            select_keyed_texts(docs),
            scan_batches,
            "doc_id long, text_hash long, item_id long, containment double",
        )

    distinct_items_df = benchmark.select(
        F.col("item_id").cast("long"), valid_utf8_text().alias("text")
    ).distinct()
    matches_df = search_in_broadcast_blocks(
        distinct_items_df, F.octet_length("text") + 16, block_bytes, search_block
    )
    return matches_df.groupBy(*DOCUMENT_KEY, "item_id").agg(
        F.max("containment").alias("containment")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and the maximum ``containment`` per row, duplicates included.

    Uncontaminated rows have no item ids and containment 0. ``options`` are passed to :func:`find_contained_items`.
    """
    matches_by_doc = find_contained_items(docs, benchmark, **options).groupBy(
        *DOCUMENT_KEY
    )
    item_ids = F.sort_array(F.collect_set("item_id"))
    results_df = matches_by_doc.agg(
        item_ids.alias("items"), F.max("containment").alias("best")
    )
    joined_df, result_col = join_document_results(
        select_keyed_texts(docs), materialize_with_join_hint(results_df)
    )
    return joined_df.select(
        "doc_id",
        result_col.isNotNull().alias("contaminated"),
        F.coalesce(result_col["items"], F.array()).alias("item_ids"),
        F.coalesce(result_col["best"], F.lit(0.0)).alias("containment"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows that contain a benchmark item. All other rows, including duplicates, are returned unchanged."""
    return exclude_documents(docs, find_contained_items(docs, benchmark, **options))


def choose_band_bits(
    max_doc_size: int, min_item_size: int, threshold: float, miss_rate: float
) -> int:
    """Return log2 of the fewest bands that keep the false negative rate within ``miss_rate`` for a partition pair.

    A shared shingle causes a band match if no shingle unique to either set has a lower hash in that band.
    """
    n_shared = max(math.ceil(threshold * min_item_size - 1e-9), 1)
    n_unshared = max(max_doc_size + min_item_size - n_shared, 1)
    for bits in range(1, 64):
        unshared_per_band = n_unshared / 2**bits
        if (
            1 + math.expm1(-unshared_per_band) / unshared_per_band
        ) ** n_shared <= miss_rate and 2**bits >= 2 * n_shared:
            return bits
    return 64


def min_band_bits_per_hash(sorted_hashes: np.ndarray) -> np.ndarray:
    """For each hash in a sorted set, return the smallest number of band bits at which it is its band's minimum.

    Hashes in a band share their leading bits, so the result describes the set's signatures of every length.
    """
    _, xor_bit_length = np.frexp(
        (sorted_hashes[1:] ^ sorted_hashes[:-1]).astype(np.float64)
    )
    return np.concatenate([[0], 65 - xor_bit_length])[: len(sorted_hashes)].astype(
        np.uint8
    )


class _Signatures:
    """Concatenated band minima for a batch of texts, with each minimum's text index and each text's size partition."""

    def __init__(self, words: TokenizedTexts, width: int):
        long_enough = np.diff(words.offsets) >= width
        hash_sets = [
            hashes if keep else hashes[:0]
            for (hashes, _), keep in zip(hash_shingles(words, width), long_enough)
        ]
        offsets = sizes_to_offsets(list(map(len, hash_sets)))
        self.minima = np.concatenate([np.empty(0, np.uint64), *hash_sets])
        self.from_bits = min_band_bits_per_hash(self.minima)
        self.from_bits[offsets[:-1][long_enough]] = 0
        self.owners = offsets_to_parent_indices(offsets)
        # Partition p covers shingle counts in [2 ** (p - 1), 2 ** p).
        self.partitions = np.frexp(np.diff(offsets))[1]


class _BenchmarkIndex:
    """LSH index over a block of benchmark items. A single hash table supports every band count."""

    def __init__(self, block: pa.Table, threshold: float, width: int, miss_rate: float):
        self._ids = block["item_id"]
        self._words = plain_words(block["text"].combine_chunks())
        self._threshold, self._width = threshold, width
        self._items = _Signatures(self._words, width)
        self._order = np.argsort(self._items.minima)
        self._bounds = find_run_boundaries(self._items.minima[self._order])
        self._buckets = pd.Index(self._items.minima[self._order[self._bounds[:-1]]])
        self._bits = np.array(
            [
                [
                    choose_band_bits(2**doc, 2**item // 2, threshold, miss_rate)
                    for item in range(32)
                ]
                for doc in range(32)
            ]
        )

    def candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (row, candidate item indices) for each text with a band match at its partition pair's band count."""
        doc_sigs = _Signatures(words, self._width)
        item_sigs = self._items
        buckets = self._buckets.get_indexer(doc_sigs.minima)
        hits = np.flatnonzero(buckets >= 0)
        for start, end in pairwise(find_run_boundaries(doc_sigs.owners[hits])):
            row = doc_sigs.owners[hits[start]]
            doc_hits = hits[start:end]
            sizes = (
                self._bounds[buckets[doc_hits] + 1] - self._bounds[buckets[doc_hits]]
            )
            entries = self._order[concat_ranges(self._bounds[buckets[doc_hits]], sizes)]
            bits = self._bits[
                doc_sigs.partitions[row],
                item_sigs.partitions[item_sigs.owners[entries]],
            ]
            matches = entries[
                np.maximum(
                    np.repeat(doc_sigs.from_bits[doc_hits], sizes),
                    item_sigs.from_bits[entries],
                )
                <= bits
            ]
            if len(matches):
                yield row, np.unique(item_sigs.owners[matches])

    def verify(self, candidates: np.ndarray, words: list[str]) -> Iterator[dict]:
        """Yield the candidates whose exact containment meets the threshold."""
        doc_shingles = extract_shingles(words, self._width)
        for item in candidates:
            item_shingles = extract_shingles(self._words.of_text(item), self._width)
            if (
                containment := len(item_shingles & doc_shingles) / len(item_shingles)
            ) >= self._threshold:
                yield {"item_id": self._ids[item].as_py(), "containment": containment}
