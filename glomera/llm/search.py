"""Exact BM25 top-k search over shards that are searched independently using corpus-wide statistics.

Documents are indexed in their input partitions, so neither texts nor postings are shuffled. Shards are searched in
waves, each as large as all previous waves combined. The current k-th best score is the next wave's initial pruning
threshold, so each later wave returns about k hits per query, regardless of its number of shards.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glomera.llm.arrays import BATCH_BYTES, rebatch_by_size
from glomera.llm.blocks import search_in_broadcast_blocks
from glomera.llm.corpus import DOCUMENT_KEY, doc_id, select_keyed_texts, valid_utf8_text
from glomera.llm.tasks import map_batches
from glomera.llm.wand import (
    MAX_SHARD_DOCS,
    SHARD_SCHEMA,
    IndexShard,
    build_shard,
    count_terms,
)
from glomera.operators.relational import join_attributes
from glomera.sources.workspace import materialize


@dataclass(frozen=True)
class SearchIndex:
    """A materialized inverted index with one row per shard, plus corpus statistics. Terms are 64-bit word hashes."""

    shards: DataFrame
    n_shards: int
    n_docs: int
    average_length: float

    @classmethod
    def build(cls, docs: DataFrame, shard_bytes: int = 32 * 2**20) -> "SearchIndex":
        """Index all rows without deduplicating. Null and empty texts count in the statistics but never match."""

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(build_shard, _group_batches_into_shards(batches, shard_bytes))

        texts = docs.select(doc_id().alias("doc_id"), valid_utf8_text().alias("text"))
        n_words = F.aggregate(
            "lengths", F.lit(0).cast("long"), lambda acc, length: acc + length
        )
        sort_key = F.pmod(F.xxhash64("doc_ids"), F.lit(2**32)) / 2**32
        raw_shards = map_batches(texts, build_shards, SHARD_SCHEMA)
        shards = materialize(
            raw_shards.withColumns(
                {"n_docs": F.size("lengths"), "n_words": n_words, "turn": sort_key}
            )
        )
        n_shards, n_docs, total_words = shards.agg(
            F.count("*"), F.sum("n_docs"), F.sum("n_words")
        ).first()
        return cls(
            shards, n_shards, n_docs or 0, total_words / n_docs if total_words else 1.0
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        block_bytes: int = 32 * 2**20,
    ) -> DataFrame:
        """Return the top ``k`` hits (``rank``, ``doc_id``, ``score``) for each distinct ``query_id`` and ``text``.

        Each occurrence of a query term adds ln(1 + (N - df + 0.5) / (df + 0.5)) times its saturated term
        frequency in the document. Scores are rounded to six decimals, and ties are broken by lowest id. Documents
        that share no term with a query are excluded, so a null or empty query returns no hits.
        """
        waves = self._waves()

        def search_block(query_block: Broadcast) -> DataFrame:
            rank_window = Window.partitionBy("query_no").orderBy(
                F.desc("score"), "doc_id"
            )
            top_k = None
            thresholds = np.zeros(len(query_block.value))
            for wave in waves:
                hits = self._search_wave(wave, query_block, thresholds.copy(), k, k1, b)
                hits = hits if top_k is None else hits.unionByName(top_k.drop("rank"))
                top_k = materialize(
                    hits.withColumn("rank", F.row_number().over(rank_window)).filter(
                        F.col("rank") <= k
                    )
                )
                kth_hits = (
                    top_k.filter(F.col("rank") == k)
                    .select("query_no", "score")
                    .toArrow()
                )
                thresholds[kth_hits["query_no"].to_numpy()] = kth_hits[
                    "score"
                ].to_numpy()
            return top_k.select("query_id", "rank", "doc_id", "score")

        return search_in_broadcast_blocks(
            self._weighted(queries),
            16 * F.size("terms") + 32 * k,
            block_bytes,
            search_block,
        )

    def _weighted(self, queries: DataFrame) -> DataFrame:
        """Return each query's in-vocabulary ``terms`` and their TF-IDF ``weights``."""

        def count_query_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches):
                rows, terms, counts = count_terms(batch["text"])
                keys = batch.select(DOCUMENT_KEY).take(rows)
                yield keys.append_column("term", pa.array(terms)).append_column(
                    "n", pa.array(counts, pa.int64())
                )

        texts = select_keyed_texts(
            queries.select(F.col("query_id").alias("doc_id"), "text")
        ).distinct()
        query_terms = map_batches(
            texts, count_query_terms, "doc_id long, text_hash long, term long, n long"
        )
        posting_sizes = self.shards.select(
            F.inline(F.arrays_zip("terms", "list_sizes")).alias("term", "size")
        )
        doc_freq = F.sum("size")
        idf = posting_sizes.groupBy("term").agg(
            F.log1p((self.n_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
        )
        entries = F.array_sort(
            F.collect_list(
                F.struct("term", (F.col("n") * F.col("idf")).alias("weight"))
            )
        )
        weighted = (
            join_attributes(query_terms, idf, ["term"])
            .groupBy(*DOCUMENT_KEY)
            .agg(entries.alias("entries"))
        )
        return weighted.select(
            "doc_id", "text_hash", "entries.term", "entries.weight"
        ).toDF("query_id", "text_hash", "terms", "weights")

    def _waves(self) -> list[DataFrame]:
        """Split the shards into waves by their hash-based ``turn`` key. The first wave has one shard per core."""
        sort_keys = np.sort(self.shards.select("turn").toArrow()["turn"].to_numpy())
        bounds = [0.0]
        n_searched = self.shards.sparkSession.sparkContext.defaultParallelism
        while n_searched * 3 // 2 < len(sort_keys):
            bounds.append(float(sort_keys[n_searched]))
            n_searched *= 2
        predicates = (
            (F.col("turn") >= low) & (F.col("turn") < high)
            for low, high in pairwise([*bounds, 1.0])
        )
        return [
            self.shards.filter(predicate).select(*SHARD_SCHEMA.names)
            for predicate in predicates
        ]

    def _search_wave(
        self,
        wave: DataFrame,
        query_block: Broadcast,
        thresholds: np.ndarray,
        k: int,
        k1: float,
        b: float,
    ) -> DataFrame:
        average_length = self.average_length

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1)
                for batch in batches
                for i in range(len(batch))
                if len(thresholds)
            ):
                query_ids, terms, weights = (
                    query_block.value[name].chunk(0)
                    for name in ("query_id", "terms", "weights")
                )
                shard = IndexShard(row, k1, b, average_length)
                arrays = (
                    values.to_numpy()
                    for values in (terms.values, weights.values, terms.offsets)
                )
                doc_indices, scores = zip(*shard.search(*arrays, thresholds, k))
                query_indices = np.repeat(
                    np.arange(len(doc_indices)), list(map(len, doc_indices))
                )
                yield pa.record_batch(
                    {
                        "query_no": query_indices,
                        "query_id": query_ids.take(query_indices),
                        "doc_id": shard.doc_ids.take(np.concatenate(doc_indices)),
                        "score": np.concatenate(scores),
                    }
                )

        return map_batches(
            wave,
            search_shards,
            "query_no long, query_id long, doc_id long, score double",
        )


def _group_batches_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer, n_bytes, n_rows = [], 0, 0
    for batch in rebatch_by_size(batches, max_bytes=min(shard_bytes, BATCH_BYTES)):
        for start in range(0, len(batch), MAX_SHARD_DOCS):
            chunk = batch.slice(start, MAX_SHARD_DOCS)
            if buffer and (
                n_bytes >= shard_bytes or n_rows + len(chunk) > MAX_SHARD_DOCS
            ):
                yield buffer
                buffer, n_bytes, n_rows = [], 0, 0
            buffer.append(chunk)
            n_bytes = n_bytes + chunk.nbytes
            n_rows = n_rows + len(chunk)
    if buffer:
        yield buffer
