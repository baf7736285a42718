"""Sharded search with pruning returns the same results as exhaustive BM25 scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from glomera.llm.search import SearchIndex
from glomera.llm.wand import IndexShard, build_shard, count_terms
from tests.llm.support import documents, random_text, split_words
from tests.support import assert_same_rows


def make_queries(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "query_id")


def expected_hits(rows, queries, k):
    doc_terms = [(doc_id, Counter(split_words(text))) for doc_id, text in rows]
    doc_freq = Counter(term for _, tf in doc_terms for term in tf)
    idf = {
        term: math.log(1 + (len(doc_terms) - count + 0.5) / (count + 0.5))
        for term, count in doc_freq.items()
    }
    avg_doc_length = sum(tf.total() for _, tf in doc_terms) / len(doc_terms)
    for query_id, text in set(queries):
        query_tf, scored = Counter(split_words(text)), []
        for doc_id, tf in doc_terms:
            norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
            if shared_terms := query_tf.keys() & tf.keys():
                score = sum(
                    query_tf[term] * idf[term] * 2.2 * tf[term] / (tf[term] + norm)
                    for term in shared_terms
                )
                scored.append((-round(score, 6), doc_id is not None, doc_id))
        for rank, (neg_score, _, doc_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, doc_id, -neg_score


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(2**25, 2**25), (8_000, 15_000)]
)
def test_hits_match_brute_force_on_edge_cases(spark, shard_bytes, block_bytes):
    rng = random.Random(0)
    duplicate_text = random_text(rng, 30)
    rows = [
        (i, duplicate_text if i % 40 == 0 else random_text(rng, rng.randrange(1, 120)))
        for i in range(900)
    ]
    rows += [
        (900, None),
        (901, ""),
        (None, duplicate_text),
        *[(902, "only here")] * 2,
        (903, "ta " * 70_000 + "needle"),
    ]
    rng.shuffle(rows)
    queries = rows[:20] + [
        (0, duplicate_text),
        (0, duplicate_text),
        (None, "ONLY, here!"),
        (1, None),
        (2, "unknown"),
        (3, "needle"),
    ]
    index = SearchIndex.build(documents(spark, rows), shard_bytes)
    hits_df = index.search(make_queries(spark, queries), block_bytes=block_bytes)
    assert_same_rows(hits_df, expected_hits(rows, queries, 10))


def test_prunes_most_documents_with_zipf_distributed_terms():
    rng = np.random.default_rng(1)
    texts = pa.array(
        [" ".join(map(str, rng.zipf(1.1, rng.integers(20, 200)))) for _ in range(4_000)]
    )
    shard = IndexShard(
        build_shard([pa.record_batch({"doc_id": np.arange(4_000), "text": texts})]),
        1.2,
        0.75,
        110,
    )
    doc_freq = Counter(count_terms(texts)[1].tolist())
    _, terms, counts = count_terms(texts[:1])
    weights = counts * [math.log(4_001 / (doc_freq[term] + 0.5)) for term in terms]
    ((top_docs, _),) = shard.search(
        terms, weights, np.array([0, len(terms)]), np.zeros(1), 10
    )
    assert shard.doc_ids[top_docs[0]].as_py() == 0 and shard.n_scored < 2_000


def test_handles_empty_corpus_and_empty_queries(spark):
    assert (
        SearchIndex.build(documents(spark, []))
        .search(make_queries(spark, [(1, "a")]))
        .isEmpty()
    )
    index = SearchIndex.build(documents(spark, [(1, "a"), (2, None)]), shard_bytes=1)
    assert index.search(make_queries(spark, [])).isEmpty()
    assert index.search(make_queries(spark, [(1, "a")])).count() == 1


def test_wave_size_is_bounded_by_previously_searched_shards(spark):
    rng = random.Random(2)
    index = SearchIndex.build(
        documents(spark, [(doc_id, random_text(rng, 20)) for doc_id in range(600)]),
        shard_bytes=1,
    )
    sizes = [wave.count() for wave in index._waves()]
    assert sum(sizes) == index.n_shards
    assert all(size <= 2 * sum(sizes[:i]) for i, size in enumerate(sizes) if i)


def test_ranking_is_exact_for_score_gaps_below_float32_precision():
    texts = pa.array([f"w{i % 10}" for i in range(1_000)])
    shard = IndexShard(
        build_shard([pa.record_batch({"doc_id": np.arange(1_000), "text": texts})]),
        1.2,
        0.75,
        1,
    )
    terms = count_terms(texts[:10])[1]
    weights = 5_000 + np.arange(10) * 1e-5
    query_batch = (
        np.tile(terms, 2),
        np.concatenate([weights, weights[::-1]]),
        np.array([0, 10, 20]),
    )
    for top_id, (docs, scores) in zip(
        [9, 0], shard.search(*query_batch, np.array([0, 5_000.00009]), 3), strict=True
    ):
        assert shard.doc_ids.take(docs).to_pylist() == [
            top_id,
            top_id + 10,
            top_id + 20,
        ]
        assert scores.tolist() == [5_000.00009] * 3
