"""Signatures estimate probability Jaccard similarity, and clusters match a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from glomera.llm.components import connected_components
from glomera.llm.near_duplicates import NearDuplicateDetector
from glomera.llm.probminhash import (
    compute_signatures,
    probability_jaccard,
    similarity_upper_bounds,
)
from tests.llm.support import documents, random_text, make_shingles, replace_words
from tests.support import assert_same_rows

WEIGHTS = st.dictionaries(st.integers(0, 12), st.integers(1, 9), min_size=1).map(
    Counter
)


def make_weighted_set(weights):
    elements, values = zip(*sorted(weights.items()))
    return np.array(elements, np.uint64), np.array(values)


def reference_similarity(x, y):
    pairs = Counter((x[element], y[element]) for element in x | y)
    shared = ((xi, yi, n) for (xi, yi), n in pairs.items() if xi and yi)
    return sum(
        n / sum(m * max(xj / xi, yj / yi) for (xj, yj), m in pairs.items())
        for xi, yi, n in shared
    )


@given(WEIGHTS, WEIGHTS)
def test_similarity_matches_reference_and_respects_upper_bound(x, y):
    assert probability_jaccard(
        make_weighted_set(x), make_weighted_set(y)
    ) == pytest.approx(reference_similarity(x, y))
    assert (
        similarity_upper_bounds(
            make_weighted_set(x), [make_weighted_set(y), make_weighted_set(x)]
        )
        >= [reference_similarity(x, y) - 1e-9, 1 - 1e-9]
    ).all()


def test_signature_match_rate_estimates_similarity():
    large_multiset = Counter({element: 1 + element % 3 for element in range(30_000)})
    for x, y in [
        (Counter({1: 9, 2: 1}), Counter({1: 1, 2: 9, 3: 2})),
        (large_multiset, Counter(range(10_000, 35_000))),
    ]:
        first, second, scaled = compute_signatures(
            [make_weighted_set(x), make_weighted_set(y), make_weighted_set(x + x)],
            4_096,
        )
        assert (first == second).mean() == pytest.approx(
            reference_similarity(x, y), abs=0.03
        )
        assert (first == scaled).all() and (
            first == compute_signatures([make_weighted_set(x)], 4_096)
        ).all()


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *itertools.pairwise(chain),
        *((200, leaf) for leaf in range(100, 110)),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 110), 200]
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


@pytest.mark.parametrize("block_texts", [512, 5])
def test_clusters_match_brute_force(spark, block_texts):
    rng = random.Random(0)
    original = random_text(rng, 200)
    passage = random_text(rng, 80)
    repeated_prefix = "one two three four five " * 100
    texts = [replace_words(rng, original, rng.randrange(7)) for _ in range(50)]
    for _ in range(25):
        texts.append(replace_words(rng, texts[-1], 3))
    texts += [f"{passage} {random_text(rng, rng.randrange(5, 60))}" for _ in range(40)]
    texts += [repeated_prefix + random_text(rng, 30) for _ in range(3)]
    rng.shuffle(texts)
    shingle_counts, cluster_ids = [
        Counter(make_shingles(text)) for text in texts
    ], list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if reference_similarity(shingle_counts[i], shingle_counts[j]) >= 0.8 - 1e-9:
            low, high = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    actual_df = NearDuplicateDetector(block_texts=block_texts).classes(
        documents(spark, enumerate(texts))
    )
    expected = [
        (doc_id, 1, cluster_id, cluster_ids.count(cluster_id), cluster_id != doc_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]
    assert_same_rows(actual_df.drop("text_hash"), expected)


def test_keeps_one_row_per_cluster_on_edge_cases(spark):
    rng = random.Random(1)
    long_text = random_text(rng, 100_000)
    expected = [
        (1, None),
        (None, "Two words"),
        (3, "?!"),
        (4, "..."),
        (5, long_text),
        (5, "same id"),
        (7, long_text[:50_000]),
    ]
    duplicates = [
        (2, ""),
        (0, "two, WORDS!"),
        (3, "?!"),
        (6, replace_words(rng, long_text, 500)),
        (1, None),
    ]
    assert_same_rows(
        NearDuplicateDetector().keep_first(documents(spark, duplicates + expected)),
        documents(spark, expected),
    )


def test_empty_input_returns_no_clusters(spark):
    assert NearDuplicateDetector().classes(documents(spark, [])).isEmpty()
