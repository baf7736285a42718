"""The compression classifier correctly classifies held-out texts and returns a score for any input."""

import random

import numpy as np
import pytest

from glomera.llm.quality import CompressionClassifier
from tests.llm.support import documents, random_text
from tests.support import assert_same_rows


def make_examples(seed, count):
    """Generate (doc_id, text) rows, deliberately corrupting every third text as a low-quality example."""
    rng = random.Random(seed)
    corruptions = [
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper().replace(" ", "!! "),
    ]
    texts = [random_text(rng, rng.randrange(40, 900)) for _ in range(count)]
    return [
        (doc_id, text if doc_id % 3 else rng.choice(corruptions)(text))
        for doc_id, text in enumerate(texts)
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def classifier(spark):
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)] + [
        (None, 0),
        (1, None),
        (2, 7),
        (1, 1),
        (999, 0),
    ]
    return CompressionClassifier.fit(
        documents(spark, make_examples(0, 150) + [(0, None)]), labels(spark, label_rows)
    )


def test_classifies_held_out_texts_with_calibrated_scores(spark, classifier):
    rows = classifier.score(documents(spark, make_examples(1, 60))).collect()
    assert all(
        (row.score >= 0.5) == (row.size_difference > 0) == (row.doc_id % 3 > 0)
        for row in rows
    )
    assert np.mean([(row.score - (row.doc_id % 3 > 0)) ** 2 for row in rows]) < 0.01


def test_scores_edge_cases_without_truncating_long_texts(spark, classifier):
    clean_text = random_text(random.Random(2), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (None, clean_text),
        (None, clean_text),
        (4, clean_text[:5_000] + clean_text.replace(" ", "### ")),
    ]
    scored_df = classifier.score(documents(spark, rows)).selectExpr(
        "doc_id", "round(score)"
    )
    assert_same_rows(
        scored_df, [(1, 0.0), (2, 0.0), (None, 1.0), (None, 1.0), (4, 0.0)]
    )
    assert classifier.score(documents(spark, [])).isEmpty()


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, make_examples(0, 150))
    labels_df = labels(spark, [(n, int(n % 3 > 0)) for n in range(150)])
    first, second = (
        CompressionClassifier.fit(df, labels_df, 20, 20_000)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert (
        first.dictionaries == second.dictionaries
        and (first.weights == second.weights).all()
    )
    assert 0 < len(first.dictionaries[0]) == len(first.dictionaries[1]) <= 20_000


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_is_constant_with_fewer_than_two_classes(spark, known, score):
    docs_df = documents(spark, make_examples(0, 3))
    assert_same_rows(
        CompressionClassifier.fit(docs_df, labels(spark, known))
        .score(docs_df)
        .select("score"),
        [(score,)] * 3,
    )
