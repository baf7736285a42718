"""Tests that language identification matches a reference implementation and generalizes to unseen words."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest

from glomera.llm.language import LanguageModel
from tests.llm.support import documents, random_text, split_words
from tests.support import assert_same_rows

LANGUAGES = {
    "aa": ("th", "er", "on", "ing", "a"),
    "bb": ("sch", "er", "ü", "ung", "a"),
    "cc": ("да", "но", "ли"),
}
RNG = random.Random(0)
TRAINING_ROWS = [
    (doc_id, random_text(RNG, 25, LANGUAGES[lang]), lang)
    for doc_id, lang in enumerate([*LANGUAGES, "aa"] * 3)
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        documents(
            spark,
            [*TRAINING_ROWS, (50, "unlabelled", None), (None, None, "aa")],
            ["lang"],
        )
    )


def char_ngrams(word, length):
    padded = f" {word} " if length > 1 else word
    return [padded[start : start + length] for start in range(len(padded) + 1 - length)]


def expected_prediction(text):
    counts = defaultdict(Counter)
    for _, training_text, lang in TRAINING_ROWS:
        for word in split_words(training_text):
            counts[lang, 0][word] += 1
            for length in range(1, 5):
                counts[lang, length].update(char_ngrams(word, length))

    def score_word(word, lang):
        for level, terms in [
            (0, [word]),
            *((length, char_ngrams(word, length)) for length in (4, 3, 2, 1)),
        ]:
            if terms := [
                term
                for term in terms
                if any(counts[other, level][term] for other in LANGUAGES)
            ]:
                lang_counts, penalty = counts[lang, level], 0.1 / max(
                    counts[other, level].total() for other in LANGUAGES
                )
                return mean(
                    math.log10(lang_counts[term] / lang_counts.total() or penalty)
                    for term in terms
                )
        return 0

    likelihoods = {
        lang: 10 ** mean(score_word(word, lang) for word in split_words(text))
        for lang in LANGUAGES
    }
    return max(likelihoods, key=likelihoods.get), max(likelihoods.values()) / sum(
        likelihoods.values()
    )


@pytest.mark.parametrize("broadcast_cells", [0, 10**6])
def test_predictions_match_brute_force_and_held_out_labels(
    spark, model, broadcast_cells
):
    rng = random.Random(1)
    labels = list(LANGUAGES) * 5
    texts = [random_text(rng, 8, LANGUAGES[lang]) for lang in labels] + [
        "THER, Schü!",
        "xxüxx",
        "ingx дax",
        "zzz",
    ]
    predictions = model.predict(documents(spark, enumerate(texts)), broadcast_cells)
    rows = sorted(predictions.select("doc_id", "lang_pred", "score").collect())
    assert [row.lang_pred for row in rows[: len(labels)]] == labels
    for row, text in zip(rows, texts, strict=True):
        assert row[1:] == pytest.approx(expected_prediction(text))


@pytest.mark.parametrize("gram_cells", [0, 150])
def test_scores_unseen_words_when_ngrams_exceed_broadcast_limit(spark, gram_cells):
    model = LanguageModel.fit(
        documents(spark, TRAINING_ROWS, ["lang"]), gram_cells=gram_cells
    )
    assert model.gram_scores.size <= gram_cells
    rng = random.Random(2)
    texts = [random_text(rng, 8, syllables) for syllables in LANGUAGES.values()]
    texts += ["xxüxx", "ingx дax ingx er", "zzz", "zzz aerx", "x", "erera" * 50]
    predictions = model.predict(documents(spark, [*enumerate(texts), (4, texts[4])]))
    rows = sorted(
        predictions.select("doc_id", "lang_pred", "score", "n_words").collect()
    )
    for row, text in zip(rows, texts, strict=True):
        assert row[1:] == pytest.approx(
            (*expected_prediction(text), len(split_words(text)))
        )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ́"),
        (None, "дано"),
        (5, "zzz"),
        (5, "zzz"),
        (6, "schung " * 200_000),
    ]
    predictions = model.predict(documents(spark, rows)).selectExpr(
        "doc_id", "lang_pred", "round(score, 1)"
    )
    expected = [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0), (5, "aa", 0.3)]
    for doc_id, lang, word in [(None, "cc", "дано"), (6, "bb", "schung")]:
        expected.append((doc_id, lang, round(expected_prediction(word)[1], 1)))
    assert_same_rows(predictions, expected)
    assert_same_rows(
        model.keep_identified(documents(spark, rows * 2)),
        documents(spark, [rows[3], rows[6]] * 2),
    )


def test_model_without_labels_predicts_undetermined_and_drops_only_rows_without_letters(
    spark,
):
    model = LanguageModel.fit(documents(spark, [], ["lang"]))
    docs = documents(spark, [(1, "words"), (2, "42")])
    assert_same_rows(model.predict(docs).select("lang_pred"), [("und",), ("und",)])
    assert_same_rows(model.keep_identified(docs).select("doc_id"), [(1,)])
    assert model.predict(documents(spark, [])).isEmpty()
