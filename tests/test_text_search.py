"""Tests that substring and edit-distance joins match a brute-force comparison of all pairs."""

import random

import pytest

from glomera.operators.text_search import find_contained_phrases, find_fuzzy_matches
from tests.support import assert_same_rows

LETTERS = "abč😀.\n"


def random_texts(
    seed: int, count: int, min_length: int, max_length: int, alphabet: str = LETTERS
) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
            for _ in range(count)
        }
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def misspell(text: str, rng: random.Random) -> str:
    for _ in range(rng.randint(0, 3)):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *LETTERS])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    ("shortest", "max_broadcast_bytes"), [(0, 10**6), (0, 0), (7, 10**6)]
)
def test_finds_all_phrase_occurrences(spark, shortest, max_broadcast_bytes):
    texts = random_texts(1, 60, 0, 60)
    phrases = {
        *random_texts(2, 40, shortest, 9),
        *(text[3:] for text in texts if len(text) > 12),
        texts[-1] * 2,
    }
    phrases = [phrase for phrase in phrases if len(phrase) >= shortest]
    texts.append("".join(texts))
    matches_df = find_contained_phrases(
        spark.createDataFrame(list(enumerate(texts)), "text_id int, text string"),
        spark.createDataFrame([(phrase,) for phrase in phrases], "phrase string"),
        max_broadcast_bytes,
        block_size=1,
    )
    expected = [
        (text_id, phrase)
        for text_id, text in enumerate(texts)
        for phrase in phrases
        for start in range(len(text))
        if phrase and text.startswith(phrase, start)
    ]
    assert expected
    assert_same_rows(matches_df.select("text_id", "phrase"), expected)


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 256), (1, 2), (2, 256), (2, 4), (3, 256)]
)
def test_finds_all_pairs_within_max_edit_distance(spark, max_distance, max_bucket):
    rng = random.Random(3)
    phrases = random_texts(4, 50, 0, 12) + [
        "společný začátek " + suffix for suffix in random_texts(5, 40, 3, 5)
    ]
    texts = sorted({misspell(phrase, rng) for phrase in phrases * 3})
    matches_df = find_fuzzy_matches(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        spark.createDataFrame([(phrase,) for phrase in phrases], "phrase string"),
        max_distance,
        max_bucket,
    )
    pairs = [
        (text, phrase, edit_distance(text, phrase))
        for text in texts
        for phrase in phrases
    ]
    assert_same_rows(
        matches_df.distinct(), [pair for pair in pairs if pair[2] <= max_distance]
    )
