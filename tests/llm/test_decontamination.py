"""Tests that containment search matches a brute-force comparison of every benchmark item with every document."""

import random

import numpy as np
import pytest

from glomera.llm.decontamination import (
    choose_band_bits,
    find_contained_items,
    contamination,
    decontaminate,
    min_band_bits_per_hash,
)
from tests.llm.support import documents, random_text, make_shingles, replace_words
from tests.support import assert_same_rows


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_signature_contains_min_hash_per_band():
    hashes = np.sort(np.random.default_rng(0).integers(0, 2**64, 500, np.uint64))
    for bits in (1, 5, 9, 20):
        min_by_band = {}
        for value in hashes.tolist():
            min_by_band.setdefault(value >> 64 - bits, value)
        assert hashes[min_band_bits_per_hash(hashes) <= bits].tolist() == list(
            min_by_band.values()
        )


def test_longer_documents_and_shorter_items_need_more_bands():
    assert (
        choose_band_bits(2**16, 8, 0.8, 1e-6)
        > choose_band_bits(2**10, 8, 0.8, 1e-6)
        > choose_band_bits(2**10, 64, 0.8, 1e-6)
    )


@pytest.mark.parametrize("block_bytes", [2**20, 3_000])
def test_containment_search_matches_brute_force(spark, block_bytes):
    rng = random.Random(0)
    items = [
        (item_id, random_text(rng, rng.choice([5, 9, 14, 30, 60, 200])))
        for item_id in range(20)
    ]
    rows = []
    for i in range(200):
        passage = replace_words(rng, rng.choice(items)[1], rng.randrange(3))
        passage = (
            passage.upper().replace(" ", ",\n")
            if i % 9 == 0 and "ß" not in passage
            else passage
        )
        rows.append(
            (
                i,
                f"{random_text(rng, rng.choice([0, 10, 2_000]))} {passage} {random_text(rng, 10)}",
            )
        )
    expected = []
    for doc_id, text in rows:
        doc_shingles = set(make_shingles(text))
        scores = [
            (
                item_id,
                np.mean(
                    [shingle in doc_shingles for shingle in set(make_shingles(item))]
                ),
            )
            for item_id, item in items
        ]
        expected += [
            (doc_id, item_id, float(containment))
            for item_id, containment in scores
            if containment >= 0.8
        ]
    matches_df = find_contained_items(
        documents(spark, rows), benchmark(spark, items), block_bytes=block_bytes
    )
    assert any(containment < 1 for _, _, containment in expected) and len(
        expected
    ) < len(rows)
    assert_same_rows(matches_df.drop("text_hash"), expected)


def test_handles_edge_case_rows(spark):
    item = "one two three four five six seven eight nine"
    invalid_items = [(3, None), (4, ""), (5, "one two")]
    items = benchmark(
        spark,
        [(1, item), (1, item), (2, item.upper()), (None, "a b c d e"), *invalid_items],
    )
    clean = [(1, None), (2, ""), (3, "one two"), (3, "one two"), (6, "not " + item[8:])]
    contaminated = [
        (None, item),
        (3, item),
        (4, "filler " * 300_000 + item[4:]),
        *[(5, "a b c d e")] * 2,
    ]
    expected = [(doc_id, False, [], 0.0) for doc_id, _ in clean] + [
        (5, True, [], 1.0)
    ] * 2
    expected += [
        (None, True, [1, 2], 1.0),
        (3, True, [1, 2], 1.0),
        (4, True, [1, 2], 0.8),
    ]
    assert_same_rows(
        contamination(documents(spark, clean + contaminated), items), expected
    )
    assert_same_rows(
        decontaminate(documents(spark, clean + contaminated), items),
        documents(spark, clean),
    )


def test_handles_empty_input(spark):
    assert contamination(
        documents(spark, []), benchmark(spark, [(1, "a b c d e")])
    ).isEmpty()
    assert (
        decontaminate(
            documents(spark, [(1, "a b c d e")]), benchmark(spark, [])
        ).count()
        == 1
    )
