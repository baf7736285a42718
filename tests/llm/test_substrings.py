"""Suffix arrays match a naive sort, and substring deduplication matches a brute-force sliding-window count."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from glomera.llm.substrings import remove_duplicate_substrings
from glomera.llm.suffix_array import (
    build_lcp_array,
    find_duplicates_across_runs,
    build_suffix_array,
)
from tests.llm.support import documents, random_text, replace_words
from tests.support import assert_same_rows

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"a" * 40]),
    min_size=1,
    max_size=40,
)


@settings(deadline=None)
@given(REPETITIVE_CHUNKS.map(b"".join), st.integers(1, 70))
def test_suffix_and_lcp_arrays_match_naive_sort(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sets(st.integers(0, 30), min_size=1), min_size=1, max_size=7),
        min_size=1,
        max_size=3,
    )
)
def test_merge_finds_duplicates_across_sorted_runs(groups):
    entries = [
        (group, run, b"%d-------%02d" % divmod(value, 10))
        for group, runs in enumerate(groups)
        for run, values in enumerate(runs)
        for value in sorted(values)
    ]
    group_ids, run_ids, strings = zip(*entries)
    text = np.frombuffer(b"".join(strings), np.uint8)
    starts = 10 * np.arange(len(strings))
    is_duplicate = find_duplicates_across_runs(
        text, starts, np.array(group_ids), np.array(run_ids), 10
    )
    counts = Counter(zip(group_ids, strings))
    assert is_duplicate.tolist() == [counts[key] > 1 for key in zip(group_ids, strings)]


def expected_removal(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - width + 1):
            duplicate_mask[start : start + width] |= (
                counts[text[start : start + width]] > 1
            )
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 1_500, "merged_stretches": 3}])
def test_deduplication_matches_brute_force_on_edge_cases(spark, limits):
    rng = random.Random(0)
    passage = random_text(rng, 100)
    long_text = random_text(rng, 12_000)
    at_threshold, below_threshold = (
        "".join(rng.choices("0123456789", k=size)) for size in (400, 399)
    )
    rows = [
        (doc_id, f"{random_text(rng, 40)} {passage} {random_text(rng, 40)}")
        for doc_id in range(12)
    ]
    rows += [(20, long_text), (21, "shifted " + replace_words(rng, long_text, 120))]
    rows += [
        (22, f"<{at_threshold}>"),
        (23, f"[{at_threshold}]"),
        (24, f"<{below_threshold}>"),
        (25, f"[{below_threshold}]"),
    ]
    rows += [(26, at_threshold[:200]), (27, at_threshold[200:])]
    rows += [(28, "x" * 400), (29, "y" * 401), (30, "abc" * 134), (31, "de" * 201)]
    rows += [
        (32, None),
        (33, ""),
        (None, "é" * 300),
        *[(34, random_text(rng, 90))] * 2,
        (34, random_text(rng, 90) * 2),
    ]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows), **limits),
        expected_removal(rows, 400),
    )


@pytest.mark.parametrize("width", [1, 9, 14])
def test_deduplication_matches_brute_force_on_highly_repetitive_text(spark, width):
    rng = random.Random(width)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(100)
    ]
    actual_df = remove_duplicate_substrings(
        documents(spark, rows), width, shard_bytes=200, merged_stretches=5
    )
    assert_same_rows(actual_df, expected_removal(rows, width))


def test_detects_passage_shared_with_duplicate_row_across_shards(spark, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    rng, rows = random.Random(2), []
    for doc_id in range(0, 24, 2):
        passage = random_text(rng, 100)
        duplicate_text, other_text = (
            f"{random_text(rng, 300)} {passage} {random_text(rng, 300)}"
            for _ in range(2)
        )
        rows += [
            (doc_id, duplicate_text),
            (doc_id, duplicate_text),
            (doc_id + 1, other_text),
        ]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows)), expected_removal(rows, 400)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
