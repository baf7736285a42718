"""The vectorized batch helpers match their row-by-row reference implementations."""

import re

import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given
from hypothesis import strategies as st

from glomera.llm.arrays import rebatch_by_size, rebatch_by_group
from glomera.llm.words import letter_words, plain_words, spaced_words

TEXTS = st.lists(st.text(alphabet="aZé9 \t\n\x0b\x00.́ 漢𝒜", max_size=12), max_size=6)


@given(TEXTS)
def test_word_splitting_matches_reference_regex(texts):
    array = pa.array(["sliced off", *texts], pa.string())[1:]
    lowercased = pc.utf8_lower(array).to_pylist()
    for split, expected in [
        (spaced_words, [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]),
        (
            letter_words,
            [regex.findall(r"(?:\p{L}\p{M}*)+", text) for text in lowercased],
        ),
        (
            plain_words,
            [regex.findall(r"(?:[\p{L}\p{N}]\p{M}*)+", text) for text in lowercased],
        ),
    ]:
        assert [split(array).of_text(i) for i in range(len(texts))] == expected


@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 100))
def test_rebatching_preserves_rows_without_splitting_groups(keys, max_bytes):
    keys.sort()
    batch = pa.record_batch(
        {
            "key": pa.array(keys, pa.int64()),
            "text": pa.array(["abc"] * len(keys), pa.string()),
        }
    )
    keys_by_batch = [
        output_batch["key"].to_pylist()
        for output_batch in rebatch_by_group(
            rebatch_by_size([batch], max_bytes=max_bytes), "key"
        )
    ]
    assert sum(keys_by_batch, []) == keys
    assert sum(len(set(batch_keys)) for batch_keys in keys_by_batch) == len(set(keys))
