"""Sequence packing assigns every token ID exactly once and minimizes padding."""

import itertools
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from glomera.llm.cutting_stock import (
    solve_cutting_stock,
    price_patterns,
    solve_relaxation,
)
from glomera.llm.packing import tokenize_and_chunk, pack_chunks, assemble_sequences
from glomera.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from glomera.llm.tokens import TokenEncoder
from tests.llm.support import documents, random_text
from tests.support import assert_same_rows, get_executed_plan

FRAGMENTS = [
    "the",
    "Été",
    "ß",
    " ",
    "\n",
    "\x1c",
    " ",
    "́",
    "'s",
    "'",
    ".",
    "!#",
    "42",
    "ΟΣ",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(3_000)]
    texts += [
        f"{chr(codepoint)} a{chr(codepoint)} {chr(codepoint)}b,"
        for codepoint in range(0x250)
    ]
    ids, offsets = TokenEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    ).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ] == expected


def test_column_generation_beats_first_fit_decreasing():
    # On this input, first-fit decreasing uses 11 bins for every 9 in the optimal solution.
    lengths = np.array([23, 26, 27, 51])
    demands = np.array([12, 6, 6, 6]) * 10**9
    assert solve_relaxation(lengths, demands, 100)[1].sum() == pytest.approx(9e9)
    assert sum(
        n_bins for _, n_bins in solve_cutting_stock(lengths, demands, 100)
    ) <= 9 * 10**9 + len(lengths)


def test_pattern_pricing_matches_brute_force():
    lengths = np.array([3, 4, 7, 9])
    prices = np.array([0.2, -0.1, 0.55, 0.68])
    patterns = [
        np.array(counts)
        for counts in itertools.product(range(7), repeat=4)
        if lengths @ counts <= 20
    ]
    expected = [
        max(pattern @ prices for pattern in patterns if pattern[item])
        for item in range(4)
    ]
    assert price_patterns(lengths, prices, 20) @ prices == pytest.approx(expected)


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.sampled_from([1, 2, 7, 1000, 10**11]), max_size=25
    )
)
def test_plan_meets_demand_exactly_within_capacity(histogram):
    lengths, demands = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    plan = solve_cutting_stock(lengths, demands, 40)
    assert all(0 < pattern @ lengths <= 40 for pattern, _ in plan)
    assert (sum(pattern * n_bins for pattern, n_bins in plan) == demands).all()


def test_sequences_preserve_token_ids_on_edge_cases(spark):
    rng = random.Random(0)
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    rows = [(i, random_text(rng, rng.randrange(1, 40))) for i in range(300)]
    rows += [(300, None), (301, ""), (None, "no id"), *[(302, "twice")] * 2]
    rows += [(303, "a " * 63), (304, random_text(rng, 20_000))]
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, rows), path, capacity=64), capacity=64
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, capacity=64, pad_id=7).collect()
    }
    actual = Counter()
    for chunk in packed_df.collect():
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[
            chunk.offset : chunk.offset + chunk.length
        ]
        actual[chunk.doc_id, chunk.start, chunk.doc_tokens, *ids] += 1
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    assert actual == expected and sorted(sequences) == list(range(len(sequences)))
    assert sum(row.n_tokens for row in sequences.values()) > 0.99 * 64 * len(sequences)
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (64 - row.n_tokens)
        )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    chunks_df = spark.range(6_000).selectExpr(
        "id", "if(id % 3 = 0, 700, id % 900 + 1) AS length"
    )
    packed_df = pack_chunks(chunks_df.withColumn("offset", F.lit("replaced")))
    assert_same_rows(packed_df, pack_chunks(chunks_df.repartition(5)))
    sequence_lengths = [
        row[1] for row in packed_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(sequence_lengths) <= 2048 and np.mean(sequence_lengths) > 0.99 * 2048


def test_accepts_empty_input_and_rejects_oversized_chunks(spark):
    assert pack_chunks(
        tokenize_and_chunk(
            documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
        )
    ).isEmpty()
    with pytest.raises(ValueError, match="length"):
        pack_chunks(spark.range(2049, 2050).toDF("length"))


def test_packing_does_not_shuffle_token_ids(spark):
    chunks_df = spark.range(900).selectExpr(
        "id % 800 AS number", "id % 800 + 1 AS length", "repeat(id % 800, 50) AS ids"
    )
    binary_ids = F.col("ids").cast("binary")
    packed_df = pack_chunks(chunks_df.withColumn("ids", binary_ids))
    assert "hashpartitioning" not in get_executed_plan(packed_df)
    assert_same_rows(packed_df, pack_chunks(chunks_df).withColumn("ids", binary_ids))
