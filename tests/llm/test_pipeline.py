"""Each pipeline stage's output feeds the next, and clean documents pass through unchanged."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from glomera.llm.packing import assemble_sequences
from glomera.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from glomera.sources.workspace import materialize
from tests.llm.support import documents, random_text, replace_words

RNG = random.Random(0)
ITEM = random_text(RNG, 30)
BANNER = random_text(RNG, 10)
ORIGINAL = random_text(RNG, 300)


@pytest.fixture
def source(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, ITEM), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_expected_content(spark, source):
    unique_texts = [random_text(RNG, size) for size in (50, 60, 30_000, 70)]
    rows = [
        (0, f"{BANNER}\n{unique_texts[0]}", "aa"),
        (1, f"{BANNER}?\n{unique_texts[1]}", "aa"),
    ]
    rows += [(2, unique_texts[2], "aa"), (None, unique_texts[3], None)]
    rows += [
        *[(3, ORIGINAL, "aa")] * 2,
        (4, None, None),
        (5, "", "aa"),
        (6, "123", "aa"),
        (7, ORIGINAL, "aa"),
    ]
    rows += [
        (8, replace_words(RNG, ORIGINAL, 2), "aa"),
        (9, f"{random_text(RNG, 99)} {ITEM}", "aa"),
    ]
    docs_df = documents(spark, rows, ["lang"]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, source))
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.dropna(subset="doc_id").collect())
        )
    assert doc_ids_by_stage == [
        [0, 1, 2, 3, 3, 7, 8, 9],
        [0, 1, 2, 3, 3, 8, 9],
        [0, 1, 2, 3, 9],
        [0, 1, 2, 3],
    ]
    expected = {
        None: unique_texts[3],
        0: f"{BANNER}\n{unique_texts[0]}",
        1: unique_texts[1],
        2: unique_texts[2],
        3: ORIGINAL,
    }
    assert {
        row.doc_id: row.text
        for row in docs_df.filter("n_chars = length(text)").collect()
    } == expected
    assert {
        chunk.doc_id
        for chunk in corpus_pipeline.pack_sequences(spark, docs_df, source).collect()
    } == set(expected)


def test_packing_stage_preserves_all_token_ids(spark, source):
    rng = random.Random(1)
    texts = {
        doc_id: random_text(rng, size)
        for doc_id, size in enumerate((5, 40, 300, 2_000))
    }
    packed_df = materialize(
        corpus_pipeline.pack_sequences(spark, documents(spark, texts.items()), source)
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = {doc_id: [] for doc_id in texts}
    for chunk in packed_df.orderBy("start").collect():
        actual[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ].tolist()
    encode = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER)).encode
    assert actual == {
        doc_id: [*encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }


def test_empty_corpus_returns_no_chunks(spark, source):
    documents(spark, [], ["lang"]).write.parquet(f"{source}/documents.parquet")
    assert corpus_pipeline.run(spark, source).isEmpty()
