"""End-to-end tests that run the jobs on a full corpus with production parameters."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from glomera.cli import build_parser
from glomera.llm import queries, sql
from tests.llm.test_substrings import expected_removal
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def corpus(small_source):
    return pd.read_parquet(f"{small_source}/documents.parquet")


def held_out(result_df, fold, of) -> pd.DataFrame:
    result_pdf = result_df.toArrow().to_pandas()
    assert list(result_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % of == fold for doc_id in result_pdf.doc_id
    ]
    return result_pdf[result_pdf.held_out]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (queries.similar_documents, sql.SIMILAR_DOCUMENTS),
    ],
    ids=["contamination", "search"],
)
def test_job_matches_reference_sql(spark, medium_source, job, statement):
    assert_same_rows(job(spark, medium_source), run_sql(medium_source, statement))


def test_likelihood_training_excludes_held_out_fold(spark, small_source, corpus):
    test_pdf = held_out(queries.subword_likelihood(spark, small_source), 2, of=7)
    train_pdf = corpus[~corpus.doc_id.isin(test_pdf.doc_id)]
    assert set(test_pdf.train_tokens) == {
        sum(len(text.encode().split()) + 1 for text in train_pdf.text)
    }
    assert (
        test_pdf.n_known.sum() < test_pdf.n_tokens.sum() and (test_pdf.score < 0).all()
    )


def test_language_accuracy_on_held_out_fold(spark, small_source, corpus):
    test_pdf = held_out(queries.document_languages(spark, small_source), 0, of=5).merge(
        corpus
    )
    assert (
        test_pdf.lang == test_pdf.lang_pred
    ).mean() > 0.97 and test_pdf.score.between(0, 1).all()


def test_per_class_quality_accuracy_on_held_out_fold(spark, medium_source):
    labels_pdf = pd.read_parquet(f"{medium_source}/labels.parquet")
    test_pdf = held_out(
        queries.compression_quality(spark, medium_source), 1, of=3
    ).merge(labels_pdf)
    assert (test_pdf.quality == test_pdf.predicted).groupby(
        test_pdf.quality
    ).mean().min() > 0.9


def test_digests_match_deduplicated_bytes(spark, small_source, corpus):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in expected_removal(
            list(zip(corpus.doc_id, corpus.text)), 400
        )
    ]
    assert_same_rows(queries.repeated_substrings(spark, small_source), expected)


def test_packed_chunks_are_contiguous_with_correct_checksums(
    spark, small_source, corpus
):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    encodings = tokenizer.encode_batch(list(corpus.text), add_special_tokens=False)
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(corpus.doc_id, encodings)
    }
    sequence_lengths = {}
    for chunk in queries.packed_pieces(spark, small_source).orderBy("offset").collect():
        ids = ids_by_doc[chunk.doc_id]
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(ids[chunk.start :][: chunk.length]),
            len(ids),
        )
        assert chunk.offset == sequence_lengths.get(chunk.sequence_id, 0)
        sequence_lengths[chunk.sequence_id] = chunk.offset + chunk.length
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) == sum(map(len, ids_by_doc.values()))
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 2048 + 2


def test_pseudonymisation_warns_unless_session_key_is_set(spark, small_source):
    with pytest.warns(UserWarning, match="anyone can undo"):
        default_rows = (
            queries.pseudonymised_texts(spark, small_source)
            .where("n_replaced > 0")
            .collect()
        )
    keyed_session = spark.newSession()
    keyed_session.conf.set(queries.PSEUDONYM_KEY_SETTING, "made up for the test")
    keyed_rows = (
        queries.pseudonymised_texts(keyed_session, small_source)
        .where("n_replaced > 0")
        .collect()
    )
    assert len(default_rows) == len(keyed_rows) > 0 and not {
        row.text for row in default_rows
    } & {row.text for row in keyed_rows}


def test_every_job_has_cli_subcommand():
    parser = build_parser({job.__name__: job for job in queries.JOBS})
    assert [
        parser.parse_args([job.__name__, "--source", "here"]).job
        for job in queries.JOBS
    ] == list(queries.JOBS)
