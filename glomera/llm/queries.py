"""Jobs that run each corpus operator with production parameters. Every job takes ``(spark, source)``.

A source is a directory containing ``documents.parquet`` and, for the jobs that need them, ``labels.parquet`` and
``benchmark.parquet``. Jobs that train a model hold out one fold of the documents, selected by a checksum of the id,
and flag it in ``held_out``, so that the model can be evaluated from the output.
"""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glomera.llm import decontamination, packing, pseudonyms, substrings
from glomera.llm.language import LanguageModel
from glomera.llm.lattice import Vocabulary
from glomera.llm.likelihood import SubwordModel
from glomera.llm.lines import LineDeduplicator
from glomera.llm.near_duplicates import NearDuplicateDetector
from glomera.llm.quality import CompressionClassifier
from glomera.llm.search import SearchIndex
from glomera.sources.extracts import get_extract_path

SUBWORD_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.glomera.pseudonym.secret"
_DEMO_PSEUDONYM_KEY = "public key for trial runs"


def read_table(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    """Read the named Parquet table from a source."""
    return spark.read.parquet(get_extract_path(source, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def subword_likelihood(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability over all subword segmentations, plus an add-one word baseline."""
    docs = read_table(spark, source)
    held_out = _in_fold(2, of=7)
    vocabulary = Vocabulary.from_file(
        resolve_tokenizer_path(SUBWORD_VOCABULARY, tokenizer_dir)
    )
    scores = SubwordModel.fit(docs.filter(~held_out), vocabulary).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, with a confidence score."""
    docs = read_table(spark, source)
    held_out = _in_fold(0, of=5)
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_words"
    )


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's bytes in duplicated 400-byte substrings, and hash the remaining text."""
    return substrings.remove_duplicate_substrings(read_table(spark, source)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines that are within edit distance 2 of an earlier line in the corpus."""
    return LineDeduplicator().clean(read_table(spark, source))


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents linked by a similarity of at least 0.8, labelling each cluster with its lowest id."""
    clusters = NearDuplicateDetector().classes(read_table(spark, source))
    return clusters.select("doc_id", "class_id", "class_size", "is_duplicate")


def compression_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of good quality and its predicted label at a threshold of 0.5."""
    docs = read_table(spark, source)
    held_out = _in_fold(1, of=3)
    scores = CompressionClassifier.fit(
        docs, read_table(spark, source, "labels").filter(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "size_difference",
    )


def pseudonymised_texts(spark: SparkSession, source: str) -> DataFrame:
    """Replace personal numbers, dates and addresses in each text with consistent pseudonyms.

    The key is read from ``spark.glomera.pseudonym.secret``. If unset, the job warns and uses an insecure demo key.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return pseudonyms.pseudonymise(
        read_table(spark, source), (key or _DEMO_PSEUDONYM_KEY).encode()
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents containing at least 80% of a benchmark item's five-word shingles, and list the matched items."""
    return decontamination.contamination(
        read_table(spark, source), read_table(spark, source, "benchmark")
    )


def similar_documents(
    spark: SparkSession, source: str, every: int = 50, k: int = 10
) -> DataFrame:
    """Return the top ``k`` BM25 matches in the corpus for the full text of each document with ``doc_id % every == 0``."""
    docs = read_table(spark, source)
    queries = docs.filter(F.col("doc_id") % every == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return SearchIndex.build(docs).search(queries, k)


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2048-token sequences, returning each chunk's position and token id checksum."""
    return build_packing_layout(read_table(spark, source), tokenizer_dir)


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Chunk and pack ``docs``, with a token id checksum per chunk. Set ``with_ids`` to keep the ``ids`` column."""
    chunks = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    chunks = chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
    return packing.pack_chunks(chunks if with_ids else chunks.drop("ids"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a row's id hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


JOBS = (
    subword_likelihood,
    document_languages,
    repeated_substrings,
    deduplicated_lines,
    near_duplicate_classes,
    compression_quality,
    pseudonymised_texts,
    benchmark_contamination,
    similar_documents,
    packed_pieces,
)
