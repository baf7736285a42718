"""Pipeline that turns a raw text corpus into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory, and processes the full
output of the previous stage. All stages except the last preserve the input schema. Each stage's output is written
as Parquet to the shared directory and read back, so losing an executor recomputes at most part of one stage.
Every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from glomera.llm.decontamination import decontaminate
from glomera.llm.language import LanguageModel
from glomera.llm.lines import LineDeduplicator
from glomera.llm.near_duplicates import NearDuplicateDetector
from glomera.llm.queries import build_packing_layout, read_table
from glomera.llm.tasks import small_batches
from glomera.sources.workspace import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on rows labelled with ``lang``, then drop texts that are null, have no letters or no clear language."""
    with small_batches(spark):
        return LanguageModel.fit(docs).keep_identified(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, update ``n_chars``, and drop rows left empty."""
    return LineDeduplicator().rewrite(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact duplicates, near-duplicates and repeated rows."""
    with small_batches(spark):
        return NearDuplicateDetector().keep_first(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the source's benchmark table."""
    with small_batches(spark):
        return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and their position in a 2048-token sequence.

    :func:`glomera.llm.packing.assemble_sequences` combines these rows into one padded row per sequence.
    """
    with small_batches(spark):
        return build_packing_layout(docs, with_ids=True)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the source documents."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
