"""Document keys, and helpers for joining per-document results back to the input rows."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glomera.operators.relational import lookup_strategy
from glomera.sources.workspace import materialize

# The hash distinguishes different texts that share an id. It is never compared across ids.
DOCUMENT_KEY = ("doc_id", "text_hash")
_BROADCAST_THRESHOLD_BYTES = 32 * 2**20


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long")


def valid_utf8_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with null replaced by an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text`` for every row."""
    return docs.select(
        doc_id().alias("doc_id"),
        _text_hash().alias("text_hash"),
        valid_utf8_text().alias("text"),
    )


def materialize_with_join_hint(rows: DataFrame) -> DataFrame:
    """Materialize the rows and add a join hint based on their measured size: broadcast if small, otherwise shuffle."""
    materialized_df = materialize(rows)
    return materialized_df.hint(
        lookup_strategy(materialized_df, _BROADCAST_THRESHOLD_BYTES)
    )


def join_document_results(
    docs: DataFrame, results_df: DataFrame, how: str = "left"
) -> tuple[DataFrame, Column]:
    """Join ``docs`` on the document key to ``results_df``, which must have at most one row per key.

    Returns the joined DataFrame and the result struct column, which is null for unmatched rows. The struct column
    has a unique name to avoid colliding with the columns of ``docs``.
    """
    struct_name = f"finding_{uuid.uuid4().hex}"
    result_col = F.col(struct_name)
    struct_df = results_df.select(F.struct("*").alias(struct_name))
    join_condition = (_text_hash() == result_col["text_hash"]) & doc_id().eqNullSafe(
        result_col["doc_id"]
    )
    return docs.join(struct_df, join_condition, how), result_col


def exclude_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose document key is not in ``keys_df`` (left anti join)."""
    return join_document_results(
        docs, materialize_with_join_hint(keys_df.select(*DOCUMENT_KEY)), "left_anti"
    )[0]


def filter_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose document key is in ``keys_df`` (left semi join)."""
    return join_document_results(
        docs, materialize_with_join_hint(keys_df.select(*DOCUMENT_KEY)), "left_semi"
    )[0]


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep one row per document key. If duplicates differ in other columns, the pick is arbitrary but deterministic."""
    row_struct = F.struct(*columns_with_replacements(docs))
    keyed_df = docs.select(
        doc_id().alias("doc_id"),
        _text_hash().alias("text_hash"),
        row_struct.alias("row"),
    )
    return (
        keyed_df.groupBy(*DOCUMENT_KEY)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def columns_with_replacements(docs: DataFrame, **replacements: Column) -> list[Column]:
    """Return the columns of ``docs`` in order, substituting the expressions in ``replacements`` by name."""
    return [
        (
            replacements[name].alias(name)
            if name in replacements
            else F.col("`" + name.replace("`", "``") + "`")
        )
        for name in docs.columns
    ]


def _text_hash() -> Column:
    return F.xxhash64(valid_utf8_text())
