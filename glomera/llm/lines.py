"""Remove exact and near-duplicate lines across the corpus, using only Spark SQL.

Lines are shuffled as hashes rather than text. Exact duplicates are collapsed first, and text is fetched for
:mod:`glomera.llm.edit_join` only for the distinct lines that share a segment with another line.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glomera.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    columns_with_replacements,
    materialize_with_join_hint,
    valid_utf8_text,
    join_document_results,
)
from glomera.llm.edit_distance import let
from glomera.llm.edit_join import find_near_duplicate_lines, with_segment_keys
from glomera.operators.relational import join_attributes
from glomera.sources.workspace import materialize

# Two independent hashes identify a line's text.
_DIGEST_COLUMNS = ["high", "low"]
_POSITION_DOCUMENT_KEY = [f"place.{name}" for name in DOCUMENT_KEY]


@dataclass(frozen=True)
class LineDeduplicator:
    """Remove each line that is within ``max_edits`` character edits of any earlier line, even a removed one.

    Lines are split on line feeds and ordered by document key and line number. Lines shorter than ``min_chars``
    characters must match exactly, since a few edits can turn one short line into an unrelated one. Short lines
    without a letter or digit, such as blank lines and closing brackets, are structural and always kept.

    ``crowded_lines`` is the number of lines that may share a segment before it is treated as a hot key and split
    further, and ``lane_lines`` is how many of those lines one task holds. Neither affects the result.
    """

    max_edits: int = 2
    min_chars: int = 20
    crowded_lines: int = 16
    lane_lines: int = 4096

    def clean(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, deduplicated ``text``, ``n_lines`` and removal counts ``n_exact``, ``n_near``.

        Duplicate rows count as one document and get the same result. Null text is returned as one empty line.
        """
        texts = select_keyed_texts(docs)
        joined, removals = join_document_results(texts, self._removals(texts))
        n_removed = F.zeroifnull(F.array_size(removals["line_nos"]))
        n_near = F.zeroifnull(removals["n_near"])
        n_lines = (
            F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1
        )
        return joined.select(
            "doc_id",
            F.when(removals.isNull(), F.col("text"))
            .otherwise(_drop_duplicate_lines(F.col("text"), removals))
            .alias("text"),
            n_lines.cast("long").alias("n_lines"),
            (n_removed - n_near).cast("long").alias("n_exact"),
            n_near.cast("long").alias("n_near"),
        )

    def rewrite(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines from ``text`` and update ``n_chars`` if that column exists.

        Rows reduced to only whitespace are dropped. Rows with no lines removed are returned unchanged.
        """
        joined, removals = join_document_results(
            docs, self._removals(select_keyed_texts(docs))
        )
        column_types = dict(docs.dtypes)

        def build_updated_row(text: Column) -> Column:
            values = {"text": text, "n_chars": F.length(text)}
            replacements = {
                name: value.cast(column_types[name])
                for name, value in values.items()
                if name in column_types
            }
            return F.when(
                text.rlike(r"\S"),
                F.array(F.struct(*columns_with_replacements(docs, **replacements))),
            )

        unchanged = F.when(
            removals.isNull(), F.array(F.struct(*columns_with_replacements(docs)))
        )
        return joined.select(
            F.inline(
                unchanged.otherwise(
                    let(
                        _drop_duplicate_lines(valid_utf8_text(), removals),
                        build_updated_row,
                    )
                )
            )
        )

    def _removals(self, texts: DataFrame) -> DataFrame:
        """Return each affected document's key, ``line_nos`` to remove, and ``n_near``, the non-exact match count."""
        lines = self._lines(texts)
        segment_keys = F.when(F.col("length") >= self.min_chars, F.col("keys"))
        aggregations = (
            F.min("place").alias("place"),
            F.count("*").alias("n_places"),
            F.first(segment_keys).alias("keys"),
        )
        distinct = materialize(
            with_segment_keys(lines, self.max_edits)
            .groupBy(*_DIGEST_COLUMNS)
            .agg(*aggregations)
        )
        candidates = self._suspects(texts, distinct)
        entries = candidates.select("place", "line", "length", F.inline("entries"))
        near_duplicates = candidates.join(
            find_near_duplicate_lines(entries, self.max_edits, self.lane_lines),
            "place",
            "left_semi",
        )
        duplicate_flags = (
            near_duplicates.select(
                *_DIGEST_COLUMNS, "place", F.lit(True).alias("is_near")
            )
            .union(
                distinct.filter("n_places > 1").select(
                    *_DIGEST_COLUMNS, "place", F.lit(False)
                )
            )
            .groupBy(*_DIGEST_COLUMNS, F.col("place").alias("first"))
            .agg(F.max("is_near").alias("is_near"))
        )
        is_first = F.col("place") == F.col("first")
        removed_lines = join_attributes(
            lines.select(*_DIGEST_COLUMNS, "place"), duplicate_flags, _DIGEST_COLUMNS
        ).filter(~is_first | F.col("is_near"))
        return materialize_with_join_hint(
            removed_lines.groupBy(*_POSITION_DOCUMENT_KEY).agg(
                F.collect_set("place.line_no").alias("line_nos"),
                F.size(F.collect_set(F.when(is_first, F.col("place.line_no")))).alias(
                    "n_near"
                ),
            )
        )

    def _lines(self, texts: DataFrame) -> DataFrame:
        lines = texts.select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        is_content = (F.col("length") >= self.min_chars) | F.col("line").rlike(
            r"[\p{L}\p{N}]"
        )
        content_lines = lines.withColumn("length", F.length("line")).filter(is_content)
        digest_columns = dict(
            zip(_DIGEST_COLUMNS, [F.xxhash64("line"), F.xxhash64("length", "line")])
        )
        return content_lines.withColumns(
            {"place": F.struct(*DOCUMENT_KEY, "line_no"), **digest_columns}
        )

    def _suspects(self, texts: DataFrame, distinct: DataFrame) -> DataFrame:
        """Return the distinct lines that share a segment key, with their text and ``entries`` for the shared keys."""
        segment_keys = distinct.select(
            *_DIGEST_COLUMNS, "place", F.posexplode("keys").alias("key_no", "key")
        )
        segment_keys = segment_keys.withColumn(
            "indexed", F.col("key_no") <= self.max_edits
        )
        shared_keys = (
            segment_keys.groupBy("key")
            .agg(F.count("*").alias("size"), F.max("indexed").alias("is_segment"))
            .filter("size > 1 AND is_segment")
            .select("key", (F.col("size") > self.crowded_lines).alias("crowded"))
        )
        entries = F.collect_set(F.struct("key", "indexed", "crowded")).alias("entries")
        candidates = materialize(
            segment_keys.join(materialize_with_join_hint(shared_keys), "key")
            .groupBy(*_DIGEST_COLUMNS, "place")
            .agg(entries)
        )
        return materialize(
            candidates.join(_lookup_lines(texts, candidates), "place").withColumn(
                "length", F.length("line")
            )
        )


def _lookup_lines(texts: DataFrame, positions: DataFrame) -> DataFrame:
    line_nos_by_doc = positions.groupBy(*_POSITION_DOCUMENT_KEY).agg(
        F.collect_list("place.line_no").alias("line_nos")
    )
    joined, requested = join_document_results(
        texts, materialize_with_join_hint(line_nos_by_doc), "inner"
    )

    def select_requested_lines(all_lines: Column) -> Column:
        return F.transform(
            requested["line_nos"],
            lambda line_no: F.struct(
                line_no.alias("line_no"), all_lines[line_no].alias("line")
            ),
        )

    lines = joined.select(
        *DOCUMENT_KEY, F.inline(let(F.split("text", "\n"), select_requested_lines))
    )
    return lines.select(
        F.struct(*DOCUMENT_KEY, "line_no").alias("place"), "line"
    ).dropDuplicates(["place"])


def _drop_duplicate_lines(text: Column, removals: Column) -> Column:
    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), removals["line_nos"]
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: all_lines[line_no]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
