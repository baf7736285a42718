"""Cluster near-duplicate documents by the probability Jaccard similarity of their weighted word shingles.

Shingles are weighted by frequency. Exact duplicates are collapsed first. The ProbMinHash signatures of the distinct
texts are split into LSH bands, and two texts are linked if they share a band and their exact similarity reaches the
threshold. Clusters (the ``class_*`` columns) are the connected components of the resulting graph.

Candidate pairs are never materialized. Each LSH bucket is merged into the candidate group (``family``) of its most
central text, the leader. Each group is split into blocks of bounded size, and a task builds a spanning forest over
one block plus the leader. This connects nearly all texts in a large group of duplicates, so only the remainder are
compared with the group's other blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glomera.llm.arrays import (
    rebatch_by_size,
    lists_to_matrix,
    matrix_to_lists,
    find_run_boundaries,
    rebatch_by_group,
)
from glomera.llm.components import connected_components
from glomera.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    deduplicate_documents,
    filter_documents,
    materialize_with_join_hint,
    exclude_documents,
)
from glomera.llm.probminhash import (
    WeightedSet,
    compute_signatures,
    probability_jaccard,
    similarity_upper_bounds,
)
from glomera.llm.shingles import SHINGLE_WORDS, hash_shingles
from glomera.llm.tasks import map_batches
from glomera.llm.words import plain_words
from glomera.operators.relational import join_attributes, get_shuffle_partitions
from glomera.sources.workspace import materialize

_ROUNDING_TOLERANCE = 1e-9
# A text's load is the fraction of a block it occupies, scaled so that a full block equals this value.
_TARGET_BLOCK_LOAD = 2**20


@dataclass(frozen=True)
class MatchCriteria:
    """Similarity threshold and LSH settings. The default bands miss 1 in 20,000 pairs at the threshold."""

    threshold: float = 0.8
    width: int = SHINGLE_WORDS
    bands: int = 25
    band_rows: int = 5

    @property
    def n_registers(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching registers: five standard deviations below the mean for a pair at the threshold."""
        mean = self.n_registers * self.threshold
        return mean - 5 * math.sqrt(mean * (1 - self.threshold))

    def connect(
        self,
        shingle_sets: list[WeightedSet],
        signatures: np.ndarray,
        roots: np.ndarray,
        is_probe: np.ndarray,
    ) -> np.ndarray:
        """Label each row of a tile with the first row of its component. Already connected pairs are not verified."""
        _, first_rows, root_codes = np.unique(
            roots, return_index=True, return_inverse=True
        )
        labels = first_rows[root_codes]
        unvisited = np.ones(len(shingle_sets), bool)
        for row in np.flatnonzero(is_probe):
            unvisited[row] = False
            candidates = np.flatnonzero(unvisited & (labels != labels[row]))
            register_matches = signatures[candidates] == signatures[row]
            shares_band = (
                register_matches.reshape(-1, self.bands, self.band_rows)
                .all(axis=2)
                .any(axis=1)
            )
            candidates = candidates[
                shares_band & (register_matches.sum(axis=1) >= self.least_agreement)
            ]
            if not len(candidates):
                continue
            upper_bounds = similarity_upper_bounds(
                shingle_sets[row], [shingle_sets[candidate] for candidate in candidates]
            )
            for candidate in candidates[
                upper_bounds >= self.threshold - _ROUNDING_TOLERANCE
            ]:
                min_label, max_label = sorted(labels[[row, candidate]])
                if (
                    min_label != max_label
                    and probability_jaccard(shingle_sets[row], shingle_sets[candidate])
                    >= self.threshold - _ROUNDING_TOLERANCE
                ):
                    labels[labels == max_label] = min_label
        return labels


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Detect near-duplicate documents.

    ``block_texts`` and ``block_bytes`` limit how much a task compares at once. Neither affects the result.
    """

    rule: MatchCriteria = MatchCriteria()
    block_texts: int = 512
    block_bytes: int = 2 * 2**20

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each document's key, ``n_rows`` (input row count), ``class_id``, ``class_size`` and ``is_duplicate``.

        A cluster takes the ID of its first document in key order, the only one not marked as a duplicate. A text
        with fewer than ``width`` words forms a single shingle. Texts without words, including null and empty ones,
        are clustered only if they are identical.
        """
        texts = select_keyed_texts(docs).withColumn("digest", F.unhex(F.md5("text")))
        sketches = materialize(self._sketch(texts))
        components = connected_components(self._links(texts, sketches)).toDF(
            "digest", "root"
        )
        documents = sketches.groupBy(*DOCUMENT_KEY, "digest").agg(
            F.count("*").alias("n_rows")
        )
        clustered = join_attributes(
            documents, components, ["digest"], "left"
        ).withColumn("root", F.coalesce("root", "digest"))
        first_key = F.min(F.struct(*DOCUMENT_KEY))
        cluster_stats = clustered.groupBy("root").agg(
            first_key.alias("first"), F.count("*").alias("size")
        )
        return join_attributes(clustered, cluster_stats, ["root"]).select(
            *DOCUMENT_KEY,
            "n_rows",
            F.col("first.doc_id").alias("class_id"),
            F.col("size").alias("class_size"),
            (F.struct(*DOCUMENT_KEY) != F.col("first")).alias("is_duplicate"),
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Keep one unchanged row per cluster, from its first document. If that document has several rows, pick one."""
        flagged_docs = materialize(
            self.classes(docs).filter(F.col("is_duplicate") | (F.col("n_rows") > 1))
        )
        repeated_rows = filter_documents(
            docs, flagged_docs.filter(~F.col("is_duplicate"))
        )
        return exclude_documents(docs, flagged_docs).union(
            deduplicate_documents(repeated_rows)
        )

    def _sketch(self, texts: DataFrame) -> DataFrame:
        criteria = self.rule

        def add_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches):
                words = plain_words(batch["text"])
                signatures = compute_signatures(
                    list(hash_shingles(words, criteria.width)), criteria.n_registers
                )
                metadata = batch.drop_columns("text").append_column(
                    "has_words", pa.array(np.diff(words.offsets) > 0)
                )
                yield metadata.append_column("signature", matrix_to_lists(signatures))

        load = F.ceil(
            _TARGET_BLOCK_LOAD
            * F.greatest(
                F.octet_length("text") / self.block_bytes, F.lit(1 / self.block_texts)
            )
        )
        schema = "doc_id long, text_hash long, digest binary, load long, has_words boolean, signature array<int>"
        return map_batches(texts.withColumn("load", load), add_signatures, schema)

    def _families(self, sketches: DataFrame) -> DataFrame:
        """Return (``family``, ``digest``) rows such that any two texts sharing a band share a candidate group."""
        band_hashes = [
            F.xxhash64(
                F.lit(band),
                F.slice(
                    "signature", 1 + band * self.rule.band_rows, self.rule.band_rows
                ),
            )
            for band in range(self.rule.bands)
        ]
        buckets_by_digest = (
            sketches.filter("has_words")
            .select("digest", F.array(*band_hashes).alias("buckets"))
            .distinct()
        )
        bucket_entries = buckets_by_digest.select(
            "digest", F.explode("buckets").alias("bucket")
        )
        collisions = materialize(
            join_attributes(
                bucket_entries,
                bucket_entries.groupBy("bucket").count().filter("count > 1"),
                ["bucket"],
            )
        )
        centrality = collisions.groupBy("digest").agg(
            F.sum("count").alias("reach"), F.collect_list("bucket").alias("buckets")
        )
        scored_entries = centrality.select(
            "digest", "reach", F.explode("buckets").alias("bucket")
        )
        leaders = scored_entries.groupBy("bucket").agg(
            F.max(F.struct("reach", "digest"))["digest"].alias("family")
        )
        return (
            join_attributes(collisions, leaders, ["bucket"])
            .select("family", "digest")
            .distinct()
        )

    def _links(self, texts: DataFrame, sketches: DataFrame) -> DataFrame:
        groups = materialize(self._families(sketches))
        candidate_digests = materialize_with_join_hint(
            groups.select("digest").distinct()
        )
        candidate_texts = (
            texts.join(candidate_digests, "digest", "left_semi")
            .select("digest", "text")
            .distinct()
        )
        candidate_sketches = (
            sketches.join(candidate_digests, "digest", "left_semi")
            .select("digest", "signature", "load")
            .distinct()
        )
        members = materialize(
            groups.join(candidate_texts.join(candidate_sketches, "digest"), "digest")
        )

        is_leader = F.col("digest") == F.col("family")
        block_ids = F.when(is_leader, _all_block_ids("n_blocks")).otherwise(
            F.array(_assigned_block_id("n_blocks"))
        )
        block_members = join_attributes(
            members, _count_blocks(members, "n_blocks"), ["family"]
        ).withColumn("block", F.explode(block_ids))
        tiles = block_members.withColumns(
            {
                "tile": F.xxhash64("family", "block"),
                "root": F.col("digest"),
                "asks": F.lit(True),
            }
        )
        forest = materialize(self._span(tiles))

        multi_block_groups = _count_blocks(members, "n_blocks").filter("n_blocks > 1")
        disconnected_groups = (
            forest.filter("root != family").select("family").distinct()
        )
        unresolved_groups = materialize_with_join_hint(
            multi_block_groups.join(disconnected_groups, "family")
        )
        if unresolved_groups.isEmpty():
            return forest.select("digest", "root")
        unresolved_members = members.join(
            unresolved_groups, "family", "left_semi"
        ).join(forest, ["family", "digest"])
        cross_block_edges = self._span(
            _build_cross_block_tiles(
                materialize(self._with_enough_in_common(unresolved_members))
            )
        )
        return forest.unionByName(cross_block_edges).select("digest", "root")

    def _with_enough_in_common(self, members: DataFrame) -> DataFrame:
        """Drop texts that match too few registers across their entire group, e.g. when only one passage is shared."""
        registers = members.select(
            "family", "digest", F.posexplode("signature").alias("place", "value")
        )
        registers = registers.select(
            "family", "digest", F.xxhash64("family", "place", "value").alias("register")
        )
        shared_registers = join_attributes(
            registers,
            registers.groupBy("register").count().filter("count > 1"),
            ["register"],
            "left_semi",
        )
        candidates = (
            shared_registers.groupBy("family", "digest")
            .count()
            .filter(F.col("count") >= self.rule.least_agreement)
        )
        return members.join(candidates, ["family", "digest"], "left_semi")

    def _span(self, tiles: DataFrame) -> DataFrame:
        """Give each row the ``root`` of the first row connected to it in its tile. The leader's root sorts first."""
        criteria = self.rule

        def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_group(rebatch_by_size(batches), "tile"):
                shingle_sets = list(
                    hash_shingles(plain_words(batch["text"]), criteria.width)
                )
                signatures = lists_to_matrix(batch["signature"], criteria.n_registers)
                roots = batch["root"].dictionary_encode().indices.to_numpy()
                is_probe = batch["asks"].to_numpy(zero_copy_only=False)
                root_indices = [
                    start
                    + criteria.connect(
                        shingle_sets[start:end],
                        signatures[start:end],
                        roots[start:end],
                        is_probe[start:end],
                    )
                    for start, end in pairwise(
                        find_run_boundaries(batch["tile"].to_numpy())
                    )
                ]
                new_roots = batch["root"].take(np.concatenate(root_indices))
                yield batch.select(["family", "digest"]).append_column(
                    "root", new_roots
                )

        rows = tiles.select(
            "tile", "family", "digest", "root", "asks", "signature", "text"
        )
        sorted_rows = rows.repartition(
            get_shuffle_partitions(rows), "tile"
        ).sortWithinPartitions("tile", F.col("root") != F.col("family"), "root")
        return map_batches(
            sorted_rows, assign_roots, "family binary, digest binary, root binary"
        )


def _count_blocks(members: DataFrame, output_col: str) -> DataFrame:
    return members.groupBy("family").agg(
        F.least(F.ceil(F.sum("load") / _TARGET_BLOCK_LOAD), F.count("*")).alias(
            output_col
        )
    )


def _assigned_block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("digest"), F.col(n_blocks_col))


def _all_block_ids(n_blocks_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_blocks_col) - 1)


def _build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of texts not yet connected to their leader with every block of their candidate group."""
    is_disconnected = F.col("root") != F.col("family")
    block_counts = _count_blocks(members, "n_blocks").join(
        _count_blocks(members.filter(is_disconnected), "n_asking"), "family"
    )
    members_with_counts = join_attributes(members, block_counts, ["family"])
    probes = members_with_counts.filter(is_disconnected).withColumn(
        "block", F.explode(_all_block_ids("n_blocks"))
    )
    targets = members_with_counts.withColumn(
        "asking_block", F.explode(_all_block_ids("n_asking"))
    )
    tile_rows = probes.withColumns(
        {"asking_block": _assigned_block_id("n_asking"), "asks": F.lit(True)}
    ).unionByName(
        targets.withColumns(
            {"block": _assigned_block_id("n_blocks"), "asks": F.lit(False)}
        )
    )
    return tile_rows.withColumn("tile", F.xxhash64("family", "asking_block", "block"))
